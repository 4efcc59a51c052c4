"""Group near-duplicate documents by joining SimHash fingerprints on Golay-code keys.

Fingerprints are deduplicated before the search. Each key's bucket is split into blocks of bounded
size, and each block into connected clusters. A probe is verified against a cluster's members and
yields one edge for the whole cluster, so large groups of near-duplicates never expand into all
pairs. There are no false negatives; see :mod:`tidemart.llm.golay`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tidemart.llm.batches import as_bytes, slice_batches
from tidemart.llm.frames import document_key, join_findings
from tidemart.llm.golay import GolayKeys
from tidemart.llm.text import sanitize_text
from tidemart.operators.components import connected_components
from tidemart.operators.joins import lookup_join
from tidemart.session import get_shuffle_partitions
from tidemart.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 512
_SEED = 42

# Approximate distinct fingerprint count above which wide keys save more than their probes cost.
WIDE_KEYS_FROM = 2**29

_HASH_BATCH_SIZE = 2**15
_FINGERPRINT_BATCH_SIZE = 2**11


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: a per-bit majority vote over the text's shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            fingerprints = [
                fingerprint(text, shingle_words) for text in as_bytes(batch["text"])
            ]
            yield batch.select(["key"]).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(document_key(), sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        fingerprint_batches, texts.select("key").schema.add("fingerprint", "long")
    )


def _assign_buckets(
    fingerprints: DataFrame,
    key_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    def explode_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for start in range(0, len(values), _FINGERPRINT_BATCH_SIZE):
                repeated_values, keys = key_fn(
                    values[start : start + _FINGERPRINT_BATCH_SIZE]
                )
                yield pa.record_batch({"fingerprint": repeated_values, "bucket": keys})

    return fingerprints.mapInArrow(explode_keys, "fingerprint long, bucket long")


def _cluster_labels(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each member with the minimum index of its connected component within the block."""
    adjacency = (
        np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= max_distance
    )
    labels = np.arange(len(members))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def _cluster_within_buckets(
    bucketed: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Group the fingerprints of each ``bucket`` into ``members`` arrays known to be connected."""

    def cluster_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            sizes = batch["members"].value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            labels = np.arange(len(members))
            for start, end in zip((ends - sizes)[sizes > 1], ends[sizes > 1]):
                labels[start:end] = start + _cluster_labels(
                    members[start:end], max_distance
                )
            order = np.argsort(labels, kind="stable")
            cluster_starts = np.flatnonzero(np.diff(labels[order], prepend=-1))
            clusters = pa.ListArray.from_arrays(
                np.append(cluster_starts, len(order)), members[order]
            )
            buckets = np.repeat(batch["bucket"].to_numpy(), sizes)[cluster_starts]
            yield pa.record_batch({"bucket": buckets, "members": clusters})

    oversized_buckets = (
        bucketed.groupBy("bucket").count().filter(col("count") > block_size)
    )
    block_index = pmod(xxhash64("fingerprint"), ceil(col("count") / block_size))
    return (
        lookup_join(bucketed, materialize(oversized_buckets, "crowded"), ["bucket"])
        .groupBy("bucket", block_index)
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
        .select("bucket", "members")
        .mapInArrow(cluster_blocks, "bucket long, members array<long>")
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Label each ``fingerprint`` with the minimum of its connected component, as ``family``.

    Fingerprints share an edge if their Hamming distance is at most ``max_distance``. Nulls and
    fingerprints equal to their own label are omitted.
    """
    non_null = fingerprints.select("fingerprint").dropna()
    # Each 8-byte row expands to over 100 probes, so input size must not set the partition count.
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct = materialize(
        non_null.distinct().repartition(n_partitions), "fingerprints"
    )
    keys = GolayKeys(max_distance, wide=distinct.count() >= WIDE_KEYS_FROM)
    clusters = _cluster_within_buckets(
        _assign_buckets(distinct, keys.homes), max_distance, block_size
    )
    probe = col("fingerprint")
    representative = col("members")[0]

    def is_within_distance(member: Column) -> Column:
        return bit_count(member.bitwiseXOR(probe)) <= max_distance

    edges = (
        _assign_buckets(distinct, keys.probes)
        .join(clusters.hint("shuffle_hash"), "bucket")
        .filter((probe != representative) & exists("members", is_within_distance))
        .select(probe, representative.alias("leader"))
    )
    return connected_components(edges).toDF("fingerprint", "family")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words), "simhash")
    labelled = lookup_join(
        fingerprints, cluster_fingerprints(fingerprints, max_distance), ["fingerprint"]
    )
    return labelled.withColumn("family", coalesce("family", "fingerprint"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
    Only A-Z is lower-cased, and a text shorter than a shingle is treated as one shingle. Null and
    blank texts have fingerprint 0 and are matched normally. A tie in the majority vote gives a 0
    bit. Long texts are not truncated. Sharing an id does not connect two rows. Other columns are
    ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("family").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, ["family"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    members = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("family", "key")
        .count()
    )
    sort_key = struct(col("key.doc_id").isNull(), "key")
    canonical_keys = members.groupBy("family").agg(
        F.min(sort_key)["key"].alias("winner")
    )
    flagged = lookup_join(members, canonical_keys, ["family"]).withColumn(
        "wins", expr("key = winner")
    )
    duplicate_keys = materialize(
        flagged.filter("count > 1 OR NOT wins").select("key", "wins"), "copies"
    )
    unaffected = join_findings(docs, duplicate_keys, "left_anti")
    deduplicated = join_findings(
        docs, duplicate_keys.filter("wins"), "left_semi"
    ).dropDuplicates(["key"])
    return unaffected.union(deduplicated).select("row.*")
