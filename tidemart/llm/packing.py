"""Pack documents into fixed-length training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of squared
chunk lengths). Chunks are assigned longest first. Among the sequences where a chunk fits all three
limits, the best is chosen by a weighted score of remaining capacity; see Panigrahy et al.,
"Heuristics for Vector Bin Packing" (2011).

Chunks are hash-partitioned into groups of a fixed target size, and each group is packed
independently using only chunk lengths. Groups therefore have similar length distributions, and
task size does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tidemart.llm.batches import concat_ranges, slice_batches, split_buffer
from tidemart.llm.frames import doc_id
from tidemart.llm.text import sanitize_text
from tidemart.llm.tokens import Encoder, Vocabulary
from tidemart.session import overridden
from tidemart.storage.scratch import materialize

# Limit memory use: workers hold several copies of each text batch in addition to the encoder.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and scoring options for best-fit packing.

    ``attention`` defaults to the cost of one full-length chunk. If it is set lower, a chunk that
    exceeds it gets its own sequence. ``weights`` apply to tokens, documents and attention, each
    normalized by its capacity. ``"norm"`` picks the sequence with the least capacity left after
    placement; ``"dot"`` picks the one whose remaining capacity best aligns with the chunk's demand.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    score: Literal["norm", "dot"] = "norm"
    group_pieces: int = 2**14

    def __post_init__(self) -> None:
        if min(*self.capacity, self.group_pieces) < 1:
            raise ValueError("capacities and the group size must be positive")
        if self.score not in ("norm", "dot"):
            raise ValueError(f"unknown score {self.score!r}")

    @property
    def capacity(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence (as the index of that sequence's first chunk) and offset."""
    capacity = np.array(config.capacity)
    weights = np.array(config.weights) / capacity.astype(float) ** 2
    remaining = np.tile(capacity[:, None], len(lengths))
    first_chunks, assignments, offsets = (
        np.empty(len(lengths), np.int64) for _ in range(3)
    )
    n_sequences = 0
    for chunk_idx in np.argsort(-lengths, kind="stable"):
        length = int(lengths[chunk_idx])
        demand = np.array([[length], [1], [length**2]])
        candidates = np.flatnonzero(remaining[0, :n_sequences] >= length)
        residual = remaining.take(candidates, axis=1) - demand
        cost = (
            weights @ residual**2.0
            if config.score == "norm"
            else -(weights * demand[:, 0]) @ residual
        )
        is_feasible = (residual >= 0).all(axis=0)
        if is_feasible.any():
            seq_idx = candidates[np.where(is_feasible, cost, np.inf).argmin()]
        else:
            seq_idx, first_chunks[n_sequences] = n_sequences, chunk_idx
            n_sequences += 1
        assignments[chunk_idx], offsets[chunk_idx] = (
            first_chunks[seq_idx],
            config.tokens - remaining[0, seq_idx],
        )
        remaining[:, seq_idx] -= demand[:, 0]
    return assignments, offsets


def _chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, chunk_size: int
) -> DataFrame:
    broadcast_vocab = vocabulary.broadcast(docs.sparkSession)

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(broadcast_vocab)
        for batch in slice_batches(batches):
            token_ids, doc_offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(doc_offsets)
            chunk_counts = -(-doc_lengths // chunk_size)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            end = (
                doc_lengths[doc_idx]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * chunk_size
            )
            start = np.maximum(end - chunk_size, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": split_buffer(
                        token_ids,
                        np.append(doc_offsets[doc_idx] + start, len(token_ids)),
                    ),
                }
            )

    texts = docs.select(doc_id(), sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Return one row per document chunk with its ``sequence_id`` and ``offset`` in that sequence.

    The other columns are ``doc_id``, ``piece`` (chunk index), ``start`` (offset in the document),
    ``length`` and ``ids``. Only documents longer than a sequence are split, and every chunk after
    the first fills a whole sequence.

    A null or empty text yields one chunk containing only the end token. Duplicate rows and rows
    with null or duplicate IDs are all packed. Ties go to the earlier chunk and the earlier
    sequence. Empty input returns no rows, and other input columns are ignored.
    """
    # Materialize the generated IDs before using them so that task retries cannot change them.
    chunks_with_ids = _chunk_documents(docs, vocabulary, config.tokens).withColumn(
        "number", monotonically_increasing_id()
    )
    with overridden(docs.sparkSession, _SMALL_BATCH_CONF):
        chunks = materialize(chunks_with_ids, "pieces", compression="zstd")
    is_full = col("length") == config.tokens
    partial_chunks = chunks.filter(~is_full)
    n_groups = max(1, math.ceil(partial_chunks.count() / config.group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        first_chunk_idx, offsets = pack_best_fit(group["length"].to_numpy(), config)
        chunk_ids = group["number"].to_numpy()
        return pa.table(
            {
                "number": chunk_ids,
                "sequence_id": chunk_ids[first_chunk_idx],
                "offset": offsets,
            }
        )

    # Rows are small but expensive to pack. Use as many partitions as groups to prevent AQE coalescing.
    assignments = (
        partial_chunks.select(
            "number", "length", pmod(xxhash64("number"), n_groups).alias("group")
        )
        .repartition(n_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    full_chunks = chunks.filter(is_full).withColumns(
        {"sequence_id": col("number"), "offset": lit(0).cast("long")}
    )
    return full_chunks.unionByName(partial_chunks.join(assignments, "number")).drop(
        "number"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, plus ``doc_ids`` and ``lengths`` for its attention mask."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
