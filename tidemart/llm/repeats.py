"""Remove passages that already appear in an earlier document, using seed-and-extend matching.

*Seed.* Winnowing (Schleimer et al., 2003) selects the shingle with the minimum hash in each window
of ``min_words`` words as its *anchor*. Identical windows select identical anchors, so joining on
anchors finds every repeat while shuffling only about one row per twenty words. An anchor's
*context* is the span covered by the windows that selected it.

*Extend.* Each occurrence of a shared anchor is extended in both directions within its context:

1. If an earlier document has the same context hash, the whole context matches. This resolves exact
   duplicates without fetching their text.
2. Otherwise it is compared word by word, left and right, with the anchor's first occurrence.
3. Windows that this match does not cover may still repeat between two later occurrences. They
   become full-length seeds and are joined with each other.

Overlapping matches are then merged into maximal repeats. Every join is against one row per join
key, computed by partial aggregation, so the cost stays linear even for a passage that appears in a
third of all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from tidemart.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from tidemart.llm.frames import (
    document_key,
    with_columns_evaluated_once,
    join_findings,
    with_text,
)
from tidemart.llm.text import (
    remove_spans,
    let,
    merge_spans,
    sanitize_text,
    span,
    count_span_words,
    split_words,
)
from tidemart.operators.joins import lookup_join
from tidemart.storage.scratch import materialize

# The base must be odd to be invertible modulo 2**64; this one also has well-mixed bits.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)

_ANCHOR_SCHEMA = "doc_id long, text_hash long, anchor long, context long, start int, before short, size short"


@dataclass(frozen=True)
class RepeatConfig:
    """``min_words`` is the minimum repeat length. ``seed_words`` affects only performance."""

    min_words: int = 50
    seed_words: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words < 2**14:
            raise ValueError(
                "seed_words must be from 1 to min_words, and that below 16384"
            )


class _RollingHash:
    """Polynomial rolling hash that hashes any range of words in constant time."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_hashes), base, np.uint64))

        self._sums = np.append(
            np.uint64(0), np.cumsum(word_hashes * powers(_HASH_BASE))
        )
        self._inverses = powers(pow(_HASH_BASE, -1, 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, leftmost on ties."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_32_BITS_MASK).astype(np.int64)


def _winnow(batch: pa.RecordBatch, config: RepeatConfig) -> pa.RecordBatch:
    """Select a batch's anchors, each at offset ``before`` in a context of ``size`` words."""
    doc_words = [text.split() for text in as_bytes(batch["text"])]
    doc_offsets = lengths_to_offsets(list(map(len, doc_words)))
    rolling_hash = _RollingHash(
        np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(doc_words)), np.uint64)
    )

    shingle_starts = np.arange(doc_offsets[-1] - config.seed_words + 1)
    shingle_hashes = rolling_hash(shingle_starts, shingle_starts + config.seed_words)
    window_starts = concat_ranges(
        doc_offsets[:-1], np.maximum(np.diff(doc_offsets) - config.min_words + 1, 0)
    )
    min_positions = _sliding_argmin(
        shingle_hashes, config.min_words - config.seed_words + 1
    )[window_starts]

    run_starts = np.flatnonzero(np.diff(min_positions, prepend=-1))
    anchor_positions = min_positions[run_starts]
    context_starts = window_starts[run_starts]
    context_sizes = (
        np.diff(run_starts, append=len(min_positions)) + config.min_words - 1
    )
    doc_indices = np.searchsorted(doc_offsets, context_starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "text_hash": batch["text_hash"].take(doc_indices),
            "anchor": shingle_hashes[anchor_positions].view(np.int64),
            "context": rolling_hash(
                context_starts, context_starts + context_sizes
            ).view(np.int64),
            "start": (context_starts - doc_offsets[doc_indices]).astype(np.int32),
            "before": (anchor_positions - context_starts).astype(np.int16),
            "size": context_sizes.astype(np.int16),
        }
    )


def _with_first_doc_id(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding the minimum id as ``first``."""
    id_ranges = df.groupBy(*key_columns).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return lookup_join(
        df, id_ranges.filter("first < last").drop("last"), key_columns, "inner"
    )


def _find_shared_anchors(texts: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return occurrences of anchors shared by multiple documents.

    ``copy`` is true when an earlier document has the same anchor and context.
    """

    def winnow_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_winnow(batch, config) for batch in slice_batches(batches))

    anchors = texts.select("key.*", "text").mapInArrow(winnow_batches, _ANCHOR_SCHEMA)
    shared_anchors = materialize(
        _with_first_doc_id(materialize(anchors, "anchors"), ["anchor"]), "seeds"
    )
    originals = shared_anchors.groupBy("anchor", "context").agg(
        F.min("doc_id").alias("original")
    )
    return lookup_join(shared_anchors, originals, ["anchor", "context"]).select(
        struct("doc_id", "text_hash").alias("key"),
        "anchor",
        "start",
        col("before").cast("int").alias("before"),
        col("size").cast("int").alias("size"),
        expr("original < doc_id AS copy"),
    )


def _with_passage(seeds: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each seed's context text as ``passage``, splitting each document into words only once."""
    seeds_by_doc = seeds.groupBy("key").agg(
        collect_set(struct("anchor", "start", "before", "size")).alias("seeds")
    )

    def extract_passages(words: Column) -> Column:
        def add_passage(seed: Column) -> Column:
            context = F.slice(words, seed["start"] + 1, seed["size"])
            return seed.withField("passage", array_join(context, " "))

        return transform("seeds", add_passage)

    docs_with_seeds = join_findings(
        docs.select("doc_id", "text"), materialize(seeds_by_doc, "wanted"), "inner"
    )
    return docs_with_seeds.select(
        "key", inline(let(split_words(col("row.text")), extract_passages))
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _extend_matches(contexts: DataFrame) -> DataFrame:
    """Extend each anchor against its first occurrence, adding ``match`` and the ``source`` id."""
    occurrence = struct("key", "start", "before", "passage")
    first_occurrences = contexts.groupBy("anchor").agg(F.min(occurrence).alias("first"))
    current_words = col("words")
    source_words = col("their_words")
    offset = col("before")
    source_offset = col("first.before")

    def reversed_prefix(words: Column, anchor_offset: Column) -> Column:
        return reverse(F.slice(words, 1, anchor_offset))

    def suffix(words: Column, anchor_offset: Column) -> Column:
        return F.slice(words, anchor_offset + 1, size(words))

    left_length = _common_prefix_length(
        reversed_prefix(current_words, offset),
        reversed_prefix(source_words, source_offset),
    )
    right_length = _common_prefix_length(
        suffix(current_words, offset), suffix(source_words, source_offset)
    )
    pairs = lookup_join(contexts, first_occurrences, ["anchor"]).withColumns(
        {"words": split("passage", " "), "their_words": split("first.passage", " ")}
    )
    return pairs.select(
        *contexts.columns,
        col("first.key.doc_id").alias("source"),
        span(offset - left_length, offset + right_length).alias("match"),
    )


def _hash_unmatched_windows(extended: DataFrame, min_words: int) -> DataFrame:
    """Compute a ``digest`` for each context window not fully covered by the context's match."""

    def hash_windows(words: Column) -> Column:
        def is_unmatched(offset: Column) -> Column:
            return (offset < col("match.start")) | (
                offset + min_words > col("match.end")
            )

        def hash_window(offset: Column) -> Column:
            digest = xxhash64(F.slice(words, offset + 1, min_words))
            return struct(
                (col("start") + offset).alias("start"), digest.alias("digest")
            )

        offsets = sequence(lit(0), col("size") - min_words)
        return transform(F.filter(offsets, is_unmatched), hash_window)

    return extended.select(
        "key.*", "anchor", inline(let(split("passage", " "), hash_windows))
    )


def _find_repeated_spans(docs: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return the maximal repeated ``spans`` for each document ``key`` that has any."""
    texts = docs.filter(col("doc_id").isNotNull()).select(
        document_key(), sanitize_text("text").alias("text")
    )
    start = col("start")
    seeds = materialize(_find_shared_anchors(texts, config), "seeds")
    context_matches = seeds.filter("copy").select(
        "key", span(start, start + col("size")).alias("span")
    )

    originals = seeds.filter("NOT copy").withColumn("doc_id", col("key.doc_id"))
    contexts = materialize(
        _with_passage(_with_first_doc_id(originals, ["anchor"]), docs), "contexts"
    )
    extended = materialize(_extend_matches(contexts), "extended")
    meets_min_length = col("match.end") - col("match.start") >= config.min_words
    extended_matches = extended.filter(
        meets_min_length & (col("source") < col("key.doc_id"))
    ).select("key", span(start + col("match.start"), start + col("match.end")))

    windows = materialize(
        _hash_unmatched_windows(extended, config.min_words), "windows"
    )
    window_matches = (
        _with_first_doc_id(windows, ["anchor", "digest"])
        .filter("first < doc_id")
        .select(struct("doc_id", "text_hash"), span(start, start + config.min_words))
    )
    matches_by_doc = (
        context_matches.union(extended_matches).union(window_matches).groupBy("key")
    )
    spans = matches_by_doc.agg(collect_set("span").alias("spans"))
    return materialize(spans.withColumn("spans", merge_spans(col("spans"))), "repeats")


def _remove_repeated_spans(docs: DataFrame, config: RepeatConfig) -> DataFrame:
    spans = col("spans")
    return with_columns_evaluated_once(
        join_findings(docs, _find_repeated_spans(docs, config)),
        text=remove_spans(col("row.text"), spans),
        n_removed=count_span_words(spans),
    )


def find_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return ``doc_id``, repeated ``spans``, ``n_removed`` and remaining ``text`` per input row.

    A word is removed if it is part of ``min_words`` consecutive words that also appear in a
    document with a smaller id, ignoring whitespace differences. Matching always uses the original
    text of each document.

    Null, empty and short texts are unchanged, and long texts are searched without truncation.
    Repeats within a document, or between rows that share an id, are ignored. Rows with a null id
    are excluded from matching on both sides. Other columns are ignored.
    """
    deduplicated = _remove_repeated_spans(docs.select("doc_id", "text"), config)
    spans = coalesce("spans", array()).alias("spans")
    return deduplicated.select("key.doc_id", spans, "n_removed", "text")


def remove_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Remove the passages found by :func:`find_repeats`, preserving all columns.

    Rows that have all their words removed are dropped.
    """
    is_fully_removed = (col("n_removed") > 0) & ~col("text").rlike(r"\S")
    remaining = _remove_repeated_spans(docs, config).filter(~is_fully_removed)
    return remaining.select(with_text(docs, col("text"))).select("row.*")
