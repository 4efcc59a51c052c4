"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised word n-grams are hashed and broadcast. Every document n-gram is looked
up in a map-side join, and each match is verified against the words to rule out hash collisions.
Only matches are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tidemart.llm.frames import (
    document_key,
    with_columns_evaluated_once,
    join_findings,
    with_text,
)
from tidemart.llm.text import (
    ascii_lower,
    remove_spans,
    merge_spans,
    sanitize_text,
    span,
    count_span_words,
    split_words,
)
from tidemart.operators.joins import lookup_join
from tidemart.session import MEGABYTE
from tidemart.storage.scratch import materialize

# Matches any non-alphanumeric ASCII character. The most common range is tested first.
SEPARATORS = r"[^a-zA-Z0-9\x{80}-\x{10FFFF}]"

NGRAM_SIZE = 10
BROADCAST_BYTES = 128 * MEGABYTE


def _normalized_words() -> Column:
    return split_words(ascii_lower(sanitize_text("text")), SEPARATORS).alias("words")


def _word_hashes(words: str) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the ``digest``, ``phrase``, ``length`` and source ``items`` per distinct n-gram."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item"), _normalized_words()
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, ngram_size))
    return (
        items.select("item", explode(ngrams).alias("words"))
        .filter(size("words") > 0)
        .groupBy("words")
        .agg(sort_array(collect_set("item")).alias("items"))
        .select(
            xxhash64(_word_hashes("words")).alias("digest"),
            array_join("words", " ").alias("phrase"),
            size("words").alias("length"),
            "items",
        )
    )


def _find_verified_matches(
    docs: DataFrame, ngrams: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the ``key``, ``span`` and ``items`` of every match of ``ngrams`` in ``docs``."""
    start = col("start")
    doc_ngrams = (
        docs.select(document_key(), _normalized_words())
        .withColumn("hashes", _word_hashes("words"))
        .withColumn("width", explode(lit(lengths)))
        .select("*", posexplode("hashes").alias("start", "first_hash"))
        .withColumn("digest", xxhash64(F.slice("hashes", start + 1, col("width"))))
    )
    doc_phrase = array_join(F.slice("words", start + 1, col("length")), " ")
    matches = with_columns_evaluated_once(
        doc_ngrams.join(broadcast(ngrams), "digest"),
        verified=doc_phrase == col("phrase"),
    )
    return matches.filter("verified").select(
        "key", span(start, start + col("length")).alias("span"), "items"
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, broadcast_bytes: int
) -> DataFrame:
    """Return the ``key``, merged ``spans`` and sorted ``items`` of each contaminated document."""
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    ngrams = materialize(_benchmark_ngrams(benchmark, ngram_size), "benchmark")
    row_bytes = 96 + octet_length(concat_ws("", "phrase", "items")) + 16 * size("items")
    total_bytes, lengths = ngrams.agg(F.sum(row_bytes), collect_set("length")).first()
    num_passes = math.ceil((total_bytes or 1) / broadcast_bytes)
    shards = (
        ngrams.filter(pmod("digest", lit(num_passes)) == i) for i in range(num_passes)
    )
    ngram_lengths = sorted(lengths) or [ngram_size]
    matches = [
        materialize(_find_verified_matches(docs, shard, ngram_lengths), "hits")
        for shard in shards
    ]
    matches_by_doc = (
        reduce(DataFrame.union, matches)
        .groupBy("key")
        .agg(collect_set("span").alias("spans"), collect_set("items").alias("items"))
    )
    items = sort_array(array_distinct(flatten("items")))
    merged = matches_by_doc.select(
        "key", merge_spans(col("spans")).alias("spans"), items.alias("items")
    )
    return materialize(merged, "contaminated")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, word ``spans`` and ``items`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores ASCII case and punctuation.
    An item shorter than ``ngram_size`` must match in full. Broadcasts are limited to about
    ``broadcast_bytes``: a benchmark with a larger estimated size is sharded and matched in several
    passes, with the same result.

    Null and empty texts have no words, in either input. Long texts are never truncated. Duplicate
    rows, and rows with a null or duplicate id, are each evaluated on their own text. An item with
    a null id produces matches but is omitted from ``items``. Other columns are ignored.
    """
    word_counts = docs.select(
        document_key(),
        size(split_words(sanitize_text("text"), SEPARATORS)).alias("n_words"),
    )
    findings = _find_contaminated_spans(docs, benchmark, ngram_size, broadcast_bytes)
    return lookup_join(word_counts, findings, ["key"]).select(
        "key.doc_id",
        col("n_words").cast("long").alias("n_words"),
        count_span_words(col("spans")).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    findings = _find_contaminated_spans(
        docs, benchmark, ngram_size, BROADCAST_BYTES
    ).select("key")
    return join_findings(docs, findings, "left_anti").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Remove the spans flagged by :func:`find_contamination`, preserving all rows and columns."""
    findings = _find_contaminated_spans(
        docs, benchmark, ngram_size, BROADCAST_BYTES
    ).select("key", "spans")
    text = remove_spans(col("row.text"), col("spans"), SEPARATORS)
    cleaned = with_columns_evaluated_once(join_findings(docs, findings), text=text)
    return cleaned.select(with_text(docs, col("text"))).select("row.*")
