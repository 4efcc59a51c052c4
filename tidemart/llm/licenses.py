"""Detect licenses by matching digests of canonicalized text.

Canonicalization loosely follows the SPDX matching guidelines and removes differences that do not
affect a license's meaning: case, layout, punctuation, list numbers, copyright lines and spelling
variants. The result must match a known text exactly, so added or altered conditions are never missed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from tidemart.llm.frames import doc_id, with_columns_evaluated_once, literal_frame
from tidemart.llm.license_texts import build_license_variants
from tidemart.llm.text import sanitize_text
from tidemart.storage.scratch import materialize

# Require a symbol, year or placeholder to avoid matching a sentence that wraps at "copyright".
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ \t:]*(?:©|\(c\)|\d{4}|[<\[{])|©|\(c\)[ \t]*\d{4}).*"
    r"(?:\W{1,40}all rights reserved)?"
)
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_IGNORED_TEXT_PATTERN = rf"(?m)^[^\p{{L}}\p{{N}}\n]{{0,40}}?(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"
_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{N}\n](?:[^a-z\p{L}\p{N}\n]+|(?<! ))"

# Symbols and variant word stems, mapped to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": " and ",
    "+": " plus ",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

# Phrase variants, replaced separately because a hyphen or line break may split them.
EQUIVALENT_PHRASES = {
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "sub licens": "sublicens",
}

# Above this many distinct texts (about 100 MB of digests), use a shuffle join, not a broadcast.
MAX_BROADCAST_TEXTS = 1_000_000


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load the :mod:`tidemart.llm.license_texts` catalog as ``license_id`` and ``text`` columns."""
    rows = [
        {"license_id": license_id, "texts": texts}
        for license_id, texts in build_license_variants().items()
    ]
    catalog = literal_frame(spark, rows, "license_id: string, texts: array<string>")
    return catalog.select("license_id", explode("texts").alias("text"))


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from SPDX-style files named ``<license_id>`` or ``<license_id>.txt``."""
    license_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    files = spark.read.text(folder, wholetext=True)
    return files.select(license_id.alias("license_id"), col("value").alias("text"))


def _replace_equivalents(text: Column, equivalents: Mapping[str, str]) -> Column:
    for variant, replacement in equivalents.items():
        text = replace(text, lit(variant), lit(replacement))
    return text


def canonicalize_lines(text: Column) -> Column:
    """Return the non-empty canonical lines: lowercase words and numbers separated by one space."""
    text = _replace_equivalents(
        regexp_replace(lower(text), _IGNORED_TEXT_PATTERN, ""), EQUIVALENT_SPELLINGS
    )
    lines = split(regexp_replace(text, _SEPARATOR_PATTERN, " "), "\n")
    return array_remove(transform(lines, lambda line: trim(line)), "")


def _compute_digest(canonical: Column) -> Column:
    return sha2(_replace_equivalents(canonical, EQUIVALENT_PHRASES), 256)


def _build_digest_lookup(catalog: DataFrame) -> DataFrame:
    texts = catalog.select("license_id", "text").dropna()
    digests = (
        with_columns_evaluated_once(texts, lines=canonicalize_lines(col("text")))
        .filter(size("lines") > 0)
        .groupBy(_compute_digest(array_join("lines", " ")).alias("part_digest"))
        .agg(F.min("license_id").alias("license_id"))
    )
    lookup = materialize(digests, "licenses")
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_TEXTS else lookup


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's ``doc_id``, canonical ``digest``, ``license_id`` and ``notices``.

    ``license_id`` is the license matching the full text, if any. ``notices`` is a sorted list of
    licenses matching individual lines, such as a one-line notice in an article's footer. ``catalog``
    has ``license_id`` and ``text`` columns and defaults to :func:`load_builtin_licenses`.

    Null and empty texts in either input never match, and long texts are not truncated. If two
    licenses share a canonical text, the ID that sorts first is reported. Rows with the same
    ``doc_id`` (including null) and canonical text are deduplicated. Other columns are ignored.
    """
    lookup = _build_digest_lookup(
        load_builtin_licenses(docs.sparkSession) if catalog is None else catalog
    )
    texts = docs.select(
        doc_id(), canonicalize_lines(sanitize_text("text")).alias("lines")
    )
    line_digests = transform("lines", _compute_digest)
    candidates = texts.withColumn(
        "digest", _compute_digest(array_join("lines", " "))
    ).select(
        "doc_id",
        "digest",
        posexplode(array_prepend(line_digests, col("digest"))).alias(
            "line", "part_digest"
        ),
    )
    is_full_text = col("line") == 0
    license_id = col("license_id")
    return (
        candidates.join(lookup, "part_digest", "left")
        .filter(is_full_text | license_id.isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(is_full_text, license_id)).alias("license_id"),
            sort_array(collect_set(when(~is_full_text, license_id))).alias("notices"),
        )
    )
