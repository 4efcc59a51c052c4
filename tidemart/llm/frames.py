"""DataFrame helpers for keying documents and joining findings back, preserving extra columns."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tidemart.llm.sieve import sieve
from tidemart.operators.joins import lookup_join


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a non-null join ``key`` that distinguishes texts with duplicate or null ids."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("key")


def nest_documents(docs: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct next to its ``key`` to avoid column name conflicts."""
    return docs.select(document_key(), struct("*").alias("row"))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join :func:`nest_documents` output to materialised ``findings``, unique on ``key``.

    A bounded-size filter selects the documents that may have findings, and only those are
    shuffled. The findings are the build side of a shuffle hash join, so no text is sorted.
    """
    candidates, unmatched = sieve(nest_documents(docs), findings, "key")
    joined = lookup_join(candidates, findings.hint("shuffle_hash"), ["key"], how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def with_text(docs: DataFrame, text: Column) -> Column:
    """Replace ``text`` in the nested ``row`` struct, updating ``n_chars`` if ``docs`` has it."""
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        unchanged = text.eqNullSafe(col("row.text"))
        row = row.withField(
            "n_chars", when(unchanged, col("row.n_chars")).otherwise(length)
        )
    return row.alias("row")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated only once per row.

    Catalyst inlines a projected expression into every filter and lambda that references it. It
    does not inline through a generator, so one is used here as an optimisation barrier.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))


def literal_rows(rows: Sequence[Mapping], fields: str) -> Column:
    """Convert a short list of settings to a literal array of structs with the given ``fields``."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{fields}>>")


def literal_frame(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Return :func:`literal_rows` as a DataFrame."""
    return spark.range(1, numPartitions=1).select(inline(literal_rows(rows, fields)))
