"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr


def all_not_null_sql(columns: Sequence[str]) -> str:
    """Return a SQL predicate requiring all ``columns`` to be non-null."""
    return " AND ".join(f"`{name}` IS NOT NULL" for name in columns)


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    partitions: int | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per non-null key by ``order_cols``, with nulls ranked lowest.

    The remaining columns break ties in schema order, so the result is independent of row order.

    This uses an aggregate rather than a window, so each task shuffles at most one row per key
    regardless of the number of duplicates, and Spark knows the result is unique on the key.

    If ``partitions`` is set, rows are hash-partitioned by key before aggregating. The result can
    then be written to that many buckets without another shuffle, but all duplicates of a key go
    to a single task.

    ``count_as`` names an optional extra column holding each key's row count before deduplication.
    """
    sort_cols = [
        name
        for name in dict.fromkeys([*order_cols, *df.columns])
        if name not in key_cols
    ]
    fields_sql = ", ".join(f"`{name}`" for name in sort_cols)
    df = df.filter(all_not_null_sql(key_cols))
    if partitions:
        df = df.repartition(partitions, *key_cols)
    select_exprs = [
        f"`{name}`" if name in key_cols else f"_row.`{name}`" for name in df.columns
    ]
    agg_exprs = [expr(f"max(struct({fields_sql})) AS _row")]
    if count_as:
        select_exprs.append(f"`{count_as}`")
        agg_exprs.append(count("*").alias(count_as))
    return df.groupBy(*key_cols).agg(*agg_exprs).selectExpr(*select_exprs)


def deduplicate_hot_keys(
    df: DataFrame, key: str, order_cols: Sequence[str], hot_keys: Sequence
) -> DataFrame:
    """Keep only the latest row for each of ``hot_keys``, and all rows for other non-null keys.

    A subsequent :func:`get_latest_per_key` returns the same rows, without skewed ``partitions``.
    """
    if not hot_keys:
        return df
    is_hot = col(f"`{key}`").isin(*hot_keys)
    return df.filter(~is_hot).union(
        get_latest_per_key(df.filter(is_hot), [key], order_cols)
    )
