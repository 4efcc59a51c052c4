"""Compare two snapshots of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def join_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join two snapshots on ``key``, as nullable ``old`` and ``new`` row structs."""

    def nest_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.select(key, struct(*old_df.columns).alias(alias))

    return nest_columns(old_df, "old").join(nest_columns(new_df, "new"), key, "full")


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of :func:`join_snapshots` that differ, using null-safe comparison."""
    return join_snapshots(old_df, new_df, key).filter("old IS DISTINCT FROM new")


def build_change_feed(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_df`` into ``new_df``.

    Each row contains the new values, or the old values for a delete. Column metadata is preserved.
    """
    changes = diff_snapshots(old_df, new_df, key).selectExpr(
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        " AS change",
        "coalesce(new, old) AS changed",
    )
    columns = [
        col("changed")[field.name].alias(field.name, metadata=field.metadata)
        for field in new_df.schema
    ]
    return changes.select("change", *columns)


def count_column_differences(
    old_df: DataFrame, new_df: DataFrame, key: str
) -> DataFrame:
    """Count the rows that differ between two snapshots, per column, in a single pass.

    Rows present in only one snapshot count as key differences. Other columns are compared only
    for rows present in both.
    """

    def build_stats_sql(name: str) -> str:
        is_compared = "true" if name == key else "old IS NOT NULL AND new IS NOT NULL"
        is_different = f"{is_compared} AND old.`{name}` IS DISTINCT FROM new.`{name}`"
        return (
            f"struct('{name}' AS column_name, count_if({is_compared}) AS compared_rows,"
            f" count_if({is_different}) AS differing_rows)"
        )

    stats_sql = f"array({', '.join(map(build_stats_sql, old_df.columns))}) AS entries"
    return (
        join_snapshots(old_df, new_df, key)
        .selectExpr(stats_sql)
        .selectExpr("inline(entries)")
    )
