"""Approximate aggregates using mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
)

# 2^14 registers give HyperLogLog a standard error below 1 percent.
USER_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# Pre-merge per-partition sketches into this many groups to bound the size of the final merge.
MERGE_GROUPS = 256


def daily_user_sketches(views: DataFrame) -> DataFrame:
    """Compute the exact view count and a HyperLogLog sketch of users per day and module."""
    # Hash first so that empty user ids are counted; the sketch ignores empty strings.
    return views.groupBy(expr("date(event_timestamp) AS day"), "module").agg(
        count("*").alias("views"),
        hll_sketch_agg(xxhash64("user_id"), USER_SKETCH_BITS).alias("user_sketch"),
    )


def monthly_users(sketches: DataFrame) -> DataFrame:
    """Merge :func:`daily_user_sketches` into monthly distinct users, per module and overall."""
    monthly = sketches.withColumn("month", trunc("day", "month"))
    totals = monthly.groupingSets(
        [["month", "module"], ["month"]], "month", "module"
    ).agg(
        expr("IF(grouping(module) = 1, 'all', 'module') AS level"),
        F.sum("views").alias("views"),
        hll_sketch_estimate(hll_union_agg("user_sketch")).alias("users"),
    )
    return totals.select("level", "month", "module", "views", "users")


def duration_percentiles(views: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 view durations per module and browser."""
    estimates = percentile_approx("duration_ms", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        views.filter("duration_ms >= 0")
        .groupBy("module", "browser")
        .agg(
            count("*").alias("views"),
            estimates[0].alias("p50_ms"),
            estimates[1].alias("p90_ms"),
            estimates[2].alias("p99_ms"),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.005
) -> DataFrame:
    """Find each column's heavy hitters (values in at least ``share`` of the rows) in one pass.

    The threshold is 75% of ``share`` to allow for sketch error in both directions: every value
    with a frequency of at least ``share`` is returned, and none below half of ``share`` is.
    """
    threshold = 0.75 * share
    top_k = int(2 / share) + 1
    # The sketch's count error is at most 3.5 / max_items_tracked of the total row count.
    max_items_tracked = 16 * top_k

    def build_sketch(name: str) -> Column:
        # Prefix values and encode nulls so that null and empty values are tracked as regular items.
        item = f"coalesce(concat('=', `{name}`), '-')"
        return expr(f"approx_top_k_accumulate({item}, {max_items_tracked})").alias(name)

    def build_top_k_sql(name: str) -> str:
        return f"approx_top_k_estimate(approx_top_k_combine(`{name}`, {max_items_tracked}), {top_k})"

    by_partition = df.groupBy(spark_partition_id() % MERGE_GROUPS)
    partial_sketches = by_partition.agg(
        count("*").alias("total"), *map(build_sketch, columns)
    )
    map_entries = ", ".join(f"'{name}', {build_top_k_sql(name)}" for name in columns)
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("total").alias("total"), expr(f"map({map_entries}) AS sketches"))
        .selectExpr("total", "explode(sketches) AS (column_name, top)")
        .selectExpr("total", "column_name", "inline(top) AS (key_value, views)")
        .filter((col("key_value") != "-") & (col("views") >= col("total") * threshold))
        .selectExpr("column_name", "substr(key_value, 2) AS key_value", "views")
    )
