"""Detailed data quality reports for raw and staged CRM data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit
from pyspark.sql.types import StringType

from tidemart.functions.deals import STAGE_WEIGHTS, sum_money
from tidemart.functions.text import clean_label


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null and blank values in every column in a single pass."""
    entries = []
    for column in df.schema:
        is_string = isinstance(column.dataType, StringType)
        blank_count_sql = f"count_if(trim(`{column.name}`) = '')" if is_string else "0L"
        entries.append(
            f"struct('{column.name}' AS column_name, count(*) AS row_count,"
            f" count_if(`{column.name}` IS NULL) AS null_rows, {blank_count_sql} AS blank_rows)"
        )
    counts = df.selectExpr(f"array({', '.join(entries)}) AS entries").selectExpr(
        "inline(entries)"
    )
    return counts.selectExpr("*", "null_rows = 0 AS passed")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys. ``distinct_rows`` is 1 if the rows are exact duplicates."""
    versions = df.filter(isnotnull(key)).groupBy(*df.columns).count()
    return (
        versions.groupBy(col(key).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def find_unknown_accounts(
    children: DataFrame, accounts: DataFrame, syncs: DataFrame
) -> DataFrame:
    """Return account ids in ``children`` that are missing from ``accounts``, per ``table_name``.

    ``arrives_later`` distinguishes late-arriving accounts, found in ``syncs``, from invalid ids.
    """
    references = (
        children.filter("account_id IS NOT NULL")
        .groupBy("table_name", "account_id")
        .count()
    )
    sync_ids = syncs.select("account_id").distinct().withColumn("coming", lit(True))
    return (
        references.join(accounts, "account_id", "left_anti")
        .join(sync_ids, "account_id", "left")
        .selectExpr(
            "table_name",
            "account_id",
            "count AS failing_rows",
            "coming IS TRUE AS arrives_later",
        )
    )


def find_invalid_stages(opportunities: DataFrame) -> DataFrame:
    """Return deal stages that have no weight in the mart, with their deal count and amount."""
    return (
        opportunities.filter(~col("stage_name").isin(*STAGE_WEIGHTS))
        .groupBy("stage_name")
        .agg(count("*").alias("failing_rows"), sum_money("amount").alias("amount"))
    )


def profile_label_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each raw label in ``columns``, its cleaned value and that value's variant count."""
    variants = (
        df.unpivot([], columns, "column_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(
            clean_label("raw_value").alias("clean_value"), count("*").alias("row_count")
        )
    )
    clean_value_window = Window.partitionBy("column_name", "clean_value")
    return variants.withColumn("spellings", count("*").over(clean_value_window))
