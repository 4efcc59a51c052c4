"""Incremental load audits: backlog, skipped rows, merge previews and drift from a full rebuild."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, when

from tidemart.functions.times import timestamp
from tidemart.governance.tags import AMOUNT, with_tags
from tidemart.operators.compare import diff_snapshots
from tidemart.operators.joins import lookup_join
from tidemart.operators.latest import all_not_null_sql
from tidemart.operators.merge import (
    UPDATE,
    changed_columns,
    classify_merge_actions,
    content_changed,
)
from tidemart.staging import opportunities, page_views


def measure_backlog(
    source_df: DataFrame, timestamp_col: str, watermark: datetime
) -> DataFrame:
    """Return a one-row summary of the source backlog.

    It includes the watermark, the latest source timestamp, and the counts of rows after the
    watermark and rows with a null timestamp.
    """
    return source_df.agg(
        timestamp(watermark).alias("watermark"),
        F.max(timestamp_col).alias("newest_source_stamp"),
        count_if(col(timestamp_col) > timestamp(watermark)).alias("pending_rows"),
        count_if(isnull(timestamp_col)).alias("unstamped_rows"),
    )


def find_skipped_rows(
    source_df: DataFrame,
    watermark: datetime,
    target_df: DataFrame,
    key: str,
    timestamp_col: str,
) -> DataFrame:
    """Return the source rows skipped by an incremental run that started from ``watermark``.

    ``target_df`` is the table after that run. A skipped row is harmless if it is ``superseded``,
    meaning the table has a newer row for the same key.
    """
    reason = (
        when(isnull(timestamp_col), "no_stamp")
        .when(col(timestamp_col) == timestamp(watermark), "at_watermark")
        .when(col(timestamp_col) < timestamp(watermark), "late")
    )
    skipped_df = (
        source_df.select(key, timestamp_col, reason.alias("reason"))
        .filter(all_not_null_sql([key, "reason"]))
        .groupBy(key, timestamp_col, "reason")
        .count()
    )
    return lookup_join(
        skipped_df, target_df.selectExpr(key, f"{timestamp_col} AS stored_stamp"), [key]
    ).selectExpr(
        f"{key} AS record_id",
        timestamp_col,
        "reason",
        "count AS row_count",
        f"(stored_stamp > {timestamp_col}) IS TRUE AS superseded",
    )


def preview_page_view_merge(batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Dry-run a merge, returning each staged event's action and the columns an update would change."""
    classified_df = classify_merge_actions(
        batch_df,
        target_df,
        [page_views.KEY],
        content_changed(page_views.CONTENT_COLUMNS),
    )
    is_update = col("_action") == UPDATE
    changed_cols = changed_columns(batch_df.schema, page_views.CONTENT_COLUMNS)
    is_older = expr("incoming.event_timestamp < stored.event_timestamp")
    return classified_df.select(
        f"incoming.{page_views.KEY}",
        col("_action").alias("action"),
        when(is_update, changed_cols).alias("changed_columns"),
        (is_update & is_older).alias("moves_back"),
    )


def find_page_view_drift(merged_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the events that differ between the incremental table and a full rebuild.

    A merge applies corrections as last-write-wins and ignores unchanged redeliveries, whereas a
    rebuild keeps the row with the latest event time, breaking ties by the latest load time.
    """
    same_content_sql = " AND ".join(
        f"old.{name} <=> new.{name}" for name in page_views.CONTENT_COLUMNS
    )
    return diff_snapshots(merged_df, rebuilt_df, page_views.KEY).selectExpr(
        page_views.KEY,
        f"IF({same_content_sql}, 'metadata', 'content') AS drift",
        "old.event_timestamp AS merged_timestamp",
        "new.event_timestamp AS rebuilt_timestamp",
        "old._loaded_at AS merged_loaded_at",
        "new._loaded_at AS rebuilt_loaded_at",
    )


def find_opportunity_drift(merged_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the opportunities that differ between the incremental table and a full rebuild."""
    drift_df = diff_snapshots(merged_df, rebuilt_df, opportunities.KEY).selectExpr(
        opportunities.KEY,
        "CASE WHEN new IS NULL THEN 'lingering' WHEN old IS NULL THEN 'missing'"
        " ELSE 'different' END AS drift",
        "old.stage_name AS merged_stage",
        "new.stage_name AS rebuilt_stage",
        "old.amount AS merged_amount",
        "new.amount AS rebuilt_amount",
    )
    return with_tags(drift_df, {"merged_amount": AMOUNT, "rebuilt_amount": AMOUNT})
