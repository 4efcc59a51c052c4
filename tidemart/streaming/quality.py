"""Streaming monitor for the fraction of page views that violate the event contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import DataStreamWriter

from tidemart.sources.raw import LOADED_AT
from tidemart.staging.page_views import is_valid, with_payload
from tidemart.storage.table import Table
from tidemart.streaming.runner import for_each_batch

ALERT_THRESHOLD_PERCENT = 5


def compute_daily_load_quality(log_df: DataFrame) -> DataFrame:
    """Compute invalid-row metrics and an alert flag per load day, from batch or streaming input."""
    daily_counts = (
        with_payload(log_df)
        .groupBy(expr(f"date({LOADED_AT}) AS load_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(~is_valid()).alias("invalid_rows"),
            count_if(~col("is_object")).alias("bad_payload_rows"),
        )
    )
    return daily_counts.selectExpr(
        "*",
        "invalid_rows / row_count AS invalid_share",
        f"invalid_rows * 100 > row_count * {ALERT_THRESHOLD_PERCENT} AS alert",
    )


def write_load_quality_stream(
    log_df: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Overwrite ``table`` with the daily quality metrics on every micro-batch.

    State grows by only one row per day, so no watermark is needed.
    """
    daily_metrics = compute_daily_load_quality(log_df)
    table.create_if_absent(daily_metrics.schema)
    return for_each_batch(
        daily_metrics,
        checkpoint,
        lambda batch_df, _: table.replace(batch_df),
        "complete",
    )
