"""Real-time usage metrics from the page-view log, which must arrive in load order.

Only views loaded within a day after their event time are counted. Such a view is never more than
a day older than a previously seen one, so the watermark evicts old state without dropping any
rows, and severe clock skew cannot advance it prematurely.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    posexplode,
    session_window,
    struct,
    to_json,
)
from pyspark.sql.streaming import DataStreamWriter

from tidemart.functions.times import from_instant, start_of_hour, to_instant
from tidemart.operators.merge import merge_into
from tidemart.sources.raw import LOADED_AT
from tidemart.staging.page_views import select_valid_page_views
from tidemart.storage.table import Table
from tidemart.streaming.runner import append_idempotently, for_each_batch

MAX_LATENESS_HOURS = 24
SESSION_GAP = "30 minutes"
HOURLY_KEY = "hour_and_module"

_VIEW_COLUMNS = ["account_id", "user_id", "event_id", "event_timestamp"]


def is_on_time() -> Column:
    """Return whether a view was loaded at or after its event time, and less than a day later."""
    delay = col(LOADED_AT) - col("event_timestamp")
    return (delay >= timedelta(0)) & (delay < timedelta(hours=MAX_LATENESS_HOURS))


def select_late_or_early_views(log_df: DataFrame) -> DataFrame:
    """Return the valid views excluded from the real-time metrics as late or future-dated."""
    return select_valid_page_views(log_df).filter(~is_on_time())


def compute_hourly_usage(log_df: DataFrame) -> DataFrame:
    """Compute exact distinct counts of views, users and accounts per hour and module.

    Structured Streaming does not support distinct aggregates, so each view is exploded into its
    three IDs, which are deduplicated per hour and module and then counted.
    """
    views = select_valid_page_views(
        log_df, [*_VIEW_COLUMNS, "module", LOADED_AT]
    ).filter(is_on_time())
    exploded_ids = views.select(
        to_instant(start_of_hour(col("event_timestamp"))).alias("hour"),
        "module",
        posexplode(array("event_id", "user_id", "account_id")).alias("kind", "id"),
    )
    measures = ("views", "users", "accounts")
    return (
        exploded_ids.withWatermark("hour", f"{MAX_LATENESS_HOURS + 1} hours")
        .dropDuplicates()
        .groupBy("hour", "module")
        .agg(
            *(
                expr(f"count_if(kind = {i}) AS {name}")
                for i, name in enumerate(measures)
            )
        )
        .select(from_instant(col("hour")).alias("hour_start"), "module", *measures)
    )


def write_hourly_usage_stream(
    log_df: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Upsert :func:`compute_hourly_usage` results, updating open hours on every micro-batch.

    A null module would never match in a merge, so the table gets a surrogate key, ``HOURLY_KEY``.
    """
    hourly_usage = compute_hourly_usage(log_df).withColumn(
        HOURLY_KEY, to_json(struct("hour_start", "module"))
    )
    table.create_if_absent(hourly_usage.schema)
    return for_each_batch(
        hourly_usage,
        checkpoint,
        lambda batch_df, _: merge_into(table, batch_df, [HOURLY_KEY]),
        "update",
    )


def sessionize_views(log_df: DataFrame) -> DataFrame:
    """Group each user's views into sessions, split by inactivity longer than ``SESSION_GAP``."""
    views = select_valid_page_views(log_df, [*_VIEW_COLUMNS, LOADED_AT]).filter(
        is_on_time()
    )
    return (
        views.select(*_VIEW_COLUMNS, to_instant(col("event_timestamp")).alias("time"))
        .withWatermark("time", f"{MAX_LATENESS_HOURS} hours")
        .dropDuplicates()
        .groupBy("account_id", "user_id", session_window("time", SESSION_GAP))
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            count("*").alias("views"),
        )
        .drop("session_window")
    )


def write_sessions_stream(
    log_df: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Append each session from :func:`sessionize_views` once no on-time view can extend it."""
    return append_idempotently(sessionize_views(log_df), table, checkpoint)


def build_end_of_log_sentinel(spark: SparkSession) -> DataFrame:
    """Build a sentinel row that closes all sessions. Send it last, once the log is complete.

    It advances the watermark past every real view. Its own session never closes, so it is never
    written.
    """
    far_future = lit("9999-01-01").cast("timestamp_ntz")
    sentinel_values = {
        "event_id": lit(""),
        "account_id": lit(""),
        "event_timestamp": far_future,
        "payload": lit('{"user_id": ""}'),
        LOADED_AT: far_future,
    }
    return spark.range(1, numPartitions=1).withColumns(sentinel_values).drop("id")
