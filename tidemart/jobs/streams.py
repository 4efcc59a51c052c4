"""Structured Streaming jobs, each run to completion over a replay of the raw tables."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemart.functions.times import timestamp
from tidemart.jobs.inputs import SECOND_RUN_DAY, page_view_log
from tidemart.plans.build import check_models
from tidemart.plans.project import PAGE_VIEWS, REVENUE_MART
from tidemart.plans.targets import AUDIT, MARTS
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.landing import stream_deliveries
from tidemart.sources.raw import (
    ACCOUNT_SYNCS,
    LOADED_AT,
    OPPORTUNITY_SYNCS,
    PAGE_VIEW_LINES,
    RawZone,
)
from tidemart.sources.replay import Replay, write_landing_files
from tidemart.streaming import usage
from tidemart.streaming.page_views import ingest_line_stream, merge_log_stream
from tidemart.streaming.quality import write_load_quality_stream
from tidemart.streaming.revenue import StreamingRevenueMart
from tidemart.streaming.runner import (
    append_idempotently,
    run_available_now,
    run_replays,
)

# Number of micro-batches per replay.
NUM_BATCHES = 3


def stream_page_views_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log in two micro-batches, upserting each with the scheduled job's merge logic."""
    warehouse = Warehouse.fresh(spark)
    is_second_batch = col(LOADED_AT) >= timestamp(SECOND_RUN_DAY)
    replay = Replay(page_view_log(spark, data_dir), is_second_batch, count=2)
    writer = merge_log_stream(
        replay.stream(), warehouse, warehouse.checkpoint("page_views")
    )
    run_replays(spark, [replay], [writer])
    check_models(warehouse, RawZone(spark, data_dir), select=PAGE_VIEWS.name)
    return PAGE_VIEWS.read(warehouse)


def stream_files_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending telemetry files into new log, quarantine and page-view tables."""
    warehouse = Warehouse.fresh(spark)
    lines_df = RawZone(spark, data_dir).read(PAGE_VIEW_LINES)
    delivery_count = lines_df.select("file_name", "arrived_at").distinct().count()
    file_stream = stream_deliveries(
        spark, write_landing_files(lines_df), ceil(delivery_count / NUM_BATCHES)
    )
    run_available_now(
        spark,
        [ingest_line_stream(file_stream, warehouse, warehouse.checkpoint("telemetry"))],
    )
    return PAGE_VIEWS.read(warehouse)


def stream_syncs_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both CRM sync feeds, out of order, into the revenue mart."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir).as_role(warehouse.target.role)
    mart = StreamingRevenueMart(warehouse)
    _, account_replay, deal_replay = run_concurrently(
        spark,
        [
            lambda: mart.initialise(raw),
            lambda: Replay.unordered(raw.read(ACCOUNT_SYNCS), NUM_BATCHES),
            lambda: Replay.unordered(raw.read(OPPORTUNITY_SYNCS), NUM_BATCHES),
        ],
    )
    writer = mart.follow(
        account_replay.stream(), deal_replay.stream(), warehouse.checkpoint("revenue")
    )
    run_replays(spark, [account_replay, deal_replay], [writer])
    return REVENUE_MART.read(warehouse)


def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into hourly usage per module, routing late or early views to an audit table."""
    warehouse = Warehouse.fresh(spark)
    hourly_table = warehouse.table(MARTS, "hourly_usage")
    audit_table = warehouse.table(AUDIT, "untimely_page_views")
    replay = Replay.in_order_of(page_view_log(spark, data_dir), LOADED_AT, NUM_BATCHES)
    log_stream = replay.stream()
    writers = [
        usage.write_hourly_usage_stream(
            log_stream, hourly_table, warehouse.checkpoint("hourly_usage")
        ),
        append_idempotently(
            usage.select_late_or_early_views(log_stream),
            audit_table,
            warehouse.checkpoint("untimely"),
        ),
    ]
    run_replays(spark, [replay], writers)
    return hourly_table.read().drop(usage.HOURLY_KEY)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log stream into visits that end after more than 30 minutes of inactivity."""
    warehouse = Warehouse.fresh(spark)
    table = warehouse.table(MARTS, "visits")
    checkpoint = warehouse.checkpoint("visits")
    replay = Replay.in_order_of(page_view_log(spark, data_dir), LOADED_AT, NUM_BATCHES)
    writer = usage.write_sessions_stream(replay.stream(), table, checkpoint)
    run_replays(spark, [replay], [writer])
    replay.conclude(usage.build_end_of_log_sentinel(spark))
    run_available_now(spark, [writer])
    return table.read()


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into daily counts of invalid rows, flagging days with poor data quality."""
    warehouse = Warehouse.fresh(spark)
    table = warehouse.table(AUDIT, "load_quality")
    replay = Replay.unordered(page_view_log(spark, data_dir), NUM_BATCHES)
    writer = write_load_quality_stream(
        replay.stream(), table, warehouse.checkpoint("load_quality")
    )
    run_replays(spark, [replay], [writer])
    return table.read()
