"""Streaming tests with explicit micro-batches, so groups and sessions span batch boundaries."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.crashes import FailurePoint, crashing
from tests.support import (
    make_account,
    at,
    deal,
    make_landing_rows,
    make_df,
    make_event_line,
    make_payload,
    write_raw_zone,
    collect_sorted_tuples,
    view,
)
from tidemart.governance.tags import get_tags
from tidemart.marts.revenue import CONTRACT, TAGS
from tidemart.plans.project import PAGE_VIEWS, REVENUE_MART
from tidemart.session import overridden
from tidemart.sources.landing import stream_deliveries
from tidemart.sources.raw import (
    ACCOUNT_SYNCS,
    OPPORTUNITY_SYNCS,
    PAGE_VIEW_LINES,
    RAW_PAGE_VIEWS,
)
from tidemart.sources.replay import Replay, write_landing_files
from tidemart.streaming import usage
from tidemart.streaming.page_views import ingest_line_stream
from tidemart.streaming.quality import write_load_quality_stream
from tidemart.streaming.revenue import StreamingRevenueMart
from tidemart.streaming.runner import run_available_now, run_replays, start


def replay_batches(spark, *batches):
    """Build a page-view replay, using each row's batch index as its file name."""
    rows = [
        {**row, "_filename": str(i)} for i, batch in enumerate(batches) for row in batch
    ]
    return Replay(make_df(spark, RAW_PAGE_VIEWS, rows), col("_filename"), len(batches))


def test_hourly_usage_upserts_rows_with_null_module(spark, warehouse, table):
    def make_null_module_view(event_id, user, loaded_at):
        return view(
            event_id,
            "2025-03-01 10:30",
            loaded_at,
            payload=make_payload(user, module=None),
        )

    replay = replay_batches(
        spark,
        [make_null_module_view("1", "u", "2025-03-01 11:00")],
        [
            make_null_module_view("1", "u", "2025-03-01 12:00"),
            view("2", "2025-03-02 10:00", "2025-03-02 10:00"),
        ],
        [
            make_null_module_view("3", "v", "2025-03-02 10:29"),
            make_null_module_view("too late", "w", "2025-03-02 10:30"),
        ],
    )
    writer = usage.write_hourly_usage_stream(
        replay.stream(), table, warehouse.checkpoint("hours")
    )
    run_replays(spark, [replay], [writer])
    assert collect_sorted_tuples(table.read().drop(usage.HOURLY_KEY)) == [
        (at("2025-03-01 10:00"), None, 2, 2, 1),
        (at("2025-03-02 10:00"), "a", 1, 1, 1),
    ]


def test_late_view_merges_sessions_and_each_session_is_written_once(
    spark, warehouse, table
):
    replay = replay_batches(
        spark,
        [view("1", "2025-03-01 10:00"), view("2", "2025-03-01 11:00")],
        [
            view("1", "2025-03-01 10:00", "2025-03-02 09:00"),
            view("3", "2025-03-01 10:30", "2025-03-02 09:00"),
            view("4", "2025-03-01 11:30:00.000001", "2025-03-02 09:00"),
        ],
        [view("5", "2025-03-09 10:00", "2025-03-09 10:00")],
        [view("6", "2025-03-09 10:10", "2025-03-09 10:10")],
    )
    checkpoint = warehouse.checkpoint("visits")
    writer = usage.write_sessions_stream(replay.stream(), table, checkpoint)
    run_replays(spark, [replay], [writer])
    assert table.read().count() == 2 and any(Path(checkpoint).rglob("*.changelog"))
    replay.conclude(usage.build_end_of_log_sentinel(spark))
    for _ in range(2):
        run_available_now(spark, [writer])
    assert collect_sorted_tuples(table.read(), "started_at", "ended_at", "views") == [
        (at("2025-03-01 10:00"), at("2025-03-01 11:00"), 3),
        (at("2025-03-01 11:30:00.000001"), at("2025-03-01 11:30:00.000001"), 1),
        (at("2025-03-09 10:00"), at("2025-03-09 10:10"), 2),
    ]


def test_small_replay_limits_state_partitions_and_preserves_spark_conf(
    spark, warehouse, table
):
    checkpoint = warehouse.checkpoint("days")
    with overridden(spark, {"spark.sql.shuffle.partitions": "5000"}):
        original_conf = spark.conf.getAll
        replay = replay_batches(spark, [view("e")])
        run_replays(
            spark,
            [replay],
            [write_load_quality_stream(replay.stream(), table, checkpoint)],
        )
        assert spark.conf.getAll == original_conf
    partitions = list(Path(checkpoint).glob("state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism


def test_daily_quality_alert_fires_only_above_five_percent_invalid(
    spark, warehouse, table
):
    def make_daily_load(day, valid_count, invalid_count):
        loaded_at = f"2025-03-0{day}"
        return [view("e", loaded=loaded_at)] * valid_count + [
            view(None, loaded=loaded_at)
        ] * invalid_count

    replay = replay_batches(
        spark,
        make_daily_load(2, 18, 0) + make_daily_load(1, 0, 1),
        make_daily_load(1, 19, 0) + make_daily_load(2, 0, 1),
    )
    run_replays(
        spark,
        [replay],
        [
            write_load_quality_stream(
                replay.stream(), table, warehouse.checkpoint("days")
            )
        ],
    )
    actual = collect_sorted_tuples(table.read(), "day(load_day)", "row_count", "alert")
    assert actual == [(1, 20, False), (2, 19, True)]


@pytest.mark.parametrize(
    "moment", [FailurePoint.WHILE_WRITING, FailurePoint.AFTER_WRITING]
)
def test_restart_after_mid_batch_crash_writes_no_duplicates(spark, warehouse, moment):
    # The truncated lines are synthetic test data.
    landing_rows = make_landing_rows("f", "2025-07-01", make_event_line("1"), "{")
    landing_rows += make_landing_rows("g", "2025-07-02", make_event_line("2"), "{")
    lines = stream_deliveries(
        spark, write_landing_files(make_df(spark, PAGE_VIEW_LINES, landing_rows)), 1
    )
    checkpoint = warehouse.checkpoint("telemetry")
    PAGE_VIEWS.merge(warehouse, make_df(spark, RAW_PAGE_VIEWS, [view("0")]))
    with crashing(PAGE_VIEWS.name, moment):
        run_available_now(spark, [ingest_line_stream(lines, warehouse, checkpoint)])
    assert warehouse.log.read().count() == 2

    run_available_now(spark, [ingest_line_stream(lines, warehouse, checkpoint)])
    assert warehouse.log.read().count() == 4
    assert collect_sorted_tuples(warehouse.quarantine.read(), "_filename") == [
        ("f",),
        ("g",),
    ]
    assert collect_sorted_tuples(PAGE_VIEWS.read(warehouse), "event_id") == [
        ("0",),
        ("1",),
        ("2",),
    ]


def test_stream_started_on_empty_directory_ingests_first_file(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    pending_dir = tmp_path / "waiting"
    landing_dir.mkdir()
    (pending_dir / "file_name=f").mkdir(parents=True)
    (pending_dir / "file_name=f" / "part.jsonl").write_text(make_event_line("1"))
    lines = stream_deliveries(spark, str(landing_dir))
    [query] = start(
        spark, [ingest_line_stream(lines, warehouse, warehouse.checkpoint("lines"))]
    )
    try:
        query.processAllAvailable()
        pending_dir.rename(landing_dir / "arrived_at=2025-07-01 06%3A00%3A00")
        query.processAllAvailable()
    finally:
        query.stop()
    staged = collect_sorted_tuples(
        PAGE_VIEWS.read(warehouse), "event_id", "_source_file", "_loaded_at"
    )
    assert staged == [("1", "f", at("2025-07-01 06:00"))]


def test_streaming_mart_applies_deletes_and_late_accounts_after_crash(
    spark, warehouse, tmp_path
):
    deals = [deal("doomed"), deal("orphan", account_id="late")]
    raw_zone = write_raw_zone(
        spark, tmp_path, raw_accounts=[make_account("a")], raw_opportunities=deals
    )
    StreamingRevenueMart(warehouse).initialise(raw_zone)

    def apply_batch(accounts, deals):
        syncs = make_df(spark, ACCOUNT_SYNCS, accounts), make_df(
            spark, OPPORTUNITY_SYNCS, deals
        )
        StreamingRevenueMart(warehouse).apply(*syncs)

    first_batch = [make_account("late", account_name="New")], [
        deal("doomed", "2025-05-01", is_deleted=True)
    ]
    with crashing(REVENUE_MART.name, FailurePoint.BEFORE_WRITING):
        apply_batch(*first_batch)
    apply_batch(*first_batch)
    apply_batch([make_account("late", "2025-01-01")], [deal("doomed", "2025-04-01")])

    mart = REVENUE_MART.read(warehouse)
    assert collect_sorted_tuples(mart, "opportunity_id", "account_name") == [
        ("orphan", "New")
    ]
    assert mart.dtypes == list(CONTRACT.items()) and get_tags(mart.schema) == TAGS
