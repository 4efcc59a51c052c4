"""Tests for the shuffle counts and storage footprint of builds and merges."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_account,
    deal,
    make_payload,
    get_executed_plan,
    write_raw_zone,
    collect_sorted_tuples,
    view,
)
from tidemart.jobs import merges, project, staging
from tidemart.operators import spread
from tidemart.plans.project import PAGE_VIEWS
from tidemart.session import overridden, create_small_df
from tidemart.sources.raw import RAW_PAGE_VIEWS
from tidemart.sources.replay import Replay
from tidemart.storage import scratch
from tidemart.storage.table import Table
from tidemart.streaming.page_views import ORDER_INDEPENDENT_PAGE_VIEWS, merge_log_stream
from tidemart.streaming.runner import run_replays


@pytest.fixture(autouse=True)
def more_partitions_than_buckets(spark):
    settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 1),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def raw(spark, tmp_path):
    """Write synthetic raw data with one new event and one correction per month."""
    days = [f"2025-0{month}-15" for month in range(1, 7)]
    return write_raw_zone(
        spark,
        tmp_path / "raw",
        raw_accounts=[make_account("a")],
        account_syncs=[make_account("a", "2025-04-01")],
        raw_opportunities=[deal("d")],
        opportunity_syncs=[deal("d", "2025-04-01")],
        raw_page_views=[
            view(key, day, day) for day in days for key in (day, "corrected")
        ],
    )


@pytest.fixture
def writes(monkeypatch):
    """Record the path, physical plan and bucket count of every write to a keyed table."""
    recorded_writes = []
    write_files = Table.write_files

    def record_write(table, df, version):
        if version.buckets:
            recorded_writes.append(
                (table.path, get_executed_plan(df), version.buckets.count)
            )
        write_files(table, df, version)

    monkeypatch.setattr(Table, "write_files", record_write)
    return recorded_writes


def count_shuffles(writes, table_name=""):
    """Count shuffles per write, plus the writer's own if the last doesn't match the bucket count."""
    counts = []
    for path, plan, num_buckets in writes:
        if path.endswith(table_name):
            partition_counts = re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\)", plan
            )
            counts.append(
                len(partition_counts)
                + (partition_counts[:1] not in ([], [str(num_buckets)]))
            )
    return counts


def compression_codecs(directory):
    footers = [pq.read_metadata(file) for file in Path(directory).rglob("*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_deploy_shuffles_each_table_once_and_uses_zstd(spark, raw, writes):
    project.deploy_to_environments(spark, raw.folder)
    assert count_shuffles(writes) == [1] * 9
    assert all(compression_codecs(path) == {"ZSTD"} for path, _, _ in writes)


@pytest.mark.parametrize("is_hot", [False, True])
def test_hot_key_is_preaggregated_before_shuffle(
    spark, warehouse, tmp_path, writes, monkeypatch, is_hot
):
    monkeypatch.setattr(spread, "_LEAST_SPLIT", 1)
    monkeypatch.setattr(spread, "_SAMPLED_SHARE", 0.5)
    keys = ["hot" if is_hot and i % 3 == 0 else str(i) for i in range(600)]
    events = [
        view(key, day, day) for day in ("2025-01-15", "2025-02-15") for key in keys
    ]
    raw = write_raw_zone(spark, tmp_path, raw_page_views=events)
    model = replace(PAGE_VIEWS, layout=replace(PAGE_VIEWS.layout, buckets=6))
    for cutoff in ("2025-02-01", None):
        model.run(warehouse, raw.before(cutoff))
    assert ("partial_max" in writes[0][1].split("Exchange")[-1]) == is_hot
    assert ("/batch-" in writes[1][1]) == is_hot
    actual = collect_sorted_tuples(
        model.read(warehouse), "event_id", "month(_loaded_at)"
    )
    assert actual == [(key, 2) for key in sorted(set(keys))]


def test_scheduled_runs_merge_parsed_rows_without_reshuffling(spark, raw, writes):
    runs_df = staging.page_views_scheduled_runs(spark, raw.folder)
    assert count_shuffles(writes) == [0] * 6
    assert collect_sorted_tuples(runs_df, "table_rows", "updated") == [
        (2, 0),
        *((row_count, 1) for row_count in range(3, 8)),
    ]


def test_merged_table_read_prunes_unused_columns(spark, table):
    schema = "id string, note string"
    table.replace(
        create_small_df(spark, [("a", "first"), ("b", "first")], schema), ["id"]
    )
    for changes in ([("a", "second"), ("c", "second")], [("a", None), ("d", "third")]):
        table.upsert(create_small_df(spark, changes, schema))
    assert "note" not in get_executed_plan(table.read().select("id"))
    assert collect_sorted_tuples(table.read()) == [
        ("a", None),
        ("b", "first"),
        ("c", "second"),
        ("d", "third"),
    ]


def test_deploying_new_revision_shuffles_once_per_write(spark, raw, writes):
    project.deploy_modified_scope(spark, raw.folder)
    assert count_shuffles(writes) == [1] * 11


def test_stream_replay_uses_zstd_and_does_not_copy_batches(
    spark, raw, warehouse, writes, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: f"{tmp_path}/shared")
    replay = Replay.in_order_of(raw.read(RAW_PAGE_VIEWS), "_loaded_at", 2)
    checkpoint = warehouse.checkpoint("page_views")
    writer = merge_log_stream(
        replay.stream(), warehouse, checkpoint, ORDER_INDEPENDENT_PAGE_VIEWS
    )
    run_replays(spark, [replay], [writer])
    [replay_dir] = tmp_path.glob("shared/tidemart/*")
    assert compression_codecs(replay_dir) == {"ZSTD"}
    assert count_shuffles(writes) == [1, 1]
    assert PAGE_VIEWS.read(warehouse).count() == 7


def test_new_payload_field_is_merged_and_backfilled_directly_from_event_log(
    spark, raw, writes
):
    devices_df = merges.payload_field_backfill(spark, raw.folder)
    assert count_shuffles(writes) == [1, 1, 1]
    assert all("raw_page_views" in plan for _, plan, _ in writes)
    assert devices_df.count() == 7


def test_backfill_is_compared_with_merged_table_without_shuffle(spark, tmp_path):
    # Synthetic events as (id, day, page, device). The merge reads the June events.
    event_specs = [
        ("old", "2025-05-15", "a/home", "phone"),
        ("changed", "2025-05-15", "a/home", "phone"),
        ("changed", "2025-06-15", "a/edit", "tablet"),
        ("new", "2025-06-15", "a/home", "desktop"),
        ("unknown", "2025-06-15", "a/home", None),
        (None, "2025-06-15", "a/home", "phone"),
    ]
    events = [
        view(key, day, day, payload=make_payload(page=p, device=d))
        for key, day, p, d in event_specs
    ]
    resent_event = view(
        "old", "2025-05-15", "2025-06-15", payload=make_payload(device="kiosk")
    )
    raw = write_raw_zone(spark, tmp_path, raw_page_views=[*events, resent_event])
    devices_df = merges.payload_field_backfill(spark, raw.folder)
    assert devices_df.columns == [
        "event_id",
        "device_after_merge",
        "device_after_refresh",
    ]
    assert collect_sorted_tuples(devices_df) == [
        ("changed", "tablet", "tablet"),
        ("new", "desktop", "desktop"),
        ("old", None, "kiosk"),
        ("unknown", None, None),
    ]
    assert "Exchange" not in get_executed_plan(devices_df)


def test_full_refresh_shuffles_snapshot_and_syncs_once(spark, raw, writes):
    mart_df = project.project_full_refresh(spark, raw.folder)
    assert count_shuffles(writes) == [1] * 6
    assert collect_sorted_tuples(mart_df, "opportunity_id") == [("d",)]


def test_full_refresh_shuffles_only_hot_key_rows_twice(
    spark, warehouse, tmp_path, writes, monkeypatch
):
    # Simulate a faulty producer that sends an empty ID for every third event.
    events = [view(str(i) if i % 3 else "") for i in range(600)]
    events += [
        view(key, "2025-03-02", payload=make_payload(page="a/edit"))
        for key in ("", "1", None)
    ]
    events += [view("", "2025-03-03", account_id=None)]
    raw = write_raw_zone(spark, tmp_path, raw_page_views=events)
    target_buckets = spark.sparkContext.defaultParallelism + 6
    file_size = (tmp_path / "raw_page_views.parquet").stat().st_size
    monkeypatch.setattr(
        "tidemart.storage.buckets.BUCKET_BYTES", file_size // target_buckets
    )
    monkeypatch.setattr(spread, "_LEAST_SPLIT", 1)
    monkeypatch.setattr(spread, "_SAMPLED_SHARE", 0.5)

    PAGE_VIEWS.run(warehouse, raw, full_refresh=True)
    [(_, plan, num_buckets)] = writes
    _, bucketing_plan, hot_key_plan = plan.split("Exchange")
    assert f", {num_buckets})" in bucketing_plan.splitlines()[0]
    assert (
        "Not(EqualTo(event_id,))" in bucketing_plan
        and "partial_max" not in bucketing_plan
    )
    assert "EqualTo(event_id,)" in hot_key_plan and "partial_max" in hot_key_plan
    expected_pages = {str(i): "a/home" for i in range(600) if i % 3}
    expected_pages |= {"": "a/edit", "1": "a/edit"}
    assert collect_sorted_tuples(
        PAGE_VIEWS.read(warehouse), "event_id", "page_name"
    ) == sorted(expected_pages.items())


def test_each_gated_build_shuffles_event_log_once(spark, raw, writes):
    report_df = project.project_build_gated(spark, raw.folder)
    assert count_shuffles(writes, "page_views") == [1, 1]
    assert set(collect_sorted_tuples(report_df, "status")) == {("ok",)}
