"""Tests for how often loads scan their sources and the target table. All data is synthetic."""

import os

import pytest

from tests.support import (
    at,
    make_landing_rows,
    make_event_line,
    make_payload,
    get_executed_plan,
    write_raw_zone,
    corrupt_files,
    collect_sorted_tuples,
    view,
)
from tidemart.jobs.landing import page_view_files_forced_reload
from tidemart.operators import spread, watermark
from tidemart.operators.merge import content_changed, count_merged, merge_into
from tidemart.plans.project import PAGE_VIEWS
from tidemart.plans.run_log import run_page_views_with_log, get_run_log_table
from tidemart.session import overridden, create_small_df
from tidemart.storage import table as storage
from tidemart.storage.buckets import BucketSpec


@pytest.fixture
def scans(spark, monkeypatch):
    """Record the FileScan plan nodes of every collect() call and bucketed write."""
    recorded_scans = []
    df_class = type(spark.range(0))
    original_collect = df_class.collect
    original_write = BucketSpec.write

    def record_scans(df):
        recorded_scans.extend(
            node for node in get_executed_plan(df).splitlines() if "FileScan" in node
        )
        return df

    monkeypatch.setattr(
        df_class, "collect", lambda df: original_collect(record_scans(df))
    )
    monkeypatch.setattr(
        BucketSpec,
        "write",
        lambda self, df, *args: original_write(self, record_scans(df), *args),
    )
    monkeypatch.setattr(spread, "_LEAST_SPLIT", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with overridden(spark, settings):
        yield recorded_scans


def count_scans(scans, path):
    return sum(path in scan for scan in scans)


def test_logged_run_does_not_rescan_table_for_metrics(warehouse, tmp_path, scans):
    days = ["2025-01-15", "2025-02-15", "2025-03-15"]
    events = [view(key, day, day) for day in days for key in (day, "corrected")]
    raw = write_raw_zone(warehouse.spark, tmp_path, raw_page_views=events)
    for cutoff in ("2025-02-01", "2025-03-01", None):
        scans.clear()
        run_page_views_with_log(warehouse, raw.before(cutoff))
    # The previous run's changes are scanned once for the watermark, and twice each for the merge
    # and the data quality check.
    assert count_scans(scans, PAGE_VIEWS.table(warehouse).version().folders[1]) == 5
    assert count_scans(scans, "/raw_page_views.parquet") == 2
    assert count_scans(scans, "/valid-views-") == 3


@pytest.mark.parametrize("change_folders", [0, 16], ids=["compacted", "not compacted"])
def test_run_log_metrics_handle_duplicate_and_invalid_rows(
    warehouse, tmp_path, monkeypatch, change_folders
):
    monkeypatch.setattr(storage, "MAX_CHANGE_FOLDERS", change_folders)
    february = "2025-02-15"
    march = "2025-03-15"
    april = "2025-04-15"
    events = [
        view(key, february, february) for key in ("same", "same", "changed", "", None)
    ]
    events += [view(key, february, march) for key in ("same", "new", "new", None)]
    events += [view("changed", february, march, payload=make_payload(page=None))]
    events += [
        view("new", february, april),
        view("bare", february, april, payload=None),
    ]
    raw = write_raw_zone(warehouse.spark, tmp_path, raw_page_views=events)
    for cutoff in ("2025-02-01", "2025-03-01", "2025-04-01", None):
        assert run_page_views_with_log(warehouse, raw.before(cutoff)).succeeded
    assert collect_sorted_tuples(get_run_log_table(warehouse).read()) == [
        (1, None, 0, 0, 0, 0, 0, 0),
        (2, at("1900-01-01"), 5, 4, 3, 0, 0, 3),
        (3, at(february), 5, 4, 1, 1, 1, 4),
        (4, at(march), 2, 1, 0, 0, 1, 4),
    ]
    assert PAGE_VIEWS.read(warehouse).count() == 4


def test_merge_uses_latest_row_per_key_and_counts_without_reading_old_files(
    spark, table
):
    schema = "id string, value int"
    table.replace(create_small_df(spark, [(key, 1) for key in "abcde"], schema), ["id"])
    changes = [("a", 2, False), ("b", 2, False), ("c", 1, True)]
    table.upsert(create_small_df(spark, changes, f"{schema}, _deleted boolean"))
    previous_version = table.version()
    batch = [("a", 1), ("b", 2), ("c", 1), ("d", 1), ("e", None), ("f", 1)]
    merge_into(
        table, create_small_df(spark, batch, schema), ["id"], content_changed(["value"])
    )
    assert collect_sorted_tuples(table.read()) == batch
    for folder in previous_version.folders:
        corrupt_files(f"{table.path}/data/{folder}")
    assert count_merged(table, previous_version) == (2, 2)


def test_count_keys_is_exact_and_null_is_not_a_hot_key(spark, monkeypatch):
    monkeypatch.setattr(spread, "_LEAST_SPLIT", 1)
    for frequent_key, non_null_count, hot_keys in (
        ("NULL", 240_000, []),
        ("-1", 300_000, [-1]),
    ):
        df = spark.range(300_000).selectExpr(
            f"IF(id % 5 = 0, {frequent_key}, id) AS id"
        )
        counts = spread.count_keys(df, "id")
        assert (counts.rows, counts.keyed) == (300_000, non_null_count)
        assert spread.has_hot_key(df, "id", 20, counts) == bool(hot_keys)
        assert spread.find_hot_keys(df, "id", 20) == hot_keys


def write_source_files(spark, source_dir, *days_per_file):
    """Write one file per list of January days, with ascending mtimes, and read them as one DataFrame."""
    for file_index, days in enumerate(days_per_file):
        timestamps = [(day and at(f"2025-01-0{day}"),) for day in days]
        df = create_small_df(spark, timestamps, "stamp timestamp_ntz")
        df.coalesce(1).write.parquet(f"{source_dir}/{file_index}")
        os.utime(
            next(source_dir.glob(f"{file_index}/*.parquet")),
            (1000 * file_index, 1000 * file_index),
        )
    return spark.read.parquet(f"{source_dir}/*")


def test_watermark_filter_does_not_rescan_newer_files_without_new_rows(spark, tmp_path):
    source_dir = tmp_path / "odd name %41+é"
    source_df = write_source_files(
        spark, source_dir, [2, 9, 9], [3, None], [8, None], [1]
    )
    new_df = watermark.filter_after_watermark(source_df, "stamp", at("2025-01-05"))
    empty_df = watermark.filter_after_watermark(source_df, "stamp", at("2025-01-09"))
    for file_index in "13":
        corrupt_files(source_dir / file_index)
    assert collect_sorted_tuples(new_df, "day(stamp)") == [(8,), (9,), (9,)]
    assert collect_sorted_tuples(empty_df) == []


def test_watermark_filter_returns_all_new_rows_when_file_list_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(watermark, "_MOST_FILES_LISTED", 1)
    source_df = write_source_files(spark, tmp_path, [1], [9], [2], [7], [8])
    new_df = watermark.filter_after_watermark(source_df, "stamp", at("2025-01-05"))
    corrupt_files(tmp_path / "0")
    assert collect_sorted_tuples(new_df, "day(stamp)") == [(7,), (8,), (9,)]


def test_merge_reuses_row_count_from_hot_key_detection(
    warehouse, tmp_path, monkeypatch
):
    events = [
        view(key, day, day)
        for day in ("2025-01-15", "2025-02-15")
        for key in (day, "", None)
    ]
    raw = write_raw_zone(warehouse.spark, tmp_path, raw_page_views=events * 2)
    PAGE_VIEWS.run(warehouse, raw.before("2025-02-01"))
    monkeypatch.setattr(type(PAGE_VIEWS.read(warehouse)), "count", None)
    PAGE_VIEWS.run(warehouse, raw)
    staged_rows = collect_sorted_tuples(
        PAGE_VIEWS.read(warehouse), "event_id", "month(_loaded_at)"
    )
    assert staged_rows == [("", 2), ("2025-01-15", 1), ("2025-02-15", 2)]


@pytest.mark.parametrize(
    ("resent", "key_passes"), [(0, 3), (500, 2)], ids=["small", "large"]
)
def test_only_small_reload_scans_keys_for_partition_pruning(
    spark, tmp_path, scans, resent, key_passes
):
    january = "2025-01-15T10:00:00"
    june = "2025-06-15T10:00:00"
    events = [view(str(i), january, january) for i in range(500)]
    events += [view(key, june, june) for key in ("", "", None)]
    lines = [make_event_line(str(i), january) for i in range(resent)]
    lines += [
        make_event_line(""),
        make_event_line("new"),
        make_event_line("new"),
        make_event_line(None),
        make_event_line("cut off")[:-1],
        " ",
    ]
    landing_rows = make_landing_rows("views.jsonl", "2025-07-01", *lines)
    raw = write_raw_zone(
        spark, tmp_path, raw_page_views=events, page_view_lines=landing_rows
    )
    staged_df = page_view_files_forced_reload(spark, raw.folder)
    key_scans = [scan for scan in scans if "ReadSchema: struct<event_id" in scan]
    assert count_scans(key_scans, "/page_views/data/000000001") == key_passes
    expected_months = {str(i): 1 for i in range(500)} | {"": 7, "new": 7}
    assert collect_sorted_tuples(staged_df, "event_id", "month(_loaded_at)") == sorted(
        expected_months.items()
    )
