"""Tests for ingesting telemetry files into the log. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from tests.support import (
    at,
    make_landing_rows,
    make_df,
    make_event_line,
    write_raw_zone,
    corrupt_files,
    collect_sorted_tuples,
    view,
)
from tidemart.jobs.catalog import JOBS
from tidemart.plans.project import PAGE_VIEWS
from tidemart.sources import replay
from tidemart.sources.landing import (
    ingest_files,
    parse_log_rows,
    read_deliveries,
    initialize_log,
)
from tidemart.sources.raw import PAGE_VIEW_LINES


def make_landing_dir(spark, *deliveries):
    return replay.write_landing_files(
        make_df(spark, PAGE_VIEW_LINES, sum(deliveries, []))
    )


def test_lines_round_trip_through_landing_files(spark, monkeypatch):
    monkeypatch.setattr(replay, "LINES_PER_PART", 2)
    file_names = [
        "a.jsonl",
        "_hidden",
        ".dot",
        "a/b=c %41+é*",
        "007",
        "",
        "長" * 26,
        "n" * 300,
        "~x",
    ]
    lines = ["é", " x ", "x", "x", "\t"]
    rows = [
        row
        for name in file_names
        for row in make_landing_rows(name, "2025-03-09 02:30:00.5", *lines)
    ]
    result_df = read_deliveries(spark, make_landing_dir(spark, rows))
    columns = ("file_name", "arrived_at", "line")
    assert collect_sorted_tuples(result_df, *columns) == sorted(
        tuple(row[name] for name in columns) for row in rows
    )


def test_ingests_only_first_delivery_per_file_name_unless_forced(spark, table):
    landing_dir = make_landing_dir(
        spark,
        make_landing_rows(
            "f", "2025-07-01", make_event_line("first"), make_event_line("first")
        ),
        make_landing_rows("f", "2025-07-02", make_event_line("second")),
    )
    assert (
        collect_sorted_tuples(ingest_files(table, landing_dir), "event_id")
        == [("first",)] * 2
    )
    assert ingest_files(table, landing_dir).isEmpty()
    reloaded_df = ingest_files(table, landing_dir, force=True, now=at("2025-08-01"))
    assert collect_sorted_tuples(reloaded_df, "_loaded_at") == [(at("2025-08-01"),)] * 3
    assert table.read().count() == 5


def test_malformed_lines_are_retained_with_parseable_fields(spark, table):
    expected = {
        make_event_line("e", "2025-07-01T10:00:00.5Z"): (
            "e",
            at("2025-07-01 10:00:00.5"),
        ),
        make_event_line("e", "2025-02-30T10:00:00"): ("e", None),
        make_event_line("e", "2025-07-01T10:00:00+02:00"): ("e", None),
        make_event_line("e", "2025-07-01"): ("e", None),
        make_event_line(17): (None, at("2025-07-01 10:00")),
        make_event_line("e")[:-1]: (None, None),
        make_event_line("e") + "}": (None, None),
        "\t": (None, None),
    }
    landing_dir = make_landing_dir(
        spark, make_landing_rows("f", "2025-07-01", "", "  ", *expected)
    )
    actual = collect_sorted_tuples(
        ingest_files(table, landing_dir), "payload", "event_id", "event_timestamp"
    )
    assert actual == sorted((line, *fields) for line, fields in expected.items())


def test_empty_landing_directory_ingests_no_rows(table, tmp_path):
    assert ingest_files(table, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        "page_view_files_landing",
        "page_view_files_forced_reload",
        "stream_files_to_staging",
    ],
)
def test_handles_long_file_names_and_byte_order_marks(spark, tmp_path, job):
    file_by_event = {"1": "n" * 300, "2": "長" * 26, "3": "short"}
    bom_line = "\ufeff" + make_event_line("no event")
    lines = [
        row
        for event_id, name in file_by_event.items()
        for row in make_landing_rows(
            name, "2025-07-01", bom_line, make_event_line(event_id)
        )
    ]
    result_df = JOBS[job](
        spark, write_raw_zone(spark, tmp_path, page_view_lines=lines).folder
    )
    result_df = result_df.withColumnRenamed("_filename", "_source_file").filter(
        "event_id IS NOT NULL"
    )
    assert (
        dict(collect_sorted_tuples(result_df, "event_id", "_source_file"))
        == file_by_event
    )


def test_incremental_load_does_not_read_log_or_old_landing_partitions(spark, table):
    landing_dir = make_landing_dir(
        spark,
        make_landing_rows("blank", "2025-07-01", " "),
        make_landing_rows("f", "2025-07-05", make_event_line("1")),
    )
    assert ingest_files(table, landing_dir).count() == 1
    corrupt_files(table.path)
    for day, name in (("01", "misplaced"), ("05", "late"), ("06", "blank")):
        partition_dir = Path(
            landing_dir, f"arrived_at=2025-07-{day} 00%3A00%3A00", f"file_name={name}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "part").write_text(make_event_line(name))
    assert collect_sorted_tuples(ingest_files(table, landing_dir), "_filename") == [
        ("late",)
    ]


def test_files_in_log_but_missing_from_ledger_are_not_reingested(spark, table):
    ingest_files(
        table,
        make_landing_dir(
            spark, make_landing_rows("f", "2025-07-01", make_event_line("1"))
        ),
    )
    landing_dir = make_landing_dir(
        spark, make_landing_rows("g" * 300, "2025-07-02", make_event_line("2"))
    )
    table.append(parse_log_rows(read_deliveries(spark, landing_dir)))
    assert ingest_files(table, landing_dir).isEmpty()


def test_small_batch_does_not_read_old_log_files(spark, warehouse, tmp_path):
    existing_views = [
        view("old", "2025-01-01", "2025-01-02"),
        view("recent", "2025-06-01", "2025-06-02"),
    ]
    raw = write_raw_zone(spark, tmp_path, raw_page_views=existing_views).with_log(
        warehouse.log
    )
    initialize_log(warehouse.log, raw)
    PAGE_VIEWS.run(warehouse, raw)
    ingest_files(
        warehouse.log,
        make_landing_dir(
            spark, make_landing_rows("f", "2025-07-01", make_event_line("old"))
        ),
    )
    corrupt_files(warehouse.log.path, "*=2025-01-31/*.parquet")
    PAGE_VIEWS.run(warehouse, raw)
    staged_rows = collect_sorted_tuples(
        PAGE_VIEWS.read(warehouse), "event_id", "month(event_timestamp)"
    )
    assert staged_rows == [("old", 7), ("recent", 6)]
