"""End-to-end tests for common CLI workflows."""

import json

import pytest

from tests.support import (
    make_account,
    deal,
    make_landing_rows,
    make_df,
    make_event_line,
    write_raw_zone,
    collect_sorted_tuples,
    view,
)
from tidemart import cli
from tidemart.jobs.catalog import JOBS
from tidemart.sources.raw import PAGE_VIEW_LINES
from tidemart.sources.replay import write_landing_files


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session, asserts the exit code and returns stdout."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_command(*args, exit_code=0):
        assert cli.main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def raw(spark, tmp_path):
    tables = {
        "raw_accounts": [make_account("a")],
        "raw_opportunities": [deal("d")],
        "opportunity_syncs": [deal("synced", "2025-04-01")],
        "raw_page_views": [view("logged")],
    }
    return write_raw_zone(spark, tmp_path / "raw", **tables).folder


@pytest.fixture
def prod(tmp_path):
    return "--root", tmp_path / "warehouse", "--target", "prod"


def test_build_then_query_by_role(run, raw, prod):
    report = json.loads(run("build", *prod, "--raw", raw))
    assert set(report["tables"].values()) == {"ok"} and len(report["checks"]) == 15
    query = "SELECT sum(amount) FROM revops_pipeline"
    assert "200.00" in run("sql", *prod, "--role", "analyst", query)
    assert "NULL" in run("sql", *prod, "--role", "reader", query)
    assert json.loads(run("build", *prod, "--raw", raw, "--modified"))["tables"] == {}
    assert run("unused", *prod) == ""
    run("build", *prod, "--raw", raw, "--select", "accounts", "--full-refresh")
    assert "STAGING/accounts/data/000000001-" in run("unused", *prod)


def test_failed_checks_return_nonzero_exit_code(spark, run, prod, tmp_path):
    raw = write_raw_zone(
        spark, tmp_path / "raw", raw_accounts=[make_account("a")] * 2
    ).folder
    options = (*prod, "--raw", raw, "--select", "accounts")
    assert "skipped" in run("build", *options, "--gated", exit_code=1)
    run("build", *options, "--gated", "--repair-keys")
    run("check", *options, exit_code=1)


@pytest.mark.parametrize("command", [["land"], ["stream", "--once"]])
def test_build_combines_landed_files_with_existing_event_log(
    spark, run, raw, prod, tmp_path, command
):
    landing_dir = write_landing_files(
        make_df(
            spark,
            PAGE_VIEW_LINES,
            make_landing_rows("f", "2025-07-01", make_event_line("new")),
        )
    )
    run(*command, *prod, "--raw", raw, "--landing", landing_dir)
    run("build", *prod, "--raw", raw, "--select", "page_views")
    run(
        "sql",
        *prod,
        "--role",
        "reader",
        "--output",
        tmp_path / "ids",
        "FROM page_views SELECT *",
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/ids"), "event_id") == [
        ("logged",),
        ("new",),
    ]


def test_deploy_skips_branches_without_target(run, raw, tmp_path):
    options = ("--root", tmp_path / "root", "--dev-raw", raw, "--prod-raw", raw)
    run("deploy", "--branch", "feature/x", *options)
    run("deploy", "--branch", "dev", *options, "--select", "tag_demo")
    assert [path.name for path in tmp_path.glob("root/*")] == ["dev_db"]


def test_jobs_are_listed_and_run_by_name(run, raw):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(JOBS)
    reader_output = run("run", "forecast_rollup", "--raw", raw)
    assert "Late Stage" in reader_output and ".00" not in reader_output
    assert "100.00" in run("run", "forecast_rollup", "--raw", raw, "--role", "analyst")


def test_deploy_modified_skips_unchanged_tables(run, raw, tmp_path):
    options = (
        "--branch",
        "main",
        "--root",
        tmp_path / "root",
        "--dev-raw",
        raw,
        "--prod-raw",
        raw,
    )
    run("deploy", *options, "--select", "accounts", "page_views", "tag_demo")
    report = json.loads(run("deploy", *options, "--modified"))
    assert list(report["tables"]) == ["opportunities", "revops_pipeline"]


def test_backfill_recovers_rows_loaded_before_watermark(
    spark, run, raw, prod, tmp_path
):
    run("build", *prod, "--raw", raw, "--select", "page_views")
    events = [
        view("recovered", loaded="2025-02-28 23:59"),
        view("outside", loaded="2025-03-01"),
    ]
    backfill_dir = write_raw_zone(
        spark, tmp_path / "later", raw_page_views=events
    ).folder
    run(
        "backfill",
        *prod,
        "--raw",
        backfill_dir,
        "--first-day",
        "2025-02-01",
        "--last-day",
        "2025-02-28",
    )
    output = run("sql", *prod, "--role", "reader", "SELECT event_id FROM page_views")
    assert "logged" in output and "recovered" in output and "outside" not in output
