"""End-to-end build tests: model selection, quality gates, refreshes, environments and recovery."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.crashes import FailurePoint, crashing
from tests.support import (
    make_account,
    deal,
    make_payload,
    write_raw_zone,
    collect_sorted_tuples,
    view,
)
from tidemart.governance.tags import AMOUNT, ARR, get_tags
from tidemart.jobs.project import incremental_run_gated
from tidemart.plans.build import build, check_models, refresh_modified
from tidemart.plans.deploy import deploy
from tidemart.plans.project import (
    ACCOUNTS,
    CRM_TABLES,
    MODELS,
    OPPORTUNITIES,
    PAGE_VIEWS,
    REVENUE_MART,
)
from tidemart.plans.strict import build_page_views_strict
from tidemart.plans.targets import DEV, MARTS, PREPROD, PROD, get_sandbox_target
from tidemart.plans.warehouse import Warehouse

VALID_RAW_ROWS = {"raw_accounts": [make_account("a")], "raw_opportunities": [deal("d")]}


@pytest.fixture
def raw(spark, tmp_path):
    """Write valid snapshots and syncs that rename the account, delete its deal and add another."""
    return write_raw_zone(
        spark,
        tmp_path,
        **VALID_RAW_ROWS,
        raw_page_views=[view("e")],
        account_syncs=[make_account("a", "2025-04-01", account_name="Renamed")],
        opportunity_syncs=[
            deal("d", "2025-04-01", is_deleted=True),
            deal("new", "2025-04-01"),
        ],
    )


def built_tables(warehouse):
    return {name for name, model in MODELS.items() if model.table(warehouse).exists()}


def stored_tags(warehouse):
    tags = {
        name: get_tags(model.read(warehouse).schema) for name, model in MODELS.items()
    }
    return {name: column_tags for name, column_tags in tags.items() if column_tags}


def test_clean_build_passes_checks_and_preserves_tags_after_merge(warehouse, raw):
    for zone in (raw, raw.with_syncs()):
        report = build(warehouse, zone)
        assert report.succeeded and len(report.checks) == 15
        assert stored_tags(warehouse) == {
            "opportunities": {"amount": AMOUNT},
            "revops_pipeline": {"amount": AMOUNT, "weighted_amount": AMOUNT},
            "tag_demo": {"revenue_amount": ARR},
        }
    assert sorted(check_models(warehouse, raw).checks) == sorted(report.checks)
    saved_reports = [
        json.loads(path.read_text())
        for path in Path(warehouse.root).rglob("_reports/*.json")
    ]
    assert [entry["succeeded"] for entry in saved_reports] == [True] * 3


def test_deleted_opportunity_remains_until_full_refresh(warehouse, raw):
    build(warehouse, raw, CRM_TABLES, checked=False)
    for _ in range(2):
        build(warehouse, raw.with_syncs(), CRM_TABLES, checked=False)
        mart_rows = collect_sorted_tuples(
            REVENUE_MART.read(warehouse), "opportunity_id", "account_name"
        )
        assert mart_rows == [("d", "Renamed"), ("new", "Renamed")]
    build(warehouse, raw.with_syncs(), CRM_TABLES, full_refresh=True, checked=False)
    assert collect_sorted_tuples(REVENUE_MART.read(warehouse), "opportunity_id") == [
        ("new",)
    ]


def test_backdated_correction_is_applied_by_merge_but_not_full_refresh(
    warehouse, tmp_path
):
    events = [
        view("corrected", "2025-03-02", "2025-03-03"),
        view("corrected", "2025-03-01", "2025-03-04"),
        view("sent again", "2025-03-02", "2025-03-03"),
        view("sent again", "2025-03-02", "2025-03-04"),
    ]
    raw = write_raw_zone(warehouse.spark, tmp_path, raw_page_views=events)
    columns = ("event_id", "day(event_timestamp)", "day(_loaded_at)")
    PAGE_VIEWS.run(warehouse, raw.before("2025-03-04"))
    PAGE_VIEWS.run(warehouse, raw)
    assert collect_sorted_tuples(PAGE_VIEWS.read(warehouse), *columns) == [
        ("corrected", 1, 4),
        ("sent again", 2, 3),
    ]
    PAGE_VIEWS.run(warehouse, raw, full_refresh=True)
    assert collect_sorted_tuples(PAGE_VIEWS.read(warehouse), *columns) == [
        ("corrected", 2, 3),
        ("sent again", 2, 4),
    ]


def test_builds_only_selected_tables_in_dependency_order(warehouse, raw):
    report = build(warehouse, raw, select=" revops_pipeline  opportunities accounts")
    assert report.written == ["accounts", "opportunities", "revops_pipeline"]
    assert built_tables(warehouse) == set(report.written)
    with pytest.raises(ValueError, match="acounts"):
        build(warehouse, raw, select="acounts")


@pytest.mark.parametrize(
    ("faulty", "failed", "skipped"),
    [
        (
            {"raw_accounts": [make_account("a")] * 2},
            [],
            ["accounts", "revops_pipeline"],
        ),
        (
            {"raw_opportunities": [deal("d", stage_name="discovery")]},
            ["opportunities"],
            ["revops_pipeline"],
        ),
        ({}, [], []),
    ],
)
def test_quality_gates_skip_only_downstream_tables(
    warehouse, tmp_path, faulty, failed, skipped
):
    report = build(
        warehouse,
        write_raw_zone(warehouse.spark, tmp_path, **VALID_RAW_ROWS | faulty),
        gated=True,
    )
    assert report.skipped == skipped
    assert [name for name in MODELS if report.status(name) == "failed"] == failed
    assert built_tables(warehouse) == MODELS.keys() - set(skipped)
    assert report.succeeded == (not faulty)


def test_invalid_sync_keys_block_table_and_mart_until_repaired(spark, tmp_path):
    after_watermark = "2025-04-01"
    before_watermark = "2025-01-01"
    raw = write_raw_zone(
        spark,
        tmp_path,
        raw_accounts=[make_account("a")] * 2,
        raw_opportunities=[deal("d")],
        account_syncs=[
            make_account(None, after_watermark),
            make_account("b", after_watermark),
            make_account("b", before_watermark),
        ],
        opportunity_syncs=[deal("e", after_watermark, account_id="b")] * 2,
    )
    runs_df = incremental_run_gated(spark, raw.folder)
    independent_filter = "table_name IN ('page_views', 'tag_demo')"
    assert (
        collect_sorted_tuples(
            runs_df.filter(independent_filter), "status", "pending_rows"
        )
        == [("ok", None)] * 6
    )
    assert collect_sorted_tuples(runs_df.filter(f"NOT {independent_filter}")) == [
        ("all_repaired", "accounts", 1, 0, 0, "ok", 2),
        ("all_repaired", "opportunities", 0, 0, 0, "ok", 2),
        ("all_repaired", "revops_pipeline", None, None, None, "ok", 2),
        ("as_landed", "accounts", 2, 1, 0, "skipped", 1),
        ("as_landed", "opportunities", 2, 0, 2, "skipped", 1),
        ("as_landed", "revops_pipeline", None, None, None, "skipped", 1),
        ("deals_repaired", "accounts", 2, 1, 0, "skipped", 1),
        ("deals_repaired", "opportunities", 1, 0, 0, "ok", 2),
        ("deals_repaired", "revops_pipeline", None, None, None, "skipped", 1),
    ]


def test_new_revision_counts_as_modified_until_full_refresh(warehouse, raw):
    project = MODELS | {ACCOUNTS.name: replace(ACCOUNTS, revision=2)}
    build(warehouse, raw, checked=False)
    project[ACCOUNTS.name].run(warehouse, raw.with_syncs())
    report = refresh_modified(warehouse, raw, project=project)
    assert report.written == ["accounts", "revops_pipeline"]
    assert refresh_modified(warehouse, raw, project=project).written == []


def test_table_names_by_target():
    assert str(PROD.table_name(MARTS, "t")) == "prod_db.MARTS_REVOPS.t"
    assert str(PREPROD.table_name(None, "t")) == "dev_db.STAGING.t"
    assert (
        str(DEV.table_name(MARTS, "t")) == "dev_db.REVOPS_DEV_SANDBOX.MARTS_REVOPS__t"
    )
    assert (
        str(get_sandbox_target("kim").table_name(None, "t"))
        == "dev_db.REVOPS_DEV_KIM.STAGING__t"
    )
    with pytest.raises(ValueError):
        get_sandbox_target("../STAGING")


def test_sandbox_is_isolated_and_stores_no_amounts_or_tags(spark, raw):
    sandbox = Warehouse.fresh(spark, get_sandbox_target("kim"))
    build(sandbox, raw, checked=False)
    build(sandbox, raw.with_syncs(), CRM_TABLES, checked=False)
    assert [path.name for path in Path(sandbox.root).glob("*/*")] == ["REVOPS_DEV_KIM"]
    assert stored_tags(sandbox) == {}
    assert collect_sorted_tuples(OPPORTUNITIES.read(sandbox), "amount") == [(None,)] * 2


def test_deploy_selects_target_and_sources_by_branch(spark, tmp_path):
    zones = {
        name: write_raw_zone(spark, tmp_path / name, raw_accounts=[make_account(name)])
        for name in ("dev_db", "prod_db")
    }
    root = tmp_path / "warehouse"
    assert deploy("feature/x", str(root), zones) is None and not root.exists()
    for branch, target in (("dev", PREPROD), ("main", PROD)):
        deploy(branch, str(root), zones, select="accounts")
        accounts_df = ACCOUNTS.read(Warehouse(spark, str(root), target))
        assert collect_sorted_tuples(accounts_df, "account_id") == [(target.database,)]


@pytest.mark.parametrize("moment", list(FailurePoint))
def test_interrupted_merge_is_atomic(warehouse, tmp_path, moment):
    events = [view(f"e{day}", loaded=f"2025-03-{day}") for day in range(10, 30)]
    raw = write_raw_zone(warehouse.spark, tmp_path, raw_page_views=events)
    PAGE_VIEWS.run(warehouse, raw.before("2025-03-12"))
    with crashing(PAGE_VIEWS.name, moment):
        PAGE_VIEWS.run(warehouse, raw)

    state = PAGE_VIEWS.read(warehouse).count(), PAGE_VIEWS.watermark(warehouse).day
    assert state == ((20, 29) if moment is FailurePoint.AFTER_WRITING else (2, 11))
    assert bool(PAGE_VIEWS.table(warehouse).unused_folders()) == (
        moment is FailurePoint.WHILE_WRITING
    )
    PAGE_VIEWS.run(warehouse, raw)
    assert collect_sorted_tuples(PAGE_VIEWS.read(warehouse), "event_id") == [
        (row["event_id"],) for row in events
    ]


@pytest.mark.parametrize(("duration", "is_built"), [(12, True), ("12ms", False)])
def test_strict_build_requires_lossless_duration_cast(
    warehouse, tmp_path, duration, is_built
):
    events = [view("e", payload=make_payload(duration_ms=duration))]
    raw = write_raw_zone(warehouse.spark, tmp_path, raw_page_views=events)
    assert build_page_views_strict(warehouse, raw).isEmpty() == is_built
    assert PAGE_VIEWS.table(warehouse).exists() == is_built
