"""Tests for the physical plan properties that determine performance at scale."""

import pytest

from tests.support import get_executed_plan, corrupt_files
from tidemart.jobs.catalog import JOBS
from tidemart.operators.joins import lookup_join
from tidemart.operators.spread import repartition_if_small
from tidemart.plans.project import PAGE_VIEWS
from tidemart.session import overridden
from tidemart.sources.raw import (
    ACCOUNT_SYNCS,
    OPPORTUNITY_SYNCS,
    RAW_ACCOUNTS,
    RAW_PAGE_VIEWS,
    RawZone,
)
from tidemart.staging.accounts import stage_accounts
from tidemart.staging.page_views import stage_page_views
from tidemart.storage.scratch import materialize
from tidemart.storage.table import Table
from tidemart.streaming.revenue import StreamingRevenueMart


@pytest.fixture
def raw(spark, sample_data):
    return RawZone(spark, str(sample_data / "sf0.001"))


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so queries are planned as they would be for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with overridden(spark, settings):
        yield


def test_account_staging_prunes_restricted_arr_column(raw):
    assert (
        "arr"
        not in get_executed_plan(stage_accounts(raw.read(RAW_ACCOUNTS))).split(
            "ReadSchema"
        )[1]
    )


def test_page_views_are_parsed_once_and_partially_aggregated_before_single_shuffle(raw):
    plan = get_executed_plan(
        stage_page_views(raw.read(RAW_PAGE_VIEWS), ["user_id", "page_name"])
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "partial_max" in before_shuffle and "payload" not in after_shuffle
    main_branch, fractional_branch = plan.split("RLIKE(lambda", 1)
    assert main_branch.count("from_json") == fractional_branch.count("from_json") == 1
    assert "IsNotNull(event_id)" in plan


def test_session_summary_scans_log_once(spark, raw):
    sessions_df = JOBS["session_summary"](spark, raw.folder)
    sessions_df.collect()
    assert (
        get_executed_plan(sessions_df).split("Initial Plan")[0].count("FileScan") == 1
    )


def test_merge_does_not_shuffle_or_sort_target_table(warehouse, raw, monkeypatch):
    PAGE_VIEWS.run(warehouse, raw.before("2025-04-01"))
    PAGE_VIEWS.run(warehouse, raw.before("2025-06-01"))
    plans = []
    monkeypatch.setattr(
        Table, "upsert", lambda _, df: plans.append(get_executed_plan(df))
    )
    PAGE_VIEWS.run(warehouse, raw)
    assert plans[0].count("Bucketed: true") == 3
    assert plans[0].count("Exchange") == 1
    assert "SortMergeJoin" not in plans[0]


def test_merge_reads_full_rows_only_from_partitions_with_matching_keys(warehouse, raw):
    PAGE_VIEWS.run(warehouse, raw)
    table = PAGE_VIEWS.table(warehouse)
    keys_df = materialize(table.read().filter("month(_loaded_at) = 2").limit(3), "keys")
    [pruned_df] = table.parts(table.version(), near=keys_df)
    corrupt_files(table.path, "*=2025-0[!26]-*/*.parquet")
    assert {row["_loaded_at"].month for row in pruned_df.collect()} == {2}
    assert PAGE_VIEWS.watermark(warehouse).month == 6


def test_count_by_key_on_merged_table_avoids_shuffle(warehouse, raw):
    for cutoff in ("2025-04-01", "2025-06-01", None):
        PAGE_VIEWS.run(warehouse, raw.before(cutoff))
    assert "Exchange" not in get_executed_plan(
        PAGE_VIEWS.read(warehouse).groupBy("event_id").count()
    )


def shuffled_scans(plan, feeds_shuffle=False):
    """Yield the read schema of each stored-table scan shuffled before any semi-join filters it."""
    node_text = plan.simpleString(1000)
    feeds_shuffle = node_text.startswith("Exchange") or (
        feeds_shuffle and "LeftSemi" not in node_text
    )
    if feeds_shuffle and "/newest_" in node_text:
        yield node_text.split("ReadSchema")[1]
    for i in range(plan.children().size()):
        yield from shuffled_scans(plan.children().apply(i), feeds_shuffle)


def test_sync_batch_does_not_shuffle_unfiltered_wide_rows(spark, warehouse, raw):
    mart = StreamingRevenueMart(warehouse)
    sync_dfs = (raw.read(ACCOUNT_SYNCS), raw.read(OPPORTUNITY_SYNCS))
    mart.initialise(raw)
    mart.apply(*sync_dfs)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        deals_df = mart.affected_deals(*(df.select(df.columns[0]) for df in sync_dfs))
        changes_df = mart.changes(materialize(deals_df, "deals"))
        plans = [
            df._jdf.queryExecution().executedPlan() for df in (deals_df, changes_df)
        ]
    scans = [scan for plan in plans for scan in shuffled_scans(plan)]
    assert scans and not any(
        "created_date" in scan or "industry" in scan for scan in scans
    )


def test_lookup_join_splits_skewed_partition_when_lookup_side_is_aggregated(spark):
    ids_df = spark.range(0, 60_000, 1, 8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS filler"
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overridden(spark, settings):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_repartitions_only_inputs_that_leave_cores_idle(
    spark, sample_data, raw, tmp_path
):
    single_file_df = RawZone(spark, str(sample_data / "sf0.1")).read(RAW_PAGE_VIEWS)
    single_file_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/many"
    )
    has_idle_cores = spark.sparkContext.defaultParallelism > 1
    assert (
        "RoundRobin" in get_executed_plan(repartition_if_small(single_file_df))
    ) == has_idle_cores
    for df in (raw.read(RAW_PAGE_VIEWS), spark.read.parquet(f"{tmp_path}/many")):
        assert repartition_if_small(df) is df


@pytest.mark.parametrize(
    "name", ["forecast_rollup", "owner_leaderboard", "open_value_by_day"]
)
def test_reports_without_account_columns_do_not_scan_accounts(spark, raw, name):
    assert "raw_accounts" not in get_executed_plan(JOBS[name](spark, raw.folder))


@pytest.mark.parametrize(
    "name",
    [
        "account_overview",
        "forecast_movement",
        "open_value_by_day",
        "opportunity_stage_history",
        "rolling_active_users",
        "session_summary",
        "usage_before_close",
        "usage_by_tier_at_event_time",
        "weekly_retention",
    ],
)
def test_report_plans_avoid_operators_that_scale_poorly(spark, raw, name):
    plan = get_executed_plan(JOBS[name](spark, raw.folder))
    disallowed_operators = (
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "collect_",
        "Python",
    )
    assert [operator for operator in disallowed_operators if operator in plan] == []
