"""Project-level jobs: initial and incremental builds, full refreshes, quality gates and deploys."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit

from tidemart.functions.deals import weighted_amount
from tidemart.governance.tags import get_tags
from tidemart.jobs.inputs import SECOND_RUN_DAY
from tidemart.operators.compare import count_column_differences
from tidemart.operators.stack import union_with_label
from tidemart.plans.build import Project, build, refresh_modified
from tidemart.plans.deploy import MODIFIED, deploy
from tidemart.plans.models import Model
from tidemart.plans.project import (
    ACCOUNTS,
    CRM_TABLES,
    MODELS,
    OPPORTUNITIES,
    REVENUE_MART,
)
from tidemart.plans.repair import RepairedRawZone
from tidemart.plans.targets import DEV, PREPROD, PROD, TARGETS
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently, create_small_df
from tidemart.sources.raw import ACCOUNT_SYNCS, OPPORTUNITY_SYNCS, RawZone
from tidemart.staging.opportunities import stage_opportunities


def _table_stats(model: Model, warehouse: Warehouse) -> DataFrame:
    """Return one row with the stored table's row count and tagged column count."""
    df = model.read(warehouse)
    tag_count = len(get_tags(df.schema))
    return df.selectExpr("count(*) AS row_count", f"{tag_count} AS tagged_columns")


def revenue_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the CRM snapshots, then publish, tag and check the revenue mart."""
    warehouse = Warehouse.fresh(spark)
    build(warehouse, RawZone(spark, data_dir), select=CRM_TABLES)
    return REVENUE_MART.read(warehouse)


def project_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five production tables and report row, tag and check counts for each."""
    warehouse = Warehouse.fresh(spark)
    report = build(warehouse, RawZone(spark, data_dir))

    def summarize(model: Model) -> DataFrame:
        results = report.checks_of(model.name)
        failed_count = sum(not result.passed for result in results)
        return _table_stats(model, warehouse).selectExpr(
            "*", f"{len(results)} AS checks_run", f"{failed_count} AS checks_failed"
        )

    return union_with_label(
        "table_name", {name: summarize(model) for name, model in MODELS.items()}
    )


def project_build_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quality-gated builds on the original sources and on sources with repaired keys."""

    def build_and_summarize(raw: RawZone) -> DataFrame:
        warehouse = Warehouse.fresh(spark)
        report = build(warehouse, raw, gated=True)

        def summarize(model: Model) -> DataFrame:
            status_expr = f"'{report.status(model.name)}' AS status"
            if model.name in report.skipped:
                return spark.sql(f"SELECT {status_expr}, bigint(NULL) AS row_count")
            return model.read(warehouse).selectExpr(
                status_expr, "count(*) AS row_count"
            )

        return union_with_label(
            "table_name", {name: summarize(model) for name, model in MODELS.items()}
        )

    as_landed_df, keys_repaired_df = run_concurrently(
        spark,
        [
            lambda: build_and_summarize(RawZone(spark, data_dir)),
            lambda: build_and_summarize(RepairedRawZone(spark, data_dir)),
        ],
    )
    return union_with_label(
        "run_name", {"as_landed": as_landed_df, "keys_repaired": keys_repaired_df}
    )


def project_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial build followed by an incremental run and return the republished mart."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    build(warehouse, raw.before(SECOND_RUN_DAY), checked=False)
    build(warehouse, raw.with_syncs())
    return REVENUE_MART.read(warehouse)


def _run_gated_build(warehouse: Warehouse, raw: RawZone) -> DataFrame:
    """Run a gated build and report status and pending, failing and total row counts per table."""
    crm_models = (ACCOUNTS, OPPORTUNITIES)
    count_tasks = [
        lambda model=model: model.pending(warehouse, raw).rows.count()
        for model in crm_models
    ]
    pending_counts = run_concurrently(warehouse.spark, count_tasks)
    report = build(warehouse, raw, gated=True)
    pending_stats = {
        model.name: (
            count,
            *(result.failing_rows for result in report.checks_of(model.source.name)),
        )
        for model, count in zip(crm_models, pending_counts)
    }
    row_counts = run_concurrently(
        warehouse.spark, [m.read(warehouse).count for m in MODELS.values()]
    )
    return create_small_df(
        warehouse.spark,
        [
            (
                name,
                *pending_stats.get(name, (None, None, None)),
                report.status(name),
                row_count,
            )
            for name, row_count in zip(MODELS, row_counts)
        ],
        "table_name string, pending_rows bigint, null_key_rows bigint, repeated_key_rows bigint,"
        " status string, row_count bigint",
    )


def incremental_run_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incremental builds gated on sync row checks, before and after each feed is repaired."""
    warehouse = Warehouse.fresh(spark)
    build(warehouse, RawZone(spark, data_dir).before(SECOND_RUN_DAY), checked=False)
    repaired_feeds_by_run = {
        "as_landed": (),
        "deals_repaired": (OPPORTUNITY_SYNCS.name,),
        "all_repaired": (OPPORTUNITY_SYNCS.name, ACCOUNT_SYNCS.name),
    }
    run_reports = {
        name: _run_gated_build(
            warehouse, RepairedRawZone(spark, data_dir, syncs=True, repaired=feeds)
        )
        for name, feeds in repaired_feeds_by_run.items()
    }
    return union_with_label("run_name", run_reports)


def project_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial build followed by a full refresh from all raw data and return the mart."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    build(warehouse, raw, checked=False)
    build(warehouse, raw.with_syncs(), full_refresh=True)
    return REVENUE_MART.read(warehouse)


def selected_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the deals and the mart after an incremental run, leaving accounts unchanged."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    build(warehouse, raw, select=CRM_TABLES, checked=False)
    build(warehouse, raw.with_syncs(), select=CRM_TABLES, checked=False)
    build(
        warehouse,
        raw.with_syncs(),
        select="revops_pipeline opportunities",
        full_refresh=True,
    )
    return REVENUE_MART.read(warehouse)


def modified_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a new revision of the deal model and report whether each table was refreshed."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    build(warehouse, raw, checked=False)
    transform = partial(stage_opportunities, extra_columns=["lead_source"])
    revised = replace(
        OPPORTUNITIES, transform=transform, revision=OPPORTUNITIES.revision + 1
    )
    report = refresh_modified(
        warehouse, raw.with_syncs(), project=MODELS | {revised.name: revised}
    )

    def summarize(model: Model) -> DataFrame:
        return model.read(warehouse).selectExpr(
            f"{model.name in report.written} AS refreshed",
            f"{model.table(warehouse).version().revision} AS revision",
            "count(*) AS row_count",
        )

    return union_with_label(
        "table_name", {name: summarize(model) for name, model in MODELS.items()}
    )


def environment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare merged production tables, column by column, with a fresh pre-production build."""
    prod = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    preprod = replace(prod, target=PREPROD)
    build(prod, raw, select=CRM_TABLES, checked=False)
    build_with_syncs = partial(
        build, raw=raw.with_syncs(), select=CRM_TABLES, checked=False
    )
    run_concurrently(
        spark, [partial(build_with_syncs, prod), partial(build_with_syncs, preprod)]
    )
    join_keys = {
        ACCOUNTS.name: ACCOUNTS.key,
        OPPORTUNITIES.name: OPPORTUNITIES.key,
        REVENUE_MART.name: OPPORTUNITIES.key,
    }
    differences = {
        name: count_column_differences(
            MODELS[name].read(prod), MODELS[name].read(preprod), key
        )
        for name, key in join_keys.items()
    }
    return union_with_label("table_name", differences)


def sandbox_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables in a developer sandbox and return its mart, where amounts are masked."""
    warehouse = Warehouse.fresh(spark, DEV)
    build(warehouse, RawZone(spark, data_dir))
    return REVENUE_MART.read(warehouse)


def deploy_to_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sandbox and deploy both branches under one root, then list each target's tables."""
    sandbox = Warehouse.fresh(spark, DEV)
    raw_zones = {
        target.database: RawZone(spark, data_dir) for target in TARGETS.values()
    }
    run_concurrently(
        spark,
        [
            lambda: build(sandbox, raw_zones[DEV.database]),
            lambda: deploy("dev", sandbox.root, raw_zones),
            lambda: deploy("main", sandbox.root, raw_zones),
        ],
    )

    def summarize(model: Model, warehouse: Warehouse) -> DataFrame:
        qualified_name = warehouse.target.table_name(model.layer, model.name)
        return _table_stats(model, warehouse).select(
            lit(qualified_name.database).alias("database_name"),
            lit(qualified_name.schema).alias("schema_name"),
            lit(qualified_name.table).alias("object_name"),
            "*",
        )

    def list_tables(warehouse: Warehouse) -> DataFrame:
        return union_with_label(
            "table_name", {name: summarize(m, warehouse) for name, m in MODELS.items()}
        )

    warehouses = [Warehouse(spark, sandbox.root, target) for target in TARGETS.values()]
    return union_with_label(
        "target", {w.target.name: list_tables(w) for w in warehouses}
    )


def _with_stricter_stages() -> Project:
    """Revise the project to also trim tabs and NBSPs from stages and down-weight unknown stages."""

    def stage_deals(raw: DataFrame, partitions: int | None = None) -> DataFrame:
        trimmed = btrim("stage_name", lit(" \t\u00a0"))
        return OPPORTUNITIES.transform(raw, partitions=partitions).withColumn(
            "stage_name", trimmed
        )

    def build_reweighted_mart(spark: SparkSession, *inputs: DataFrame) -> DataFrame:
        weighted = weighted_amount(col("amount"), col("stage_name"), Decimal("0.40"))
        return REVENUE_MART.transform(spark, *inputs).withColumn(
            "weighted_amount", weighted
        )

    overrides = (OPPORTUNITIES, stage_deals), (REVENUE_MART, build_reweighted_mart)
    return MODELS | {
        model.name: replace(model, transform=transform, revision=model.revision + 1)
        for model, transform in overrides
    }


def deploy_modified_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a revision to pre-production, then production; return both marts after each step."""
    prod = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    preprod = replace(prod, target=PREPROD)
    raw_zones = {PREPROD.database: raw, PROD.database: raw.with_syncs()}

    def initialize_prod() -> None:
        for zone in (raw.before(SECOND_RUN_DAY), raw.with_syncs()):
            build(prod, zone, checked=False)

    def deploy_and_read_marts(branch: str) -> DataFrame:
        deploy(
            branch,
            prod.root,
            raw_zones,
            scope=MODIFIED,
            project=_with_stricter_stages(),
        )
        return union_with_label(
            "target", {w.target.name: REVENUE_MART.read(w) for w in (preprod, prod)}
        )

    run_concurrently(
        spark, [initialize_prod, partial(build, preprod, raw, checked=False)]
    )
    return union_with_label(
        "branch", {branch: deploy_and_read_marts(branch) for branch in ("dev", "main")}
    )
