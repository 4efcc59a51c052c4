"""Data quality jobs: check results, failure details and page-view log audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.jobs.inputs import page_view_log, staged_views
from tidemart.operators.stack import union_with_label
from tidemart.plans.build import build
from tidemart.plans.strict import build_page_views_strict
from tidemart.plans.targets import AUDIT
from tidemart.plans.warehouse import Warehouse
from tidemart.quality import loads, payloads, sources
from tidemart.quality.checks import RESULT_SCHEMA
from tidemart.session import create_small_df
from tidemart.sources.raw import (
    ACCOUNT_SYNCS,
    OPPORTUNITY_SYNCS,
    RAW_ACCOUNTS,
    RAW_OPPORTUNITIES,
    RAW_PAGE_VIEWS,
    RawZone,
)
from tidemart.staging.opportunities import stage_opportunities


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the project and write the results of its fifteen data quality checks."""
    warehouse = Warehouse.fresh(spark)
    report = build(warehouse, RawZone(spark, data_dir))
    table = warehouse.table(AUDIT, "check_results")
    table.replace(create_small_df(spark, report.checks, RESULT_SCHEMA))
    return table.read()


def check_not_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and blank values in every column of the raw tables."""
    raw = RawZone(spark, data_dir)
    tables = (
        RAW_ACCOUNTS,
        ACCOUNT_SYNCS,
        RAW_OPPORTUNITIES,
        OPPORTUNITY_SYNCS,
        RAW_PAGE_VIEWS,
    )
    return union_with_label(
        "table_name",
        {t.name: sources.count_missing_values(raw.read(t)) for t in tables},
    )


def check_unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the CRM snapshots, distinguishing exact duplicates from conflicts."""
    raw = RawZone(spark, data_dir)
    table_keys = ((RAW_ACCOUNTS, "account_id"), (RAW_OPPORTUNITIES, "opportunity_id"))
    return union_with_label(
        "table_name",
        {
            table.name: sources.repeated_keys(raw.read(table), key)
            for table, key in table_keys
        },
    )


def check_relationship_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account IDs in staged deals or page views that are missing from the account table."""
    raw = RawZone(spark, data_dir)
    child_dfs = {
        "opportunities": stage_opportunities(raw.read(RAW_OPPORTUNITIES)).select(
            "account_id"
        ),
        "page_views": staged_views(spark, data_dir, "account_id"),
    }
    # Every populated ID in the snapshot is staged, so there is no need to select its latest row.
    account_ids_df = raw.read(RAW_ACCOUNTS).select("account_id").distinct()
    return sources.find_unknown_accounts(
        union_with_label("table_name", child_dfs),
        account_ids_df,
        raw.read(ACCOUNT_SYNCS),
    )


def check_accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deal stages outside the five accepted values. The mart gives them the default weight."""
    deals_df = stage_opportunities(RawZone(spark, data_dir).read(RAW_OPPORTUNITIES))
    return sources.find_invalid_stages(deals_df)


def label_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how manually entered industry, tier and stage labels are normalized."""
    raw = RawZone(spark, data_dir)
    account_labels_df = sources.profile_label_variants(
        raw.read(RAW_ACCOUNTS), ["industry", "customer_tier"]
    )
    return account_labels_df.union(
        sources.profile_label_variants(raw.read(RAW_OPPORTUNITIES), ["stage_name"])
    )


def page_views_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine log rows that violate the event contract, each with its rejection reason."""
    quarantine = Warehouse.fresh(spark).quarantine
    quarantine.replace(payloads.find_rejected_views(page_view_log(spark, data_dir)))
    return quarantine.read()


def page_views_strict_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-integer durations and build the page-view table only if there are none."""
    return build_page_views_strict(Warehouse.fresh(spark), RawZone(spark, data_dir))


def page_views_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate events, their occurrence counts and whether the duplicates conflict."""
    return loads.find_duplicate_events(RawZone(spark, data_dir).read(RAW_PAGE_VIEWS))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file load's row count against its invalid, superseded and retained rows."""
    return loads.reconcile_loads(page_view_log(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile page-view load latency, which indicates how far back results can still change."""
    return loads.measure_load_latency(RawZone(spark, data_dir).read(RAW_PAGE_VIEWS))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed payload keys and types, and when each was first and last seen."""
    return payloads.profile_payload_fields(page_view_log(spark, data_dir))
