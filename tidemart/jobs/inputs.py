"""Shared job inputs, derived from the raw tables without being materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.governance.tags import with_tags
from tidemart.marts import revenue
from tidemart.operators.spread import repartition_if_small
from tidemart.sources.raw import (
    RAW_ACCOUNTS,
    RAW_OPPORTUNITIES,
    RAW_PAGE_VIEWS,
    RawZone,
)
from tidemart.staging.accounts import stage_accounts
from tidemart.staging.opportunities import stage_opportunities
from tidemart.staging.page_views import stage_page_views

# Cutoff for jobs that process the page-view log in two runs: the first reads rows loaded before it.
SECOND_RUN_DAY = "2025-06-01"


def page_view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw page-view log, repartitioning if needed to parse payloads in parallel."""
    return repartition_if_small(RawZone(spark, data_dir).read(RAW_PAGE_VIEWS))


def staged_views(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the requested columns of the staged page views."""
    return stage_page_views(page_view_log(spark, data_dir), columns)


def _build_mart(raw: RawZone) -> DataFrame:
    deals_df = stage_opportunities(raw.history(RAW_OPPORTUNITIES))
    mart_df = revenue.build_revenue_mart(
        deals_df, stage_accounts(raw.history(RAW_ACCOUNTS))
    )
    return with_tags(mart_df, revenue.TAGS)


def snapshot_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue mart as of the CRM snapshots."""
    return _build_mart(RawZone(spark, data_dir))


def refreshed_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully refreshed revenue mart, including all syncs."""
    return _build_mart(RawZone(spark, data_dir).with_syncs())
