"""Initial builds and incremental runs of the three staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.jobs.inputs import SECOND_RUN_DAY
from tidemart.plans.build import build
from tidemart.plans.models import Model
from tidemart.plans.project import ACCOUNTS, OPPORTUNITIES, PAGE_VIEWS
from tidemart.plans.run_log import run_page_views_with_log, get_run_log_table
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.raw import RawZone


def _run_initial_build(model: Model, raw: RawZone) -> DataFrame:
    warehouse = Warehouse.fresh(raw.spark)
    build(warehouse, raw, select=model.name)
    return model.read(warehouse)


def _run_initial_and_incremental(model: Model, raw: RawZone) -> DataFrame:
    warehouse = Warehouse.fresh(raw.spark)
    model.run(warehouse, raw.before(SECOND_RUN_DAY))
    build(warehouse, raw.with_syncs(), select=model.name)
    return model.read(warehouse)


def stg_accounts_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check the account table from the CRM snapshot."""
    return _run_initial_build(ACCOUNTS, RawZone(spark, data_dir))


def stg_accounts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account table, then merge the syncs newer than its watermark."""
    return _run_initial_and_incremental(ACCOUNTS, RawZone(spark, data_dir))


def stg_opportunities_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, tag and check the table of non-deleted deals from the CRM snapshot."""
    return _run_initial_build(OPPORTUNITIES, RawZone(spark, data_dir))


def stg_opportunities_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deal table, then merge the non-deleted deals synced after its watermark."""
    return _run_initial_and_incremental(OPPORTUNITIES, RawZone(spark, data_dir))


def stg_page_views_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check the table of valid events from the full log."""
    return _run_initial_build(PAGE_VIEWS, RawZone(spark, data_dir))


def stg_page_views_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page-view table from the older loads, then merge new and changed events."""
    return _run_initial_and_incremental(PAGE_VIEWS, RawZone(spark, data_dir))


def page_views_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log month by month through the first half of 2025, and return the run log."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    for cutoff in (
        "2025-02-01",
        "2025-03-01",
        "2025-04-01",
        "2025-05-01",
        "2025-06-01",
        None,
    ):
        run_page_views_with_log(warehouse, raw.before(cutoff))
    return get_run_log_table(warehouse).read()
