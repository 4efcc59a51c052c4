"""Jobs that ingest pending telemetry files into the page-view log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.plans.build import build
from tidemart.plans.project import PAGE_VIEWS
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.landing import ingest_files, initialize_log
from tidemart.sources.raw import PAGE_VIEW_LINES, RawZone
from tidemart.sources.replay import write_landing_files


def _prepare_landing(warehouse: Warehouse, raw: RawZone) -> str:
    """Initialize the warehouse's log and return a landing directory with the pending files."""
    landing_dir, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: write_landing_files(raw.read(PAGE_VIEW_LINES)),
            lambda: initialize_log(warehouse.log, raw),
        ],
    )
    return landing_dir


def page_view_files_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending files twice and return the appended rows. The second run is a no-op."""
    warehouse = Warehouse.fresh(spark)
    landing_dir = _prepare_landing(warehouse, RawZone(spark, data_dir))
    return ingest_files(warehouse.log, landing_dir).union(
        ingest_files(warehouse.log, landing_dir)
    )


def page_view_files_forced_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force-load every delivered file into the log, then deduplicate in an incremental run."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    landing_dir, _ = run_concurrently(
        spark,
        [
            lambda: _prepare_landing(warehouse, raw),
            lambda: PAGE_VIEWS.run(warehouse, raw),
        ],
    )
    ingest_files(warehouse.log, landing_dir, force=True)
    build(warehouse, raw.with_log(warehouse.log), select=PAGE_VIEWS.name)
    return PAGE_VIEWS.read(warehouse)
