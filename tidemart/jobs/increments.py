"""Diagnostics for incremental runs: backlog, skipped rows, previews, drift and change feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemart.jobs.inputs import SECOND_RUN_DAY, snapshot_mart, refreshed_mart
from tidemart.operators.compare import build_change_feed
from tidemart.operators.stack import union_with_label
from tidemart.plans.models import IncrementalModel
from tidemart.plans.project import ACCOUNTS, OPPORTUNITIES, PAGE_VIEWS
from tidemart.plans.targets import MARTS
from tidemart.plans.warehouse import Warehouse
from tidemart.quality import increments
from tidemart.session import run_concurrently
from tidemart.sources.raw import RawZone


def _union_table_reports(
    spark: SparkSession,
    models: Sequence[IncrementalModel],
    report: Callable[[IncrementalModel], DataFrame],
) -> DataFrame:
    reports = run_concurrently(spark, [partial(report, model) for model in models])
    return union_with_label(
        "table_name", {model.name: df for model, df in zip(models, reports)}
    )


def high_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staging table's high watermark and pending row count after an initial build."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)

    def report_backlog(model: IncrementalModel) -> DataFrame:
        model.run(warehouse, raw.before(SECOND_RUN_DAY))
        feed_df = raw.with_syncs().feed(model.source)
        return increments.measure_backlog(
            feed_df, model.stamp, model.watermark(warehouse)
        )

    return _union_table_reports(
        spark, (ACCOUNTS, OPPORTUNITIES, PAGE_VIEWS), report_backlog
    )


def watermark_skipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CRM sync rows skipped by the watermark and whether newer rows supersede them."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)

    def report_skipped_rows(model: IncrementalModel) -> DataFrame:
        model.run(warehouse, raw)
        pending = model.pending(warehouse, raw.with_syncs())
        model.load(warehouse, pending)
        feed_df = raw.with_syncs().feed(model.source)
        target_df = model.read(warehouse)
        return increments.find_skipped_rows(
            feed_df, pending.watermark, target_df, model.key, model.stamp
        )

    return _union_table_reports(spark, (ACCOUNTS, OPPORTUNITIES), report_skipped_rows)


def page_views_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the second page-view run, classifying events as new, changed or unchanged."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    PAGE_VIEWS.run(warehouse, raw.before(SECOND_RUN_DAY))
    batch_df = PAGE_VIEWS.transform(
        PAGE_VIEWS.spread(PAGE_VIEWS.pending(warehouse, raw))
    )
    return increments.preview_page_view_merge(batch_df, PAGE_VIEWS.read(warehouse))


def _build_incremental_and_full(
    model: IncrementalModel, raw: RawZone
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse.fresh(raw.spark)
    model.run(warehouse, raw.before(SECOND_RUN_DAY))
    model.run(warehouse, raw.with_syncs())
    return model.read(warehouse), model.transform(
        raw.with_syncs().history(model.source)
    )


def page_views_refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that differ between the incrementally loaded table and a full refresh."""
    return increments.find_page_view_drift(
        *_build_incremental_and_full(PAGE_VIEWS, RawZone(spark, data_dir))
    )


def opportunities_refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals left incorrect by an incremental run, indicating that a full refresh is due."""
    incremental_df, full_refresh_df = _build_incremental_and_full(
        OPPORTUNITIES, RawZone(spark, data_dir)
    )
    return increments.find_opportunity_drift(incremental_df, full_refresh_df)


def revenue_mart_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full refresh's mart inserts, updates and deletes as a change feed for consumers."""
    old_df = snapshot_mart(spark, data_dir)
    new_df = refreshed_mart(spark, data_dir)
    table = Warehouse.fresh(spark).table(MARTS, "revenue_changes")
    table.replace(build_change_feed(old_df, new_df, OPPORTUNITIES.key))
    return table.read()
