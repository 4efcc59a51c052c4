"""Audit log of how many rows each scheduled page-view run read and changed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from tidemart.operators.latest import all_not_null_sql, get_latest_per_key
from tidemart.operators.merge import count_merged
from tidemart.operators.spread import KeyCounts, count_keys
from tidemart.plans.build import BuildReport, check_models
from tidemart.plans.models import PendingBatch
from tidemart.plans.project import PAGE_VIEWS
from tidemart.plans.targets import AUDIT
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently, create_small_df
from tidemart.sources.raw import RawZone
from tidemart.staging.page_views import KEY, RANKING, select_valid_page_views
from tidemart.storage.buckets import BucketSpec
from tidemart.storage.table import Table

_COPIES = "_copies"

# The materialized events are already deduplicated, and the transform preserves their key.
_PARSED_PAGE_VIEWS = replace(
    PAGE_VIEWS,
    source=replace(PAGE_VIEWS.source, holds_json=False),
    transform=lambda df, partitions=None: df.drop(_COPIES),
)

_RUN_LOG_SCHEMA = (
    "run_no int, watermark timestamp_ntz, rows_read bigint, valid_rows bigint,"
    " inserted bigint, updated bigint, unchanged bigint, table_rows bigint"
)


def get_run_log_table(warehouse: Warehouse) -> Table:
    """Return the audit table, which has one row per logged run."""
    return warehouse.table(AUDIT, "page_view_runs")


def _get_previous_row_count(table: Table, run_log: Table) -> int:
    """Return the last logged row count, or recount if the table has been written to since."""
    version_number = table.version().number
    if run_log.version().progress.get(table.path) == version_number:
        return run_log.read().agg(max_by("table_rows", "run_no")).first()[0]
    return table.read().count() if version_number else 0


def _parse_pending_events(
    pending: PendingBatch, buckets: BucketSpec, namespace: str
) -> DataFrame:
    """Parse and deduplicate the pending events, counting the valid rows for each event.

    The result is materialized in scratch space with the same bucketing as the table.
    """
    if PAGE_VIEWS.reduces_in(buckets, pending.rows, pending.counts):
        source_df = buckets.deal(pending.rows.filter(all_not_null_sql([KEY])))
    else:
        source_df = PAGE_VIEWS.spread(pending)
    events_df = get_latest_per_key(
        select_valid_page_views(source_df), [KEY], RANKING, count_as=_COPIES
    )
    return buckets.materialize(events_df, "valid-views", namespace)


def run_page_views_with_log(warehouse: Warehouse, raw: RawZone) -> BuildReport:
    """Load and check the page views table, then append the run's metrics to the run log.

    Payloads are parsed once and reused for both the merge and the metrics. The metrics come from
    separate queries because task metrics double-count retried stages. These queries scan only
    this run's rows and also provide the key counts that the merge needs.
    """
    spark = warehouse.spark
    table = PAGE_VIEWS.table(warehouse)
    run_log = get_run_log_table(warehouse)
    prev_version = table.version()
    pending = PAGE_VIEWS.pending(warehouse, raw)
    buckets = prev_version.buckets or BucketSpec.sized_for(
        pending.rows, [KEY], PAGE_VIEWS.layout
    )
    model = replace(
        _PARSED_PAGE_VIEWS, layout=replace(PAGE_VIEWS.layout, buckets=buckets.count)
    )
    counts, prev_row_count = run_concurrently(
        spark,
        [
            lambda: count_keys(pending.rows, KEY),
            lambda: _get_previous_row_count(table, run_log),
        ],
    )
    events_df = _parse_pending_events(
        pending._replace(counts=counts), buckets, table.namespace
    )
    valid_row_count, event_count = events_df.selectExpr(
        f"coalesce(sum({_COPIES}), 0)", "count(*)"
    ).first()
    model.load(
        warehouse,
        PendingBatch(events_df, pending.watermark, KeyCounts.of_unique(event_count)),
    )
    report, (inserted, updated) = run_concurrently(
        spark,
        [
            lambda: check_models(warehouse, raw, select=PAGE_VIEWS.name),
            lambda: (
                count_merged(table, prev_version)
                if prev_version.folders
                else (event_count, 0)
            ),
        ],
    )

    metrics = (
        inserted,
        updated,
        event_count - inserted - updated,
        prev_row_count + inserted,
    )
    entry = (
        run_log.version().number + 1,
        pending.watermark,
        counts.rows,
        valid_row_count,
        *metrics,
    )
    run_log.append(
        create_small_df(spark, [entry], _RUN_LOG_SCHEMA),
        (table.path, table.version().number),
    )
    return report
