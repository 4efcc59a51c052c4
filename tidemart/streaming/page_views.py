"""Streaming upserts into staged page views. Checkpoints replace the batch high-water mark."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidemart.operators.merge import ranks_higher
from tidemart.plans.models import IncrementalModel
from tidemart.plans.project import PAGE_VIEWS
from tidemart.plans.warehouse import Warehouse
from tidemart.quality.payloads import find_rejected_views
from tidemart.session import run_concurrently
from tidemart.sources.landing import parse_log_rows
from tidemart.sources.raw import LOADED_AT
from tidemart.staging.page_views import RANKING
from tidemart.storage.periods import with_day_partition
from tidemart.streaming.runner import for_each_batch

# Keeps each event's highest-ranking row, so the table matches a full refresh in any arrival order.
ORDER_INDEPENDENT_PAGE_VIEWS = replace(PAGE_VIEWS, replace_when=ranks_higher(RANKING))


def merge_log_stream(
    log_df: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    model: IncrementalModel = PAGE_VIEWS,
) -> DataStreamWriter:
    """Merge each micro-batch of log rows idempotently, using the scheduled job's logic."""
    model.table(warehouse).create_if_absent(model.transform(log_df).schema)
    return for_each_batch(
        log_df, checkpoint, lambda batch_df, _: model.merge(warehouse, batch_df)
    )


def ingest_line_stream(
    lines: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Ingest telemetry lines into the log and route them to staging or quarantine."""
    log_df = parse_log_rows(lines)
    PAGE_VIEWS.table(warehouse).create_if_absent(PAGE_VIEWS.transform(log_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            writes = [
                lambda: warehouse.log.append(
                    with_day_partition(batch_df, LOADED_AT), (checkpoint, batch_id)
                ),
                lambda: warehouse.quarantine.append(
                    find_rejected_views(batch_df), (checkpoint, batch_id)
                ),
                lambda: ORDER_INDEPENDENT_PAGE_VIEWS.merge(warehouse, batch_df),
            ]
            run_concurrently(warehouse.spark, writes)
        finally:
            batch_df.unpersist()

    return for_each_batch(log_df, checkpoint, process_batch)
