"""Merge jobs covering schema evolution, deletes, late-arriving rows and key validation."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemart.jobs.inputs import SECOND_RUN_DAY
from tidemart.operators.joins import lookup_join_parts
from tidemart.operators.merge import InvalidBatchError, merge_strict, ranks_higher
from tidemart.operators.stack import union_with_label
from tidemart.plans.models import Model
from tidemart.plans.project import ACCOUNTS, OPPORTUNITIES, PAGE_VIEWS
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.raw import SYNCED_AT, RawZone
from tidemart.staging import page_views
from tidemart.staging.accounts import clean_accounts, stage_accounts
from tidemart.staging.opportunities import (
    stage_opportunities,
    stage_opportunities_and_deletes,
)


def _merge_with_changed_model(
    model: Model, changed_model: Model, raw: RawZone
) -> DataFrame:
    """Build a table with ``model``, then merge the syncs with ``changed_model``."""
    warehouse = Warehouse.fresh(raw.spark)
    model.run(warehouse, raw)
    changed_model.run(warehouse, raw.with_syncs())
    return changed_model.read(warehouse)


def merge_append_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``lead_source`` to the deal table during a merge, leaving it null in untouched rows."""
    transform = partial(stage_opportunities, extra_columns=["lead_source"])
    evolved_model = replace(OPPORTUNITIES, transform=transform)
    return _merge_with_changed_model(
        OPPORTUNITIES, evolved_model, RawZone(spark, data_dir)
    )


def merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deal syncs, removing soft-deleted deals from the table without a full refresh."""
    model_with_deletes = replace(
        OPPORTUNITIES, transform=stage_opportunities_and_deletes
    )
    return _merge_with_changed_model(
        OPPORTUNITIES, model_with_deletes, RawZone(spark, data_dir)
    )


def merge_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late account rows with a 7-day watermark lookback, never overwriting newer rows."""
    lookback_model = replace(
        ACCOUNTS, lookback=timedelta(days=7), replace_when=ranks_higher([SYNCED_AT])
    )
    return _merge_with_changed_model(ACCOUNTS, lookback_model, RawZone(spark, data_dir))


def payload_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``device`` to page views and compare its values after a merge and a full refresh."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    transform = partial(
        page_views.stage_page_views, columns=[*page_views.COLUMNS, "device"]
    )
    evolved_model = replace(PAGE_VIEWS, transform=transform)
    table = evolved_model.table(warehouse)

    PAGE_VIEWS.run(warehouse, raw.before(SECOND_RUN_DAY))
    evolved_model.run(warehouse, raw)
    merged_parts = [
        part.selectExpr("event_id", "device AS device_after_merge")
        for part in table.parts(table.version())
    ]
    evolved_model.run(warehouse, raw, full_refresh=True)
    refreshed_df = evolved_model.read(warehouse).selectExpr(
        "event_id", "device AS device_after_refresh"
    )
    joined_df = lookup_join_parts(refreshed_df, merged_parts, ["event_id"])
    return joined_df.select("event_id", "device_after_merge", "device_after_refresh")


def merge_duplicate_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict merge of the pending account syncs before and after deduplication."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    ACCOUNTS.run(warehouse, raw)
    table = ACCOUNTS.table(warehouse)
    pending_df = ACCOUNTS.pending(warehouse, raw.with_syncs()).rows

    def try_merge(batch_df: DataFrame) -> DataFrame:
        try:
            audit = merge_strict(table, batch_df, [ACCOUNTS.key])
        except InvalidBatchError as exc:
            audit = exc.audit
        return table.read().selectExpr(
            f"{audit.rows}L AS batch_rows",
            f"{audit.null_key_rows}L AS null_key_rows",
            f"{audit.repeated_keys}L AS repeated_keys",
            f"{audit.clean} AS merged",
            "count(*) AS table_rows",
        )

    batches = {
        "unreduced": clean_accounts(pending_df),
        "reduced": stage_accounts(pending_df),
    }
    return union_with_label(
        "batch_name", {name: try_merge(df) for name, df in batches.items()}
    )
