"""Backfill the page views table for load dates earlier than the watermark."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tidemart.operators.merge import (
    INSERT,
    UPDATE,
    classify_merge_actions,
    ranks_higher,
)
from tidemart.operators.spread import repartition_if_small
from tidemart.operators.watermark import filter_after_watermark
from tidemart.plans.project import PAGE_VIEWS
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.raw import LOADED_AT, RawZone
from tidemart.staging.page_views import KEY, RANKING
from tidemart.storage.scratch import materialize


def backfill_days(
    warehouse: Warehouse, raw: RawZone, start_date: date, end_date: date
) -> DataFrame:
    """Merge log rows loaded in the inclusive date range and return each event's ``action``.

    An event is ``inserted`` if it is new and ``reloaded`` if its existing row was loaded within
    the range. Any other existing row is ``replaced`` if a full build would rank the incoming row
    higher, and ``kept`` otherwise. The backfill is idempotent.
    """
    if start_date > end_date:
        raise ValueError("the first day lies after the last")

    def in_date_range(timestamp_col: str) -> Column:
        return col(timestamp_col).cast("date").between(start_date, end_date)

    table = PAGE_VIEWS.table(warehouse)
    start = datetime.combine(start_date, time.min)
    log_df = filter_after_watermark(
        raw.read(PAGE_VIEWS.source), LOADED_AT, start, lookback=timedelta(0)
    )
    batch_df = PAGE_VIEWS.transform(
        repartition_if_small(log_df.filter(in_date_range(LOADED_AT)), bunched=True)
    )
    action = (
        when(col("_action") == INSERT, "inserted")
        .when(in_date_range(f"stored.{LOADED_AT}"), "reloaded")
        .when(col("_action") == UPDATE, "replaced")
        .otherwise("kept")
    )
    classified_df = classify_merge_actions(
        batch_df, table.read(), [KEY], ranks_higher(RANKING)
    )
    actions_df = materialize(
        classified_df.select("incoming.*", action.alias("action")), "backfill"
    )
    table.upsert(actions_df.filter("action <> 'kept'").drop("action"))
    return actions_df.select(KEY, "action")
