"""Daily usage summary per account, maintained incrementally from the page-view table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, isnull

from tidemart.operators.compare import diff_snapshots
from tidemart.operators.joins import lookup_join
from tidemart.operators.merge import merge_into
from tidemart.storage.scratch import materialize
from tidemart.storage.table import DELETED_COLUMN, Table, TableVersion

KEY = ["account_id", "day"]
_INPUT_COLUMNS = [
    "event_id",
    "account_id",
    "event_timestamp",
    "user_id",
    "session_id",
    "duration_ms",
]


def _with_day(views: DataFrame) -> DataFrame:
    return views.selectExpr("*", "date(event_timestamp) AS day")


def daily_usage(views: DataFrame) -> DataFrame:
    """Aggregate views, users, sessions and total duration per account and calendar day."""
    return (
        _with_day(views)
        .groupBy(*KEY)
        .agg(
            count("*").alias("views"),
            count_distinct("user_id").alias("users"),
            count_distinct("session_id").alias("sessions"),
            expr("coalesce(sum(duration_ms), 0) AS duration_ms"),
        )
    )


def _find_affected_days(
    page_views: Table, previous_version: TableVersion, current_version: TableVersion
) -> DataFrame:
    """Return the (account, day) keys affected by changes between two table versions.

    A correction that changes an event's account or day affects both its old and new keys.
    """
    previous_views = page_views.read(previous_version).select(_INPUT_COLUMNS)
    if current_version.extends(previous_version):
        new_rows = page_views.written_since(previous_version)
        old_rows = previous_views.join(new_rows, "event_id", "left_semi")
    else:
        changes = materialize(
            diff_snapshots(
                previous_views, page_views.read(current_version), "event_id"
            ),
            "changed",
        )
        new_rows = changes.filter("new IS NOT NULL").select("new.*")
        old_rows = changes.filter("old IS NOT NULL").select("old.*")
    affected_days = (
        _with_day(new_rows).select(*KEY).union(_with_day(old_rows).select(*KEY))
    )
    return materialize(affected_days.distinct(), "touched-days")


def update_daily_usage(summary: Table, page_views: Table) -> None:
    """Build the summary, or recompute only the (account, day) keys changed since its last update.

    Rows with no remaining views are deleted. After a compaction or full refresh of the page views,
    the two snapshots are diffed bucket by bucket; the summary is fully rebuilt only if the earlier
    snapshot has expired. An interrupted update is safe to retry.
    """
    current_version = page_views.version()
    views = page_views.read(current_version)
    last_processed = summary.version().progress.get(page_views.path)
    if last_processed == current_version.number:
        return
    if last_processed and page_views.still_has(
        previous_version := page_views.version(last_processed)
    ):
        affected_days = _find_affected_days(
            page_views, previous_version, current_version
        )
        views = lookup_join(_with_day(views), affected_days, KEY, "left_semi").drop(
            "day"
        )
        changes = affected_days.join(daily_usage(views), KEY, "left")
        merge_into(summary, changes.withColumn(DELETED_COLUMN, isnull("views")), KEY)
    else:
        summary.replace(daily_usage(views), KEY)
    summary.record_progress(page_views.path, current_version.number)
