"""Product usage reports for accounts and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.analytics import accounts, daily_usage, engagement, sessions, sketches
from tidemart.analytics.history import account_versions
from tidemart.jobs.inputs import (
    SECOND_RUN_DAY,
    snapshot_mart,
    refreshed_mart,
    staged_views,
)
from tidemart.plans.project import PAGE_VIEWS
from tidemart.plans.targets import MARTS
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.raw import RAW_ACCOUNTS, RawZone
from tidemart.staging.accounts import stage_accounts

_SESSION_VIEW_COLUMNS = (*sessions.SESSION_KEY, *sessions.VIEW_ORDER, "page_name")


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise deals and usage per account, flagging customers inactive since June 2025."""
    return accounts.summarise_accounts(
        stage_accounts(RawZone(spark, data_dir).read(RAW_ACCOUNTS)),
        snapshot_mart(spark, data_dir),
        staged_views(spark, data_dir, "account_id", "user_id", "event_timestamp"),
        quiet_since="2025-06-01",
    )


def usage_before_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account usage for each closed deal over the 30 days before it closed."""
    views = staged_views(
        spark, data_dir, "account_id", "event_timestamp", "module", "duration_ms"
    )
    return accounts.usage_ahead_of_close(
        refreshed_mart(spark, data_dir), views, days=30
    )


def usage_by_tier_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly usage by customer tier as of each page view's event time."""
    views = staged_views(spark, data_dir, "account_id", "user_id", "event_timestamp")
    versions = account_versions(
        RawZone(spark, data_dir).with_syncs().history(RAW_ACCOUNTS)
    )
    return accounts.monthly_usage_by_tier(views, versions)


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share users, to identify related or duplicate customers."""
    return accounts.group_linked_accounts(
        staged_views(spark, data_dir, "account_id", "user_id")
    )


def daily_account_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily usage table after the first page-view run and update it after the second."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    usage_table = warehouse.table(MARTS, "daily_account_usage")
    views_table = PAGE_VIEWS.table(warehouse)
    for raw_snapshot in (raw.before(SECOND_RUN_DAY), raw):
        PAGE_VIEWS.run(warehouse, raw_snapshot)
        daily_usage.update_daily_usage(usage_table, views_table)
    return usage_table.read()


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its time span, entry page and exit page."""
    views = staged_views(
        spark, data_dir, *_SESSION_VIEW_COLUMNS, "user_id", "duration_ms"
    )
    return sessions.summarise_sessions(views)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct page-to-page transitions."""
    return sessions.count_page_transitions(
        staged_views(spark, data_dir, *_SESSION_VIEW_COLUMNS)
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by their centrality in the page transition graph."""
    return sessions.rank_pages(page_transitions(spark, data_dir), steps=20)


def module_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each stage of the view, edit and submit funnel, per module."""
    return sessions.edit_funnel(
        staged_views(spark, data_dir, *_SESSION_VIEW_COLUMNS, "module")
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-, 7- and 28-day active user counts for every day with traffic."""
    return engagement.active_users(
        staged_views(spark, data_dir, "user_id", "event_timestamp")
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates by week for each weekly cohort of new users."""
    return engagement.cohort_retention(
        staged_views(spark, data_dir, "user_id", "event_timestamp")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store user sketches per day and module, then estimate monthly active users from them."""
    table = Warehouse.fresh(spark).table(MARTS, "daily_user_sketches")
    views = staged_views(spark, data_dir, "user_id", "event_timestamp", "module")
    table.replace(sketches.daily_user_sketches(views))
    return sketches.monthly_users(table.read())


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail view durations per module and browser."""
    views = staged_views(spark, data_dir, "module", "browser", "duration_ms")
    return sketches.duration_percentiles(views)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, users and sessions with at least 0.5% of all page views."""
    columns = ("account_id", "user_id", "session_id")
    return sketches.frequent_values(
        staged_views(spark, data_dir, *columns), columns, share=0.005
    )
