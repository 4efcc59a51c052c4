"""Account-level reports that combine CRM data with product usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
)

from tidemart.functions.deals import is_closed, is_won, sum_money
from tidemart.functions.times import timestamp
from tidemart.governance.tags import get_tags, with_tags
from tidemart.operators.components import connected_components
from tidemart.operators.joins import lookup_join
from tidemart.operators.sequences import as_of_join
from tidemart.storage.scratch import materialize


def summarise_accounts(
    accounts: DataFrame, mart: DataFrame, views: DataFrame, quiet_since: str
) -> DataFrame:
    """Return one row of deal and usage metrics per account.

    ``gone_quiet`` flags accounts with a won deal but no views on or after ``quiet_since``.
    """
    deal_metrics = mart.groupBy("account_id").agg(
        count_if(is_won()).alias("won_deals"),
        sum_money("amount", is_won()).alias("won_amount"),
        count_if(~is_closed()).alias("open_deals"),
        sum_money("weighted_amount", ~is_closed()).alias("open_weighted_amount"),
    )
    usage_metrics = views.groupBy("account_id").agg(
        count("*").alias("views"),
        count_distinct("user_id").alias("users"),
        F.max("event_timestamp").alias("last_seen"),
    )
    is_inactive = isnull("last_seen") | (col("last_seen") < timestamp(quiet_since))
    summaries = (
        accounts.select("account_id", "account_name", "customer_tier")
        .join(deal_metrics, "account_id", "left")
        .join(usage_metrics, "account_id", "left")
        .fillna(0)
        .withColumn("gone_quiet", (col("won_deals") > 0) & is_inactive)
    )
    return with_tags(summaries, get_tags(deal_metrics.schema))


def usage_ahead_of_close(
    mart: DataFrame, views: DataFrame, days: int = 30
) -> DataFrame:
    """Return each closed deal's account usage in the ``days`` days before its close date.

    Before the join, deals are deduplicated by account and close date, and views are pre-aggregated
    to daily totals. The range join uses bins of ``days`` days, so each daily total is compared with
    at most ``2 * days`` close dates, regardless of how many deals the account has.
    """
    closed_deals = mart.filter(is_closed())
    closed_deals = closed_deals.select(
        "opportunity_id", "account_id", "stage_name", "close_date"
    )
    bin_expr = f"floor(unix_date(close_date) / {days})"
    close_dates = closed_deals.select("account_id", "close_date").dropna().distinct()
    close_dates = close_dates.selectExpr(
        "*", f"explode(array({bin_expr} - 1, {bin_expr})) AS block"
    )
    daily_totals = (
        views.groupBy("account_id", expr("date(event_timestamp) AS day"), "module")
        .agg(count("*").alias("views"), F.sum("duration_ms").alias("duration_ms"))
        .selectExpr("*", f"floor(unix_date(day) / {days}) AS block")
    )
    usage = (
        lookup_join(daily_totals, close_dates, ["account_id", "block"], "inner")
        .filter(datediff("close_date", "day").between(1, days))
        .groupBy("account_id", "close_date")
        .agg(
            F.sum("views").alias("views"),
            count_distinct("day").alias("active_days"),
            count_distinct("module").alias("modules"),
            F.sum("duration_ms").alias("duration_ms"),
        )
    )
    measures = ["views", "active_days", "modules", "duration_ms"]
    deals = lookup_join(closed_deals, usage, ["account_id", "close_date"])
    return deals.select(*closed_deals.columns, *measures).fillna(0, measures)


def monthly_usage_by_tier(views: DataFrame, account_history: DataFrame) -> DataFrame:
    """Aggregate monthly usage by the account's customer tier as of each view."""
    tiers = account_history.select("account_id", "valid_from", "customer_tier")
    events = views.select("account_id", "event_timestamp", "user_id")
    events_with_tier = as_of_join(
        events, tiers, ["account_id"], "event_timestamp", "valid_from"
    )
    return events_with_tier.groupBy(
        expr("trunc(date(event_timestamp), 'month') AS month"),
        expr("state IS NOT NULL AS account_known"),
        expr("state.customer_tier AS customer_tier"),
    ).agg(
        count("*").alias("views"),
        count_distinct("account_id").alias("accounts"),
        count_distinct("user_id").alias("users"),
    )


def group_linked_accounts(views: DataFrame) -> DataFrame:
    """Group accounts that share users, directly or transitively, into connected components.

    Each user's accounts are linked to that user's minimum account ID instead of pairwise. This
    gives the same components with one edge per user-account pair, even for high-degree users.
    """
    user_accounts = materialize(
        views.select("user_id", "account_id").distinct(), "account-users"
    )
    known_user_accounts = user_accounts.filter("user_id <> ''")
    user_stats = known_user_accounts.groupBy("user_id").agg(
        F.min("account_id").alias("anchor"), count("*")
    )
    shared_users = user_stats.toDF("user_id", "anchor", "accounts").filter(
        "accounts > 1"
    )
    edges = lookup_join(known_user_accounts, shared_users, ["user_id"], "inner").select(
        "account_id", "anchor"
    )
    components = connected_components(edges).toDF("account_id", "group_id")

    account_groups = (
        user_accounts.select("account_id")
        .distinct()
        .join(components, "account_id", "left")
    )
    account_groups = account_groups.selectExpr(
        "account_id", "coalesce(group_id, account_id) AS group_id"
    )
    non_root_counts = components.groupBy("group_id").count()
    return lookup_join(account_groups, non_root_counts, ["group_id"]).selectExpr(
        "account_id", "group_id", "1 + coalesce(count, 0) AS group_size"
    )
