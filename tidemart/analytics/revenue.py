"""Reports on a snapshot of the revenue mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from tidemart.functions.deals import is_closed, is_won, sum_money
from tidemart.governance.tags import AMOUNT, tagged


def territory_totals(mart: DataFrame) -> DataFrame:
    """Aggregate deal count, account count, won amount and open forecast by billing state."""
    return mart.groupBy("billing_state").agg(
        count("*").alias("deals"),
        count_distinct("account_id").alias("accounts"),
        sum_money("amount", is_won()).alias("won_amount"),
        sum_money("weighted_amount", ~is_closed()).alias("open_weighted_amount"),
    )


def forecast_totals(mart: DataFrame) -> DataFrame:
    """Cube the forecast by close month and stage bucket; ``level`` names the grouping set."""
    deals = mart.selectExpr(
        "trunc(close_date, 'month') AS close_month",
        "pipeline_stage_bucket AS bucket",
        "amount",
        "weighted_amount",
    )
    totals = deals.cube("close_month", "bucket").agg(
        expr(
            "array('month_bucket', 'month', 'bucket', 'total')[int(grouping_id())] AS level"
        ),
        count("*").alias("deals"),
        count_if(isnull("amount")).alias("unpriced_deals"),
        sum_money("amount").alias("amount"),
        sum_money("weighted_amount").alias("weighted_amount"),
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def segment_win_rates(mart: DataFrame) -> DataFrame:
    """Compute win rate, won amount and median days to win per industry and customer tier.

    The exact median is computed from a histogram of days to close, which avoids collecting each
    group's deals.
    """
    segment_cols = ["industry", "customer_tier"]
    histogram = (
        mart.filter(is_closed())
        .groupBy(*segment_cols, "days_to_close")
        .agg(
            count_if(is_won()).alias("won_deals"),
            count("*").alias("deals"),
            sum_money("amount", is_won()).alias("amount"),
        )
    )
    return histogram.groupBy(*segment_cols).agg(
        expr("sum(won_deals) AS won"),
        expr("sum(deals - won_deals) AS lost"),
        expr("sum(won_deals) / sum(deals) AS win_rate"),
        sum_money("amount").alias("won_amount"),
        expr("percentile(days_to_close, 0.5, won_deals) AS median_days_to_win"),
    )


def top_owners(mart: DataFrame, places: int = 10) -> DataFrame:
    """Return the top owners by won revenue in each quarter. Ties share a rank."""
    totals = (
        mart.filter(is_won())
        .filter("owner_id IS NOT NULL AND close_date IS NOT NULL")
        .groupBy(trunc("close_date", "quarter").alias("quarter_start"), "owner_id")
        .agg(count("*").alias("won_deals"), sum_money("amount").alias("won_amount"))
    )
    rank_window = Window.partitionBy("quarter_start").orderBy(desc("won_amount"))
    rank = tagged(F.rank().over(rank_window), AMOUNT)
    return totals.withColumn("position", rank).filter(f"position <= {places}")


def open_deals_by_day(mart: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute end-of-day open deal count, account count and amount over a date range.

    To avoid exploding each deal into one row per open day, a deal contributes a positive delta on
    its open date and a negative delta on its close date. Only the aggregated daily deltas are
    exploded over the date range.
    """
    start, end = lit(start_date), lit(end_date)
    close_date = when(is_closed(), coalesce("close_date", start))
    open_intervals = (
        mart.filter("created_date IS NOT NULL")
        .select(
            "account_id",
            "amount",
            greatest(col("created_date").cast("date"), start).alias("opens"),
            least(close_date, date_add(end, 1)).alias("closes"),
        )
        .filter("opens < closes")
    )
    deltas_by_account = (
        open_intervals.selectExpr(
            "account_id",
            "stack(2, opens, 1, amount, closes, -1, -amount) AS (since, deals, value)",
        )
        .groupBy("account_id", "since")
        .agg(F.sum("deals").alias("deals"), F.sum("value").alias("value"))
    )
    # Each account's window partition has at most one row per day, regardless of its deal count.
    open_deals = F.sum("deals").over(Window.partitionBy("account_id").orderBy("since"))
    account_delta = (open_deals > 0).cast("int") - (open_deals > col("deals")).cast(
        "int"
    )
    daily_deltas = (
        deltas_by_account.withColumn(
            "accounts", when(isnotnull("account_id"), account_delta)
        )
        .groupBy("since")
        .agg(*(F.sum(name).alias(name) for name in ("deals", "accounts", "value")))
    )
    date_spine_seed = mart.sparkSession.range(0, 1, 1, 1).select(start.alias("since"))
    return (
        daily_deltas.unionByName(date_spine_seed, allowMissingColumns=True)
        .withColumn("ahead", explode(sequence(lit(0), datediff(end, "since"))))
        .filter(col("since") <= end)
        .groupBy(date_add("since", "ahead").alias("day"))
        .agg(
            expr("coalesce(sum(deals), 0) AS open_deals"),
            expr("coalesce(sum(accounts), 0) AS open_accounts"),
            sum_money("value").alias("open_amount"),
        )
    )
