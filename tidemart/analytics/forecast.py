"""Forecast reports that compare two snapshots of the revenue mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, try_divide

from tidemart.functions.deals import LOST, WON, is_closed, sum_money
from tidemart.operators.compare import join_snapshots

_MOVEMENT = f"""
    CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        WHEN old.stage_name IS DISTINCT FROM new.stage_name THEN
            CASE new.stage_name
                WHEN '{WON}' THEN 'won' WHEN '{LOST}' THEN 'lost' ELSE 'stage_changed'
            END
        WHEN old.amount IS DISTINCT FROM new.amount THEN 'amount_changed'
        WHEN old.close_date IS DISTINCT FROM new.close_date THEN 'date_changed'
        ELSE 'unchanged'
    END
"""


def owner_movements(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Break down the change in each owner's weighted forecast by deal movement type."""
    columns = [
        "opportunity_id",
        "owner_id",
        "stage_name",
        "amount",
        "close_date",
        "weighted_amount",
    ]
    deals = join_snapshots(
        old_mart.select(columns), new_mart.select(columns), "opportunity_id"
    ).selectExpr(
        "IF(new IS NULL, old.owner_id, new.owner_id) AS owner_id",
        f"{_MOVEMENT} AS movement",
        "old.weighted_amount AS before",
        "new.weighted_amount AS after",
        "coalesce(new.weighted_amount, 0) - coalesce(old.weighted_amount, 0) AS change",
    )
    return deals.groupBy("owner_id", "movement").agg(
        count("*").alias("deals"),
        sum_money("before").alias("weighted_before"),
        sum_money("after").alias("weighted_after"),
        sum_money("change").alias("weighted_change"),
    )


def stage_outcomes(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Summarise outcomes and forecast vs. realised value of previously open deals by prior stage."""
    outcomes = new_mart.selectExpr(
        "opportunity_id",
        f"CASE stage_name WHEN '{WON}' THEN 'won' WHEN '{LOST}' THEN 'lost' ELSE 'open' END"
        " AS outcome",
        "amount AS later_amount",
    )
    deals = old_mart.filter(~is_closed()).join(outcomes, "opportunity_id", "left")
    was_won = expr("outcome = 'won'")
    was_closed = expr("outcome IN ('won', 'lost')")
    return deals.groupBy("stage_name").agg(
        count("*").alias("deals"),
        count_if(was_won).alias("won"),
        expr("count_if(outcome = 'lost') AS lost"),
        expr("count_if(outcome IS NULL) AS removed"),
        expr("count_if(outcome = 'open') AS still_open"),
        try_divide(count_if(was_won), count_if(was_closed)).alias("win_rate"),
        sum_money("weighted_amount", was_closed).alias("forecast_amount"),
        sum_money("later_amount", was_won).alias("realised_amount"),
    )
