"""Exact counts of active and returning users.

Views are first deduplicated to one row per user and day or week, so window partition sizes are
bounded by the number of calendar days, regardless of a user's event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, datediff, expr, lead, least, lit

WINDOW_DAYS = (1, 7, 28)


def active_users(views: DataFrame) -> DataFrame:
    """Count distinct users over trailing 1, 7 and 28-day windows for each day with views.

    Each user is counted once per window, using their latest active day on or before its end date.
    This reduces the overlapping distinct counts to simple sums.
    """
    max_window_days = max(WINDOW_DAYS)
    user_days = views.selectExpr(
        "user_id", "date(event_timestamp) AS active_day"
    ).distinct()
    next_active_day = lead("active_day").over(
        Window.partitionBy("user_id").orderBy("active_day")
    )
    span_days = least(datediff(next_active_day, "active_day"), lit(max_window_days))
    span_counts = (
        user_days.withColumn("span", span_days).groupBy("active_day", "span").count()
    )
    return (
        span_counts.selectExpr("*", "explode(sequence(0, span - 1)) AS age")
        .groupBy(date_add("active_day", "age").alias("day"))
        .agg(
            *(
                expr(f"sum(IF(age < {days}, count, 0)) AS users_{days}d")
                for days in WINDOW_DAYS
            )
        )
        .filter("users_1d > 0")
        .selectExpr("*", f"users_1d / users_{max_window_days}d AS stickiness")
    )


def cohort_retention(views: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by first active week."""
    user_weeks = views.selectExpr(
        "user_id", "trunc(date(event_timestamp), 'week') AS week"
    )
    cohort_activity = (
        user_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_no")
        )
        .agg(count("*").alias("active_users"))
    )
    # Every cohort member is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("cohort_users", cohort_size).selectExpr(
        "*", "active_users / cohort_users AS retention"
    )
