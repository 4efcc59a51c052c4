"""Clickstream analytics. Sessions are keyed by account id and client session id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from tidemart.operators.joins import lookup_join
from tidemart.operators.markov import page_rank, with_transition_probabilities
from tidemart.operators.sequences import with_neighbours
from tidemart.storage.scratch import materialize

SESSION_KEY = ["account_id", "session_id"]
VIEW_ORDER = ["event_timestamp", "event_id"]


def summarise_sessions(views: DataFrame) -> DataFrame:
    """Return one row per session with its time range, activity totals and entry and exit pages.

    Users and pages are counted separately: two distinct counts in one aggregate would make Spark
    sort three copies of every view.
    """
    views = views.filter("session_id IS NOT NULL")
    sort_key = struct(*VIEW_ORDER, "page_name")
    user_totals = views.groupBy(*SESSION_KEY, "user_id").agg(
        count("*").alias("views"),
        F.sum("duration_ms").alias("duration_ms"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    sessions = user_totals.groupBy(*SESSION_KEY).agg(
        F.sum("views").alias("views"),
        count("*").alias("users"),
        F.sum("duration_ms").alias("duration_ms"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    page_counts = views.groupBy(*SESSION_KEY).agg(
        count_distinct("page_name").alias("pages")
    )
    return sessions.join(page_counts, SESSION_KEY).selectExpr(
        *SESSION_KEY,
        "first.event_timestamp AS started_at",
        "last.event_timestamp AS ended_at",
        "views",
        "users",
        "pages",
        "coalesce(duration_ms, 0) AS duration_ms",
        "first.page_name AS entry_page",
        "last.page_name AS exit_page",
    )


def count_page_transitions(views: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions and add their probabilities."""
    valid_views = views.select(*SESSION_KEY, *VIEW_ORDER, "page_name").dropna()
    counts = (
        with_neighbours(valid_views, SESSION_KEY, VIEW_ORDER, col("page_name"))
        .filter("previous IS NOT NULL")
        .groupBy(col("previous").alias("from_page"), col("page_name").alias("to_page"))
        .agg(count("*").alias("moves"))
    )
    return with_transition_probabilities(
        materialize(counts, "page-moves"), "from_page", "moves"
    )


def rank_pages(transitions: DataFrame, steps: int = 20) -> DataFrame:
    """Run weighted PageRank on the output of :func:`count_page_transitions`. Scores sum to 1."""
    edges = transitions.selectExpr("from_page AS source", "to_page AS target", "share")
    return page_rank(edges, steps).toDF("page_name", "importance")


def edit_funnel(views: DataFrame) -> DataFrame:
    """Count the sessions that reach each step of the view, edit, submit funnel, per module.

    A session converts if one of its edits falls strictly between its first detail view and its
    last submit, which avoids sorting or collecting each session's views.
    """

    def action_timestamp(action: str) -> Column:
        return expr(f"IF(page_name = module || '/{action}', event_timestamp, NULL)")

    visit_key = [*SESSION_KEY, "module"]
    steps = materialize(
        views.dropna(subset=visit_key)
        .groupBy(*visit_key, action_timestamp("edit").alias("edit"))
        .agg(
            F.min(action_timestamp("detail")).alias("detail"),
            F.max(action_timestamp("submit")).alias("submit"),
        ),
        "funnel-steps",
    )
    visits = steps.groupBy(*visit_key).agg(
        F.min("detail").alias("first_detail"),
        F.max("edit").alias("last_edit"),
        F.max("submit").alias("last_submit"),
    )
    candidates = visits.filter(
        "first_detail < last_edit AND first_detail < last_submit"
    )
    completed = (
        lookup_join(steps.select(*visit_key, "edit"), candidates, visit_key, "inner")
        .filter("first_detail < edit AND edit < last_submit")
        .groupBy("module")
        .agg(count_distinct(*SESSION_KEY).alias("submitted"))
    )
    started = visits.groupBy("module").agg(
        count("*").alias("sessions"),
        count("first_detail").alias("viewed"),
        expr("count_if(first_detail < last_edit) AS edited"),
    )
    return started.join(completed, "module", "left").fillna(0)
