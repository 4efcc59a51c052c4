"""Rebuild the CRM history that merges overwrite from the raw snapshot and incremental syncs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidemart.functions.deals import LOST, WON
from tidemart.operators.markov import (
    compute_hitting_probabilities,
    with_transition_probabilities,
)
from tidemart.operators.sequences import collapse_runs
from tidemart.sources.raw import SYNCED_AT
from tidemart.staging.accounts import ATTRIBUTES, clean_accounts, newest_accounts
from tidemart.staging.opportunities import (
    clean_opportunities,
    drop_soft_deleted,
    newest_opportunities,
)
from tidemart.storage.scratch import materialize


def account_versions(raw_accounts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's cleaned attributes, one row per version.

    ``valid_to`` is exclusive, and null for the current version.
    """
    cleaned_df = clean_accounts(newest_accounts(raw_accounts, per_stamp=True))
    return collapse_runs(cleaned_df, ["account_id"], SYNCED_AT, ATTRIBUTES).selectExpr(
        "account_id",
        "int(position) AS version_no",
        *ATTRIBUTES,
        f"{SYNCED_AT} AS valid_from",
        f"next.{SYNCED_AT} AS valid_to",
    )


def stage_intervals(raw_opportunities: DataFrame) -> DataFrame:
    """Return one row per contiguous interval a deal spent in a stage, with its next stage."""
    synced_df = drop_soft_deleted(
        newest_opportunities(raw_opportunities, per_stamp=True)
    )
    cleaned_df = clean_opportunities(synced_df).filter("stage_name IS NOT NULL")
    return collapse_runs(
        cleaned_df, ["opportunity_id"], SYNCED_AT, ["stage_name"]
    ).selectExpr(
        "opportunity_id",
        "int(position) AS spell_no",
        "stage_name",
        f"{SYNCED_AT} AS entered_at",
        f"next.{SYNCED_AT} AS left_at",
        "next.stage_name AS next_stage",
        f"datediff(date(next.{SYNCED_AT}), date({SYNCED_AT})) AS days_in_stage",
    )


def estimate_stage_win_probabilities(intervals: DataFrame) -> DataFrame:
    """Estimate each stage's win probability from a Markov chain of observed stage transitions."""
    counts = materialize(
        intervals.groupBy("stage_name", "next_stage").count(), "stage-moves"
    )
    transitions = counts.toDF("source", "target", "count").filter("target IS NOT NULL")
    edges = with_transition_probabilities(
        transitions.filter(col("source") != LOST), "source", "count"
    ).drop("count")
    win_probs = compute_hitting_probabilities(edges, WON).withColumnRenamed(
        "node", "stage_name"
    )
    stages = counts.groupBy("stage_name").agg(
        expr("sum(IF(next_stage IS NULL, 0, count)) AS moves")
    )
    return stages.join(win_probs, "stage_name", "left").selectExpr(
        "stage_name", "moves", "coalesce(probability, 0) AS win_probability"
    )
