"""Revenue reports and the history of accounts and deals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemart.analytics import forecast, history, revenue
from tidemart.jobs.inputs import snapshot_mart, refreshed_mart
from tidemart.plans.targets import MARTS
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.raw import RAW_ACCOUNTS, RAW_OPPORTUNITIES, RawZone


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the forecast by close month and stage bucket, with all subtotals."""
    return revenue.forecast_totals(snapshot_mart(spark, data_dir))


def win_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate, won value and sales cycle per industry and customer tier."""
    return revenue.segment_win_rates(snapshot_mart(spark, data_dir))


def owner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten owners by won revenue in each quarter."""
    return revenue.top_owners(snapshot_mart(spark, data_dir), places=10)


def open_value_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deals open at the end of each day from April 2023 through March 2025."""
    mart_df = snapshot_mart(spark, data_dir)
    return revenue.open_deals_by_day(mart_df, date(2023, 4, 1), date(2025, 3, 31))


def forecast_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each owner's weighted forecast change from the snapshot to the latest syncs."""
    return forecast.owner_movements(
        snapshot_mart(spark, data_dir), refreshed_mart(spark, data_dir)
    )


def stage_weight_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fixed stage weights against the outcomes of deals open in the snapshot."""
    return forecast.stage_outcomes(
        snapshot_mart(spark, data_dir), refreshed_mart(spark, data_dir)
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every account with its validity period (SCD Type 2)."""
    table = Warehouse.fresh(spark).table(MARTS, "account_history")
    raw = RawZone(spark, data_dir).with_syncs()
    table.replace(history.account_versions(raw.history(RAW_ACCOUNTS)))
    return table.read()


def opportunity_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's stage history with the time spent in each stage."""
    return history.stage_intervals(
        RawZone(spark, data_dir).with_syncs().history(RAW_OPPORTUNITIES)
    )


def stage_win_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stage's win probability from the observed stage transitions."""
    return history.estimate_stage_win_probabilities(
        opportunity_stage_history(spark, data_dir)
    )
