"""ML jobs for deals and accounts. Predictive models report metrics on a holdout set."""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemart.jobs.inputs import refreshed_mart, staged_views
from tidemart.ml.deals import predict_sales_cycle, predict_win_probability
from tidemart.ml.inactivity import predict_inactivity_risk
from tidemart.ml.segments import segment_accounts_by_usage
from tidemart.ml.training import PredictionResult
from tidemart.plans.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Deals closed on or after this date form the holdout set.
TEST_SPLIT_START = date(2025, 1, 1)


def _report_metrics(name: str, result: PredictionResult) -> DataFrame:
    """Log and save a model's evaluation metrics and return its predictions."""
    metrics_json = json.dumps(result.quality)
    path = Warehouse.fresh(result.rows.sparkSession).keep_report(name, metrics_json)
    logger.info("%s on held-out rows: %s; see %s", name, metrics_json, path)
    return result.rows


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each deal's win probability as an alternative to the fixed stage weights."""
    mart_df = refreshed_mart(spark, data_dir)
    return _report_metrics(
        "win_probability", predict_win_probability(mart_df, TEST_SPLIT_START)
    )


def days_to_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each deal's days to close, for comparison with the owner-entered close date."""
    mart_df = refreshed_mart(spark, data_dir)
    return _report_metrics(
        "days_to_close", predict_sales_cycle(mart_df, TEST_SPLIT_START)
    )


def account_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by their mix of module usage."""
    return segment_accounts_by_usage(
        staged_views(spark, data_dir, "account_id", "module"), segments=5
    )


def account_inactivity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active account's 30-day inactivity risk, training on May and testing on June."""
    views_df = staged_views(spark, data_dir, "account_id", "event_timestamp")
    return _report_metrics(
        "inactivity_risk",
        predict_inactivity_risk(views_df, date(2025, 5, 1), date(2025, 6, 1)),
    )
