"""Predict which recently active accounts are about to stop using the product."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    datediff,
    explode,
    expr,
    lit,
    log1p,
)

from tidemart.ml import training
from tidemart.ml.training import PredictionResult
from tidemart.storage.scratch import materialize

RECENT_DAYS = 60
HORIZON_DAYS = 30

# ``age`` is days before the cutoff. To avoid target leakage, only use rows with a positive age.
_FEATURE_EXPRS = (
    "min(age) FILTER (WHERE age > 0)",
    "count_if(age BETWEEN 1 AND 14)",
    "count_if(age BETWEEN 1 AND 30)",
    f"count_if(age BETWEEN 1 AND {RECENT_DAYS})",
    f"count_if(age BETWEEN 1 AND {2 * RECENT_DAYS})",
    f"sum(count) FILTER (WHERE age BETWEEN 1 AND {RECENT_DAYS})",
)


def predict_inactivity_risk(
    views: DataFrame, train_cutoff: date, test_cutoff: date
) -> PredictionResult:
    """Predict the ``risk`` that a recently active account has no views for 30 days from a cutoff.

    The model uses recency and frequency features. It is trained as of ``train_cutoff`` and
    evaluated as of ``test_cutoff``.
    """
    cutoffs = create_map(*map(lit, ("train", train_cutoff, "test", test_cutoff)))
    daily_views = (
        views.groupBy("account_id", expr("date(event_timestamp) AS day"))
        .count()
        .select("*", explode(cutoffs).alias("split", "cutoff"))
        .withColumn("age", datediff("cutoff", "day"))
    )
    accounts = daily_views.groupBy("split", "account_id").agg(
        expr(
            f"sum(count) FILTER (WHERE age BETWEEN 1 AND {RECENT_DAYS}) AS recent_views"
        ),
        expr(f"count_if(age <= 0 AND age > -{HORIZON_DAYS}) = 0 AS went_inactive"),
        array(*(log1p(expr(feature)) for feature in _FEATURE_EXPRS)).alias("signals"),
    )
    accounts = materialize(accounts.filter("recent_views > 0"), "account-features")
    accounts = accounts.withColumn("features", array_to_vector(col("signals")))
    predictions = training.predict_probability(
        accounts, col("went_inactive"), shrinkage=2.0
    ).selectExpr(
        "split", "account_id", "recent_views", "went_inactive", "estimate AS risk"
    )
    metrics = training.evaluate_classifier(predictions, "went_inactive", "risk")
    return PredictionResult(predictions, metrics)
