"""Predict win probability and sales cycle length for open deals by training on closed deals.

The train/test split is by close date, so every test deal closed after all training deals.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    log1p,
    percentile_approx,
    struct,
    when,
)

from tidemart.functions.deals import is_closed, is_won
from tidemart.ml import training
from tidemart.ml.training import IS_TEST, IS_TRAIN, PredictionResult
from tidemart.operators.joins import lookup_join
from tidemart.storage.scratch import materialize

# These columns and the amount are the only attributes known regardless of a deal's outcome.
CATEGORICAL_COLUMNS = ("industry", "customer_tier", "billing_state", "owner_id")

_TYPICAL_AMOUNT = 20_000

# Smoothing weight for target encoding, in deals. Shrinks rare categories toward the global mean.
_PRIOR_DEALS = 10

# Training deals are encoded out-of-fold to prevent target leakage.
_NUM_FOLDS = 10


def _target_encode(
    deals: DataFrame, train_df: DataFrame, category_col: str
) -> DataFrame:
    """Replace a categorical column with its smoothed mean training residual (``surplus``).

    Null is treated as its own category. Categories unseen in training are encoded as zero.
    """
    join_key = struct(category_col).alias("key")
    fold_stats = train_df.groupBy(join_key, "fold").agg(
        F.sum("surplus").alias("sum"), count("*").alias("n")
    )
    encoding_exprs = (
        f"sum(IF(fold = {i}, 0, sum)) / (sum(IF(fold = {i}, 0, n)) + {_PRIOR_DEALS})"
        for i in range(_NUM_FOLDS + 1)
    )
    encodings = fold_stats.groupBy("key").agg(
        expr(f"array({', '.join(encoding_exprs)}) AS effects")
    )
    joined = lookup_join(deals.select("*", join_key), encodings, ["key"])
    return joined.withColumn(category_col, expr("coalesce(effects[fold], 0)")).drop(
        "key", "effects"
    )


def _with_features(
    mart: DataFrame, split: Column, outcome: Column, label: Column
) -> DataFrame:
    deals = mart.select(
        "opportunity_id",
        split.alias("split"),
        outcome,
        *CATEGORICAL_COLUMNS,
        expr(f"IF(amount > 0, ln(amount / {_TYPICAL_AMOUNT}), 0) AS deal_size"),
        expr("(amount > 0) IS TRUE AS is_priced"),
    )
    fold = expr(
        f"IF({IS_TRAIN}, pmod(hash(opportunity_id), {_NUM_FOLDS}), {_NUM_FOLDS})"
    )
    deals = materialize(deals.withColumn("fold", fold), "deals")
    train_df = deals.filter(IS_TRAIN)
    label = label.cast("double")
    [global_mean] = train_df.agg(avg(label)).first()
    for category_col in CATEGORICAL_COLUMNS:
        deals = _target_encode(
            deals, train_df.withColumn("surplus", label - global_mean), category_col
        )
    feature_cols = [*CATEGORICAL_COLUMNS, "deal_size", "is_priced"]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return assembler.transform(materialize(deals, "deal-features"))


def _split_by_close_date(test_start_date: date) -> Column:
    return when(col("close_date") >= test_start_date, "test").otherwise("train")


def predict_win_probability(mart: DataFrame, test_start_date: date) -> PredictionResult:
    """Predict ``win_probability`` with a logistic regression trained on earlier closed deals."""
    split = when(is_closed(), _split_by_close_date(test_start_date)).otherwise("score")
    deals = _with_features(
        mart, split, when(is_closed(), is_won()).alias("won"), col("won")
    )
    predictions = training.predict_probability(
        deals, col("won"), shrinkage=0.05
    ).selectExpr("opportunity_id", "split", "won", "estimate AS win_probability")
    metrics = training.evaluate_classifier(predictions, "won", "win_probability")
    return PredictionResult(predictions, metrics)


def predict_sales_cycle(mart: DataFrame, test_start_date: date) -> PredictionResult:
    """Predict each deal's days from creation to close, as ``predicted_days``.

    The target is log-transformed so the model fits the typical deal and is not skewed by a few
    multi-year outliers. Its error is compared with a baseline that always predicts the median.
    """
    days = col("days_to_close")
    split = when(~is_closed(), "score").when(
        days >= 0, _split_by_close_date(test_start_date)
    )
    deals = _with_features(mart, split.otherwise("unused"), days, log1p(days))
    predictions = training.predict_value(deals, log1p(days), shrinkage=0.5).selectExpr(
        "opportunity_id",
        "split",
        "days_to_close",
        "greatest(expm1(estimate), 0) AS predicted_days",
    )
    median = deals.filter(IS_TRAIN).agg(percentile_approx(days, 0.5)).scalar()
    test_df = predictions.filter(IS_TEST).withColumn("median", median)
    metrics = test_df.selectExpr(
        "count(*) AS rows",
        "avg(abs(days_to_close - predicted_days)) AS mean_absolute_error",
        "avg(abs(days_to_close - median)) AS error_of_median",
    )
    return PredictionResult(predictions, metrics.first().asDict())
