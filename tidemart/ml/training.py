"""Fit models on the ``train`` split and evaluate them on the ``test`` split."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


class PredictionResult(NamedTuple):
    """Predictions and their evaluation metrics on the held-out rows, if any."""

    rows: DataFrame
    quality: Mapping[str, float | None]


def _fit_and_predict(
    estimator: LogisticRegression | LinearRegression,
    df: DataFrame,
    label: Column,
    shrinkage: float,
    prediction: Column,
) -> DataFrame:
    """Fit the model and add ``estimate`` to all rows; use a constant if labels do not vary.

    The L2 penalty is fixed in total rather than per row, so rare categories are shrunk toward
    the mean while common ones are not.
    """
    train_df = df.filter(IS_TRAIN).select(
        "features", label.cast("double").alias("label")
    )
    row_count, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return df.withColumn("estimate", lit(min_label or 0.0))
    estimator.setParams(
        regParam=shrinkage / row_count, standardization=False, maxIter=30, tol=1e-4
    )
    return (
        estimator.fit(train_df)
        .transform(df)
        .select(*df.columns, prediction.alias("estimate"))
    )


def predict_probability(df: DataFrame, label: Column, shrinkage: float) -> DataFrame:
    """Fit a logistic regression on ``features`` and add P(label is true) as ``estimate``."""
    probability = vector_to_array(col("probability"))[1]
    return _fit_and_predict(LogisticRegression(), df, label, shrinkage, probability)


def predict_value(df: DataFrame, label: Column, shrinkage: float) -> DataFrame:
    """Fit a linear regression on ``features`` and add the predicted label as ``estimate``."""
    estimator = LinearRegression(solver="l-bfgs")
    return _fit_and_predict(estimator, df, label, shrinkage, col("prediction"))


def evaluate_classifier(
    df: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Return the test split's row count, actual and predicted positive rates, and ROC AUC."""
    test_df = df.filter(IS_TEST).selectExpr(
        f"double({label_col}) AS label", f"{probability_col} AS rawPrediction"
    )
    metrics = test_df.selectExpr(
        "count(*) AS rows",
        "avg(label) AS true_rate",
        "avg(rawPrediction) AS predicted_rate",
    ).first()
    has_both_classes = metrics.rows > 0 and 0 < metrics.true_rate < 1
    roc_auc = (
        BinaryClassificationEvaluator().evaluate(test_df) if has_both_classes else None
    )
    return {**metrics.asDict(), "roc_auc": roc_auc}
