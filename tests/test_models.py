"""Tests for the ML models: train/test splits, holdout metrics and edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.awkward import generate_edge_case_tables
from tests.brute_force import area_under_roc
from tests.support import (
    deal,
    collect_dicts,
    write_raw_zone,
    run_sql,
    collect_sorted_tuples,
)
from tidemart.functions.deals import LOST, WON
from tidemart.jobs import predictions
from tidemart.jobs.inputs import refreshed_mart
from tidemart.jobs.predictions import TEST_SPLIT_START
from tidemart.ml.deals import predict_win_probability
from tidemart.ml.segments import segment_accounts_by_usage
from tidemart.session import create_small_df


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def large(request, sample_data):
    return str(sample_data / request.param)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_raw_zone(
        spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    ).folder


def filter_by_split(rows, split):
    return [row for row in rows if row["split"] == split]


def index_by_deal(df):
    return {row["opportunity_id"]: row for row in collect_dicts(df)}


def test_win_probability_meets_holdout_auc_and_calibration_thresholds(spark, large):
    test_rows = filter_by_split(
        collect_dicts(predictions.win_probability_model(spark, large)), "test"
    )
    assert len(test_rows) >= 500
    assert area_under_roc(test_rows, "won", "win_probability") >= 0.68
    assert abs(fmean(row["win_probability"] - row["won"] for row in test_rows)) <= 0.08


def test_days_to_close_beats_median_baseline_on_holdout(spark, large):
    rows = collect_dicts(predictions.days_to_close_model(spark, large))
    train_median = median(
        row["days_to_close"] for row in filter_by_split(rows, "train")
    )
    test_rows = filter_by_split(rows, "test")
    mae = fmean(abs(row["days_to_close"] - row["predicted_days"]) for row in test_rows)
    assert len(test_rows) >= 500
    assert mae <= 0.92 * fmean(
        abs(row["days_to_close"] - train_median) for row in test_rows
    )


def test_inactivity_risk_meets_holdout_auc_threshold(spark, large):
    test_rows = filter_by_split(
        collect_dicts(predictions.account_inactivity_model(spark, large)), "test"
    )
    assert len(test_rows) >= 150
    assert area_under_roc(test_rows, "went_inactive", "risk") >= 0.65


def test_every_deal_has_expected_split_and_valid_predictions(spark, awkward):
    win_predictions = index_by_deal(predictions.win_probability_model(spark, awkward))
    days_predictions = index_by_deal(predictions.days_to_close_model(spark, awkward))
    mart_rows = run_sql(awkward, "FROM {project_full_refresh}")
    assert len(win_predictions) == len(days_predictions) == len(mart_rows)
    for row in mart_rows:
        win_prediction = win_predictions[row["opportunity_id"]]
        days_prediction = days_predictions[row["opportunity_id"]]
        won = {WON: True, LOST: False}.get(row["stage_name"])
        in_test_period = (row["close_date"] or date.min) >= TEST_SPLIT_START
        split = "score" if won is None else "test" if in_test_period else "train"
        has_valid_duration = (
            row["days_to_close"] is not None and row["days_to_close"] >= 0
        )
        assert (win_prediction["split"], win_prediction["won"]) == (split, won)
        assert days_prediction["split"] == (
            split if has_valid_duration or won is None else "unused"
        )
        assert 0 <= win_prediction["win_probability"] <= 1
        assert 0 <= days_prediction["predicted_days"] < math.inf


def test_holdout_labels_do_not_leak_into_training(spark, awkward):
    mart_df = refreshed_mart(spark, awkward)
    relabeled_stage = when(col("close_date") >= TEST_SPLIT_START, WON).otherwise(
        col("stage_name")
    )
    original_scores, relabeled_scores = (
        dict(
            collect_sorted_tuples(
                predict_win_probability(deals_df, TEST_SPLIT_START).rows,
                "opportunity_id",
                "win_probability",
            )
        )
        for deals_df in (mart_df, mart_df.withColumn("stage_name", relabeled_stage))
    )
    assert relabeled_scores == pytest.approx(original_scores, abs=1e-6)


def test_reported_metrics_are_computed_on_holdout(spark, awkward):
    scored = predict_win_probability(refreshed_mart(spark, awkward), TEST_SPLIT_START)
    test_rows = filter_by_split(collect_dicts(scored.rows), "test")
    assert scored.quality == pytest.approx(
        {
            "rows": len(test_rows),
            "true_rate": fmean(row["won"] for row in test_rows),
            "predicted_rate": fmean(row["win_probability"] for row in test_rows),
            "roc_auc": area_under_roc(test_rows, "won", "win_probability"),
        }
    )


def test_single_class_training_data_yields_constant_prediction(spark, tmp_path):
    won_deal = deal("won", stage_name=WON, close_date=date(2024, 1, 1))
    raw = write_raw_zone(spark, tmp_path, raw_opportunities=[won_deal, deal("open")])
    result_df = predictions.win_probability_model(spark, raw.folder)
    assert collect_sorted_tuples(result_df, "split", "win_probability") == [
        ("score", 1),
        ("train", 1),
    ]


def assert_segments_describe(assignments, views):
    """Check per-account metrics and return the fraction of variance unexplained by the segments."""
    usage = defaultdict(Counter)
    for account, module in views:
        usage[account][module] += 1
    modules = sorted({module for _, module in views})
    counts = np.array(
        [
            [usage[row["account_id"]][module] for module in modules]
            for row in assignments
        ]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    segments = np.array([row["segment"] for row in assignments])
    centroids = {
        segment: profiles[segments == segment].mean(axis=0) for segment in set(segments)
    }
    distances = np.linalg.norm(
        profiles - [centroids[segment] for segment in segments], axis=1
    )

    assert sorted(row["account_id"] for row in assignments) == sorted(usage)
    assert [row["views"] for row in assignments] == list(counts.sum(axis=1))
    assert [row["top_module"] for row in assignments] == [
        modules[i] for i in counts.argmax(axis=1)
    ]
    assert [row["distance"] for row in assignments] == pytest.approx(
        list(distances), abs=1e-7
    )
    assert len({(*p, s) for p, s in zip(profiles, segments)}) == len(
        {tuple(p) for p in profiles}
    )
    return (distances**2).sum() / ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_rare_modules_separate_accounts_despite_high_volume_outlier(spark):
    bot_views = [("bot", f"busy {i}") for i in range(32)] * 50
    views = bot_views + [(f"account {i}", f"rare {i % 5}") for i in range(200)]
    assignments = collect_dicts(
        segment_accounts_by_usage(
            create_small_df(spark, views, "account_id string, module string")
        )
    )
    assert assert_segments_describe(assignments, views) < 0.01
    assert {row["segment"] for row in assignments} == set(range(5))


def test_win_probability_learns_owner_win_rates_at_high_cardinality(spark):
    mart_df = spark.range(40_000 * 5).selectExpr(
        "string(id) AS opportunity_id",
        "string(id DIV 5) AS owner_id",
        f"IF(id DIV 5 % 2 = 0, '{WON}', '{LOST}') AS stage_name",
        "IF(id % 5 = 0, DATE'2025-02-01', DATE'2024-02-01') AS close_date",
        "'Closed' AS pipeline_stage_bucket",
        "100 AS amount",
        *(
            f"string(NULL) AS {name}"
            for name in ("industry", "customer_tier", "billing_state")
        ),
    )
    assert predict_win_probability(mart_df, TEST_SPLIT_START).quality[
        "roc_auc"
    ] == pytest.approx(1)


@pytest.mark.parametrize("modules", ["a", "aab"])
def test_one_segment_per_profile_when_fewer_profiles_than_segments(spark, modules):
    views = [(f"account {i}", module) for i, module in enumerate(modules)]
    assignments = collect_dicts(
        segment_accounts_by_usage(
            create_small_df(spark, views, "account_id string, module string")
        )
    )
    assert [row["distance"] for row in assignments] == [0] * len(views)
    assert len({row["segment"] for row in assignments}) == len(set(modules))
