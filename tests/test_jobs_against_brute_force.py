"""Compare iterative jobs with pure-Python references, and estimates with exact values."""

from collections import Counter

import pytest

from tests.awkward import generate_edge_case_tables
from tests.brute_force import absorption_probabilities
from tests.support import write_raw_zone, run_sql, collect_sorted_tuples
from tidemart.analytics import sketches
from tidemart.functions.deals import LOST, WON
from tidemart.jobs import revenue, staging
from tidemart.operators.watermark import INITIAL_WATERMARK
from tidemart.staging.page_views import CONTENT_COLUMNS


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, sample_data, tmp_path_factory):
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    return write_raw_zone(
        spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    ).folder


@pytest.fixture(scope="module")
def views(folder):
    return run_sql(folder, "FROM {stg_page_views_full_build}")


def content_values(row):
    null_defaults = {
        name: 0 if name == "duration_ms" else "NA" for name in CONTENT_COLUMNS
    }
    return [
        null_defaults[name] if row[name] is None else row[name]
        for name in CONTENT_COLUMNS
    ]


def test_run_log_matches_in_memory_merge(spark, folder):
    target, expected, watermark = {}, [], None
    cutoffs = [*(f"2025-0{month}-01" for month in range(2, 7)), "9999-01-01"]
    for run_number, cutoff in enumerate(cutoffs, start=1):
        batch_filter = (
            f"_loaded_at < '{cutoff}' AND _loaded_at > '{watermark or '0001-01-01'}'"
        )
        log_cte = f"WITH log AS (FROM raw_page_views WHERE {batch_filter})"
        valid_flags = [
            row["valid"]
            for row in run_sql(folder, log_cte + "SELECT valid FROM {parsed_log}")
        ]
        batch = {
            row["event_id"]: row
            for row in run_sql(folder, log_cte + "FROM {staged_views}")
        }
        new_keys = batch.keys() - target.keys()
        changed_keys = {
            key
            for key in batch.keys() - new_keys
            if content_values(batch[key]) != content_values(target[key])
        }
        target |= {key: batch[key] for key in new_keys | changed_keys}
        merge_counts = (
            len(new_keys),
            len(changed_keys),
            len(batch) - len(new_keys) - len(changed_keys),
            len(target),
        )
        expected.append(
            (run_number, watermark, len(valid_flags), sum(valid_flags), *merge_counts)
        )
        watermark = max(
            (row["_loaded_at"] for row in target.values()), default=INITIAL_WATERMARK
        )
    assert (
        collect_sorted_tuples(staging.page_views_scheduled_runs(spark, folder))
        == expected
    )


def test_stage_win_probabilities(spark, folder):
    stage_history = run_sql(folder, "FROM {opportunity_stage_history}")
    transition_counts = Counter(
        (row["stage_name"], row["next_stage"])
        for row in stage_history
        if row["left_at"]
    )
    exit_counts = Counter(source for source, _ in transition_counts.elements())
    edges = [
        (src, dst, count / exit_counts[src])
        for (src, dst), count in transition_counts.items()
        if src != LOST
    ]
    win_probabilities = absorption_probabilities(edges, WON)
    assert collect_sorted_tuples(revenue.stage_win_probabilities(spark, folder)) == [
        (stage, exit_counts[stage], pytest.approx(win_probabilities[stage], abs=1e-10))
        for stage in sorted({row["stage_name"] for row in stage_history})
    ]


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    views_df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'frequent' WHEN id % 500 = 1 THEN 'rare'"
        " ELSE string(id) END AS user_id",
        "timestamp_ntz'2025-01-01' + make_dt_interval(int(id % 31)) AS event_timestamp",
        "'a' AS module",
    )
    frequent_rows = collect_sorted_tuples(
        sketches.frequent_values(views_df, ["user_id"])
    )
    assert frequent_rows == [("user_id", "frequent", pytest.approx(2000, abs=1000))]
    monthly_df = sketches.monthly_users(sketches.daily_user_sketches(views_df))
    assert (
        collect_sorted_tuples(monthly_df, "users")
        == [(pytest.approx(397_202, rel=0.05),)] * 2
    )
