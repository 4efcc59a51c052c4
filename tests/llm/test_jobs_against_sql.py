"""Test corpus jobs that have an exact expected result against independent reference SQL."""

import duckdb
import pytest

from tests.support import collect_sorted_tuples
from tidemart.llm import jobs, statements


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (jobs.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["benchmark_overlap", "repeated_passages"],
)
def test_job_matches_reference_sql(spark, sample_data, job, statement):
    sf_dir = sample_data / "sf0.001"
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sf_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(statement)
        result_df = job(spark, str(sf_dir))
        assert result_df.columns == expected.columns
        assert collect_sorted_tuples(result_df) == sorted(expected.fetchall())
