"""Compare each job that has a SQL equivalent with that query's result in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import collect_dicts, write_raw_zone
from tidemart.governance.tags import get_tags
from tidemart.jobs.catalog import JOBS
from tidemart.jobs.expected import has_expected_sql

JOBS_WITH_SQL = [name for name in JOBS if has_expected_sql(name)]


@pytest.fixture(scope="module")
def folders(spark, sample_data, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(sample_data / "sf0.001"),
        "awkward": write_raw_zone(
            spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ).folder,
        "empty": write_raw_zone(spark, tmp_path_factory.mktemp("empty")).folder,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' jobs in a thread pool, since a single small job leaves cores idle.

    Also assert that every monetary (decimal) output column with non-null values is tagged.
    """

    def run_job(dataset: str, job_name: str) -> list[dict]:
        df = JOBS[job_name](spark.newSession(), folders[dataset])
        rows = collect_dicts(df)
        tags = get_tags(df.schema)
        decimal_columns = {
            column for column, dtype in df.dtypes if dtype.startswith("decimal")
        }
        assert all(
            row[column] is None
            for column in decimal_columns - tags.keys()
            for row in rows
        )
        return rows

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
@pytest.mark.parametrize("tables", ["empty"])
def test_jobs_without_reference_sql_return_no_data_for_empty_input(
    results, tables, name
):
    assert [
        row for row in results[tables, name].result() if row.get("table_rows") != 0
    ] == []
