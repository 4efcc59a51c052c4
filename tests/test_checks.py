"""Tests for data quality checks and the mart's schema contract."""

import pytest
from pyspark.sql.functions import lit

from tests.support import make_account, deal, write_raw_zone, collect_sorted_tuples
from tidemart.marts.revenue import CONTRACT
from tidemart.plans.build import build
from tidemart.plans.offers import publish_if_valid
from tidemart.plans.project import CRM_TABLES, REVENUE_MART
from tidemart.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from tidemart.quality.contracts import ContractError, enforce_contract
from tidemart.session import create_small_df

CHECKS = [
    NotNull("child", "value"),
    Unique("child", "value"),
    AcceptedValues("child", "value", ("a", "b")),
    Relationship("child", "value", "parent", "id"),
    Unique("parent", "id"),
]


def get_check_results(spark, child_values, parent_ids):
    tables = {
        "child": create_small_df(
            spark, [(value,) for value in child_values], "value string"
        ),
        "parent": create_small_df(
            spark, [(value,) for value in parent_ids], "id string"
        ),
    }
    return [result[3:] for result in run_checks(CHECKS, tables.get)]


def test_each_check_counts_failing_rows_and_distinct_values(spark):
    child_values = [None, None, "a", "a", "a", "A", "b", "b", ""]
    assert get_check_results(spark, child_values, ["a", "a", "", None]) == [
        (2, 0, False),
        (5, 2, False),
        (2, 2, False),
        (3, 2, False),
        (2, 1, False),
    ]


def test_nulls_fail_only_not_null_check(spark):
    assert get_check_results(spark, [None, None], ["a"]) == [
        (2, 0, False),
        *[(0, 0, True)] * 4,
    ]


def test_empty_tables_pass(spark):
    assert get_check_results(spark, [], []) == [(0, 0, True)] * 5


def test_contract_error_lists_all_violations(spark):
    df = spark.sql("SELECT 1 AS kept, 1 AS kept, 1.5 AS retyped, 1 AS Renamed")
    with pytest.raises(ContractError) as exc_info:
        enforce_contract(
            df, {"kept": "int", "retyped": "decimal(18,2)", "renamed": "int"}
        )
    assert sorted(exc_info.value.breaches) == [
        ("extra_column", "Renamed"),
        ("extra_column", "kept"),
        ("missing_column", "renamed"),
        ("wrong_type", "retyped"),
    ]


def test_mart_is_overwritten_only_when_contract_is_satisfied(
    spark, warehouse, tmp_path
):
    raw = write_raw_zone(
        spark, tmp_path, raw_accounts=[make_account("a")], raw_opportunities=[deal("d")]
    )
    build(warehouse, raw, CRM_TABLES, checked=False)
    mart_df = REVENUE_MART.read(warehouse)
    table = REVENUE_MART.table(warehouse)

    rejected_result = publish_if_valid(
        REVENUE_MART, warehouse, mart_df.withColumn("amount", lit(1.0))
    )
    assert collect_sorted_tuples(rejected_result) == [
        (False, "wrong_type", "amount", 1, 14)
    ]
    assert table.version().number == 1 and not table.unused_folders()

    accepted_result = publish_if_valid(
        REVENUE_MART, warehouse, mart_df.select(*reversed(mart_df.columns))
    )
    assert collect_sorted_tuples(accepted_result) == [(True, None, None, 1, 14)]
    assert table.version().number == 2 and table.read().columns == list(CONTRACT)
