"""Tests for column tags, masking, role-scoped queries and cross-team access."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.support import make_account, deal, write_raw_zone, collect_sorted_tuples
from tidemart.governance.leaks import audit_tag_coverage
from tidemart.governance.masking import (
    ADMIN,
    ANALYST,
    READER,
    mask_for_role,
    publish_for_roles,
)
from tidemart.governance.role_session import RoleSession
from tidemart.governance.tags import AMOUNT, ARR, Tag, get_tags, with_tags
from tidemart.jobs.catalog import JOBS
from tidemart.plans.build import build
from tidemart.plans.consumers import Consumer
from tidemart.plans.project import CRM_TABLES, TAG_DEMO
from tidemart.session import create_small_df

TAGS = {"amount": AMOUNT, "arr": ARR}


@pytest.fixture
def figures(spark):
    df = create_small_df(
        spark, [("a", 10, 100), ("b", 20, 200)], "id string, amount int, arr int"
    )
    return with_tags(df, TAGS)


@pytest.mark.parametrize(
    ("role", "amount", "arr"),
    [
        ("reader", None, None),
        ("analyst", 10, None),
        ("developer", 10, None),
        ("admin", 10, 100),
    ],
)
def test_masks_tagged_columns_unless_role_is_exempt(figures, role, amount, arr):
    masked_df = mask_for_role(figures, role)
    assert collect_sorted_tuples(masked_df)[0] == ("a", amount, arr)
    assert masked_df.dtypes == figures.dtypes and get_tags(masked_df.schema) == TAGS


def test_unknown_role_raises_and_unknown_tag_is_masked(figures):
    with pytest.raises(ValueError, match="Admin"):
        mask_for_role(figures, "Admin")
    unknown_tag_df = with_tags(figures, {"amount": Tag("PII_FINANCIAL", "salary")})
    assert (
        collect_sorted_tuples(mask_for_role(unknown_tag_df, ADMIN), "amount")
        == [(None,)] * 2
    )


def test_with_tags_is_idempotent_and_replaces_existing_tags(figures):
    assert with_tags(figures, TAGS).schema == figures.schema
    assert get_tags(with_tags(figures, {"id": ARR}).schema) == {"id": ARR}


def test_files_published_for_role_contain_no_restricted_values(
    spark, warehouse, table, figures
):
    table.replace(figures)
    tables_by_role = publish_for_roles(table, lambda role: warehouse.table(None, role))
    assert tables_by_role[ADMIN] is table
    published_df = spark.read.parquet(f"{tables_by_role[READER].path}/data/*")
    assert collect_sorted_tuples(published_df) == [("a", None, None), ("b", None, None)]
    assert get_tags(published_df.schema) == TAGS


def test_tag_demo_value_is_visible_only_to_admin(spark, warehouse, tmp_path):
    TAG_DEMO.run(warehouse, write_raw_zone(spark, tmp_path))
    assert collect_sorted_tuples(mask_for_role(TAG_DEMO.read(warehouse), ADMIN)) == [
        (1, Decimal("123456.78"))
    ]
    assert collect_sorted_tuples(mask_for_role(TAG_DEMO.read(warehouse), ANALYST)) == [
        (1, None)
    ]


@pytest.mark.parametrize(
    ("query", "for_analyst", "for_reader"),
    [
        ("SELECT id FROM figures WHERE amount > 15", [("b",)], []),
        (
            "SELECT sum(amount), max(arr) FROM figures -- totals",
            [(30, None)],
            [(None, None)],
        ),
        (
            "SELECT x.id FROM figures x JOIN figures y ON x.amount = 2 * y.amount",
            [("b",)],
            [],
        ),
        ("SELECT max(text) FROM derived", [("20",)], [(None,)]),
    ],
)
def test_masked_values_do_not_affect_query_results(
    spark, figures, query, for_analyst, for_reader
):
    for role, expected in ((ANALYST, for_analyst), (READER, for_reader)):
        session = RoleSession(spark, role, {"figures": figures})
        session.derive("derived", "SELECT string(amount) AS text FROM figures")
        assert collect_sorted_tuples(session.sql(query)) == expected


def test_stored_derived_columns_stay_masked_for_other_roles(spark, table, figures):
    query = "SELECT id, amount + 0 AS a, amount + arr AS b FROM figures"
    table.replace(RoleSession(spark, ADMIN, {"figures": figures}).sql(query))
    assert collect_sorted_tuples(mask_for_role(table.read(), ANALYST))[0] == (
        "a",
        10,
        None,
    )
    analyst_session = RoleSession(spark, ANALYST, {"figures": figures})
    table.replace(analyst_session.sql(query))
    assert collect_sorted_tuples(mask_for_role(table.read(), READER))[0] == (
        "a",
        None,
        None,
    )
    assert get_tags(
        analyst_session.sql("SELECT id FROM figures WHERE amount > 15").schema
    ) == {"id": AMOUNT}


def test_leak_audit_detects_amount_used_as_tiebreaker(spark, tmp_path):
    tied_deals = [
        deal("d", amount=Decimal(9), close_date=date(2025, 1, 1)),
        deal("d", amount=Decimal(1)),
    ]
    audit_df = JOBS["tag_leak_audit"](
        spark, write_raw_zone(spark, tmp_path, raw_opportunities=tied_deals).folder
    )
    assert collect_sorted_tuples(audit_df.filter("leaks"), "column_name") == [
        ("close_date",),
        ("days_to_close",),
    ]


def test_role_session_rejects_direct_file_access_and_config_changes(
    spark, table, figures
):
    table.replace(figures)
    session = RoleSession(spark, READER, {"figures": table.read()})
    file_query = f"SELECT * FROM parquet.`{table.read().inputFiles()[0]}`"
    for query in (file_query, "SET spark.sql.runSQLOnFiles = true"):
        with pytest.raises(AnalysisException):
            session.sql(query)


def test_leak_audit_flags_untagged_column_derived_from_tagged_column(figures):
    def transform(df):
        return df.selectExpr("id", "amount * 2 AS double", "arr > 150 AS large")

    published_df = with_tags(transform(figures), {"double": AMOUNT})
    assert collect_sorted_tuples(
        audit_tag_coverage(published_df, transform, [figures], "id")
    ) == [
        ("double", 2, True, False),
        ("id", 0, False, False),
        ("large", 2, False, True),
    ]


def test_consumer_reads_only_public_marts_and_writes_only_to_own_schema(
    spark, warehouse, tmp_path
):
    raw = write_raw_zone(
        spark, tmp_path, raw_accounts=[make_account("a")], raw_opportunities=[deal("d")]
    )
    build(warehouse, raw, CRM_TABLES, checked=False)
    consumer = Consumer(warehouse, "support", READER)
    assert collect_sorted_tuples(
        consumer.read("revops_pipeline"), "opportunity_id", "amount"
    ) == [("d", None)]
    assert (
        consumer.table("cases").path == f"{warehouse.root}/prod_db/MARTS_SUPPORT/cases"
    )
    with pytest.raises(PermissionError):
        consumer.read("opportunities")
    with pytest.raises(PermissionError):
        Consumer(warehouse, "revops", READER)
    with pytest.raises(ValueError):
        consumer.table("../MARTS_REVOPS/revops_pipeline")
