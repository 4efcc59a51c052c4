"""Jobs for financial column tags and role-based data masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.analytics.revenue import territory_totals
from tidemart.governance.leaks import audit_tag_coverage
from tidemart.governance.masking import (
    ADMIN,
    ANALYST,
    ROLES,
    mask_for_role,
    publish_for_roles,
)
from tidemart.governance.role_session import RoleSession
from tidemart.governance.tags import ARR, tag_catalog, get_tags, with_tags
from tidemart.jobs.inputs import SECOND_RUN_DAY
from tidemart.operators.stack import union_with_label
from tidemart.plans.build import build
from tidemart.plans.consumers import Consumer
from tidemart.plans.project import (
    ACCOUNTS,
    CRM_TABLES,
    MODELS,
    OPPORTUNITIES,
    REVENUE_MART,
)
from tidemart.plans.targets import MARTS
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.raw import RAW_ACCOUNTS, RAW_OPPORTUNITIES, RawZone

# A derived table and a downstream report that filter, join and aggregate deal amounts and ARR.
ACCOUNT_VALUES_SQL = """
    SELECT billing_state, account_id, count(*) AS deals, sum(amount) AS amount,
           count_if(amount >= 100000) AS large_deals
    FROM revops_pipeline
    GROUP BY billing_state, account_id
"""
STATE_VALUES_SQL = """
    WITH paying AS (
        SELECT account_id, max(arr) AS arr FROM raw_accounts WHERE arr > 0 GROUP BY account_id
    )
    SELECT billing_state, sum(deals) AS deals, sum(large_deals) AS large_deals,
           sum(amount) AS amount, count(arr) AS paying_accounts, max(arr) AS greatest_arr
    FROM account_values LEFT JOIN paying USING (account_id)
    GROUP BY billing_state
"""


def _build_warehouse_with_mart(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    build(warehouse, RawZone(spark, data_dir), select=CRM_TABLES, checked=False)
    return warehouse


def column_tags_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column tags on the stored tables after an initial build and an incremental run."""
    warehouse = Warehouse.fresh(spark)
    raw = RawZone(spark, data_dir)
    build(warehouse, raw.before(SECOND_RUN_DAY), checked=False)
    build(warehouse, raw.with_syncs(), checked=False)
    tables = {name: model.read(warehouse) for name, model in MODELS.items()}
    catalogs = {
        name: tag_catalog(df) for name, df in tables.items() if get_tags(df.schema)
    }
    return union_with_label("table_name", catalogs)


def tag_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which mart columns depend on financial data and whether each is tagged."""
    mart_df = REVENUE_MART.read(_build_warehouse_with_mart(spark, data_dir))
    raw = RawZone(spark, data_dir)

    def build_mart(deals_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
        staged_dfs = OPPORTUNITIES.transform(deals_df), ACCOUNTS.transform(accounts_df)
        return REVENUE_MART.transform(spark, *staged_dfs)

    source_dfs = [raw.read(RAW_OPPORTUNITIES), raw.read(RAW_ACCOUNTS)]
    return audit_tag_coverage(mart_df, build_mart, source_dfs, OPPORTUNITIES.key)


def masked_mart_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the revenue mart with each role's masking applied and return the union."""
    warehouse = _build_warehouse_with_mart(spark, data_dir)
    role_tables = publish_for_roles(
        REVENUE_MART.table(warehouse),
        lambda role: warehouse.table(MARTS, f"{REVENUE_MART.name}_for_{role}"),
    )
    return union_with_label(
        "role", {role: table.read() for role, table in role_tables.items()}
    )


def masked_raw_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the financial value of every raw CRM row with each role's masking applied."""
    raw = RawZone(spark, data_dir)
    sources = {
        table.name: raw.read(table) for table in (RAW_ACCOUNTS, RAW_OPPORTUNITIES)
    }

    def select_financials(df: DataFrame) -> DataFrame:
        [(column, tag)] = get_tags(df.schema).items()
        return df.selectExpr(
            f"{df.columns[0]} AS record_id",
            f"'{tag.value}' AS tag_value",
            f"CAST({column} AS decimal(20,4)) AS financial_value",
        )

    def mask_sources(role: str) -> DataFrame:
        masked = {
            name: select_financials(mask_for_role(df, role))
            for name, df in sources.items()
        }
        return union_with_label("table_name", masked)

    # The column holds both deal amounts and ARR, so apply the more restrictive tag.
    all_roles_df = union_with_label(
        "role", {role: mask_sources(role) for role in ROLES}
    )
    return with_tags(all_roles_df, {"financial_value": ARR})


def masking_on_any_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same SQL as each role. Values masked for a role cannot affect its result."""
    tables = {
        REVENUE_MART.name: REVENUE_MART.read(
            _build_warehouse_with_mart(spark, data_dir)
        ),
        RAW_ACCOUNTS.name: RawZone(spark, data_dir).read(RAW_ACCOUNTS),
    }

    def run_query(role: str) -> DataFrame:
        session = RoleSession(spark, role, tables)
        session.derive("account_values", ACCOUNT_VALUES_SQL)
        return session.sql(STATE_VALUES_SQL)

    results = {role: run_query(role) for role in ROLES}
    return with_tags(union_with_label("role", results), get_tags(results[ADMIN].schema))


def published_mart_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the public mart as a downstream consumer and write that consumer's territory mart."""
    consumer = Consumer(
        _build_warehouse_with_mart(spark, data_dir), "territories", ANALYST
    )
    totals_df = territory_totals(consumer.read(REVENUE_MART.name))
    table = consumer.table("territory_totals")
    table.replace(totals_df)
    return table.read()
