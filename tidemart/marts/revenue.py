"""The revenue mart: every live deal with its account and its forecast measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemart.functions.deals import (
    MONEY_TYPE,
    days_to_close,
    stage_bucket,
    weighted_amount,
)
from tidemart.governance.tags import AMOUNT
from tidemart.operators.joins import lookup_join

# The columns that consumers of the public mart can rely on.
CONTRACT = {
    "opportunity_id": "string",
    "account_id": "string",
    "account_name": "string",
    "industry": "string",
    "customer_tier": "string",
    "billing_state": "string",
    "owner_id": "string",
    "stage_name": "string",
    "amount": MONEY_TYPE,
    "close_date": "date",
    "created_date": "timestamp_ntz",
    "days_to_close": "bigint",
    "pipeline_stage_bucket": "string",
    "weighted_amount": MONEY_TYPE,
}
TAGS = {"amount": AMOUNT, "weighted_amount": AMOUNT}


def build_revenue_mart(
    opportunities: DataFrame, accounts: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the mart with one row per staged deal, passing ``extra_columns`` through.

    Deals with no matching account are kept, with null account attributes.
    """
    account_attributes = accounts.select(
        "account_id", "account_name", "industry", "customer_tier", "billing_state"
    )
    stage = col("stage_name")
    measures = {
        "days_to_close": days_to_close(col("created_date"), col("close_date")),
        "pipeline_stage_bucket": stage_bucket(stage),
        "weighted_amount": weighted_amount(col("amount"), stage),
    }
    deals = lookup_join(opportunities, account_attributes, ["account_id"])
    return deals.withColumns(measures).selectExpr(*CONTRACT, *extra_columns)
