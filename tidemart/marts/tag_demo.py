"""A one-row table for verifying that tags and masks take effect in any environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.functions.deals import MONEY_TYPE
from tidemart.governance.tags import ARR

TAGS = {"revenue_amount": ARR}

# A dummy revenue figure that only the admin role should be able to see.
DEMO_REVENUE = "123456.78"


def tag_demo(spark: SparkSession) -> DataFrame:
    """Build the one-row demo DataFrame."""
    return spark.sql(
        f"SELECT 1 AS demo_id, CAST({DEMO_REVENUE} AS {MONEY_TYPE}) AS revenue_amount"
    )
