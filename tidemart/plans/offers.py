"""Overwrite a published mart with externally produced data, subject to its schema contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tidemart.plans.models import MartModel
from tidemart.plans.warehouse import Warehouse
from tidemart.quality.contracts import ContractError


def publish_if_valid(
    model: MartModel, warehouse: Warehouse, df: DataFrame
) -> DataFrame:
    """Publish ``df`` if it satisfies the mart's schema contract.

    Returns one row with whether it was accepted, the first violation if any, and the published
    table's row and column counts.
    """
    violation_type = column = None
    try:
        model.publish(warehouse, df)
    except ContractError as exc:
        violation_type, column = exc.breaches[0]
    published_df = model.read(warehouse)
    return published_df.agg(
        lit(violation_type is None).alias("accepted"),
        lit(violation_type).cast("string").alias("problem"),
        lit(column).cast("string").alias("column_name"),
        count("*").alias("published_rows"),
        lit(len(published_df.columns)).alias("published_columns"),
    )
