"""Staged opportunities: the latest row per deal, unless that row is a soft delete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemart.functions.deals import MONEY_TYPE
from tidemart.functions.text import clean_label
from tidemart.operators.latest import get_latest_per_key
from tidemart.sources.raw import SYNCED_AT
from tidemart.storage.table import DELETED_COLUMN

KEY = "opportunity_id"

# Keep the latest sync; break ties on raw values so that the result is deterministic.
RANKING = (
    SYNCED_AT,
    "account_id",
    "owner_id",
    "stage_name",
    "amount",
    "close_date",
    "created_date",
    "last_modified_date",
    "is_deleted",
)


def newest_opportunities(
    raw: DataFrame, per_stamp: bool = False, partitions: int | None = None
) -> DataFrame:
    """Return the latest raw row per deal, or per deal and sync timestamp, including deletes."""
    key = [KEY, SYNCED_AT] if per_stamp else [KEY]
    return get_latest_per_key(raw, key, RANKING, partitions)


def drop_soft_deleted(raw: DataFrame) -> DataFrame:
    """Drop soft-deleted rows and rows where ``is_deleted`` is null."""
    return raw.filter("NOT is_deleted")


def clean_opportunities(raw: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Normalise the stage name, round the amount to cents and pass ``extra_columns`` through."""
    return raw.select(
        KEY,
        "account_id",
        "owner_id",
        clean_label("stage_name").alias("stage_name"),
        col("amount").cast(MONEY_TYPE).alias("amount"),
        "close_date",
        "created_date",
        "last_modified_date",
        SYNCED_AT,
        *extra_columns,
    )


def stage_opportunities(
    raw: DataFrame, extra_columns: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Return the latest cleaned row for each non-deleted deal.

    Deletes are filtered out here, so merging the result never removes a deal from the target.
    """
    latest = newest_opportunities(raw, partitions=partitions)
    return clean_opportunities(drop_soft_deleted(latest), extra_columns)


def stage_opportunities_and_deletes(raw: DataFrame) -> DataFrame:
    """Like :func:`stage_opportunities`, but keep deleted deals as tombstones for a merge."""
    changes = newest_opportunities(raw).filter("is_deleted IS NOT NULL")
    return clean_opportunities(changes, ["is_deleted"]).withColumnRenamed(
        "is_deleted", DELETED_COLUMN
    )
