"""Staged accounts: the latest row per account, with normalised labels and revenue excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemart.functions.text import clean_label
from tidemart.operators.latest import get_latest_per_key
from tidemart.sources.raw import SYNCED_AT

KEY = "account_id"
ATTRIBUTES = ("account_name", "industry", "billing_state", "customer_tier")

# Keep the latest sync; break ties on raw values so that the result is deterministic.
RANKING = (SYNCED_AT, *ATTRIBUTES, "created_date")


def newest_accounts(
    raw: DataFrame, per_stamp: bool = False, partitions: int | None = None
) -> DataFrame:
    """Return the latest raw row per account, or per account and sync timestamp if ``per_stamp``.

    The restricted ``arr`` column is never read: rows that differ only in it stage identically.
    """
    key = [KEY, SYNCED_AT] if per_stamp else [KEY]
    return get_latest_per_key(raw.drop("arr"), key, RANKING, partitions)


def clean_accounts(raw: DataFrame) -> DataFrame:
    """Normalise the labels and exclude the restricted ``arr`` column."""
    return raw.select(
        KEY,
        "account_name",
        clean_label("industry").alias("industry"),
        "billing_state",
        clean_label("customer_tier").alias("customer_tier"),
        "created_date",
        SYNCED_AT,
    )


def stage_accounts(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Return the latest cleaned row for each account."""
    return clean_accounts(newest_accounts(raw, partitions=partitions))
