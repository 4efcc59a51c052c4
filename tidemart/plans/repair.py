"""Remove null and duplicate source keys on read so that a gated build can proceed."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemart.sources.raw import (
    ACCOUNT_SYNCS,
    OPPORTUNITY_SYNCS,
    RAW_ACCOUNTS,
    RAW_OPPORTUNITIES,
    RawTable,
    RawZone,
)
from tidemart.staging.accounts import newest_accounts
from tidemart.staging.opportunities import newest_opportunities

_REPAIRS = {
    RAW_ACCOUNTS.name: newest_accounts,
    ACCOUNT_SYNCS.name: newest_accounts,
    RAW_OPPORTUNITIES.name: newest_opportunities,
    OPPORTUNITY_SYNCS.name: newest_opportunities,
}


@dataclass(frozen=True)
class RepairedRawZone(RawZone):
    """A raw zone that returns the latest row per non-null key for the ``repaired`` CRM tables.

    The source files are not modified.
    """

    repaired: Collection[str] = tuple(_REPAIRS)

    def read(self, table: RawTable) -> DataFrame:
        df = super().read(table)
        return _REPAIRS[table.name](df) if table.name in self.repaired else df
