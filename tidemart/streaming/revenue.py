"""Incremental updates to the revenue mart from the CRM sync feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import DataStreamWriter

from tidemart.governance.tags import AMOUNT
from tidemart.marts.revenue import build_revenue_mart
from tidemart.operators.joins import lookup_join
from tidemart.operators.merge import merge_into, ranks_higher
from tidemart.plans.models import IncrementalModel
from tidemart.plans.project import REVENUE_MART
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.raw import RAW_ACCOUNTS, RAW_OPPORTUNITIES, SYNCED_AT, RawZone
from tidemart.staging import accounts, opportunities
from tidemart.storage.scratch import materialize
from tidemart.storage.table import DELETED_COLUMN
from tidemart.streaming.runner import for_each_batch

# The latest record per key. Records are stored raw because raw values break ties. Soft-deleted
# deals are kept as tombstones so that an older, late-arriving record cannot restore them.
LATEST_ACCOUNTS = IncrementalModel(
    name="newest_account_rows",
    pipeline=REVENUE_MART.pipeline,
    source=RAW_ACCOUNTS,
    key=accounts.KEY,
    stamp=SYNCED_AT,
    transform=accounts.newest_accounts,
    replace_when=ranks_higher(accounts.RANKING),
)
LATEST_OPPORTUNITIES = IncrementalModel(
    name="newest_opportunity_rows",
    pipeline=REVENUE_MART.pipeline,
    source=RAW_OPPORTUNITIES,
    key=opportunities.KEY,
    stamp=SYNCED_AT,
    transform=lambda df: opportunities.newest_opportunities(df.drop("lead_source")),
    replace_when=ranks_higher(opportunities.RANKING),
    tags={"amount": AMOUNT},
)


def _materialize_keys(df: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct keys so Spark knows their size and can broadcast a small set."""
    return materialize(df.select(key).distinct(), "keys")


@dataclass(frozen=True)
class StreamingRevenueMart:
    """A revenue mart that matches a full refresh after every batch, regardless of batch order."""

    warehouse: Warehouse

    def initialise(self, raw: RawZone) -> None:
        """Bootstrap from the CRM snapshots. The mart is stored with a key to support upserts."""
        warehouse = self.warehouse
        builds = [
            lambda: LATEST_ACCOUNTS.run(warehouse, raw, full_refresh=True),
            lambda: LATEST_OPPORTUNITIES.run(warehouse, raw, full_refresh=True),
        ]
        run_concurrently(warehouse.spark, builds)
        deals = opportunities.clean_opportunities(
            opportunities.drop_soft_deleted(LATEST_OPPORTUNITIES.read(warehouse))
        )
        mart_df = REVENUE_MART.conformed(
            build_revenue_mart(deals, self._accounts()), warehouse
        )
        REVENUE_MART.table(warehouse).replace(
            mart_df, [opportunities.KEY], REVENUE_MART.revision
        )

    def apply(self, account_syncs: DataFrame, deal_syncs: DataFrame) -> None:
        """Merge one batch from each feed and recompute only the mart rows it can affect.

        Affected rows are derived from the batch's keys, not from what the merges changed, so
        replaying a batch after a crash between the writes still brings the mart up to date.
        """
        warehouse = self.warehouse
        *_, account_ids, deal_ids = run_concurrently(
            warehouse.spark,
            [
                lambda: LATEST_ACCOUNTS.merge(warehouse, account_syncs),
                lambda: LATEST_OPPORTUNITIES.merge(warehouse, deal_syncs),
                lambda: _materialize_keys(account_syncs, accounts.KEY),
                lambda: _materialize_keys(deal_syncs, opportunities.KEY),
            ],
        )
        affected_df = materialize(self.affected_deals(account_ids, deal_ids), "deals")
        merge_into(
            REVENUE_MART.table(warehouse),
            self.changes(affected_df),
            [opportunities.KEY],
        )

    def affected_deals(self, account_ids: DataFrame, deal_ids: DataFrame) -> DataFrame:
        """Return the stored deals in ``deal_ids``, plus the non-deleted deals of ``account_ids``.

        At most the two ID columns of the deals table are shuffled; full rows stay bucketed.
        """
        deals = LATEST_OPPORTUNITIES.read(self.warehouse)
        active_deals = opportunities.drop_soft_deleted(deals).select(
            opportunities.KEY, accounts.KEY
        )
        account_deals = lookup_join(
            active_deals, account_ids, [accounts.KEY], "left_semi"
        )
        affected_ids = deal_ids.union(account_deals.select(opportunities.KEY))
        return deals.join(affected_ids, opportunities.KEY, "left_semi")

    def changes(self, deals: DataFrame) -> DataFrame:
        """Build mart rows for the given stored deals, filtering accounts before the wide join."""
        flagged_deals = deals.withColumn(
            DELETED_COLUMN, expr("is_deleted IS NOT FALSE")
        )
        account_ids = deals.select(accounts.KEY).distinct()
        matched_accounts = self._accounts().join(account_ids, accounts.KEY, "left_semi")
        mart_df = build_revenue_mart(
            opportunities.clean_opportunities(flagged_deals, [DELETED_COLUMN]),
            matched_accounts,
            [DELETED_COLUMN],
        )
        return REVENUE_MART.tagged(mart_df, self.warehouse)

    def follow(
        self, account_syncs: DataFrame, deal_syncs: DataFrame, checkpoint: str
    ) -> DataStreamWriter:
        """Consume both feeds in one streaming query, so that the mart has a single writer."""
        combined_syncs = account_syncs.select(struct("*").alias("account")).unionByName(
            deal_syncs.select(struct("*").alias("deal")), allowMissingColumns=True
        )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.apply(
                batch_df.filter("account IS NOT NULL").select("account.*"),
                batch_df.filter("deal IS NOT NULL").select("deal.*"),
            )

        return for_each_batch(combined_syncs, checkpoint, process_batch)

    def _accounts(self) -> DataFrame:
        return accounts.clean_accounts(LATEST_ACCOUNTS.read(self.warehouse))
