"""Raw tables written by external loaders, with their declared schemas and tags."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemart.functions.times import timestamp
from tidemart.governance.masking import ADMIN, ROLE_SETTING, mask_for_role
from tidemart.governance.tags import AMOUNT, ARR, Tag, with_tags
from tidemart.storage.files import HadoopPath
from tidemart.storage.table import Table

SYNCED_AT = "_fivetran_synced"
LOADED_AT = "_loaded_at"


@dataclass(frozen=True)
class RawTable:
    """A raw table stored as a Parquet file or folder named ``<name>.parquet``."""

    name: str
    columns: Mapping[str, str]
    tags: Mapping[str, Tag] = field(default_factory=dict)
    holds_json: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


RAW_ACCOUNTS = RawTable(
    "raw_accounts",
    {
        "account_id": "string",
        "account_name": "string",
        "industry": "string",
        "billing_state": "string",
        "customer_tier": "string",
        "created_date": "timestamp_ntz",
        SYNCED_AT: "timestamp_ntz",
        "arr": "decimal(18,2)",
    },
    tags={"arr": ARR},
)
ACCOUNT_SYNCS = replace(RAW_ACCOUNTS, name="account_syncs")

RAW_OPPORTUNITIES = RawTable(
    "raw_opportunities",
    {
        "opportunity_id": "string",
        "account_id": "string",
        "owner_id": "string",
        "stage_name": "string",
        "amount": "decimal(18,4)",
        "close_date": "date",
        "created_date": "timestamp_ntz",
        "last_modified_date": "timestamp_ntz",
        "is_deleted": "boolean",
        SYNCED_AT: "timestamp_ntz",
    },
    tags={"amount": AMOUNT},
)
OPPORTUNITY_SYNCS = replace(
    RAW_OPPORTUNITIES,
    name="opportunity_syncs",
    columns={**RAW_OPPORTUNITIES.columns, "lead_source": "string"},
)

RAW_PAGE_VIEWS = RawTable(
    "raw_page_views",
    {
        "event_id": "string",
        "account_id": "string",
        "event_timestamp": "timestamp_ntz",
        "payload": "string",
        "_filename": "string",
        LOADED_AT: "timestamp_ntz",
    },
    holds_json=True,
)
PAGE_VIEW_LINES = RawTable(
    "page_view_lines",
    {
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "line_no": "bigint",
        "line": "string",
    },
)

# The CRM loader writes one snapshot per object and sends later changes to a second table.
SYNC_FEEDS = {
    RAW_ACCOUNTS.name: ACCOUNT_SYNCS,
    RAW_OPPORTUNITIES.name: OPPORTUNITY_SYNCS,
}


@dataclass(frozen=True)
class RawZone:
    """A single run's view of the raw tables in ``folder``.

    ``syncs`` controls whether the CRM sync feeds are visible, and ``loaded_before`` filters out
    later page views; together they allow a build to be rerun as of an earlier date. ``log`` is the
    landing job's page-view log; once it exists, it is read instead of the one in the folder.
    """

    spark: SparkSession
    folder: str
    role: str = ADMIN
    syncs: bool = False
    loaded_before: str | None = None
    log: Table | None = None

    @classmethod
    def current(
        cls, spark: SparkSession, folder: str, log: Table | None = None
    ) -> RawZone:
        """Return a view of all data loaded so far, including any existing sync feeds."""
        return cls(spark, folder, syncs=True, log=log)

    def has(self, table: RawTable) -> bool:
        """Return whether the table exists in the folder."""
        return HadoopPath(self.spark, self._path(table)).exists()

    def as_role(self, role: str) -> RawZone:
        """Return a copy that applies the masking rules for ``role``."""
        return replace(self, role=role)

    def with_syncs(self) -> RawZone:
        """Return a copy that includes the CRM sync feeds."""
        return replace(self, syncs=True)

    def before(self, cutoff: str | None) -> RawZone:
        """Return a copy that limits page views to those loaded before ``cutoff``."""
        return replace(self, loaded_before=cutoff)

    def with_log(self, log: Table) -> RawZone:
        """Return a copy that reads page views from the landing job's ``log``."""
        return replace(self, log=log)

    def read(self, table: RawTable) -> DataFrame:
        """Read a table with its declared schema and tags, masked for the zone and session roles."""
        if table is RAW_PAGE_VIEWS and self.log and self.log.exists():
            df = self.log.read()
        else:
            df = self.spark.read.schema(table.schema).parquet(self._path(table))
        if table is RAW_PAGE_VIEWS and self.loaded_before:
            df = df.filter(col(LOADED_AT) < timestamp(self.loaded_before))
        df = mask_for_role(with_tags(df, table.tags), self.role)
        return mask_for_role(df, self.spark.conf.get(ROLE_SETTING, ADMIN))

    def history(self, table: RawTable) -> DataFrame:
        """Read the union of a source's snapshot and visible syncs, for a full build."""
        df = self.read(table)
        sync_table = self._syncs_of(table)
        return (
            df.unionByName(self.read(sync_table), allowMissingColumns=True)
            if sync_table
            else df
        )

    def feed(self, table: RawTable) -> DataFrame:
        """Read the table that receives a source's new rows, for an incremental run."""
        return self.read(self._syncs_of(table) or table)

    def _syncs_of(self, table: RawTable) -> RawTable | None:
        sync_table = SYNC_FEEDS.get(table.name)
        return (
            sync_table if self.syncs and sync_table and self.has(sync_table) else None
        )

    def _path(self, table: RawTable) -> str:
        return f"{self.folder}/{table.name}.parquet"
