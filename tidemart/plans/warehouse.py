"""Warehouse directory layout for tables, reports and checkpoints."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tidemart.plans.targets import AUDIT, PROD, RAW, Target
from tidemart.storage.files import HadoopPath
from tidemart.storage.scratch import new_scratch_path
from tidemart.storage.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<root>/<database>/<schema>/<table>``, named according to ``target``."""

    spark: SparkSession
    root: str
    target: Target = PROD

    @classmethod
    def fresh(cls, spark: SparkSession, target: Target = PROD) -> Warehouse:
        """Create an empty warehouse in the cluster's scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"), target)

    def folder(self, layer: str | None, name: str) -> str:
        """Return the target's storage path for ``name`` in ``layer`` (staging by default)."""
        return "/".join((self.root, *self.target.table_name(layer, name)))

    def table(self, layer: str | None, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(
            self.spark, self.folder(layer, name), f"{self.target.database}_files"
        )

    @property
    def log(self) -> Table:
        """The append-only page-view log that telemetry files are ingested into."""
        return self.table(RAW, "page_view_log")

    @property
    def quarantine(self) -> Table:
        """The table of log rows that violate the event contract."""
        return self.table(AUDIT, "rejected_page_views")

    def keep_report(self, prefix: str, content: str) -> str:
        """Write a small JSON report to the warehouse and return its path."""
        name = f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}.json"
        path = f"{self.folder(AUDIT, '_reports')}/{name}"
        HadoopPath(self.spark, path).create_text(content)
        return path

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.folder(None, '_streams')}/{stream_name}"
