"""Bucketed, sorted Parquet folders.

Joins, windows and aggregations on the bucket key need no shuffle. Spark supports bucketing only
through its catalog, so each folder is registered on write as an external table in its
environment's namespace. Readers register it only if their catalog does not persist across
sessions. These tables expose unmasked rows, so give the namespace the same access controls as
the files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemart.session import MEGABYTE, get_input_bytes, get_shuffle_partitions
from tidemart.storage.periods import PARTITION_COLUMN, with_month_partition
from tidemart.storage.scratch import new_scratch_path

# Each bucket is sorted by one task, and rows take five to ten times their Parquet size in memory.
BUCKET_BYTES = 32 * MEGABYTE

# Spark's default codec, Snappy, does not compress random ids.
COMPRESSION = "zstd"

_REGISTRATION_LOCK = Lock()


def _catalog_table_name(namespace: str, folder: str) -> str:
    return (
        f"spark_catalog.`{namespace}`.folder_{sha256(folder.encode()).hexdigest()[:32]}"
    )


def _create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.`{namespace}`")


@dataclass(frozen=True)
class TableLayout:
    """File layout options: a fixed bucket count and a timestamp column for monthly partitions."""

    buckets: int | None = None
    stamp: str | None = None


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``key`` into ``count`` sorted files, per month of ``stamp`` if set."""

    key: Sequence[str]
    count: int
    stamp: str | None = None

    @classmethod
    def sized_for(
        cls, rows: DataFrame, key: Sequence[str], layout: TableLayout = TableLayout()
    ) -> BucketSpec:
        """Use the layout's bucket count, or one per 32 MB of input with enough to use the cores.

        Input of unknown size, such as a stream's first batch, gets one per shuffle partition.
        """
        spark = rows.sparkSession
        size = get_input_bytes(rows)
        num_buckets = get_shuffle_partitions(spark)
        if size is not None:
            num_buckets = max(
                min(num_buckets, spark.sparkContext.defaultParallelism),
                size // BUCKET_BYTES,
            )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            list(key), layout.buckets or min(num_buckets, max_buckets), layout.stamp
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. No shuffle occurs if the input already matches."""
        return rows.repartition(self.count, *self.key)

    def materialize(self, rows: DataFrame, label: str, namespace: str) -> DataFrame:
        """Write ``rows`` to scratch space and read them back with this bucketing preserved."""
        folder = new_scratch_path(rows.sparkSession, label)
        BucketSpec(self.key, self.count).write(rows, folder, namespace)
        return self.read(rows.sparkSession, rows.schema, folder, namespace)

    def write(self, rows: DataFrame, folder: str, namespace: str) -> None:
        """Write ``rows`` to a new folder as bucketed, sorted Parquet files."""
        rows = self.deal(rows)
        writer = (
            with_month_partition(rows, self.stamp).write.partitionBy(PARTITION_COLUMN)
            if self.stamp
            else rows.write
        )
        writer = writer.bucketBy(self.count, *self.key).sortBy(*self.key)
        writer = writer.option("compression", COMPRESSION)
        _create_namespace(rows.sparkSession, namespace)
        writer.saveAsTable(
            _catalog_table_name(namespace, folder), format="parquet", path=folder
        )

    def read(
        self, spark: SparkSession, schema: StructType, folder: str, namespace: str
    ) -> DataFrame:
        """Read a folder or glob as one partition per bucket. Newer columns may be missing."""
        table_name = _catalog_table_name(namespace, folder)
        with _REGISTRATION_LOCK:
            if not spark.catalog.tableExists(table_name):
                key_sql = ", ".join(f"`{column}`" for column in self.key)
                location = folder.replace("'", r"\'")
                _create_namespace(spark, namespace)
                spark.sql(
                    f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
                    f" OPTIONS (recursiveFileLookup true) CLUSTERED BY ({key_sql})"
                    f" SORTED BY ({key_sql}) INTO {self.count} BUCKETS LOCATION '{location}'"
                )
        return spark.table(table_name)
