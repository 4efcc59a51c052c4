"""Spark session configuration tuned for the jobs, and related utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

MEGABYTE = 2**20

# The size Spark reports for an input with no statistics.
_UNKNOWN_SIZE = 2**63 - 1

# These settings affect performance and memory use, not results.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed partitions in every join, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use the sort order of bucket files so that a merge does not re-sort the target table.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # A build runs many short queries, so reduce planning overhead and reuse generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; ``settings`` extend and override the defaults."""
    conf = {**SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("tidemart").config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their paths to Python."""
    return len(df._jdf.inputFiles())


def get_input_bytes(df: DataFrame) -> int | None:
    """Return the total input size of ``df`` in bytes, or ``None`` if it is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return size if size < _UNKNOWN_SIZE else None


def estimate_partitions(df: DataFrame, min_partition_bytes: int) -> int:
    """Choose a partition count that targets at least ``min_partition_bytes`` per partition.

    Uses Spark's size estimate, with at least one partition per core, capped at the session's
    shuffle partition count.
    """
    max_partitions = get_shuffle_partitions(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if max_partitions <= cores:
        return max_partitions
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return min(max_partitions, max(cores, size // min_partition_bytes))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings within a ``with`` block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from any plan."""
    return spark.range(0).limit(0).select().to(schema.toNullable())
