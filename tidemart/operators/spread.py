"""Repartition small inputs to parallelize expensive work across the cluster, and detect key skew.

A megabyte of compressed JSON takes far longer to parse than to shuffle. Inputs that are large
enough to keep every core busy are never repartitioned.
"""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from tidemart.session import MEGABYTE, count_input_files, get_input_bytes
from tidemart.storage.files import HadoopPath

# Spark's default lower and upper bounds on input split size.
_LEAST_SPLIT = 4 * MEGABYTE
_MAX_SPLIT_BYTES = 128 * MEGABYTE

# Beyond this many files, the cost of fetching their sizes cancels out the gain from repartitioning.
_MAX_FILES_MEASURED = 200

# Sample fraction for hot key detection. Sample counts below the minimum may be noise.
_SAMPLED_SHARE = 0.001
_MIN_HOT_KEY_SAMPLES = 10


def repartition_if_small(rows: DataFrame, bunched: bool = False) -> DataFrame:
    """Repartition evenly if the input files are too few and too small to give each core a split.

    Set ``bunched`` if a filter keeps only a contiguous range of each file, such as its newest rows.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if count_input_files(rows) >= min(num_cores, _MAX_FILES_MEASURED):
        return rows
    files = rows.inputFiles()
    input_bytes = sum(HadoopPath(spark, unquote(file)).size() for file in files)
    num_splits = max(
        len(files), input_bytes // (_MAX_SPLIT_BYTES if bunched else _LEAST_SPLIT)
    )
    num_partitions = min(num_cores, input_bytes // MEGABYTE)
    return rows.repartition(num_partitions) if num_partitions > num_splits else rows


class KeyCounts(NamedTuple):
    """Exact total (``rows``) and non-null-key (``keyed``) row counts, plus key sample statistics."""

    rows: int
    keyed: int
    sightings: int
    most_sightings: int

    @classmethod
    def of_unique(cls, rows: int) -> KeyCounts:
        """Return the counts for an input in which every row has a unique, non-null key."""
        return cls(rows, rows, rows, min(rows, 1))


def _sample_key_counts(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``count`` per sampled key. All other rows are counted under a null ``value``."""
    sampled_key_sql = f"IF(rand(0) < {_SAMPLED_SHARE}, `{key}`, NULL) AS value"
    grouped = rows.selectExpr(sampled_key_sql, f"`{key}` AS key").groupBy("value")
    return grouped.agg(count("*").alias("count"), count("key").alias("keyed"))


def _hot_key_threshold(counts: KeyCounts, partitions: int) -> float:
    return max(counts.sightings / partitions, _MIN_HOT_KEY_SAMPLES)


def count_keys(rows: DataFrame, key: str) -> KeyCounts:
    """Count rows and sample key frequencies in a single pass over the key column."""
    sample_count_sql = "IF(value IS NULL, 0, count)"
    agg_exprs = (
        "sum(count)",
        "sum(keyed)",
        f"sum({sample_count_sql})",
        f"max({sample_count_sql})",
    )
    return KeyCounts(
        *(
            total or 0
            for total in _sample_key_counts(rows, key).selectExpr(*agg_exprs).first()
        )
    )


def has_hot_key(
    rows: DataFrame, key: str, partitions: int, counts: KeyCounts | None = None
) -> bool:
    """Return whether any non-null key has more rows than the average across ``partitions``.

    This is an estimate, so use it only to choose between equivalent query plans. A single-split
    input is never considered skewed, since one task reads all of it anyway. Pass precomputed
    ``counts`` to avoid rescanning the input.
    """
    input_bytes = get_input_bytes(rows)
    if input_bytes is not None and input_bytes <= _LEAST_SPLIT:
        return False
    counts = counts or count_keys(rows, key)
    return counts.most_sightings > _hot_key_threshold(counts, partitions)


def find_hot_keys(rows: DataFrame, key: str, partitions: int) -> list:
    """Return the keys above the :func:`has_hot_key` threshold, always fewer than ``partitions``."""
    threshold = _hot_key_threshold(count_keys(rows, key), partitions)
    hot_keys = _sample_key_counts(rows, key).filter(
        isnotnull("value") & (col("count") > threshold)
    )
    return [row["value"] for row in hot_keys.collect()]
