"""Partitioning by load date, so that scans can prune files.

Each partition is named after the last day of its period. Readers parse that value from the file
path rather than a column, so a table has the same schema whether or not it is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, last_day, regexp_extract

PARTITION_COLUMN = "_loaded_by"


def with_day_partition(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add a daily partition column derived from ``timestamp_col``."""
    return df.withColumn(PARTITION_COLUMN, col(timestamp_col).cast("date"))


def with_month_partition(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add a monthly partition column derived from ``timestamp_col``."""
    return df.withColumn(PARTITION_COLUMN, last_day(col(timestamp_col).cast("date")))


def get_file_partition(df: DataFrame) -> Column:
    """Return the partition value from each row's file path, or an empty string if it has none.

    Filtering on this column prunes non-matching files.
    """
    path = df.metadataColumn("_metadata")["file_path"]
    return regexp_extract(path, rf"/{PARTITION_COLUMN}=(\d{{4}}-\d\d-\d\d)/[^/]*$", 1)
