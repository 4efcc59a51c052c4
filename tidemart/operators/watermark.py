"""High watermarks for incremental loads: read only source rows added since the last load."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros, xxhash64

from tidemart.functions.times import timestamp
from tidemart.session import count_input_files
from tidemart.storage.periods import get_file_partition
from tidemart.storage.table import Table

# Default watermark for a table with no timestamp values.
INITIAL_WATERMARK = datetime(1900, 1, 1)

# Above this many files, filter by modification time, since an IN list would bloat the query plan.
_MOST_FILES_LISTED = 10_000


def get_high_watermark(table: Table, stamp: str) -> datetime:
    """Return the maximum ``stamp`` value among the published rows of ``table``."""
    return table.greatest(stamp) or INITIAL_WATERMARK


def filter_after_watermark(
    source: DataFrame,
    stamp: str,
    watermark: datetime,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Keep rows with ``stamp > watermark``, or ``stamp >= watermark - lookback`` if one is set."""
    if lookback is None:
        is_new = col(stamp) > timestamp(watermark)
    else:
        is_new = col(stamp) >= timestamp(watermark) - lit(lookback)
    first_day = (watermark - (lookback or timedelta(0))).date()
    return _prune_old_files(source, is_new, first_day).filter(is_new)


def _prune_old_files(source: DataFrame, is_new: Column, first_day: date) -> DataFrame:
    """Prune files with no new rows so that later scans skip them.

    Spark cannot skip Parquet row groups on a ``TIMESTAMP_NTZ`` column. After partition pruning,
    a scan of only the timestamp column finds the files with new rows. If there are too many to
    list, all files modified at or after the oldest match are kept.
    """
    if count_input_files(source) <= 1:
        return source
    try:
        file_metadata = source.metadataColumn("_metadata")
    except AnalysisException:
        return source
    partition = get_file_partition(source)
    path_hash = xxhash64(file_metadata["file_path"])
    modified_at = unix_micros(file_metadata["file_modification_time"])
    recent_df = source.filter((partition == "") | (partition >= first_day.isoformat()))
    files_df = recent_df.filter(is_new).select(
        modified_at.alias("written_at"), path_hash.alias("digest")
    )
    matched_files = (
        files_df.distinct().orderBy("written_at").take(_MOST_FILES_LISTED + 1)
    )
    if len(matched_files) > _MOST_FILES_LISTED:
        return recent_df.filter(modified_at >= matched_files[0].written_at)
    return source.filter(path_hash.isin([row.digest for row in matched_files]))
