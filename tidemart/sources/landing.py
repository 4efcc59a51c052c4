"""Ingestion of telemetry files into the append-only page-view log.

A delivery is one JSON-lines file, in one or more parts, in the partition folder
``<landing>/arrived_at=<time>/file_name=<URL-encoded name>/``. Each file name is loaded only once,
so all its parts must arrive together. Lines are appended unchanged, even if malformed or
duplicated; validation and deduplication happen in staging.

If a file name is too long for a folder name, ``~`` and a digest are used instead. Each line of
such a file is prefixed with the URL-encoded name and a space, which are stripped on read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    length,
    lit,
    regexp_extract,
    sha2,
    split,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from tidemart.functions.json_text import json_string, parse_json_object
from tidemart.functions.text import is_blank
from tidemart.functions.times import timestamp
from tidemart.operators.joins import lookup_join
from tidemart.session import create_empty_df, create_small_df
from tidemart.sources.raw import LOADED_AT, RAW_PAGE_VIEWS, RawZone
from tidemart.storage.files import HadoopPath
from tidemart.storage.periods import with_day_partition, with_month_partition
from tidemart.storage.scratch import materialize
from tidemart.storage.table import Table

# An arrival folder is assumed complete once a folder this much newer has been loaded.
LATE_ARRIVAL_WINDOW = timedelta(days=1)

# Spark escapes the encoded name again, and file systems limit names to 255 characters.
_MAX_FOLDER_NAME_LENGTH = 140
_DIGEST_MARKER = "~"

_PARTITION_SCHEMA = "arrived_at timestamp_ntz, file_name string"
_LINE_SCHEMA = f"line string, {_PARTITION_SCHEMA}"
_BINARY_FILE_SCHEMA = f"path string, modificationTime timestamp, length long, content binary, {_PARTITION_SCHEMA}"
_ENVELOPE_SCHEMA = (
    "struct<event_id variant, account_id variant, event_timestamp string>"
)
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?)Z?\z"


def encode_folder_and_line(file_name: Column, line: Column) -> tuple[Column, Column]:
    """Return the encoded folder name and line that a producer writes to the landing folder."""
    encoded = url_encode(file_name)
    fits = length(encoded) <= _MAX_FOLDER_NAME_LENGTH
    digest = concat(lit(_DIGEST_MARKER), sha2(file_name, 256))
    # Readers strip a byte-order mark at the start of a part file; a blank line preserves it.
    escaped = when(line.startswith("\ufeff"), concat(lit("\n"), line)).otherwise(line)
    prefixed = concat_ws(" ", encoded, line)
    return when(fits, encoded).otherwise(digest), when(fits, escaped).otherwise(
        prefixed
    )


def _decode_lines(lines: DataFrame) -> DataFrame:
    is_hashed = col("file_name").startswith(_DIGEST_MARKER)
    name, line = (get(split("line", " ", 2), i) for i in range(2))
    encoded = coalesce(when(is_hashed, name), "file_name", lit(""))
    return lines.withColumns(
        {
            "file_name": url_decode(encoded),
            "line": when(is_hashed, line).otherwise(col("line")),
        }
    )


def _encode_folder_name(file_name: Column) -> Column:
    return encode_folder_and_line(file_name, lit(""))[0].alias("folder")


def _read_arrivals(
    spark: SparkSession,
    landing_path: str,
    arrivals: Sequence[str],
    file_format: str,
    schema: str,
) -> DataFrame:
    """Read the given arrival folders, adding each file's canonical encoded name as ``folder``."""
    files = create_empty_df(spark, StructType.fromDDL(schema))
    if arrivals:
        reader = (
            spark.read.schema(schema)
            .format(file_format)
            .option("basePath", landing_path)
        )
        files = reader.load([f"{landing_path}/{name}" for name in arrivals])
    name = coalesce("file_name", lit(""))
    folder = when(name.startswith(_DIGEST_MARKER), name).otherwise(
        _encode_folder_name(url_decode(name))
    )
    return files.withColumn("folder", folder)


def _list_arrivals(spark: SparkSession, landing_path: str) -> list[str]:
    return HadoopPath(spark, f"{landing_path}/arrived_at=*").matches()


def read_deliveries(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read every ``line`` in the landing folder, with its ``file_name`` and ``arrived_at``."""
    lines = _read_arrivals(
        spark, landing_path, _list_arrivals(spark, landing_path), "text", _LINE_SCHEMA
    )
    return _decode_lines(lines).drop("folder")


def stream_deliveries(
    spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Return the streaming equivalent of :func:`read_deliveries`."""
    reader = spark.readStream.schema(_LINE_SCHEMA).format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _decode_lines(reader.load(landing_path))


def parse_log_rows(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a log row. Unparseable ids and timestamps become null."""
    non_blank = lines.filter(~is_blank("line"))
    parsed = non_blank.select(
        "*", inline(array(parse_json_object("line", _ENVELOPE_SCHEMA)))
    )
    iso_timestamp = regexp_extract("event_timestamp", _ISO_TIMESTAMP_PATTERN, 1)
    return parsed.select(
        json_string(col("event_id")).alias("event_id"),
        json_string(col("account_id")).alias("account_id"),
        iso_timestamp.try_cast("timestamp_ntz").alias("event_timestamp"),
        col("line").alias("payload"),
        col("file_name").alias("_filename"),
        col("arrived_at").alias(LOADED_AT),
    )


def sync_file_ledger(log: Table) -> Table:
    """Update and return the small ledger of processed deliveries, by ``folder`` and arrival time.

    Adds files that reached the log through another writer, or through a run that failed before
    updating the ledger. Only those log rows are read, and usually there are none.
    """
    ledger = Table(log.spark, f"{log.path}_files")
    current_version = log.version()
    ledger.create_if_absent(
        StructType.fromDDL("folder string, arrived_at timestamp_ntz")
    )
    last_synced = ledger.version().progress.get("log", 0)
    if last_synced < current_version.number:
        df = (
            log.written_since(log.version(last_synced))
            if last_synced
            else log.read(current_version)
        )
        file_names = df.select("_filename").dropna().distinct()
        ledger.append(
            file_names.select(_encode_folder_name(col("_filename"))),
            ("log", current_version.number),
        )
    return ledger


def _list_open_arrivals(processed: DataFrame, landing_path: str) -> list[str]:
    """Return arrival folders that are new or may still receive files. The rest are not scanned."""
    spark = processed.sparkSession
    folders = create_small_df(
        spark, [(name,) for name in _list_arrivals(spark, landing_path)], "name string"
    )
    arrival_time = url_decode(substring_index("name", "=", -1)).cast("timestamp_ntz")
    latest_arrival = processed.agg(F.max("arrived_at")).scalar()
    closed_arrivals = processed.filter(
        col("arrived_at") < latest_arrival - lit(LATE_ARRIVAL_WINDOW)
    )
    open_arrivals = folders.join(
        closed_arrivals, arrival_time == col("arrived_at"), "left_anti"
    )
    return [row.name for row in open_arrivals.collect()]


def _deduplicate_deliveries(
    lines: DataFrame, deliveries: DataFrame, processed: DataFrame
) -> DataFrame:
    """Return the lines of the earliest delivery of each file name not already ``processed``.

    The pending file list is materialized so that Spark has size statistics and shuffles the lines
    only if the list is very large.
    """
    pending = deliveries.groupBy("folder").agg(F.min("arrived_at").alias("arrived_at"))
    pending = materialize(pending.join(processed, "folder", "left_anti"), "due-files")
    return lookup_join(lines, pending, pending.columns, "left_semi")


def initialize_log(log: Table, raw: RawZone) -> None:
    """Seed the log from the raw page views if it does not exist. The raw table is not modified."""
    if not log.exists() and raw.has(RAW_PAGE_VIEWS):
        log.append(with_month_partition(raw.read(RAW_PAGE_VIEWS), LOADED_AT))


def ingest_files(
    log: Table, landing_path: str, force: bool = False, now: datetime | None = None
) -> DataFrame:
    """Append the new files in ``landing_path`` to the log and return the appended rows.

    Set ``force`` for a backfill to append every delivery, including those already processed.

    ``now`` sets the load timestamp, which puts even an old file above the staged table's
    watermark. If it is omitted, as in a replay, each file's arrival time is used instead.
    """
    spark = log.spark
    start_version = log.version()
    ledger = sync_file_ledger(log)
    processed = ledger.read()
    arrivals = (
        _list_arrivals(spark, landing_path)
        if force
        else _list_open_arrivals(processed, landing_path)
    )
    files = _read_arrivals(
        spark, landing_path, arrivals, "binaryFile", _BINARY_FILE_SCHEMA
    ).select(*processed.columns)
    deliveries = materialize(
        files.distinct().join(processed, processed.columns, "left_anti"), "deliveries"
    )
    if not force and deliveries.isEmpty():
        return create_empty_df(spark, StructType.fromDDL(RAW_PAGE_VIEWS.schema))

    lines = _read_arrivals(spark, landing_path, arrivals, "text", _LINE_SCHEMA)
    df = parse_log_rows(
        _decode_lines(
            lines if force else _deduplicate_deliveries(lines, deliveries, processed)
        )
    )
    log.append(
        with_day_partition(
            df.withColumn(LOADED_AT, timestamp(now)) if now else df, LOADED_AT
        )
    )
    ledger.append(deliveries, ("log", log.version().number))
    return log.written_since(start_version)
