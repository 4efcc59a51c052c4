"""Replay of archived raw data into a landing folder, for backfills and stream reruns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    pmod,
    translate,
    xxhash64,
)

from tidemart.session import MEGABYTE, estimate_partitions
from tidemart.sources.landing import encode_folder_and_line
from tidemart.storage.buckets import COMPRESSION
from tidemart.storage.files import HadoopPath
from tidemart.storage.scratch import new_scratch_path

# Longer files are split into parts and written by multiple tasks.
LINES_PER_PART = 20_000

# Small row groups let all cores read a batch in parallel, even if only a few tasks wrote it.
ROW_GROUP_BYTES = 4 * MEGABYTE


def write_landing_files(lines: DataFrame) -> str:
    """Write archived telemetry lines as text files to a new landing folder and return its path."""
    landing_path = new_scratch_path(lines.sparkSession, "landing")
    folder, line = encode_folder_and_line(
        col("file_name"), translate("line", "\r\n", "  ")
    )
    encoded_lines = lines.select(
        "arrived_at", folder.alias("file_name"), "line_no", line.alias("line")
    )
    partition_columns = ["arrived_at", "file_name"]
    part_id = expr(f"line_no DIV {LINES_PER_PART}")
    (
        encoded_lines.repartition(
            estimate_partitions(lines, MEGABYTE), *partition_columns, part_id
        )
        .sortWithinPartitions(*partition_columns, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_columns)
        .text(landing_path)
    )
    return landing_path


class Replay:
    """Splits rows into ``count`` batches and delivers them to a landing folder one at a time."""

    def __init__(self, rows: DataFrame, batch_id: Column, count: int) -> None:
        """Write the pending batches. ``batch_id`` assigns each row to batch 0 to ``count - 1``."""
        self.count = count
        self.partitions = estimate_partitions(rows, 32 * MEGABYTE)
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = new_scratch_path(self._spark, "replay")
        writer = rows.withColumn("delivery", batch_id.cast("int")).write.partitionBy(
            "delivery"
        )
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(f"{self._folder}/waiting", compression=COMPRESSION)
        HadoopPath(self._spark, f"{self._folder}/landing").make_folder()

    @classmethod
    def unordered(cls, rows: DataFrame, count: int) -> Replay:
        """Hash rows into batches of roughly equal size, ignoring time order."""
        return cls(rows, pmod(xxhash64(*rows.columns), lit(count)), count)

    @classmethod
    def in_order_of(cls, rows: DataFrame, stamp: str, count: int) -> Replay:
        """Split rows into roughly equal batches ordered by ``stamp``. Ties share a batch."""
        percentiles = [i / count for i in range(1, count)]
        boundaries = rows.agg(percentile_approx(stamp, percentiles, 100)).scalar()
        batch_id = sum(
            (col(stamp) > get(boundaries, i)).cast("int") for i in range(count - 1)
        )
        return cls(rows, coalesce(batch_id, lit(0)), count)

    def stream(self) -> DataFrame:
        """Read the landing folder as a stream, using the input schema."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self._folder}/landing")

    def deliver(self, number: int) -> None:
        """Move one batch into the landing folder."""
        pending_path = HadoopPath(
            self._spark, f"{self._folder}/waiting/delivery={number}"
        )
        if pending_path.exists():
            pending_path.move_to(f"{self._folder}/landing/{number}")

    def conclude(self, rows: DataFrame) -> None:
        """Write ``rows`` to the landing folder as a final batch, after all the others."""
        rows.write.parquet(f"{self._folder}/landing/{self.count}")
