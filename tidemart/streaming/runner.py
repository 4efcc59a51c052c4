"""Helpers for starting and running streaming queries.

The streaming functions in this package return an unstarted writer. Use :func:`start` to run it
continuously, or :func:`run_available_now` to run it from a scheduled job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemart.session import overridden
from tidemart.sources.replay import Replay
from tidemart.storage.files import HadoopPath
from tidemart.storage.scratch import shared_root
from tidemart.storage.table import Table

_STREAM_SETTINGS = {
    # Merge session windows in each task before the shuffle to avoid skew from very active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A day of event IDs exceeds the heap. RocksDB keeps state on disk and checkpoints only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted disk, renames are atomic and Hadoop maintains its own checksums. The defaults
# provide no benefit there, and spawn several shell commands for every checkpoint file.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def for_each_batch(
    df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch. A batch may be replayed after a restart."""
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def append_idempotently(
    df: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Append a stream to a table, skipping committed batches that are replayed after a restart."""
    table.create_if_absent(df.schema)
    return for_each_batch(
        df,
        checkpoint,
        lambda batch_df, batch_id: table.append(batch_df, (checkpoint, batch_id)),
    )


def start(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    settings: Mapping[str, str] | None = None,
) -> list[StreamingQuery]:
    """Start streaming queries. Each keeps the SQL ``settings``; the session config is restored."""
    is_mounted = HadoopPath(spark, shared_root(spark)).is_on_mounted_disk()
    defaults = _STREAM_SETTINGS | (_MOUNTED_DISK_SETTINGS if is_mounted else {})
    with overridden(spark, {**defaults, **(settings or {})}):
        return [writer.start() for writer in writers]


def run_available_now(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    queries = start(
        spark, [writer.trigger(availableNow=True) for writer in writers], settings
    )
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_replays(
    spark: SparkSession, replays: Sequence[Replay], writers: Sequence[DataStreamWriter]
) -> None:
    """Replay archived data through the streams, processing each delivery as one micro-batch."""
    settings = {
        # Every partition checkpoints its state after every batch, however small that state is.
        "spark.sql.shuffle.partitions": str(
            max(replay.partitions for replay in replays)
        ),
        # The next delivery advances the watermark right away, so no-data batches are unnecessary.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    for batch_index in range(max(replay.count for replay in replays)):
        for replay in replays:
            replay.deliver(batch_index)
        run_available_now(spark, writers, settings)
