"""A versioned Parquet table with atomic commits.

Plain Parquet cannot be overwritten while it is being read, so every write goes to a new directory
under ``data/``. The write is then committed by a manifest under ``versions/`` that lists the
table's directories. A job that fails before committing leaves the previous version intact.

A keyed table is merge-on-read: a bucketed snapshot plus the changes upserted since. An upsert
writes only its own rows, and a read anti-joins the snapshot with the changed keys, then unions the
changes. Neither operation shuffles or rewrites the snapshot.

Concurrent writers are not supported. This module never deletes files; see
:meth:`Table.unused_folders`.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, max_by
from pyspark.sql.types import StructField, StructType

from tidemart.operators.latest import all_not_null_sql
from tidemart.session import create_empty_df
from tidemart.storage.buckets import BUCKET_BYTES, COMPRESSION, BucketSpec, TableLayout
from tidemart.storage.files import HadoopPath
from tidemart.storage.periods import PARTITION_COLUMN, get_file_partition

DELETED_COLUMN = "_deleted"
INSERTED_COLUMN = "_inserted"
_WRITTEN_IN_COLUMN = "_written_in"

# An upsert triggers compaction when the number of change directories exceeds this limit.
MAX_CHANGE_FOLDERS = 16

# Compaction rewrites the snapshot only once the changes reach this fraction of its size in bytes.
SNAPSHOT_REWRITE_SHARE = 0.2

# Finding the partitions that contain a batch's keys scans and shuffles the batch and scans all
# stored keys, so pruning is only used for batches up to this fraction of the snapshot's size.
SMALL_BATCH_RATIO = 0.1


class SchemaConflictError(ValueError):
    """Raised when incoming data changes a column's type, which requires a full refresh."""


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one committed table version.

    ``revision`` is the revision of the logic used for the last full build. ``progress`` maps each
    source stream or table to the last batch ID or version number processed.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: Sequence[str] = ()
    buckets: BucketSpec | None = None
    revision: int = 1
    progress: Mapping[str, int] = field(default_factory=dict)

    def extends(self, base_version: TableVersion) -> bool:
        """Return whether this only adds to ``base_version``, with no refresh or compaction."""
        return set(base_version.folders) <= set(self.folders)

    def with_progress(self, source: str, number: int) -> TableVersion:
        return replace(self, progress={**self.progress, source: number})

    def with_new_folder(self, schema: StructType) -> TableVersion:
        """Return the next version, adding a directory name unique to this write attempt."""
        number = self.number + 1
        folder = f"{number:09d}-{secrets.token_hex(4)}"
        return replace(
            self, number=number, schema=schema, folders=[*self.folders, folder]
        )

    def to_json(self) -> str:
        return json.dumps({**asdict(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        manifest = json.loads(text)
        manifest["schema"] = StructType.fromJson(manifest["schema"])
        manifest["buckets"] = manifest["buckets"] and BucketSpec(**manifest["buckets"])
        return cls(**manifest)


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, preserving column metadata such as tags."""
    fields = {column.name: column for column in existing}
    for column in incoming.toNullable():
        existing_column = fields.get(column.name, column)
        if existing_column.dataType != column.dataType:
            raise SchemaConflictError(
                f"{column.name} is stored as {existing_column.dataType.simpleString()},"
                f" not {column.dataType.simpleString()}"
            )
        metadata = {**existing_column.metadata, **column.metadata}
        fields[column.name] = StructField(
            column.name, column.dataType, metadata=metadata
        )
    return StructType(list(fields.values()))


class Table:
    """A stateless handle to the table stored at ``path``.

    A keyed table's directories are registered in the catalog under ``namespace``.
    """

    def __init__(
        self, spark: SparkSession, path: str, namespace: str = "tidemart"
    ) -> None:
        self.spark = spark
        self.path = path
        self.namespace = namespace

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._file("versions/*.json").has_match()

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, defaulting to the current one (0 before the first write)."""
        name = (
            f"{number:09d}.json"
            if number
            else self._file("versions/*.json").last_match()
        )
        return (
            TableVersion.from_json(self._file(f"versions/{name}").read_text())
            if name
            else TableVersion()
        )

    def still_has(self, version: TableVersion) -> bool:
        """Return whether all data directories of ``version`` still exist."""
        return all(self._file(f"data/{folder}").exists() for folder in version.folders)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read ``version``, by default the current one. Later writes do not affect the result."""
        return reduce(DataFrame.union, self.parts(version or self.version()))

    def parts(
        self, version: TableVersion, near: DataFrame | None = None, batch_bytes: int = 0
    ) -> list[DataFrame]:
        """Read a version as one or two DataFrames with disjoint keys.

        A snapshot partitioned by month is pruned to the partitions containing a key in ``near``,
        which are found by scanning only the key columns. Changes to other keys may also be omitted.
        Partition pruning is skipped if ``batch_bytes`` indicates a large batch.
        """
        if not version.number:
            raise FileNotFoundError(f"no table has been built at {self.path}")
        if not version.buckets:
            return [self._read_folders(version.schema, version.folders)]
        key = version.buckets.key
        snapshot = self._read_buckets(version, version.schema, version.folders[0])
        near = near if version.buckets.stamp else None
        if near is not None and self._is_small_batch(version, batch_bytes):
            month = get_file_partition(snapshot)
            matched = near.select(key).join(
                snapshot.select(*key, month.alias("_month")), key
            )
            [months] = matched.agg(collect_set("_month")).first()
            snapshot = snapshot.filter(month.isin(months))
        if len(version.folders) == 1:
            return [snapshot.to(version.schema)]
        changes = self._changes(version, near)
        changed_keys = self._upserted(version).select(key)
        # A bucket spanning monthly partitions is not sorted across them, so use a hash join.
        changed_keys = (
            changed_keys.hint("shuffle_hash") if version.buckets.stamp else changed_keys
        )
        unchanged = snapshot.join(changed_keys, key, "left_anti")
        return [
            unchanged.to(version.schema),
            changes.filter(f"NOT {DELETED_COLUMN}").to(version.schema),
        ]

    def greatest(self, column: str) -> Any:
        """Return the maximum value of ``column``, or ``None`` if there is none.

        No key comparison is needed if the latest upsert contains the maximum, as it does for a load
        timestamp. If the snapshot is partitioned by that column, only its latest month is scanned.
        """
        version = self.version()
        if version.buckets:
            folder = version.folders[0]
            if column == version.buckets.stamp:
                folder += f"/{self._file(f'data/{folder}/{PARTITION_COLUMN}=[0-9]*').last_match() or ''}"
            snapshot = self._read_folders(version.schema, [folder])
            candidates = snapshot.selectExpr(f"`{column}` AS value", "true AS is_live")
            if len(version.folders) > 1:
                *older_folders, latest_folder = version.folders
                scans = [
                    (
                        [older_folders[0], latest_folder],
                        all_not_null_sql(version.buckets.key),
                    )
                ]
                if len(older_folders) > 1:
                    scans.append((older_folders, "false"))
                candidates = candidates.withColumn("is_live", lit(False))
                for folders, is_live_sql in scans:
                    partial_version = replace(version, folders=folders)
                    changes = self._upserted(partial_version).filter(
                        f"NOT {DELETED_COLUMN}"
                    )
                    candidates = candidates.union(
                        changes.selectExpr(f"`{column}`", is_live_sql)
                    )
            live_max, upper_bound = candidates.selectExpr(
                "max(IF(is_live, value, NULL))", "max(value)"
            ).first()
            if live_max == upper_bound:
                return live_max
        return self.read(version).agg(F.max(column)).first()[0]

    def written_since(self, base_version: TableVersion) -> DataFrame:
        """Return the rows appended or upserted after ``base_version``, including tombstones."""
        current = self.version()
        if not current.extends(base_version):
            raise ValueError(
                f"{self.path} has been rewritten since version {base_version.number}"
            )
        return self._read_folders(
            current.schema, current.folders[len(base_version.folders) :]
        )

    def upsert_after(self, base_version: TableVersion) -> DataFrame:
        """Return the rows of the upsert that followed ``base_version``, even if since compacted.

        This is the only read that exposes the ``_inserted`` flag they were written with.
        """
        version = self.version(base_version.number + 1)
        schema = StructType(list(version.schema)).add(INSERTED_COLUMN, "boolean")
        return self._read_folders(schema, version.folders[len(base_version.folders) :])

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before its first write."""
        if not self.exists():
            self.publish(TableVersion(1, schema.toNullable()))

    def replace(
        self,
        rows: DataFrame,
        key: Sequence[str] = (),
        revision: int = 1,
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Overwrite the table. A ``key`` enables upserts and must be unique and non-null."""
        buckets = BucketSpec.sized_for(rows, key, layout) if key else None
        empty_version = TableVersion(
            self.version().number, buckets=buckets, revision=revision
        )
        version = empty_version.with_new_folder(rows.schema.toNullable())
        self.write_files(rows, version)
        self.publish(version)

    def append(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> None:
        """Append rows to an unkeyed table, creating it if needed.

        Pass ``batch`` as ``(stream_id, batch_id)`` for idempotency: replayed batches are skipped.
        """
        previous = self.version()
        if previous.buckets:
            raise ValueError(f"{self.path} has a key; merge into it instead")
        if batch:
            stream_id, batch_id = batch
            if batch_id <= previous.progress.get(stream_id, -1):
                return
            previous = previous.with_progress(stream_id, batch_id)
        self._extend(previous, rows)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert complete rows, one per key. A row whose ``_deleted`` is true deletes its key."""
        previous = self.version()
        if not previous.buckets:
            raise ValueError(f"{self.path} has no key to merge on")
        version = self._extend(previous, rows)
        if len(version.folders) > 1 + MAX_CHANGE_FOLDERS:
            self._compact(version)

    def record_progress(self, source: str, number: int) -> None:
        """Record the last batch or version processed from ``source``, after an idempotent write."""
        version = self.version().with_progress(source, number)
        self.publish(replace(version, number=version.number + 1))

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current version, for a retention job to expire."""
        referenced = self.version().folders
        return [
            self._data(name)
            for name in self._file("data/*").matches()
            if name not in referenced
        ]

    def write_files(self, rows: DataFrame, version: TableVersion) -> None:
        """Write data files to an uncommitted version's last directory (first step of a write)."""
        folder = self._data(version.folders[-1])
        if not version.buckets:
            partition_col = (
                PARTITION_COLUMN if PARTITION_COLUMN in rows.columns else None
            )
            rows.write.parquet(
                folder, partitionBy=partition_col, compression=COMPRESSION
            )
        elif len(version.folders) == 1:
            version.buckets.write(rows, folder, self.namespace)
        else:
            replace(version.buckets, stamp=None).write(rows, folder, self.namespace)

    def publish(self, version: TableVersion) -> None:
        """Commit the version, making it visible to readers (second step of a write)."""
        self._file(f"versions/{version.number:09d}.json").create_text(version.to_json())

    def _extend(self, previous: TableVersion, rows: DataFrame) -> TableVersion:
        data_schema = rows.drop(
            DELETED_COLUMN, INSERTED_COLUMN, PARTITION_COLUMN
        ).schema
        version = previous.with_new_folder(merge_schemas(previous.schema, data_schema))
        if version.buckets:
            is_deleted = expr(
                f"{DELETED_COLUMN} IS TRUE"
                if DELETED_COLUMN in rows.columns
                else "false"
            )
            rows = rows.withColumns(
                {DELETED_COLUMN: is_deleted, _WRITTEN_IN_COLUMN: lit(version.number)}
            )
        self.write_files(rows, version)
        if (
            version.buckets
            and not self._file(f"data/{version.folders[-1]}/*.parquet").has_match()
        ):
            version = replace(version, folders=previous.folders)
        if version.buckets and len(version.folders) > 2:
            # Register the change directories as one catalog table so readers do not have to.
            self._upserted(version)
        self.publish(version)
        return version

    def _is_small_batch(self, version: TableVersion, batch_bytes: int) -> bool:
        return (
            batch_bytes
            <= SMALL_BATCH_RATIO * self._file(f"data/{version.folders[0]}").size()
        )

    def _upserted(self, version: TableVersion) -> DataFrame:
        """Return every row upserted since the snapshot, with the version number that wrote it."""
        folders = version.folders[1:]
        schema = StructType(list(version.schema))
        schema.add(DELETED_COLUMN, "boolean").add(_WRITTEN_IN_COLUMN, "integer")
        pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        return self._read_buckets(version, schema, pattern).to(schema)

    def _changes(
        self, version: TableVersion, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest upserted row per key, including tombstones.

        If ``near`` is given, keys outside it may be omitted. A version writes each key at most
        once, so there are no ties and each column can be aggregated independently. This lets
        readers benefit from column pruning.
        """
        key = version.buckets.key
        upserts = self._upserted(version)
        if len(version.folders) == 2:
            return upserts.drop(_WRITTEN_IN_COLUMN)
        schema = upserts.drop(_WRITTEN_IN_COLUMN).schema
        if near is not None:
            upserts = upserts.join(near.select(key), key, "left_semi")
        value_cols = [name for name in schema.names if name not in key]
        latest_values = [
            max_by(f"`{name}`", _WRITTEN_IN_COLUMN).alias(name) for name in value_cols
        ]
        return (
            upserts.filter(all_not_null_sql(key))
            .groupBy(*key)
            .agg(*latest_values)
            .to(schema)
        )

    def _compact(self, version: TableVersion) -> None:
        snapshot_size, *change_sizes = (
            self._file(f"data/{name}").size() for name in version.folders
        )
        if sum(change_sizes) >= SNAPSHOT_REWRITE_SHARE * snapshot_size:
            buckets = version.buckets
            num_buckets = max(
                buckets.count, (snapshot_size + sum(change_sizes)) // BUCKET_BYTES
            )
            layout = TableLayout(num_buckets, buckets.stamp)
            self.replace(self.read(version), buckets.key, version.revision, layout)
        else:
            self._extend(
                replace(version, folders=version.folders[:1]), self._changes(version)
            )

    def _read_buckets(
        self, version: TableVersion, schema: StructType, folder: str
    ) -> DataFrame:
        return version.buckets.read(
            self.spark, schema, self._data(folder), self.namespace
        )

    def _read_folders(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        return reader.parquet(*map(self._data, folders), recursiveFileLookup=True)

    def _data(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _file(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")
