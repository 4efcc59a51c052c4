"""Merge (upsert) batches into stored tables by key.

As in SQL's ``MERGE``, conditions can reference both sides of a match: the batch row as
``incoming`` and the target table's row as ``stored``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidemart.session import MEGABYTE, get_input_bytes
from tidemart.storage.buckets import TableLayout
from tidemart.storage.scratch import materialize
from tidemart.storage.table import DELETED_COLUMN, INSERTED_COLUMN, Table, TableVersion

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"

# Batches with more Parquet bytes per bucket use a sort-merge join, since a hash table cannot spill.
HASH_JOIN_MAX_BYTES = 16 * MEGABYTE

# The equivalent limit in rows, for a batch that is not on disk.
HASH_JOIN_MAX_ROWS = 200_000

# Maps the batch schema to the condition under which an incoming row replaces the stored row.
ReplaceRule = Callable[[StructType], Column]

# Values substituted for null during change detection, by data type.
NULL_SENTINELS = {
    StringType: "NA",
    NumericType: "0",
    BooleanType: "false",
    DateType: "1900-01-01",
    TimestampNTZType: "1900-01-01",
}


def _is_distinct_sql(field: StructField) -> str:
    operands = [f"{alias}.`{field.name}`" for alias in ("incoming", "stored")]
    for data_type, sentinel in NULL_SENTINELS.items():
        if isinstance(field.dataType, data_type):
            default = f"CAST('{sentinel}' AS {field.dataType.simpleString()})"
            operands = [f"coalesce({operand}, {default})" for operand in operands]
    return " IS DISTINCT FROM ".join(operands)


def content_changed(columns: Sequence[str]) -> ReplaceRule:
    """Replace a row only if any of ``columns`` differs, treating null as its type's sentinel."""
    return lambda schema: expr(
        " OR ".join(f"({_is_distinct_sql(schema[name])})" for name in columns)
    )


def changed_columns(schema: StructType, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of ``columns`` that differ per :func:`content_changed`."""
    changed_names = [
        when(expr(_is_distinct_sql(schema[name])), name) for name in columns
    ]
    return concat_ws(",", *changed_names)


def ranks_higher(order_cols: Sequence[str]) -> ReplaceRule:
    """Replace a row only if the incoming row ranks higher by ``order_cols``, with nulls lowest.

    Merges using this rule are idempotent and independent of batch order.
    """

    def build_sort_key(alias: str) -> Column:
        return struct(*(f"{alias}.`{name}`" for name in order_cols))

    return lambda schema: build_sort_key("incoming") > build_sort_key("stored")


def classify_merge_actions(
    batch: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    replace_when: ReplaceRule,
) -> DataFrame:
    """Left join the batch to the stored rows by key and add each row's merge ``_action``."""
    stored = stored.withColumn("_matched", lit(True))
    should_update = replace_when(batch.schema)
    action = (
        when(isnull("_matched"), INSERT)
        .when(should_update, UPDATE)
        .otherwise(UNCHANGED)
    )
    join_condition = expr(
        " AND ".join(f"incoming.`{name}` = stored.`{name}`" for name in key_cols)
    )
    joined = batch.alias("incoming").join(
        stored.alias("stored"), join_condition, "left"
    )
    return joined.select("*", action.alias("_action"))


@dataclass(frozen=True)
class KeyAudit:
    """Result of checking that a batch's keys are unique and non-null."""

    rows: int
    null_key_rows: int
    repeated_keys: int

    @property
    def clean(self) -> bool:
        return self.null_key_rows == 0 and self.repeated_keys == 0


class InvalidBatchError(ValueError):
    """Raised when a strict merge finds null or duplicate keys, before anything is written."""

    def __init__(self, audit: KeyAudit) -> None:
        super().__init__(
            f"the batch has {audit.null_key_rows} rows without a key"
            f" and {audit.repeated_keys} repeated keys"
        )
        self.audit = audit


def audit_keys(batch: DataFrame, key_cols: Sequence[str]) -> KeyAudit:
    """Count the batch's total rows, null-key rows and duplicate keys."""
    has_null_key = " OR ".join(f"`{name}` IS NULL" for name in key_cols)
    totals = (
        batch.groupBy(*key_cols)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0)",
            f"coalesce(sum(count) FILTER (WHERE {has_null_key}), 0)",
            f"count_if(count > 1 AND NOT ({has_null_key}))",
        )
    )
    return KeyAudit(*totals.first())


def drop_deleted(batch: DataFrame) -> DataFrame:
    """Drop rows marked ``_deleted``, and the marker column, for loading into an empty table."""
    if DELETED_COLUMN not in batch.columns:
        return batch
    return batch.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(DELETED_COLUMN)


def _get_rows_to_upsert(
    table: Table,
    version: TableVersion,
    batch: DataFrame,
    replace_when: ReplaceRule,
    batch_keys: DataFrame | None,
    key_row_count: int | None,
) -> DataFrame:
    """Return the batch rows to upsert, with new keys flagged as ``_inserted``.

    The batch is partitioned to match the table's buckets, so stored rows are not shuffled.
    """
    buckets, batch_bytes = version.buckets, None
    if buckets.stamp and batch_keys is not None:
        key_row_count = batch_keys.count() if key_row_count is None else key_row_count
        batch_bytes = key_row_count * HASH_JOIN_MAX_BYTES // HASH_JOIN_MAX_ROWS
    elif buckets.stamp:
        # The batch is read twice: to find the month partitions with its keys, then to compare rows.
        batch = materialize(batch, "batch")
        batch_bytes = get_input_bytes(batch)
    use_hash_join = (
        batch_bytes is not None and batch_bytes <= HASH_JOIN_MAX_BYTES * buckets.count
    )
    join_hint = "shuffle_hash" if use_hash_join else "merge"
    lookup_keys = buckets.deal(batch if batch_keys is None else batch_keys)
    batch, is_new = buckets.deal(batch), lit(True)
    incoming_cols = [f"incoming.`{name}`" for name in batch.columns]
    # A hash join streams the stored rows. A sort-merge join sorts them, so it always prunes first.
    for stored in table.parts(
        version, lookup_keys.hint(join_hint), batch_bytes if use_hash_join else 0
    ):
        classified = classify_merge_actions(
            batch.hint(join_hint), stored, buckets.key, replace_when
        )
        is_insert = (is_new & isnull("_matched")).alias(INSERTED_COLUMN)
        batch = classified.filter(f"_action <> '{UNCHANGED}'").select(
            *incoming_cols, is_insert
        )
        is_new = col(INSERTED_COLUMN)
    return batch


def merge_into(
    table: Table,
    batch: DataFrame,
    key_cols: Sequence[str],
    replace_when: ReplaceRule | None = None,
    layout: TableLayout = TableLayout(),
    batch_keys: DataFrame | None = None,
    key_row_count: int | None = None,
) -> None:
    """Upsert a batch with one row per key into ``table``, creating it with ``layout`` if needed.

    New keys are inserted. Matched keys are updated, subject to ``replace_when`` if given. A batch
    row with ``_deleted`` set to true deletes its key. New columns in the batch are added to the
    table schema; columns missing from the batch keep their stored values.

    ``batch_keys`` is a cheap-to-read DataFrame containing at least every key in the batch. It
    avoids materializing the batch when the table is partitioned by month. ``key_row_count`` is
    its row count, if known.
    """
    version = table.version()
    if not version.folders:
        table.replace(drop_deleted(batch), key_cols, layout=layout)
        return
    if not version.buckets or list(key_cols) != version.buckets.key:
        raise ValueError(
            f"{table.path} is not keyed on {list(key_cols)}; it needs a full refresh"
        )
    if replace_when:
        batch = _get_rows_to_upsert(
            table, version, batch, replace_when, batch_keys, key_row_count
        )
    if missing_cols := [
        name for name in version.schema.names if name not in batch.columns
    ]:
        batch = batch.join(
            table.read(version).select(*key_cols, *missing_cols), list(key_cols), "left"
        )
    table.upsert(batch)


def count_merged(table: Table, previous_version: TableVersion) -> tuple[int, int]:
    """Count the rows inserted and updated by a ``replace_when`` merge into ``previous_version``.

    Reads only one column of the rows written by the merge, regardless of table size.
    """
    upserted = table.upsert_after(previous_version)
    return tuple(
        upserted.agg(count_if(INSERTED_COLUMN), count_if(~col(INSERTED_COLUMN))).first()
    )


def merge_strict(table: Table, batch: DataFrame, key_cols: Sequence[str]) -> KeyAudit:
    """Validate the batch before :func:`merge_into`, raising on null or duplicate keys."""
    audit = audit_keys(batch, key_cols)
    if not audit.clean:
        raise InvalidBatchError(audit)
    merge_into(table, batch, key_cols)
    return audit
