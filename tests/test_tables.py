"""Tests for table storage, keyed merges and watermarks."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at, collect_sorted_tuples
from tidemart.operators.merge import (
    InvalidBatchError,
    KeyAudit,
    content_changed,
    merge_into,
    merge_strict,
    ranks_higher,
)
from tidemart.operators.watermark import (
    INITIAL_WATERMARK,
    get_high_watermark,
    filter_after_watermark,
)
from tidemart.plans.warehouse import Warehouse
from tidemart.session import get_input_bytes, overridden, create_small_df
from tidemart.storage import buckets
from tidemart.storage import table as storage
from tidemart.storage.scratch import materialize
from tidemart.storage.table import SchemaConflictError

KEY = ["id"]


def rows(spark, *values, schema="id string, value int"):
    return create_small_df(spark, values, schema)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.replace(rows(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id", "value + 1 AS value"))
    assert (
        collect_sorted_tuples(snapshot_df)
        == collect_sorted_tuples(table.read(table.version(1)))
        == [("a", 1)]
    )
    assert collect_sorted_tuples(table.read()) == [("a", 2)]
    assert len(table.unused_folders()) == 1


def test_task_failure_during_write_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, ("a", 1)), KEY)
    failing_df = spark.range(100).selectExpr(
        "string(id) AS id", "int(1 / (id - 50)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_conflicting_concurrent_commit_is_rejected(spark, table):
    table.replace(rows(spark, ("a", 1)))
    stale_version = table.version().with_new_folder(table.version().schema)
    table.append(rows(spark, ("b", 2)))
    with pytest.raises(FileExistsError):
        table.publish(stale_version)


def test_micro_batch_append_is_idempotent(spark, table):
    for batch in (("one", 0), ("one", 0), ("two", 0), ("one", 1), ("one", 0)):
        table.append(rows(spark, batch), batch)
    assert collect_sorted_tuples(table.read()) == [("one", 0), ("one", 1), ("two", 0)]


def test_keyed_table_rejects_append_and_mismatched_merge_key(spark, table):
    table.replace(rows(spark, ("a", 1)), KEY)
    with pytest.raises(ValueError, match="merge into it"):
        table.append(rows(spark, ("a", 2)))
    with pytest.raises(ValueError, match="not keyed on"):
        merge_into(table, rows(spark, ("a", 2)), ["value"])


def test_merge_adds_new_columns_and_preserves_omitted_columns(spark, table):
    merge_into(table, rows(spark, ("a", 1), ("b", 2)), KEY)
    merge_into(
        table, rows(spark, ("b", "x"), ("c", "y"), schema="id string, note string"), KEY
    )
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1, None),
        ("b", 2, "x"),
        ("c", None, "y"),
    ]


def test_merge_rejects_column_type_change(spark, table):
    merge_into(table, rows(spark, ("a", 1)), KEY)
    with pytest.raises(SchemaConflictError, match="value"):
        merge_into(
            table, rows(spark, ("a", "one"), schema="id string, value string"), KEY
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_change_detection_treats_null_and_placeholder_as_equal(spark, table):
    schema = "id string, text string, number int, flag boolean, run int"
    update_condition = content_changed(["text", "number", "flag"])
    merge_into(
        table,
        rows(spark, *((k, None, None, None, 1) for k in "abc"), schema=schema),
        KEY,
    )
    batch = [
        ("a", "NA", 0, False, 2),
        ("b", "na", 0, False, 2),
        ("c", None, 1, None, 2),
    ]
    merge_into(table, rows(spark, *batch, schema=schema), KEY, update_condition)
    assert collect_sorted_tuples(table.read()) == [
        ("a", None, None, None, 1),
        *batch[1:],
    ]


def test_merge_can_revert_row_to_original_value(spark, table):
    for value in (1, 2, 1):
        merge_into(table, rows(spark, ("a", value)), KEY, content_changed(["value"]))
        assert collect_sorted_tuples(table.read()) == [("a", value)]


def test_noop_merge_adds_no_files(spark, table):
    for _ in range(2):
        merge_into(table, rows(spark, ("a", 1)), KEY, content_changed(["value"]))
    assert len(table.version().folders) == 1


def test_merge_supports_different_shuffle_partition_count(spark, table):
    merge_into(table, rows(spark, *((str(i), 0) for i in range(20))), KEY)
    with overridden(spark, {"spark.sql.shuffle.partitions": "7"}):
        batch = rows(spark, *((str(i), i - 10) for i in range(20)))
        merge_into(table, batch, KEY, ranks_higher(["value"]))
        assert dict(collect_sorted_tuples(table.read())) == {
            str(i): max(0, i - 10) for i in range(20)
        }


def test_small_table_bucket_count_is_capped_at_default_parallelism(spark, table):
    with overridden(spark, {"spark.sql.shuffle.partitions": "5000"}):
        table.replace(rows(spark, ("a", 1)), KEY)
    assert table.version().buckets.count == spark.sparkContext.defaultParallelism


def test_bucket_count_scales_with_table_size_unless_configured(
    spark, table, monkeypatch
):
    source_df = materialize(
        spark.range(10_000).selectExpr("md5(string(id)) AS id"), "ids"
    )
    monkeypatch.setattr(buckets, "BUCKET_BYTES", get_input_bytes(source_df) // 11)
    table.replace(source_df, KEY)
    assert table.version().buckets.count == 11
    table.replace(source_df, KEY, layout=buckets.TableLayout(buckets=3))
    assert table.version().buckets.count == 3


def test_read_registers_folders_only_when_missing_from_catalog(
    spark, tmp_path, monkeypatch
):
    table = storage.Table(spark, str(tmp_path), "own_files")
    schema = "id string, stamp timestamp_ntz"
    monthly_layout = buckets.TableLayout(stamp="stamp")
    expected = [("a", at("2025-01-01")), ("b", None), ("c", at("2025-02-01"))]
    for batch in (expected[:2], expected[2:]):
        merge_into(
            table, rows(spark, *batch, schema=schema), KEY, layout=monthly_layout
        )
    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", None)
        assert collect_sorted_tuples(table.read()) == expected
    assert (
        collect_sorted_tuples(storage.Table(spark, table.path, "fresh_files").read())
        == expected
    )


def test_strict_merge_rejects_null_and_duplicate_keys(spark, table):
    merge_into(table, rows(spark, ("a", 1)), KEY)
    with pytest.raises(InvalidBatchError) as exc_info:
        merge_strict(
            table, rows(spark, (None, 1), (None, 2), ("a", 3), ("a", 3), ("b", 4)), KEY
        )
    assert exc_info.value.audit == KeyAudit(rows=5, null_key_rows=2, repeated_keys=1)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


_CHANGE = st.tuples(st.integers(0, 5), st.booleans())
_BATCH = st.dictionaries(st.sampled_from("abcdef"), _CHANGE, min_size=2)


@pytest.mark.parametrize(
    "rewrite_share", [0, 1000], ids=["into snapshot", "into changes"]
)
@settings(max_examples=2)
@given(batches=st.lists(_BATCH, min_size=6, max_size=6, unique_by=repr))
def test_merges_and_compaction_match_reference_model(
    spark, monkeypatch, rewrite_share, batches
):
    monkeypatch.setattr(storage, "MAX_CHANGE_FOLDERS", 2)
    monkeypatch.setattr(storage, "SNAPSHOT_REWRITE_SHARE", rewrite_share)
    table, expected = Warehouse.fresh(spark).table(None, "example"), {}
    for batch in batches:
        changes = [(key, *change) for key, change in batch.items()]
        changes_df = create_small_df(
            spark, changes, "id string, value int, _deleted boolean"
        )
        merge_into(table, changes_df, KEY)
        expected |= batch
    active_rows = [
        (key, value) for key, (value, deleted) in expected.items() if not deleted
    ]
    assert collect_sorted_tuples(table.read()) == sorted(active_rows)
    assert len(table.version().folders) <= 3


def make_timestamp_df(spark, *timestamps):
    return create_small_df(
        spark, [(at(ts),) for ts in timestamps], "stamp timestamp_ntz"
    )


def test_high_watermark_is_max_stored_timestamp_or_initial_value(spark, table):
    def merge_and_get_watermark(key, timestamp, deleted=False):
        schema = "id string, stamp timestamp_ntz, _deleted boolean"
        merge_into(
            table, rows(spark, (key, at(timestamp), deleted), schema=schema), KEY
        )
        return get_high_watermark(table, "stamp")

    assert merge_and_get_watermark("a", "2025-03-09 02:30:00.000001") == at(
        "2025-03-09 02:30:00.000001"
    )
    assert merge_and_get_watermark("b", "2025-04-01") == at("2025-04-01")
    assert merge_and_get_watermark("b", "2025-05-01", deleted=True) == at(
        "2025-03-09 02:30:00.000001"
    )
    assert merge_and_get_watermark("a", "2025-01-01") == at("2025-01-01")
    assert merge_and_get_watermark("a", None) == INITIAL_WATERMARK


def test_watermark_is_exclusive_and_lookback_is_inclusive(spark):
    source_df = make_timestamp_df(
        spark, None, "2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04"
    )
    watermark = at("2025-01-03")
    assert collect_sorted_tuples(
        filter_after_watermark(source_df, "stamp", watermark), "day(stamp)"
    ) == [(4,)]
    lookback_df = filter_after_watermark(
        source_df, "stamp", watermark, timedelta(days=1)
    )
    assert collect_sorted_tuples(lookback_df, "day(stamp)") == [(2,), (3,), (4,)]


def test_watermark_filter_skips_files_older_than_first_file_with_new_rows(
    spark, tmp_path
):
    timestamps_per_file = (
        ["2025-01-01"],
        ["2025-01-02", "2025-01-09"],
        ["2025-01-03"],
        ["2025-01-08"],
    )
    for i, timestamps in enumerate(timestamps_per_file):
        make_timestamp_df(spark, *timestamps).coalesce(1).write.parquet(
            f"{tmp_path}/{i}"
        )
        os.utime(next(tmp_path.glob(f"{i}/*.parquet")), (1000 * i, 1000 * i))
    incremental_df = filter_after_watermark(
        spark.read.parquet(f"{tmp_path}/*"), "stamp", at("2025-01-05")
    )
    next(tmp_path.glob("0/*.parquet")).write_bytes(
        b"spoilt for the test, so that reading it fails"
    )
    assert collect_sorted_tuples(incremental_df, "day(stamp)") == [(8,), (9,)]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3), "ids").inputFiles()
    )
