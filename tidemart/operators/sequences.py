"""Skew-resistant window operations over each key's ordered rows.

A window partitioned only by key sends all of a hot key's rows to one task. Instead, rows are
range-partitioned by key and sort order into slices of similar size. Windows run within each slice,
and per-slice summary rows carry a key's state across slice boundaries. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    spark_partition_id,
    struct,
)

from tidemart.storage.scratch import materialize

_SLICE = "_slice"


def _assign_slices(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Assign slice IDs by range partition, materializing them because the bounds are sampled."""
    partitioned = df.repartitionByRange(*key_cols, *order_cols)
    return materialize(partitioned.withColumn(_SLICE, spark_partition_id()), "sequence")


def _with_neighbours_across_slices(
    sliced_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
) -> DataFrame:
    df = sliced_df.withColumn("_value", value)
    key_sql = ", ".join(key_cols)
    order_sql = ", ".join(order_cols)
    cross_slice_window = f"PARTITION BY {key_sql} ORDER BY {_SLICE}"
    slice_window = f"PARTITION BY {key_sql}, {_SLICE} ORDER BY {order_sql}"

    sortable_value = f"IF(_value IS NULL, NULL, struct({order_sql}, _value))"
    summaries = df.groupBy(*key_cols, _SLICE).agg(
        expr("count(*) AS size"),
        expr(f"min({sortable_value})._value AS first"),
        expr(f"max({sortable_value})._value AS last"),
    )
    # Only a slice's first and last keys can span slices, so this has at most two rows
    # per shuffle partition and is safe to broadcast.
    boundary_state = summaries.selectExpr(
        *key_cols,
        _SLICE,
        f"sum(size) OVER ({cross_slice_window}) - size AS _rows_before",
        f"lag(last) IGNORE NULLS OVER ({cross_slice_window}) AS _before",
        f"lead(first) IGNORE NULLS OVER ({cross_slice_window}) AS _after",
    ).filter("_rows_before > 0 OR _after IS NOT NULL")

    return df.join(broadcast(boundary_state), [*key_cols, _SLICE], "left").selectExpr(
        *sliced_df.columns,
        f"coalesce(_rows_before, 0) + row_number() OVER ({slice_window}) AS position",
        f"coalesce(lag(_value) IGNORE NULLS OVER ({slice_window}), _before) AS previous",
        f"coalesce(lead(_value) IGNORE NULLS OVER ({slice_window}), _after) AS next",
    )


def with_neighbours(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the ``previous`` and ``next`` value.

    These are the nearest non-null ``value`` before and after the row, ordered by ``order_cols``.
    """
    return _with_neighbours_across_slices(
        _assign_slices(df, key_cols, order_cols), key_cols, order_cols, value
    ).drop(_SLICE)


def collapse_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    timestamp_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with equal ``value_cols``, per key.

    ``position`` numbers a key's runs from 1, and ``next`` holds the timestamp and values of the
    following run. Timestamps must be unique within a key.
    """
    columns = [*key_cols, timestamp_col, *value_cols]
    state = struct(*value_cols)
    lagged = _with_neighbours_across_slices(
        _assign_slices(df.select(*columns), key_cols, [timestamp_col]),
        key_cols,
        [timestamp_col],
        state,
    )
    run_starts = lagged.filter(~state.eqNullSafe(col("previous"))).select(
        *columns, _SLICE
    )
    numbered_runs = _with_neighbours_across_slices(
        run_starts, key_cols, [timestamp_col], struct(timestamp_col, *value_cols)
    )
    return numbered_runs.drop(_SLICE, "previous")


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key_cols: Sequence[str],
    event_time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each event to the latest ``state`` of its key that began at or before the event time.

    ``state`` is a struct of the non-key columns of ``states``, or null if there is no match. The
    inputs are unioned and sorted rather than joined, so cost grows with the sum of their sizes,
    not the product.
    """
    state = struct(*(name for name in states.columns if name not in key_cols))
    changes = states.select(
        *key_cols, col(valid_from_col).alias(event_time_col), state.alias("_state")
    )
    timeline = events.unionByName(changes, allowMissingColumns=True)
    timeline = timeline.withColumn("_is_event", isnull("_state"))
    # Also sort by the remaining columns so events with the same timestamp can span slices.
    tiebreak_cols = [
        name for name in events.columns if name not in (*key_cols, event_time_col)
    ]
    forward_filled = with_neighbours(
        timeline, key_cols, [event_time_col, "_is_event", *tiebreak_cols], col("_state")
    )
    return forward_filled.filter("_is_event").selectExpr(
        *events.columns, "previous AS state"
    )
