"""Audits of page-view loads: duplicate events, row count reconciliation and load latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, when

from tidemart.operators.joins import lookup_join
from tidemart.sources.raw import LOADED_AT
from tidemart.staging.page_views import (
    CONTENT_COLUMNS,
    KEY,
    RANKING,
    is_valid,
    parse_page_views,
    select_valid_page_views,
)
from tidemart.storage.scratch import materialize


def find_duplicate_events(log: DataFrame) -> DataFrame:
    """Return events with multiple valid rows; ``versions`` above 1 means their content differs.

    Ids are counted first so that only the payloads of duplicate ids are parsed. These ids are
    materialized so that Spark has size statistics and shuffles the log only if there are many.
    """
    duplicate_ids = materialize(
        log.groupBy(KEY).count().filter("count > 1").select(KEY), "repeated-ids"
    )
    return (
        select_valid_page_views(lookup_join(log, duplicate_ids, [KEY], "left_semi"))
        .groupBy(KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("_source_file").alias("files"),
            count_distinct(LOADED_AT).alias("loads"),
            count_distinct(struct(*CONTENT_COLUMNS)).alias("versions"),
            F.min(LOADED_AT).alias("first_loaded_at"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
        .filter("copies > 1")
    )


def reconcile_loads(log: DataFrame) -> DataFrame:
    """Count the rows of each file load that are invalid, superseded or kept in a full build.

    The invalid and kept counts share one aggregation so that payloads are parsed only once. It
    groups valid rows by event, to find the row that is kept, and invalid rows by load.
    """
    load_key = ["_source_file", LOADED_AT]
    valid_event_id = when(is_valid(), col(KEY)).alias("event")
    validation_counts = (
        parse_page_views(log)
        .groupBy(valid_event_id, when(~is_valid(), struct(*load_key)))
        .agg(F.max(struct(*RANKING)).alias("best"), count("*").alias("rows"))
        .selectExpr(
            *(f"best.{name}" for name in load_key),
            "IF(event IS NULL, rows, 0) AS invalid_rows",
            "IF(event IS NULL, 0, 1) AS kept_rows",
        )
    )
    raw_counts = log.groupBy("_filename", LOADED_AT).count().toDF(*load_key, "raw_rows")
    raw_counts = materialize(raw_counts, "loads")
    measures = ("raw_rows", "invalid_rows", "kept_rows")
    counts = (
        raw_counts.unionByName(validation_counts, allowMissingColumns=True)
        .groupBy(*load_key)
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
    )
    first_loads = raw_counts.groupBy("_source_file").agg(
        F.min(LOADED_AT).alias("first_loaded_at")
    )
    return lookup_join(counts, first_loads, ["_source_file"]).selectExpr(
        "_source_file AS _filename",
        LOADED_AT,
        "raw_rows",
        "invalid_rows",
        "raw_rows - invalid_rows - kept_rows AS superseded_rows",
        "kept_rows",
        f"({LOADED_AT} > first_loaded_at) IS TRUE AS is_reload",
    )


def measure_load_latency(log: DataFrame) -> DataFrame:
    """Summarise the delay between event time and load time for each load day."""
    delays = log.selectExpr(
        f"date({LOADED_AT}) AS load_day",
        "event_timestamp",
        f"{LOADED_AT} - event_timestamp AS delay",
    )
    return delays.groupBy("load_day").agg(
        expr("count(*) AS row_count"),
        expr("count_if(delay IS NULL) AS untimed_rows"),
        expr("count_if(delay < INTERVAL 0 DAYS) AS future_rows"),
        expr(
            "count_if(delay >= INTERVAL 0 DAYS AND delay < INTERVAL 1 DAY) AS on_time_rows"
        ),
        expr(
            "count_if(delay >= INTERVAL 1 DAY AND delay < INTERVAL 7 DAYS) AS late_rows"
        ),
        expr("count_if(delay >= INTERVAL 7 DAYS) AS very_late_rows"),
        expr("count(DISTINCT date(event_timestamp)) AS event_days"),
        expr("min(event_timestamp) AS oldest_event"),
    )
