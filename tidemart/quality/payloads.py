"""Data quality checks and schema drift profiling for page-view payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    reverse,
    struct,
    transform,
)

from tidemart.functions.json_text import (
    json_schema,
    json_type,
    round_to_int,
    parse_json_object,
    blank_string_values,
)
from tidemart.sources.raw import LOADED_AT, RAW_PAGE_VIEWS
from tidemart.staging.page_views import is_valid, with_payload

_JSON_MAP_TYPE = "map<string, string>"


def find_rejected_views(log: DataFrame) -> DataFrame:
    """Return log rows that violate the event contract, with the first matching ``reason``."""
    reason = expr("""
        CASE
            WHEN event_id IS NULL THEN 'no_event_id'
            WHEN account_id IS NULL THEN 'no_account_id'
            WHEN event_timestamp IS NULL THEN 'no_timestamp'
            WHEN NOT is_object THEN 'bad_payload'
            WHEN array_contains(json_object_keys(payload), 'user_id') THEN 'user_id_json_null'
            ELSE 'user_id_absent'
        END
        """)
    rejected = with_payload(log).filter(~is_valid())
    return rejected.select(*RAW_PAGE_VIEWS.columns, reason.alias("reason"))


def find_invalid_durations(log: DataFrame) -> DataFrame:
    """Return valid log rows with a non-numeric or out-of-range duration, which staging nulls."""
    with_duration = with_payload(log, ["duration_ms"]).filter(
        is_valid() & isnotnull("duration_ms")
    )
    durations = with_duration.withColumnRenamed("duration_digits", "digits")
    return durations.filter(round_to_int(col("digits")).isNull()).selectExpr(
        "event_id",
        "_filename",
        LOADED_AT,
        "coalesce(digits, duration_ms) AS raw_value",
        "IF(digits IS NULL, 'not_a_number', 'out_of_range') AS problem",
    )


def _parse_json_map(document: Column) -> Column:
    """Parse a JSON object into a string map. Duplicate keys keep the last value, as in staging."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = array_distinct(entries["key"])
        positions = transform(
            keys, lambda key: array_position(entries["key"], key).cast("int")
        )
        return map_from_entries(transform(positions, lambda pos: entries[pos - 1]))

    reversed_entries = reverse(map_entries(parse_json_object(document, _JSON_MAP_TYPE)))
    return transform(array(reversed_entries), deduplicate_keys)[0]


def _typed_fields(level: str, json_map: Column) -> Column:
    def describe_field(entry: Column) -> Column:
        return struct(
            lit(level).alias("level"),
            entry["key"].alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        )

    return coalesce(transform(map_entries(json_map), describe_field), array())


def _group_by_payload_schema(log: DataFrame) -> DataFrame:
    """Return one sample ``payload`` per JSON schema, with its row count and load time range.

    Payloads with no inferable schema (malformed JSON or duplicate keys) are grouped by raw text.
    """
    with_schema = log.withColumn("shape", json_schema("payload"))
    return with_schema.groupBy("shape", expr("IF(shape IS NULL, payload, NULL)")).agg(
        any_value("payload").alias("payload"),
        count("*").alias("rows"),
        F.min(LOADED_AT).alias("first"),
        F.max(LOADED_AT).alias("last"),
    )


def profile_payload_fields(log: DataFrame) -> DataFrame:
    """Profile every key and JSON type found at a payload's top level or in its properties."""
    objects = _group_by_payload_schema(log).filter(
        parse_json_object("payload", _JSON_MAP_TYPE).isNotNull()
    )
    parsed = objects.withColumn(
        "top", _parse_json_map(blank_string_values(col("payload")))
    )
    properties = _parse_json_map(col("top")["properties"])
    fields = concat(
        _typed_fields("top", col("top")), _typed_fields("properties", properties)
    )
    return (
        parsed.select(inline(fields), "rows", "first", "last")
        .groupBy("level", "field_name", "json_type")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
    )
