"""Staged page views: typed, validated and deduplicated events from the append-only log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from tidemart.functions.json_text import (
    restore_number_literals,
    is_numeric,
    maybe_rounded,
    round_to_int,
    parse_json_object,
    quote_non_integers,
)
from tidemart.operators.latest import (
    all_not_null_sql,
    get_latest_per_key,
    deduplicate_hot_keys,
)
from tidemart.sources.raw import LOADED_AT

KEY = "event_id"

# Top-level payload fields, and fields nested in its "properties" object.
TOP_LEVEL_FIELDS = ("user_id", "page_name", "session_id")
PROPERTIES = ("module", "browser", "duration_ms")

# Event content, excluding load metadata.
CONTENT_COLUMNS = (
    "account_id",
    "user_id",
    "event_timestamp",
    "page_name",
    "session_id",
    *PROPERTIES,
)
COLUMNS = (KEY, *CONTENT_COLUMNS, "_source_file", LOADED_AT)

# Rank by latest event time, then latest load time; the other columns are only tie-breakers.
RANKING = (
    "event_timestamp",
    LOADED_AT,
    "account_id",
    *TOP_LEVEL_FIELDS,
    *PROPERTIES,
    "_source_file",
)


def is_valid() -> Column:
    """Check the event contract on rows from :func:`with_payload`. Empty strings are valid."""
    return expr(all_not_null_sql([KEY, "account_id", "event_timestamp", "user_id"]))


def _string_fields_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in names)


def with_payload(log: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add ``user_id`` and the requested payload fields as strings, plus an ``is_object`` flag.

    Fields not in ``TOP_LEVEL_FIELDS`` are read from the payload's properties. Requesting
    ``duration_ms`` also adds ``duration_digits``, which is null unless the duration is numeric.

    Most payloads are parsed once. A payload is reparsed without its properties if they are not an
    object, and reparsed to preserve the exact digits if a requested field is a fractional number.
    """
    top_level = [
        name for name in TOP_LEVEL_FIELDS if name == "user_id" or name in fields
    ]
    nested = [name for name in fields if name not in TOP_LEVEL_FIELDS]
    paths = {name: f"`{name}`" for name in top_level} | {
        name: f"properties.`{name}`" for name in nested
    }

    def parse(payload: Column) -> Column:
        flat = parse_json_object(payload, f"struct<{_string_fields_ddl(top_level)}>")
        if not nested:
            return flat
        properties_type = f"struct<{_string_fields_ddl(nested)}>"
        return coalesce(
            parse_json_object(
                payload,
                f"struct<{_string_fields_ddl(top_level)}, properties {properties_type}>",
            ),
            flat.withField("properties", lit(None).cast(properties_type)),
        )

    def get_parsed_and_quoted(name: str) -> tuple[Column, Column]:
        return col(f"_parsed.{paths[name]}"), col(f"_quoted.{paths[name]}")

    def reparse_if_needed(parsed: Column) -> Column:
        values = [
            *(parsed[name] for name in top_level),
            *(parsed["properties"][n] for n in nested),
        ]
        reparsed = transform(array(quote_non_integers(col("payload"))), parse)[0]
        needs_reparse = reduce(or_, map(maybe_rounded, values))
        return struct(
            parsed.alias("_parsed"), when(needs_reparse, reparsed).alias("_quoted")
        )

    columns = {"is_object": isnotnull("_parsed")}
    columns |= {
        name: restore_number_literals(*get_parsed_and_quoted(name)) for name in paths
    }
    if "duration_ms" in paths:
        has_numeric_duration = is_numeric(*get_parsed_and_quoted("duration_ms"))
        columns["duration_digits"] = when(has_numeric_duration, columns["duration_ms"])
    # The generator blocks predicate pushdown, which would otherwise repeat the parse in filters.
    parse_results = inline(transform(array(parse(col("payload"))), reparse_if_needed))
    return (
        log.select("*", parse_results).withColumns(columns).drop("_parsed", "_quoted")
    )


def parse_page_views(log: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Parse every log row, valid or not, returning at least the typed ``columns``."""
    log = log.withColumnRenamed("_filename", "_source_file")
    views = with_payload(log, [name for name in columns if name not in log.columns])
    if "duration_ms" in columns:
        views = views.withColumn("duration_ms", round_to_int(col("duration_digits")))
    return views.drop("duration_digits")


def select_valid_page_views(
    log: DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Select the typed ``columns`` of rows that satisfy the event contract, keeping duplicates."""
    views = parse_page_views(log, columns).filter(is_valid())
    return views.selectExpr(*(f"`{name}`" for name in columns))


def stage_page_views(
    log: DataFrame,
    columns: Sequence[str] = COLUMNS,
    partitions: int | None = None,
    hot_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the latest valid row for each event.

    Any ``columns`` not in the table schema are read from the payload's properties and used as
    final tie-breakers. Requesting fewer columns returns the same rows at lower cost: ranking stops
    at the last requested column, since rows still tied there are identical in the output.
    """
    ranking = [*RANKING, *(name for name in columns if name not in COLUMNS)]
    while len(ranking) > 1 and ranking[-1] not in columns:
        ranking.pop()
    views = deduplicate_hot_keys(
        select_valid_page_views(log, [KEY, *ranking]), KEY, ranking, hot_keys
    )
    latest = get_latest_per_key(views, [KEY], ranking, partitions)
    return latest.selectExpr(*(f"`{name}`" for name in columns))
