"""Column expressions for words and word spans."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

# Regex character class contents: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"\x20\x09-\x0D"


def sanitize_text(column: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def split_words(text: Column, separators: str = WHITESPACE) -> Column:
    """Split text into words: maximal runs of characters not in ``separators``."""
    return regexp_extract_all(text, lit(f"[^{separators}]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lower-case only A-Z, using ``lower`` as a fast path for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), body)[0]


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open word range ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted(intervals: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["end"] < right["start"], lit(True))

        group_starts = F.filter(
            intervals, lambda s, i: has_gap(get(intervals, i - 1), s)
        )
        group_ends = F.filter(intervals, lambda s, i: has_gap(s, get(intervals, i + 1)))
        return zip_with(
            group_starts, group_ends, lambda a, b: span(a["start"], b["end"])
        )

    # With starts and ends sorted independently, gaps occur where a start exceeds the previous end.
    return let(
        zip_with(sort_array(spans["start"]), sort_array(spans["end"]), span),
        merge_sorted,
    )


def count_span_words(spans: Column) -> Column:
    """Count the words covered by merged ``spans``, returning 0 for null."""
    zero = lit(0).cast("long")
    return coalesce(
        aggregate(spans, zero, lambda acc, s: acc + s["end"] - s["start"]), zero
    )


def remove_spans(text: Column, spans: Column, separators: str = WHITESPACE) -> Column:
    """Remove the words covered by merged ``spans``, along with their trailing separators.

    All other characters are preserved. If ``spans`` is null, the text is returned unchanged.
    """

    def join_remaining(segments: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(segments))
        remaining = zip_with(
            starts, ends, lambda start, end: F.slice(segments, start + 1, end - start)
        )
        return array_join(flatten(remaining), "")

    prefix = regexp_extract(text, f"^[{separators}]*", 0)
    segments = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    return when(spans.isNull(), text).otherwise(
        concat(prefix, let(segments, join_remaining))
    )
