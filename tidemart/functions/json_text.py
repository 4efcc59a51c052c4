"""Strict parsing of potentially malformed JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    contains,
    expr,
    from_json,
    get,
    json_array_length,
    left,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Matches Spark's output for a value parsed as a double, or an array or object that may contain one.
_MAYBE_ROUNDED = r'\A(?:-?[0-9]+\.[0-9]|"-?Infinity"|[\[{])'

# A Unicode noncharacter, reserved for internal use by applications.
_NUMBER_SENTINEL = "\ufdd0"


def _has_unmatched_bracket(text: Column | str) -> Column:
    """Return whether ``text`` has an unmatched bracket that would close an enclosing array."""
    array_text = concat(lit("["), text)
    return contains(text, lit("]")) & json_array_length(array_text).isNotNull()


def json_schema(text: Column | str) -> Column:
    """Infer the schema of ``text``; null unless it is one JSON value without duplicate keys."""
    num_values = json_array_length(concat(lit("["), text, lit("]")))
    return when(
        (num_values == 1) & ~_has_unmatched_bracket(text),
        schema_of_variant(try_parse_json(text)),
    )


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse ``text`` as ``schema`` (a struct or map); null unless it is exactly one such object.

    Spark's JSON parsers stop after the first value and ignore trailing content. Wrapping the text
    in an array with a trailing sentinel forces them to parse all of it. A string field accepts any
    JSON value: other types become compact JSON text, and JSON null becomes SQL null.
    """
    parsed = from_json(
        concat(lit('{"items":['), text, lit(",null]}")),
        f"items array<{schema}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        items = result["items"]
        ends_with_sentinel = (size(items) == 2) & get(items, 1).isNull()
        return when(result["unreadable"].isNull() & ends_with_sentinel, get(items, 0))

    # Bind the result to a lambda variable so that Spark does not reparse it for each reference.
    return when(
        ~_has_unmatched_bracket(text),
        get(transform(array(parsed), extract_if_valid), 0),
    )


def blank_string_values(document: Column) -> Column:
    """Replace every string value in well-formed JSON with an empty string, preserving keys."""
    return regexp_replace(
        document, rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}', '$1""'
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a value parsed as text from :func:`blank_string_values` output."""
    type_by_first_char = expr(
        "map('', 'string', 't', 'boolean', 'f', 'boolean', '{', 'object', '[', 'array')"
    )
    type_name = coalesce(type_by_first_char[left(value, lit(1))], lit("number"))
    return when(value.isNull(), "null").otherwise(type_name)


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant; null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def maybe_rounded(field: Column) -> Column:
    """Return whether a value parsed as text may have lost precision in conversion to a double."""
    return field.rlike(_MAYBE_ROUNDED)


def quote_non_integers(document: Column) -> Column:
    """Convert every non-integer number in well-formed JSON to a sentinel-prefixed string."""
    skip_pattern = rf'(?:[^"0-9-]++|{_STRING}|-?[0-9]++(?![.eE]))*+'
    return regexp_replace(
        document, rf"\G({skip_pattern})([-+.eE0-9]++)", f'$1"{_NUMBER_SENTINEL}$2"'
    )


def restore_number_literals(field: Column, quoted: Column) -> Column:
    """Restore the original numeric literals in ``field``.

    ``quoted`` is the same value parsed from :func:`quote_non_integers`, or null if not needed.
    """
    unquoted = regexp_replace(quoted, f'"?{_NUMBER_SENTINEL}([-+.eE0-9]+)"?', "$1")
    return when(quoted != field, unquoted).otherwise(field)


def is_numeric(field: Column, quoted: Column) -> Column:
    """Return whether :func:`restore_number_literals` yields a number or a quoted plain decimal."""
    return field.rlike(_PLAIN_DECIMAL) | (
        (quoted != field) & quoted.startswith(_NUMBER_SENTINEL)
    )


def round_to_int(text: Column) -> Column:
    """Round numeric text half away from zero; null outside the range of an int."""
    # Check the magnitude as a double first; a decimal cast would fully expand extreme exponents.
    magnitude = F.abs(text.try_cast("double"))
    return when(magnitude < 0.1, 0).when(
        magnitude < 1e10, text.try_cast("decimal(10,0)").try_cast("int")
    )
