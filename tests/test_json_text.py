"""Fuzz tests comparing payload parsing with Python's JSON parser on randomly mutated input."""

import json
from collections import Counter
from random import Random

import pytest

from tests.support import (
    collect_dicts,
    make_df,
    make_payload,
    collect_sorted_tuples,
    view,
)
from tidemart.quality.payloads import profile_payload_fields
from tidemart.sources.raw import RAW_PAGE_VIEWS
from tidemart.staging.page_views import with_payload

SEED_DOCUMENTS = [
    make_payload(),
    make_payload(17, None, True, duration_ms=12.5),
    '{"x": [{"user_id": 2}], "properties": {"y": {"a": []}, "module": "\\u00e9"}, "user_id": ""}',
]
MUTATION_FRAGMENTS = [
    *'{}[],:"\\ 0-.e\t\n\0',
    "",
    "",
    "null",
    "NaN",
    "/**/",
    '"a":',
    ",null]}",
    "],[",
    ",{}",
]
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def random_mutated_json(choice):
    text = choice(SEED_DOCUMENTS)
    for _ in range(choice([1, 1, 2])):
        offset = choice([*range(len(text)), *[0, len(text)] * 10])
        text = (
            text[:offset]
            + choice(MUTATION_FRAGMENTS)
            + text[offset + choice([0, 0, 1, 3]) :]
        )
    return text


def as_object(value):
    return value if isinstance(value, dict) else None


def parse_strict(text):
    try:
        return as_object(json.loads(text, parse_constant=int))
    except ValueError:
        return None


@pytest.fixture(scope="module")
def log(spark):
    choice = Random(1).choice
    return make_df(
        spark,
        RAW_PAGE_VIEWS,
        [view("e", payload=random_mutated_json(choice)) for _ in range(8000)],
    )


def test_payload_parsing_matches_strict_json_parser(log):
    for row in collect_dicts(with_payload(log, ["module"])):
        root = parse_strict(row["payload"])
        assert row["is_object"] == (root is not None), row["payload"]
        properties = as_object((root or {}).get("properties"))
        for name, fields in (("user_id", root), ("module", properties)):
            value = (fields or {}).get(name)
            is_string_or_null = value is None or isinstance(value, str)
            assert (
                row[name] if is_string_or_null else json.loads(row[name])
            ) == value, row["payload"]


def test_payload_field_counts_match_strict_json_parser(log):
    expected = Counter()
    for row in collect_dicts(log):
        root = parse_strict(row["payload"]) or {}
        for level, fields in (
            ("top", root),
            ("properties", as_object(root.get("properties"))),
        ):
            for name, value in (fields or {}).items():
                expected[level, name, TYPE_NAMES.get(type(value), "number")] += 1
    assert {
        row[:3]: row[3] for row in collect_sorted_tuples(profile_payload_fields(log))
    } == expected
