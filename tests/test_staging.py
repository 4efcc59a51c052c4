"""Tests for staging rules and mart measures, with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_account,
    at,
    deal,
    make_df,
    make_payload,
    collect_sorted_tuples,
    view,
)
from tidemart.marts.revenue import build_revenue_mart
from tidemart.quality.payloads import (
    profile_payload_fields,
    find_rejected_views,
    find_invalid_durations,
)
from tidemart.sources.raw import (
    OPPORTUNITY_SYNCS,
    RAW_ACCOUNTS,
    RAW_OPPORTUNITIES,
    RAW_PAGE_VIEWS,
)
from tidemart.staging.accounts import stage_accounts
from tidemart.staging.opportunities import stage_opportunities
from tidemart.staging.page_views import stage_page_views


def make_page_view_log(spark, payloads):
    """Build one raw page view per payload, using the payload as the event ID."""
    return make_df(
        spark, RAW_PAGE_VIEWS, [view(payload, payload=payload) for payload in payloads]
    )


def test_label_normalisation_trims_only_spaces_and_uppercases_unicode(spark):
    expected = {" a  b ": "A  B", "\tab ": "\tAB", "ab ": "AB ", "  ": "", "ßé": "SSÉ"}
    raw_df = make_df(
        spark, RAW_ACCOUNTS, [make_account(label, industry=label) for label in expected]
    )
    staged = stage_accounts(raw_df)
    assert dict(collect_sorted_tuples(staged, "account_id", "industry")) == expected
    assert collect_sorted_tuples(stage_accounts(staged)) == collect_sorted_tuples(
        staged
    )
    assert "arr" not in staged.columns


def test_account_deduplication_keeps_latest_and_breaks_ties_by_raw_values(spark):
    rows = [
        make_account("a", "2025-01-01", account_name="zz older"),
        make_account("a", "2025-02-01", account_name="newer"),
        make_account("a", None, account_name="zz unstamped"),
        make_account("A", account_name=None),
        make_account("A", account_name="Z"),
        make_account("A", account_name="a"),
        make_account("only unstamped", None, account_name="kept"),
        make_account(None),
    ]
    expected = [("A", "a"), ("a", "newer"), ("only unstamped", "kept")]
    for input_rows in (rows, rows[::-1] * 2):
        staged = stage_accounts(make_df(spark, RAW_ACCOUNTS, input_rows))
        assert collect_sorted_tuples(staged, "account_id", "account_name") == expected


def test_soft_deleted_deal_does_not_fall_back_to_older_version(spark):
    rows = [
        deal("deleted", "2025-01-01"),
        deal("deleted", "2025-02-01", is_deleted=True),
        deal("unsure", is_deleted=None),
        deal("restored", "2025-01-01", is_deleted=True),
        deal("restored", "2025-02-01"),
        deal("tied"),
        deal("tied", is_deleted=True),
    ]
    staged = stage_opportunities(make_df(spark, RAW_OPPORTUNITIES, rows))
    assert collect_sorted_tuples(staged, "opportunity_id") == [("restored",)]


def test_new_source_column_is_final_tiebreaker(spark):
    rows = [deal("d", lead_source=source) for source in ("fair", "web", None, "")]
    staged = stage_opportunities(
        make_df(spark, OPPORTUNITY_SYNCS, rows), ["lead_source"]
    )
    assert collect_sorted_tuples(staged, "lead_source") == [("web",)]


def make_mart(spark, deals):
    accounts = stage_accounts(make_df(spark, RAW_ACCOUNTS, [make_account("a")]))
    return build_revenue_mart(
        stage_opportunities(make_df(spark, RAW_OPPORTUNITIES, deals)), accounts
    )


def test_stage_determines_bucket_and_weight(spark):
    expected = {
        "prospecting": ("Early Stage", 10),
        "qualification": ("Early Stage", 25),
        "negotiation": ("Late Stage", 60),
        "closed won": ("Closed", 100),
        "closed lost": ("Closed", 0),
        "discovery": ("Late Stage", 50),
        None: ("Late Stage", 50),
    }
    mart = make_mart(spark, [deal(str(stage), stage_name=stage) for stage in expected])
    actual = collect_sorted_tuples(
        mart, "lower(stage_name)", "pipeline_stage_bucket", "weighted_amount"
    )
    assert {stage: (bucket, value) for stage, bucket, value in actual} == expected


def test_half_cents_round_away_from_zero(spark):
    amounts = [None, Decimal("-12.345"), Decimal("0.045"), Decimal("12.3449")]
    mart = make_mart(
        spark, [deal(str(a), amount=a, stage_name="prospecting") for a in amounts]
    )
    assert collect_sorted_tuples(mart, "string(amount)", "string(weighted_amount)") == [
        (None, None),
        ("-12.35", "-1.24"),
        ("0.05", "0.01"),
        ("12.34", "1.23"),
    ]


def test_mart_counts_calendar_days_to_close_and_keeps_unmatched_deals(spark):
    deals = [
        deal("1", created_date=at("2025-01-31 23:59:59")),
        deal("2", close_date=date(2024, 12, 30), account_id="A"),
        deal("3", close_date=None, account_id=None),
    ]
    actual = collect_sorted_tuples(
        make_mart(spark, deals), "opportunity_id", "days_to_close", "industry"
    )
    assert actual == [("1", 1, "UTILITIES"), ("2", -2, None), ("3", None, None)]


def test_user_id_accepts_any_non_null_json_value(spark):
    expected = {
        '{"user_id": ""}': "",
        '{"user_id": 17}': "17",
        '{"user_id": "null"}': "null",
        '{"user_id": 12345678901234567890.5}': "12345678901234567890.5",
        '{"a": "\\"1.5", "user_id": 12345678901234567891.5}': "12345678901234567891.5",
        '{"user_id": "1.0E9", "a": 2.5}': "1.0E9",
        '{"user_id": [12345678.5, "1.5", {"a": -1e400}]}': '[12345678.5,"1.5",{"a":-1e400}]',
        '{"user_id": "\\u00e9\\n"}': "é\n",
        '{"user_id": [1, {"a": true}]}': '[1,{"a":true}]',
        ' {"properties": 3, "user_id": " u "}\n': " u ",
    }
    assert (
        dict(
            collect_sorted_tuples(
                stage_page_views(make_page_view_log(spark, expected)),
                "event_id",
                "user_id",
            )
        )
        == expected
    )


def test_invalid_payloads_are_rejected_with_reason(spark):
    # The malformed payloads are synthetic test data.
    reasons = {
        '{"user_id": null}': "user_id_json_null",
        '{"User_Id": "u"}': "user_id_absent",
        '{"properties": {"user_id": "u"}}': "user_id_absent",
        '{"user_id": "u"': "bad_payload",
        '{"user_id": "u"} x': "bad_payload",
        '{"user_id": "u"}, {"user_id": "v"}': "bad_payload",
        '{"user_id": "u", "other": tru}': "bad_payload",
        '{"user_id": "u",}': "bad_payload",
        "{'user_id': 'u'}": "bad_payload",
        '[{"user_id": "u"}]': "bad_payload",
        "null": "bad_payload",
        "": "bad_payload",
    }
    raw_df = make_page_view_log(spark, reasons)
    assert (
        dict(collect_sorted_tuples(find_rejected_views(raw_df), "payload", "reason"))
        == reasons
    )
    assert stage_page_views(raw_df).isEmpty()


def test_durations_are_cast_to_int_or_reported_as_invalid(spark):
    valid_cases = {
        "12.5": 13,
        "-12.5": -13,
        '"-12.5"': -13,
        '"007"': 7,
        "1e3": 1000,
        "0.49999999999999999999": 0,
        "2147483647.4": 2147483647,
        "null": None,
        '12345678.5, "a": 1, "a": 2': 12345679,
        "1e-999999999": 0,
    }
    invalid_cases = {
        "1e400": "out_of_range",
        "2147483647.5": "out_of_range",
        '"-2147483649"': "out_of_range",
        "1e300": "out_of_range",
        '"1e3"': "not_a_number",
        '" 12"': "not_a_number",
        '""': "not_a_number",
        "true": "not_a_number",
        "[12]": "not_a_number",
    }
    rows = [
        view(
            text, payload=f'{{"user_id": "u", "properties": {{"duration_ms": {text}}}}}'
        )
        for text in valid_cases | invalid_cases
    ]
    raw_df = make_df(spark, RAW_PAGE_VIEWS, rows)
    staged = dict(
        collect_sorted_tuples(stage_page_views(raw_df), "event_id", "duration_ms")
    )
    assert staged == valid_cases | dict.fromkeys(invalid_cases)
    assert (
        dict(
            collect_sorted_tuples(find_invalid_durations(raw_df), "event_id", "problem")
        )
        == invalid_cases
    )
    assert (
        dict(
            collect_sorted_tuples(
                find_invalid_durations(raw_df), "event_id", "raw_value"
            )
        )["1e400"]
        == "1e400"
    )


def test_deduplication_keeps_latest_valid_view_by_event_time_then_load_time(spark):
    rows = [
        view(
            "e",
            "2025-03-01",
            "2025-03-09",
            payload=make_payload(page="z earlier event"),
        ),
        view(
            "e", "2025-03-02", "2025-03-03", payload=make_payload(page="z earlier load")
        ),
        view("e", "2025-03-02", "2025-03-04", payload=make_payload(page="kept")),
        view(
            "e",
            "2025-03-08",
            "2025-03-08",
            payload=make_payload(user=None, page="z invalid"),
        ),
    ]
    assert collect_sorted_tuples(
        stage_page_views(make_df(spark, RAW_PAGE_VIEWS, rows)), "page_name"
    ) == [("kept",)]


@pytest.mark.parametrize(
    "columns", [["event_id"], ["account_id"], ["event_id", "module"]]
)
def test_column_pruning_preserves_staged_rows(spark, columns):
    raw_df = make_df(
        spark, RAW_PAGE_VIEWS, generate_edge_case_tables()["raw_page_views"]
    )
    assert collect_sorted_tuples(
        stage_page_views(raw_df, columns)
    ) == collect_sorted_tuples(stage_page_views(raw_df), *columns)


def test_payload_profile_counts_duplicate_keys_once(spark):
    # The malformed payloads are synthetic test data.
    raw_df = make_page_view_log(
        spark, ['{"a": 1, "a": 2}', '{"a": 3}', '{"a": 4} x', '{"a": 5}, "b": 6']
    )
    actual = collect_sorted_tuples(
        profile_payload_fields(raw_df), "field_name", "json_type", "row_count"
    )
    assert actual == [("a", "number", 2)]


def test_payload_profile_lists_all_fields_despite_nested_duplicate_keys(spark):
    payload = '{"big": 1e400, "list": [{"a": 1, "a": 2}], "properties": {"m": 1, "m": "{", "n": null}}'
    assert collect_sorted_tuples(
        profile_payload_fields(make_page_view_log(spark, [payload])),
        "level",
        "field_name",
        "json_type",
    ) == [
        ("properties", "m", "string"),
        ("properties", "n", "null"),
        ("top", "big", "number"),
        ("top", "list", "array"),
        ("top", "properties", "object"),
    ]
