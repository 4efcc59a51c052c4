"""Tests for the reports, using small inputs with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import (
    make_account,
    at,
    deal,
    make_df,
    make_payload,
    collect_sorted_tuples,
    view,
)
from tidemart.analytics import accounts, engagement, forecast, revenue, sessions
from tidemart.functions.deals import LOST, WON
from tidemart.governance.tags import get_tags
from tidemart.marts.revenue import build_revenue_mart
from tidemart.quality import loads
from tidemart.sources.raw import RAW_ACCOUNTS, RAW_OPPORTUNITIES, RAW_PAGE_VIEWS
from tidemart.staging.accounts import stage_accounts
from tidemart.staging.opportunities import stage_opportunities
from tidemart.staging.page_views import stage_page_views

MONDAY = datetime(2025, 3, 3)


def make_mart(spark, deals):
    accounts_df = stage_accounts(make_df(spark, RAW_ACCOUNTS, [make_account("a")]))
    return build_revenue_mart(
        stage_opportunities(make_df(spark, RAW_OPPORTUNITIES, deals)), accounts_df
    )


def make_staged_views(spark, *events):
    """Build staged views with sequential IDs from (day offset from MONDAY, payload) pairs."""
    rows = [
        view(f"{i:02}", MONDAY + timedelta(d), payload=p)
        for i, (d, p) in enumerate(events)
    ]
    return stage_page_views(make_df(spark, RAW_PAGE_VIEWS, rows))


def test_top_owners_includes_ties_at_cutoff(spark):
    amounts = [*range(20, 11, -1), 5, 5, 4]
    deals = [
        deal(str(i), owner_id=str(i), stage_name=WON, amount=Decimal(amount))
        for i, amount in enumerate(amounts)
    ]
    top_owners_df = revenue.top_owners(make_mart(spark, deals))
    assert collect_sorted_tuples(top_owners_df, "position", "won_amount")[8:] == [
        (9, 12),
        (10, 5),
        (10, 5),
    ]
    assert get_tags(top_owners_df.schema).keys() == {"position", "won_amount"}


def test_median_interpolates_even_win_count_and_ignores_losses(spark):
    closed_deals = [(WON, 2), (WON, 2), (WON, 5), (WON, 31), (LOST, 20)]
    deals = [
        deal(str(i), stage_name=stage, close_date=date(2025, 1, day))
        for i, (stage, day) in enumerate(closed_deals)
    ]
    actual = collect_sorted_tuples(revenue.segment_win_rates(make_mart(spark, deals)))
    assert actual == [("UTILITIES", "PREMIUM", 4, 1, 0.8, 400, 2.5)]


def test_forecast_totals_distinguishes_null_close_month_from_subtotal(spark):
    mart = make_mart(spark, [deal("1", close_date=None), deal("2", amount=None)])
    actual = collect_sorted_tuples(
        revenue.forecast_totals(mart).filter("bucket IS NULL").drop("bucket")
    )
    assert actual == [
        ("month", None, 1, 0, 100, 60),
        ("month", date(2025, 2, 1), 1, 1, 0, 0),
        ("total", None, 2, 1, 100, 60),
    ]


def test_open_deals_includes_created_date_and_excludes_close_date(spark):
    deals = [
        deal("won", stage_name=WON, close_date=date(2025, 1, 3)),
        deal(
            "overdue", created_date=at("2025-01-02 23:59"), close_date=date(2025, 1, 1)
        ),
    ]
    daily_df = revenue.open_deals_by_day(
        make_mart(spark, deals), date(2024, 12, 31), date(2025, 1, 3)
    )
    assert [row[1:] for row in collect_sorted_tuples(daily_df)] == [
        (0, 0, 0),
        (1, 1, 100),
        (2, 1, 200),
        (1, 1, 100),
    ]


def test_forecast_movements_and_outcomes(spark):
    old_mart = make_mart(spark, [deal(key) for key in ("won", "lost", "grown", "gone")])
    new_mart = make_mart(
        spark,
        [
            deal("won", stage_name=WON, amount=Decimal(90)),
            deal("lost", stage_name=LOST),
            deal("grown", amount=Decimal(150)),
            deal("added"),
        ],
    )
    assert dict(
        collect_sorted_tuples(
            forecast.owner_movements(old_mart, new_mart), "movement", "weighted_change"
        )
    ) == {
        "added": 60,
        "amount_changed": 30,
        "lost": -60,
        "removed": -60,
        "won": 30,
    }
    outcomes = collect_sorted_tuples(forecast.stage_outcomes(old_mart, new_mart))
    assert outcomes == [("NEGOTIATION", 4, 1, 1, 1, 1, 0.5, 120, 90)]


def test_usage_window_covers_thirty_days_before_close_date(spark):
    views = make_staged_views(
        spark, *((day, make_payload()) for day in (-30.001, -30, -0.001, 0))
    )
    mart = make_mart(spark, [deal("d", stage_name=WON, close_date=MONDAY.date())])
    assert collect_sorted_tuples(
        accounts.usage_ahead_of_close(mart, views), "views", "active_days"
    ) == [(2, 2)]


def test_active_users_and_retention_at_window_boundaries(spark):
    activity = [(0, "u"), (6, "v"), (7, "v"), (27, "w"), (28, "w")]
    views = make_staged_views(
        spark, *((day, make_payload(user)) for day, user in activity)
    )
    actual = [row[1:4] for row in collect_sorted_tuples(engagement.active_users(views))]
    assert actual == [(1, 1, 1), (1, 2, 2), (1, 1, 2), (1, 1, 3), (1, 1, 2)]
    cohorts = engagement.cohort_retention(views)
    retention = collect_sorted_tuples(
        cohorts, "day(cohort_week)", "week_no", "retention"
    )
    assert retention == [(3, 0, 1), (3, 1, 0.5), (24, 0, 1), (24, 1, 1)]


def test_funnel_steps_require_strictly_increasing_timestamps(spark):
    steps = {"in order": (1, 2, 3), "edit tied": (1, 1, 3), "submit tied": (1, 2, 2)}
    events = [
        (day, make_payload(page=f"a/{action}", session=session))
        for session, days in steps.items()
        for day, action in zip(days, ("detail", "edit", "submit"))
    ]
    assert collect_sorted_tuples(
        sessions.edit_funnel(make_staged_views(spark, *events))
    ) == [("a", 3, 3, 2, 1)]


def test_session_summary_breaks_timestamp_ties_by_event_id(spark):
    payloads = [
        make_payload("u", "z"),
        make_payload("v", "z", duration_ms=None),
        make_payload("v", None),
    ]
    summary = sessions.summarise_sessions(
        make_staged_views(spark, *((0, payload) for payload in payloads))
    )
    assert collect_sorted_tuples(summary) == [
        ("a", "s", MONDAY, MONDAY, 3, 2, 1, 20, "z", None)
    ]


def test_reconciliation_classifies_rows_as_invalid_superseded_or_kept(spark):
    first_load = [view("1"), view("2"), view(None)]
    second_load = [view("1", loaded="2025-03-02", payload=make_payload(page="changed"))]
    raw_df = make_df(spark, RAW_PAGE_VIEWS, first_load + second_load)
    actual = [row[2:] for row in collect_sorted_tuples(loads.reconcile_loads(raw_df))]
    assert actual == [(3, 1, 1, 1, False), (1, 0, 0, 1, True)]
    assert [
        row[:5] for row in collect_sorted_tuples(loads.find_duplicate_events(raw_df))
    ] == [("1", 2, 1, 2, 2)]


def test_load_latency_buckets_split_at_one_and_seven_days(spark):
    delays = [-0.001, 0, 0.999, 1, 6.999, 7]
    rows = [
        view("e", None, MONDAY),
        *(view("e", MONDAY - timedelta(d), MONDAY) for d in delays),
    ]
    actual = collect_sorted_tuples(
        loads.measure_load_latency(make_df(spark, RAW_PAGE_VIEWS, rows))
    )
    assert actual == [(MONDAY.date(), 7, 1, 1, 2, 2, 1, 3, MONDAY - timedelta(7))]
