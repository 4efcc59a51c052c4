"""Tests for incremental daily usage updates after page view merges and full refreshes."""

from tests.support import write_raw_zone, collect_sorted_tuples, view
from tidemart.analytics.daily_usage import daily_usage, update_daily_usage
from tidemart.plans.project import PAGE_VIEWS


def test_rewrites_only_affected_days_and_deletes_empty_days(
    spark, warehouse, table, tmp_path
):
    events = [
        view("stays", "2025-03-01", "2025-03-05"),
        view("moves", "2025-03-03", "2025-03-05"),
        view("moves", "2025-03-02", "2025-03-06", account_id="b"),
        view("new", "2025-03-02", "2025-03-07", account_id="b"),
    ]
    raw = write_raw_zone(spark, tmp_path, raw_page_views=events)
    views_table = PAGE_VIEWS.table(warehouse)
    PAGE_VIEWS.run(warehouse, raw.before("2025-03-06"))
    update_daily_usage(table, views_table)
    first_version = table.version()

    PAGE_VIEWS.run(warehouse, raw.before("2025-03-07"))
    PAGE_VIEWS.run(warehouse, raw)
    for _ in range(2):
        update_daily_usage(table, views_table)
    assert collect_sorted_tuples(table.read(), "account_id", "day(day)", "views") == [
        ("a", 1, 1),
        ("b", 2, 2),
    ]
    assert collect_sorted_tuples(table.written_since(first_version), "day(day)") == [
        (2,),
        (3,),
    ]

    second_version = table.version()
    PAGE_VIEWS.run(warehouse, raw, full_refresh=True)
    update_daily_usage(table, views_table)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        daily_usage(views_table.read())
    )
    assert collect_sorted_tuples(table.written_since(second_version), "day(day)") == [
        (2,),
        (3,),
    ]
