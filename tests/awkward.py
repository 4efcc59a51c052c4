"""Generators for raw tables in which nearly every row is an edge case.

Values are sampled from small pools, so duplicate keys, timestamps and entire rows are common. All
malformed text is synthetic.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support import (
    make_account,
    at,
    deal,
    make_landing_rows,
    make_event_line,
    make_payload,
    view,
)

ACCOUNT_IDS = ["hot"] * 6 + [
    "a",
    "A",
    "a ",
    "",
    "b",
    "c",
    "d",
    "é",
    "\U0001f600",
    "～",
    None,
]
LABELS = [None, "", "  ", " water", "Water ", "\twater", "water ", "straße", "NA"]
STAGES = [
    *(
        "prospecting",
        " Qualification",
        "NEGOTIATION ",
        "discovery",
        "",
        "closed won\t",
        None,
    ),
    *("closed won", "Closed Won", "closed lost"),
]
AMOUNTS = [
    None,
    *map(Decimal, ("0", "0.05", "-12.345", "12.3449", "250000", "99999999999999.99")),
]
DAYS = [
    None,
    date(2022, 1, 1),
    date(2024, 2, 29),
    date(2025, 3, 10),
    date(2025, 6, 2),
    date.max,
]
SNAPSHOT_TIMESTAMPS = [None, "2025-03-09 02:30", "2025-03-24", "2025-03-31"]
SYNC_TIMESTAMPS = [
    *SNAPSHOT_TIMESTAMPS,
    "2025-03-31 00:00:00.000001",
    "2025-05-01",
    "2025-06-01",
]
LOAD_TIMESTAMPS = [
    "2025-01-05",
    "2025-03-09 02:30",
    "2025-03-09 04:00",
    "2025-05-31 23:50",
    "2025-06-01",
]
DELAYS = [
    timedelta(minutes=minutes)
    for minutes in (-1, 0, 10, 30, 60, 61, 91, 1439, 1440, 10080, 40_000, 29_000_000)
]
DURATIONS = [
    None,
    0,
    7,
    -3,
    12.5,
    -12.5,
    "12.5",
    "1e3",
    "",
    "n/a",
    2**31,
    2**31 - 1,
    [1],
    True,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "17",
    "[]",
    '[{"user_id": "u"}]',
    '{"user_id": "u"',
    '{"user_id": "u"} and more',
    '{"user_id": "u"}{"user_id": "v"}',
    "{'user_id': 'u'}",
    "{}",
    '{"USER_ID": "u"}',
    '{"properties": {"user_id": "u"}}',
    '{"user_id": "u", "properties": "none"}',
    '{"user_id": "u", "properties": [{"module": "a"}]}',
    ' {"properties": null, "user_id": {"a": [1, null]}, "a.b c": false} ',
]


def _accounts(choice, timestamps: list, count: int, *extra_ids: str) -> list[dict]:
    return [
        make_account(
            choice([*ACCOUNT_IDS, *extra_ids]),
            choice(timestamps),
            account_name=choice([None, "One", 'Two "quoted"\nlines']),
            industry=choice(LABELS),
            billing_state=choice([None, "NA", "OR", "or"]),
            customer_tier=choice(LABELS),
            arr=choice([None, Decimal("0"), Decimal("10.50")]),
        )
        for _ in range(count)
    ]


def _random_deals(choice, timestamps: list, count: int, n_keys: int) -> list[dict]:
    return [
        deal(
            choice([None, "", "D1", *["hot"] * 20, *(f"d{i}" for i in range(n_keys))]),
            choice(timestamps),
            account_id=choice([*ACCOUNT_IDS, "later", "unknown"]),
            owner_id=choice([None, "x", "y"]),
            stage_name=choice(STAGES),
            amount=choice(AMOUNTS),
            close_date=choice(DAYS),
            created_date=at(
                choice([None, "2021-05-05", "2024-02-28 23:59:59", "2025-03-31 12:00"])
            ),
            is_deleted=choice([False, False, False, False, True, None]),
        )
        for _ in range(count)
    ]


def _random_payload(choice) -> str | None:
    if choice(range(6)) == 0:
        return choice(MALFORMED_PAYLOADS)
    return make_payload(
        choice(["u", "u", "u", "U", "v", "", 17, None]),
        choice(["a/detail", "a/edit", "a/submit", "b/edit", "NA", "", "é", None]),
        choice(["s", "s", "t", "NA", None]),
        module=choice(["a", "a", "b", "NA", None]),
        browser=choice(["x", "NA", None]),
        duration_ms=choice(DURATIONS),
        device=choice(["phone", "desktop", None]),
    )


def _random_page_views(choice) -> list[dict]:
    rows = []
    for _ in range(900):
        loaded_at = at(choice([*LOAD_TIMESTAMPS, "2025-06-20"]))
        rows.append(
            view(
                choice([None, "", *["hot"] * 100, *(f"e{i}" for i in range(400))]),
                choice([None, *(loaded_at - delay for delay in DELAYS)]),
                loaded_at,
                account_id=choice([*ACCOUNT_IDS, "later", "unknown"]),
                payload=_random_payload(choice),
                _filename=choice([None, "known.jsonl", "other.jsonl"]),
            )
        )
    redelivered_rows = [{**row, "_loaded_at": at("2025-06-25")} for row in rows[:100]]
    return rows + rows[:50] + redelivered_rows


def _random_landing_lines(choice) -> list[dict]:
    event_timestamps = [
        *("2025-07-01T10:00:00", "2025-03-09T02:30:00Z", "2025-07-01T10:00:00.123456"),
        *(
            "2025-02-30T10:00:00",
            "2025-07-01T24:00:00",
            "2025-07-01 10:00:00",
            17,
            None,
        ),
        *("2025-07-01T10:00:00.1234567", "2025-07-01T10:00:00+02:00"),
    ]
    multiline_event = make_event_line("wrapped").replace(", ", ",\r\n")
    malformed_lines = [
        *filter(None, MALFORMED_PAYLOADS),
        "",
        "   ",
        "\t",
        multiline_event,
    ]
    event_ids = ["e1", "e2", "n1", "n2", "n3", 5, None]

    def generate_lines() -> list[str]:
        events = [
            make_event_line(choice(event_ids), choice(event_timestamps))
            for _ in range(25)
        ]
        return events + [choice(malformed_lines) for _ in range(10)]

    filenames = [
        "known.jsonl",
        "twice.jsonl",
        "twice.jsonl",
        "_hidden",
        "a/b c%2F=é*.jsonl",
        "007",
        "",
    ]
    return [
        row
        for day, filename in enumerate(filenames, start=1)
        for row in make_landing_rows(
            filename, f"2025-07-0{day} 06:00:00.25", *generate_lines()
        )
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return generated rows for each raw table, keyed by table name."""
    choice = Random(seed).choice
    accounts = _accounts(choice, SNAPSHOT_TIMESTAMPS, 50)
    deals = _random_deals(choice, SNAPSHOT_TIMESTAMPS, 200, 80)
    deal_syncs = _random_deals(choice, SYNC_TIMESTAMPS, 250, 100)
    return {
        "raw_accounts": accounts + accounts[:10],
        "account_syncs": _accounts(choice, SYNC_TIMESTAMPS, 30, "later", "later"),
        "raw_opportunities": deals + deals[:20],
        "opportunity_syncs": [
            {**row, "lead_source": choice([None, "", "web"])}
            for row in deal_syncs + deal_syncs[:80]
        ],
        "raw_page_views": _random_page_views(choice),
        "page_view_lines": _random_landing_lines(choice),
    }
