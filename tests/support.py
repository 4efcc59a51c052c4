"""Test helpers for building small raw tables and comparing results. All data is synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemart.jobs.expected import expand_subqueries
from tidemart.sources import raw
from tidemart.sources.raw import RawTable, RawZone

RAW_TABLES = (
    raw.RAW_ACCOUNTS,
    raw.ACCOUNT_SYNCS,
    raw.RAW_OPPORTUNITIES,
    raw.OPPORTUNITY_SYNCS,
    raw.RAW_PAGE_VIEWS,
    raw.PAGE_VIEW_LINES,
)


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_account(
    key: str | None, synced_at: str | datetime | None = "2025-03-01", **overrides
) -> dict:
    return {
        "account_id": key,
        "account_name": "Example Town",
        "industry": " utilities",
        "billing_state": "OR",
        "customer_tier": "Premium ",
        "created_date": at("2020-01-01"),
        "_fivetran_synced": at(synced_at),
        "arr": Decimal("900"),
        **overrides,
    }


def deal(
    key: str | None, synced_at: str | datetime | None = "2025-03-01", **overrides
) -> dict:
    return {
        "opportunity_id": key,
        "account_id": "a",
        "owner_id": "owner",
        "stage_name": " negotiation ",
        "amount": Decimal("100"),
        "close_date": date(2025, 2, 1),
        "created_date": at("2025-01-01"),
        "last_modified_date": at("2025-01-15"),
        "is_deleted": False,
        "_fivetran_synced": at(synced_at),
        **overrides,
    }


def make_payload(
    user: object = "u", page: object = "a/home", session: object = "s", **extra
) -> str:
    properties = {"module": "a", "browser": "b", "duration_ms": 10, **extra}
    fields = {
        "user_id": user,
        "page_name": page,
        "session_id": session,
        "properties": properties,
    }
    return json.dumps(fields)


def view(
    key: str | None,
    event_time: str | datetime | None = "2025-03-01 10:00",
    loaded: str | datetime = "2025-03-01 12:00",
    **overrides,
) -> dict:
    return {
        "event_id": key,
        "account_id": "a",
        "event_timestamp": at(event_time),
        "payload": make_payload(),
        "_filename": "views.jsonl",
        "_loaded_at": at(loaded),
        **overrides,
    }


def make_event_line(
    key: object, event_time: object = "2025-07-01T10:00:00", **overrides
) -> str:
    envelope = {"event_id": key, "account_id": "a", "event_timestamp": event_time}
    return json.dumps({**envelope, **json.loads(make_payload()), **overrides})


def make_landing_rows(file_name: str, arrived_at: str, *lines: str) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "arrived_at": at(arrived_at),
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def _to_arrow(table: RawTable, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def make_df(spark: SparkSession, table: RawTable, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table, rows), table.schema)


def write_raw_zone(
    spark: SparkSession, raw_dir: Path, **rows: Sequence[Mapping]
) -> RawZone:
    """Write all raw tables to ``raw_dir`` as Parquet. Tables omitted from ``rows`` are empty."""
    raw_dir.mkdir(exist_ok=True)
    for table in RAW_TABLES:
        pq.write_table(
            _to_arrow(table, rows.get(table.name, ())),
            raw_dir / f"{table.name}.parquet",
        )
    return RawZone(spark, str(raw_dir))


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    collected = [tuple(row) for row in rows.selectExpr(*columns or "*").collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def to_multiset(rows: Iterable[Mapping]) -> Counter:
    """Return the rows as a multiset, with floats rounded to 9 significant digits."""
    return Counter(
        tuple(
            (name, f"{v:.9g}" if isinstance(v, float) else v) for name, v in row.items()
        )
        for row in rows
    )


def run_sql(raw_dir: Path | str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB, expanding the jobs' ``{name}`` subquery placeholders."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in RAW_TABLES:
            connection.read_parquet(f"{raw_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(expand_subqueries(statement))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def corrupt_files(directory: Path | str, pattern: str = "*.parquet") -> None:
    """Corrupt the matching files so that the test fails if they are read."""
    files = list(Path(directory).rglob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"spoilt for the test")
