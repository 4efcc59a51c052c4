"""Sales stages and derived deal measures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, datediff, lit, when

from tidemart.governance.tags import AMOUNT, tagged

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

WON = "CLOSED WON"
LOST = "CLOSED LOST"

# The accepted stages and the win probability that the forecast assumes for each.
STAGE_WEIGHTS = {
    "PROSPECTING": Decimal("0.10"),
    "QUALIFICATION": Decimal("0.25"),
    "NEGOTIATION": Decimal("0.60"),
    WON: Decimal("1.00"),
    LOST: Decimal("0.00"),
}
DEFAULT_WEIGHT = Decimal("0.50")

# The buckets that reports group stages into.
EARLY = "Early Stage"
LATE = "Late Stage"
CLOSED = "Closed"
BUCKETS = (EARLY, LATE, CLOSED)
STAGE_BUCKETS = {
    "PROSPECTING": EARLY,
    "QUALIFICATION": EARLY,
    WON: CLOSED,
    LOST: CLOSED,
}


def _lookup_by_stage(stage: Column, mapping: dict, default: object) -> Column:
    lookup_map = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(lookup_map[stage], lit(default))


def stage_bucket(stage: Column) -> Column:
    """Map a cleaned stage to its bucket. Unknown and null stages default to ``LATE``."""
    return _lookup_by_stage(stage, STAGE_BUCKETS, LATE)


def weighted_amount(
    amount: Column, stage: Column, default: Decimal = DEFAULT_WEIGHT
) -> Column:
    """Compute the forecast value as the amount times the stage weight, rounded to cents."""
    return (amount * _lookup_by_stage(stage, STAGE_WEIGHTS, default)).cast(MONEY_TYPE)


def days_to_close(created_at: Column, close_date: Column) -> Column:
    """Count calendar days from creation to close; negative if the close date comes first."""
    return datediff(close_date, created_at.cast("date")).cast("bigint")


def is_won() -> Column:
    """Return whether a mart row is a won deal."""
    return col("stage_name") == WON


def is_closed() -> Column:
    """Return whether a mart row is a won or lost deal."""
    return col("pipeline_stage_bucket") == CLOSED


def sum_money(amount_col: str, condition: Column | None = None) -> Column:
    """Return the tagged sum of a money column over rows matching ``condition``, or 0 if none do."""
    values = col(amount_col) if condition is None else when(condition, col(amount_col))
    return tagged(coalesce(F.sum(values), lit(0)).cast(MONEY_TOTAL_TYPE), AMOUNT)
