"""Declarative data quality checks.

Each check runs on the value counts of one column and flags the values that fail.
Aggregating first avoids skew from very frequent values and lets all checks on a column share
a single scan.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

logger = logging.getLogger(__name__)

# Reads a table by name.
TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on ``column`` of ``table``."""

    name: ClassVar[str]
    table: str
    column: str

    @property
    def parents(self) -> tuple[str, ...]:
        """The other tables that the check reads."""
        return ()

    @abstractmethod
    def flagged(
        self, counts_df: DataFrame, flag_col: str, read_table: TableReader
    ) -> DataFrame:
        """Add ``flag_col`` to ``counts_df``, true for each (``value``, ``count``) row that fails."""


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column has no nulls. All other checks ignore nulls."""

    name = "not_null"

    def flagged(
        self, counts_df: DataFrame, flag_col: str, read_table: TableReader
    ) -> DataFrame:
        return counts_df.withColumn(flag_col, expr("value IS NULL"))


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column has no duplicate values."""

    name = "unique"

    def flagged(
        self, counts_df: DataFrame, flag_col: str, read_table: TableReader
    ) -> DataFrame:
        return counts_df.withColumn(flag_col, expr("value IS NOT NULL AND count > 1"))


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every value is one of ``values``."""

    name = "accepted_values"
    values: tuple[str, ...]

    def flagged(
        self, counts_df: DataFrame, flag_col: str, read_table: TableReader
    ) -> DataFrame:
        return counts_df.withColumn(flag_col, ~col("value").isin(*self.values))


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every value must exist in ``parent_column`` of ``parent``."""

    name = "relationships"
    parent: str
    parent_column: str

    @property
    def parents(self) -> tuple[str, ...]:
        return (self.parent,)

    def flagged(
        self, counts_df: DataFrame, flag_col: str, read_table: TableReader
    ) -> DataFrame:
        parent_keys_df = (
            read_table(self.parent)
            .selectExpr(f"`{self.parent_column}` AS value")
            .distinct()
        )
        joined_df = counts_df.join(
            parent_keys_df.withColumn(flag_col, lit(False)), "value", "left"
        )
        return joined_df.withColumn(
            flag_col, expr(f"coalesce({flag_col}, value IS NOT NULL)")
        )


class CheckResult(NamedTuple):
    """The result of one check. ``failing_values`` counts distinct non-null values."""

    table_name: str
    check_name: str
    column_name: str
    failing_rows: int
    failing_values: int
    passed: bool


RESULT_SCHEMA = (
    "table_name string, check_name string, column_name string,"
    " failing_rows bigint, failing_values bigint, passed boolean"
)


def _find_failing_values(
    table: str, column: str, checks: Mapping[int, Check], read_table: TableReader
) -> DataFrame:
    """Return one row per failing value and check, with the check's index in ``number``."""
    counts_df = (
        read_table(table).selectExpr(f"`{column}` AS value").groupBy("value").count()
    )
    for index, check in checks.items():
        counts_df = check.flagged(counts_df, f"fails_{index}", read_table)
    failed_checks_sql = ", ".join(
        f"IF(fails_{index}, {index}, NULL)" for index in checks
    )
    return (
        counts_df.filter(f"coalesce({failed_checks_sql}) IS NOT NULL")
        .selectExpr(
            f"explode(array({failed_checks_sql})) AS number",
            "count",
            "value IS NOT NULL AS filled",
        )
        .filter("number IS NOT NULL")
    )


def run_checks(checks: Sequence[Check], read_table: TableReader) -> list[CheckResult]:
    """Run all checks in a single Spark query. Failed checks are logged and do not raise."""
    if not checks:
        return []
    checks_by_column = defaultdict(dict)
    for index, check in enumerate(checks):
        checks_by_column[check.table, check.column][index] = check
    read_table = cache(read_table)
    failure_dfs = [
        _find_failing_values(*key, group, read_table)
        for key, group in checks_by_column.items()
    ]
    totals = reduce(DataFrame.union, failure_dfs).groupBy("number")
    totals = totals.agg(F.sum("count"), count_if("filled"))
    failure_counts = {
        index: (row_count, value_count)
        for index, row_count, value_count in totals.collect()
    }

    results = []
    for index, check in enumerate(checks):
        row_count, value_count = failure_counts.get(index, (0, 0))
        results.append(
            CheckResult(
                check.table,
                check.name,
                check.column,
                row_count,
                value_count,
                row_count == 0,
            )
        )
        if row_count:
            logger.warning(
                "%s.%s fails %s on %d rows",
                check.table,
                check.column,
                check.name,
                row_count,
            )
    return results
