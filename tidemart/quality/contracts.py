"""Schema contracts: the column names and types that a published table must have."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MISSING_COLUMN = "missing_column"
EXTRA_COLUMN = "extra_column"
WRONG_TYPE = "wrong_type"


class ContractViolation(NamedTuple):
    """A missing, extra or incorrectly typed column."""

    problem: str
    column: str


class ContractError(ValueError):
    """Raised when a DataFrame's schema violates the table's contract."""

    def __init__(self, violations: list[ContractViolation]) -> None:
        super().__init__(
            "; ".join(f"{problem}: {column}" for problem, column in violations)
        )
        self.breaches = violations


def find_violations(
    schema: StructType, contract: Mapping[str, str]
) -> list[ContractViolation]:
    """Return all contract violations in ``schema``, ignoring column order."""
    expected = dict(contract)
    violations = []
    for column in schema:
        if column.name not in expected:
            violations.append(ContractViolation(EXTRA_COLUMN, column.name))
        elif column.dataType.simpleString() != expected.pop(column.name):
            violations.append(ContractViolation(WRONG_TYPE, column.name))
    return [ContractViolation(MISSING_COLUMN, name) for name in expected] + violations


def enforce_contract(df: DataFrame, contract: Mapping[str, str]) -> DataFrame:
    """Validate the schema and return ``df`` in the contract's column order.

    Any violation raises ``ContractError`` before the DataFrame is evaluated.
    """
    violations = find_violations(df.schema, contract)
    if violations:
        raise ContractError(violations)
    return df.select(*contract)
