"""Masking of tagged columns for non-exempt roles.

A mask is a projection, not access control: anyone who can read a table's files sees its values.
Give each role the files written by :func:`publish_for_roles`, or queries through ``RoleSession``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidemart.governance.tags import AMOUNT, ARR, get_tags
from tidemart.session import run_concurrently
from tidemart.storage.table import Table

READER, ANALYST, DEVELOPER, ADMIN = ROLES = ("reader", "analyst", "developer", "admin")

# Session config key for the role whose masks apply to every raw table read.
ROLE_SETTING = "spark.tidemart.role"

# The roles that see unmasked values for each tag. Unlisted tags are masked for every role.
EXEMPT_ROLES = {
    AMOUNT: {ANALYST, DEVELOPER, ADMIN},
    ARR: {ADMIN},
}


def hidden_columns(schema: StructType, role: str) -> list[str]:
    """Return the columns that must be masked for ``role``."""
    if role not in ROLES:
        raise ValueError(f"unknown role {role!r}; choose from {', '.join(ROLES)}")
    return [
        name
        for name, tag in get_tags(schema).items()
        if role not in EXEMPT_ROLES.get(tag, ())
    ]


def nullify_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set the given columns to null, preserving their types and tags."""
    for field in [df.schema[name] for name in columns]:
        df = df.withColumn(field.name, lit(None).cast(field.dataType))
        df = df.withMetadata(field.name, field.metadata)
    return df


def mask_for_role(df: DataFrame, role: str) -> DataFrame:
    """Set the columns that ``role`` may not see to null."""
    return nullify_columns(df, hidden_columns(df.schema, role))


def publish_for_roles(
    table: Table, get_role_table: Callable[[str], Table]
) -> Mapping[str, Table]:
    """Publish masked copies of ``table`` and return the table to grant to each role.

    Roles with full access get ``table`` itself. For every other role, a masked copy containing
    none of the restricted values is written to ``get_role_table(role)``.
    """
    df = table.read()
    copies = {
        role: get_role_table(role) for role in ROLES if hidden_columns(df.schema, role)
    }
    writes = [
        partial(copy.replace, mask_for_role(df, role)) for role, copy in copies.items()
    ]
    run_concurrently(table.spark, writes)
    return {role: copies.get(role, table) for role in ROLES}
