"""Target environments and their table naming conventions."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from tidemart.governance.masking import DEVELOPER, READER

# Schemas for raw data, the two layers derived from it, and load audit records.
RAW = "RAW"
STAGING = "STAGING"
MARTS = "MARTS_REVOPS"
AUDIT = "AUDIT"


class TableName(NamedTuple):
    """A fully qualified table name."""

    database: str
    schema: str
    table: str

    def __str__(self) -> str:
        return ".".join(self)


@dataclass(frozen=True)
class Target:
    """A build's output database and read role. If set, the ``sandbox`` schema holds all tables."""

    name: str
    database: str
    role: str
    sandbox: str | None = None

    @property
    def governed(self) -> bool:
        """Whether tables are shared, and therefore tagged."""
        return self.sandbox is None

    def table_name(self, layer: str | None, table: str) -> TableName:
        """Return the fully qualified table name for this target.

        Shared tables use their layer's schema; sandbox tables are named ``<layer>__<table>``.
        """
        layer = layer or STAGING
        if self.sandbox:
            return TableName(self.database, self.sandbox, f"{layer}__{table}")
        return TableName(self.database, layer, table)


DEV = Target("dev", "dev_db", READER, sandbox="REVOPS_DEV_SANDBOX")
PREPROD = Target("preprod", "dev_db", DEVELOPER)
PROD = Target("prod", "prod_db", DEVELOPER)
TARGETS = {target.name: target for target in (DEV, PREPROD, PROD)}

# Maps each deployed branch to its target.
BRANCH_TARGETS = {"dev": PREPROD, "main": PROD}


def get_sandbox_target(developer: str) -> Target:
    """Return the dev target with a developer-specific sandbox schema."""
    if not developer.isidentifier():
        raise ValueError(f"{developer!r} cannot be part of a schema name")
    return replace(DEV, sandbox=f"REVOPS_DEV_{developer.upper()}")
