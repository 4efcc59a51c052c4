"""DuckDB reference queries that define the expected output of the jobs.

The queries favour clarity over performance so that they serve as an independent check. A
``{name}`` placeholder expands to the query in ``sql/**/name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).with_name("sql").rglob("*.sql")
}


def expand_subqueries(query: str) -> str:
    """Recursively replace ``{name}`` placeholders with their subqueries."""
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"({expected_sql(match[1])})", query)


def has_expected_sql(name: str) -> bool:
    """Return whether ``name`` has a reference query. Approximate and ML results have none."""
    return name in _SQL_FILES


def expected_sql(name: str) -> str:
    """Load and expand the reference query ``name``, which reads views named after raw tables."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))
