"""Ad hoc SQL over governed tables, with role-based column masking."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemart.governance.masking import EXEMPT_ROLES, nullify_columns, mask_for_role
from tidemart.governance.tags import Tag, get_tags, with_tags
from tidemart.session import create_empty_df

# These settings affect query semantics, so they are inherited from the caller's session.
_INHERITED_SETTINGS = ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark`` using a union, which takes the session of its first input."""
    return create_empty_df(spark, df.schema).union(df)


def _create_session(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> SparkSession:
    session = spark.newSession()
    for name in _INHERITED_SETTINGS:
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    for name, df in tables.items():
        _rebind_to_session(session, df).createTempView(name)
    return session


def _run_query(session: SparkSession, query: str) -> DataFrame:
    # Only queries are valid inside parentheses, so commands such as SET or INSERT are rejected.
    return session.sql(f"(\n{query}\n)")


def _mask_tagged_columns(tag: Tag, df: DataFrame) -> DataFrame:
    return nullify_columns(
        df, (name for name, col_tag in get_tags(df.schema).items() if col_tag == tag)
    )


def _has_equivalent_plan(left_df: DataFrame, right_df: DataFrame, column: str) -> bool:
    left, right = (
        df.select(f"`{column}`")._jdf.queryExecution() for df in (left_df, right_df)
    )
    return left.optimizedPlan().sameResult(right.optimizedPlan())


class RoleSession:
    """An isolated Spark session that exposes governed tables only as masked views.

    Masking is applied before the query, so filters, joins, sorts and aggregates all see nulls, and
    nothing about a masked value can be inferred from their results. Reading files by path is
    disabled. This guards against mistakes in SQL; it is not a sandbox for malicious code.
    """

    def __init__(
        self, spark: SparkSession, role: str, tables: Mapping[str, DataFrame]
    ) -> None:
        self._caller = spark
        masked_tables = {name: mask_for_role(df, role) for name, df in tables.items()}
        self._session = _create_session(spark, masked_tables)
        tags_by_strictness = sorted(
            EXEMPT_ROLES, key=lambda tag: -len(EXEMPT_ROLES[tag])
        )
        self._blind = {
            tag: _create_session(
                spark,
                {
                    name: _mask_tagged_columns(tag, df)
                    for name, df in masked_tables.items()
                },
            )
            for tag in tags_by_strictness
            if role in EXEMPT_ROLES[tag]
        }

    def sql(self, query: str) -> DataFrame:
        """Run a query and return the result in the caller's session, tagged for storage.

        The query is also planned, but not executed, with each tag's columns masked. A result column
        whose plan changes depends on that tag's columns, even if only through a filter, and
        inherits the strictest such tag.
        """
        result_df = _run_query(self._session, query)
        tags = get_tags(result_df.schema)
        for tag, session in self._blind.items():
            masked_df = _run_query(session, query)
            dependent_cols = (
                name
                for name in result_df.columns
                if not _has_equivalent_plan(result_df, masked_df, name)
            )
            tags |= dict.fromkeys(dependent_cols, tag)
        return with_tags(_rebind_to_session(self._caller, result_df), tags)

    def derive(self, name: str, query: str) -> None:
        """Register a query as a temporary view over this role's masked inputs."""
        for session in (self._session, *self._blind.values()):
            _run_query(session, query).createTempView(name)
