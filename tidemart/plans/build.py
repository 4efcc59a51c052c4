"""Build the project's tables and run their data quality checks."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from tidemart.plans.models import IncrementalModel, Model, PendingBatch
from tidemart.plans.project import MODELS, SOURCE_CHECKS, SOURCES
from tidemart.plans.warehouse import Warehouse
from tidemart.quality.checks import Check, CheckResult, run_checks
from tidemart.session import run_concurrently
from tidemart.sources.raw import RawZone

logger = logging.getLogger(__name__)

OK, FAILED, SKIPPED = "ok", "failed", "skipped"

# A project's models, keyed by name.
Project = Mapping[str, Model]


@dataclass
class BuildReport:
    """The written tables, skipped tables and check results of a build."""

    written: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    checks: list[CheckResult] = field(default_factory=list)

    def __add__(self, other: BuildReport) -> BuildReport:
        return BuildReport(
            self.written + other.written,
            self.skipped + other.skipped,
            self.checks + other.checks,
        )

    @property
    def succeeded(self) -> bool:
        return not self.skipped and all(result.passed for result in self.checks)

    def checks_of(self, table: str) -> list[CheckResult]:
        return [result for result in self.checks if result.table_name == table]

    def status(self, table: str) -> str:
        """Return ``skipped`` if the table was skipped, ``failed`` if a check failed, else ``ok``."""
        if table in self.skipped:
            return SKIPPED
        return OK if all(result.passed for result in self.checks_of(table)) else FAILED

    def to_json(self) -> str:
        summary = {
            "succeeded": self.succeeded,
            "tables": {
                table: self.status(table) for table in self.written + self.skipped
            },
            "checks": [result._asdict() for result in self.checks],
        }
        return json.dumps(summary, indent=2)


def select_models(select: str, project: Project = MODELS) -> list[Model]:
    """Return the models named in a space-separated selection, or all models if it is empty."""
    names = set(select.split()) or set(project)
    if unknown := sorted(names - project.keys()):
        raise ValueError(f"unknown tables {unknown}; choose from {list(project)}")
    return [model for model in project.values() if model.name in names]


def build(
    warehouse: Warehouse,
    raw: RawZone,
    select: str = "",
    full_refresh: bool = False,
    gated: bool = False,
    checked: bool = True,
    project: Project = MODELS,
) -> BuildReport:
    """Write, tag and check the selected tables for the warehouse's target, in dependency order.

    Existing staging tables are merged incrementally unless ``full_refresh`` is set; marts are
    rebuilt. Check failures are reported but non-blocking by default. With ``gated``, a table is
    skipped if any of its inputs was skipped or failed a check, while unaffected tables are still
    built. With ``checked=False``, tables are only written and tagged.

    For incremental merges, source checks run only on the pending batch.
    """
    if gated and not checked:
        raise ValueError("a build cannot be gated without its checks")

    def build_pipeline(models: Sequence[Model]) -> BuildReport:
        report = BuildReport()
        queued_checks = _get_source_checks(models)
        incremental_models = [
            model for model in models if isinstance(model, IncrementalModel)
        ]
        reads = [
            partial(model.pending, warehouse, raw, full_refresh)
            for model in incremental_models
        ]
        model_batches = list(
            zip(incremental_models, run_concurrently(warehouse.spark, reads))
        )
        pending = {model.source.name: batch for model, batch in model_batches}
        writes = {model.name: partial(model.run, warehouse, raw) for model in models}
        writes |= {
            model.name: partial(model.load, warehouse, batch)
            for model, batch in model_batches
        }

        def validate(checks: Sequence[Check]) -> list[CheckResult]:
            runnable_checks = [
                check
                for check in checks
                if not set(check.parents) & set(report.skipped)
            ]
            return (
                _run_checks(warehouse, raw, project, runnable_checks, pending)
                if checked
                else []
            )

        for step in _group_models(models, "step"):
            if gated:
                report.checks += validate(queued_checks)
                queued_checks = []
                blocked = [
                    m for m in step if any(report.status(n) != OK for n in m.depends_on)
                ]
                report.skipped += [model.name for model in blocked]
            ready = [model for model in step if model.name not in report.skipped]
            actions = [
                partial(validate, queued_checks),
                *(writes[model.name] for model in ready),
            ]
            report.checks += run_concurrently(warehouse.spark, actions)[0]
            report.written += [model.name for model in ready]
            queued_checks = _get_table_checks(ready)
        report.checks += validate(queued_checks)
        return report

    pipelines = _group_models(select_models(select, project), "pipeline")
    reports = run_concurrently(
        warehouse.spark, [partial(build_pipeline, models) for models in pipelines]
    )
    return _record_report(sum(reports, BuildReport()), warehouse)


def refresh_modified(
    warehouse: Warehouse, raw: RawZone, gated: bool = False, project: Project = MODELS
) -> BuildReport:
    """Fully refresh tables that are missing or whose revision changed, and all downstream tables."""
    stale: set[str] = set()
    for model in sorted(project.values(), key=attrgetter("step")):
        if stale.intersection(model.depends_on) or model.is_outdated(warehouse):
            stale.add(model.name)
    if not stale:
        return BuildReport()
    return build(
        warehouse, raw, " ".join(stale), full_refresh=True, gated=gated, project=project
    )


def check_models(warehouse: Warehouse, raw: RawZone, select: str = "") -> BuildReport:
    """Run checks on the selected tables and their sources without building anything."""
    models = select_models(select)
    checks = _get_source_checks(models) + _get_table_checks(models)
    results = _run_checks(warehouse, raw, MODELS, checks, pending={})
    return _record_report(BuildReport(checks=results), warehouse)


def _group_models(models: Iterable[Model], attribute: str) -> list[list[Model]]:
    key_fn = attrgetter(attribute)
    return [list(group) for _, group in groupby(sorted(models, key=key_fn), key_fn)]


def _get_source_checks(models: Iterable[Model]) -> list[Check]:
    inputs = {name for model in models for name in model.depends_on}
    return [check for check in SOURCE_CHECKS if check.table in inputs]


def _get_table_checks(models: Iterable[Model]) -> list[Check]:
    return [check for model in models for check in model.checks]


def _run_checks(
    warehouse: Warehouse,
    raw: RawZone,
    project: Project,
    checks: Sequence[Check],
    pending: Mapping[str, PendingBatch],
) -> list[CheckResult]:
    """Run the checks, skipping relationship checks whose parent table has not been built."""

    def read_table(name: str) -> DataFrame:
        if name in pending and pending[name].watermark is not None:
            return pending[name].rows
        return (
            raw.read(SOURCES[name])
            if name in SOURCES
            else project[name].read(warehouse)
        )

    def parents_exist(check: Check) -> bool:
        return all(project[name].table(warehouse).exists() for name in check.parents)

    return run_checks([check for check in checks if parents_exist(check)], read_table)


def _record_report(report: BuildReport, warehouse: Warehouse) -> BuildReport:
    """Save the report to the warehouse and log the outcome."""
    path = warehouse.keep_report("run", report.to_json())
    if report.succeeded:
        logger.info("the %s run succeeded; see %s", warehouse.target.name, path)
    else:
        logger.warning(
            "the %s run failed its checks; see %s", warehouse.target.name, path
        )
    return report
