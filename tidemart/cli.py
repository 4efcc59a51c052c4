"""The ``tidemart`` CLI. Exits with status 1 if a check fails or a table is skipped."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tidemart.governance.masking import READER, ROLE_SETTING, ROLES, mask_for_role
from tidemart.governance.role_session import RoleSession
from tidemart.jobs.catalog import JOBS
from tidemart.plans.backfill import backfill_days
from tidemart.plans.build import BuildReport, build, check_models, refresh_modified
from tidemart.plans.deploy import ALL, MODIFIED, deploy
from tidemart.plans.project import MODELS, PAGE_VIEWS
from tidemart.plans.repair import RepairedRawZone
from tidemart.plans.targets import DEV, PREPROD, PROD, TARGETS, get_sandbox_target
from tidemart.plans.warehouse import Warehouse
from tidemart.session import get_session, overridden
from tidemart.sources.landing import ingest_files, initialize_log, stream_deliveries
from tidemart.sources.raw import RawZone
from tidemart.streaming.page_views import ingest_line_stream
from tidemart.streaming.runner import run_available_now, start

MAX_DISPLAY_ROWS = 50


def _get_warehouse(options: Namespace) -> Warehouse:
    target = (
        get_sandbox_target(options.developer)
        if options.developer
        else TARGETS[options.target]
    )
    return Warehouse(get_session(), options.root, target)


def _report_outcome(report: BuildReport) -> int:
    print(report.to_json())
    return 0 if report.succeeded else 1


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=40)


def _build(options: Namespace) -> int:
    """Write, tag and check tables, merging new data into existing tables."""
    warehouse = _get_warehouse(options)
    zone_cls = RepairedRawZone if options.repair_keys else RawZone
    raw = zone_cls.current(warehouse.spark, options.raw, warehouse.log)
    if options.modified:
        return _report_outcome(refresh_modified(warehouse, raw, options.gated))
    select = " ".join(options.select)
    return _report_outcome(
        build(warehouse, raw, select, options.full_refresh, options.gated)
    )


def _check(options: Namespace) -> int:
    """Run data quality checks on the existing tables."""
    warehouse = _get_warehouse(options)
    raw = RawZone.current(warehouse.spark, options.raw, warehouse.log)
    return _report_outcome(check_models(warehouse, raw, " ".join(options.select)))


def _deploy(options: Namespace) -> int:
    """Build the branch's target environment, if it has one."""
    raw_paths = {PREPROD.database: options.dev_raw, PROD.database: options.prod_raw}
    zones = {
        name: RawZone.current(get_session(), path) for name, path in raw_paths.items()
    }
    select = " ".join(options.select)
    scope = MODIFIED if options.modified else ALL
    report = deploy(
        options.branch,
        options.root,
        zones,
        select,
        options.full_refresh,
        options.gated,
        scope,
    )
    return _report_outcome(report) if report else 0


def _backfill(options: Namespace) -> int:
    """Backfill the staged page views for a range of load dates, without a full refresh."""
    warehouse = _get_warehouse(options)
    raw = RawZone.current(warehouse.spark, options.raw, warehouse.log)
    backfill_days(warehouse, raw, options.first_day, options.last_day)
    return _report_outcome(check_models(warehouse, raw, PAGE_VIEWS.name))


def _land(options: Namespace) -> None:
    """Append newly arrived telemetry files to the page-view log."""
    warehouse = _get_warehouse(options)
    initialize_log(warehouse.log, RawZone(warehouse.spark, options.raw))
    now = datetime.now(UTC).replace(tzinfo=None)
    appended_df = ingest_files(warehouse.log, options.landing, options.force, now)
    print(f"{appended_df.count()} rows appended")


def _stream(options: Namespace) -> None:
    """Stream telemetry files into the log, the quarantine and the staged page views."""
    warehouse = _get_warehouse(options)
    raw = RawZone.current(warehouse.spark, options.raw, warehouse.log)
    initialize_log(warehouse.log, raw)
    if warehouse.log.exists():
        # Streamed rows advance the watermark, so stage the log's existing rows first.
        PAGE_VIEWS.run(warehouse, raw)
    lines = stream_deliveries(warehouse.spark, options.landing, options.files_per_batch)
    writer = ingest_line_stream(lines, warehouse, warehouse.checkpoint("telemetry"))
    if options.once:
        run_available_now(warehouse.spark, [writer])
    else:
        start(warehouse.spark, [writer.trigger(processingTime=options.every)])[
            0
        ].awaitTermination()


def _sql(options: Namespace) -> None:
    """Query the built tables by name, with role-based column masking."""
    warehouse = _get_warehouse(options)
    built_models = [
        model for model in MODELS.values() if model.table(warehouse).exists()
    ]
    tables = {model.name: model.read(warehouse) for model in built_models}
    _write_or_show(
        RoleSession(warehouse.spark, options.role, tables).sql(options.query), options
    )


def _list_unused(options: Namespace) -> None:
    """List the data folders that no current table references, for a retention job to expire."""
    warehouse = _get_warehouse(options)
    for model in MODELS.values():
        for folder in model.table(warehouse).unused_folders():
            print(folder)


def _run_job(options: Namespace) -> None:
    """Run one self-contained job on a folder of raw tables, with role-based column masking."""
    spark = get_session()
    with overridden(spark, {ROLE_SETTING: options.role}):
        _write_or_show(
            mask_for_role(JOBS[options.job](spark, options.raw), options.role), options
        )


def _list_jobs(options: Namespace) -> None:
    """List the self-contained jobs."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    root, target, raw, select, build_flags, landing, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    root.add_argument(
        "--root", required=True, help="the folder that holds the built tables"
    )
    group = target.add_mutually_exclusive_group()
    group.add_argument(
        "--target", choices=TARGETS, default=DEV.name, help="default: %(default)s"
    )
    group.add_argument("--developer", help="use this developer's own sandbox")
    raw.add_argument(
        "--raw", required=True, help="the folder that holds the raw tables"
    )
    select.add_argument(
        "--select", nargs="+", choices=MODELS, default=[], help="default: all"
    )
    build_flags.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all raw data"
    )
    build_flags.add_argument(
        "--gated", action="store_true", help="skip tables whose inputs fail"
    )
    build_flags.add_argument(
        "--modified", action="store_true", help="refresh only revised tables"
    )
    landing.add_argument(
        "--landing", required=True, help="the folder that files arrive in"
    )
    output.add_argument("--output", help="write all rows to this new Parquet folder")

    parser = ArgumentParser(
        prog="tidemart", description="Build and query the warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = inspect.getdoc(action)
        subparser = subparsers.add_parser(
            name, parents=parents, help=doc, description=doc
        )
        subparser.set_defaults(action=action)
        return subparser

    subparser = add_command("build", _build, root, target, raw, select, build_flags)
    subparser.add_argument(
        "--repair-keys", action="store_true", help="read one CRM row per key"
    )
    add_command("check", _check, root, target, raw, select)
    subparser = add_command("deploy", _deploy, root, select, build_flags)
    subparser.add_argument(
        "--branch", required=True, help="the branch that was merged into"
    )
    subparser.add_argument(
        "--dev-raw", required=True, help="the raw tables of pre-production"
    )
    subparser.add_argument(
        "--prod-raw", required=True, help="the raw tables of production"
    )
    subparser = add_command("backfill", _backfill, root, target, raw)
    subparser.add_argument(
        "--first-day", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )
    subparser.add_argument(
        "--last-day", required=True, type=date.fromisoformat, help="included"
    )
    subparser = add_command("land", _land, root, target, raw, landing)
    subparser.add_argument(
        "--force", action="store_true", help="load known files again"
    )
    subparser = add_command("stream", _stream, root, target, raw, landing)
    subparser.add_argument(
        "--once", action="store_true", help="stop when no file is waiting"
    )
    subparser.add_argument("--every", default="5 minutes", help="default: %(default)s")
    subparser.add_argument(
        "--files-per-batch", type=int, help="default: all that are waiting"
    )
    subparser = add_command("sql", _sql, root, target, output)
    subparser.add_argument("--role", choices=ROLES, required=True)
    subparser.add_argument("query")
    add_command("unused", _list_unused, root, target)
    subparser = add_command("run", _run_job, raw, output)
    subparser.add_argument(
        "--role", choices=ROLES, default=READER, help="default: %(default)s"
    )
    subparser.add_argument("job", choices=JOBS, metavar="job")
    add_command("jobs", _list_jobs)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if getattr(options, "modified", False) and options.select:
        parser.error("--modified makes its own selection; leave out --select")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemart").setLevel(logging.INFO)
    return options.action(options) or 0
