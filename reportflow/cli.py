"""Command-line interface: ``python -m reportflow COMMAND``. Failed jobs exit with an error."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reportflow.plans import maintenance, migration
from reportflow.plans.reports import REPORTS, DEFAULT_REPORTS
from reportflow.plans.sheet_archive import SheetArchive
from reportflow.plans.workbook_refresh import (
    RETRIES,
    RETRY_WAIT,
    audit_workbooks,
    refresh_all,
    with_retry,
)
from reportflow.queries import audit, production, records, sheets, storage, workbooks
from reportflow.session import build_session
from reportflow.sources.database import Database
from reportflow.sources.database_warehouse import DatabaseWarehouse
from reportflow.sources.datasets import read_table
from reportflow.sources.inbox import Inbox
from reportflow.sources.logs import Run
from reportflow.sources.warehouse import Warehouse
from reportflow.specs import GAS, OIL, PRODUCTION_SPECS
from reportflow.streaming.deliveries import watch_inbox

Command = Callable[[SparkSession, Namespace], None]

SHOWN_ROWS, SHOWN_CHARACTERS = 250, 60


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reportflow").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``reportflow.queries`` by name."""
    return {
        name: function
        for module in (workbooks, sheets, records, storage, production, audit)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse tables if they do not exist."""
    _warehouse(spark, args).create()


def _unpack(spark: SparkSession, args: Namespace) -> None:
    """Extract archived workbooks from a data folder into an inbox."""
    Inbox(spark, args.inbox).unpack(read_table(spark, args.data, "workbooks"))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the oil table and then the gas table from the delivered workbooks."""
    warehouse = _warehouse(spark, args)
    inbox = _inbox(spark, args)

    def run_refresh() -> list[Run]:
        try:
            return refresh_all(warehouse, inbox, PRODUCTION_SPECS, args.strict)
        finally:
            warehouse.runs.compact()

    with_retry(run_refresh, args.retries, timedelta(seconds=args.retry_wait))


def _scheduled(spark: SparkSession, args: Namespace) -> None:
    """Run the scheduled monthly refresh, retrying once on failure by default."""
    _refresh(spark, args)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Log each delivered workbook as a separate run without loading its data."""
    warehouse = _warehouse(spark, args).create()
    audit_workbooks(warehouse, _inbox(spark, args))
    warehouse.runs.compact()


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Update the publishers' snapshots from workbooks received since the last run."""
    warehouse = _warehouse(spark, args)
    watch_inbox(warehouse, _inbox(spark, args))
    warehouse.runs.compact()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run warehouse reports (by default, yearly totals and the latest runs)."""
    warehouse = _warehouse(spark, args)
    for name in args.only:
        print(name)
        report_df = REPORTS[name](warehouse)
        _write_or_show(report_df, args.output and f"{args.output}/{name}")
        if args.explain:
            report_df.explain("formatted")


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete old runs together with their issues."""
    maintenance.purge_runs(_warehouse(spark, args), args.before)


def _close_abandoned(spark: SparkSession, args: Namespace) -> None:
    """Mark the runs that never finished as failed."""
    warehouse = _warehouse(spark, args)
    closed = maintenance.close_abandoned(
        warehouse, warehouse.clock(), timedelta(hours=args.hours)
    )
    _write_or_show(closed, args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the four tables in the environment's database with the warehouse tables."""
    migration.publish(_warehouse(spark, args), Database.from_environment())


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Insert warehouse rows that are missing from the environment's database."""
    migration.migrate(_warehouse(spark, args), Database.from_environment())


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the sheets of new workbooks and list any unreadable files."""
    _write_or_show(
        SheetArchive(spark, args.archive).add(_inbox(spark, args)), args.output
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    _write_or_show(named_queries()[args.name](spark, args.data), args.output)


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    """Write ``df`` as Parquet to a new ``output_dir`` if given, otherwise show its first rows."""
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(SHOWN_ROWS, truncate=SHOWN_CHARACTERS)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if getattr(args, "in_database", False):
        return DatabaseWarehouse(spark, args.warehouse, Database.from_environment())
    return Warehouse(spark, args.warehouse, args.catalog_database)


def _inbox(spark: SparkSession, args: Namespace) -> Inbox:
    paths = {OIL.source_name: args.oil, GAS.source_name: args.gas}
    if not (args.inbox or all(paths.values())):
        raise SystemExit("Give --inbox, or both --oil and --gas.")
    return Inbox(
        spark,
        args.inbox,
        elsewhere={name: path for name, path in paths.items() if path},
    )


def _build_parser() -> ArgumentParser:
    warehouse_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse_args.add_argument(
        "--catalog-database", help="also keep the tables under this name for SQL"
    )
    inbox_args = ArgumentParser(add_help=False)
    inbox_args.add_argument(
        "--inbox", help="folder with one subfolder of workbooks per source"
    )
    inbox_args.add_argument("--oil", help="a workbook or folder to use for oil instead")
    inbox_args.add_argument("--gas", help="a workbook or folder to use for gas instead")
    data_args = ArgumentParser(add_help=False)
    data_args.add_argument(
        "--data", required=True, help="folder of Parquet input tables"
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )

    parser = ArgumentParser(prog="reportflow")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = command.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=list(parents)
        )
        subparser.set_defaults(command=command)
        return subparser

    database_flag_kwargs = {
        "dest": "in_database",
        "action": "store_true",
        "help": "the production tables and both logs are in the environment's database",
    }
    add_command("init", _init, warehouse_args)
    add_command("unpack", _unpack, data_args).add_argument("--inbox", required=True)
    for subparser, retries in (
        (add_command("refresh", _refresh, warehouse_args, inbox_args), 0),
        (add_command("scheduled", _scheduled, warehouse_args, inbox_args), RETRIES),
    ):
        wait_seconds = RETRY_WAIT.total_seconds()
        subparser.add_argument(
            "--strict", action="store_true", help="fail on any bad workbook"
        )
        subparser.add_argument("--to-database", **database_flag_kwargs)
        subparser.add_argument("--retries", type=int, default=retries)
        subparser.add_argument(
            "--retry-wait", type=float, default=wait_seconds, metavar="SECONDS"
        )
    add_command("audit", _audit, warehouse_args, inbox_args)
    add_command("watch", _watch, warehouse_args, inbox_args)
    subparser = add_command("report", _report, warehouse_args, output_args)
    subparser.add_argument(
        "--only", nargs="+", choices=REPORTS, default=DEFAULT_REPORTS
    )
    subparser.add_argument("--from-database", **database_flag_kwargs)
    subparser.add_argument(
        "--explain", action="store_true", help="also print each query plan"
    )
    subparser = add_command("purge", _purge, warehouse_args)
    subparser.add_argument("--before", required=True, type=datetime.fromisoformat)
    hours = maintenance.RUN_TIME_LIMIT / timedelta(hours=1)
    subparser = add_command(
        "close-abandoned", _close_abandoned, warehouse_args, output_args
    )
    subparser.add_argument(
        "--hours", type=float, default=hours, help="time limit of a run"
    )
    add_command("publish", _publish, warehouse_args)
    add_command("migrate", _migrate, warehouse_args)
    subparser = add_command("archive", _archive, inbox_args, output_args)
    subparser.add_argument(
        "--archive", required=True, help="folder of the decoded sheets"
    )
    subparser = add_command("query", _query, data_args, output_args)
    subparser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="%(choices)s"
    )
    return parser
