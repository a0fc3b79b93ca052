"""The command line, for a scheduler to call at noon and for looking at the result."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from noonhouse.catalog import find_query
from noonhouse.plans.intake.tills import TILLS
from noonhouse.plans.quality.loads import reconcile_stored_fact
from noonhouse.plans.refresh.attempts import audit_attempts
from noonhouse.plans.refresh.daily import (
    BACKFILL_STEPS,
    STEPS,
    RefreshFailed,
    run_refresh,
)
from noonhouse.plans.refresh.star import STEP_LOG
from noonhouse.plans.reports.segments import (
    GROUP_COLUMNS,
    read_labelled_fact,
    compute_segment_totals,
)
from noonhouse.plans.upkeep.routine import reload_from_source, run_upkeep
from noonhouse.session import build_session
from noonhouse.sources.warehouse import Warehouse


def get_latest_scheduled_run(now: datetime) -> datetime:
    """The most recent moment at which the refresh was due."""
    return datetime.combine((now - timedelta(hours=12)).date(), time(12))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """update clients, products and sales, in that order"""
    run_ts = options.run_ts or get_latest_scheduled_run(datetime.now())
    steps = BACKFILL_STEPS if options.backfill else STEPS
    steps = (*steps, TILLS) if options.tills else steps
    log = run_refresh(
        spark, options.source, options.warehouse, run_ts, steps, options.rescan
    )
    return log.orderBy("step_id")


def _upkeep(spark: SparkSession, options: argparse.Namespace) -> None:
    """merge corrections, repair unknown keys and compact past months"""
    run_upkeep(Warehouse(spark, options.warehouse), options.source)


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """replace the sales due on a range of days from the source"""
    reload_from_source(
        Warehouse(spark, options.warehouse), options.source, *options.days
    )


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """print the folders that recent releases no longer need"""
    for folder in Warehouse(spark, options.warehouse).unused_folders(options.keep):
        print(folder)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """list the days and stores in which the stored fact differs from the source"""
    return reconcile_stored_fact(
        Warehouse(spark, options.warehouse).release(), options.source
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """read sales by segment, product type and year from the stored star"""
    sales = read_labelled_fact(Warehouse(spark, options.warehouse).release())
    return compute_segment_totals(sales).orderBy(*GROUP_COLUMNS)


def _log(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """show the step log, latest attempt first"""
    log = Warehouse(spark, options.warehouse).read(STEP_LOG)
    return log.orderBy(log.attempt.desc(), "step_id")


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """show how each attempt ended and how fresh it left the fact, latest first"""
    log = Warehouse(spark, options.warehouse).read(STEP_LOG)
    return audit_attempts(log).orderBy("attempt", ascending=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """run a query on the feeds"""
    return options.name(spark, options.source)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="noonhouse", description="Keep a sales warehouse fresh."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run, *folders: str) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        command.set_defaults(run=run)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return command

    refresh = add(_refresh, "source", "warehouse")
    refresh.add_argument(
        "--run-ts", type=datetime.fromisoformat, help="default: the latest noon"
    )
    refresh.add_argument(
        "--rescan", action="store_true", help="read the feeds from their start"
    )
    refresh.add_argument(
        "--backfill", action="store_true", help="store a history day by day"
    )
    refresh.add_argument(
        "--tills", action="store_true", help="also load the tills' day files"
    )
    add(_upkeep, "source", "warehouse")
    add(_reload, "source", "warehouse").add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        required=True,
        metavar=("FIRST", "LAST"),
    )
    add(_unused, "warehouse").add_argument(
        "--keep", type=int, default=50, help="releases to keep"
    )
    query = add(_query, "source")
    query.add_argument("name", type=find_query)
    reconcile = add(_reconcile, "source", "warehouse")
    readers = [add(reader, "warehouse") for reader in (_report, _log, _audit)]
    for command in (refresh, query, reconcile, *readers):
        command.add_argument(
            "--rows", type=int, default=40, help="how many rows to print"
        )
        command.add_argument(
            "--output", metavar="FOLDER", help="write all rows to a new folder"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if the refresh failed."""
    options = _parser().parse_args(arguments)
    try:
        result = options.run(build_session(), options)
    except RefreshFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    if result is None:
        return 0
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)
    return 0
