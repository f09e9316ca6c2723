"""Command-line interface for scheduled and manual runs: ``python -m wagerlake <job> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wagerlake.plans import feed, incremental, weekly
from wagerlake.plans.daily import run_daily
from wagerlake.plans.enrolment import enrol_players
from wagerlake.plans.marts import run_sql
from wagerlake.plans.monitor import run_monitor
from wagerlake.plans.player_reports import export_player_reports, sort_report
from wagerlake.plans.quarantine import quarantine_bets
from wagerlake.plans.restatement import RestatedRevenue
from wagerlake.quality.gate import QualityGateError
from wagerlake.queries import reports
from wagerlake.queries.dates import H1_2024, ReportDates
from wagerlake.session import build_session
from wagerlake.sources.exports import read_export
from wagerlake.sources.schema import BET_FEED, BETS
from wagerlake.sources.warehouse import Warehouse
from wagerlake.streaming.launch import STREAMS, run_stream
from wagerlake.streaming.runner import Runner

log = logging.getLogger(__name__)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    enforce = not args.report_only
    run = run_daily(
        spark, args.export, args.warehouse, args.date, args.checked_at, enforce
    )
    return run.scorecard


def _run_weekly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    return weekly.run_weekly(warehouse.sportsbook(), warehouse, args.date, args.only)


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    return run_monitor(warehouse.sportsbook(), warehouse).summary


def _run_quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    result = quarantine_bets(warehouse.sportsbook(), warehouse, args.checked_at)
    return result.quarantined.groupBy("failed_checks").count()


def _run_merge_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    load_id = f"load-{warehouse.table(BETS.name).version()}"
    feed.seed_current_bets(warehouse, warehouse.sportsbook().bets, load_id)
    feed.merge_feed(warehouse, spark.read.schema(BET_FEED.ddl).parquet(args.lines))
    return feed.current_bets_table(warehouse).read().groupBy("origin").count()


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    revenue = RestatedRevenue(warehouse.sportsbook(), warehouse)
    revenue.apply(spark.read.schema(BET_FEED.ddl).parquet(args.lines))
    return revenue.journal().orderBy("landed_ts", ascending=False)


def _run_enrol(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    enrolled = enrol_players(warehouse.sportsbook(), warehouse, args.at)
    return (
        enrolled.groupBy("experiment_id", "variant", "is_new")
        .count()
        .orderBy("experiment_id")
    )


def _run_export_players(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    records = export_player_reports(warehouse.sportsbook(), warehouse, args.at)
    return records.groupBy("report").count()


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    delivery = warehouse.sportsbook().replacing(
        bets=read_export(spark, args.bets, BETS)
    )
    incremental.apply_delivery(warehouse, delivery, args.number)
    return (
        incremental.revenue_mart(warehouse)
        .read()
        .orderBy("settlement_date", ascending=False)
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    runner = Runner(Warehouse(spark, args.warehouse), args.interval)
    return run_stream(args.name, runner, args.landing).read()


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_sql(Warehouse(spark, args.warehouse), args.statement)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = reports()[args.name]
    options = {} if args.experiment is None else {"experiment_id": args.experiment}
    parameters = inspect.signature(report).parameters
    if options.keys() - parameters.keys():
        raise SystemExit(f"{args.name} cannot be limited to one experiment")
    if "dates" in parameters:
        options["dates"] = ReportDates(args.first_day, args.date, args.exported_at)
    return sort_report(args.name, report(spark, args.data, **options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wagerlake", description="Sportsbook analytics on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    run_date_opts = {
        "type": date.fromisoformat,
        "required": True,
        "help": "run date, as 2024-06-30",
    }
    checked_at_opts = {
        "type": datetime.fromisoformat,
        "help": "settlements after this time are errors",
    }
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new folder, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="otherwise, print so many rows"
    )

    def add_job(name: str, handler: Callable, summary: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=summary, description=summary, parents=[output_parser]
        )
        command.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        command.set_defaults(run=handler)
        return command

    command = add_job(
        "daily", _run_daily, "load an export, check it and rebuild the marts"
    )
    command.add_argument(
        "--export", required=True, help="folder of <table>.csv or <table>.parquet"
    )
    command.add_argument("--date", **run_date_opts)
    command.add_argument("--checked-at", **checked_at_opts)
    command.add_argument(
        "--report-only", action="store_true", help="go on after failed checks"
    )

    command = add_job(
        "weekly", _run_weekly, "store the revenue, retention, ARPU and segment reports"
    )
    command.add_argument("--date", **run_date_opts)
    command.add_argument(
        "--only", nargs="+", choices=weekly.REPORTS, default=weekly.REPORTS
    )

    add_job("monitor", _run_monitor, "test every running experiment")

    command = add_job(
        "quarantine",
        _run_quarantine,
        "split the loaded bets into clean and offending ones",
    )
    command.add_argument("--checked-at", required=True, **checked_at_opts)

    command = add_job(
        "merge-feed", _run_merge_feed, "merge feed lines into the table of current bets"
    )
    command.add_argument(
        "--lines", required=True, help="Parquet file or folder of feed lines"
    )

    command = add_job(
        "deliver",
        _run_deliver,
        "add a delivery of new bets to the incremental revenue mart",
    )
    command.add_argument(
        "--bets", required=True, help="the delivery, as .csv or .parquet"
    )
    command.add_argument(
        "--number", type=int, required=True, help="the delivery's number"
    )

    command = add_job(
        "restate",
        _run_restate,
        "carry feed lines through to revenue, and journal changes",
    )
    command.add_argument(
        "--lines", required=True, help="Parquet file or folder of feed lines"
    )

    timestamp_opts = {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "as 2024-07-03T00:00",
    }
    command = add_job(
        "enrol", _run_enrol, "assign active players to the arms of running experiments"
    )
    command.add_argument("--at", **timestamp_opts)

    command = add_job(
        "export-players",
        _run_export_players,
        "export lifetime values and segments as CSV",
    )
    command.add_argument("--at", **timestamp_opts)

    command = add_job(
        "stream", _run_stream, "keep a table current from files as they land"
    )
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--landing", required=True, help="folder with a subfolder per table"
    )
    command.add_argument(
        "--interval", help="such as '1 minute'; by default, catch up and stop"
    )

    command = add_job(
        "sql", _run_sql, "query the loaded tables, the marts and the views"
    )
    command.add_argument("statement")

    command = subparsers.add_parser(
        "report", help="run a ready-made report", parents=[output_parser]
    )
    command.add_argument(
        "name", choices=sorted(reports()), metavar="name", help="%(choices)s"
    )
    command.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    command.add_argument(
        "--experiment", type=int, help="report on this experiment id only"
    )
    command.add_argument(
        "--first-day", type=date.fromisoformat, default=H1_2024.first_day
    )
    command.add_argument("--date", type=date.fromisoformat, default=H1_2024.run_date)
    command.add_argument(
        "--exported-at", type=datetime.fromisoformat, default=H1_2024.exported_at
    )
    command.set_defaults(run=_run_report)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print or write its result. Return exit code 1 if the quality gate fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except QualityGateError as error:
        log.error("%s", error)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0
