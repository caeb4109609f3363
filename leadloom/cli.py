"""Command-line interface. See `python -m leadloom --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from leadloom.jobs.email_activity import run_email_activity
from leadloom.jobs.feed_load import load_feeds
from leadloom.jobs.kpi_report import close_days, run_kpi_report
from leadloom.jobs.lifetime_value import run_lifetime_value
from leadloom.jobs.segmentation import run_segmentation
from leadloom.operators.kpis import SPEND_BASES
from leadloom.plans import (
    activity,
    campaigns,
    customers,
    journeys,
    persons,
    predictions,
    store,
    streams,
)
from leadloom.session import OUTPUT_FOLDER_SETTING, build_session
from leadloom.sources.feeds import FEEDS
from leadloom.sources.inputs import read_table
from leadloom.sources.store import Store
from leadloom.sources.tables import TableSet

_MAX_DISPLAY_ROWS = 50


def get_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the standard analyses by name."""
    return {
        name: function
        for module in (
            store,
            campaigns,
            customers,
            activity,
            journeys,
            persons,
            predictions,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _list_analyses() -> None:
    print(
        "".join(
            f"{name:36} {inspect.getdoc(analysis)}\n"
            for name, analysis in get_analyses().items()
        ),
        end="",
    )


def _run_analysis(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.output is None:
        get_analyses()[args.name](spark, args.input).show(_MAX_DISPLAY_ROWS)
        return
    spark.conf.set(OUTPUT_FOLDER_SETTING, args.output)
    try:
        result = get_analyses()[args.name](spark, args.input)
    finally:
        spark.conf.unset(OUTPUT_FOLDER_SETTING)
    print(*TableSet(spark, args.output).commit({args.name: result}).folders(args.name))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    feeds = {name: read_table(spark, args.input, name) for name in args.feeds}
    target = Store(spark, args.store)
    if args.start_from_input:
        target.start_from(args.input, *(FEEDS[name].table for name in feeds))
    load_feeds(target, feeds, args.until).orderBy(
        "received_date", "feed", ascending=False
    ).show(_MAX_DISPLAY_ROWS)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    Store(spark, args.store).compact()


def _report_kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    reports = run_kpi_report(
        spark, args.input, args.store, args.output, args.spend_basis
    )
    print(
        reports.read("dashboard_snapshot").selectExpr("to_json(struct(*))").first()[0]
    )


def _close_days(spark: SparkSession, args: argparse.Namespace) -> None:
    close_days(spark, args.input, args.output, args.days).orderBy(
        "close_date", ascending=False
    ).show(_MAX_DISPLAY_ROWS)


def _report_email_activity(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        *run_email_activity(spark, args.input, args.store, args.output).folders(
            "persons"
        )
    )


def _segment(spark: SparkSession, args: argparse.Namespace) -> None:
    columns = args.customer_col, args.date_col, args.amount_col
    result = run_segmentation(
        spark,
        args.transactions,
        args.output,
        args.reference_time,
        args.quantiles,
        *columns,
        args.schema,
    )
    result.tables.read("segment_summary").show(truncate=False)
    for audience, size in result.audience_sizes.items():
        print(f"{audience}: {size} customers")


def _value_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    horizons = args.lifespan_months, args.backtest_days
    run_lifetime_value(
        spark, args.transactions, args.output, args.reference_date, *horizons
    ).read("backtest").show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    Store(spark, args.store).sql(args.statement, args.values).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadloom", description="Campaign, lead and customer analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    input_help = "folder of input tables, each named <table>.parquet"

    commands.add_parser("list", help="list the standard analyses")

    run = commands.add_parser("run", help="run a standard analysis")
    run.add_argument("name", choices=get_analyses(), metavar="name")
    run.add_argument("--input", required=True, help=input_help)
    run.add_argument(
        "--output",
        help="publish the result and all side outputs here instead of showing some rows",
    )
    run.set_defaults(action=_run_analysis)

    load = commands.add_parser("load", help="load new feed batches into a store")
    load.add_argument("--input", required=True, help=input_help)
    load.add_argument("--store", required=True)
    load.add_argument("--feeds", nargs="+", choices=FEEDS, default=list(FEEDS))
    load.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="leave batches from this UTC time on for later",
    )
    load.add_argument(
        "--start-from-input",
        action="store_true",
        help="begin a new store with the input's tables",
    )
    load.set_defaults(action=_load)

    compact = commands.add_parser(
        "compact", help="resize a store's buckets and merge its appended files"
    )
    compact.add_argument("--store", required=True)
    compact.set_defaults(action=_compact)

    report = commands.add_parser(
        "kpi-report", help="load campaigns and leads, then publish the KPI reports"
    )
    report.add_argument("--input", required=True, help=input_help)
    report.add_argument("--store", required=True)
    report.add_argument("--output", required=True)
    report.add_argument("--spend-basis", choices=SPEND_BASES, default="joined_row")
    report.set_defaults(action=_report_kpis)

    close = commands.add_parser(
        "close-days", help="publish the channel totals at the close of each day"
    )
    close.add_argument("--input", required=True, help=input_help)
    close.add_argument("--output", required=True)
    close.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="the default is every day with a batch",
    )
    close.set_defaults(action=_close_days)

    email = commands.add_parser(
        "email-activity", help="load events, then publish email engagement per person"
    )
    email.add_argument("--input", required=True, help=input_help)
    email.add_argument("--store", required=True)
    email.add_argument("--output", required=True)
    email.set_defaults(action=_report_email_activity)

    segment = commands.add_parser(
        "segment", help="score customers and publish their segments and audiences"
    )
    segment.add_argument("--transactions", required=True, help="Parquet file or folder")
    segment.add_argument("--output", required=True)
    segment.add_argument(
        "--reference-time", type=datetime.fromisoformat, help="UTC; the default is now"
    )
    segment.add_argument("--quantiles", type=int, default=5)
    segment.add_argument("--customer-col", default="customer_id")
    segment.add_argument("--date-col", default="transaction_date")
    segment.add_argument("--amount-col", default="amount")
    segment.add_argument(
        "--schema",
        help="DDL of those three columns, unless they are text, text and decimal(18,2)",
    )
    segment.set_defaults(action=_segment)

    ltv = commands.add_parser(
        "lifetime-value",
        help="fit, publish and back-test each customer's lifetime value",
    )
    ltv.add_argument("--transactions", required=True, help="Parquet file or folder")
    ltv.add_argument("--output", required=True)
    ltv.add_argument(
        "--reference-date",
        required=True,
        type=date.fromisoformat,
        help="the first day to forecast",
    )
    ltv.add_argument("--lifespan-months", type=float, default=24)
    ltv.add_argument("--backtest-days", type=int, default=180)
    ltv.set_defaults(action=_value_customers)

    sql = commands.add_parser("sql", help="show the first rows of a query over a store")
    sql.add_argument("--store", required=True)
    sql.add_argument("statement")
    sql.add_argument(
        "values", nargs="*", help="bound, as text, to the ? markers in order"
    )
    sql.set_defaults(action=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("leadloom").setLevel(logging.INFO)
    if args.command == "list":
        _list_analyses()
    else:
        args.action(SparkSession.getActiveSession() or build_session(), args)
