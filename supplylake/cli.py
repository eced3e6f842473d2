"""Run a job, report or stream. The exit status is 0 on success and 1 if a task or a check failed."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import FEEDS, SOURCES
from supplylake.functions.dates import BusinessYear
from supplylake.operators.checks import Check
from supplylake.plans import daily, export, gold, ingest, quality, retention, silver
from supplylake.reports import REPORTS
from supplylake.session import build_session
from supplylake.sources.deliveries import read_delivery
from supplylake.sources.lake import Lake, open_tables
from supplylake.sources.run_log import Run
from supplylake.sources.tables import TABLE_NAMES
from supplylake.streaming.market import CommentActivity
from supplylake.streaming.sales import DailyRevenue, SalesLanding, SalesWithoutStock
from supplylake.streaming.supply import LiveOrders, StockAlerts

FEEDS_BY_NAME = {source.name: source for source in FEEDS}
SOURCES_BY_NAME = {source.name: source for source in SOURCES}

STREAMS = {
    "sales_landing": SalesLanding,
    "live_orders": LiveOrders,
    "daily_revenue": DailyRevenue,
    "stock_alerts": StockAlerts,
    "comment_activity": CommentActivity,
    "sales_without_stock": SalesWithoutStock,
}

# Report parameters annotated with these types are exposed as command-line options.
OPTION_TYPES = {
    int: int,
    float: float,
    str | None: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    BusinessYear: lambda text: BusinessYear(int(text)),
}


def _load_check_suite(args: argparse.Namespace) -> tuple[Check, ...]:
    return quality.BUSINESS_CHECKS + (
        quality.load_checks(args.checks) if args.checks else ()
    )


def run_daily(lake: Lake, run: Run, args: argparse.Namespace) -> int:
    """Ingest all sources, rebuild silver, then publish and validate gold. Reuse a run id to resume that run."""
    outcomes = daily.run_daily(
        lake, args.input, run, _load_check_suite(args), args.incremental
    )
    daily.outcomes_to_df(lake.spark, outcomes).show(truncate=60)
    return int(any(outcome.status != "success" for outcome in outcomes))


def run_ingest(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """Ingest one source's files into bronze."""
    if args.source == "market":
        print(ingest.ingest_market(lake, args.input, run).records, "rows landed")
    else:
        print(
            ingest.ingest_feed(lake, FEEDS_BY_NAME[args.source], args.input, run),
            "rows landed",
        )


def run_import(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """Bootstrap bronze from a folder of extracts."""
    print(
        ingest.import_history(lake, open_tables(lake.spark, args.data), run),
        "rows landed",
    )


def run_backfill(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """Backfill a range of logical dates for one feed and show which partitions now supply the current records."""
    source = FEEDS_BY_NAME[args.source]
    backfill_run = Run(run.run_id, ingest.date_range(args.first, args.last))
    delivery_df = read_delivery(lake.spark, args.input, source, backfill_run).rows
    ingest.backfill(lake, source, delivery_df, args.first, args.last, run)
    impact_df = ingest.backfill_effect(lake, source, args.first, args.last)
    impact_df.orderBy("partition_date").show(
        len(lake.bronze_dates(source)), truncate=False
    )


def run_silver(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """Rebuild the silver tables from bronze."""
    refresh = silver.update_silver if args.incremental else silver.rebuild_silver
    print(*refresh(lake, run), sep="\n")


def run_merge(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """Merge new bronze date partitions into a source's silver table."""
    print(
        silver.merge_dates(lake, SOURCES_BY_NAME[args.source], run).bronze_rows,
        "rows merged",
    )


def run_gold(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """Publish the star schema from silver."""
    print(*gold.publish_gold(lake, run), sep="\n")


def run_catalog(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """Register the gold tables in the catalog so that any session sharing it can query them by name."""
    gold.catalog_gold(lake, args.database, run)


def run_check(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """Run the business checks on the stored gold tables."""
    checks = _load_check_suite(args)
    if args.keep_rows:
        quality.write_offending_rows(lake, checks)
    quality.run_checks(lake, run, checks).show(len(checks), truncate=False)


def run_test(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """Run the structural tests on the stored bronze and gold tables."""
    results_df = quality.run_checks(
        lake, run, quality.STRUCTURAL_TESTS, "structural_tests"
    )
    results_df.show(len(quality.STRUCTURAL_TESTS), truncate=False)


def run_export(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """Export the gold tables to a warehouse and verify the copies."""
    warehouse = export.Warehouse(
        args.format, dict(option.split("=", 1) for option in args.option)
    )
    print(*export.export_gold(lake, warehouse, run), sep="\n")


def run_archive(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """Move superseded rows in old date partitions from bronze to the archive."""
    summary_df = retention.archive_superseded(lake, args.cutoff, run)
    summary_df.groupBy("source_name").sum("rows_kept", "rows_archived").show()


def run_expirable(lake: Lake, run: Run, args: argparse.Namespace) -> None:
    """List folders left by old table versions and failed writes, which are safe to delete between runs."""
    for folder in lake.expirable(args.keep_versions):
        print(folder)


def run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report, audit or model on a lake or a folder of extracts."""
    option_names = inspect.signature(args.report).parameters.keys() & vars(args).keys()
    return args.report(
        spark, args.data, **{name: getattr(args, name) for name in option_names}
    )


def run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the bronze, staging, silver and gold tables by name."""
    tokens = set(re.findall(r"\w+", args.statement.lower()))
    open_tables(spark, args.data).register(*tokens.intersection(TABLE_NAMES))
    return spark.sql(args.statement)


def run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job."""
    job = STREAMS[args.stream](spark, args.folder)
    job.start(args.inbox, args.every, args.files_per_batch).awaitTermination()
    return job.result()


def _add_subcommand(
    subparsers, name: str, handler: Callable, **defaults
) -> argparse.ArgumentParser:
    """Add a subcommand that uses the handler's docstring as its help text."""
    description = inspect.getdoc(handler).replace("``", "")
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(**defaults)
    return parser


def _add_job_command(
    subparsers, name: str, job: Callable, reads_files: bool = False, dated: bool = False
) -> argparse.ArgumentParser:
    parser = _add_subcommand(subparsers, name, job, job=job, date=None)
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument("--run-id", default=Run().run_id, help="default: a new id")
    parser.add_argument(
        "--job-name",
        default=Run().job_name,
        help="name under which the tasks are logged",
    )
    if reads_files:
        parser.add_argument("--input", required=True, help="folder of delivered files")
    if dated:
        parser.add_argument(
            "--date",
            type=date.fromisoformat,
            action="append",
            help="logical date; default: all",
        )
    return parser


def _add_query_options(
    parser: argparse.ArgumentParser, reads_data: bool = True
) -> argparse.ArgumentParser:
    if reads_data:
        parser.add_argument(
            "--data", required=True, help="a lake or a folder of extracts"
        )
    parser.add_argument(
        "--out",
        help="new folder to write the result to as Parquet; default: print its first rows",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands. Does not require a Spark session."""
    parser = argparse.ArgumentParser(prog="supplylake", description=__doc__)
    parser.add_argument(
        "--master",
        help="such as 'local[*]' to run on this machine; default: spark-submit's",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_job_commands(subparsers)
    _add_query_commands(subparsers)
    return parser


def _add_job_commands(subparsers) -> None:
    """Add the commands that modify a lake and log a task."""
    daily_parser = _add_job_command(
        subparsers, "run", run_daily, reads_files=True, dated=True
    )
    ingest_parser = _add_job_command(
        subparsers, "ingest", run_ingest, reads_files=True, dated=True
    )
    ingest_parser.add_argument("source", choices=[*FEEDS_BY_NAME, "market"])
    _add_job_command(subparsers, "import", run_import).add_argument(
        "--data", required=True, help="folder of extracts"
    )
    backfill_parser = _add_job_command(
        subparsers, "backfill", run_backfill, reads_files=True
    )
    backfill_parser.add_argument("source", choices=FEEDS_BY_NAME)
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)
    silver_parser = _add_job_command(subparsers, "silver", run_silver)
    _add_job_command(subparsers, "merge", run_merge, dated=True).add_argument(
        "source", choices=SOURCES_BY_NAME
    )
    _add_job_command(subparsers, "gold", run_gold)
    _add_job_command(subparsers, "catalog", run_catalog).add_argument(
        "--database", required=True, help="created if absent"
    )
    check_parser = _add_job_command(subparsers, "check", run_check)
    check_parser.add_argument(
        "--keep-rows",
        action="store_true",
        help="store what breaks a check as offending_rows",
    )
    _add_job_command(subparsers, "test", run_test)
    _add_job_command(subparsers, "archive", run_archive).add_argument(
        "cutoff", type=date.fromisoformat, help="first date kept whole"
    )
    _add_job_command(subparsers, "expirable", run_expirable).add_argument(
        "--keep-versions", type=int, default=2
    )
    export_parser = _add_job_command(subparsers, "export", run_export)
    export_parser.add_argument(
        "--format", required=True, help="a Spark data source, such as jdbc or orc"
    )
    export_parser.add_argument(
        "--option",
        action="append",
        required=True,
        help="NAME=VALUE; {table} is the table's name",
    )
    for job_parser in (daily_parser, silver_parser):
        job_parser.add_argument(
            "--incremental",
            action="store_true",
            help="parse only the new logical dates of bronze",
        )
    for job_parser in (daily_parser, check_parser):
        job_parser.add_argument(
            "--checks", help="TOML file of checks to run besides the built-in ones"
        )


def _add_query_commands(subparsers) -> None:
    """Add the commands that return a DataFrame."""
    report_subparsers = _add_subcommand(
        subparsers, "report", run_report
    ).add_subparsers(required=True, metavar="name")
    for report in REPORTS:
        report_parser = _add_query_options(
            _add_subcommand(
                report_subparsers,
                report.__name__,
                report,
                query=run_report,
                report=report,
            )
        )
        for name, parameter in inspect.signature(report).parameters.items():
            if parameter.annotation in OPTION_TYPES:
                report_parser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=OPTION_TYPES[parameter.annotation],
                    default=parameter.default,
                    help="default: %(default)s",
                )
    _add_query_options(
        _add_subcommand(subparsers, "sql", run_sql, query=run_sql)
    ).add_argument("statement")
    stream_parser = _add_query_options(
        _add_subcommand(subparsers, "stream", run_stream, query=run_stream),
        reads_data=False,
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="a lake, or a folder in which extracts arrive"
    )
    stream_parser.add_argument(
        "--folder", required=True, help="folder of the stream's checkpoint and tables"
    )
    stream_parser.add_argument(
        "--every", help="batch interval such as '1 minute'; default: catch up and stop"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="default: all that are waiting"
    )


def _execute(spark: SparkSession, args: argparse.Namespace) -> int:
    if "job" in args:
        run = Run(args.run_id, tuple(args.date) if args.date else None, args.job_name)
        return args.job(Lake(spark, args.lake), run, args) or 0
    result_df = args.query(spark, args)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=60)
    return 0


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return its exit status. Input errors are reported without a stack trace."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("supplylake").setLevel(logging.INFO)
    try:
        return _execute(spark or build_session(args.master), args)
    except (quality.ChecksFailed, silver.UnreadableCells, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
