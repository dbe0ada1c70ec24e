"""Command-line interface: ``python -m curbflow <command>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from curbflow.catalog import discover_queries
from curbflow.jobs import chart_data, trip_report, zone_graph
from curbflow.jobs.settings import JobSettings
from curbflow.maintenance import compaction, feed, file_ingest, message_log, month_store
from curbflow.session import build_session
from curbflow.sources.store import Partition, Store
from curbflow.sources.tables import read_table

JOBS = {"report": trip_report, "graph": zone_graph, "charts": chart_data}
# Options that some named queries accept in addition to data_dir.
QUERY_OPTIONS = {
    "output_dir": (str, "where a query that writes keeps its exports or tables"),
    "first_day": (
        date.fromisoformat,
        "the first day that a model predicts and does not learn",
    ),
    "deliveries": (int, "in how many parts the feed is merged"),
    "seed": (int, "the seed of a sample"),
}


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _parse_month(text: str) -> Partition:
    if text == "undated":
        return month_store.UNDATED_PARTITION
    month = datetime.strptime(text, "%Y-%m")
    return month.year, month.month


def _get_query_options(options: argparse.Namespace) -> dict[str, object]:
    option_values = {name: getattr(options, name) for name in QUERY_OPTIONS}
    return {name: value for name, value in option_values.items() if value is not None}


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return JOBS[options.command].run(spark, JobSettings())


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the chart job, and show what changed since each report's previous export."""
    return chart_data.refresh(spark, JobSettings())


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query against a data folder."""
    result = discover_queries()[options.name](
        spark, options.data_dir, **_get_query_options(options)
    )
    if not options.save:
        return result
    result.write.parquet(options.save)
    return spark.read.parquet(options.save)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest new trip CSV files into a store, quarantining invalid lines."""
    store = Store(spark, options.store)
    file_ingest.ingest_files(store, options.files)
    return file_ingest.control_totals(store)


def _run_reload(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Overwrite only the given month partitions in the enriched trip store."""
    store = Store(spark, options.store)
    trips, zones = (
        read_table(spark, options.data_dir, name) for name in ("trips", "zones")
    )
    month_store.load_months(store, trips, zones, options.months)
    return month_store.compute_month_totals(store).orderBy("year", "month")


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a store's small files and recent changes; unsafe with concurrent writers."""
    store = Store(spark, options.store)
    feed.compact_recent_messages(store)
    if store.has(message_log.MESSAGE_LOG):
        message_log.compact_log(store)
    for table in store.tables:
        compaction.compact(store, table)


def _print_superseded_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders that a store no longer uses, for a retention job to expire."""
    for path in Store(spark, options.store).superseded_folders():
        print(path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbflow", description="Trip analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in JOBS.items():
        subparsers.add_parser(name, help=_get_doc_summary(job)).set_defaults(
            action=_run_job
        )
    subparsers.add_parser("refresh", help=_get_doc_summary(_run_refresh)).set_defaults(
        action=_run_refresh
    )

    query = subparsers.add_parser("query", help=_get_doc_summary(_run_query))
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "data_dir", help="the folder that holds trips.parquet and the other tables"
    )
    for name, (arg_type, help_text) in QUERY_OPTIONS.items():
        query.add_argument(f"--{name.replace('_', '-')}", type=arg_type, help=help_text)
    query.add_argument("--save", help="a new path for the result as Parquet")
    query.set_defaults(action=_run_query)

    ingest = subparsers.add_parser("ingest", help=_get_doc_summary(_run_ingest))
    ingest.add_argument("files", help="a file, folder or pattern of headed CSV files")
    ingest.add_argument("store")
    ingest.set_defaults(action=_run_ingest)

    reload = subparsers.add_parser("reload", help=_get_doc_summary(_run_reload))
    reload.add_argument("data_dir")
    reload.add_argument("store")
    reload.add_argument(
        "months", nargs="+", type=_parse_month, help="such as 2023-02, or undated"
    )
    reload.set_defaults(action=_run_reload)

    for name, action in {
        "compact": _run_compact,
        "superseded": _print_superseded_folders,
    }.items():
        maintenance = subparsers.add_parser(name, help=_get_doc_summary(action))
        maintenance.add_argument("store")
        maintenance.set_defaults(action=action)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:<31}{_get_doc_summary(query)}")
        return
    if options.command == "query":
        query_params = inspect.signature(discover_queries()[options.name]).parameters
        if unknown_options := sorted(
            _get_query_options(options).keys() - query_params.keys()
        ):
            parser.error(f"{options.name} takes no {', '.join(unknown_options)}")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("curbflow").setLevel(logging.INFO)
    spark = build_session(f"curbflow {options.command}", JobSettings().spark_settings())
    result = options.action(spark, options)
    if result is not None:
        result.show(options.rows, truncate=60)
