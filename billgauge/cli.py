"""Command-line interface for running deployments and built-in queries."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from billgauge import __version__
from billgauge.jobs.deployment import Deployment, Settings
from billgauge.jobs.report_queries import QueryFailedError
from billgauge.plans.index import get_query_registry
from billgauge.session import build_session
from billgauge.sinks.tables import find_obsolete_folders
from billgauge.streaming.job import REFRESH_INTERVAL


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a report query failed or timed out."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("billgauge").setLevel(logging.INFO)
    if options.command == "list":
        docstrings = {
            name: inspect.getdoc(query) for name, query in get_query_registry().items()
        }
        print(
            "\n".join(
                f"{name:28} {doc.splitlines()[0]}" for name, doc in docstrings.items()
            )
        )
        return 0
    handler = {"query": _run_query_command, "obsolete": _list_obsolete}.get(
        options.command, _run_deployment_command
    )
    return handler(build_session(), options)


def _run_deployment_command(spark: SparkSession, options: argparse.Namespace) -> int:
    field_names = {field.name for field in dataclasses.fields(Settings)}
    settings = Settings(
        **{name: value for name, value in vars(options).items() if name in field_names}
    )
    deployment = Deployment(spark, settings)
    if options.command == "watch":
        deployment.watch(None if options.once else options.every).awaitTermination()
        return 0
    try:
        outcomes, export_path = getattr(deployment, options.command)()
    except QueryFailedError as error:
        print(error, "- nothing was published")
        return 1
    for outcome in outcomes:
        print(*outcome)
    print("exported to", export_path)
    return int(any(outcome.ends_run for outcome in outcomes))


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> int:
    query = get_query_registry()[options.name]
    cli_args = {
        "output": options.output,
        "queries": options.queries,
        "now": options.now,
    }
    kwargs = {
        name: cli_args[name]
        for name in inspect.signature(query).parameters
        if name in cli_args
    }
    result_df = query(spark, options.data, **kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()
    return 0


def _list_obsolete(spark: SparkSession, options: argparse.Namespace) -> int:
    for directory in find_obsolete_folders(spark, options.folder):
        print(directory)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "billgauge", description="Cost gauges from billing reports."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    parents = [_build_deployment_parser()]
    subparsers.add_parser(
        "start", parents=parents, help="fetch reports, publish gauges from scratch"
    )
    subparsers.add_parser(
        "refresh", parents=parents, help="publish again, keeping earlier series"
    )
    watch_parser = subparsers.add_parser(
        "watch", parents=parents, help="fetch and publish at every interval"
    )
    watch_parser.add_argument("--every", default=REFRESH_INTERVAL, help="the interval")
    watch_parser.add_argument("--once", action="store_true", help="stop after one turn")

    subparsers.add_parser("list", help="name the ready-made queries")
    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over Parquet tables"
    )
    query_parser.add_argument("name", choices=get_query_registry(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="folder for the tables that the query keeps between runs"
    )
    query_parser.add_argument(
        "--queries", help="directory of report queries, where the query runs any"
    )
    query_parser.add_argument(
        "--now",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO time of the run",
    )
    query_parser.add_argument(
        "--result", help="new folder for the result; without it, show some rows"
    )

    obsolete_parser = subparsers.add_parser(
        "obsolete", help="name the stored folders that may be expired"
    )
    obsolete_parser.add_argument(
        "folder", help="a deployment's home, or a query's output"
    )
    return parser


def _build_deployment_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    add = parser.add_argument
    add(
        "--bucket",
        required=True,
        help="folder or URL of the reports, named START-END.csv",
    )
    add(
        "--home",
        required=True,
        help="folder for fetched reports, state, gauges and exports",
    )
    add(
        "--queries", help="directory of report queries; by default the shipped one runs"
    )
    add("--cache", help="another folder for the fetched reports")
    add("--state", help="another folder for the sync state")
    add("--initial-state", help="sync state in JSON to take over on the first run")
    add(
        "--recent",
        type=int,
        help=f"how many newest reports to fetch ({Settings.recent})",
    )
    add(
        "--reload",
        action="store_true",
        help="fetch reports again that are published again",
    )
    add("--gzip", action="store_true", help="also take START-END.csv.gz")
    add(
        "--fold",
        nargs="+",
        metavar="COLUMN",
        help="labels to trim and put in upper case",
    )
    add("--open-metrics", action="store_true", help="export in the OpenMetrics format")
    add("--prefix", help=f"beginning of every metric name ({Settings.prefix})")
    add(
        "--seconds", type=float, help=f"time limit for all queries ({Settings.seconds})"
    )
    return parser


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
