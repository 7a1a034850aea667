"""Command-line interface. See ``python -m kerbside --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.ingest.snapshots import raw_table
from kerbside.models.catalog import Models
from kerbside.network import journeys, lookup
from kerbside.plans import from_files
from kerbside.plans.backfill import FactsBackfill
from kerbside.plans.compaction import compact_history, build_compaction_report
from kerbside.quality.checks import CHECKS, find_check
from kerbside.registry import get_all_queries
from kerbside.rules import GAP_SETTING, LINE_KEY, TOLERANCE_SETTING, ZONE_SETTING
from kerbside.session import build_session
from kerbside.sources.files import read_stop_list
from kerbside.sources.inputs import Inputs
from kerbside.sources.scratch import spool
from kerbside.sources.summaries import create_local_dataframe
from kerbside.sources.tables import Table
from kerbside.streaming import jobs
from kerbside.streaming.batches import run_stream

# A job exits with status 1 if any result row matches its condition. The result is still output first.
FAILURE_CONDITIONS = {
    "quality_report": "status = 'fail'",
    "warehouse_gated_build": "status = 'failed'",
    "freshness_and_volume": "status <> 'ok'",
    "unreadable_values": "n_values > 0",
    "feed_health_alerts": "closed_at IS NULL",
}
JOB_OPTIONS = ("strict", "by_date", "service", "dates", "as_of")
RULE_OPTIONS = {
    "gap": GAP_SETTING,
    "tolerance": TOLERANCE_SETTING,
    "zone": ZONE_SETTING,
}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = get_all_queries()[args.job]
    if args.job == "feed_health_alerts":
        args.as_of = args.as_of or _parse_timestamp("now")
    query_params = inspect.signature(query).parameters
    options = {
        name: getattr(args, name)
        for name in ("output", *JOB_OPTIONS)
        if name in query_params
    }
    return query(spark, args.input, **options)


def _load_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    watched_stops = read_stop_list(spark, args.stops) if args.stops else None
    source_dirs = {
        "responses": args.responses,
        "pages": args.pages,
        "uploads": args.uploads,
    }
    if args.build:
        return from_files.build_from_files(
            spark, args.output, watched_stops, **source_dirs
        )
    return from_files.describe_tables(
        from_files.load_files(spark, args.output, watched_stops, **source_dirs)
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = FactsBackfill(Inputs(spark, args.input), args.output)
    job.run(args.first, args.last)
    return job.report()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    raw = raw_table(spark, args.output)
    version = raw.version()
    compact_history(raw)
    return build_compaction_report(raw, version, raw.read(after=version))


def _list_violations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return find_check(*args.check.split(".")).violations(Models.over(spark, args.input))


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    search_terms = create_local_dataframe(
        spark, [(1, args.text)], "search_id bigint, search_text string"
    )
    return (
        lookup.search_stops(search_terms, Models.over(spark, args.input).stg_bus_stops)
        .drop("search_id")
        .orderBy("bus_stop_code")
    )


def _list_route_stops(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    models = Models.over(spark, args.input)
    route_stops = lookup.route_listing(
        models.stg_bus_routes, models.stg_bus_stops, args.service
    )
    return route_stops.orderBy("direction", "line_no")


def _find_direct_services(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stop_pair = create_local_dataframe(
        spark, [(args.from_stop, args.to_stop)], "from_stop string, to_stop string"
    )
    positions = spool(
        journeys.get_stop_positions(Models.over(spark, args.input).stg_bus_routes)
    )
    return journeys.find_direct_services(stop_pair, positions).orderBy(*LINE_KEY)


def _require_non_empty(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("give some text to search for")
    return text


def _parse_timestamp(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    session_options = argparse.ArgumentParser(add_help=False)
    session_options.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    session_options.add_argument(
        "--gap",
        type=float,
        metavar="MINUTES",
        help="longest gap between polls within a session",
    )
    session_options.add_argument(
        "--tolerance",
        type=float,
        metavar="MINUTES",
        help="how early a bus may leave the feed and count as arrived",
    )
    session_options.add_argument(
        "--zone", help="local time zone, such as Europe/Paris or +08:00"
    )
    display_options = argparse.ArgumentParser(add_help=False, parents=[session_options])
    display_options.add_argument(
        "--show", type=int, default=100, metavar="N", help="rows of the result to print"
    )
    common_options = argparse.ArgumentParser(add_help=False, parents=[display_options])
    common_options.add_argument(
        "--input",
        action="append",
        required=True,
        help="folder of input tables; repeat to search several",
    )
    common_options.add_argument(
        "--output",
        help="folder for the job's tables; the result is saved under results/",
    )

    parser = argparse.ArgumentParser(
        prog="kerbside", description="Bus reliability analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser("run", parents=[common_options], help="run a job")
    run.add_argument("job", choices=get_all_queries(), metavar="JOB")
    run.add_argument(
        "--strict",
        action="store_true",
        help="stop on an unreadable value (staging and warehouse jobs)",
    )
    run.add_argument(
        "--by-date",
        action="store_true",
        help="split growing tables by date (warehouse jobs)",
    )
    run.add_argument("--service", help="list this service only (route_listing)")
    run.add_argument(
        "--dates",
        nargs="+",
        metavar="YYYY-MM-DD",
        help="rewrite these dates only (raw_archive)",
    )
    run.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="'now' or an ISO 8601 time to judge by (dim_stops, feed health jobs)",
    )
    run.set_defaults(compute=_run_query)

    load = commands.add_parser(
        "load",
        parents=[display_options],
        help="load folders of files into the raw tables",
    )
    load.add_argument("--responses", help="folder of feed responses; needs --stops")
    load.add_argument("--stops", help="CSV or Parquet file of the watched stops")
    load.add_argument("--pages", help="folder of downloaded network pages")
    load.add_argument("--uploads", help="folder of itinerary CSV files")
    load.add_argument("--output", required=True, help="folder for the tables")
    load.add_argument(
        "--build", action="store_true", help="also publish the twelve models"
    )
    load.set_defaults(compute=_load_files)

    backfill = commands.add_parser(
        "backfill",
        parents=[display_options],
        help="work some dates of the fact tables out anew",
    )
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    backfill.add_argument(
        "--input", action="append", required=True, help="folder with raw_reference"
    )
    backfill.add_argument(
        "--output",
        required=True,
        help="folder with the raw archive and the fact tables by date",
    )
    backfill.set_defaults(compute=_backfill)

    compact = commands.add_parser(
        "compact", parents=[display_options], help="fold the raw history's small files"
    )
    compact.add_argument("--output", required=True, help="folder with the raw history")
    compact.set_defaults(compute=_compact)

    follow = commands.add_parser(
        "follow", parents=[session_options], help="run a streaming job on live input"
    )
    follow.add_argument("job", choices=jobs.JOBS, metavar="JOB")
    follow.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files land, one subfolder per table",
    )
    follow.add_argument(
        "--output", required=True, help="folder for the job's tables and its checkpoint"
    )
    follow.add_argument(
        "--input",
        action="append",
        default=[],
        help="folder of the static tables that the job needs",
    )
    follow.add_argument(
        "--every", help="interval such as '1 minute'; without it, stop once caught up"
    )

    violations = commands.add_parser(
        "violations", parents=[common_options], help="list what breaks a data check"
    )
    violations.add_argument(
        "check",
        choices=[f"{check.model}.{check.name}" for check in CHECKS],
        metavar="MODEL.CHECK",
    )
    violations.set_defaults(compute=_list_violations)

    search = commands.add_parser(
        "search", parents=[common_options], help="find stops by place or road name"
    )
    search.add_argument("text", type=_require_non_empty)
    search.set_defaults(compute=_search)

    route = commands.add_parser(
        "route", parents=[common_options], help="list a service's stops in riding order"
    )
    route.add_argument("service")
    route.set_defaults(compute=_list_route_stops)

    between = commands.add_parser(
        "between",
        parents=[common_options],
        help="find the direct services between two stops",
    )
    between.add_argument("from_stop")
    between.add_argument("to_stop")
    between.set_defaults(compute=_find_direct_services)
    return parser


def _execute_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compute, optionally save, and print a command's result, then check its failure condition for the exit status."""
    name = args.job if args.command == "run" else args.command
    result = args.compute(spark, args)
    if args.output:
        result_table = Table(spark, f"{args.output}/results/{name}")
        result_table.overwrite(result)
        result = result_table.read()
    elif args.command == "run":
        # Materialize the full result: show() only evaluates the first rows and would miss errors in later ones.
        result = spool(result)
    result.show(args.show, truncate=False)
    return int(
        name in FAILURE_CONDITIONS
        and not result.filter(FAILURE_CONDITIONS[name]).isEmpty()
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "run":
        for option in JOB_OPTIONS:
            if (
                getattr(args, option)
                and option
                not in inspect.signature(get_all_queries()[args.job]).parameters
            ):
                parser.error(f"{args.job} does not take --{option.replace('_', '-')}")
    if args.command == "load" and args.responses and not args.stops:
        parser.error("--responses needs --stops")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    for option, config_key in RULE_OPTIONS.items():
        if getattr(args, option) is not None:
            spark.conf.set(config_key, str(getattr(args, option)))
    if args.command == "follow":
        job = jobs.JOBS[args.job](
            jobs.inbox(spark, args.inbox), Inputs(spark, args.input), args.output
        )
        run_stream(job.writer, args.every)
        return 0
    return _execute_command(spark, args)
