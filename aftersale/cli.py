"""Run the shop's jobs and reports from the command line or through spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from aftersale.advisor.monthly import run_advisor
from aftersale.jobs.catalog import register_warehouse
from aftersale.jobs.catch_up import run_incremental_load
from aftersale.jobs.metric_views import get_available_views
from aftersale.jobs.refresh import (
    control_totals,
    inventory,
    refresh,
    superseded_releases,
)
from aftersale.plans.metrics.definitions import METRIC_VIEWS, get_metric_view
from aftersale.plans.support.lookups import (
    REQUEST_PARAM_TYPES,
    LOOKUPS,
    answer_customer,
)
from aftersale.reports import REPORTS
from aftersale.session import build_session
from aftersale.shop import AS_OF_CONF_KEY, Shop, open_shop
from aftersale.sources import exports
from aftersale.sources.warehouse import Warehouse
from aftersale.streaming.customers import DEFAULT_SHARDS
from aftersale.streaming.inferred import describe_columns, load_inferred

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": exports.write_csv,
    "json": exports.write_json_lines,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in sorted(REPORTS.items()):
            print(f"{name:30} {inspect.getdoc(report)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("aftersale").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"aftersale: {error}") from error
    if result is not None and args.output:
        print(WRITERS[args.format](result, args.output) or args.output)
    elif result is not None:
        result.show(args.rows, truncate=60)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse, args.name)
    as_of = args.as_of or datetime.now(UTC)
    return inventory(
        refresh(warehouse, args.landing, as_of, extract=args.extract, full=args.full)
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return control_totals(
        "live",
        run_incremental_load(
            Warehouse(spark, args.warehouse, args.name), args.shards, args.compact
        ),
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return describe_columns(
        load_inferred(Warehouse(spark, args.warehouse, args.name), args.landing)
    )


def _advise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse, args.name)
    return run_advisor(Shop.from_warehouse(warehouse), warehouse)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for release_dir in superseded_releases(Warehouse(spark, args.warehouse, args.name)):
        print(release_dir)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    register_warehouse(Warehouse(spark, args.warehouse, args.name))
    return spark.sql(args.statement)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = REPORTS[args.report]
    params = dict(args.set)
    valid_params = list(inspect.signature(report).parameters)[2:]
    if unknown_params := params.keys() - set(valid_params):
        raise ValueError(
            f"{args.report} has no parameter {min(unknown_params)}; it has {', '.join(valid_params) or 'none'}"
        )
    return report(_apply_as_of(spark, args), args.data, **params)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _metrics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    view = get_metric_view(args.view, get_available_views(Warehouse(spark, args.data)))
    shop = open_shop(_apply_as_of(spark, args), args.data)
    return view.evaluate(shop.gold[view.source], args.by, args.measures, args.where)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    params = {name: getattr(args, name) for name in REQUEST_PARAM_TYPES}
    return answer_customer(
        open_shop(_apply_as_of(spark, args), args.data),
        args.customer,
        args.intent,
        **params,
    )


def _apply_as_of(spark: SparkSession, args: argparse.Namespace) -> SparkSession:
    if args.as_of:
        spark.conf.set(AS_OF_CONF_KEY, args.as_of.isoformat())
    return spark


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aftersale", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the ready-made reports")

    def add_command(
        name: str, handler: Command, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--output",
            help="write the whole result to this folder instead of showing it",
        )
        subparser.add_argument(
            "--format",
            choices=WRITERS,
            default="parquet",
            help="the format of the output",
        )
        subparser.add_argument(
            "--rows", type=int, default=30, help="how many rows to show"
        )
        return subparser

    def add_job_command(
        name: str, handler: Command, summary: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, summary)
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the stored layers"
        )
        subparser.add_argument(
            "--name", default="shop", help="prefix of the catalog namespaces"
        )
        return subparser

    def add_query_command(
        name: str, handler: Command, summary: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, summary)
        subparser.add_argument(
            "--data", required=True, help="a refreshed warehouse or an extract"
        )
        subparser.add_argument(
            "--as-of", type=datetime.fromisoformat, help="today's date, for an extract"
        )
        return subparser

    subparser = add_job_command(
        "refresh", _refresh, "load new files, and rebuild silver and gold"
    )
    subparser.add_argument(
        "--landing", help="folder with one subfolder of files per feed"
    )
    subparser.add_argument(
        "--extract", help="folder of raw_ tables that were loaded elsewhere"
    )
    subparser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time to compute ages at; by default now",
    )
    subparser.add_argument("--full", action="store_true", help="load all files again")
    subparser = add_job_command(
        "catch-up", _catch_up, "take new customers and returns into their live tables"
    )
    subparser.add_argument(
        "--shards",
        type=int,
        default=DEFAULT_SHARDS,
        help="into how many shards customers are split",
    )
    subparser.add_argument(
        "--compact",
        action="store_true",
        help="also drop outdated versions of the live customers",
    )
    subparser = add_job_command(
        "explore",
        _explore,
        "load feed files with inferred schemas, and show their columns",
    )
    subparser.add_argument(
        "--landing", required=True, help="folder with one subfolder of files per feed"
    )
    add_job_command(
        "advise", _advise, "draft, check and log next month's return policies"
    )
    add_job_command(
        "superseded",
        _superseded,
        "name the folders of earlier refreshes that are no longer needed",
    )
    add_job_command(
        "sql", _sql, "run SQL over the tables, metric views and lookups"
    ).add_argument("statement")

    subparser = add_query_command("report", _report, "run a ready-made report")
    subparser.add_argument("report", choices=REPORTS, metavar="REPORT")
    subparser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, as JSON or text",
    )
    subparser = add_query_command(
        "metrics", _metrics, "evaluate a metric view at any grain"
    )
    subparser.add_argument(
        "view", help=f"{', '.join(METRIC_VIEWS)}, or one that was published"
    )
    subparser.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    subparser.add_argument("--measures", nargs="+", default=[], metavar="MEASURE")
    subparser.add_argument("--where", help="SQL filter on the view's gold table")
    subparser = add_query_command(
        "lookup", _lookup, "answer one question of one customer"
    )
    subparser.add_argument("intent", choices=LOOKUPS)
    subparser.add_argument(
        "--customer", required=True, help="the customer's id or email"
    )
    subparser.add_argument(
        "--record-ref", help="the return, invoice or order number asked about"
    )
    subparser.add_argument("--search-text", help="words from the product's name")
    subparser.add_argument("--period-start", type=date.fromisoformat)
    subparser.add_argument(
        "--period-end", type=date.fromisoformat, help="first day after the period"
    )
    return parser
