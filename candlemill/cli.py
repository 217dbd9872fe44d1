"""Command-line interface. Run ``python -m candlemill <command> --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException, DateTimeException
from pyspark.sql import SparkSession

from candlemill import schemas
from candlemill.conventions import (
    DAYS_AHEAD,
    EXCHANGE_ZONE,
    HISTORY_YEARS,
    MAX_ATTEMPTS,
    EXCLUDED_MARKET_KEYWORDS,
    FETCH_ROUNDS,
    DateRange,
)
from candlemill.operators.projection import build_chart_points, project_prices
from candlemill.plans.ingest import ResumableLoadConfig, load_market
from candlemill.plans.nightly import refresh_nightly
from candlemill.queries import discover_jobs
from candlemill.session import build_session
from candlemill.sources.buckets import choose_bucket_count, ensure_bucketed_table
from candlemill.sources.files import list_names, new_unique_path, save
from candlemill.sources.providers import (
    RateLimits,
    LiveProvider,
    Provider,
    ReplayProvider,
)
from candlemill.sources.quote_service import QuoteServiceClient
from candlemill.sources.tables import open_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        options.command(spark, options)
    except (
        AnalysisException,
        DateTimeException,
        FileExistsError,
        FileNotFoundError,
    ) as exc:
        parser.exit(1, f"{parser.prog}: error: {str(exc).split('. ')[0]}\n")


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    run_dir = new_unique_path(f"{options.table}/runs", "load")
    table = load_market(
        spark,
        options.workbooks,
        options.table,
        _create_provider(spark, options),
        options.as_of,
        options.years,
        options.zone,
        options.skip_words,
        run_dir,
        ResumableLoadConfig(options.waves, options.tries),
        options.once,
    )
    if options.days:
        save(
            project_prices(table.read(), options.as_of, options.days),
            f"{run_dir}/projection",
        )
    print(
        f"{table.path} now holds {table.read().count()} bars; this run's reports are in {run_dir}"
    )


def _create_provider(spark: SparkSession, options: argparse.Namespace) -> Provider:
    if options.replay:
        return ReplayProvider(
            spark.read.schema(schemas.RESPONSES).parquet(
                options.replay, recursiveFileLookup=True
            )
        )
    client = (
        QuoteServiceClient(options.url)
        if options.url
        else pkgutil.resolve_name(options.client)
    )
    return LiveProvider(client, RateLimits(options.calls, options.rate))


def _run_chart(spark: SparkSession, options: argparse.Namespace) -> None:
    table = open_table(spark, options.table)
    bars = (
        table.read_period(DateRange.trailing(options.as_of, options.years))
        if options.years
        else table.read()
    )
    points = build_chart_points(bars, options.codes, options.as_of, options.days)
    print(
        f"{options.out} holds {save(points, options.out, options.format).count()} points"
    )


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = spark.read.schema(schemas.RESPONSE_LINES).parquet(options.lines)
    table = open_table(spark, options.table)
    projection = refresh_nightly(
        table, lines, options.out, options.as_of, options.years, options.days
    )
    print(f"{options.out}/projection holds {projection.count()} stocks")


def _run_bucket(spark: SparkSession, options: argparse.Namespace) -> None:
    if list_names(spark, options.out):
        raise FileExistsError(f"{options.out} is not empty")
    bars = open_table(spark, options.table).read()
    bucketed = ensure_bucketed_table(
        spark, options.name, options.out, options.buckets or choose_bucket_count(bars)
    ).append(bars)
    print(
        f"{options.out} holds {bucketed.read().count()} bars in {bucketed.buckets} buckets"
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    use_out_dir = options.out and "out_dir" in inspect.signature(job).parameters
    result = (
        job(spark, options.data, out_dir=options.out)
        if use_out_dir
        else job(spark, options.data)
    )
    if options.out:
        result_dir = new_unique_path(options.out, "result")
        print(f"{result_dir} holds {save(result, result_dir).count()} rows")
    else:
        result.show()


def _folder(text: str) -> str:
    return text.removesuffix("/")


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number of at least 1, not {text}"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Stock-price histories on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of the Spark configuration"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument(
        "--table", required=True, type=_folder, help="folder of the bar table"
    )
    table_parser.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="the present, as YYYY-MM-DD",
    )

    load = commands.add_parser(
        "load",
        parents=[table_parser],
        help="append every listed code's history, or resume",
    )
    load.set_defaults(command=_run_load)
    load.add_argument("--workbooks", required=True, help="folder of listing workbooks")
    load.add_argument("--years", type=_positive_int, default=HISTORY_YEARS)
    load.add_argument(
        "--zone", default=EXCHANGE_ZONE, help="time zone in which bars are stamped"
    )
    load.add_argument(
        "--skip-words",
        nargs="*",
        default=EXCLUDED_MARKET_KEYWORDS,
        help="markets to leave out",
    )
    load.add_argument(
        "--days",
        type=_positive_int,
        help="also project every stock this many days ahead",
    )
    load.add_argument(
        "--calls",
        type=_positive_int,
        default=RateLimits.simultaneous,
        help="simultaneous calls",
    )
    load.add_argument(
        "--rate", type=float, help="calls per second for the whole cluster"
    )
    load.add_argument(
        "--tries",
        type=_positive_int,
        default=MAX_ATTEMPTS,
        help="calls for a symbol that keeps failing",
    )
    load.add_argument(
        "--waves",
        type=_positive_int,
        default=FETCH_ROUNDS,
        help="parts in which progress is saved",
    )
    load.add_argument(
        "--once",
        action="store_true",
        help="add nothing if the load for this date is complete",
    )
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--url", help="address of a quote service, with {symbol}, {start} and {end}"
    )
    source.add_argument("--client", help="your own client function, as module:name")
    source.add_argument(
        "--replay", help="Parquet folder of answers that were landed earlier"
    )

    chart = commands.add_parser(
        "chart",
        parents=[table_parser],
        help="write the history and days ahead of some stocks",
    )
    chart.set_defaults(command=_run_chart)
    chart.add_argument("codes", nargs="+")
    chart.add_argument(
        "--years", type=_positive_int, help="of history; by default all that is stored"
    )
    chart.add_argument("--days", type=_positive_int, default=DAYS_AHEAD)
    chart.add_argument("--out", required=True, help="new folder for the points")
    chart.add_argument("--format", choices=["parquet", "json"], default="parquet")

    nightly = commands.add_parser(
        "nightly",
        parents=[table_parser],
        help="merge top-ups, drop old bars and project",
    )
    nightly.set_defaults(command=_run_nightly)
    nightly.add_argument(
        "--lines", required=True, help="Parquet folder of landed JSON lines"
    )
    nightly.add_argument("--years", type=_positive_int, default=HISTORY_YEARS)
    nightly.add_argument("--days", type=_positive_int, default=DAYS_AHEAD)
    nightly.add_argument(
        "--out",
        required=True,
        type=_folder,
        help="folder of the projection and quarantine tables",
    )

    bucket = commands.add_parser(
        "bucket",
        help="copy the bars into buckets by code, for analyses without a shuffle",
    )
    bucket.set_defaults(command=_run_bucket)
    bucket.add_argument(
        "--table", required=True, type=_folder, help="folder of the bar table"
    )
    bucket.add_argument(
        "--out", required=True, type=_folder, help="new folder for the copy"
    )
    bucket.add_argument(
        "--name", default="bucketed_stocks", help="of the copy in Spark's catalog"
    )
    bucket.add_argument(
        "--buckets",
        type=_positive_int,
        help="by default, as many as the table's size calls for",
    )

    run = commands.add_parser("run", help="run a ready-made job on a dataset folder")
    run.set_defaults(command=_run_query)
    run.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out",
        help="folder for the job's tables and result; without it, the first rows are shown",
    )
    return parser
