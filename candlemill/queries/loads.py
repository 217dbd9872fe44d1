"""Queries that load data into the bar table."""

from __future__ import annotations

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from candlemill.conventions import DateRange
from candlemill.operators import history
from candlemill.operators.market import compute_gains_to_date
from candlemill.plans import ingest
from candlemill.queries import sql
from candlemill.queries.common import (
    LOAD_DATE,
    read_listed_universe,
    resolve_output_folder,
    create_replay_provider,
    get_seeded_table,
    restore_workbook_folder,
)
from candlemill.schemas import BAR_COLUMNS
from candlemill.sources import buckets, catalog, tables
from candlemill.sources.dataset import read_table
from candlemill.sources.providers import Provider


def ingest_price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Load three years of daily bars into a new table for every eligible code in the workbooks."""
    out_dir = resolve_output_folder(spark, out_dir)
    load = _build_workbook_loader(
        spark, data_dir, out_dir, create_replay_provider(spark, data_dir), as_of
    )
    # Replayed responses are immediate and deterministic, so batching and retries are unnecessary.
    return load(
        run_dir=out_dir, sitting=ingest.ResumableLoadConfig(waves=1, max_tries=1)
    ).read()


def unattended_market_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Run the workbook load with retries, stop halfway, resume, and return each listed code's load status."""
    provider = create_replay_provider(spark, data_dir, in_order=True)
    load = _build_workbook_loader(
        spark, data_dir, resolve_output_folder(spark, out_dir), provider, as_of
    )
    load(sitting=ingest.ResumableLoadConfig(waves=2, stop_after=1), once=True)
    return ingest.audit_load(
        load(sitting=ingest.ResumableLoadConfig(waves=2), once=True), as_of
    )


def _build_workbook_loader(
    spark: SparkSession, data_dir: str, out_dir: str, provider: Provider, as_of: date
) -> partial:
    workbook_dir = restore_workbook_folder(spark, data_dir, out_dir)
    archive = read_table(spark, data_dir, "listing_workbooks")
    return partial(
        ingest.load_market,
        spark,
        workbook_dir,
        f"{out_dir}/stocks",
        provider,
        as_of,
        archive=archive,
    )


def ingest_rerun_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Rerun the load on a populated table, keeping existing bars and appending every fetched bar."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = tables.ensure_bar_table(
        spark, get_seeded_table(spark, data_dir, out_dir).path
    )
    ingest.load_histories(
        read_listed_universe(spark, data_dir),
        create_replay_provider(spark, data_dir),
        table,
        out_dir,
        as_of,
    )
    return table.read()


INGEST_RERUN_APPEND_SQL = (
    f"SELECT * FROM stocks UNION ALL SELECT * FROM {sql.LOADED_BARS}"
)


def ingest_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Resume a load across three runs that share state only through the table directory.

    The first run stops halfway, the second completes the load, and the third is a no-op.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/stocks"
    universe = read_listed_universe(spark, data_dir)
    provider = create_replay_provider(spark, data_dir)
    for stop_after in (1, None, None):
        config = ingest.ResumableLoadConfig(
            waves=2, max_tries=1, stop_after=stop_after, trust_failed=True
        )
        ingest.resume_load(
            universe,
            provider,
            tables.ensure_bar_table(spark, path),
            as_of,
            sitting=config,
        )
    return tables.ensure_bar_table(spark, path).read()


INGEST_RESUME_AFTER_STOP_SQL = f"SELECT * FROM {sql.LOADED_BARS}"


def ingest_and_look_ahead(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Load price history for the eligible codes, then project every loaded stock five days ahead."""
    out_dir = resolve_output_folder(spark, out_dir)
    universe = read_listed_universe(spark, data_dir)
    provider = create_replay_provider(spark, data_dir)
    table = tables.ensure_bar_table(spark, f"{out_dir}/stocks")
    return ingest.load_and_project(universe, provider, table, out_dir, as_of).drop(
        "standard_error"
    )


INGEST_AND_LOOK_AHEAD_SQL = f"""
SELECT code, step, DATE '2025-03-14' + step AS target_date,
    {sql.trend_value_at("DATE '2025-03-14' + step")} AS projected_close
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM {sql.LOADED_BARS} WHERE isfinite(close)) GROUP BY code, step
"""


def load_landed_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landed JSON lines, quarantining malformed records instead of treating them as empty responses."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = tables.ensure_bar_table(
        spark,
        f"{out_dir}/stocks",
        tables.BAR_LAYOUT.plus("line_id bigint, position int"),
    )
    bars = ingest.load_json_lines(
        read_table(spark, data_dir, "response_lines"), table, out_dir
    )
    return bars.select("line_id", "position", *BAR_COLUMNS)


LOAD_LANDED_JSON_SQL = f"""
SELECT line_id, position, code, datetime, {sql.OHLCV} FROM {sql.unnest_bars(sql.with_code(sql.JSON_RESPONSES))}
WHERE error_type IN ('NULL', 'VARCHAR')
"""


def load_trades_as_daily_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Aggregate raw trades into daily bars, store the last three years and count invalid ticks."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = tables.ensure_bar_table(spark, f"{out_dir}/stocks")
    return ingest.load_trades(
        read_table(spark, data_dir, "ticks"), table, out_dir, as_of
    )


LOAD_TRADES_AS_DAILY_BARS_SQL = f"""
SELECT code, ts::DATE::TIMESTAMP AS datetime, {sql.OHLCV_AGGREGATES}
FROM {sql.VALID_TICKS} WHERE ts::DATE {sql.LOAD_PERIOD} GROUP BY 1, 2
"""


def ensure_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stored bars to a catalog table, then create another at the same location, preserving the data."""
    path = f"{resolve_output_folder(spark, out_dir)}/stocks"
    catalog.append_bars(
        read_table(spark, data_dir, "stocks"), _create_catalog_table(spark, path)
    )
    return catalog.read_bars(spark, _create_catalog_table(spark, path))


ENSURE_TABLE_SQL = "SELECT * FROM stocks"


def append_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append bars from all archived responses to the stored bars in a catalog table, without deduplicating."""
    table_name = _create_catalog_table(
        spark, f"{resolve_output_folder(spark, out_dir)}/stocks"
    )
    catalog.append_bars(read_table(spark, data_dir, "stocks"), table_name)
    catalog.append_bars(
        history.unpack_history(
            history.with_codes(read_table(spark, data_dir, "responses"))
        ),
        table_name,
    )
    return catalog.read_bars(spark, table_name)


APPEND_BARS_SQL = f"""
SELECT * FROM stocks UNION ALL SELECT code, datetime, {sql.OHLCV} FROM {sql.unnest_bars(sql.with_code("responses"))}
"""


def bucket_stocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the stored bars, unchanged, into a table bucketed and sorted by code to avoid downstream shuffles."""
    stocks = read_table(spark, data_dir, "stocks")
    return _write_bucketed(
        stocks,
        f"{resolve_output_folder(spark, out_dir)}/stocks",
        buckets.choose_bucket_count(stocks),
    )


BUCKET_STOCKS_SQL = "SELECT * FROM stocks"


def bucketed_gains_to_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each stored close's daily return and its gain up to the latest close in the archived responses.

    Both inputs are bucketed first so that the window and the join run without a shuffle.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    stocks = read_table(spark, data_dir, "stocks")
    fetched = history.unpack_history(
        history.with_codes(read_table(spark, data_dir, "responses"))
    )
    num_buckets = buckets.choose_bucket_count(stocks)
    stocks = _write_bucketed(stocks, f"{out_dir}/stocks", num_buckets)
    fetched = _write_bucketed(fetched, f"{out_dir}/fetched", num_buckets)
    return compute_gains_to_date(stocks, fetched)


BUCKETED_GAINS_TO_DATE_SQL = f"""
WITH latest AS (
    SELECT code, datetime::DATE AS latest_date, close AS latest_close FROM {sql.unnest_bars(sql.with_code("responses"))}
    WHERE isfinite(close) AND close > 0
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY datetime::DATE DESC, datetime, close) = 1)
SELECT code, trade_date, close, ratio - 1 AS daily_return, latest_date,
    if(latest_date >= trade_date, latest_close / close - 1, NULL) AS gain_to_date
FROM {sql.RATIOS} LEFT JOIN latest USING (code)
"""


def merge_into_buckets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Upsert bars from the latest valid responses into a bucketed table by code and date, retaining three years.

    Only the fetched bars are shuffled, regardless of table size.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    stocks = read_table(spark, data_dir, "stocks")
    table = _create_bucketed_table(
        spark, f"{out_dir}/stocks", buckets.choose_bucket_count(stocks)
    ).append(stocks)
    fetched = history.unpack_history(
        history.get_latest_valid_payloads(read_table(spark, data_dir, "responses"))
    )
    latest_bars = history.get_latest_bar_per_day(fetched, "datetime", "position")
    target = _create_bucketed_table(spark, f"{out_dir}/merged", table.buckets)
    return table.merge_into(target, latest_bars, DateRange.trailing(as_of)).read()


MERGE_INTO_BUCKETS_SQL = f"""
WITH incoming AS (
    SELECT code, datetime, {sql.OHLCV}
    FROM {sql.unnest_bars(sql.with_code(f"(SELECT * FROM responses WHERE {sql.IS_VALID_PAYLOAD} {sql.QUALIFY_LATEST_RESPONSE})"))}
    QUALIFY row_number() OVER (PARTITION BY code, datetime::DATE ORDER BY datetime DESC, position DESC) = 1)
SELECT * FROM (
    SELECT s.* FROM stocks s ANTI JOIN incoming i ON s.code = i.code AND s.datetime::DATE = i.datetime::DATE
    UNION ALL SELECT * FROM incoming)
WHERE datetime::DATE {sql.LOAD_PERIOD}
"""


def compact_buckets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append all archived bars to a bucketed copy of the stored bars, then compact each bucket into one sorted file."""
    out_dir = resolve_output_folder(spark, out_dir)
    stocks = read_table(spark, data_dir, "stocks")
    table = _create_bucketed_table(
        spark, f"{out_dir}/stocks", buckets.choose_bucket_count(stocks)
    ).append(stocks)
    table.append(
        history.unpack_history(
            history.with_codes(read_table(spark, data_dir, "responses"))
        )
    )
    return table.compact_into(
        _create_bucketed_table(spark, f"{out_dir}/compacted", table.buckets)
    ).read()


COMPACT_BUCKETS_SQL = APPEND_BARS_SQL


def _write_bucketed(bars: DataFrame, path: str, num_buckets: int) -> DataFrame:
    return (
        _create_bucketed_table(bars.sparkSession, path, num_buckets).append(bars).read()
    )


def _create_bucketed_table(
    spark: SparkSession, path: str, num_buckets: int
) -> buckets.BucketedTable:
    return buckets.ensure_bucketed_table(
        spark, f"stocks_{uuid4().hex}", path, num_buckets
    )


def _create_catalog_table(spark: SparkSession, path: str) -> str:
    table_name = f"stocks_{uuid4().hex}"
    catalog.ensure_table(spark, table_name, path)
    return table_name
