"""Conversions between provider payloads, typed bars and the legacy text format."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from candlemill.functions import numbers, times
from candlemill.functions.payloads import DEFECTS
from candlemill.operators import history
from candlemill.operators.legacy import to_text_bars
from candlemill.plans.cleaning import write_spliced_histories
from candlemill.plans.ingest import import_legacy
from candlemill.queries import sql
from candlemill.queries.common import (
    LOAD_DATE,
    read_listed_universe,
    resolve_output_folder,
    create_replay_provider,
)
from candlemill.schemas import OHLCV_COLUMNS
from candlemill.sources.dataset import read_table
from candlemill.sources.files import save
from candlemill.sources.providers import fetch_history
from candlemill.sources.tables import ensure_bar_table


def attach_history(
    spark: SparkSession, data_dir: str, as_of: date = LOAD_DATE
) -> DataFrame:
    """Return each eligible listing row that has a history payload, with its timestamp count."""
    universe = read_listed_universe(spark, data_dir)
    responses = history.drop_missing_payloads(
        fetch_history(universe, create_replay_provider(spark, data_dir), as_of)
    )
    joined = history.attach_history(universe, responses)
    return joined.selectExpr(
        "code", "symbol", "array_size(payload.timestamp) AS timestamps"
    )


ATTACH_HISTORY_SQL = f"""
SELECT code, symbol, len(payload.timestamp)::INT AS timestamps
FROM {sql.UNIVERSE} JOIN {sql.LATEST_RESPONSES} USING (symbol) WHERE payload IS NOT NULL
"""


def unpack_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid archived payload into one bar per array position."""
    return history.unpack_history(
        read_table(spark, data_dir, "responses").select(
            "response_id", "symbol", "payload"
        )
    )


UNPACK_HISTORY_SQL = f"""
SELECT response_id, symbol, position, "timestamp", datetime, {sql.OHLCV} FROM {sql.unnest_bars("responses")}
"""


def to_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert this exchange's archived bars to the seven-column ``stocks`` schema, stripping the symbol suffix."""
    return history.to_stock_rows(unpack_history(spark, data_dir))


TO_STOCK_ROWS_SQL = f"SELECT code, datetime, {sql.OHLCV} FROM {sql.unnest_bars(sql.with_code('responses'))}"


def epoch_ms_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars per provider timestamp and convert each timestamp to exchange time."""
    timestamps = read_table(spark, data_dir, "responses").select(
        explode("payload.timestamp").alias("epoch_ms")
    )
    bar_counts = timestamps.groupBy("epoch_ms").agg(count("*").alias("bars"))
    return bar_counts.withColumn("datetime", times.epoch_ms_to_local("epoch_ms"))


EPOCH_MS_TO_LOCAL_SQL = f"""
SELECT ms AS epoch_ms, count(*) AS bars, {sql.local_time("ms")} AS datetime
FROM (SELECT unnest(payload.timestamp) AS ms FROM responses) GROUP BY ms
"""


def unpack_all_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    host_zone: str = "America/New_York",
    strict: bool = False,
) -> DataFrame:
    """Explode all archived responses into bars, with timestamps in both exchange time and ``host_zone``.

    Malformed payloads are reported and skipped, or fail the job if ``strict`` is set.
    """
    responses = read_table(spark, data_dir, "responses")
    malformed = history.answer_problems(responses).filter(col("problem").isin(*DEFECTS))
    save(malformed, f"{resolve_output_folder(spark, out_dir)}/unsound")
    return history.unpack_history(responses, strict=strict).select(
        "response_id",
        "position",
        "symbol",
        col("datetime").alias("exchange_time"),
        times.epoch_ms_to_local("timestamp", host_zone).alias("host_time"),
        *OHLCV_COLUMNS,
    )


UNPACK_ALL_RESPONSES_SQL = f"""
SELECT response_id, position, symbol, datetime AS exchange_time,
    {sql.local_time('"timestamp"', "America/New_York")} AS host_time, {sql.OHLCV}
FROM {sql.unnest_bars("responses")}
"""


def pack_history_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Write three years of each stock's history as one JSON line in the provider's payload format."""
    records = history.pack_history(
        history.lookback(read_table(spark, data_dir, "stocks"), as_of)
    )
    return save(records, f"{resolve_output_folder(spark, out_dir)}/histories", "json")


_NUMBERED_BARS_SUBQUERY = f"""(
    SELECT *, epoch_ms(timezone('Asia/Tokyo', date_trunc('millisecond', datetime))) AS ms, row_number() OVER (
        PARTITION BY code
        ORDER BY datetime, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST
    ) AS n
    FROM (SELECT code, datetime, {sql.OHLCV_NAN_TO_NULL} FROM stocks WHERE datetime::DATE {sql.LOAD_PERIOD}))"""
_PAYLOAD_ARRAY_EXPRS = """list(ms ORDER BY n) AS "timestamp", list(open ORDER BY n) AS open, list(high ORDER BY n) AS high,
    list(low ORDER BY n) AS low, list(close ORDER BY n) AS close, list(volume ORDER BY n) AS volume"""

PACK_HISTORY_PAYLOADS_SQL = f"SELECT code || '.T' AS symbol, {_PAYLOAD_ARRAY_EXPRS} FROM {_NUMBERED_BARS_SUBQUERY} GROUP BY code"


def paged_history_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Write three years of each stock's history in pages of 250 bars to keep record sizes bounded."""
    pages = history.pack_pages(
        history.lookback(read_table(spark, data_dir, "stocks"), as_of)
    )
    return save(pages, f"{resolve_output_folder(spark, out_dir)}/pages", "json")


PAGED_HISTORY_PAYLOADS_SQL = f"""
SELECT code || '.T' AS symbol, ((n - 1) // 250 + 1)::INT AS page_no, {_PAYLOAD_ARRAY_EXPRS}
FROM {_NUMBERED_BARS_SUBQUERY} GROUP BY code, page_no
"""


def datetime_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored bar's timestamp alongside its legacy string representation."""
    stocks = read_table(spark, data_dir, "stocks")
    return stocks.select(
        "code", "datetime", times.format_datetime("datetime").alias("text")
    )


_DATETIME_TEXT_EXPR = (
    r"regexp_replace(strftime(datetime, '%Y-%m-%d %H:%M:%S.%f'), '\.000000$', '')"
)
DATETIME_TEXT_SQL = f"SELECT code, datetime, {_DATETIME_TEXT_EXPR} AS text FROM stocks"


def to_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each tick's price and quantity to double for storage, replacing NaN with null."""
    return read_table(spark, data_dir, "ticks").select(
        "code", "seq", *numbers.to_double_columns("price", "qty")
    )


TO_REAL_SQL = """
SELECT code, seq, CASE WHEN NOT isnan(price) THEN price END AS price, CASE WHEN NOT isnan(qty) THEN qty END AS qty
FROM ticks
"""


def export_stocks_as_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the bars with string timestamps for consumers of the legacy format."""
    return save(
        to_text_bars(read_table(spark, data_dir, "stocks")),
        f"{resolve_output_folder(spark, out_dir)}/stocks",
    )


EXPORT_STOCKS_AS_TEXT_SQL = f"SELECT code, {_DATETIME_TEXT_EXPR} AS datetime, {sql.OHLCV_NAN_TO_NULL} FROM stocks"


def import_legacy_stocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import legacy bars into a typed table in exchange time, and quarantine rejected rows."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = ensure_bar_table(spark, f"{out_dir}/stocks")
    return import_legacy(read_table(spark, data_dir, "stocks_legacy"), table, out_dir)


def splice_legacy_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extend histories beyond the provider's three years with legacy bars back-adjusted to the current price level."""
    legacy = read_table(spark, data_dir, "stocks_legacy")
    stocks = read_table(spark, data_dir, "stocks")
    return write_spliced_histories(
        legacy, stocks, resolve_output_folder(spark, out_dir)
    )
