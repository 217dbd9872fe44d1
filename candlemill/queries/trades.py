"""Candle and quote queries over the trade feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.conventions import up_to
from candlemill.operators import candles
from candlemill.operators.quotes import attach_quotes
from candlemill.plans.corrections import apply_trade_messages
from candlemill.queries import sql
from candlemill.queries.common import LOAD_DATE, resolve_output_folder
from candlemill.sources.dataset import read_table


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all valid ticks into one bar per code and day."""
    return candles.build_daily_bars(read_table(spark, data_dir, "ticks"))


DAILY_BARS_SQL = f"SELECT code, ts::DATE::TIMESTAMP AS datetime, {sql.OHLCV_AGGREGATES} FROM {sql.VALID_TICKS} GROUP BY 1, 2"


def five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute bars with VWAP, deduplicating redelivered ticks."""
    return candles.build_intraday_bars(read_table(spark, data_dir, "ticks"), minutes=5)


FIVE_MINUTE_BARS_SQL = f"""
SELECT code, time_bucket(INTERVAL 5 MINUTE, ts) AS bar_start, {sql.OHLCV_AGGREGATES},
    count(*) AS trades, sum(price * qty) / sum(qty) AS vwap
FROM {sql.DISTINCT_TICKS} GROUP BY 1, 2
"""


def corrected_daily_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_load_cutoff: date = LOAD_DATE,
) -> DataFrame:
    """Write official bars from ticks received by the cutoff date, then apply later messages as corrections."""
    ticks = read_table(spark, data_dir, "ticks")
    trading_days = read_table(spark, data_dir, "trading_days")
    out_dir = resolve_output_folder(spark, out_dir)
    is_initial_load = up_to("received_at", initial_load_cutoff)
    apply_trade_messages(ticks.filter(is_initial_load), trading_days, out_dir)
    return apply_trade_messages(
        ticks.filter(~is_initial_load), trading_days, out_dir
    ).read()


CORRECTED_DAILY_BARS_SQL = f"""
WITH finals AS (
    SELECT * FROM ticks WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, seq
        ORDER BY received_at DESC, ts DESC NULLS LAST, price DESC NULLS LAST, qty DESC NULLS LAST) = 1)
SELECT code, trade_date, {sql.OHLCV_AGGREGATES}, count(*) AS trades
FROM finals JOIN trading_days ON ts::DATE = trade_date AND ts BETWEEN opens_at AND closes_at
WHERE isfinite(price) AND price > 0 AND isfinite(qty) AND qty > 0 GROUP BY 1, 2
"""


def running_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's cumulative daily bar as of every trade timestamp."""
    return candles.build_running_bars(read_table(spark, data_dir, "ticks"))


RUNNING_DAY_BARS_SQL = f"""
SELECT code, ts, first_value(price) OVER so_far AS open, max(price) OVER so_far AS high,
    min(price) OVER so_far AS low, price AS close, sum(qty) OVER so_far AS volume,
    sum(price * qty) OVER so_far / sum(qty) OVER so_far AS vwap
FROM {sql.DISTINCT_TICKS}
WINDOW so_far AS (PARTITION BY code, ts::DATE ORDER BY ts, seq, price, qty)
QUALIFY lead(ts) OVER so_far IS DISTINCT FROM ts
"""


def quote_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last traded price and its age as of each chart request."""
    return attach_quotes(
        read_table(spark, data_dir, "chart_requests"),
        read_table(spark, data_dir, "ticks"),
    )


QUOTE_AT_REQUEST_TIME_SQL = f"""
WITH quotes AS (SELECT code, ts, last(price ORDER BY seq, price) AS price FROM {sql.VALID_TICKS} GROUP BY 1, 2)
SELECT request_id, r.code, ts AS quote_ts, price, (epoch_us(requested_at) - epoch_us(ts)) // 1000 AS age_ms
FROM (SELECT DISTINCT * FROM chart_requests) r ASOF LEFT JOIN quotes q ON r.code = q.code AND requested_at >= ts
"""
