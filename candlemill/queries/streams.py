"""Streaming jobs that process all available files in the dataset and then stop.

Rerun a job with the same ``out_dir`` to incrementally process files that arrived since the last run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import sql
from candlemill.queries.common import (
    LOAD_DATE,
    create_history_source,
    read_listed_universe,
    resolve_output_folder,
)
from candlemill.sources.dataset import read_table, stream_table
from candlemill.sources.providers import Client
from candlemill.streaming.alerts import raise_price_alerts
from candlemill.streaming.answers import append_responses, upsert_lines
from candlemill.streaming.halts import alert_on_inactivity, detect_halts
from candlemill.streaming.outages import detect_outages
from candlemill.streaming.overdue import alert_overdue_symbols
from candlemill.streaming.polling import poll_provider
from candlemill.streaming.recoveries import track_recoveries
from candlemill.streaming.trades import (
    maintain_daily_bars,
    maintain_quote_board,
    monitor_feed_delays,
)
from candlemill.streaming.trends import refresh_trends


def stream_responses_to_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append bars for eligible symbols as provider responses arrive, processing each response exactly once."""
    responses = stream_table(spark, data_dir, "responses")
    return append_responses(
        responses,
        read_listed_universe(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    ).finish()


STREAM_RESPONSES_TO_TABLE_SQL = f"""
SELECT response_id, position, code, datetime, {sql.OHLCV}
FROM {sql.unnest_bars("responses")} JOIN (SELECT DISTINCT * FROM {sql.UNIVERSE}) USING (symbol)
WHERE datetime::DATE BETWEEN fetched_at::DATE - INTERVAL 3 YEAR AND fetched_at::DATE
"""


def stream_provider_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: Client | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Fetch three years of bars per eligible symbol. Reruns with a later ``as_of`` fetch only the new days."""
    return poll_provider(
        create_history_source(spark, data_dir, client, as_of),
        resolve_output_folder(spark, out_dir),
    ).finish()


STREAM_PROVIDER_BARS_SQL = f"""
SELECT code, datetime, {sql.OHLCV}
FROM (SELECT DISTINCT * FROM {sql.UNIVERSE}) JOIN {sql.unnest_bars(sql.LATEST_RESPONSES)} USING (symbol)
WHERE error IS NULL AND datetime::DATE {sql.LOAD_PERIOD}
"""


def stream_landed_json_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest bar per code and date from overlapping, out-of-order nightly responses."""
    return upsert_lines(
        stream_table(spark, data_dir, "response_lines"),
        resolve_output_folder(spark, out_dir),
    ).finish()


STREAM_LANDED_JSON_UPSERT_SQL = f"""
SELECT code, datetime::DATE AS trade_date, datetime, {sql.OHLCV}, fetched_at
FROM {sql.unnest_bars(sql.with_code(sql.JSON_RESPONSES))} {sql.QUALIFY_LATEST_LINE}
"""


def stream_daily_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each stock's daily bar, handling redelivered and late-arriving trades."""
    return maintain_daily_bars(
        stream_table(spark, data_dir, "ticks"), resolve_output_folder(spark, out_dir)
    ).finish()


STREAM_DAILY_BARS_SQL = f"""
SELECT code, ts::DATE AS trade_date, {sql.OHLCV_AGGREGATES}, count(*) AS trades FROM {sql.DISTINCT_TICKS} GROUP BY 1, 2
"""


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each stock's latest price and its change from the previous close."""
    return maintain_quote_board(
        stream_table(spark, data_dir, "ticks"), resolve_output_folder(spark, out_dir)
    ).finish()


STREAM_LATEST_QUOTES_SQL = f"""
WITH board AS (
    SELECT code, max(ts) AS last_ts, last(price ORDER BY ts, seq, price) AS last_price,
        last(price ORDER BY ts, seq, price) FILTER (ts::DATE < newest) AS previous_close
    FROM (SELECT *, max(ts::DATE) OVER (PARTITION BY code) AS newest FROM {sql.VALID_TICKS}) GROUP BY code)
SELECT code, last_ts AS ts, last_price AS price, previous_close, last_price / previous_close AS ratio FROM board
"""


def stream_price_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per stock, day and direction when the price moves at least 5% from the previous close."""
    ticks = stream_table(spark, data_dir, "ticks")
    stocks = read_table(spark, data_dir, "stocks")
    return raise_price_alerts(
        ticks, stocks, resolve_output_folder(spark, out_dir)
    ).finish()


STREAM_PRICE_ALERTS_SQL = f"""
WITH breaches AS (
    SELECT t.code, ts::DATE AS trade_date, if(price > close, 'up', 'down') AS direction, ts, seq, price,
        close AS reference_close
    FROM {sql.VALID_TICKS} t ASOF JOIN {sql.CLOSES} c ON t.code = c.code AND ts::DATE > c.trade_date
    WHERE price / close >= 1.05 OR price / close <= 0.95)
SELECT * EXCLUDE (seq) FROM breaches
QUALIFY row_number() OVER (PARTITION BY code, trade_date, direction ORDER BY ts, seq, price) = 1
"""


def stream_trend_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each stock's trend projection as bars are appended, without rescanning its history."""
    return refresh_trends(
        stream_table(spark, data_dir, "stocks"), resolve_output_folder(spark, out_dir)
    ).finish()


STREAM_TREND_REFRESH_SQL = f"""
SELECT code, count(*) AS closes, max(datetime::DATE) AS last_date,
    {sql.trend_value_at("max(datetime::DATE)")} AS fitted_close, {sql.trend_value_at("max(datetime::DATE) + 5")} AS projected_close
FROM stocks WHERE isfinite(close) GROUP BY code
"""


def stream_provider_outages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bursts of provider errors in the response stream."""
    return detect_outages(
        stream_table(spark, data_dir, "response_lines"),
        resolve_output_folder(spark, out_dir),
    ).finish()


STREAM_PROVIDER_OUTAGES_SQL = f"""
WITH failed AS (
    SELECT line ->> '$.error' AS error, symbol, fetched_at FROM {sql.JSON_OBJECTS} WHERE error_type = 'VARCHAR'),
marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY error ORDER BY fetched_at) + INTERVAL 5 MINUTE AS opens
    FROM failed)
SELECT error, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS failures,
    count(DISTINCT symbol) AS symbols
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY error ORDER BY fetched_at) AS burst FROM marked)
GROUP BY error, burst
"""


def stream_feed_delays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor trade feed latency over a one-hour sliding window to determine when daily bars are reliable."""
    return monitor_feed_delays(
        stream_table(spark, data_dir, "ticks"), resolve_output_folder(spark, out_dir)
    ).finish()


STREAM_FEED_DELAYS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start, count(*) AS messages,
    count(*) FILTER (received_at > ts + INTERVAL 1 MINUTE) AS late,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS very_late, count(*) FILTER (ts IS NULL) AS unstamped
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ticks) GROUP BY 1
"""


def stream_failure_recoveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each failed request to the first successful response within 72 hours, and flag those that expire."""
    return track_recoveries(
        stream_table(spark, data_dir, "response_lines"),
        resolve_output_folder(spark, out_dir),
    ).finish()


_SUCCESSES = f"""
successes AS (
    SELECT * FROM {sql.JSON_RESPONSES} WHERE error_type = 'NULL' AND len(payload.timestamp) > 0 AND {sql.IS_VALID_PAYLOAD})"""

STREAM_FAILURE_RECOVERIES_SQL = f"""
WITH {_SUCCESSES}
SELECT f.line_id, f.symbol, f.fetched_at AS failed_at,
    CASE WHEN s.line_id IS NOT NULL THEN 'recovered'
        WHEN (SELECT max(fetched_at) FROM response_lines) > f.fetched_at + INTERVAL 72 HOUR THEN 'expired'
        ELSE 'open' END AS status,
    s.line_id AS recovery_line_id, s.fetched_at AS recovered_at
FROM (SELECT * FROM {sql.JSON_OBJECTS} WHERE error_type = 'VARCHAR') f
LEFT JOIN successes s
    ON f.symbol = s.symbol AND s.fetched_at > f.fetched_at AND s.fetched_at <= f.fetched_at + INTERVAL 72 HOUR
QUALIFY row_number() OVER (PARTITION BY f.line_id ORDER BY s.fetched_at, s.line_id) = 1
"""


def stream_overdue_symbols(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report failures with no successful response for the symbol within 12 hours. Allows four days of lateness."""
    lines = stream_table(spark, data_dir, "response_lines")
    return alert_overdue_symbols(lines, resolve_output_folder(spark, out_dir)).finish()


STREAM_OVERDUE_SYMBOLS_SQL = f"""
WITH {_SUCCESSES},
hours AS (
    SELECT symbol, date_trunc('hour', fetched_at) + INTERVAL 1 HOUR AS hour_end, max(fetched_at) AS last_failed_at,
        count(*) AS failures
    FROM {sql.JSON_OBJECTS} WHERE error_type = 'VARCHAR' GROUP BY 1, 2),
calls AS (SELECT fetched_at FROM successes UNION ALL SELECT last_failed_at FROM hours)
SELECT symbol, last_failed_at, failures
FROM hours ANTI JOIN successes s
    ON s.symbol = hours.symbol AND s.fetched_at > last_failed_at AND s.fetched_at <= last_failed_at + INTERVAL 12 HOUR
WHERE hour_end + INTERVAL 12 HOUR + INTERVAL 4 DAY < (SELECT date_trunc('millisecond', max(fetched_at)) FROM calls)
"""


def stream_trading_halts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect halts longer than one hour of trading time, and count the late-arriving trades within each."""
    ticks = stream_table(spark, data_dir, "ticks")
    trading_days = read_table(spark, data_dir, "trading_days")
    return detect_halts(
        ticks, trading_days, resolve_output_folder(spark, out_dir)
    ).finish()


_SESSION_TICKS = f"""
session_ticks AS (
    SELECT *, received_at > ts + INTERVAL 10 MINUTE AS late FROM ticks JOIN trading_days ON ts::DATE = trade_date
    WHERE {sql.IS_VALID_TICK} AND ts BETWEEN opens_at AND closes_at),
instants AS (
    SELECT code, closes_at, ts, {sql.to_trading_time("ts")} AS clock,
        first(price ORDER BY seq, price) AS first_price, last(price ORDER BY seq, price) AS last_price
    FROM session_ticks WHERE NOT late GROUP BY code, closes_at, ts),
steps AS (
    SELECT *, lead(ts) OVER day AS next_ts, lead(clock) OVER day AS next_clock, lead(first_price) OVER day AS next_price
    FROM instants WINDOW day AS (PARTITION BY code, closes_at ORDER BY ts))"""

STREAM_TRADING_HALTS_SQL = f"""
WITH {_SESSION_TICKS}
SELECT code, ts AS halt_start, next_ts AS halt_end, last_price AS price_before, next_price AS price_after,
    (SELECT count(DISTINCT seq) FROM session_ticks t
     WHERE late AND t.code = steps.code AND t.ts > steps.ts AND t.ts < next_ts) AS late_trades
FROM steps WHERE next_clock > clock + INTERVAL 60 MINUTE
"""


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert as soon as a stock has no trades for over an hour of trading time. Files must land in arrival order."""
    ticks = stream_table(spark, data_dir, "ticks")
    trading_days = read_table(spark, data_dir, "trading_days")
    return alert_on_inactivity(
        ticks, trading_days, resolve_output_folder(spark, out_dir)
    ).finish()


STREAM_SILENCE_ALERTS_SQL = f"""
WITH {_SESSION_TICKS}
SELECT code, ts AS silent_since, last_price FROM steps
WHERE coalesce(next_clock, {sql.to_trading_time("closes_at")}) > clock + INTERVAL 60 MINUTE
    AND clock + INTERVAL 70 MINUTE <= (SELECT date_trunc('millisecond', max(clock)) FROM instants)
"""
