"""Per-stock technical indicators, and sector and market analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import indicators, market
from candlemill.queries import sql
from candlemill.sources.dataset import read_table


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily returns and rolling volatility over the last 20 returns."""
    return indicators.with_returns(read_table(spark, data_dir, "stocks"))


RETURNS_AND_VOLATILITY_SQL = f"""
SELECT code, trade_date, close, lag(trade_date) OVER ({sql.CODE_DATE_WINDOW}) AS previous_date,
    ratio - 1 AS daily_return, ln(ratio) AS log_return,
    CASE WHEN count(ratio) OVER recent = 20 THEN stddev_samp(ln(ratio)) OVER recent END AS volatility_20
FROM {sql.RATIOS} WINDOW recent AS ({sql.CODE_DATE_WINDOW} ROWS 19 PRECEDING)
"""


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-, 25- and 75-day moving averages and Bollinger Bands at two standard deviations."""
    return indicators.with_moving_averages(read_table(spark, data_dir, "stocks"))


MOVING_AVERAGE_BANDS_SQL = f"""
SELECT *, if(count(*) OVER w5 = 5, avg(close) OVER w5, NULL) AS average_5,
    if(count(*) OVER w25 = 25, avg(close) OVER w25, NULL) AS average_25,
    if(count(*) OVER w75 = 75, avg(close) OVER w75, NULL) AS average_75,
    average_25 + 2 * stddev_pop(close) OVER w25 AS upper_band,
    average_25 - 2 * stddev_pop(close) OVER w25 AS lower_band
FROM {sql.CLOSES}
WINDOW w5 AS ({sql.CODE_DATE_WINDOW} ROWS 4 PRECEDING), w25 AS ({sql.CODE_DATE_WINDOW} ROWS 24 PRECEDING),
    w75 AS ({sql.CODE_DATE_WINDOW} ROWS 74 PRECEDING)
"""


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and RSI over each stock's full history."""
    return indicators.compute_exponential_indicators(
        read_table(spark, data_dir, "stocks")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown with its peak, trough and recovery dates."""
    return indicators.compute_max_drawdowns(read_table(spark, data_dir, "stocks"))


MAX_DRAWDOWN_SQL = f"""
WITH peaks AS (SELECT *, max(close) OVER ({sql.CODE_DATE_WINDOW}) AS peak FROM {sql.CLOSES}),
troughs AS (
    SELECT code, peak, 1 - close / peak AS drawdown, if(close < peak, trade_date, NULL) AS trough_date FROM peaks
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY close / peak, trade_date) = 1)
SELECT code, drawdown, max(trade_date) FILTER (trade_date < trough_date AND close = t.peak) AS peak_date,
    trough_date, min(trade_date) FILTER (trade_date > trough_date AND close >= t.peak) AS recovery_date
FROM troughs t JOIN peaks USING (code) GROUP BY code, drawdown, trough_date
"""


def new_year_highs_and_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a stock closed at a new 52-week high or low."""
    return indicators.find_new_highs_and_lows(read_table(spark, data_dir, "stocks"))


NEW_YEAR_HIGHS_AND_LOWS_SQL = f"""
WITH closes AS (SELECT *, min(trade_date) OVER (PARTITION BY code) AS first_date FROM {sql.CLOSES}),
years AS (
    SELECT e.code, e.trade_date, e.close, max(p.close) AS top, min(p.close) AS bottom,
        arg_max(p.trade_date, (p.close, p.trade_date)) AS top_date,
        arg_max(p.trade_date, (-p.close, p.trade_date)) AS bottom_date
    FROM closes e JOIN closes p ON e.code = p.code AND e.trade_date - p.trade_date BETWEEN 1 AND 364
    WHERE e.trade_date - e.first_date >= 364 GROUP BY 1, 2, 3)
SELECT code, trade_date, if(close > top, 'high', 'low') AS kind, close,
    if(close > top, top, bottom) AS previous_record, if(close > top, top_date, bottom_date) AS record_date
FROM years WHERE close > top OR close < bottom
"""


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.find_top_daily_movers(read_table(spark, data_dir, "stocks"))


TOP_DAILY_MOVERS_SQL = f"""
WITH ratios AS {sql.RATIOS}
SELECT trade_date, 'up' AS side, (row_number() OVER (PARTITION BY trade_date ORDER BY ratio DESC, code))::INT AS place,
    code, close, ratio
FROM ratios WHERE ratio > 1 QUALIFY place <= 10
UNION ALL
SELECT trade_date, 'down', (row_number() OVER (PARTITION BY trade_date ORDER BY ratio, code))::INT AS place,
    code, close, ratio
FROM ratios WHERE ratio < 1 QUALIFY place <= 10
"""


def sector_index_and_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index per sector, with daily counts of advancing and declining stocks."""
    return market.compute_sector_indices(
        read_table(spark, data_dir, "stocks"), read_table(spark, data_dir, "listing")
    )


SECTOR_INDEX_AND_BREADTH_SQL = f"""
WITH days AS (
    SELECT coalesce(sector, 'unknown') AS sector, trade_date, count(*) AS members, count(*) FILTER (r > 0) AS risers,
        count(*) FILTER (r < 0) AS fallers, 1 + avg(r) AS growth
    FROM {sql.RETURNS} LEFT JOIN {sql.LATEST_ENTRIES} USING (code) GROUP BY 1, 2)
SELECT * EXCLUDE (growth), 100 * product(growth) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level FROM days
"""


def turnover_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly turnover (traded value) by market and sector, with subtotals."""
    return market.compute_monthly_turnover(
        read_table(spark, data_dir, "stocks"), read_table(spark, data_dir, "listing")
    )


TURNOVER_BY_SEGMENT_SQL = f"""
WITH kept AS (
    SELECT * FROM stocks WHERE isfinite(close) AND close > 0 AND isfinite(volume) AND volume >= 0
    QUALIFY row_number() OVER (PARTITION BY code, datetime::DATE ORDER BY datetime, volume DESC, close DESC) = 1),
labelled AS (
    SELECT date_trunc('month', datetime)::DATE AS month_start, coalesce(market, 'unknown') AS market,
        coalesce(sector, 'unknown') AS sector, code, close, volume
    FROM kept LEFT JOIN {sql.LATEST_ENTRIES} USING (code))
SELECT month_start, CASE grouping(market, sector) WHEN 0 THEN 'sector' WHEN 1 THEN 'market' ELSE 'all' END AS scope,
    market, sector, count(DISTINCT code) AS codes, sum(volume) AS volume, sum(close * volume) AS turnover
FROM labelled GROUP BY month_start, ROLLUP (market, sector)
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta, alpha and correlation against the equal-weighted market return."""
    return market.compute_betas(read_table(spark, data_dir, "stocks"))


MARKET_BETA_SQL = f"""
SELECT code, count(*) AS return_count, if(min(m) < max(m), regr_slope(r, m), NULL) AS beta,
    if(min(m) < max(m), regr_intercept(r, m), NULL) AS alpha,
    if(min(m) < max(m) AND min(r) < max(r), corr(r, m), NULL) AS correlation
FROM (SELECT *, avg(r) OVER (PARTITION BY trade_date) AS m FROM {sql.RETURNS})
GROUP BY code HAVING count(*) >= 30
"""
