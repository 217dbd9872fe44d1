"""Data quality and completeness checks for the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import coverage, quality
from candlemill.plans.cleaning import write_validated
from candlemill.queries import sql
from candlemill.queries.common import read_listed_universe, resolve_output_folder
from candlemill.sources.dataset import read_table


def validate_stored_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per rule violation in the stored bars, and write the valid bars to a clean table."""
    stocks = read_table(spark, data_dir, "stocks")
    trading_days = read_table(spark, data_dir, "trading_days")
    return write_validated(stocks, trading_days, resolve_output_folder(spark, out_dir))


VALIDATE_STORED_BARS_SQL = """
WITH bars AS (
    SELECT code, datetime, opens_at, closes_at, if(isfinite(open), open, NULL) AS o,
        if(isfinite(high), high, NULL) AS h, if(isfinite(low), low, NULL) AS l,
        if(isfinite(close), close, NULL) AS c, if(isfinite(volume), volume, NULL) AS v
    FROM stocks LEFT JOIN trading_days ON datetime::DATE = trade_date)
SELECT code, datetime, 'missing_value' AS rule FROM bars WHERE list_count([o, h, l, c, v]) < 5
UNION ALL SELECT code, datetime, 'nonpositive_price' FROM bars WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0
UNION ALL SELECT code, datetime, 'negative_volume' FROM bars WHERE v < 0
UNION ALL SELECT code, datetime, 'high_below_low' FROM bars WHERE h < l
UNION ALL SELECT code, datetime, 'outside_range' FROM bars WHERE o > h OR c > h OR o < l OR c < l
UNION ALL SELECT code, datetime, 'closed_day' FROM bars WHERE opens_at IS NULL
UNION ALL SELECT code, datetime, 'unfinished' FROM bars WHERE datetime > opens_at AND datetime < closes_at
"""


def coverage_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each code as current, stale, never loaded or not eligible."""
    return coverage.coverage(
        read_listed_universe(spark, data_dir), read_table(spark, data_dir, "stocks")
    )


COVERAGE_BY_CODE_SQL = f"""
SELECT code, CASE
        WHEN count(symbol) = 0 THEN 'not_eligible' WHEN count(datetime) = 0 THEN 'never_loaded'
        WHEN max(datetime::DATE) < (SELECT max(datetime::DATE) FROM stocks) THEN 'stale' ELSE 'current' END AS status,
    count(datetime) AS stored_rows, count(DISTINCT datetime::DATE) AS stored_dates,
    min(datetime::DATE) AS first_date, max(datetime::DATE) AS last_date
FROM (SELECT DISTINCT * FROM {sql.UNIVERSE}) FULL JOIN stocks USING (code) GROUP BY code
"""


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days with no price within each stock's history, for backfilling."""
    return coverage.gaps(
        read_table(spark, data_dir, "stocks"),
        read_table(spark, data_dir, "trading_days"),
    )


MISSING_DAY_GAPS_SQL = f"""
WITH priced AS (
    SELECT code, trade_date AS day_before, lead(trade_date) OVER ({sql.CODE_DATE_WINDOW}) AS day_after
    FROM {sql.CLOSES} JOIN trading_days USING (trade_date)),
missing AS (SELECT * FROM priced JOIN trading_days ON trade_date > day_before AND trade_date < day_after)
SELECT code, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INT AS missing_days,
    count(has_row)::INT AS days_with_rows
FROM missing
LEFT JOIN (SELECT DISTINCT code, datetime::DATE AS trade_date, true AS has_row FROM stocks) USING (code, trade_date)
GROUP BY code, day_before
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that are more than twice or less than half the centred rolling median."""
    return quality.spikes(read_table(spark, data_dir, "stocks"))


PRICE_SPIKES_SQL = f"""
SELECT *, close / local_median AS ratio
FROM (SELECT *, median(close) OVER ({sql.CODE_DATE_WINDOW} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS local_median
      FROM {sql.CLOSES})
WHERE close > 2 * local_median OR close < local_median / 2
"""


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more identical closes, which suggest a trading halt or a stale quote."""
    return quality.find_stale_price_runs(read_table(spark, data_dir, "stocks"))


FROZEN_PRICE_RUNS_SQL = f"""
WITH runs AS (
    SELECT *, max(trade_date) OVER (PARTITION BY code) AS newest,
        row_number() OVER ({sql.CODE_DATE_WINDOW}) - row_number() OVER (PARTITION BY code, close ORDER BY trade_date) AS run
    FROM {sql.CLOSES})
SELECT code, min(trade_date) AS run_start, max(trade_date) AS run_end, count(*)::INT AS closes, close,
    bool_or(trade_date = newest) AS ongoing
FROM runs GROUP BY code, close, run HAVING count(*) >= 5
"""


def reconcile_trades_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored provider closes with each day's last trade in the tick feed."""
    return quality.reconcile_closes(
        read_table(spark, data_dir, "ticks"), read_table(spark, data_dir, "stocks")
    )


RECONCILE_TRADES_WITH_BARS_SQL = f"""
WITH feed AS (
    SELECT code, ts::DATE AS trade_date, last(price ORDER BY ts, seq, price) AS last_price
    FROM {sql.VALID_TICKS} GROUP BY 1, 2),
closes AS {sql.CLOSES}
SELECT code, trade_date, last_price, close AS stored_close, CASE
    WHEN close IS NULL THEN 'no_bar' WHEN last_price IS NULL THEN 'no_trades'
    WHEN last_price / close BETWEEN 0.99 AND 1.01 THEN 'agree' ELSE 'differ' END AS status
FROM feed FULL JOIN closes USING (code, trade_date)
WHERE trade_date IN (SELECT trade_date FROM feed INTERSECT SELECT trade_date FROM closes)
"""
