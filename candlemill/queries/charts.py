"""Price history lookups and price projections for charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.conventions import DAYS_AHEAD
from candlemill.operators import lookup, projection
from candlemill.operators.candles import resample_bars
from candlemill.operators.coverage import forward_fill_closes
from candlemill.queries import sql
from candlemill.queries.common import CHART_DATE, resolve_output_folder
from candlemill.sources.dataset import read_table
from candlemill.sources.files import save


def price_history(
    spark: SparkSession, data_dir: str, codes: lookup.Codes | None = None
) -> DataFrame:
    """Return the stored bars for ``codes`` (default: all requested codes), sorted by code and time."""
    requested_codes = (
        read_table(spark, data_dir, "chart_requests") if codes is None else codes
    )
    return lookup.get_price_history(
        read_table(spark, data_dir, "stocks"), requested_codes
    )


PRICE_HISTORY_SQL = "SELECT * FROM stocks WHERE code IN (SELECT code FROM chart_requests) ORDER BY code, datetime"


def lookup_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered bars for the stocks requested on the most recent request date."""
    latest_requests = lookup.get_latest_requests(
        read_table(spark, data_dir, "chart_requests")
    )
    return lookup.number_bars(
        lookup.select_codes(read_table(spark, data_dir, "stocks"), latest_requests)
    )


LOOKUP_PRICE_HISTORY_SQL = f"""
SELECT code, (row_number() OVER (PARTITION BY code ORDER BY datetime,
    open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST))::INT AS bar_no,
    datetime, {sql.OHLCV}
FROM stocks WHERE code IN (
    SELECT code FROM chart_requests WHERE requested_at::DATE = (SELECT max(requested_at::DATE) FROM chart_requests))
"""


def resolve_requested_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user-entered codes to stored codes, to distinguish typos from unknown stocks."""
    return lookup.resolve_codes(
        read_table(spark, data_dir, "chart_requests"),
        read_table(spark, data_dir, "stocks"),
    )


def future_dates(
    spark: SparkSession, data_dir: str, as_of: date = CHART_DATE, days: int = DAYS_AHEAD
) -> DataFrame:
    """Generate the next ``days`` calendar dates after ``as_of`` for each stored code."""
    return projection.generate_future_dates(
        read_table(spark, data_dir, "stocks").select("code").distinct(), as_of, days
    )


FUTURE_DATES_SQL = """
SELECT *, DATE '2025-02-28' + step AS target_date
FROM (SELECT code, unnest([1, 2, 3, 4, 5]) AS step FROM (SELECT DISTINCT code FROM stocks))
"""


def future_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next ``horizon_days`` trading days for each chart request."""
    requests = read_table(spark, data_dir, "chart_requests")
    return projection.get_next_trading_days(
        requests, read_table(spark, data_dir, "trading_days")
    )


FUTURE_TRADING_DAYS_SQL = """
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY trade_date))::INT AS step, code,
    trade_date AS target_date, (trade_date - requested_at::DATE)::INT AS calendar_days
FROM (SELECT DISTINCT * FROM chart_requests WHERE code IS NOT NULL AND horizon_days BETWEEN 1 AND 365)
JOIN trading_days ON trade_date > requested_at::DATE
QUALIFY step <= horizon_days
"""


def project_prices(
    spark: SparkSession, data_dir: str, as_of: date = CHART_DATE, days: int = DAYS_AHEAD
) -> DataFrame:
    """Project each stock's linear trend ``days`` days ahead, with standard errors for the error band."""
    return projection.project_prices(read_table(spark, data_dir, "stocks"), as_of, days)


PROJECT_PRICES_SQL = """
WITH points AS (
    SELECT code, close AS y, datetime::DATE - DATE '2025-02-28' AS x FROM stocks WHERE isfinite(close) AND x <= 0),
lines AS (
    SELECT code, count(*) AS n, avg(x) AS mx, avg(y) AS my, if(min(x) < max(x), regr_slope(y, x), 0) AS slope
    FROM points GROUP BY code),
fits AS (
    SELECT code, n, mx, my, slope, sum(pow(x - mx, 2)) AS s, sum(pow(y - my - slope * (x - mx), 2)) AS residual
    FROM points JOIN lines USING (code) GROUP BY ALL)
SELECT code, step, DATE '2025-02-28' + step AS target_date, my + slope * (step - mx) AS projected_close,
    CASE WHEN n > 2 AND s > 0 THEN sqrt(residual / (n - 2) * (1 + 1 / n + pow(step - mx, 2) / s)) END AS standard_error
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM fits)
"""


def look_ahead_chart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    codes: lookup.Codes | None = None,
    as_of: date = CHART_DATE,
    days: int = DAYS_AHEAD,
) -> DataFrame:
    """Write historical and projected chart points for ``codes`` (default: all requested codes)."""
    requested_codes = (
        read_table(spark, data_dir, "chart_requests") if codes is None else codes
    )
    points = projection.build_chart_points(
        read_table(spark, data_dir, "stocks"), requested_codes, as_of, days
    )
    return save(points, f"{resolve_output_folder(spark, out_dir)}/chart")


LOOK_AHEAD_CHART_SQL = f"""
WITH known AS (
    SELECT * FROM stocks
    WHERE isfinite(close) AND datetime::DATE <= DATE '2025-02-28' AND code IN (SELECT code FROM chart_requests))
SELECT code, 'history' AS kind, datetime::DATE AS chart_date, close AS price FROM known
UNION ALL
SELECT code, 'projected', DATE '2025-02-28' + step, {sql.trend_value_at("DATE '2025-02-28' + step")}
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM known) GROUP BY code, step
"""


def answer_chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the close for each chart request, using only the three years of prices before the request date."""
    requests = read_table(spark, data_dir, "chart_requests")
    return projection.project_chart_requests(
        requests, read_table(spark, data_dir, "stocks")
    )


ANSWER_CHART_REQUESTS_SQL = f"""
WITH asked AS (
    SELECT DISTINCT request_id, code, requested_at::DATE AS present,
        CASE WHEN horizon_days BETWEEN 1 AND 365 THEN requested_at::DATE + horizon_days END AS target
    FROM chart_requests),
answered AS (
    SELECT request_id, count(*) AS closes, target AS target_date, {sql.trend_value_at("target")} AS projected_close
    FROM asked JOIN stocks USING (code)
    WHERE target IS NOT NULL AND isfinite(close) AND datetime >= present - INTERVAL 3 YEAR AND datetime < present
    GROUP BY request_id, target)
SELECT request_id,
    CASE WHEN target IS NULL THEN 'bad_horizon' WHEN closes IS NULL THEN 'no_history' ELSE 'ok' END AS status,
    closes, target_date, projected_close
FROM asked LEFT JOIN answered USING (request_id)
"""


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stored daily bars to weekly and monthly bars for long-range charts."""
    return resample_bars(read_table(spark, data_dir, "stocks"))


WEEKLY_MONTHLY_BARS_SQL = """
WITH kept AS (
    SELECT * FROM stocks
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
        AND least(open, high, low, close) > 0 AND volume >= 0
    QUALIFY row_number() OVER (PARTITION BY code, datetime::DATE
        ORDER BY datetime, volume DESC, close DESC, high DESC, low DESC, open DESC) = 1)
SELECT code, period, date_trunc(period, datetime)::DATE AS period_start, first(open ORDER BY datetime) AS open,
    max(high) AS high, min(low) AS low, last(close ORDER BY datetime) AS close, sum(volume) AS volume,
    count(*)::INT AS dates
FROM (SELECT *, unnest(['week', 'month']) AS period FROM kept) GROUP BY 1, 2, 3
"""


def calendar_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each stock to the trading calendar and forward-fill missing closes."""
    return forward_fill_closes(
        read_table(spark, data_dir, "stocks"),
        read_table(spark, data_dir, "trading_days"),
    )


CALENDAR_FILLED_CLOSES_SQL = f"""
WITH days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM trading_days),
closes AS (SELECT * FROM {sql.CLOSES} JOIN days USING (trade_date)),
grid AS (
    SELECT code, trade_date, n FROM (SELECT code, min(n) AS a, max(n) AS b FROM closes GROUP BY code)
    JOIN days ON n BETWEEN a AND b)
SELECT g.code, g.trade_date, close, c.trade_date AS source_date, (g.n - c.n)::INT AS days_stale
FROM grid g ASOF JOIN closes c ON g.code = c.code AND g.n >= c.n
"""
