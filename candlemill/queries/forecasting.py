"""Forecasting queries beyond the basic linear trend, with backtests and coverage metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from candlemill.models import conformal, forecasts, regimes
from candlemill.models.backtest import backtest_trends
from candlemill.models.portfolios import backtest_trend_portfolios
from candlemill.models.risk import simulate_price_quantiles
from candlemill.models.robust_trend import fit_robust_trends
from candlemill.models.smoothing import forecast_with_smoothing
from candlemill.queries import sql
from candlemill.queries.common import CHART_DATE, TRAINED_UNTIL, resolve_output_folder
from candlemill.sources.dataset import read_table
from candlemill.sources.files import save


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend projection at each month end against a naive no-change baseline."""
    return backtest_trends(read_table(spark, data_dir, "stocks"))


PROJECTION_BACKTEST_SQL = f"""
WITH series AS (SELECT *, row_number() OVER ({sql.CODE_DATE_WINDOW}) AS n FROM {sql.CLOSES}),
origins AS (
    SELECT *, unnest([20, 60, 250]) AS lookback
    FROM (SELECT * FROM series QUALIFY n = max(n) OVER (PARTITION BY code, date_trunc('month', trade_date)))),
lines AS (
    SELECT o.*, regr_slope(s.close, s.trade_date - o.trade_date) AS slope,
        regr_intercept(s.close, s.trade_date - o.trade_date) AS intercept
    FROM origins o JOIN series s ON o.code = s.code AND s.n > o.n - lookback AND s.n <= o.n
    WHERE o.n >= lookback GROUP BY ALL)
SELECT l.code, lookback, steps_ahead, count(*) AS trials,
    avg(abs(intercept + slope * (t.trade_date - l.trade_date) - t.close) / t.close) AS trend_error,
    avg(abs(l.close - t.close) / t.close) AS naive_error
FROM (SELECT *, unnest([1, 5, 20]) AS steps_ahead FROM lines) l
JOIN series t ON l.code = t.code AND t.n = l.n + steps_ahead GROUP BY 1, 2, 3
"""


def trend_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quintile portfolios ranked by trend strength, rebalanced at each listing edition."""
    return backtest_trend_portfolios(
        read_table(spark, data_dir, "stocks"), read_table(spark, data_dir, "listing")
    )


TREND_PORTFOLIO_BACKTEST_SQL = f"""
WITH editions AS (
    SELECT edition, lead(edition) OVER (ORDER BY edition) AS sold FROM (SELECT DISTINCT edition FROM listing)),
scores AS (
    SELECT code, trade_date AS edition,
        round(regr_slope(close, trade_date - DATE '2024-01-01') OVER recent / avg(close) OVER recent, 9) AS score
    FROM {sql.CLOSES} WINDOW recent AS ({sql.CODE_DATE_WINDOW} ROWS 59 PRECEDING) QUALIFY count(*) OVER recent = 60),
held AS (
    SELECT *, ceil(5 * row_number() OVER (PARTITION BY edition ORDER BY score, code)
        / count(*) OVER (PARTITION BY edition))::INT AS portfolio
    FROM scores JOIN editions USING (edition)
    JOIN (SELECT DISTINCT edition, code FROM listing WHERE {sql.ELIGIBLE}) USING (edition, code)
    WHERE sold IS NOT NULL),
gains AS (
    SELECT edition, portfolio, coalesce(product(1 + r) - 1, 0) AS gain
    FROM held h LEFT JOIN {sql.RETURNS} m ON h.code = m.code AND trade_date > edition AND trade_date <= sold
    GROUP BY edition, portfolio, h.code)
SELECT edition, portfolio, count(*) AS holdings, avg(gain) AS mean_gain,
    product(1 + avg(gain)) OVER (PARTITION BY portfolio ORDER BY edition) AS wealth
FROM gains GROUP BY edition, portfolio
"""


def price_risk_fan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each stock's price quantiles over the next 20 bars and the probability of a 10% drop in that period."""
    return simulate_price_quantiles(read_table(spark, data_dir, "stocks"))


def calibrated_projection_bands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_until: date = TRAINED_UNTIL,
) -> DataFrame:
    """Return 90% conformal prediction intervals 1, 2 and 4 weeks ahead for each close after ``trained_until``.

    Intervals are calibrated on earlier market-wide residuals. Empirical coverage by horizon is written to ``coverage``.
    """
    calibration = _fit_calibration(spark, data_dir, trained_until)
    save(calibration.coverage(), f"{resolve_output_folder(spark, out_dir)}/coverage")
    return calibration.bands


_MARGIN_EXPR = "list_sort(list(abs(actual_close - projected_close) / unit))[(9 * (count(*) + 1) + 9) // 10] AS margin"
_BAND_COLUMNS = """code, trade_date, horizon_days, close, projected_close, margin,
    projected_close - margin * unit AS band_low, projected_close + margin * unit AS band_high, actual_close"""


def _backtest_ctes_sql(unit: str) -> str:
    return f"""
lines AS (
    SELECT *, unnest([7, 14, 28]) AS horizon_days FROM (
        SELECT *, avg(close) OVER recent AS mean_close, avg(x) OVER recent AS mean_x,
            regr_slope(close, x) OVER recent AS slope, {unit} AS unit
        FROM (SELECT *, trade_date - DATE '2024-01-01' AS x FROM {sql.RATIOS})
        WINDOW recent AS ({sql.CODE_DATE_WINDOW} ROWS 59 PRECEDING) QUALIFY count(*) OVER recent = 60)),
trials AS (
    SELECT l.code, l.trade_date, horizon_days, l.close, unit, t.close AS actual_close,
        mean_close + slope * (x + horizon_days - mean_x) AS projected_close
    FROM lines l LEFT JOIN {sql.CLOSES} t ON l.code = t.code AND t.trade_date = l.trade_date + horizon_days)"""


def _bands_sql(unit: str) -> str:
    return f"""
WITH {_backtest_ctes_sql(unit)},
margins AS (
    SELECT horizon_days, {_MARGIN_EXPR}
    FROM trials WHERE actual_close IS NOT NULL AND trade_date + horizon_days <= DATE '2024-08-31' GROUP BY 1)
SELECT {_BAND_COLUMNS} FROM trials LEFT JOIN margins USING (horizon_days) WHERE trade_date > DATE '2024-08-31'
"""


CALIBRATED_PROJECTION_BANDS_SQL = _bands_sql("close")


def volatility_scaled_bands(
    spark: SparkSession, data_dir: str, trained_until: date = TRAINED_UNTIL
) -> DataFrame:
    """Return prediction intervals scaled by each stock's volatility, with margins in units of its median daily move."""
    return _fit_calibration(spark, data_dir, trained_until, unit="swing").bands


VOLATILITY_SCALED_BANDS_SQL = _bands_sql(
    f"close * greatest(median(abs(ratio - 1)) OVER ({sql.CODE_DATE_WINDOW} ROWS 58 PRECEDING), 0.001)"
)


def projection_band_coverage(
    spark: SparkSession, data_dir: str, trained_until: date = TRAINED_UNTIL
) -> DataFrame:
    """Return the out-of-sample coverage of the 90% prediction intervals for each horizon."""
    return _fit_calibration(spark, data_dir, trained_until).coverage()


PROJECTION_BAND_COVERAGE_SQL = f"""
SELECT horizon_days, margin, count(inside) AS tested, avg(inside::INT) AS share_inside
FROM (SELECT *, actual_close BETWEEN band_low AND band_high AS inside FROM ({CALIBRATED_PROJECTION_BANDS_SQL}))
GROUP BY 1, 2
"""


def recalibrated_projection_bands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return 90% prediction intervals, recalibrated monthly on the previous three months of market-wide residuals.

    Empirical coverage by month and horizon is written to ``coverage``.
    """
    calibration = conformal.recalibrate_monthly(
        conformal.projection_trials(read_table(spark, data_dir, "stocks"))
    )
    monthly_coverage = calibration.coverage(trunc("trade_date", "month").alias("month"))
    save(monthly_coverage, f"{resolve_output_folder(spark, out_dir)}/coverage")
    return calibration.bands


RECALIBRATED_PROJECTION_BANDS_SQL = f"""
WITH {_backtest_ctes_sql("close")},
dated AS (SELECT *, date_trunc('month', trade_date) AS month FROM trials),
margins AS (
    SELECT month, horizon_days, {_MARGIN_EXPR}
    FROM (SELECT DISTINCT month FROM dated)
    JOIN trials ON trade_date + horizon_days >= month - INTERVAL 3 MONTH AND trade_date + horizon_days < month
    WHERE actual_close IS NOT NULL GROUP BY 1, 2)
SELECT {_BAND_COLUMNS} FROM dated LEFT JOIN margins USING (month, horizon_days)
"""


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each stock's history at change points in the mean or volatility of its returns."""
    return regimes.find_regimes(read_table(spark, data_dir, "stocks"))


def regime_penalty_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's regime count and latest regime start across the range of change-point penalties."""
    return regimes.compute_regime_paths(read_table(spark, data_dir, "stocks"))


def current_regime_projection(
    spark: SparkSession, data_dir: str, as_of: date = CHART_DATE
) -> DataFrame:
    """Project each stock five days ahead using only the closes since its last change in drift or volatility."""
    return regimes.project_current_regimes(read_table(spark, data_dir, "stocks"), as_of)


def robust_trend_projection(
    spark: SparkSession, data_dir: str, as_of: date = CHART_DATE
) -> DataFrame:
    """Project each stock five days ahead using a linear trend that is robust to outliers."""
    return fit_robust_trends(read_table(spark, data_dir, "stocks"), as_of)


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next five closes using level-and-trend smoothing tuned per stock."""
    return forecast_with_smoothing(read_table(spark, data_dir, "stocks"))


def pooled_price_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_until: date = TRAINED_UNTIL,
) -> DataFrame:
    """Forecast the close five bars ahead for dates after ``trained_until``, using a model pooled across all stocks."""
    stocks = read_table(spark, data_dir, "stocks")
    return forecasts.forecast_prices(
        stocks, trained_until, resolve_output_folder(spark, out_dir)
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_until: date = TRAINED_UNTIL,
) -> DataFrame:
    """Forecast each stock's next daily volume for the chart's volume pane."""
    stocks = read_table(spark, data_dir, "stocks")
    return forecasts.forecast_volumes(
        stocks, trained_until, resolve_output_folder(spark, out_dir)
    )


def large_move_probability(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_until: date = TRAINED_UNTIL,
) -> DataFrame:
    """Estimate the probability that the next bar moves more than 3%, to flag unreliable projections."""
    stocks = read_table(spark, data_dir, "stocks")
    return forecasts.forecast_large_moves(
        stocks, trained_until, resolve_output_folder(spark, out_dir)
    )


def _fit_calibration(
    spark: SparkSession, data_dir: str, cutoff: date, unit: str = "close"
) -> conformal.Calibration:
    return conformal.calibrate(
        conformal.projection_trials(read_table(spark, data_dir, "stocks")),
        cutoff,
        unit=unit,
    )
