"""Technical indicators computed per stock from daily closes."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lead,
    row_number,
    sqrt,
    stddev_samp,
    var_pop,
    when,
)

from candlemill.operators.series import (
    compute_close_ratios,
    get_daily_closes,
    expanding_window,
    date_ordered_window,
    trailing_window,
    map_series,
    pack_series,
)


def with_returns(stocks: DataFrame, window: int = 20) -> DataFrame:
    """Compute simple and log returns, and the rolling standard deviation of the last ``window`` log returns."""
    returns = compute_close_ratios(stocks).select(
        "code",
        "trade_date",
        "close",
        F.lag("trade_date").over(date_ordered_window()).alias("previous_date"),
        expr("ratio - 1 AS daily_return"),
        expr("ln(ratio) AS log_return"),
    )
    has_full_window = row_number().over(date_ordered_window()) > window
    volatility = stddev_samp("log_return").over(trailing_window(window))
    return returns.withColumn(f"volatility_{window}", when(has_full_window, volatility))


def with_moving_averages(
    stocks: DataFrame,
    periods: tuple[int, ...] = (5, 25, 75),
    band_period: int = 25,
    num_stddev: float = 2.0,
) -> DataFrame:
    """Compute moving averages of daily closes and Bollinger Bands at ``num_stddev`` standard deviations."""
    series = _with_moving_moments(get_daily_closes(stocks), {*periods, band_period})
    middle_band = col(f"average_{band_period}")
    band_offset = num_stddev * sqrt(f"variance_{band_period}")
    return series.select(
        "code",
        "trade_date",
        "close",
        *(f"average_{period}" for period in periods),
        (middle_band + band_offset).alias("upper_band"),
        (middle_band - band_offset).alias("lower_band"),
    )


def compute_exponential_indicators(stocks: DataFrame) -> DataFrame:
    """Compute the 12- and 26-day EMAs, MACD with its signal line, and the 14-day RSI."""
    fields = "trade_date date, ema_12 double, ema_26 double, macd double, macd_signal double, gain double, loss double"
    smoothed = map_series(
        pack_series(get_daily_closes(stocks), "close"),
        _exponential_indicators_kernel,
        fields,
    )
    return smoothed.withColumn("rsi", expr("100 * try_divide(gain, gain + loss)")).drop(
        "gain", "loss"
    )


def compute_max_drawdowns(stocks: DataFrame) -> DataFrame:
    """Compute the maximum drawdown per code, with its peak, trough and recovery dates."""
    peaks = get_daily_closes(stocks).withColumn(
        "peak", F.max("close").over(expanding_window())
    )
    date_if_peak = expr("if(close = peak, trade_date, NULL)")
    # A drawdown runs from one close at the running maximum to the next, so the next peak date is its recovery date.
    drawdowns = (
        peaks.withColumn("peak_date", F.max(date_if_peak).over(expanding_window()))
        .groupBy("code", "peak_date")
        .agg(expr("min(struct(close / peak AS share, trade_date)) AS trough"))
        .withColumn(
            "recovery_date",
            lead("peak_date").over(Window.partitionBy("code").orderBy("peak_date")),
        )
    )
    max_drawdowns = drawdowns.groupBy("code").agg(
        expr("min(struct(trough.*, peak_date, recovery_date)) AS fall")
    )
    return max_drawdowns.selectExpr(
        "code",
        "1 - fall.share AS drawdown",
        "if(fall.share < 1, fall.peak_date, NULL) AS peak_date",
        "if(fall.share < 1, fall.trade_date, NULL) AS trough_date",
        "if(fall.share < 1, fall.recovery_date, NULL) AS recovery_date",
    )


def find_new_highs_and_lows(stocks: DataFrame, days: int = 364) -> DataFrame:
    """Find closes above or below every close in the preceding ``days``, once a code has that much history.

    Each series is processed separately as an array. Window functions would sort all of a task's rows
    several times and hold every sort in memory at once.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    fields = "trade_date date, close double, previous_record double, record_date date"
    extremes = map_series(
        pack_series(get_daily_closes(stocks), "close"),
        partial(_new_extremes_kernel, days),
        fields,
    )
    kind = "if(close > previous_record, 'high', 'low') AS kind"
    return extremes.selectExpr(
        "code", "trade_date", kind, "close", "previous_record", "record_date"
    )


def _with_moving_moments(series: DataFrame, periods: set[int]) -> DataFrame:
    """Add ``average_<n>`` and ``variance_<n>`` over the last n closes, null until the window is full.

    Spark recomputes a sliding frame for every row, so a period that is a multiple of a shorter one is
    pooled from the shorter period's results. Unlike a running total, this loses no precision.
    """
    date_window = date_ordered_window()
    for period in sorted(periods):
        subperiod = max(
            (
                shorter
                for shorter in periods
                if shorter < period and period % shorter == 0
            ),
            default=None,
        )
        if subperiod is None:
            has_full_window = row_number().over(date_window) >= period
            average = when(has_full_window, avg("close").over(trailing_window(period)))
            variance = when(
                has_full_window, var_pop("close").over(trailing_window(period))
            )
        else:
            lags = range(0, period, subperiod)
            means = {
                f"mean_{lag}_back": F.lag(f"average_{subperiod}", lag).over(date_window)
                for lag in lags
            }
            within_variance_sum = sum(
                F.lag(f"variance_{subperiod}", lag).over(date_window) for lag in lags
            )
            series = series.withColumns(means | {"within": within_variance_sum})
            average = sum(map(col, means)) / len(means)
            variance = (
                col("within") + sum((col(mean) - average) ** 2 for mean in means)
            ) / len(means)
        series = series.withColumns(
            {f"average_{period}": average, f"variance_{period}": variance}
        )
    return series


def _new_extremes_kernel(
    reach: int, days: np.ndarray, closes: np.ndarray
) -> dict[str, np.ndarray]:
    window_starts = days.searchsorted(days - reach)
    eligible_idx = np.flatnonzero(
        (days - days[0] >= reach) & (window_starts < np.arange(len(days)))
    )
    window_bounds = np.column_stack([window_starts[eligible_idx], eligible_idx])
    high_idx = _range_argmax(closes, window_bounds)
    low_idx = _range_argmax(-closes, window_bounds)
    is_high = closes[eligible_idx] > closes[high_idx]
    is_extreme = is_high | (closes[eligible_idx] < closes[low_idx])
    new_idx = eligible_idx[is_extreme]
    prev_idx = np.where(is_high, high_idx, low_idx)[is_extreme]
    return {
        "trade_date": days[new_idx],
        "close": closes[new_idx],
        "previous_record": closes[prev_idx],
        "record_date": days[prev_idx],
    }


def _range_argmax(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Return the index of the maximum in each ``[start, end)`` range, taking the last index on ties."""
    order = values.argsort(kind="stable")
    return order[np.maximum.reduceat(order.argsort(), ranges.ravel())[::2]]


def _exponential_indicators_kernel(
    days: np.ndarray, closes: np.ndarray
) -> dict[str, np.ndarray]:
    fast_ema = _ewma(closes, 2 / 13)
    slow_ema = _ewma(closes, 2 / 27)
    deltas = np.diff(closes)
    return {
        "trade_date": days,
        "ema_12": fast_ema,
        "ema_26": slow_ema,
        "macd": fast_ema - slow_ema,
        "macd_signal": _ewma(fast_ema - slow_ema, 2 / 10),
        "gain": np.append(0.0, _ewma(np.maximum(deltas, 0), 1 / 14)),
        "loss": np.append(0.0, _ewma(np.maximum(-deltas, 0), 1 / 14)),
    }


def _ewma(values: np.ndarray, alpha: float) -> np.ndarray:
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()
