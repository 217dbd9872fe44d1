"""Prediction bands for the trend projection, calibrated on past forecast errors (split conformal prediction).

A regression's standard error assumes independent noise around a true trend. Prices behave more like a random walk, so
it says little about future error. Instead, a projection is made at every past close, and its errors, relative to that
close, are pooled across all stocks. If future errors are similarly distributed, the bands reach the target coverage.

That coverage is marginal over the whole market: the same fraction of the close is too wide for a low-volatility stock
and too narrow for a volatile one. Normalising errors by each stock's recent volatility (``swing``) evens this out.

Coverage also drifts as market volatility changes. :func:`recalibrate_monthly` maintains it by calibrating each month's
bands on recent errors only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    size,
    struct,
    trunc,
)

from candlemill.functions.numbers import to_double
from candlemill.operators.series import get_daily_closes, map_series, pack_series
from candlemill.operators.skew import compute_order_statistic
from candlemill.sources.files import materialize

HORIZONS = (7, 14, 28)
# Volatility floor, as a fraction of the close, so that a constant price still gets a band.
MIN_VOLATILITY = 0.001

_TRIAL_SCHEMA = "trade_date date, horizon_days int, close double, swing double, projected_close double, actual_close double"


@dataclass(frozen=True)
class Calibration:
    """The calibrated ``margins`` per horizon and the resulting prediction ``bands`` for later projections."""

    margins: DataFrame
    bands: DataFrame

    def coverage(self, *by: Column) -> DataFrame:
        """Return the ``margin``, the count of ``tested`` closes and their coverage, per horizon and ``by``."""
        is_covered = (
            col("actual_close").between(col("band_low"), col("band_high")).cast("int")
        )
        return self.bands.groupBy(*by, "horizon_days", "margin").agg(
            F.count(is_covered).alias("tested"), avg(is_covered).alias("share_inside")
        )


def projection_trials(
    stocks: DataFrame, lookback: int = 60, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """At every daily close, fit a linear trend to the last ``lookback`` closes and project it ``horizons`` days ahead.

    ``actual_close`` is the close on the exact target date, or null. ``swing`` is the close times the median absolute
    return in the lookback window.
    """
    if lookback < 2 or min(horizons) < 1:
        raise ValueError("a line needs two closes, and a horizon at least one day")
    series = pack_series(get_daily_closes(stocks), "close").filter(
        size("days") >= lookback
    )
    trials = map_series(
        series,
        partial(_compute_rolling_projections, lookback, np.unique(horizons)),
        _TRIAL_SCHEMA,
    )
    return trials.withColumn("actual_close", to_double("actual_close"))


def calibrate(
    trials: DataFrame, cutoff_date: date, level: float = 0.9, unit: str = "close"
) -> Calibration:
    """Calibrate on trials with a target date on or before ``cutoff_date`` and build bands for trials made after it.

    Errors and margins are multiples of the column ``unit``. Given n errors for a horizon, the margin is exactly the
    ``ceil(level * (n + 1))``-th smallest. With too few errors there is no margin, and the band is null.
    """
    rank = _conformal_rank(level)
    trials = materialize(trials, "trials")
    scores = _nonconformity_scores(trials, unit).filter(
        col("target_date") <= cutoff_date
    )
    margins = materialize(
        compute_order_statistic(scores, "horizon_days", "margin", rank), "margins"
    )
    holdout = trials.filter(col("trade_date") > cutoff_date).join(
        broadcast(margins), "horizon_days", "left"
    )
    return Calibration(margins, _build_prediction_bands(holdout, unit))


def recalibrate_monthly(
    trials: DataFrame, months: int = 3, level: float = 0.9, unit: str = "close"
) -> Calibration:
    """Build bands for all trials, each calibrated on the errors observed in the preceding ``months`` calendar months.

    No margin uses a close from its own month or later, so there is no look-ahead bias. Margins are chosen as in
    :func:`calibrate`, one per ``month`` and horizon. A month with too few preceding errors has null bands.
    """
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    rank = _conformal_rank(level)
    trials = materialize(trials, "trials")
    scores = _nonconformity_scores(trials, unit).withColumn(
        "later", explode(sequence(lit(1), lit(months)))
    )
    group_key = struct(
        add_months(trunc("target_date", "month"), "later").alias("month"),
        "horizon_days",
    )
    margins = compute_order_statistic(
        scores.withColumn("pool", group_key), "pool", "margin", rank
    )
    margins = materialize(margins.select("pool.*", "margin"), "margins")
    monthly_trials = trials.withColumn("month", trunc("trade_date", "month"))
    return Calibration(
        margins,
        _build_prediction_bands(
            monthly_trials.join(broadcast(margins), ["month", "horizon_days"], "left"),
            unit,
        ),
    )


def _conformal_rank(level: float) -> Callable[[Column], Column]:
    """Return a function that maps a count n to ``ceil(level * (n + 1))`` using exact arithmetic."""
    if not 0 < level < 1:
        raise ValueError(f"level must lie between 0 and 1, not {level}")
    fraction = Fraction(str(level))

    def compute_rank(count: Column) -> Column:
        scaled = (count + 1).cast("decimal(20, 0)") * fraction.numerator + (
            fraction.denominator - 1
        )
        return call_function("div", scaled, lit(fraction.denominator))

    return compute_rank


def _nonconformity_scores(trials: DataFrame, unit: str) -> DataFrame:
    """Return the absolute error divided by ``unit``, as ``margin``, for each trial with a known actual close."""
    return trials.filter("actual_close IS NOT NULL").selectExpr(
        "horizon_days",
        "date_add(trade_date, horizon_days) AS target_date",
        f"abs(actual_close - projected_close) / {unit} AS margin",
    )


def _build_prediction_bands(trials: DataFrame, unit: str) -> DataFrame:
    return trials.selectExpr(
        "code",
        "trade_date",
        "horizon_days",
        "close",
        "projected_close",
        "margin",
        f"projected_close - margin * {unit} AS band_low",
        f"projected_close + margin * {unit} AS band_high",
        "actual_close",
    )


def _compute_rolling_projections(
    lookback: int, horizons: np.ndarray, days: np.ndarray, closes: np.ndarray
) -> dict:
    """Project rolling trends. Each window is centred separately, so an outlier affects only the fits that include it."""
    origins = days[lookback - 1 :]
    origin_closes = closes[lookback - 1 :]
    x, y = (sliding_window_view(values, lookback) for values in (days, closes))
    x = x - origins[:, None]
    y = y - origin_closes[:, None]
    mean_x = x.mean(axis=1, keepdims=True)
    slopes = ((x - mean_x) * y).sum(axis=1, keepdims=True) / ((x - mean_x) ** 2).sum(
        axis=1, keepdims=True
    )
    volatility = np.median(
        sliding_window_view(np.abs(closes[1:] / closes[:-1] - 1), lookback - 1), axis=1
    )
    targets = (origins[:, None] + horizons).ravel()
    target_idx = days[:-1].searchsorted(targets)
    return {
        "trade_date": origins.repeat(len(horizons)),
        "horizon_days": np.tile(horizons, len(origins)),
        "close": origin_closes.repeat(len(horizons)),
        "swing": (origin_closes * np.maximum(volatility, MIN_VOLATILITY)).repeat(
            len(horizons)
        ),
        "projected_close": (
            (origin_closes + y.mean(axis=1))[:, None] + slopes * (horizons - mean_x)
        ).ravel(),
        "actual_close": np.where(
            days[target_idx] == targets, closes[target_idx], np.nan
        ),
    }
