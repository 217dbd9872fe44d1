"""Backtest of the trend projection at historical month ends."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from candlemill.operators.series import get_daily_closes, map_series, pack_series


def backtest_trends(
    stocks: DataFrame,
    lookbacks: Sequence[int] = (20, 60, 250),
    horizons: Sequence[int] = (1, 5, 20),
) -> DataFrame:
    """Return the mean relative error of the trend and naive (no-change) forecasts per code, lookback and horizon.

    Lookbacks and horizons are measured in observations. Combinations with no trials are omitted.
    """
    if min(lookbacks) < 2 or min(horizons) < 1:
        raise ValueError("a look-back needs two entries and a horizon one")
    schema = "lookback int, steps_ahead int, trials bigint, trend double, naive double"
    totals = map_series(
        pack_series(get_daily_closes(stocks), "close"),
        partial(_backtest_series, lookbacks, horizons),
        schema,
    )
    return totals.filter("trials > 0").selectExpr(
        "code",
        "lookback",
        "steps_ahead",
        "trials",
        "trend / trials AS trend_error",
        "naive / trials AS naive_error",
    )


def _backtest_series(
    lookbacks: Sequence[int],
    horizons: Sequence[int],
    days: np.ndarray,
    closes: np.ndarray,
) -> dict[str, tuple]:
    months = days.astype("datetime64[D]").astype("datetime64[M]")
    month_ends = np.flatnonzero(months[:-1] != months[1:])
    totals = []
    for lookback in lookbacks:
        origins = month_ends[month_ends >= lookback - 1]
        window_idx = origins[:, None] - np.arange(lookback)
        mean_day = days[window_idx].mean(axis=1)
        mean_close = closes[window_idx].mean(axis=1)
        x = days[window_idx] - mean_day[:, None]
        y = closes[window_idx] - mean_close[:, None]
        slope = (x * y).sum(axis=1) / (x * x).sum(axis=1)
        for horizon in horizons:
            has_target = origins + horizon < len(days)
            target = origins[has_target] + horizon
            trend = mean_close[has_target] + slope[has_target] * (
                days[target] - mean_day[has_target]
            )
            errors = [
                np.abs(forecast / closes[target] - 1).sum()
                for forecast in (trend, closes[target - horizon])
            ]
            totals.append((lookback, horizon, len(target), *errors))
    return dict(
        zip(("lookback", "steps_ahead", "trials", "trend", "naive"), zip(*totals))
    )
