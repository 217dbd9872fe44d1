"""Monte Carlo price simulation that bootstraps each stock's historical returns."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from candlemill.operators.series import (
    MAX_PLAUSIBLE_RETURN,
    get_daily_closes,
    map_series,
    pack_series,
)

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def simulate_price_quantiles(
    stocks: DataFrame,
    steps: int = 20,
    fall: float = 0.1,
    min_returns: int = 60,
    paths: int = 5000,
) -> DataFrame:
    """Simulate price quantiles and ``fall_probability`` for each code and ``step``.

    ``fall_probability`` is the chance of having dropped more than the fraction ``fall`` below the last close by that
    step. Each path compounds the last close with independently sampled plausible returns. With the default number of
    paths, probability estimates have a standard error of at most 0.007. Sampling is seeded for reproducibility.
    Codes with fewer than ``min_returns`` returns produce no rows.
    """
    schema = "step int, last_close double, p05 double, p50 double, p95 double, fall_probability double"
    packed_df = pack_series(get_daily_closes(stocks), "close")
    return map_series(
        packed_df, partial(_simulate_paths, steps, fall, min_returns, paths), schema
    )


def _simulate_paths(
    steps: int,
    fall: float,
    min_returns: int,
    paths: int,
    days: np.ndarray,
    closes: np.ndarray,
) -> dict:
    returns = closes[1:] / closes[:-1] - 1
    returns = returns[np.abs(returns) <= MAX_PLAUSIBLE_RETURN]
    steps = steps if len(returns) >= min_returns else 0
    sampled_returns = np.random.default_rng(closes.view(np.uint32)).choice(
        returns, (steps, paths)
    )
    prices = closes[-1] * np.cumprod(1 + sampled_returns, axis=0)
    threshold_breached = np.logical_or.accumulate(
        prices < (1 - fall) * closes[-1], axis=0
    )
    prices.sort(axis=1)
    return {
        name: prices.take(int(quantile * paths), axis=1)
        for name, quantile in _QUANTILES.items()
    } | {
        "step": np.arange(1, steps + 1),
        "last_close": np.full(steps, closes[-1]),
        "fall_probability": threshold_breached.mean(axis=1),
    }
