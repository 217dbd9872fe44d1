"""Per-stock linear trends fitted with Huber loss to limit the influence of outliers."""

from __future__ import annotations

from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from candlemill.conventions import DAYS_AHEAD, up_to
from candlemill.operators.series import get_daily_closes, map_series, pack_series

_RELATIVE_GAP = 1e-8
_ABSOLUTE_GAP = 1e-10


def fit_robust_trends(
    stocks: DataFrame,
    as_of: date,
    days: int = DAYS_AHEAD,
    min_closes: int = 20,
    bend: float = 0.05,
) -> DataFrame:
    """Fit a trend line to each code's closes up to ``as_of`` and project it ``days`` days ahead.

    The loss is quadratic for residuals up to ``bend`` times the code's median close, and linear beyond that.
    """
    packed_df = pack_series(
        get_daily_closes(stocks.filter(up_to("datetime", as_of))), "close"
    )
    fit_fn = partial(_fit_line, (as_of - date(1970, 1, 1)).days, bend)
    schema = "closes bigint, intercept double, slope double, loss double"
    trends_df = map_series(
        packed_df.filter(size("days") >= max(min_closes, 2)), fit_fn, schema
    )
    return trends_df.withColumn(
        "projected_close", col("intercept") + days * col("slope")
    )


def _fit_line(
    origin: int, bend: float, days: np.ndarray, closes: np.ndarray
) -> dict[str, list]:
    x = (days - origin).astype(float)
    design = np.column_stack([np.ones_like(x), (x - x.mean()) / x.std()])
    (centred_intercept, scaled_slope), loss = _minimise_huber(
        design, closes, bend * np.median(closes)
    )
    slope = scaled_slope / x.std()
    return {
        "closes": [len(closes)],
        "intercept": [centred_intercept - slope * x.mean()],
        "slope": [slope],
        "loss": [loss],
    }


def _minimise_huber(
    design: np.ndarray, y: np.ndarray, delta: float
) -> tuple[np.ndarray, float]:
    """Minimise the Huber loss with damped Newton steps until the duality gap is within tolerance.

    At full damping this is an iteratively reweighted least squares (IRLS) step, which always reduces the loss.
    """
    coefficients = np.array([np.median(y), 0.0])
    damping = 1.0
    residuals = y - design @ coefficients
    loss = _huber_loss(residuals, delta)
    while True:
        clipped_residuals = np.clip(residuals, -delta, delta)
        magnitudes = np.maximum(np.abs(residuals), delta)
        weights = np.where(magnitudes > delta, damping * delta / magnitudes, 1.0)
        step = np.linalg.lstsq(
            (design.T * weights) @ design, design.T @ clipped_residuals
        )[0]
        fitted_change = design @ step

        dual = clipped_residuals - weights * fitted_change
        dual *= delta / max(delta, np.abs(dual).max())
        if (
            loss - (dual @ residuals - dual @ dual / 2)
            <= _RELATIVE_GAP * loss + _ABSOLUTE_GAP
        ):
            return coefficients, loss

        trial_loss = _huber_loss(residuals - fitted_change, delta)
        if trial_loss < loss:
            coefficients = coefficients + step
            residuals = residuals - fitted_change
            loss = trial_loss
            damping = max(damping / 8, 1e-9)
        elif damping < 1:
            damping = min(1.0, damping * 16)
        else:
            return coefficients, loss


def _huber_loss(residuals: np.ndarray, delta: float) -> float:
    clipped_residuals = np.clip(residuals, -delta, delta)
    return clipped_residuals @ (residuals - clipped_residuals / 2)
