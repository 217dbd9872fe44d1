"""Holt's linear exponential smoothing, with parameters tuned per stock by grid search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence, size

from candlemill.conventions import DAYS_AHEAD
from candlemill.operators.projection import validate_days_ahead
from candlemill.operators.series import get_daily_closes, flatten_series, pack_series
from candlemill.session import ship_library

_TUNED_SCHEMA = (
    "code string, alpha double, beta double, rmse double, level double, trend double"
)
_TIE_TOLERANCE = 1e-9


def forecast_with_smoothing(
    stocks: DataFrame,
    steps: int = DAYS_AHEAD,
    alphas: Sequence[float] = (0.2, 0.4, 0.6, 0.8, 1.0),
    betas: Sequence[float] = (0.0, 0.01, 0.05, 0.2),
    min_closes: int = 20,
) -> DataFrame:
    """Forecast each code's next ``steps`` closes, using the parameters with the lowest one-step-ahead RMSE.

    Ties are broken by the smallest alpha, then the smallest beta.
    """
    validate_days_ahead(steps)
    ship_library(stocks.sparkSession)
    grid = np.array(sorted(product(alphas, betas)), dtype=float)
    series = pack_series(get_daily_closes(stocks), "close").filter(
        size("days") >= max(min_closes, 2)
    )
    tuned = series.mapInArrow(partial(_run_grid_search, grid), _TUNED_SCHEMA)
    with_steps = tuned.withColumn("step", explode(sequence(lit(1), lit(steps))))
    return with_steps.selectExpr(
        "code", "step", "alpha", "beta", "rmse", "level + step * trend AS forecast"
    )


def _run_grid_search(
    grid: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each code's best fit in one pass per batch, vectorised over codes (rows) and parameter pairs (columns)."""
    alpha, beta = grid.T
    for batch in filter(len, batches):
        row_indices, _, closes = flatten_series(batch)
        lengths = np.bincount(row_indices)[:, None]
        offsets = np.cumsum(lengths, axis=0) - lengths
        level = np.repeat(closes[offsets], len(grid), axis=1)
        trend = np.zeros_like(level)
        sse = np.zeros_like(level)
        for step in range(1, lengths.max()):
            is_active = step < lengths
            prediction = level + trend * is_active
            error = (closes[offsets + step * is_active] - prediction) * is_active
            level = prediction + alpha * error
            trend += alpha * beta * error
            sse += error * error
        rmse = np.sqrt(sse / (lengths - 1))
        best_idx = np.argmax(
            rmse <= rmse.min(axis=1, keepdims=True) + _TIE_TOLERANCE, axis=1
        )
        best_cells = np.arange(len(batch)), best_idx
        best_params = {
            "code": batch["code"],
            "alpha": alpha[best_idx],
            "beta": beta[best_idx],
        }
        yield pa.record_batch(
            best_params
            | {
                "rmse": rmse[best_cells],
                "level": level[best_cells],
                "trend": trend[best_cells],
            }
        )
