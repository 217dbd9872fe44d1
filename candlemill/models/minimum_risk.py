"""Long-only minimum-variance portfolio optimisation.

Given a vector a of centred, scaled returns and an idiosyncratic variance d for each stock, the portfolio variance for
weights w is |sum(w a)|^2 + sum(d w^2). The full covariance matrix is never built. The dual has one variable per date:

    minimise |y|^2 + sum(max(0, 1 - a @ y)^2 / d),   with weights proportional to max(0, 1 - a @ y) / d.

Newton's method solves it in a few passes, each aggregating a date-by-date matrix on the executors. The reciprocal of
the dual objective is a lower bound on any portfolio's variance, so the duality gap bounds the error of the solution.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, explode, lit, size

from candlemill.conventions import DateRange, up_to
from candlemill.functions.numbers import elementwise_sum
from candlemill.operators.series import (
    flatten_series,
    pack_series,
    compute_plausible_returns,
)
from candlemill.session import ship_library
from candlemill.sources.files import materialize

_MATMUL_BATCH_SIZE = 2048
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class _DualPoint:
    """A vector ``y`` of dual variables, one per date in ``days``."""

    days: np.ndarray
    shrinkage: float
    y: np.ndarray

    def holdings(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each stock's centred, scaled return vector a, its variance and its unnormalised weight."""
        row_indices, days, values = flatten_series(batch)
        returns = np.zeros((len(batch), len(self.days)))
        returns[row_indices, np.searchsorted(self.days, days)] = values
        variances = returns.var(axis=1)
        scaled = (returns - returns.mean(axis=1, keepdims=True)) * np.sqrt(
            (1 - self.shrinkage) / len(self.days)
        )
        return (
            scaled,
            variances,
            np.maximum(1 - scaled @ self.y, 0) / (self.shrinkage * variances),
        )


@dataclass(frozen=True)
class _ActiveSetStats:
    """Sums of a a^T / d, w a, d w^2 and w at a dual point, over the active set (stocks with positive weight)."""

    point: _DualPoint
    curvature: np.ndarray
    swings: np.ndarray
    own_risk: float
    invested: float

    @property
    def dual(self) -> float:
        return self.point.y @ self.point.y + self.own_risk

    @property
    def risk(self) -> float:
        return (
            (self.swings @ self.swings + self.own_risk) / self.invested**2
            if self.invested
            else np.inf
        )

    def newton_step(self) -> np.ndarray:
        return np.linalg.solve(
            self.curvature + np.eye(len(self.swings)), self.swings - self.point.y
        )


def compute_min_variance_weights(
    stocks: DataFrame,
    codes: DataFrame,
    period: DateRange,
    min_returns: int = 120,
    shrinkage: float = 0.1,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return the ``variance`` and portfolio ``weight`` of each eligible stock in ``codes``.

    A stock needs at least ``min_returns`` returns in ``period``, not all equal. Missing returns are filled with 0 on
    dates where another stock has one. ``risk``, identical in every row, is the portfolio's daily variance with the
    covariance shrunk towards its diagonal by ``shrinkage`` to avoid overfitting to spurious correlations. It exceeds
    the true minimum by a relative error of at most ``tolerance``.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError(f"shrinkage must be above 0 and at most 1, not {shrinkage}")
    ship_library(stocks.sparkSession)
    returns_df = compute_plausible_returns(
        stocks.filter(up_to("datetime", period.end))
    ).filter(col("trade_date") >= period.start)
    packed_df = pack_series(returns_df, "daily_return").join(
        codes.select("code"), "code", "left_semi"
    )
    packed_df = packed_df.filter(
        (size("days") >= min_returns) & (array_min("values") < array_max("values"))
    )
    packed_df = materialize(packed_df, "returns")
    days = np.sort(packed_df.select(explode("days")).distinct().toArrow()[0].to_numpy())
    schema = "code string, variance double, weight double"
    if not len(days):
        return stocks.sparkSession.createDataFrame([], f"{schema}, risk double")
    solution = _run_damped_newton(
        packed_df, _DualPoint(days, shrinkage, np.zeros(len(days))), tolerance
    )
    point = solution.point
    total_weight = solution.invested

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            _, variances, weights = point.holdings(block)
            yield pa.record_batch(
                {
                    "code": block["code"],
                    "variance": variances,
                    "weight": weights / total_weight,
                }
            )

    return packed_df.mapInArrow(compute_weights, schema).withColumn(
        "risk", lit(float(solution.risk))
    )


def _run_damped_newton(
    packed_df: DataFrame, initial_point: _DualPoint, tolerance: float
) -> _ActiveSetStats:
    """Solve the dual with Newton's method, backtracking when a full step adds too many stocks to the active set."""
    best = _compute_active_set_stats(packed_df, initial_point)
    step = best.newton_step()
    for _ in range(_MAX_ITERATIONS):
        trial = _compute_active_set_stats(
            packed_df, replace(best.point, y=best.point.y + step)
        )
        if trial.risk * min(trial.dual, best.dual) <= 1 + tolerance:
            return trial
        expected_decrease = step @ (best.swings - best.point.y)
        if trial.dual <= best.dual - 1e-4 * expected_decrease:
            best, step = trial, trial.newton_step()
        else:
            step *= max(
                expected_decrease / (trial.dual - best.dual + 2 * expected_decrease),
                0.1,
            )
    raise ArithmeticError(
        f"the risk did not come within {tolerance} of its bound in {_MAX_ITERATIONS} passes"
    )


def _compute_active_set_stats(
    packed_df: DataFrame, point: _DualPoint
) -> _ActiveSetStats:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(point.y) + 2,) * 2)
        for block in _blocks(batches):
            scaled, variances, weights = point.holdings(block)
            idio_var = point.shrinkage * variances
            active_rows = (
                np.column_stack([scaled, weights * idio_var, np.ones(len(idio_var))])
                / np.sqrt(idio_var)[:, None]
            )[weights > 0]
            gram += active_rows.T @ active_rows
        yield pa.record_batch({"row": np.arange(len(gram)), "cells": list(gram)})

    partial_sums_df = packed_df.mapInArrow(
        compute_partial_gram, "row bigint, cells array<double>"
    )
    gram_rows = (
        partial_sums_df.groupBy("row")
        .agg(elementwise_sum("cells").alias("cells"))
        .toArrow()
    )
    sums = np.stack(gram_rows.sort_by("row")["cells"].to_numpy())
    return _ActiveSetStats(
        point, sums[:-2, :-2], sums[:-2, -2], sums[-2, -2], sums[-2, -1]
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, _MATMUL_BATCH_SIZE)
            for offset in range(0, len(batch), _MATMUL_BATCH_SIZE)
        )
