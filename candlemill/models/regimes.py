"""Change point detection that segments a stock's history into regimes of constant drift and volatility.

Globally optimal breakpoints are found by pruned dynamic programming (PELT: Killick, Fearnhead and Eckley, 2012).
Series length is bounded by the calendar, so each series fits in one row and is cheap to process.

The optimal number of breakpoints depends on the penalty. :func:`compute_regime_paths` solves for every penalty in a
range (CROPS: Haynes, Eckley and Fearnhead, 2017), which shows how sensitive each breakpoint is to that choice.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from candlemill.conventions import DAYS_AHEAD, up_to
from candlemill.operators.projection import project_prices
from candlemill.operators.series import (
    get_daily_closes,
    map_series,
    pack_series,
    compute_plausible_returns,
)
from candlemill.sources.files import materialize

# Added to every variance so that a constant price does not produce an infinitely good fit.
VARIANCE_FLOOR = 1e-6

_REGIME_FIELDS = "regime_no int, first_date date, last_date date, return_count int, mean_return double, volatility double"
_PATH_FIELDS = "regimes int, penalty_from double, penalty_to double, fit double, current_since date"
# Cost differences below this are treated as floating-point error.
_COST_TOLERANCE = 1e-7


class Segmentation(NamedTuple):
    """A series split into ``parts`` segments at the breakpoints ``cuts``, with unpenalised cost ``fit``."""

    parts: int
    fit: float
    cuts: np.ndarray

    def break_even(self, coarser: Segmentation) -> float:
        """Return the per-segment penalty at which this segmentation and ``coarser`` have the same total cost."""
        return (coarser.fit - self.fit) / (self.parts - coarser.parts)


def find_regimes(
    stocks: DataFrame, min_returns: int = 20, penalty: float = 3.0
) -> DataFrame:
    """Return each code's regimes, numbered from 1, with their dates and the count, mean and volatility of returns.

    For a code with N plausible returns, a regime of n returns with variance v costs
    n ln(v + ``VARIANCE_FLOOR``) + ``penalty`` ln N, and the total cost is minimised. Each regime has at least
    ``min_returns`` returns; codes with fewer produce no rows.
    """
    return map_series(
        _pack_return_series(stocks, min_returns),
        partial(_describe_regimes, min_returns, penalty),
        _REGIME_FIELDS,
    )


def compute_regime_paths(
    stocks: DataFrame,
    penalties: tuple[float, float] = (1.5, 12.0),
    min_returns: int = 20,
) -> DataFrame:
    """Return the number of ``regimes`` that :func:`find_regimes` finds for each code and penalty interval.

    A code's intervals, ``penalty_from`` to ``penalty_to``, cover the range ``penalties`` without gaps. ``fit`` is
    the unpenalised cost, and ``current_since`` is the start date of the latest regime.
    """
    if not 0 < penalties[0] < penalties[1]:
        raise ValueError(f"penalties must be positive and rising, not {penalties}")
    packed_df = _pack_return_series(stocks, min_returns)
    return map_series(
        packed_df, partial(_describe_path, min_returns, penalties), _PATH_FIELDS
    )


def project_current_regimes(
    stocks: DataFrame, as_of: date, days: int = DAYS_AHEAD
) -> DataFrame:
    """Project each code's trend using only the daily closes of its current regime, which starts on ``since``."""
    history_df = stocks.filter(up_to("datetime", as_of))
    regime_starts_df = materialize(
        find_regimes(history_df)
        .groupBy("code")
        .agg(F.max("first_date").alias("since")),
        "regimes",
    )
    current_regime_df = (
        get_daily_closes(history_df)
        .join(regime_starts_df, "code")
        .filter("trade_date >= since")
    )
    bars_df = current_regime_df.withColumn(
        "datetime", col("trade_date").cast("timestamp_ntz")
    )
    return regime_starts_df.join(project_prices(bars_df, as_of, days), "code")


def find_optimal_breakpoints(
    values: np.ndarray, min_size: int, penalty: float
) -> np.ndarray:
    """Return the breakpoints, including 0 and ``len(values)``, that minimise fit cost plus ``penalty`` per segment.

    The optimal cost at an end index depends only on indices at least ``min_size`` earlier, so ends are processed in
    batches of that size. Splitting a segment never worsens its fit. A candidate start whose penalised cost exceeds the
    optimum at some end by more than ``penalty`` can therefore be pruned once a segment can begin at that end instead.
    """
    num_values = len(values)
    centred = values - values.mean()
    cumsum, cumsum_sq = (np.append(0, np.cumsum(centred**power)) for power in (1, 2))
    min_costs = np.zeros(num_values + 1)
    backpointers = np.zeros(num_values + 1, int)
    starts = np.zeros(1, int)
    prune_at = np.full(num_values + 1, np.inf)
    for first_end in range(min_size, num_values + 1, min_size):
        ends = np.arange(first_end, min(first_end + min_size, num_values + 1))
        starts = starts[prune_at[starts] > first_end]
        lengths = ends[:, None] - starts
        means = (cumsum[ends, None] - cumsum[starts]) / lengths
        variances = (cumsum_sq[ends, None] - cumsum_sq[starts]) / lengths - means**2
        costs = min_costs[starts] + lengths * np.log(
            np.maximum(variances, 0) + VARIANCE_FLOOR
        )
        best_indices = np.where(lengths < min_size, np.inf, costs).argmin(axis=1)
        min_costs[ends], backpointers[ends] = (
            costs[np.arange(len(ends)), best_indices] + penalty,
            starts[best_indices],
        )
        dominated_starts = starts[(costs > min_costs[ends, None]).any(axis=0)]
        prune_at[dominated_starts] = np.minimum(
            prune_at[dominated_starts], ends[-1] + min_size
        )
        starts = np.append(starts, ends)
    breakpoints = [num_values]
    while breakpoints[-1]:
        breakpoints.append(backpointers[breakpoints[-1]])
    return np.array(breakpoints[::-1])


def find_optimal_segmentations(
    values: np.ndarray, min_size: int, min_penalty: float, max_penalty: float
) -> list[Segmentation]:
    """Return every segmentation that is optimal for some penalty in the range, from finest to coarsest.

    A segmentation's cost is linear in the penalty. If any improves on two known ones between their penalties, it does
    so where their cost lines intersect. Finding them all therefore takes about two searches per segmentation.
    """

    def run_pelt(penalty: float) -> Segmentation:
        breakpoints = find_optimal_breakpoints(values, min_size, penalty)
        costs = [
            len(segment) * np.log(segment.var() + VARIANCE_FLOOR)
            for segment in np.split(values, breakpoints[1:-1])
        ]
        return Segmentation(len(costs), float(sum(costs)), breakpoints)

    segmentations = [run_pelt(min_penalty)]
    pending = [run_pelt(max_penalty)]
    while pending:
        finer, coarser = segmentations[-1], pending.pop()
        if finer.parts > coarser.parts + 1:
            penalty = finer.break_even(coarser)
            candidate = run_pelt(penalty)
            cost_reduction = (
                finer.fit - candidate.fit + penalty * (finer.parts - candidate.parts)
            )
            if (
                coarser.parts < candidate.parts < finer.parts
                and cost_reduction > _COST_TOLERANCE
            ):
                pending += [coarser, candidate]
                continue
        if coarser.parts < finer.parts:
            segmentations.append(coarser)
    return segmentations


def _pack_return_series(stocks: DataFrame, min_returns: int) -> DataFrame:
    if min_returns < 1:
        raise ValueError(f"min_returns must be at least 1, not {min_returns}")
    return pack_series(compute_plausible_returns(stocks), "daily_return").filter(
        size("days") >= min_returns
    )


def _describe_path(
    min_returns: int,
    penalties: tuple[float, float],
    days: np.ndarray,
    returns: np.ndarray,
) -> dict:
    (min_penalty, max_penalty), log_n = penalties, np.log(len(returns))
    path = find_optimal_segmentations(
        returns, min_returns, min_penalty * log_n, max_penalty * log_n
    )
    thresholds = [
        finer.break_even(coarser) / log_n for finer, coarser in pairwise(path)
    ]
    return {
        "regimes": [segmentation.parts for segmentation in path],
        "penalty_from": np.append(min_penalty, thresholds),
        "penalty_to": np.append(thresholds, max_penalty),
        "fit": [segmentation.fit for segmentation in path],
        "current_since": days[[segmentation.cuts[-2] for segmentation in path]],
    }


def _describe_regimes(
    min_returns: int, penalty: float, days: np.ndarray, returns: np.ndarray
) -> dict:
    breakpoints = find_optimal_breakpoints(
        returns, min_returns, penalty * np.log(len(returns))
    )
    regimes = np.split(returns, breakpoints[1:-1])
    return {
        "regime_no": np.arange(1, len(breakpoints)),
        "first_date": days[breakpoints[:-1]],
        "last_date": days[breakpoints[1:] - 1],
        "return_count": np.diff(breakpoints),
        "mean_return": [regime.mean() for regime in regimes],
        "volatility": [regime.std() for regime in regimes],
    }
