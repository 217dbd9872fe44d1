from datetime import date, datetime, timedelta
from itertools import combinations, groupby, pairwise
from math import log
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.models.regimes import (
    find_optimal_breakpoints,
    find_optimal_segmentations,
    find_regimes,
    project_current_regimes,
    compute_regime_paths,
)
from candlemill.operators.projection import project_prices
from candlemill.queries.forecasting import price_regimes, regime_penalty_paths
from candlemill.schemas import BARS
from tests import brute_force
from tests.support import assert_same_rows, bar, make_dataframe, collect_rows


def compute_segmentation_cost(
    values: np.ndarray, breakpoints, segment_penalty: float
) -> float:
    return sum(
        (end - start) * log(values[start:end].var() + 1e-6) + segment_penalty
        for start, end in pairwise(breakpoints)
    )


def brute_force_min_cost(
    values: np.ndarray, min_size: int, segment_penalty: float
) -> float:
    """Return the minimum segmentation cost by trying every start for every end, without pruning."""
    min_costs = np.append(0, np.full(len(values), np.inf))
    for end in range(min_size, len(values) + 1):
        reversed_values = values[end - 1 :: -1]
        lengths = np.arange(1, end + 1)
        variances = (
            np.cumsum(reversed_values**2) / lengths
            - (np.cumsum(reversed_values) / lengths) ** 2
        )
        min_costs[end] = (
            min_costs[end - 1 :: -1] + lengths * np.log(variances + 1e-6)
        )[min_size - 1 :].min() + segment_penalty
    return min_costs[-1]


def history(code: str, returns) -> list[tuple]:
    closes = 100 * np.cumprod(np.append(1, 1 + np.asarray(returns)))
    return [
        bar(code, datetime(2024, 1, 1, 9) + timedelta(day), close)
        for day, close in enumerate(closes)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 0, 0.001, 0.01, -0.02, 0.2]), min_size=3, max_size=11),
    st.integers(1, 3),
    st.sampled_from([0, 1, 8]),
)
def test_breakpoints_minimize_cost_over_all_segmentations(
    values, min_size, segment_penalty
):
    values, positions = np.array(values, float), range(1, len(values))
    segmentations = [
        (0, *inner, len(values))
        for count in range(len(values))
        for inner in combinations(positions, count)
    ]
    valid = [
        breakpoints
        for breakpoints in segmentations
        if all(end - start >= min_size for start, end in pairwise(breakpoints))
    ]
    actual = tuple(find_optimal_breakpoints(values, min_size, segment_penalty))
    assert actual in valid
    assert compute_segmentation_cost(values, actual, segment_penalty) == pytest.approx(
        min(
            compute_segmentation_cost(values, breakpoints, segment_penalty)
            for breakpoints in valid
        ),
        abs=1e-7,
    )


def test_regime_cost_matches_unpruned_search_for_every_stock(spark, dataset):
    actual = sorted(collect_rows(price_regimes(spark, dataset)))
    eligible_returns = {
        code: entries
        for code, entries in brute_force.returns(dataset).items()
        if len(entries) >= 20
    }
    assert {row[0] for row in actual} == eligible_returns.keys() and len(actual) > len(
        eligible_returns
    )
    for code, entries in eligible_returns.items():
        days, values, stock_rows = (
            list(entries),
            np.array(list(entries.values())),
            [row for row in actual if row[0] == code],
        )
        breakpoints, segment_penalty = np.cumsum(
            [0, *(row[4] for row in stock_rows)]
        ).tolist(), 3 * log(len(values))
        assert breakpoints[-1] == len(values) and min(np.diff(breakpoints)) >= 20
        assert compute_segmentation_cost(
            values, breakpoints, segment_penalty
        ) == pytest.approx(
            brute_force_min_cost(values, 20, segment_penalty), rel=0, abs=1e-7
        )
        expected = [
            (
                code,
                regime_no,
                days[start],
                days[end - 1],
                end - start,
                values[start:end].mean(),
                values[start:end].std(),
            )
            for regime_no, (start, end) in enumerate(pairwise(breakpoints), start=1)
        ]
        assert_same_rows(stock_rows, expected)


def test_detects_known_change_point_and_projects_from_it(spark):
    rows = history(
        "A", [0.05, -0.05] * 50 + [0.011, 0.009] * 20 + [0.2] * 30
    ) + history("SHORT", [0.01] * 19)
    stocks_df = make_dataframe(spark, rows, BARS)
    as_of = rows[140][1].date()
    assert_same_rows(
        find_regimes(stocks_df).select("regime_no", "return_count"),
        [(1, 100), (2, 40), (3, 30)],
    )
    projected_df = project_current_regimes(stocks_df, as_of)
    assert {row.since for row in projected_df.collect()} == {
        date(2024, 1, 1) + timedelta(101)
    }
    assert_same_rows(
        projected_df.drop("since"),
        project_prices(make_dataframe(spark, rows[101:141], BARS), as_of),
    )


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.sampled_from([0, 0.001, 0.01, -0.02, 0.05, 0.2]), min_size=2, max_size=40
    ),
    st.integers(1, 2),
)
def test_penalty_path_contains_optimal_segmentation_for_every_penalty(values, min_size):
    values = np.array(values, float)
    path = find_optimal_segmentations(values, min_size, 0.5, 30)
    assert all(finer.parts > coarser.parts for finer, coarser in pairwise(path))
    for segment_penalty in np.geomspace(0.5, 30, 12):
        min_cost = min(
            compute_segmentation_cost(values, segmentation.cuts, segment_penalty)
            for segmentation in path
        )
        assert min_cost == pytest.approx(
            brute_force_min_cost(values, min_size, segment_penalty), abs=1e-6
        )


def test_penalty_path_covers_full_range_and_is_optimal_at_interval_bounds(
    spark, dataset
):
    """The minimum cost is concave in the penalty, so a segmentation optimal at two penalties is optimal between them."""
    actual = sorted(collect_rows(regime_penalty_paths(spark, dataset)), reverse=True)
    returns = brute_force.returns(dataset)
    assert {row[0] for row in actual} == {
        code for code, entries in returns.items() if len(entries) >= 20
    }
    for code, rows in groupby(actual, itemgetter(0)):
        _, counts, lower_bounds, upper_bounds, fit_costs, _ = zip(*rows)
        values = np.array(list(returns[code].values()))
        assert (
            (*lower_bounds, 12)
            == (1.5, *upper_bounds)
            == tuple(sorted((1.5, *upper_bounds)))
        )
        for count, fit_cost, penalty in [
            (counts[0], fit_costs[0], 1.5),
            *zip(counts, fit_costs, upper_bounds),
        ]:
            segment_penalty = penalty * log(len(values))
            assert fit_cost + count * segment_penalty == pytest.approx(
                brute_force_min_cost(values, 20, segment_penalty), rel=0, abs=1e-6
            )


def test_higher_penalty_drops_weak_change_point_and_keeps_strong_one(spark):
    stocks_df = make_dataframe(
        spark,
        history("A", [0.1, -0.1] * 30 + [0.01, -0.01] * 30 + [0.02, -0.02] * 30),
        BARS,
    )
    path_df = compute_regime_paths(stocks_df).selectExpr(
        "regimes", "datediff(current_since, DATE '2024-01-01')"
    )
    assert_same_rows(path_df, [(3, 121), (2, 61)])
