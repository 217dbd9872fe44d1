"""Compare the per-stock recursive indicators and model fits with simple reference implementations."""

from datetime import date
from itertools import accumulate, pairwise, product
from math import sqrt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.models.robust_trend import _fit_line
from candlemill.models.risk import simulate_price_quantiles
from candlemill.operators.lookup import get_price_history
from candlemill.operators.projection import build_chart_points, project_prices
from candlemill.queries import analytics, forecasting
from candlemill.queries.common import CHART_DATE
from candlemill.schemas import BARS
from tests import brute_force
from tests.support import assert_same_rows, bar, make_dataframe, collect_rows


def exponential_moving_average(values, alpha):
    return list(
        accumulate(values, lambda acc, value: alpha * value + (1 - alpha) * acc)
    )


def huber_loss(residuals, delta):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= delta,
        abs_residuals**2 / 2,
        delta * (abs_residuals - delta / 2),
    ).sum()


def reference_min_huber_loss(x, y, delta):
    """Return the minimum Huber loss, using nested bisection on its derivatives for the slope and intercept."""

    def find_root(decreasing_fn, low, high):
        for _ in range(60):
            mid = (low + high) / 2
            low, high = (mid, high) if decreasing_fn(mid) > 0 else (low, mid)
        return low

    def compute_residuals(slope):
        detrended = y - slope * (x - x.mean())
        return detrended - find_root(
            lambda intercept: np.clip(detrended - intercept, -delta, delta).sum(),
            detrended.min(),
            detrended.max(),
        )

    slope = find_root(
        lambda slope: np.clip(compute_residuals(slope), -delta, delta) @ (x - x.mean()),
        -y.max(),
        y.max(),
    )
    return huber_loss(compute_residuals(slope), delta)


def test_projection_extrapolates_linear_trend(spark):
    rows = [
        bar("UP", f"2025-02-{day} 09:00:00", close)
        for day, close in ((26, 10), (27, 12), (28, 14))
    ]
    stocks = make_dataframe(
        spark,
        [
            *rows,
            bar("UP", "2025-03-01 00:00:00", 999),
            bar("ONE", "2025-01-06 09:00:00", 5),
        ],
        BARS,
    )
    assert_same_rows(
        project_prices(stocks, CHART_DATE, days=2).drop("step"),
        [
            ("UP", date(2025, 3, 1), 16.0, 0.0),
            ("UP", date(2025, 3, 2), 18.0, 0.0),
            ("ONE", date(2025, 3, 1), 5.0, None),
            ("ONE", date(2025, 3, 2), 5.0, None),
        ],
    )
    assert (
        build_chart_points(
            stocks, ["UP", "UP", "' OR '1'='1"], CHART_DATE, days=2
        ).count()
        == 5
    )
    assert collect_rows(get_price_history(stocks, "UP"))[:3] == rows
    assert (
        get_price_history(stocks, ["unknown"]).count()
        == get_price_history(stocks, []).count()
        == 0
    )
    with pytest.raises(ValueError, match="at least 1"):
        build_chart_points(stocks, ["UP"], CHART_DATE, days=0)


def test_exact_fit_has_zero_standard_error_at_long_horizons(spark):
    days = (7, 7, 8, 8, 8, 10, 11)
    rows = [
        bar(f"{n}", f"2022-03-{day:02d} 09:00:00", 90_000 + 350 * day)
        for n in range(3, 8)
        for day in days[:n]
    ]
    errors = project_prices(
        make_dataframe(spark, rows, BARS), CHART_DATE, days=1
    ).select("standard_error")
    assert_same_rows(errors, [(0.0,)] * 5, tolerance=1e-5)


def test_near_exact_fit_preserves_small_standard_error(spark):
    histories = {
        "THREE": [10_000, 20_000, 30_000.1],
        "LONG": [1000 + 10 * n + 0.01 * (-1) ** n for n in range(750)],
    }
    rows = [
        bar(code, f"{date.fromordinal(CHART_DATE.toordinal() - days_ago)} 09:00", close)
        for code, closes in histories.items()
        for days_ago, close in enumerate(reversed(closes))
    ]
    errors = project_prices(
        make_dataframe(spark, rows, BARS), CHART_DATE, days=1
    ).select("code", "standard_error")
    assert_same_rows(errors, [("THREE", 0.074536), ("LONG", 0.01004)], tolerance=1e-5)


def test_simulated_quantiles_match_binomial_walk_and_are_deterministic(spark):
    def make_history(code: str, closes: list[float]) -> list[tuple]:
        return [
            bar(code, f"{date.fromordinal(738_000 + day)} 09:00", close)
            for day, close in enumerate(closes)
        ]

    stocks = make_dataframe(
        spark,
        make_history("A", [1, *[80, 100] * 30, 80])
        + make_history("SHORT", [1, *[80, 100] * 30]),
        BARS,
    )
    quantiles = sorted(collect_rows(simulate_price_quantiles(stocks)))
    assert [row[:3] for row in quantiles] == [
        ("A", step, 80.0) for step in range(1, 21)
    ]
    assert quantiles[1][3:6] == pytest.approx((80 * 0.8**2, 80, 80 * 1.25**2))
    assert quantiles[5][3:6] == pytest.approx((80 * 0.8**4, 80, 80 * 1.25**4))
    assert [row[6] for row in quantiles[:5]] == pytest.approx(
        [1 / 2, 1 / 2, 5 / 8, 5 / 8, 11 / 16], abs=0.025
    )
    assert (
        sorted(collect_rows(simulate_price_quantiles(stocks.repartition(3))))
        == quantiles
    )


def test_smoothed_indicators(spark, dataset):
    expected = []
    for code, closes_by_date in brute_force.series(dataset).items():
        closes = list(closes_by_date.values())
        fast_ema, slow_ema = exponential_moving_average(
            closes, 2 / 13
        ), exponential_moving_average(closes, 2 / 27)
        macd = [fast - slow for fast, slow in zip(fast_ema, slow_ema)]
        gains = exponential_moving_average(
            [max(close - prev_close, 0) for prev_close, close in pairwise(closes)],
            1 / 14,
        )
        losses = exponential_moving_average(
            [max(prev_close - close, 0) for prev_close, close in pairwise(closes)],
            1 / 14,
        )
        rsi = [None] + [
            100 * gain / (gain + loss) if gain + loss else None
            for gain, loss in zip(gains, losses)
        ]
        expected += [
            (code, *row)
            for row in zip(
                closes_by_date,
                fast_ema,
                slow_ema,
                macd,
                exponential_moving_average(macd, 0.2),
                rsi,
            )
        ]
    assert_same_rows(analytics.smoothed_indicators(spark, dataset), expected)


def test_smoothing_forecast(spark, dataset):
    def fit_holt(closes, alpha, beta):
        level, trend, sse = closes[0], 0.0, 0.0
        for close in closes[1:]:
            error = close - (level + trend)
            level = level + trend + alpha * error
            trend = trend + alpha * beta * error
            sse = sse + error**2
        return sqrt(sse / (len(closes) - 1)), alpha, beta, level, trend

    expected = []
    for code, closes_by_date in brute_force.series(dataset).items():
        if len(closes_by_date) >= 20:
            grid = product((0.2, 0.4, 0.6, 0.8, 1.0), (0.0, 0.01, 0.05, 0.2))
            fits = [fit_holt(list(closes_by_date.values()), *params) for params in grid]
            rmse, alpha, beta, level, trend = next(
                fit for fit in fits if fit[0] <= min(fits)[0] + 1e-9
            )
            expected += [
                (code, step, alpha, beta, rmse, level + step * trend)
                for step in range(1, 6)
            ]
    assert_same_rows(forecasting.smoothing_forecast(spark, dataset), expected)


def test_robust_trend_minimizes_huber_loss(spark, dataset):
    fits_by_code = {
        row.code: row
        for row in forecasting.robust_trend_projection(spark, dataset).collect()
    }
    for code, closes_by_date in brute_force.series(dataset).items():
        points = [
            ((day - CHART_DATE).days, close)
            for day, close in closes_by_date.items()
            if day <= CHART_DATE
        ]
        if len(points) < 20:
            continue
        (x, y), fit = np.array(points).T, fits_by_code.pop(code)
        delta = 0.05 * np.median(y)
        assert fit.closes == len(y)
        assert fit.loss == pytest.approx(
            huber_loss(y - fit.intercept - fit.slope * x, delta), rel=1e-9, abs=1e-9
        )
        assert fit.loss <= reference_min_huber_loss(x, y, delta) * (1 + 1e-7) + 1e-9
        assert fit.projected_close == pytest.approx(fit.intercept + 5 * fit.slope)
    assert not fits_by_code


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0.01, 1.0, 1.01, 500.0, 1e5]) | st.floats(0.01, 1e5),
        min_size=20,
        max_size=60,
    )
)
def test_robust_fit_converges_with_extreme_values(closes):
    x = np.arange(len(closes)) ** 2
    y = np.array(closes)
    assert (
        _fit_line(0, 0.05, x, y)["loss"][0]
        <= reference_min_huber_loss(x, y, 0.05 * np.median(y)) * (1 + 1e-6) + 1e-9
    )
