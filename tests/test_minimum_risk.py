from datetime import date, datetime, timedelta

import numpy as np
import pytest

from candlemill.conventions import DateRange
from candlemill.models.minimum_risk import compute_min_variance_weights
from candlemill.queries import sql
from candlemill.queries.relations import minimum_risk_portfolio
from candlemill.schemas import BARS
from tests import brute_force
from tests.support import bar, make_dataframe, collect_rows, run_sql

YEAR = DateRange(date(2024, 3, 1), date(2025, 2, 28))


def assert_minimum_variance(result, returns: dict[str, np.ndarray]) -> np.ndarray:
    """Check that the weights minimize variance using the full covariance matrix, and return them."""
    codes, variances, weights, portfolio_variances = map(
        np.array, zip(*sorted(collect_rows(result)))
    )
    assert list(codes) == sorted(returns)
    covariance = np.atleast_2d(
        np.cov([returns[code] for code in sorted(returns)], bias=True)
    )
    marginal_risks = (0.9 * covariance + 0.1 * np.diag(covariance.diagonal())) @ weights
    assert variances == pytest.approx(covariance.diagonal(), rel=1e-9)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-10)
    assert portfolio_variances == pytest.approx(weights @ marginal_risks, rel=1e-9)
    # Variance is convex, so its tangent plane is a lower bound, and that bound is lowest at a single-stock portfolio.
    assert (
        2 * marginal_risks.min() - weights @ marginal_risks
        >= (weights @ marginal_risks) / 1.001
    )
    return weights


def test_portfolio_minimizes_variance_over_eligible_stocks(spark, dataset):
    eligible_codes = set(run_sql(dataset, f"FROM {sql.UNIVERSE}")["code"].to_pylist())
    period_returns = {
        code: {
            day: value for day, value in series.items() if YEAR.start <= day <= YEAR.end
        }
        for code, series in brute_force.returns(dataset).items()
        if code in eligible_codes
    }
    qualifying_returns = {
        code: series
        for code, series in period_returns.items()
        if len(series) >= 120 and len(set(series.values())) > 1
    }
    days = sorted({day for series in qualifying_returns.values() for day in series})
    returns = {
        code: np.array([series.get(day, 0.0) for day in days])
        for code, series in qualifying_returns.items()
    }
    assert_minimum_variance(minimum_risk_portfolio(spark, dataset), returns)


@pytest.mark.parametrize("count", [1, 600])
def test_min_variance_handles_single_stock_and_singular_covariance_with_duplicate_series(
    spark, count
):
    rng = np.random.default_rng(0)
    returns = rng.uniform(0.5, 2, (count, 1)) * (
        rng.normal(0, 0.01, 40) + rng.normal(0, 0.01, (count, 40))
    )
    returns[: count // 3] = returns[0]
    closes = 100 * np.cumprod(np.column_stack([np.ones(count), 1 + returns]), axis=1)
    days = [datetime(2024, 6, 1, 9) + timedelta(day) for day in range(41)]
    stocks = make_dataframe(
        spark,
        [
            bar(f"{i:03d}", *entry)
            for i, series in enumerate(closes)
            for entry in zip(days, series)
        ],
        BARS,
    )
    result = compute_min_variance_weights(
        stocks, stocks, YEAR, min_returns=40, tolerance=1e-9
    )
    weights = assert_minimum_variance(
        result, {f"{i:03d}": series for i, series in enumerate(returns)}
    )
    assert count == 1 or 0 < np.count_nonzero(weights) < count / 2
