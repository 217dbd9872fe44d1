from fractions import Fraction
from math import sqrt
from random import Random

import pytest

from candlemill.functions.residuals import limb_columns, mean_squared_residual
from tests.support import make_dataframe


def exact_scatter(points: list[tuple[int, float]]) -> float:
    xs, ys = (
        [Fraction(value) - sum(map(Fraction, coords)) / len(coords) for value in coords]
        for coords in zip(*points)
    )
    slope = sum(x * y for x, y in zip(xs, ys)) / (sum(x * x for x in xs) or 1)
    return sqrt(sum((y - slope * x) ** 2 for x, y in zip(xs, ys)) / len(points))


def compute_residual_norms(spark, groups: list[list[tuple[int, float]]]) -> list[float]:
    points_df = make_dataframe(
        spark,
        [
            (group_id, *point)
            for group_id, points in enumerate(groups)
            for point in points
        ],
        "no int, x int, y double",
    )
    mse_df = (
        points_df.repartition(3)
        .selectExpr("*", *limb_columns("y"))
        .groupBy("no")
        .agg(mean_squared_residual("y", "x"))
    )
    return [sqrt(mse) for _, mse in sorted(mse_df.collect())]


def test_rmse_matches_exact_arithmetic_across_noise_and_price_levels(spark):
    rng, groups = Random(0), []
    for _ in range(400):
        level, slope = rng.choice([-7.3, 0, 0.01, 9e4, 3e8]), rng.choice(
            [0, -0.1, 350, 123_456.7]
        )
        noise, first_day = rng.choice([0, 1e-6, 0.01, 500]), rng.choice(
            [-700_000, 0, 20_000, 2_900_000]
        )
        days = rng.choices(range(rng.choice([1, 3, 1000])), k=rng.choice([1, 3, 50]))
        groups.append(
            [
                (first_day + day, level + slope * day + rng.gauss(0, noise))
                for day in days
            ]
        )
    assert compute_residual_norms(spark, groups) == pytest.approx(
        list(map(exact_scatter, groups)), rel=1e-12, abs=1e-8
    )


def test_rmse_handles_prices_beyond_exact_integer_range(spark):
    groups = [
        [(0, magnitude), (1, -magnitude), (2, magnitude)]
        for magnitude in (1.66e10, 1.67e10, 1e100)
    ]
    assert compute_residual_norms(spark, groups) == pytest.approx(
        list(map(exact_scatter, groups))
    )
    assert (
        len(compute_residual_norms(spark, [[(0, 1e308), (1, -1e308), (5, 1.0)]])) == 1
    )
