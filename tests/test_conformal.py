from datetime import date, timedelta
from math import inf
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, floor, stddev

from candlemill.models.conformal import calibrate, recalibrate_monthly
from candlemill.operators.skew import compute_order_statistic
from candlemill.queries.forecasting import (
    calibrated_projection_bands,
    volatility_scaled_bands,
)
from tests.support import assert_same_rows, make_dataframe

TRIAL_SCHEMA = "code string, trade_date date, horizon_days int, close double, projected_close double, actual_close double"
CUTOFF_DATE = date(2024, 8, 31)


def test_bands_reach_target_coverage_and_scaling_reduces_variance_across_stocks(
    spark, sample, tmp_path
):
    def compute_coverage_stats(bands) -> tuple[float, float]:
        coverage_by_code = bands.groupBy("code").agg(
            expr("avg(int(actual_close BETWEEN band_low AND band_high)) AS share")
        )
        return coverage_by_code.agg(avg("share"), stddev("share")).first()

    large_data_dir = str(Path(sample).with_name("sf0.1"))
    _, pooled_stddev = compute_coverage_stats(
        calibrated_projection_bands(spark, large_data_dir, str(tmp_path))
    )
    scaled_coverage, scaled_stddev = compute_coverage_stats(
        volatility_scaled_bands(spark, large_data_dir)
    )
    assert (
        scaled_coverage == pytest.approx(0.9, abs=0.02)
        and scaled_stddev < pooled_stddev
    )
    report = sorted(spark.read.parquet(f"{tmp_path}/coverage").collect())
    assert [row.horizon_days for row in report] == [7, 14, 28] and report[
        0
    ].margin < report[2].margin
    assert [row.share_inside for row in report] == pytest.approx([0.9] * 3, abs=0.02)


def test_margin_requires_nine_residuals_observed_by_cutoff(spark):
    def make_trial(
        horizon: int, error: float | None, target_date: date = CUTOFF_DATE
    ) -> tuple:
        return (
            "A",
            target_date - timedelta(horizon),
            horizon,
            100.0,
            100.0,
            error and 100.0 - error,
        )

    trials = [
        make_trial(horizon, error)
        for horizon, count in ((1, 8), (2, 9), (3, 19))
        for error in range(1, count + 1)
    ]
    trials += [make_trial(1, None), make_trial(1, 50, CUTOFF_DATE + timedelta(1))]
    trials += [
        ("B", CUTOFF_DATE + timedelta(1), horizon, 50.0, 60.0, 69.0)
        for horizon in (1, 2, 3)
    ]
    calibration = calibrate(make_dataframe(spark, trials, TRIAL_SCHEMA), CUTOFF_DATE)
    assert_same_rows(
        calibration.bands.select("band_low", "band_high"),
        [(None, None), (55.5, 64.5), (51.0, 69.0)],
    )
    assert_same_rows(
        calibration.coverage(),
        [(1, None, 0, None), (2, 0.09, 1, 0.0), (3, 0.18, 1, 1.0)],
    )


def test_monthly_recalibration_adapts_to_volatility_shift_without_lookahead(spark):
    trials = [
        (
            "A",
            date(2024, month, day),
            1,
            100.0,
            100.0,
            100.0 + day * (1.0 if month < 4 else 5.0),
        )
        for month in range(1, 9)
        for day in range(1, 20)
    ]
    monthly_coverage = recalibrate_monthly(
        make_dataframe(spark, trials, TRIAL_SCHEMA), months=2
    ).coverage(F.month("trade_date").alias("month"))
    expected = [
        (1, None, None),
        (2, 0.18, 18 / 19),
        (3, 0.18, 18 / 19),
        (4, 0.18, 3 / 19),
        (5, 0.85, 17 / 19),
    ]
    expected += [(month, 0.9, 18 / 19) for month in (6, 7, 8)]
    assert_same_rows(
        monthly_coverage.select("month", "margin", "share_inside"), expected
    )
    assert (
        calibrate(make_dataframe(spark, trials, TRIAL_SCHEMA), date(2024, 3, 31))
        .coverage()
        .first()
        .share_inside
        < 0.2
    )


def test_order_statistic_is_exact_for_ties_and_adjacent_floats(spark):
    rng = Random(0)
    choices = [
        0.0,
        0.0,
        5e-324,
        1.0,
        1 + 2**-52,
        1 + 2**-51,
        1 + 1e-6,
        1.001,
        1e300,
        inf,
    ]
    values_by_key = {
        key: sorted(rng.choices(choices[: 1 + key % 10], k=key))
        for key in range(1, 120)
    }
    df = make_dataframe(
        spark,
        [(key, value) for key, values in values_by_key.items() for value in values],
        "key int, value double",
    )
    actual = compute_order_statistic(
        df, "key", "value", lambda count: floor(count * 7 / 8) + 2
    )
    assert dict(actual.collect()) == {
        key: values[key * 7 // 8 + 1]
        for key, values in values_by_key.items()
        if key > 8
    }
