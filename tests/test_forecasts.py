"""Out-of-sample tests for the pooled forecasting models."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, dayofmonth, to_date, when

from candlemill.models import forecasts
from candlemill.queries import forecasting
from candlemill.queries.common import TRAINED_UNTIL
from candlemill.sources.dataset import read_table
from tests import brute_force
from tests.support import assert_same_rows, collect_rows


def examples(
    data_dir: str, column: str, horizon: int
) -> dict[tuple, tuple[list[float], float]]:
    """Return the trailing 21 values and the target for each (code, date) after the training cutoff."""
    holdout = {}
    for code, series in brute_force.series(data_dir, column).items():
        days, values = list(series), list(series.values())
        for i in range(20, len(days) - horizon):
            if days[i] > TRAINED_UNTIL:
                holdout[code, days[i]] = values[i - 20 : i + 1], values[i + horizon]
    return holdout


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    positive_scores = scores[labels][:, None]
    negative_scores = scores[~labels]
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2


@pytest.mark.parametrize(
    "job, column, ahead, allowed",
    [
        (forecasting.pooled_price_forecast, "close", 5, 1.03),
        (forecasting.volume_forecast, "volume", 1, 0.9),
    ],
)
def test_forecast_error_against_naive_baseline(
    spark, dataset, tmp_path, job, column, ahead, allowed
):
    rows = collect_rows(job(spark, dataset, str(tmp_path)))
    expected = [
        (*key, window[-1], target)
        for key, (window, target) in examples(dataset, column, ahead).items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    last_observed, actual, predicted = np.array([row[2:] for row in rows]).T
    assert (
        np.isfinite(predicted).all()
        and (predicted > 0).all()
        and np.ptp(predicted / last_observed) > 0
    )
    model_error, baseline_error = (
        np.abs(np.log(forecast / actual)).mean()
        for forecast in (predicted, last_observed)
    )
    assert model_error <= allowed * baseline_error
    report = spark.read.parquet(f"{tmp_path}/report")
    assert_same_rows(report, [(len(rows), float(model_error), float(baseline_error))])
    assert (tmp_path / "model/metadata").is_dir()


def test_large_moves_are_ranked_and_calibrated(spark, dataset, tmp_path):
    rows = collect_rows(
        forecasting.large_move_probability(spark, dataset, str(tmp_path))
    )
    holdout = examples(dataset, "close", 1)
    expected = [
        (*key, not 0.97 <= target / window[-1] <= 1.03)
        for key, (window, target) in holdout.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    labels = np.array([row[2] for row in rows])
    probabilities = np.array([row[3] for row in rows])
    recent_moves = np.array(
        [np.abs(np.diff(np.log(holdout[row[:2]][0]))).mean() for row in rows]
    )
    auc_scores = {
        "model": roc_auc(labels, probabilities),
        "recent_moves": roc_auc(labels, recent_moves),
    }
    assert 0 <= probabilities.min() <= probabilities.max() <= 1
    assert abs(probabilities.mean() - labels.mean()) <= 0.1
    assert auc_scores["model"] >= auc_scores["recent_moves"] - 0.03
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), auc_scores.items(), tolerance=1e-3
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasts.forecast_prices,
        forecasts.forecast_volumes,
        forecasts.forecast_large_moves,
    ],
)
def test_predictions_are_independent_of_future_bars_and_row_order(
    spark, awkward, tmp_path, job
):
    stocks = read_table(spark, awkward, "stocks")
    as_of = date(2024, 10, 15)
    factor = when(to_date("datetime") > as_of, 1 + dayofmonth("datetime")).otherwise(1)
    perturbed_stocks = stocks.withColumns(
        {name: col(name) * factor for name in ("close", "volume")}
    ).repartition(3)

    def get_predictions(df, run_name):
        result = job(df, TRAINED_UNTIL, f"{tmp_path}/{run_name}").filter(
            col("trade_date") <= as_of
        )
        return result.select("code", "trade_date", result.columns[-1])

    assert_same_rows(
        get_predictions(perturbed_stocks, "rewritten"),
        get_predictions(stocks, "original"),
        tolerance=0,
    )
