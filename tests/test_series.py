"""Tests that series are sent to Python in bounded Arrow batches and each kernel call receives a complete series."""

from datetime import datetime, timedelta
from random import Random

import pytest

from candlemill.operators.series import map_series
from candlemill.queries import analytics, forecasting
from tests.support import (
    assert_same_rows,
    bar,
    make_dataframe,
    run_sql,
    settings,
    write_dataset,
)

# Still large enough to fit every history in the market fixture in one batch, if each were sent as a single row.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    """Write a synthetic dataset of 20 stocks with 700 closes each."""
    rng, start = Random(3), datetime(2023, 1, 1, 9)
    rows = [
        bar(str(i), start + timedelta(day), rng.uniform(90, 110))
        for i in range(20)
        for day in range(700)
    ]
    return write_dataset(tmp_path_factory.mktemp("market"), {"stocks": rows})


@pytest.fixture
def arrivals(spark, monkeypatch, tmp_path):
    """Shuffle all series into one partition and yield a function returning the value count of each Arrow batch."""
    dataframe_cls = type(spark.range(0))
    log_path = tmp_path / "arrivals.txt"
    original_map_in_arrow = dataframe_cls.mapInArrow

    def log_batch_size(batch):
        with log_path.open("a") as log_file:
            log_file.write(f"{len(batch['values'].flatten())}\n")
        return batch

    def log_and_map(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(log_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", log_and_map)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield lambda: [int(line) for line in log_path.read_text().split()]


def test_map_series_bounds_batch_size_in_large_partition(spark, arrivals):
    packed_df = spark.range(2000, numPartitions=1).selectExpr(
        "string(id) AS code",
        "sequence(1, 700) AS days",
        "array_repeat(double(id), 700) AS values",
    )
    totals_df = map_series(
        packed_df, lambda days, values: {"total": [values.sum()]}, "total double"
    )
    assert_same_rows(totals_df, [(str(i), 700.0 * i) for i in range(2000)], tolerance=0)
    assert sum(arrivals()) == 2000 * 700 and max(arrivals()) < 400_000


@pytest.mark.parametrize("batch_rows", ["1", "3", "10000"])
def test_kernel_receives_complete_ordered_series(spark, batch_rows):
    def echo(days, values):
        return {
            "place": days.argsort(),
            "length": days * 0 + len(days),
            "day": days,
            "value": values,
        }

    lengths = [
        ("A", 1),
        ("B", 31),
        ("B", 32),
        (None, 33),
        (None, 64),
        ("C", 0),
        ("D", 700),
        ("E", 65),
    ]
    series = [
        (code, list(range(n, 2 * n)), [day / 4 for day in range(n)])
        for code, n in lengths
    ]
    packed_df = make_dataframe(
        spark, series, "code string, days array<int>, values array<double>"
    ).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        result_df = map_series(
            packed_df, echo, "place int, length int, day int, value double"
        )
        expected = [
            (code, position, n, n + position, position / 4)
            for code, n in lengths
            for position in range(n)
        ]
        assert_same_rows(result_df, expected, tolerance=0)
        assert_same_rows(
            map_series(
                packed_df, lambda days, values: {"length": [len(days)]}, "length int"
            ),
            lengths,
        )


def test_calibrated_bands_use_bounded_batches(spark, market, arrivals):
    expected = run_sql(market, forecasting.CALIBRATED_PROJECTION_BANDS_SQL)
    with settings(spark, SMALL_BATCH_CONF):
        assert_same_rows(
            forecasting.calibrated_projection_bands(spark, market), expected
        )
    assert sum(arrivals()) == 20 * 700 and max(arrivals()) < 3 * 700


def test_band_coverage_uses_bounded_batches(spark, market, arrivals):
    expected = run_sql(market, forecasting.PROJECTION_BAND_COVERAGE_SQL)
    with settings(spark, SMALL_BATCH_CONF):
        assert_same_rows(forecasting.projection_band_coverage(spark, market), expected)
    assert sum(arrivals()) == 20 * 700 and max(arrivals()) < 3 * 700


def test_scaled_bands_use_bounded_batches(spark, market, arrivals):
    expected = run_sql(market, forecasting.VOLATILITY_SCALED_BANDS_SQL)
    with settings(spark, SMALL_BATCH_CONF):
        assert_same_rows(forecasting.volatility_scaled_bands(spark, market), expected)
    assert sum(arrivals()) == 20 * 700 and max(arrivals()) < 3 * 700


def test_smoothed_indicators_use_bounded_batches(spark, market, arrivals):
    with settings(spark, SMALL_BATCH_CONF):
        smoothed = analytics.smoothed_indicators(spark, market).toArrow()
    assert len(smoothed) == sum(arrivals()) == 20 * 700 and max(arrivals()) < 3 * 700
    assert_same_rows(
        smoothed, analytics.smoothed_indicators(spark, market), tolerance=0
    )
