"""Tests that a job's memory and disk usage stay bounded relative to its input size."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random
from threading import Event, Thread

import pytest
from pyspark.sql import DataFrame

from candlemill.conventions import DateRange
from candlemill.models.neighbours import find_similar_stocks
from candlemill.operators.skew import compute_order_statistic
from candlemill.queries import analytics, checks, forecasting
from candlemill.sources.dataset import read_table
from tests.support import (
    assert_same_rows,
    bar,
    get_executed_plan,
    collect_rows,
    run_sql,
    settings,
    write_dataset,
)


@pytest.fixture(scope="module")
def long_histories(tmp_path_factory) -> str:
    """Write a dataset of 120 stocks with 700 closes each."""
    rng, start = Random(0), datetime(2023, 1, 1, 9)
    rows = [
        bar(str(i), start + timedelta(day), rng.uniform(90, 110))
        for i in range(120)
        for day in range(700)
    ]
    return write_dataset(tmp_path_factory.mktemp("long"), {"stocks": rows})


@pytest.fixture
def batch_sizes(spark, monkeypatch, tmp_path):
    """Force one shuffle partition and yield a function returning the row counts of ``mapInArrow`` output batches."""
    dataframe_cls = type(spark.range(0))
    log_path = tmp_path / "batches.txt"
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_and_log(df, func, schema):
        def log_batch_sizes(batches):
            for batch in func(batches):
                with log_path.open("a") as log_file:
                    log_file.write(f"{len(batch)}\n")
                yield batch

        return original_map_in_arrow(df, log_batch_sizes, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_log)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield lambda: [int(line) for line in log_path.read_text().split()]


@contextmanager
def shuffle_files(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the byte sizes of the shuffle files written in the block."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    stop_event = Event()

    def get_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return file_sizes

    def poll_files() -> None:
        """Poll for shuffle files, since Spark may clean up a finished shuffle before the block exits."""
        while not stop_event.wait(0.05):
            seen.update(get_file_sizes())

    preexisting = get_file_sizes()
    seen = {}
    sizes = []
    poller = Thread(target=poll_files)
    poller.start()
    try:
        yield sizes
    finally:
        stop_event.set()
        poller.join()
    sizes.extend(
        size
        for file, size in (seen | get_file_sizes()).items()
        if file not in preexisting
    )


def test_recalibrated_bands_use_bounded_trial_batches(
    spark, long_histories, batch_sizes
):
    assert (
        forecasting.recalibrated_projection_bands(spark, long_histories).count()
        == 120 * 641 * 3
    )
    assert sum(batch_sizes()) == 120 * 641 * 3 and max(batch_sizes()) < 40_000


def test_order_statistic_avoids_full_shuffle_for_low_cardinality_keys(spark):
    df = spark.range(500_000, numPartitions=2).selectExpr(
        "id % 2 AS key", "1 + id / 500000 AS value"
    )
    with shuffle_files(spark) as sizes, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}
    ):
        actual = compute_order_statistic(df, "key", "value", lambda count: count - 1)
        assert_same_rows(
            actual,
            [(0, 1 + 499_996 / 500_000), (1, 1 + 499_997 / 500_000)],
            tolerance=0,
        )
    assert sum(sizes) < 500_000


def test_similarity_search_does_not_reshuffle_input_per_shard(spark, tmp_path):
    rng, start = Random(1), datetime(2024, 3, 1, 9)
    rows = [
        bar(str(i), start + timedelta(day), rng.uniform(95, 105))
        for i in range(600)
        for day in range(130)
    ]
    stocks = read_table(spark, write_dataset(tmp_path, {"stocks": rows}), "stocks")
    period = DateRange(date(2024, 3, 1), date(2024, 7, 31))
    with shuffle_files(spark) as sizes:
        actual = collect_rows(
            find_similar_stocks(stocks, period, shard_size=16).neighbours
        )
    assert len(actual) == 600 * 5 and sum(sizes) < 200 * len(rows)
    assert_same_rows(
        actual, find_similar_stocks(stocks, period).neighbours, tolerance=0
    )


def test_calibrated_bands_match_sql_with_bounded_batches(
    spark, long_histories, batch_sizes
):
    expected = run_sql(long_histories, forecasting.CALIBRATED_PROJECTION_BANDS_SQL)
    assert_same_rows(
        forecasting.calibrated_projection_bands(spark, long_histories), expected
    )
    assert max(batch_sizes()) < 40_000


def test_band_coverage_matches_sql_with_bounded_batches(
    spark, long_histories, batch_sizes
):
    expected = run_sql(long_histories, forecasting.PROJECTION_BAND_COVERAGE_SQL)
    assert_same_rows(
        forecasting.projection_band_coverage(spark, long_histories), expected
    )
    assert max(batch_sizes()) < 40_000


def test_scaled_bands_match_sql_with_bounded_batches(
    spark, long_histories, batch_sizes
):
    expected = run_sql(long_histories, forecasting.VOLATILITY_SCALED_BANDS_SQL)
    assert_same_rows(
        forecasting.volatility_scaled_bands(spark, long_histories), expected
    )
    assert max(batch_sizes()) < 40_000


def test_smoothed_indicators_use_bounded_batches_and_are_batch_size_invariant(
    spark, long_histories, batch_sizes
):
    baseline = collect_rows(analytics.smoothed_indicators(spark, long_histories))
    assert sum(batch_sizes()) == 120 * 700 and max(batch_sizes()) < 40_000
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_same_rows(
            baseline, analytics.smoothed_indicators(spark, long_histories), tolerance=0
        )


@pytest.fixture(scope="module")
def ties_and_gaps(tmp_path_factory) -> str:
    """Write a dataset with 1 to 500 closes per stock over 1,200 days and few distinct prices."""
    rng, start = Random(2), datetime(2021, 1, 1, 9)
    rows = [
        bar(
            f"{count}-{i}",
            start + timedelta(day),
            50 + rng.randint(0, i) + (i - 3) * (day // 150),
        )
        for count in (1, 2, 5, 20, 500)
        for i in range(7)
        for day in rng.sample(range(1200), count)
    ]
    return write_dataset(tmp_path_factory.mktemp("ties"), {"stocks": rows})


def get_plan_after_last_shuffle(df: DataFrame) -> str:
    return get_executed_plan(df).split("Exchange")[0]


def test_year_highs_and_lows_sort_at_most_once_after_shuffle(spark, ties_and_gaps):
    highs_and_lows = analytics.new_year_highs_and_lows(spark, ties_and_gaps)
    assert_same_rows(
        highs_and_lows,
        run_sql(ties_and_gaps, analytics.NEW_YEAR_HIGHS_AND_LOWS_SQL),
        tolerance=0,
    )
    assert get_plan_after_last_shuffle(highs_and_lows).count("Sort [") <= 1


def test_frozen_price_runs_use_one_sort_and_no_aggregate_after_shuffle(
    spark, ties_and_gaps
):
    runs = checks.frozen_price_runs(spark, ties_and_gaps)
    assert_same_rows(
        runs, run_sql(ties_and_gaps, checks.FROZEN_PRICE_RUNS_SQL), tolerance=0
    )
    plan = get_plan_after_last_shuffle(runs)
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
