"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from collections import Counter, defaultdict
from math import ceil, floor

from candlemill.operators import sketches
from candlemill.queries import estimates
from tests import brute_force
from tests.support import read_records, collect_rows


def assert_within_rank_error(approx_values, values, quantiles, rank_error):
    values, count = sorted(values), len(values)
    assert list(approx_values) == sorted(approx_values)
    for estimate, quantile in zip(approx_values, quantiles, strict=True):
        min_rank = max(floor((quantile - rank_error) * count), 1)
        max_rank = min(ceil((quantile + rank_error) * count) + 1, count)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def assert_heavy_hitters(result, counts_by_day: dict):
    reported = {
        (day, code): (approx_count, total)
        for day, code, approx_count, total in collect_rows(result)
    }
    for day, code_counts in counts_by_day.items():
        total = code_counts.total()
        for code, exact_count in code_counts.items():
            approx_count, reported_total = reported.pop((day, code), (None, total))
            assert reported_total == total
            if approx_count is None:
                assert exact_count < 0.005 * total
            else:
                assert exact_count >= 0.0025 * total >= abs(approx_count - exact_count)
    assert not reported


def test_return_quantiles(spark, dataset):
    returns_by_period = defaultdict(list)
    for daily_returns in brute_force.returns(dataset, limit=float("inf")).values():
        for day, value in daily_returns.items():
            returns_by_period["all"].append(value)
            returns_by_period[f"{day:%Y-%m}"].append(value)
    rows = collect_rows(estimates.approx_return_quantiles(spark, dataset))
    assert sorted(row[:2] for row in rows) == sorted(
        (period, len(values)) for period, values in returns_by_period.items()
    )
    for period, _, *approx_values in rows:
        assert_within_rank_error(
            approx_values,
            returns_by_period[period],
            (0.01, 0.05, 0.5, 0.95, 0.99),
            0.001,
        )


def test_trade_value_quantiles(spark, dataset):
    values_by_code = defaultdict(list)
    for tick in read_records(dataset, "ticks"):
        has_valid_value = brute_force.is_positive(
            tick["price"]
        ) and brute_force.is_positive(tick["qty"])
        if tick["code"] is not None and tick["ts"] and has_valid_value:
            values_by_code[tick["code"]].append(tick["price"] * tick["qty"])
    rows = collect_rows(estimates.approx_trade_value_quantiles(spark, dataset))
    assert sorted((*row[:2], row[-1]) for row in rows) == sorted(
        (code, len(v), max(v)) for code, v in values_by_code.items()
    )
    for code, _, *approx_values, _ in rows:
        assert_within_rank_error(
            approx_values, values_by_code[code], (0.5, 0.9, 0.99), 0.005
        )


def test_quantiles_stay_within_rank_error_when_merging_many_sketches(spark):
    ticks = spark.range(1, 200_001, numPartitions=200).selectExpr(
        "'A' AS code",
        "localtimestamp() AS ts",
        "id AS seq",
        "DOUBLE(id * 7919 % 200000 + 1) AS price",
        "1D AS qty",
    )
    approx_values = (
        sketches.estimate_trade_value_quantiles(ticks)
        .select("p50", "p90", "p99")
        .first()
    )
    assert_within_rank_error(approx_values, range(1, 200_001), (0.5, 0.9, 0.99), 0.005)


def test_distinct_bars(spark, dataset, tmp_path):
    keys_by_period = defaultdict(list)
    for row in read_records(dataset, "stocks"):
        for period in ("all", f"{row['datetime']:%Y}", f"{row['datetime']:%Y-%m}"):
            keys_by_period[period].append((row["code"], row["datetime"].date()))
    rows = collect_rows(estimates.approx_distinct_bars(spark, dataset, str(tmp_path)))
    assert sorted(row[:2] for row in rows) == sorted(
        (period, len(keys)) for period, keys in keys_by_period.items()
    )
    for period, _, code_count, bar_count in rows:
        for estimate, exact in (
            (code_count, len(dict(keys_by_period[period]))),
            (bar_count, len(set(keys_by_period[period]))),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert spark.read.parquet(f"{tmp_path}/summaries").count() == sum(
        "-" in period for period in keys_by_period
    )


def test_busiest_codes(spark, dataset):
    counts_by_day = defaultdict(Counter)
    for tick in read_records(dataset, "ticks"):
        if tick["code"] is not None:
            counts_by_day[tick["received_at"].date()][tick["code"]] += 1
    assert_heavy_hitters(estimates.approx_busiest_codes(spark, dataset), counts_by_day)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ticks = spark.range(400_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 200 < 40 THEN 'busy' || id % 200 WHEN id % 401 = 0 THEN 'quiet' ELSE STRING(id) END AS code",
        "TIMESTAMP_NTZ '2025-03-14 10:00:00' AS received_at",
    )
    counts_by_day = {
        ticks.first().received_at.date(): Counter(ticks.toArrow()["code"].to_pylist())
    }
    assert_heavy_hitters(sketches.find_heavy_hitters(ticks), counts_by_day)
