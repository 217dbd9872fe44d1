"""Tests for query plans and partition sizes, which determine whether a job scales to 1000x the data."""

from datetime import date
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from candlemill import schemas
from candlemill.operators.candles import build_running_bars
from candlemill.operators.history import lookback
from candlemill.operators.listing import exclude_markets, screen_by_skip_lists
from candlemill.operators.lookup import get_price_history
from candlemill.operators.quotes import get_quotes_as_of
from candlemill.operators.skew import skew_join, repeat_rows, compute_weighted_median
from candlemill.queries import analytics, charts, fetches, trades
from candlemill.queries.common import create_replay_provider
from candlemill.sources.dataset import read_table
from candlemill.sources.providers import RateLimits
from tests.support import (
    assert_same_rows,
    bar,
    make_dataframe,
    get_executed_plan,
    collect_rows,
    run_sql,
    settings,
)

# Thresholds low enough for Spark to treat a few thousand rows as a large, skewed table.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def get_largest_partition_fraction(df) -> float:
    sizes = (
        df.select("*", spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(sizes.to_pylist()) / sum(sizes.to_pylist())


def test_skew_join_splits_hot_key_when_joined_with_aggregate(spark):
    ids_df = spark.range(60_000, numPartitions=16)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "md5(STRING(id)) AS v"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            get_largest_partition_fraction(skewed_df.join(key_counts_df, "key", "left"))
            > 0.33
        )
        assert (
            get_largest_partition_fraction(
                skew_join(skewed_df, key_counts_df, ["key"], "left")
            )
            < 0.1
        )


def test_repeat_rows_spreads_copies_across_partitions(spark):
    counts = {"hot": 40_000, "pair": 2, "square": 256, None: 1}
    repeated_df = repeat_rows(
        make_dataframe(spark, counts.items(), "name string, copies bigint"), ["name"]
    )
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert get_largest_partition_fraction(repeated_df) < 0.1
    assert_same_rows(
        repeated_df,
        [(name, i + 1) for name, count in counts.items() for i in range(count)],
    )


def test_history_with_heavily_duplicated_bar_is_sorted_across_partitions(spark):
    rows = [bar("A", "2025-01-07 09:00:00", 2)] * 10_000 + [
        bar("A", f"2025-01-0{day} 09:00:00", 1) for day in (8, 6)
    ]
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        history_df = get_price_history(make_dataframe(spark, rows, schemas.BARS), ["A"])
        assert get_largest_partition_fraction(history_df) < 0.1
        assert collect_rows(history_df) == sorted(rows)


def test_splitting_auction_into_chunks_preserves_running_bars(spark, awkward):
    bars_df = build_running_bars(
        read_table(spark, awkward, "ticks"), slot_seconds=3600, auction_piece=7
    )
    assert_same_rows(bars_df, run_sql(awkward, trades.RUNNING_DAY_BARS_SQL))


def test_hot_key_tick_burst_is_spread_across_partitions(spark):
    ticks_df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 'HOT', string(id % 500)) AS code",
        "TIMESTAMP_NTZ '2025-03-03 10:00' + id * INTERVAL '0.045' SECOND AS ts",
        "id AS seq",
        "1D + id % 7 AS price",
        "1D AS qty",
    )
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert get_largest_partition_fraction(build_running_bars(ticks_df)) < 0.1
        assert (
            get_largest_partition_fraction(
                get_quotes_as_of(ticks_df.selectExpr("code", "ts AS moment"), ticks_df)
            )
            < 0.1
        )


def test_provider_calls_stay_parallel_after_join_on_symbol(spark, sample):
    concurrency = int(spark.conf.get("spark.sql.shuffle.partitions"))
    provider = create_replay_provider(spark, sample, limits=RateLimits(concurrency))
    assert (
        get_largest_partition_fraction(fetches.fetch_history(spark, sample, provider))
        < 0.5
    )


def test_weighted_medians_are_exact(spark):
    rng = Random(2)
    values = [0.0, 1e-300, 0.5, 1.0, 1.00001, 1.00002, 2.0, 1e300, float("inf")]
    rows = [
        (key, value, rng.randint(1, 4))
        for key in range(200)
        for value in rng.sample(values, key % 6 + 1)
    ]
    expanded_by_key = {
        key: [value for k, value, weight in rows if k == key for _ in range(weight)]
        for key in range(200)
    }
    medians_df = compute_weighted_median(
        make_dataframe(spark, rows, "k int, v double, w bigint"), "k", "v", "w"
    )
    assert_same_rows(
        medians_df,
        [
            (key, len(key_values), median(key_values))
            for key, key_values in expanded_by_key.items()
        ],
        tolerance=0,
    )


def test_many_skip_lists_are_joined_on_keywords(spark):
    listing = [
        (row_id, date(2025, 2, 28), "A", None, f"market <{row_id}>", None, None)
        for row_id in range(5)
    ]
    skip_lists = [
        (list_id, "generated", [f"<{list_id % 7}>", "x" * 200])
        for list_id in range(400)
    ]
    screened_df = screen_by_skip_lists(
        make_dataframe(spark, listing, schemas.LISTING),
        make_dataframe(spark, skip_lists, schemas.SKIP_LISTS),
    )
    expected = [
        (list_id, row_id)
        for list_id in range(400)
        for row_id in range(5)
        if list_id % 7 != row_id
    ]
    assert_same_rows(screened_df.select("list_id", "row_id"), expected)


def test_filters_are_pushed_down_to_scan(spark, sample):
    stocks_df = read_table(spark, sample, "stocks")
    assert "PushedFilters: [In(code" in get_executed_plan(
        get_price_history(stocks_df, ["100000", "100001"])
    )
    assert "GreaterThanOrEqual(datetime,2022-03-14T00:00)" in get_executed_plan(
        lookback(stocks_df, date(2025, 3, 14))
    )
    assert "Or(IsNull(market)" in get_executed_plan(
        exclude_markets(read_table(spark, sample, "listing"))
    )


def test_scans_prune_unused_columns(spark, sample):
    assert (
        "struct<code:string,datetime:timestamp_ntz,close:double>"
        in get_executed_plan(charts.project_prices(spark, sample))
    )
    assert "volume:array" not in get_executed_plan(
        fetches.provider_error_summary(spark, sample)
    )


def test_top_movers_limit_is_applied_before_shuffle(spark, sample):
    assert "10, Partial" in get_executed_plan(analytics.top_daily_movers(spark, sample))


@pytest.mark.parametrize(
    "job",
    [
        analytics.max_drawdown,
        analytics.new_year_highs_and_lows,
        analytics.smoothed_indicators,
    ],
)
def test_series_steps_share_one_partitioning(spark, sample, job):
    assert get_executed_plan(job(spark, sample)).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("job", [trades.running_day_bars, analytics.market_beta])
def test_reused_result_is_scanned_once(spark, sample, job):
    assert get_executed_plan(job(spark, sample)).count("FileScan") == 1
