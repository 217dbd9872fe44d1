"""Tests that running bars are the same whether a code's daily ticks go to one task or are split into chunks."""

from math import nan

import pytest

from candlemill import schemas
from candlemill.operators.candles import build_running_bars
from candlemill.queries import trades
from candlemill.sources.dataset import read_table
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    get_executed_plan,
    run_sql,
    settings,
)
from tests.test_scaling import get_largest_partition_fraction


def test_unskewed_ticks_are_shuffled_and_sorted_once(spark, sample):
    plan = get_executed_plan(trades.running_day_bars(spark, sample))
    assert (
        plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "Join" not in plan
    )


def test_hot_key_chunks_and_their_totals_share_one_scan(spark, sample):
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        plan = get_executed_plan(trades.running_day_bars(spark, sample))
    assert plan.count("FileScan") == 2 and "ReusedExchange" in plan


def test_small_daily_groups_are_balanced_across_partitions(spark):
    ticks_df = spark.range(20_000).selectExpr(
        "string(100000 + id % 50) AS code",
        "TIMESTAMP_NTZ '2025-03-13 09:00' + id * INTERVAL '1' SECOND AS ts",
        "id AS seq",
        "1D AS price",
        "1D AS qty",
    )
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, fixed_partitions_conf):
        assert get_largest_partition_fraction(build_running_bars(ticks_df)) <= 1.25 / 12


@pytest.mark.parametrize("partitions", [1, 16, 400])
def test_bars_are_independent_of_hot_key_count(spark, awkward, partitions):
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        bars_df = build_running_bars(
            read_table(spark, awkward, "ticks"), slot_seconds=3600, auction_piece=7
        )
        assert ("Join" in get_executed_plan(bars_df)) == (partitions > 1)
        assert_same_rows(bars_df, run_sql(awkward, trades.RUNNING_DAY_BARS_SQL))


@pytest.mark.parametrize("first_seq", [0, None])
def test_hot_and_normal_keys_handle_duplicates_nulls_and_repeated_seq_identically(
    spark, first_seq
):
    # Synthetic ticks: three duplicated, one sequence number with two quantities, and two invalid.
    open_ts = at("2025-03-03 09:00")
    later_ts = at("2025-03-03 09:01")
    ticks = [
        (open_ts, first_seq, 8.0, 1.0),
        (open_ts, 1, 12.0, 1.0),
        (open_ts, 1, 12.0, 2.0),
    ] * 2
    ticks += [(later_ts, 1, 5.0, 4.0), (later_ts, 2, nan, 1.0), (None, 3, 9.0, 1.0)]
    rows = [
        (code, *tick, later_ts) for code in ["", None] + ["BUSY"] * 10 for tick in ticks
    ]
    expected_bars = [
        (open_ts, 8.0, 12.0, 8.0, 12.0, 4.0, 11.0),
        (later_ts, 8.0, 12.0, 5.0, 5.0, 8.0, 8.0),
    ]
    if first_seq is None:
        # Auction ticks with a null sequence number form a separate chunk, which also gets its own bar.
        expected_bars.append((open_ts, 8.0, 8.0, 8.0, 8.0, 1.0, 8.0))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result_df = build_running_bars(make_dataframe(spark, rows, schemas.TICKS))
        assert_same_rows(
            result_df,
            [(code, *bar) for code in ("", "BUSY") for bar in expected_bars],
            tolerance=0,
        )
