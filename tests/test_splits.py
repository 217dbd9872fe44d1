"""Tests for stock split adjustment, using synthetic histories with known true price levels."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from candlemill.operators.splits import doubtful_seams, adjust_for_splits
from candlemill.queries import upkeep
from candlemill.schemas import BARS, PRICE_COLUMNS
from candlemill.sources.dataset import read_table
from tests.support import assert_same_rows, bar, make_dataframe, collect_rows

RNG = np.random.default_rng(5)
CLOSES = 300 * np.exp(np.cumsum(RNG.normal(0, 0.012, 120)))
VOLUMES = 60_000 * np.exp(RNG.normal(0, 0.3, 120))


def load(days, factor=1.0, moves=None) -> list[tuple]:
    """Return (day, true close, true volume, split factor) for each bar in a load. ``moves`` scales true closes by day."""
    return [
        (
            day,
            float(CLOSES[day]) * (moves or {}).get(day, 1),
            float(VOLUMES[day]),
            factor,
        )
        for day in days
    ]


SPIKES = {10: 10, 39: 0.1, 60: 100, 80: 10, 119: 10}
HISTORIES = {
    "untouched": load(range(120)) + load(range(50, 90)),
    "split": load(range(80), 2.0) + load(range(40, 120)),
    "three for two": load(range(80), 1.5) + load(range(40, 120)),
    "five for four": load(range(80), 1.25) + load(range(40, 120)),
    "reverse split": load(range(80), 0.2) + load(range(40, 120)) + load(range(40, 120)),
    "two splits": load(range(60), 6.0)
    + load(range(20, 90), 3.0)
    + load(range(40, 120)),
    "holes in both loads": load([d for d in range(80) if d % 5], 3.0)
    + load([d for d in range(40, 120) if d % 7]),
    "loads of the same days": load(range(120), 4.0) + load(range(120)),
    "no overlap": load(range(70), 5.0) + load(range(70, 120)),
    "no overlap, reverse": load(range(70), 0.1) + load(range(70, 120)),
    "one day of overlap": load(range(71), 3.0) + load(range(70, 120)),
    "spikes": load(range(120), moves=SPIKES),
    "spikes and a split": load(range(80), 5.0, SPIKES)
    + load(range(40, 120), moves=SPIKES),
    "crash": load(range(120), moves=dict.fromkeys(range(70, 120), 0.5)),
    "crash before a split": load(range(80), 2.0, dict.fromkeys(range(12), 0.55))
    + load(range(40, 120)),
    "crash with a surge in volume": [
        (day, close, volume * (2 if 70 <= day < 80 else 1), factor)
        for day, close, volume, factor in load(
            range(120), moves=dict.fromkeys(range(70, 120), 0.5)
        )
    ],
    "three for two without overlap": load(range(70), 1.5) + load(range(70, 120)),
    "split across a gap": load(range(55), 5.0) + load(range(70, 120)),
    "single bar": load([3]),
}


def day_to_timestamp(day: int) -> datetime:
    return datetime(2024, 1, 1, 9) + timedelta(day)


@pytest.fixture(scope="module")
def repaired(spark) -> list[tuple]:
    unadjusted_bars = [
        bar(code, day_to_timestamp(day), close * factor, volume / factor)
        for code, history in HISTORIES.items()
        for day, close, volume, factor in history
    ]
    return collect_rows(adjust_for_splits(make_dataframe(spark, unadjusted_bars, BARS)))


@pytest.mark.parametrize("code", HISTORIES)
def test_adjustment_restores_true_price_level(repaired, code):
    expected = [
        (*bar(code, day_to_timestamp(day), close, volume), factor)
        for day, close, volume, factor in HISTORIES[code]
    ]
    assert_same_rows([row for row in repaired if row[0] == code], expected)


def test_unresolved_price_jumps_are_reported(spark, repaired):
    recent_split_history = load(range(110), 2.0) + load(range(110, 120))
    rows = [row[:-1] for row in repaired]
    rows += [
        bar("too recent", day_to_timestamp(day), close * factor, volume / factor)
        for day, close, volume, factor in recent_split_history
    ]
    jumps_df = doubtful_seams(
        adjust_for_splits(make_dataframe(spark, rows, BARS))
    ).select("code", "next_date")
    expected_jumps = {
        "crash": 70,
        "crash with a surge in volume": 70,
        "crash before a split": 12,
        "too recent": 110,
    }
    expected_jumps |= {"spikes": 119, "spikes and a split": 119}
    assert_same_rows(
        jumps_df,
        [(code, day_to_timestamp(day).date()) for code, day in expected_jumps.items()],
    )


def test_adjustment_preserves_all_rows_and_is_reversible(spark, dataset):
    price_exprs = [f"{name} * split_factor" for name in PRICE_COLUMNS]
    reverted_df = upkeep.repair_split_jumps(spark, dataset).selectExpr(
        "code", "datetime", *price_exprs, "volume / split_factor"
    )
    assert_same_rows(reverted_df, read_table(spark, dataset, "stocks"))


def test_adjustment_leaves_no_day_with_mixed_price_levels(spark, sample):
    def find_mixed_level_codes(stocks_df) -> set[str]:
        closes_df = stocks_df.filter("close > 0").selectExpr(
            "code", "DATE(datetime) AS day", "close AS a", "close AS b"
        )
        daily_range_df = closes_df.groupBy("code", "day").agg({"a": "min", "b": "max"})
        return {
            row.code
            for row in daily_range_df.filter("`max(b)` > 1.3 * `min(a)`").collect()
        }

    stocks_df = read_table(spark, sample, "stocks")
    adjusted_df = upkeep.repair_split_jumps(spark, sample)
    assert (
        {row.code for row in adjusted_df.filter("split_factor != 1").collect()}
        == find_mixed_level_codes(stocks_df)
        != set()
    )
    assert find_mixed_level_codes(adjusted_df) == set()
    assert (
        adjust_for_splits(adjusted_df.drop("split_factor"))
        .filter("split_factor != 1")
        .isEmpty()
    )
