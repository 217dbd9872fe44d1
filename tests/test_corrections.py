"""Tests for trade message loads: source scan counts and initial, empty and failed loads."""

from datetime import date

import pytest

from candlemill import schemas
from candlemill.plans.corrections import apply_trade_messages
from candlemill.sources.tables import open_table
from tests.support import SimulatedCrash, assert_same_rows, at, make_dataframe

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def message(
    code: str | None,
    trade_date: date | None,
    seq: int | None,
    price: float,
    received_date: date,
) -> tuple:
    return (
        code,
        trade_date and at(f"{trade_date} 10:00"),
        seq,
        price,
        1.0,
        at(f"{received_date} 18:00"),
    )


# Synthetic messages with duplicates and null codes, timestamps and sequence numbers.
# The later messages set the timestamp of trade 2 and clear the timestamp of trade 3.
INITIAL_MESSAGES = [
    *[message("A", MONDAY, 1, 10.0, MONDAY)] * 2,
    message("A", None, 2, 11.0, MONDAY),
    message("B", MONDAY, 3, 20.0, MONDAY),
    message("C", MONDAY, None, 30.0, MONDAY),
    message(None, MONDAY, 4, 99.0, MONDAY),
]
LATER_MESSAGES = [
    *[message("A", TUESDAY, 2, 12.0, TUESDAY)] * 2,
    message("B", None, 3, 20.0, TUESDAY),
]
INITIAL_BARS = [("A", MONDAY, 10.0, 1), ("B", MONDAY, 20.0, 1), ("C", MONDAY, 30.0, 1)]
FINAL_BARS = [("A", MONDAY, 10.0, 1), ("A", TUESDAY, 12.0, 1), ("C", MONDAY, 30.0, 1)]


@pytest.fixture
def apply(spark, tmp_path):
    trading_days = [
        (day, at(f"{day} 09:00"), at(f"{day} 15:00")) for day in (MONDAY, TUESDAY)
    ]

    def apply_and_read(messages):
        bars = apply_trade_messages(
            messages,
            make_dataframe(spark, trading_days, schemas.TRADING_DAYS),
            str(tmp_path),
        )
        return bars.read().select("code", "trade_date", "close", "trades")

    return apply_and_read


def test_each_load_scans_source_once(spark, apply):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    for messages, expected_bars in (
        (INITIAL_MESSAGES, INITIAL_BARS),
        (LATER_MESSAGES, FINAL_BARS),
    ):
        rows_read.value = 0
        assert_same_rows(
            apply(
                make_dataframe(spark, messages, schemas.TICKS).mapInArrow(
                    count_rows, schemas.TICKS
                )
            ),
            expected_bars,
        )
        assert rows_read.value == len(messages)


@pytest.mark.parametrize("nothing", ["false", "code IS NULL"])
def test_empty_loads_leave_bars_unchanged(spark, apply, nothing):
    initial_df = make_dataframe(spark, INITIAL_MESSAGES, schemas.TICKS)
    assert_same_rows(apply(initial_df.filter(nothing)), [])
    apply(initial_df)
    assert_same_rows(apply(initial_df.filter(nothing)), INITIAL_BARS)


@pytest.mark.parametrize("stopped_at", ["bars", "trades"])
def test_initial_load_can_be_retried_after_crash(
    spark, tmp_path, apply, stop_before_publishing, stopped_at
):
    initial_df = make_dataframe(spark, INITIAL_MESSAGES, schemas.TICKS)
    stop_before_publishing(stopped_at)
    with pytest.raises(SimulatedCrash):
        apply(initial_df)
    assert_same_rows(apply(initial_df), INITIAL_BARS)
    assert_same_rows(
        open_table(spark, f"{tmp_path}/trades").read(), INITIAL_MESSAGES[1:-1]
    )
    assert_same_rows(
        apply(make_dataframe(spark, LATER_MESSAGES, schemas.TICKS)), FINAL_BARS
    )
