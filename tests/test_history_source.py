"""Tests for the price history data source. All provider responses and error messages are synthetic."""

from datetime import date
from math import nan

import pytest
from pyspark.errors import StreamingQueryException

from candlemill.conventions import DateRange
from candlemill.plans.read_through import read_through
from candlemill.schemas import BARS
from candlemill.sources.history_source import (
    HISTORY_SCHEMA,
    INVALID_PAYLOAD_ERROR,
    register_history_source,
)
from candlemill.sources.providers import RateLimits
from candlemill.sources.tables import open_table
from candlemill.streaming.polling import poll_provider
from tests.support import (
    assert_same_rows,
    at,
    bar,
    make_dataframe,
    read_logged_calls,
    make_logging_client,
    payload,
)

MARCH = DateRange(date(2025, 3, 1), date(2025, 3, 14))
CLOSES = {
    "2025-02-28 23:59:59.999": 1.0,
    "2025-03-01": 2.0,
    "2025-03-10 09:00": None,
    "2025-03-14 15:00:00.500": 4.0,
}
RESPONSES = {
    "1301.T": payload(CLOSES),
    "130A.T": payload(CLOSES | {"2025-03-10 09:00": nan}),
    "2000.T": "busy",
    "3000.S": payload(CLOSES, low=[]),
}
SYMBOLS = [*RESPONSES, "NONE.T"]
ROWS = [
    (symbol, at(timestamp).date(), *bar(symbol, timestamp, close)[1:], None)
    for symbol in SYMBOLS[:2]
    for timestamp, close in list(CLOSES.items())[1:]
] + [
    (symbol, date(2025, 3, day), *[None] * 6, error)
    for symbol, error in (("2000.T", "busy"), ("3000.S", INVALID_PAYLOAD_ERROR))
    for day in range(1, 15)
]


@pytest.fixture(scope="module")
def log(tmp_path_factory):
    return tmp_path_factory.mktemp("calls")


@pytest.fixture(scope="module")
def source(spark, log):
    symbols = make_dataframe(
        spark, [(symbol,) for symbol in [*SYMBOLS, "1301.T", None]], "symbol string"
    )
    return register_history_source(
        symbols, make_logging_client(log, RESPONSES), MARCH, RateLimits(2)
    )


@pytest.fixture(scope="module")
def history(source):
    """Return a DataFrame shared by all filter cases. Pushed-down filters must not leak between queries."""
    return source.read()


@pytest.mark.parametrize(
    "condition, symbols, days",
    [
        (
            "symbol = '1301.T' AND trade_date > '2025-03-01' AND trade_date < '2025-03-14'",
            ["1301.T"],
            (2, 13),
        ),
        ("true", SYMBOLS, (1, 14)),
        (
            "symbol IN ('130A.T', '2000.T', 'UNLISTED') AND trade_date = '2025-03-10'",
            ["130A.T", "2000.T"],
            (10, 10),
        ),
        (
            "symbol LIKE '130%' AND symbol != '1301.T' AND datetime < '2025-03-11'",
            ["130A.T"],
            (1, 10),
        ),
        (
            "symbol NOT LIKE '%.T' AND trade_date IN (DATE '2025-03-03', DATE '2026-01-01')",
            ["3000.S"],
            (3, 14),
        ),
        (
            "symbol < '2' AND datetime >= '2025-03-14 15:00:00.5' AND close > 3",
            SYMBOLS[:2],
            (14, 14),
        ),
        ("symbol = '1301.T' OR error IS NOT NULL", SYMBOLS, (1, 14)),
        ("trade_date >= '2025-04-01'", [], ()),
    ],
)
def test_filter_pushdown_limits_provider_requests(
    spark, history, log, condition, symbols, days
):
    prior_call_count = len(read_logged_calls(log))
    assert_same_rows(
        history.filter(condition),
        make_dataframe(spark, ROWS, HISTORY_SCHEMA).filter(condition),
    )
    expected_calls = [
        [symbol, *(str(date(2025, 3, day)) for day in days)] for symbol in symbols
    ]
    assert (
        sorted(call[:3] for call in read_logged_calls(log)[prior_call_count:])
        == expected_calls
    )


def test_union_of_separate_reads_keeps_filters_independent(source):
    union_df = (
        source.read()
        .filter("symbol = '1301.T'")
        .union(source.read().filter("symbol = '130A.T'"))
    )
    assert_same_rows(union_df, ROWS[:6])


def test_read_through_fetches_only_missing_range_per_code(spark, tmp_path):
    stored = [bar("1301", "2025-03-01 09:00", 7)] * 2 + [
        bar("2000", "2025-03-12", 8),
        bar("DONE", "2025-03-14", 9),
    ]
    ignored = [
        bar("130A", "2025-02-28", 1),
        bar("130A", "2025-03-15", 1),
        bar("UNWANTED", "2025-03-03", 1),
    ]
    codes = make_dataframe(
        spark,
        [("1301",), ("1301",), ("130A",), ("2000",), ("DONE",), (None,)],
        "code string",
    )
    bars = read_through(
        make_dataframe(spark, stored + ignored, BARS),
        codes,
        make_logging_client(tmp_path, RESPONSES),
        MARCH,
    )

    fetched = [
        (row[0].removesuffix(".T"), *row[2:-1], "provider", None) for row in ROWS[1:6]
    ]
    error_row = ("2000", *[None] * 6, "provider", "busy")
    assert_same_rows(
        bars, [*((*row, "stored", None) for row in stored), *fetched, error_row]
    )
    requested_starts = {
        symbol: start for symbol, start, *_ in read_logged_calls(tmp_path)
    }
    assert requested_starts == {
        "1301.T": "2025-03-02",
        "130A.T": "2025-03-01",
        "2000.T": "2025-03-13",
    }
    assert len(read_logged_calls(tmp_path)) == 3


def test_stream_fetches_incrementally_and_writes_exactly_once_after_crash(
    spark, tmp_path, stop_before_publishing
):
    symbols = make_dataframe(spark, [("1301.T",), ("2000.T",)], "symbol string")
    client = make_logging_client(tmp_path, RESPONSES)

    def poll_until(end_day: int):
        source = register_history_source(
            symbols,
            client,
            DateRange(MARCH.start, date(2025, 3, end_day)),
            RateLimits(1),
        )
        return poll_provider(source, f"{tmp_path}/out").finish()

    assert poll_until(10).count() == 2
    stop_before_publishing("bars")
    with pytest.raises(StreamingQueryException, match="stopped before publishing"):
        poll_until(14)
    assert_same_rows(poll_until(14), [("1301", *row[2:-1]) for row in ROWS[:3]])
    requested_ranges = [
        call[1:3] for call in read_logged_calls(tmp_path) if call[0] == "1301.T"
    ]
    assert requested_ranges == [
        ["2025-03-01", "2025-03-10"],
        *[["2025-03-11", "2025-03-14"]] * 2,
    ]
    failed_requests = [
        ("2000.T", *map(date.fromisoformat, date_range), "busy")
        for date_range in requested_ranges[:2]
    ]
    assert_same_rows(
        open_table(spark, f"{tmp_path}/out/missed").read(), failed_requests
    )
