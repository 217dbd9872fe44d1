"""Edge case tests for each job with hand-calculated results, covering ties, nulls and window boundaries."""

from datetime import date, datetime, timedelta
from math import inf, log, nan, sqrt

import pytest

from candlemill.queries import (
    analytics,
    charts,
    checks,
    fetches,
    forecasting,
    listings,
    streams,
    trades,
)
from tests.support import assert_same_rows, at, bar, payload, write_dataset

START = date(2024, 2, 26)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``START``. Day 0 is a Monday, and day 3 is 29 February."""
    return START + timedelta(offset)


def moment(offset: int, time_of_day: str = "09:00") -> datetime:
    return at(f"{day(offset)} {time_of_day}")


def series(code: str, closes) -> list[tuple]:
    daily_closes = closes.items() if isinstance(closes, dict) else enumerate(closes)
    return [bar(code, moment(offset), close) for offset, close in daily_closes]


def listing(*rows: tuple) -> list[tuple]:
    """Build listing rows from (edition day offset, code, market, sector) tuples given in filing order."""
    return [
        (row_number, day(offset), code, None, *segment, None)
        for row_number, (offset, code, *segment) in enumerate(rows)
    ]


def make_calendar(*offsets: int) -> list[tuple]:
    return [
        (day(offset), moment(offset), moment(offset, "15:00")) for offset in offsets
    ]


def tick(
    code: str | None,
    offset: int,
    time_of_day: str,
    seq: int,
    price: float | None,
    qty: float = 1.0,
) -> tuple:
    return (
        code,
        moment(offset, time_of_day),
        seq,
        price,
        qty,
        moment(offset, time_of_day),
    )


# Two trades with the same timestamp, one duplicated, one on a window boundary, three invalid, and one the next day.
TICKS = [
    tick("A", 0, "09:00", 2, 12.0),
    tick("A", 0, "09:00", 1, 10.0),
    *[tick("A", 0, "09:04:59.999", 3, 8.0, 2.0)] * 2,
    tick("A", 0, "09:05", 4, 11.0, 4.0),
    tick("A", 0, "09:06", 5, nan),
    tick("A", 0, "09:07", 6, 99.0, 0.0),
    tick(None, 0, "09:08", 7, 99.0),
    tick("A", 1, "00:00", 8, 22.0),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(
        spark, write_dataset(tmp_path / job.__name__, tables)
    )


def test_returns_and_volatility(run):
    duplicate_bars = [
        bar("A", moment(0), 5),
        bar("A", moment(0, "14:00"), 0.5),
        bar("A", moment(0, "00:00"), None),
    ]
    result = run(
        analytics.returns_and_volatility,
        stocks=series("A", {2 * n: 1 + n % 2 for n in range(21)}) + duplicate_bars,
    )
    assert_same_rows(
        result.filter(result.trade_date.isin(day(0), day(38), day(40))).drop("code"),
        [
            (day(0), 1.0, None, None, None, None),
            (day(38), 2.0, day(36), 1.0, log(2), None),
            (day(40), 1.0, day(38), -0.5, -log(2), log(2) * sqrt(20 / 19)),
        ],
    )


def test_moving_average_bands(run):
    result = run(analytics.moving_average_bands, stocks=series("A", range(1, 76)))
    assert_same_rows(
        result.filter("close IN (4, 24, 25, 75)").drop("code", "trade_date"),
        [
            (4.0, None, None, None, None, None),
            (24.0, 22.0, None, None, None, None),
            (25.0, 23.0, 13.0, None, 13 + 2 * sqrt(52), 13 - 2 * sqrt(52)),
            (75.0, 73.0, 63.0, 38.0, 63 + 2 * sqrt(52), 63 - 2 * sqrt(52)),
        ],
    )


def test_max_drawdown(run):
    assert_same_rows(
        run(
            analytics.max_drawdown,
            stocks=series("A", [8, 8, 4, 8, 4])
            + series("B", [1, 1, 2])
            + series("C", [4, 3]),
        ),
        [
            ("A", 0.5, day(1), day(2), day(3)),
            ("B", 0.0, None, None, None),
            ("C", 0.25, day(0), day(1), None),
        ],
    )


def test_new_year_highs_and_lows(run):
    stocks = series(
        "A", {0: 9, 1: 5, 2: 5, 363: 1, 364: 5, 365: 6, 366: 1, 367: 0.5, 800: 99}
    )
    assert_same_rows(
        run(analytics.new_year_highs_and_lows, stocks=stocks),
        [
            ("A", day(365), "high", 6.0, 5.0, day(364)),
            ("A", day(367), "low", 0.5, 1.0, day(366)),
        ],
    )


def test_top_daily_movers(run):
    stocks = [row for code in "aBCDEFGHIJK" for row in series(code, [1, 2])]
    result = run(
        analytics.top_daily_movers,
        stocks=stocks + series("FLAT", [3, 3]) + series("DOWN", {-99: 4, 1: 1}),
    )
    gainers = [
        (day(1), "up", rank, code, 2.0, 2.0)
        for rank, code in enumerate("BCDEFGHIJK", 1)
    ]
    assert_same_rows(result, [*gainers, (day(1), "down", 1, "DOWN", 1.0, 0.25)])


def test_sector_index_and_breadth(run):
    stocks = series("A", [16, 20, 15]) + series("B", [8, 8, 80]) + series("C", [4, 3])
    rows = listing(
        (1, "A", None, "Old"),
        (1, "A", None, "Fish"),
        (1, "B", None, "Fish"),
        (0, "B", None, "Old"),
    )
    assert_same_rows(
        run(analytics.sector_index_and_breadth, stocks=stocks, listing=rows),
        [
            ("Fish", day(1), 2, 1, 0, 112.5),
            ("Fish", day(2), 1, 0, 1, 84.375),
            ("unknown", day(1), 1, 0, 1, 75.0),
        ],
    )


def test_turnover_by_segment(run):
    stocks = [
        bar("A", moment(3), 2, 10.0),
        bar("A", moment(3), 9, 5.0),
        bar("B", moment(0), 7, 0.0),
    ]
    stocks.append(bar("B", moment(4), 7, None))
    assert_same_rows(
        run(
            analytics.turnover_by_segment,
            stocks=stocks,
            listing=listing((0, "A", "Prime", None)),
        ).drop("month_start"),
        [
            ("sector", "Prime", "unknown", 1, 10.0, 20.0),
            ("sector", "unknown", "unknown", 1, 0.0, 0.0),
            ("market", "Prime", None, 1, 10.0, 20.0),
            ("market", "unknown", None, 1, 0.0, 0.0),
            ("all", None, None, 2, 10.0, 20.0),
        ],
    )


def test_market_beta(run):
    stocks = series("A", [16, 20] * 15 + [16]) + series("FLAT", [5] * 31)
    result = run(
        analytics.market_beta,
        stocks=stocks + series("SHORT", dict.fromkeys(range(50, 80), 1)),
    )
    assert_same_rows(result, [("A", 30, 2.0, 0.0, 1.0), ("FLAT", 30, 0.0, 0.0, None)])


def test_lookup_price_history(run):
    requests = [(1, moment(1), "A", 1), (2, moment(1, "00:00"), "A", 1)]
    requests += [(3, moment(1), "B ", 1), (4, moment(0), "B", 1)]
    stocks = [bar("A", moment(0), close) for close in (nan, 1, None, 1)] + series(
        "B", [1]
    )
    result = run(charts.lookup_price_history, stocks=stocks, chart_requests=requests)
    assert_same_rows(
        result.select("bar_no", "close"), [(1, None), (2, 1.0), (3, 1.0), (4, nan)]
    )


def test_future_trading_days(run):
    requests = [(1, moment(2, "00:00"), "A", 9)] * 2 + [
        (2, moment(5), "A", 1),
        (3, moment(0), None, 1),
    ]
    requests += [(4, moment(0), "A", 0), (5, moment(0), "A", 366)]
    assert_same_rows(
        run(
            charts.future_trading_days,
            chart_requests=requests,
            trading_days=make_calendar(2, 3, 7),
        ),
        [(1, 1, "A", day(3), 1), (1, 2, "A", day(7), 5), (2, 1, "A", day(7), 2)],
    )


def test_leap_day_request_lookback_starts_on_28_february(run):
    closes = {"2021-02-27": 99, "2021-02-28": 1, "2024-02-28": 1096, "2024-02-29": 99}
    stocks = [
        bar("A", f"{date_str} 09:00", close) for date_str, close in closes.items()
    ]
    requests = [
        (1, moment(3, "23:00"), "A", 2),
        (2, moment(3), "B", 365),
        (3, moment(3), "B", None),
    ]
    assert_same_rows(
        run(charts.answer_chart_requests, stocks=stocks, chart_requests=requests),
        [
            (1, "ok", 2, day(5), 1099.0),
            (2, "no_history", None, None, None),
            (3, "bad_horizon", None, None, None),
        ],
    )


def test_weekly_monthly_bars(run):
    stocks = series("A", {-1: 1, 3: 4, 4: 2, 5: None}) + [bar("A", moment(3), 9, 50.0)]
    assert_same_rows(
        run(charts.weekly_monthly_bars, stocks=stocks).drop("code"),
        [
            ("week", day(-7), 1.0, 1.0, 1.0, 1.0, 100.0, 1),
            ("week", day(0), 4.0, 4.0, 2.0, 2.0, 200.0, 2),
            ("month", date(2024, 2, 1), 1.0, 4.0, 1.0, 4.0, 200.0, 2),
            ("month", day(4), 2.0, 2.0, 2.0, 2.0, 100.0, 1),
        ],
    )


def test_calendar_filled_closes(run):
    stocks = series("A", {0: 1, 1: 9, 2: None, 7: 3})
    days = make_calendar(-1, 0, 2, 4, 7, 8)
    assert_same_rows(
        run(charts.calendar_filled_closes, stocks=stocks, trading_days=days).drop(
            "code"
        ),
        [
            (day(0), 1.0, day(0), 0),
            (day(2), 1.0, day(0), 1),
            (day(4), 1.0, day(0), 2),
            (day(7), 3.0, day(7), 0),
        ],
    )


def test_coverage_by_code(run):
    rows = listing(
        (1, "A", "PRO Market", None),
        *((1, code, None, None) for code in "ABC"),
        (0, "D", None, None),
    )
    stocks = series("A", [1, None]) * 2 + series("B", [1]) + series("D", [1])
    assert_same_rows(
        run(checks.coverage_by_code, stocks=stocks, listing=rows),
        [
            ("A", "current", 4, 2, day(0), day(1)),
            ("B", "stale", 1, 1, day(0), day(0)),
            ("C", "never_loaded", 0, 0, None, None),
            ("D", "not_eligible", 1, 1, day(0), day(0)),
        ],
    )


def test_price_spikes(run):
    stocks = series("EDGE", [4, 4, 8, 4, 2]) + series("EVEN", [1, 4, 6, 11])
    assert_same_rows(
        run(checks.price_spikes, stocks=stocks),
        [("EVEN", day(0), 1.0, 5.0, 0.2), ("EVEN", day(3), 11.0, 5.0, 2.2)],
    )


def test_frozen_price_runs(run):
    stocks = series("A", [1, 1, None, 1, 1, 1, 2, 2, 2, 2, 1, 1, 1, 1, 1]) * 2
    assert_same_rows(
        run(checks.frozen_price_runs, stocks=stocks),
        [("A", day(0), day(5), 5, 1.0, False), ("A", day(10), day(14), 5, 1.0, True)],
    )


def test_reconcile_trades_with_bars(run):
    ticks = [
        tick("A", 0, "15:00", 2, 101.0),
        tick("A", 0, "15:00", 1, 500.0),
        tick("B", 0, "10:00", 3, 98.0),
    ]
    ticks += [tick("C", 0, "10:00", 4, 1.0), tick("C", 1, "10:00", 5, 1.0)]
    stocks = [row for code in "ABD" for row in series(code, {0: 100, 2: 100})]
    assert_same_rows(
        run(checks.reconcile_trades_with_bars, stocks=stocks, ticks=ticks).drop(
            "trade_date"
        ),
        [
            ("A", 101.0, 100.0, "agree"),
            ("B", 98.0, 100.0, "differ"),
            ("C", 1.0, None, "no_bar"),
        ]
        + [("D", None, 100.0, "no_trades")],
    )


def test_provider_error_summary(run):
    # The error messages are synthetic.
    calls = [
        ("A", 0, "busy\nnow"),
        ("A", 1, "busy"),
        ("A", 1, None),
        ("B", 0, "busy"),
        ("B", 2, None),
        ("B", 3, ""),
    ]
    responses = [
        (
            response_id,
            symbol,
            moment(offset),
            payload({}) if error is None else None,
            error,
        )
        for response_id, (symbol, offset, error) in enumerate(calls)
    ]
    assert_same_rows(
        run(fetches.provider_error_summary, responses=responses),
        [("busy", 3, 2, 1, moment(0), moment(1)), ("", 1, 1, 0, moment(3), moment(3))],
    )


def test_projection_backtest(run):
    stocks = series("A", {offset: 17 + offset for offset in range(-16, 4)} | {7: 25})
    assert_same_rows(
        run(forecasting.projection_backtest, stocks=stocks),
        [("A", 20, 1, 1, 1 / 25, 5 / 25)],
    )


def test_trend_portfolio_backtest(run):
    def make_history(code: str, slope: int, *future_closes: float) -> list[tuple]:
        return series(
            code,
            {offset: 100 + slope * offset for offset in range(-59, 1)}
            | dict(enumerate(future_closes, 1)),
        )

    stocks = (
        make_history("UP", 1, 110, 121, 50)
        + make_history("B", 0, 90, 900)
        + make_history("A", 0)
        + make_history("FUND", -1)
    )
    eligible = [(0, code, None, None) for code in ("UP", "B", "A")]
    rows = listing(*eligible, (0, "FUND", "ETF・ETN", None), (2, "A", None, None))
    assert_same_rows(
        run(forecasting.trend_portfolio_backtest, stocks=stocks, listing=rows),
        [
            (day(0), 2, 1, 0.0, 1.0),
            (day(0), 4, 1, -0.1, 0.9),
            (day(0), 5, 1, 0.21, 1.21),
        ],
    )


def test_listing_changes(run):
    rows = [
        (0, "A", "x"),
        (0, "B", None),
        (0, "C", None),
        (3, "A", "y"),
        (3, "A", "x"),
        (3, "B", "x"),
        (3, "D", None),
    ]
    result = run(
        listings.listing_changes, listing=listing(*((*row, None) for row in rows))
    )
    assert_same_rows(
        result.select("edition", "code", "change", "old_market", "new_market"),
        [
            (day(3), "B", "changed", None, "x"),
            (day(3), "C", "removed", None, None),
            (day(3), "D", "added", None, None),
        ],
    )


def test_bars_with_listing_of_the_day(run):
    rows = listing(
        (1, "A", None, None),
        (2, "A", "Prime", None),
        (2, "A", "PRO Market", None),
        (3, "B", None, None),
    )
    result = run(
        listings.bars_with_listing_of_the_day,
        stocks=series("A", {0: 1, 1: 1, 2: 1, 9: None}),
        listing=rows,
    )
    assert_same_rows(
        result.select("edition", "market", "status"),
        [
            (None, None, "no_edition"),
            (day(1), None, "eligible"),
            (day(2), "PRO Market", "skipped"),
        ]
        + [(day(3), None, "unlisted")],
    )


def test_daily_bars_count_duplicate_ticks_in_batch_but_not_in_streaming(run):
    assert_same_rows(
        run(trades.daily_bars, ticks=TICKS).drop("code"),
        [
            (moment(0, "00:00"), 10.0, 12.0, 8.0, 11.0, 10.0),
            (moment(1, "00:00"), 22.0, 22.0, 22.0, 22.0, 1.0),
        ],
    )
    assert_same_rows(
        run(streams.stream_daily_bars, ticks=TICKS).drop("code"),
        [
            (day(0), 10.0, 12.0, 8.0, 11.0, 8.0, 4),
            (day(1), 22.0, 22.0, 22.0, 22.0, 1.0, 1),
        ],
    )


def test_five_minute_bars(run):
    assert_same_rows(
        run(trades.five_minute_bars, ticks=TICKS[:-1]).drop("code"),
        [
            (moment(0), 10.0, 12.0, 8.0, 8.0, 4.0, 3, 9.5),
            (moment(0, "09:05"), 11.0, 11.0, 11.0, 11.0, 4.0, 1, 11.0),
        ],
    )


def test_running_day_bars(run):
    assert_same_rows(
        run(trades.running_day_bars, ticks=TICKS).drop("code"),
        [
            (moment(0), 10.0, 12.0, 10.0, 12.0, 2.0, 11.0),
            (moment(0, "09:04:59.999"), 10.0, 12.0, 8.0, 8.0, 4.0, 9.5),
            (moment(0, "09:05"), 10.0, 12.0, 8.0, 11.0, 8.0, 10.25),
            (moment(1, "00:00"), 22.0, 22.0, 22.0, 22.0, 1.0, 22.0),
        ],
    )


def test_quote_at_request_time(run):
    lookups = [
        ("08:59", "A"),
        ("09:00", "A"),
        ("09:04:59.9989", "A"),
        ("23:05", "A"),
        ("23:05", None),
    ]
    requests = [
        (request_id, moment(0, time_of_day), code, 1)
        for request_id, (time_of_day, code) in enumerate(lookups)
    ] * 2
    assert_same_rows(
        run(trades.quote_at_request_time, ticks=TICKS, chart_requests=requests).select(
            "request_id", "price", "age_ms"
        ),
        [
            (0, None, None),
            (1, 12.0, 0),
            (2, 12.0, 299_998),
            (3, 11.0, 14 * 3_600_000),
            (4, None, None),
        ],
    )


def test_stream_latest_quotes(run):
    assert_same_rows(
        run(streams.stream_latest_quotes, ticks=TICKS),
        [("A", moment(1, "00:00"), 22.0, 11.0, 2.0)],
    )


def test_stream_price_alerts(run):
    ticks = [
        tick("A", 3, "10:00", seq, price)
        for seq, price in ((4, 110.0), (3, 105.0), (2, 104.9), (1, 95.0))
    ]
    assert_same_rows(
        run(
            streams.stream_price_alerts, ticks=ticks, stocks=series("A", {0: 100, 3: 1})
        ).select("direction", "price"),
        [("up", 105.0), ("down", 95.0)],
    )


def test_stream_feed_delays(run):
    event_times = [moment(0, "09:59"), moment(0, "09:00"), moment(0, "08:59"), None]
    assert_same_rows(
        run(
            streams.stream_feed_delays,
            ticks=[("A", ts, 1, 1.0, 1.0, moment(0, "10:00")) for ts in event_times],
        ),
        [
            (moment(0, start), 4, 2, 1, 1)
            for start in ("09:15", "09:30", "09:45", "10:00")
        ],
    )


def test_stream_trend_refresh(run):
    stocks = series("A", {1: 2, 3: 6, 4: inf}) + series("B", [1]) + series("B", [3])
    assert_same_rows(
        run(streams.stream_trend_refresh, stocks=stocks),
        [("A", 2, day(3), 6.0, 16.0), ("B", 2, day(0), 2.0, 2.0)],
    )
