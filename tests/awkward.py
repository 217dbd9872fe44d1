"""A small market dataset of edge cases. All rows, error messages and corrupt files are synthetic test data.

Values are sampled from small sets, so that ties, duplicates and exact boundary values are common.
"""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from math import inf, isfinite, nan
from random import Random

from tests.support import at, bar, tokyo_to_epoch_ms
from tests.workbook_files import build_listing_workbook, build_workbook

# The last two codes sort in opposite orders by code point and by UTF-16 code unit.
CODES = ["1301", "130A", "0100023", "100041'B", "", "1301 ", "X.T", "ｚ", "😀"]
MARKETS = [
    "Prime",
    "Prime",
    "Growth",
    None,
    "",
    "ETF・ETN",
    "TOKYO PRO Market",
    "pro market",
    "ETF･ETN",
]
ISSUERS = ["A", "A", "A", None]
INVALID_VALUES = [None, nan, inf, -inf, 0.0, -1.0]
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
DAYS = [date(2021, 12, 1) + timedelta(offset) for offset in range(1230)]
OPEN_DAYS = [day for day in DAYS if day.weekday() < 5 and day.day != 11]
EDGE_TIMES = [
    "2022-03-13 23:59:59.999",
    "2022-03-14 00:00:00",
    "2023-03-12 02:30:00",
    "2023-11-05 15:30:00.120",
    "2024-02-29 09:00:00",
    "2025-03-14 23:59:59.999",
    "2025-03-15 00:00:00",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    stocks = _generate_stocks(rng)
    return {
        "trading_days": [
            (day, datetime.combine(day, time(9)), datetime.combine(day, time(15)))
            for day in OPEN_DAYS
        ],
        "stocks": stocks,
        "listing": _generate_listing(rng),
        "listing_workbooks": _generate_workbooks(rng),
        "skip_lists": [
            (i, f"list {i}", words)
            for i, words in enumerate(
                [
                    ["ETF・ETN", "PRO Market"],
                    None,
                    [],
                    [None],
                    [""],
                    [".*", "%"],
                    ["ime", None],
                ]
            )
        ],
        "responses": _generate_responses(rng, stocks),
        "response_lines": _generate_response_lines(rng),
        "stocks_legacy": _generate_legacy_bars(rng),
        "ticks": _generate_ticks(rng),
        "chart_requests": _requests(rng),
    }


def _generate_stocks(rng: Random) -> list[tuple]:
    market_returns = {day: rng.gauss(0, 0.02) for day in OPEN_DAYS}
    rows = []
    for code_index, code in enumerate(CODES):
        price = 60.0
        for day in OPEN_DAYS[code_index * 20 : -20 - code_index % 3 * 3]:
            price = max(
                8.0,
                price
                * (1 + market_returns[day] * (code_index % 3) + rng.gauss(0, 0.015)),
            )
            if rng.random() < 0.15 or (
                code == "130A" and date(2022, 9, 1) < day < date(2023, 11, 1)
            ):
                continue
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                close = float(round(price) + rng.choice([0, 0, 0, 1])) * (
                    10 if rng.random() < 0.01 else 1
                )
                values = [
                    close - rng.choice([0, 1]),
                    close + rng.choice([-3, 0, 2, 2]),
                    close - 2,
                    close,
                ]
                values.append(rng.choice([100.0, 200.0, 900.0]))
                time_of_day = rng.choice(
                    [
                        time(9),
                        time(9),
                        time(9),
                        time(0),
                        time(15),
                        time(10, 15, 7, 120_000),
                    ]
                )
                row = (
                    code,
                    datetime.combine(day, time_of_day),
                    *_inject_invalid_values(rng, values, 0.03),
                )
                rows += [row] * rng.choice([1, 1, 2])
    rows += [
        bar("FLAT", datetime.combine(day, time(9)), 50) for day in OPEN_DAYS[400:820]
    ]
    rows += [
        bar("RISING", datetime.combine(day, time(9)), 100 + i)
        for i, day in enumerate(OPEN_DAYS[700:800])
    ]
    rows += [bar("ONE DAY", "2025-02-27 09:00:00", close) for close in (5, 7, 7)]
    rows += [
        bar("TWO DAYS", "2022-03-16 09:00:00", 90_000),
        bar("TWO DAYS", "2022-03-17 09:00:00", 90_010),
    ]
    rows += [
        bar("BLANK", "2024-01-04 09:00:00", invalid_value, invalid_value)
        for invalid_value in INVALID_VALUES
    ]
    rows += [
        bar("EDGES", timestamp, 10 + i)
        for i, timestamp in enumerate([*EDGE_TIMES, "1969-12-31 23:59:59.999500"])
    ]
    return rng.sample(rows, len(rows))


def _generate_listing(rng: Random) -> list[tuple]:
    snapshot_dates = [
        date(2022 + month // 12, month % 12 + 1, 28)
        for month in (0, 1, 2, 5, 7, 8, 11, 12, 23, 24, 35, 37)
    ]
    rows = [
        (
            snapshot_date,
            code,
            rng.choice(ISSUERS),
            rng.choice(MARKETS if code_index % 2 else MARKETS[:2]),
            sector,
            industry,
        )
        for snapshot_date in snapshot_dates
        for code_index, code in enumerate([*CODES, "NEVER", "FLAT", None, "RISING"])
        for sector, industry in [
            (rng.choice(["Food", "Steel", None]), "Fish" if code_index != 3 else None)
        ]
        for _ in range(
            rng.choice([0, 1, 1, 1, 2])
            if snapshot_date < snapshot_dates[-1]
            else rng.choice([1, 2])
        )
    ]
    return [(2**40 + i, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]


def _generate_workbooks(rng: Random) -> list[tuple]:
    valid_workbook = build_listing_workbook(
        [
            (code, rng.choice(MARKETS))
            for code in [*CODES, *CODES, 1301, 1301.0, 1.5, None]
        ]
    )
    files = [
        valid_workbook,
        valid_workbook,
        b"",
        valid_workbook[:300],
        b"<html>moved</html>",
        build_workbook({"sheet1": ""}),
        build_listing_workbook([]),
    ]
    return [
        (2**40 + i, f"../一覧 {i}.xlsx", content) for i, content in enumerate(files)
    ]


def _random_payload(rng: Random) -> dict | None:
    recent_times = [
        f"2025-03-{day:02d} {time_of_day}"
        for day in range(3, 19)
        for time_of_day in ("09:00:00", "13:01:02.500")
    ]
    timestamps = [
        tokyo_to_epoch_ms(rng.choice(recent_times + EDGE_TIMES))
        for _ in range(rng.choice([0, 1, 12, 30, 30]))
    ]
    payload = {
        name: _inject_invalid_values(
            rng, [rng.choice([60.0, 60.0, 60.0, 61.5]) for _ in timestamps], 0.03
        )
        for name in OHLCV_COLUMNS
    }
    payload["timestamp"] = sorted(timestamps) if rng.random() < 0.5 else timestamps
    invalid_overrides = [{"low": None}, {"timestamp": None}]
    invalid_overrides += [
        {"close": [*payload["close"], 1.0]},
        {"timestamp": [*timestamps[1:], None]},
    ]
    return (
        None
        if rng.random() < 0.1
        else payload | rng.choice([{}] * 16 + invalid_overrides)
    )


def _build_symbols() -> list[str]:
    return [f"{code}.T" for code in [*CODES[1:], "NEW", "EDGES"]] + [
        "1301.t",
        "1301",
        "1301.S",
    ]


def _random_error(rng: Random) -> str | None:
    return rng.choice([None] * 5 + ["", "busy", "busy\n  at step 2", "\nno first line"])


def _generate_responses(rng: Random, stocks: list[tuple]) -> list[tuple]:
    fetch_times = [
        at("2025-03-14 14:59:59"),
        at("2025-03-17 15:00:00"),
        at("2025-03-18 10:00:00"),
    ]
    rows = [
        (symbol, rng.choice(fetch_times), _random_payload(rng), _random_error(rng))
        for symbol in _build_symbols()
        for _ in range(rng.choice([1, 2, 5]))
    ]
    for code, ratio in (("1301", 2), ("FLAT", 1)):
        stored_bars = [row for row in stocks if row[0] == code][:200]
        payload = {
            name: [row[2 + i] and row[2 + i] / ratio for row in stored_bars]
            for i, name in enumerate(OHLCV_COLUMNS)
        }
        rows.append(
            (
                f"{code}.T",
                fetch_times[-1],
                payload
                | {
                    "timestamp": [tokyo_to_epoch_ms(str(row[1])) for row in stored_bars]
                },
                None,
            )
        )
    rows += [("RISING.T", fetch_times[0], None, "busy")]
    return [(2**40 + i, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]


def _generate_response_lines(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(160):
        payload = _random_payload(rng)
        for name in OHLCV_COLUMNS if payload else ():
            payload[name] = payload[name] and [
                value if value and isfinite(value) else None for value in payload[name]
            ]
        response = {
            "symbol": rng.choice(_build_symbols()),
            "payload": payload,
            "error": _random_error(rng),
        }
        overrides = [
            {"symbol": 1301},
            {"symbol": None},
            {"error": 5},
            {"extra": [{}]},
            {"payload": "none"},
            {"payload": []},
        ]
        overrides.append({"payload": (payload or {}) | {"open": ["n/a"]}})
        line = json.dumps(
            response | rng.choice([{}] * 25 + overrides), sort_keys=rng.random() < 0.5
        )
        line = rng.choice(
            [line] * 25
            + [f" {line}\t", line[:-1], f"{line} x", line * 2, f"[{line}]", "", "null"]
        )
        base_time = rng.choice([at("2025-03-11 23:50:00"), at("2025-03-14 23:50:00")])
        rows += [
            (base_time + timedelta(seconds=150 * rng.randrange(14)), line)
        ] * rng.choice([1, 1, 2])
    later_row = (
        at("2025-03-17 12:00:00"),
        json.dumps({"symbol": "1301.T", "payload": None, "error": ""}),
    )
    return [
        (2**40 + i, *row)
        for i, row in enumerate([*rng.sample(rows, len(rows)), later_row])
    ]


def _generate_legacy_bars(rng: Random) -> list[tuple]:
    zones = ["UTC", "Asia/Tokyo", "America/New_York", "Asia/Kolkata", "EST", "ROC"]
    zones += ["JST", "+09:00", "utc", "UTC ", None]
    raw_timestamps = [
        "2023-03-12 02:30:00",
        "2023-11-05 01:30:00",
        "2024-02-29 23:59:59.120000",
        "2023-02-29 09:00:00",
    ]
    raw_timestamps += [
        "2023-01-05 24:00:00",
        "2023-01-05 09:00:60",
        "2023-01-05T09:00:00",
        "2023-01-05 09:00:00.12",
    ]
    raw_timestamps += [
        "2023-01-05 09:00:00\n",
        " 2023-01-05 09:00:00",
        "２０２３-01-05 09:00:00",
        "2023-1-5 9:00:00",
        "",
        None,
    ]
    rows = [
        (zone, "1301", raw_timestamp, *_inject_invalid_values(rng, [1.0] * 5, 0.2))
        for zone in zones
        for raw_timestamp in raw_timestamps
    ]
    return [(2**40 + i, *row) for i, row in enumerate(rows)]


def _random_timestamp(rng: Random) -> datetime:
    days = [
        "1970-01-01",
        "2024-03-10",
        "2025-02-27",
        "2025-02-28",
        "2025-03-03",
        "2025-03-14",
        "2025-03-17",
    ]
    times = [
        "00:00:00",
        "02:30:00",
        "09:00:00",
        "09:00:00",
        "09:04:59.999999",
        "09:05:00",
        "09:15:00",
    ]
    times += ["11:00:00.000500", "15:00:00", "15:00:00.000001", "23:59:59.999999"]
    return at(f"{rng.choice(days)} {rng.choice(times)}")


def _generate_ticks(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(1200):
        event_time = _random_timestamp(rng)
        delay = timedelta(seconds=rng.choice([0, 60, 60.001, 3600, 3601, 300_000]))
        received_at = rng.choice(
            [event_time + delay, event_time + delay, at("2025-03-18 00:00:00")]
        )
        values = _inject_invalid_values(
            rng,
            [rng.choice([20.0, 47.5, 50.0, 52.5, 80.0]), rng.choice([100.0, 300.0])],
            0.08,
        )
        code = rng.choice(["1301"] * 5 + ["FLAT", "W1", None, *CODES])
        ts = None if rng.random() < 0.04 else event_time
        rows += [
            (code, ts, 2**40 + rng.randrange(90), *values, received_at)
        ] * rng.choice([1, 1, 2])
    return rng.sample(rows, len(rows))


def _requests(rng: Random) -> list[tuple]:
    outlier_times = [
        "2021-01-01 10:00:00",
        "2024-02-29 10:00:00",
        "2025-03-16 10:00:00",
        "2025-04-10 10:00:00",
    ]
    timestamps = [_random_timestamp(rng) for _ in range(150)] + [
        at(timestamp) for timestamp in outlier_times for _ in range(15)
    ]
    codes = [*CODES, "ONE DAY", "TWO DAYS", "BLANK", "EDGES", "FLAT", "1301.T", None]
    horizons = [1, 5, 5, 30, 365, 366, 0, -5, None, 2**31 - 1]
    rows = [
        (2**40 + i, timestamp, rng.choice(codes), rng.choice(horizons))
        for i, timestamp in enumerate(timestamps)
    ]
    return rows + rows[::7]


def _inject_invalid_values(
    rng: Random, values: list[float], probability: float
) -> list[float | None]:
    return [
        rng.choice(INVALID_VALUES) if rng.random() < probability else value
        for value in values
    ]
