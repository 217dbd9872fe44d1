import re
from datetime import date, datetime
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark import TaskContext

from candlemill import schemas
from candlemill.operators.history import pack_history, to_stock_rows, unpack_history
from candlemill.operators.legacy import to_text_bars, with_exchange_time
from candlemill.plans import ingest
from candlemill.plans.cleaning import write_spliced_histories
from candlemill.plans.ingest import ResumableLoadConfig
from candlemill.queries import conversions, listings, loads, sql
from candlemill.sources.dataset import read_table
from candlemill.sources.providers import RateLimits, LiveProvider
from candlemill.sources.tables import ensure_bar_table, open_table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    bar,
    make_dataframe,
    read_logged_calls,
    make_logging_client,
    payload,
    read_records,
    collect_rows,
    run_sql,
    write_dataset,
)
from tests.workbook_files import build_listing_workbook

AS_OF = date(2022, 3, 11)
DAY_ONE = "2022-03-10 09:00:00"
DAY_TWO = "2022-03-11 09:00:00"


def test_load_market_end_to_end(spark, tmp_path):
    listing = [
        (1301, "Prime"),
        (1301, "Prime"),
        (1305, "ETF・ETN"),
        *((code, None) for code in range(1401, 1407)),
    ]
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists/main.xlsx").write_bytes(build_listing_workbook(listing))
    # Simulate a failed download.
    (tmp_path / "lists/broken.xlsx").write_text("<html>")
    responses = {
        "1301.T": payload(
            {
                "2019-03-10 09:00:00": 1.0,
                DAY_ONE: 104.0,
                DAY_TWO: 102.0,
                "2022-03-12 00:00:00": 1.0,
            }
        ),
        "1305.T": payload({DAY_ONE: 1.0}),
        "1401.T": payload({DAY_ONE: float("nan")}, volume=[None]),
        "1402.T": "no data for symbol",
        "1403.T": payload({DAY_ONE: 1.0}, timestamp=[10**18]),
        "1404.T": payload({}),
        "1405.T": payload({DAY_ONE: 1.0, DAY_TWO: 2.0}, close=[1.0]),
    }
    load_args = (
        spark,
        f"{tmp_path}/lists",
        f"{tmp_path}/stocks",
        make_logging_client(tmp_path, responses),
        AS_OF,
    )
    expected = [bar("1301", DAY_ONE, 104), bar("1301", DAY_TWO, 102)] * 2 + [
        bar("1401", DAY_ONE, None, None)
    ]

    assert_same_rows(
        ingest.load_market(
            *load_args, run_dir=f"{tmp_path}/run", sitting=ResumableLoadConfig(2)
        ).read(),
        expected,
    )
    requested_codes = (1301, 1401, 1402, 1402, 1402, 1403, 1404, 1405, 1406)
    assert sorted(call[0] for call in read_logged_calls(tmp_path)) == [
        f"{code}.T" for code in requested_codes
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/run/errors").select(
            "symbol", "problem", "error"
        ),
        [("1402.T", "error", "no data for symbol"), ("1403.T", "impossible_time", None)]
        + [("1405.T", "unequal_lengths", None)],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/run/unreadable_workbooks")
        .first()
        .path.endswith("lists/broken.xlsx")
    )
    assert_same_rows(ingest.load_market(*load_args, once=True).read(), expected)
    assert_same_rows(
        ingest.load_market(*load_args, sitting=ResumableLoadConfig(1)).read(),
        expected * 2,
    )


def test_resumed_workbook_load_does_not_refetch_completed_symbols(
    spark, tmp_path, stop_before_publishing
):
    codes = [str(code) for code in range(1301, 1313)]
    (tmp_path / "list.xlsx").write_bytes(
        build_listing_workbook([(code, None) for code in codes])
    )
    client = make_logging_client(
        tmp_path, {f"{code}.T": payload({DAY_ONE: 5.0}) for code in codes}
    )
    load_args = (spark, f"{tmp_path}/list.xlsx", f"{tmp_path}/stocks", client, AS_OF)
    stop_before_publishing("stocks", after=1)
    with pytest.raises(SimulatedCrash):
        ingest.load_market(*load_args, sitting=ResumableLoadConfig(2))
    completed_symbols = [
        f"{row.code}.T"
        for row in open_table(spark, f"{tmp_path}/stocks").read().collect()
    ]
    assert 0 < len(completed_symbols) < len(codes)

    assert_same_rows(
        ingest.load_market(*load_args, sitting=ResumableLoadConfig(1)).read(),
        [bar(c, DAY_ONE, 5) for c in codes],
    )
    assert sorted(
        call[0] for call in read_logged_calls(tmp_path) if call[0] in completed_symbols
    ) == sorted(completed_symbols)


def test_load_reports_every_listed_code_and_skips_failed_responses(spark, tmp_path):
    timestamp = "2025-03-14 09:00:00"
    valid_payload = payload({"2022-03-13 09:00:00": 1.0, "2025-03-14 09:00:00": 2.0})
    calls = [
        ("A", None, "busy"),
        ("A", valid_payload, None),
        ("B", valid_payload, ""),
        ("C", valid_payload | {"low": []}, None),
    ]
    tables = {
        "listing_workbooks": [
            (1, "list.xlsx", build_listing_workbook([(code, None) for code in "AABCD"]))
        ],
        "responses": [
            (i, f"{code}.T", at(timestamp), body, error)
            for i, (code, body, error) in enumerate(calls)
        ],
    }
    data_dir = write_dataset(tmp_path, tables)
    assert_same_rows(
        loads.ingest_price_history(spark, data_dir), [bar("A", timestamp, 2)] * 2
    )
    assert_same_rows(
        loads.unattended_market_load(spark, data_dir),
        [("A", 2, 2, "loaded", 2, at(timestamp)), ("B", 1, 3, "gave_up", 0, None)]
        + [("C", 1, 1, "unsound", 0, None), ("D", 1, 1, "no_data", 0, None)],
    )


def test_archived_workbook_load_joins_symbols_to_latest_responses(spark, dataset):
    query = f"SELECT symbol, datetime, {sql.OHLCV} FROM {sql.unnest_bars(sql.LATEST_RESPONSES)}"
    fetched_bars = collect_rows(
        run_sql(
            dataset, f"{query} WHERE error IS NULL AND datetime::DATE {sql.LOAD_PERIOD}"
        )
    )
    codes = [row.code for row in listings.eligible_symbols(spark, dataset).collect()]
    expected = [
        (code, *values)
        for code in codes
        for symbol, *values in fetched_bars
        if symbol == f"{code}.T"
    ]
    assert expected
    assert_same_rows(loads.ingest_price_history(spark, dataset), expected)


def test_load_resumes_after_planned_stop_and_after_crash(
    spark, tmp_path, stop_before_publishing
):
    codes = [str(code) for code in range(1301, 1321)] + ["1301"]
    universe = make_dataframe(
        spark,
        [(code, f"{code}.T") for code in [*codes, "FAILS"]],
        "code string, symbol string",
    )
    client = make_logging_client(
        tmp_path,
        {f"{code}.T": payload({DAY_ONE: 5.0}) for code in codes} | {"FAILS.T": "busy"},
    )
    path = f"{tmp_path}/stocks"

    def run_load(**options) -> bool:
        return ingest.resume_load(
            universe,
            client,
            ensure_bar_table(spark, path),
            AS_OF,
            sitting=ResumableLoadConfig(waves=3, **options),
        )

    assert not run_load(stop_after=1)
    completed_symbols = {
        row.symbol
        for row in ingest.read_completed_responses(
            open_table(spark, path), AS_OF
        ).collect()
    }
    stored_bars = collect_rows(open_table(spark, path).read())
    assert 0 < len(stored_bars) < len(codes)

    stop_before_publishing("stocks")
    with pytest.raises(SimulatedCrash):
        run_load()
    assert_same_rows(open_table(spark, path).read(), stored_bars)

    assert run_load()
    calls = [call[0] for call in read_logged_calls(tmp_path)]
    assert all(calls.count(symbol) == 1 for symbol in completed_symbols)
    assert run_load()
    assert len(read_logged_calls(tmp_path)) == len(calls)
    assert_same_rows(
        open_table(spark, path).read(), [bar(code, DAY_ONE, 5) for code in codes]
    )


def test_invalid_timezone_is_rejected_before_any_provider_call(spark, tmp_path):
    universe = make_dataframe(spark, [("1301", "1301.T")], "code string, symbol string")
    table = ensure_bar_table(spark, f"{tmp_path}/stocks")
    client = make_logging_client(tmp_path, {})
    with pytest.raises(Exception, match="INVALID_TIMEZONE"):
        ingest.load_histories(
            universe, client, table, f"{tmp_path}/run", AS_OF, tz="Tokyo"
        )
    assert read_logged_calls(tmp_path) == []


def test_task_retries_do_not_drop_or_duplicate_bars(spark, tmp_path):
    codes = [str(code) for code in range(1000, 2000)]
    history = payload({DAY_ONE: 5.0})
    requested_symbols = []

    def flaky_client(symbol, start, end):
        requested_symbols.append(symbol)
        if TaskContext.get().attemptNumber() == 0 and len(requested_symbols) > 300:
            (tmp_path / "lost").touch()
            raise ConnectionAbortedError("stands for a lost executor")
        return history

    universe = make_dataframe(
        spark, [(code, f"{code}.T") for code in codes], "code string, symbol string"
    )
    table = ensure_bar_table(spark, f"{tmp_path}/stocks")
    ingest.load_histories(
        universe,
        LiveProvider(flaky_client, RateLimits(2)),
        table,
        f"{tmp_path}/run",
        AS_OF,
    )
    assert (tmp_path / "lost").exists()
    assert_same_rows(table.read(), [bar(code, DAY_ONE, 5) for code in codes])


def test_strict_unpack_raises_with_symbol_even_for_count(spark):
    rows = [
        ("A.T", payload({DAY_ONE: 1.0})),
        ("B.T", None),
        ("C.T", payload({DAY_ONE: 1.0}, close=[])),
    ]
    schema = f"symbol string, payload {schemas.PAYLOAD}"
    assert unpack_history(make_dataframe(spark, rows, schema)).count() == 1
    assert (
        unpack_history(make_dataframe(spark, rows[:2], schema), strict=True).count()
        == 1
    )
    with pytest.raises(Exception, match="unsound payload for C.T: unequal_lengths"):
        unpack_history(make_dataframe(spark, rows, schema), strict=True).count()


def test_pack_and_export_round_trips_are_lossless(spark, awkward):
    stocks = read_table(spark, awkward, "stocks").filter("year(datetime) > 1970")
    expected = run_sql(
        awkward,
        f"SELECT code, datetime, {sql.OHLCV_NAN_TO_NULL} FROM stocks WHERE year(datetime) > 1970",
    )
    payloads = pack_history(stocks).selectExpr(
        "symbol", f"struct({', '.join(schemas.PAYLOAD_ARRAYS)}) AS payload"
    )
    assert_same_rows(to_stock_rows(unpack_history(payloads)), expected)
    imported = with_exchange_time(
        to_text_bars(stocks).selectExpr("*", "'Asia/Tokyo' AS host_zone")
    )
    assert_same_rows(
        imported.select("code", "exchange_time", *schemas.OHLCV_COLUMNS), expected
    )


def test_malformed_lines_and_provider_errors_are_written_separately(spark, tmp_path):
    # Synthetic lines: one truncated, one failed call and one without a payload.
    raw_lines = [
        '{"symbol": "A.T", "pay',
        '{"symbol": "B.T", "error": "busy"}',
        '{"symbol": "C.T"}',
    ]
    lines = make_dataframe(
        spark,
        [(i, at(DAY_ONE), text) for i, text in enumerate(raw_lines)],
        schemas.RESPONSE_LINES,
    )
    assert (
        ingest.load_json_lines(
            lines, ensure_bar_table(spark, f"{tmp_path}/stocks"), str(tmp_path)
        ).count()
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(0, at(DAY_ONE), raw_lines[0], "not_an_object")],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/errors"), [(1, at(DAY_ONE), "B.T", "busy")]
    )


@pytest.mark.parametrize(
    "as_of", [date(2025, 3, 14), date(1999, 1, 1)], ids=["some bars", "no bars"]
)
def test_invalid_ticks_are_counted(spark, awkward, tmp_path, as_of):
    loads.load_trades_as_daily_bars(spark, awkward, str(tmp_path), as_of)
    expected = run_sql(
        awkward,
        f"SELECT count(*), count(*) - (SELECT count(*) FROM {sql.VALID_TICKS}) FROM ticks",
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/tick_counts"), expected)


def test_legacy_timestamp_conversion_matches_python_reference(spark, dataset, tmp_path):
    valid_zones = available_timezones()

    def to_exchange_time(text, zone):
        try:
            local_time = datetime.fromisoformat(
                re.fullmatch(r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d(\.\d{6})?", text)[0]
            )
        except (TypeError, ValueError):
            return "bad_time", None
        if zone not in valid_zones:
            return "bad_zone", None
        return "ok", local_time.replace(tzinfo=ZoneInfo(zone)).astimezone(
            ZoneInfo("Asia/Tokyo")
        ).replace(tzinfo=None)

    expected, rejected = [], []
    for row in read_records(dataset, "stocks_legacy"):
        status, exchange_time = to_exchange_time(row["datetime"], row["host_zone"])
        values = [
            row[name] if row[name] == row[name] else None
            for name in schemas.OHLCV_COLUMNS
        ]
        expected.append((row["legacy_id"], status, row["code"], exchange_time, *values))
        if status != "ok":
            rejected.append(
                (row["legacy_id"], row["host_zone"], row["datetime"], status)
            )

    assert_same_rows(
        conversions.import_legacy_stocks(spark, dataset, str(tmp_path)), expected
    )
    assert_same_rows(
        open_table(spark, f"{tmp_path}/stocks").read(),
        [row[2:] for row in expected if row[1] == "ok"],
    )
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(
        quarantine.select("legacy_id", "host_zone", "datetime", "status"), rejected
    )


def test_spliced_legacy_bars_are_rescaled_to_stored_prices(spark, tmp_path):
    def make_legacy_bar(
        code: str,
        day: int,
        close: float,
        volume: float | None = 100.0,
        zone: str = "UTC",
    ) -> tuple:
        return day, zone, code, f"2022-03-0{day} 00:00:00", *[float(close)] * 4, volume

    stored_bars = [
        bar(code, f"2022-03-0{day} 09:00:00", 10)
        for code in "AB"
        for day in range(2, 8)
    ]
    legacy_bars = [
        make_legacy_bar("A", day, close)
        for day, close in enumerate([50, 10, 20, 20, 30, 30, 900], 1)
    ]
    legacy_bars += [
        make_legacy_bar("A", 1, 50, float("nan")),
        make_legacy_bar("A", 1, 60),
        make_legacy_bar("A", 8, 1, zone="Mars"),
    ]
    legacy_bars += [make_legacy_bar("B", day, 20) for day in range(1, 6)]
    input_dfs = make_dataframe(spark, legacy_bars, schemas.LEGACY_BARS), make_dataframe(
        spark, [*stored_bars, bar("A", DAY_ONE, None)], schemas.BARS
    )
    assert_same_rows(
        write_spliced_histories(*input_dfs, str(tmp_path)),
        [(*row, "stocks", 1.0) for row in stored_bars]
        + [(*bar("A", "2022-03-01 09:00:00", 20, 250.0), "legacy", 2.5)]
        + [(*bar("B", "2022-03-01 09:00:00", 20), "legacy", 1.0)],
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/unlevelled"), [("B", 4)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("status"), [("bad_zone",)]
    )
