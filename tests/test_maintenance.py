"""Tests for table maintenance jobs: idempotency, crash recovery and out-of-order input."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from candlemill import schemas
from candlemill.plans import maintenance, refetching
from candlemill.plans.corrections import apply_trade_messages
from candlemill.plans.membership import merge_editions
from candlemill.queries import listings, trades, upkeep
from candlemill.queries.common import LOAD_DATE, get_seeded_table
from candlemill.sources.dataset import read_table
from candlemill.sources.providers import LiveProvider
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
    collect_rows,
    run_sql,
)


def test_upsert_is_atomic_and_idempotent(
    spark, awkward, tmp_path, stop_before_publishing
):
    path = get_seeded_table(spark, awkward, str(tmp_path)).path
    responses = read_table(spark, awkward, "responses")
    stop_before_publishing("stocks")
    with pytest.raises(SimulatedCrash):
        maintenance.upsert_responses(open_table(spark, path), responses)
    assert_same_rows(
        open_table(spark, path).read(), read_table(spark, awkward, "stocks")
    )

    expected = run_sql(awkward, upkeep.UPSERT_FETCHED_BARS_SQL).drop_columns("origin")
    for _ in range(2):
        maintenance.upsert_responses(open_table(spark, path), responses)
        assert_same_rows(open_table(spark, path).read(), expected)


def test_incremental_append_is_idempotent(spark, awkward, tmp_path):
    table = get_seeded_table(spark, awkward, str(tmp_path))
    responses = read_table(spark, awkward, "responses")
    before = table.read()
    appended = maintenance.append_new_bars(table, responses)
    assert appended.count() > 0
    assert maintenance.append_new_bars(table, responses).count() == 0
    assert_same_rows(table.read(), before.union(appended))
    assert set(before.inputFiles()) < set(table.read().inputFiles())


@pytest.mark.parametrize(
    "stopped_at, archived",
    [(("stocks", 0), False), (("archive", 0), False), (("stocks", 1), True)],
    ids=["before the note", "before the copy", "before the removal"],
)
def test_interrupted_expiry_does_not_drop_or_duplicate_rows(
    spark, tmp_path, stop_before_publishing, stopped_at, archived
):
    expired_bars = [
        bar("A", "2021-05-06 09:00:00", 1),
        bar("A", "2022-03-13 23:59:59", None),
    ] * 2
    retained_bars = [
        bar("A", "2022-03-14 00:00:00", 2),
        bar("A", "2030-01-01 09:00:00", 3),
    ]
    late_bar = bar("B", "2020-01-06 09:00:00", 4)

    def open_tables():
        return ensure_bar_table(spark, f"{tmp_path}/stocks"), ensure_bar_table(
            spark, f"{tmp_path}/archive"
        )

    def expire():
        table, archive = open_tables()
        maintenance.expire_bars(table, archive, LOAD_DATE)

    open_tables()[0].append(
        make_dataframe(spark, expired_bars + retained_bars, schemas.BARS)
    )
    stop_before_publishing(*stopped_at)
    with pytest.raises(SimulatedCrash):
        expire()
    assert_same_rows(open_tables()[0].read(), expired_bars + retained_bars)
    assert_same_rows(open_tables()[1].read(), expired_bars if archived else [])

    open_tables()[0].append(make_dataframe(spark, [late_bar], schemas.BARS))
    for _ in range(2):
        expire()
        assert_same_rows(open_tables()[0].read(), retained_bars)
        assert_same_rows(open_tables()[1].read(), [*expired_bars, late_bar])


def test_only_missing_days_are_requested_and_replaced(spark, awkward, tmp_path):
    stored_bars = [
        bar("A", f"2025-03-0{day} 09:00:00", close)
        for day, close in ((3, 1), (4, None), (6, 1), (7, None))
    ]
    table = ensure_bar_table(spark, f"{tmp_path}/stocks")
    calendar = read_table(spark, awkward, "trading_days")
    table.append(make_dataframe(spark, stored_bars, schemas.BARS))
    history = payload({f"2025-03-0{day} 09:00:00": 2.0 for day in range(1, 10)})
    provider = LiveProvider(make_logging_client(tmp_path, {"A.T": history}))
    universe = make_dataframe(spark, [("A",)], "code string")

    for run in ("first", "second"):
        refetching.backfill_gaps(table, calendar, provider, f"{tmp_path}/{run}/gaps")
        refetching.fetch_new_bars(
            table,
            universe,
            calendar,
            provider,
            f"{tmp_path}/{run}/top-up",
            date(2025, 3, 9),
        )
    assert [call[1:3] for call in read_logged_calls(tmp_path)] == [
        ["2025-03-04", "2025-03-05"],
        ["2025-03-07"] * 2,
    ]
    closes = {3: 1, 4: 2, 5: 2, 6: 1, 7: 2}
    assert_same_rows(
        table.read(),
        [bar("A", f"2025-03-0{day} 09:00:00", close) for day, close in closes.items()],
    )


def test_backfill_merges_only_nearby_gaps_into_one_request(spark, tmp_path):
    days = [date(2025, 3, day) for day in range(1, 29)]
    table = ensure_bar_table(spark, f"{tmp_path}/stocks")
    table.append(
        make_dataframe(
            spark,
            [bar("A", f"{day} 09:00", 1) for day in days if day.day not in (2, 5, 27)],
            schemas.BARS,
        )
    )
    calendar = make_dataframe(
        spark, [(day, None, None) for day in days], schemas.TRADING_DAYS
    )
    refetching.backfill_gaps(
        table,
        calendar,
        LiveProvider(make_logging_client(tmp_path, {})),
        f"{tmp_path}/run",
    )
    assert sorted(call[1:3] for call in read_logged_calls(tmp_path)) == [
        ["2025-03-02", "2025-03-05"],
        ["2025-03-27"] * 2,
    ]


def test_two_tables_can_share_an_archive(spark, tmp_path):
    expired_bars = [bar(code, "2021-05-06 09:00:00", 1) for code in "AB"]
    archive = ensure_bar_table(spark, f"{tmp_path}/archive")
    for row in expired_bars:
        table = ensure_bar_table(spark, f"{tmp_path}/{row[0]}")
        table.append(make_dataframe(spark, [row], schemas.BARS))
        maintenance.expire_bars(table, archive, LOAD_DATE)
    assert_same_rows(archive.read(), expired_bars)


def test_only_restated_histories_are_replaced(
    spark, awkward, tmp_path, stop_before_publishing
):
    table = get_seeded_table(spark, awkward, str(tmp_path))
    responses = read_table(spark, awkward, "responses")
    before = table.read()
    stop_before_publishing("stocks")
    with pytest.raises(SimulatedCrash):
        maintenance.reload_restated(table, responses)
    assert_same_rows(open_table(spark, table.path).read(), before)

    restated_codes = [
        row.code
        for row in maintenance.reload_restated(table, responses).collect()
        if row.restated
    ]
    assert "1301" in restated_codes and "FLAT" not in restated_codes
    is_not_restated = ~col("code").isin(restated_codes)
    assert_same_rows(
        table.read().filter(is_not_restated), before.filter(is_not_restated)
    )
    assert maintenance.reload_restated(table, responses).filter("restated").isEmpty()


@pytest.mark.parametrize(
    "stopped_at", ["quarantine", "offered", "stocks", "projection"]
)
def test_restarted_nightly_refresh_matches_uninterrupted_run(
    spark, awkward, tmp_path, stop_before_publishing, stopped_at
):
    get_seeded_table(spark, awkward, f"{tmp_path}/stopped")
    stop_before_publishing(stopped_at)
    with pytest.raises(SimulatedCrash):
        upkeep.nightly_refresh(spark, awkward, f"{tmp_path}/stopped")
    for run in ("stopped", "unbroken"):
        upkeep.nightly_refresh(spark, awkward, f"{tmp_path}/{run}")
    for name in ("quarantine", "stocks", "projection"):
        assert_same_rows(
            *(
                open_table(spark, f"{tmp_path}/{run}/{name}").read()
                for run in ("stopped", "unbroken")
            )
        )


def test_corrections_update_only_affected_bars(spark, awkward, tmp_path):
    def apply_messages(*messages):
        rows = [
            (code, at(ts), seq, price, qty, at(received_at))
            for code, ts, seq, price, qty, received_at in messages
        ]
        calendar = read_table(spark, awkward, "trading_days")
        return apply_trade_messages(
            make_dataframe(spark, rows, schemas.TICKS), calendar, str(tmp_path)
        )

    initial = apply_messages(
        ("A", "2025-01-06 10:00", 1, 10.0, 1.0, "2025-01-06 10:00"),
        ("A", "2025-02-03 10:00", 2, 99.0, 1.0, "2025-02-03 10:00"),
        ("A", "2025-02-03 11:00", 3, 11.0, 1.0, "2025-02-03 11:00"),
        ("B", "2025-02-03 11:00", 3, 20.0, 1.0, "2025-02-03 11:00"),
        ("C", "2025-02-04 11:00", 4, 30.0, 1.0, "2025-02-04 11:00"),
    )
    corrected = apply_messages(
        ("A", "2025-02-03 10:00", 2, 99.0, 0.0, "2025-03-03 18:00"),
        ("B", "2025-02-03 11:00", 3, 20.0, 0.0, "2025-03-03 18:00"),
        ("C", "2025-03-03 11:00", 4, 31.0, 1.0, "2025-03-03 18:00"),
    )
    assert_same_rows(
        corrected.read().select("code", "trade_date", "high", "trades"),
        [
            ("A", date(2025, 1, 6), 10.0, 1),
            ("A", date(2025, 2, 3), 11.0, 1),
            ("C", date(2025, 3, 3), 31.0, 1),
        ],
    )
    assert (
        corrected.read(corrected.partitions[:1]).inputFiles()
        == initial.read(initial.partitions[:1]).inputFiles()
    )


@pytest.mark.parametrize("stopped_at", ["bars", "trades"])
def test_corrected_bars_are_independent_of_batching(
    spark, awkward, tmp_path, stop_before_publishing, stopped_at
):
    ticks = read_table(spark, awkward, "ticks")
    calendar = read_table(spark, awkward, "trading_days")

    def apply_batch(batch_id: int):
        return apply_trade_messages(
            ticks.filter(pmod(F.hash(*ticks.columns), 3) == batch_id),
            calendar,
            str(tmp_path),
        )

    apply_batch(2)
    stop_before_publishing(stopped_at)
    with pytest.raises(SimulatedCrash):
        apply_batch(0)
    apply_batch(1)
    apply_batch(0)
    assert_same_rows(
        apply_batch(2).read(), run_sql(awkward, trades.CORRECTED_DAILY_BARS_SQL)
    )


def test_merge_handles_out_of_order_and_duplicate_editions(spark, awkward, tmp_path):
    listing = read_table(spark, awkward, "listing")
    editions = sorted(
        {edition for (edition,) in collect_rows(listing.select("edition"))}
    )
    for batch in ([5], [11, 0], [3, 4, 8], [1, 2, 6, 7, 9, 10], [0, 6, 11]):
        spans = merge_editions(
            listing.filter(col("edition").isin([editions[i] for i in batch])),
            str(tmp_path),
        )
    assert_same_rows(spans.read(), run_sql(awkward, listings.LISTING_MARKET_SPANS_SQL))
