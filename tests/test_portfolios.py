"""Tests for trend portfolio backtests: selection of closes and returns per listing edition, and shuffle size."""

from datetime import date, datetime, timedelta
from random import Random

import pytest

from candlemill import schemas
from candlemill.models.portfolios import backtest_trend_portfolios
from candlemill.queries.forecasting import (
    TREND_PORTFOLIO_BACKTEST_SQL,
    trend_portfolio_backtest,
)
from tests.support import (
    assert_same_rows,
    bar,
    make_dataframe,
    collect_rows,
    run_sql,
    settings,
    write_dataset,
)
from tests.test_footprint import shuffle_files


def moment(day_offset: int) -> datetime:
    return datetime(2024, 1, 1, 9) + timedelta(day_offset)


def day(day_offset: int) -> date:
    return moment(day_offset).date()


def listing(codes: list[str | None], day_offsets: list[int]) -> list[tuple]:
    entries = [(day(offset), code) for offset in day_offsets for code in codes]
    return [(i, *entry, None, None, None, None) for i, entry in enumerate(entries)]


def test_closes_are_not_reshuffled_per_edition(spark, tmp_path):
    rng = Random(3)
    codes = [str(i) for i in range(100)]
    stocks = [
        bar(code, moment(offset), rng.randint(90, 110))
        for code in codes
        for offset in range(400)
    ]
    data_dir = write_dataset(
        tmp_path,
        {"stocks": stocks, "listing": listing(codes, list(range(60, 400, 20)))},
    )
    with shuffle_files(spark) as shuffle_sizes, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result = collect_rows(trend_portfolio_backtest(spark, data_dir))
    assert_same_rows(result, run_sql(data_dir, TREND_PORTFOLIO_BACKTEST_SQL))
    assert sum(shuffle_sizes) < 45 * len(stocks)


def test_backtest_matches_reference_sql_with_irregular_editions_and_history_gaps(
    spark, tmp_path
):
    rng = Random(4)
    codes = [str(i) for i in range(80)]
    stocks = []
    for code in codes:
        start, density = rng.randrange(150), rng.choice([0.3, 0.8, 1.0])
        day_offsets = [
            offset
            for offset in range(start, start + rng.randrange(50, 400))
            if rng.random() < density
        ]
        stocks += [
            bar(code, moment(offset), rng.uniform(80, 110))
            for offset in day_offsets + day_offsets[::7]
        ]
    editions = [-30, 70, 71, 72, 100, 130, 131, 200, 330, 340, 420, 900, 901]
    data_dir = write_dataset(
        tmp_path, {"stocks": stocks, "listing": listing(codes, editions)}
    )
    assert_same_rows(
        trend_portfolio_backtest(spark, data_dir),
        run_sql(data_dir, TREND_PORTFOLIO_BACKTEST_SQL),
    )


@pytest.mark.parametrize("closes", [1, 3, 4])
def test_backtest_sorts_null_timestamps_first_and_ignores_null_codes_and_duplicates(
    spark, closes
):
    history = [
        (None, 10),
        (moment(0), 10),
        (moment(1), 10),
        (moment(2), None),
        (moment(3), 11),
        (moment(4), 12),
    ]
    stocks_df = make_dataframe(
        spark,
        [bar(code, *entry) for code in ("A", "A", None) for entry in history],
        schemas.BARS,
    )
    listing_df = make_dataframe(
        spark, listing(["A", "A", None], [1, 3]), schemas.LISTING
    )
    expected = [(day(1), 5, 1, 0.1, 1.1)] if closes <= 3 else []
    assert_same_rows(
        backtest_trend_portfolios(stocks_df, listing_df, closes=closes), expected
    )
