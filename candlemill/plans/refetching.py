"""Incremental fetch and backfill jobs for the days missing from the bar table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lag

from candlemill.conventions import DateRange
from candlemill.functions.numbers import is_positive
from candlemill.functions.text import to_symbol
from candlemill.functions.times import date_of
from candlemill.operators.coverage import gaps, plan_incremental_requests
from candlemill.operators.history import (
    answer_problems,
    filter_finished_bars,
    get_latest_bar_per_day,
    unpack_history,
    with_codes,
)
from candlemill.plans.maintenance import upsert_bars
from candlemill.sources.files import save
from candlemill.sources.providers import Provider
from candlemill.sources.tables import Table


def fetch_new_bars(
    table: Table,
    universe: DataFrame,
    trading_days: DataFrame,
    provider: Provider,
    run_dir: str,
    as_of: date,
) -> DataFrame:
    """Fetch, upsert and return the bars for each code in ``universe`` from its last stored close up to ``as_of``."""
    ranges = plan_incremental_requests(
        universe, table.read(), trading_days, DateRange.trailing(as_of)
    )
    return _fetch_ranges(table, ranges, trading_days, provider, run_dir)


def backfill_gaps(
    table: Table,
    trading_days: DataFrame,
    provider: Provider,
    run_dir: str,
    max_days_between: int = 7,
) -> DataFrame:
    """Fetch, upsert and return the bars missing within the stored histories.

    Gaps at most ``max_days_between`` days apart share a request. Higher values mean fewer requests but more overfetching.
    """
    ranges = gaps(table.read(), trading_days).select(
        to_symbol("code").alias("symbol"),
        col("gap_start").alias("from_date"),
        col("gap_end").alias("to_date"),
    )
    return _fetch_ranges(
        table, ranges, trading_days, provider, run_dir, max_days_between
    )


def _fetch_ranges(
    table: Table,
    ranges: DataFrame,
    trading_days: DataFrame,
    provider: Provider,
    run_dir: str,
    max_days_between: int = 0,
) -> DataFrame:
    """Fetch bars, merging a symbol's nearby ranges into one request. Writes ``ranges``, ``answers`` and ``errors``.

    Only finished bars with a valid close on a trading day in ``ranges`` are upserted, so no valid bar is overwritten.
    """
    ranges = save(ranges, f"{run_dir}/ranges")
    symbol_window = Window.partitionBy("symbol").orderBy("from_date")
    flagged = ranges.withColumn(
        "far",
        datediff("from_date", lag("to_date").over(symbol_window)) - 1
        > max_days_between,
    )
    request_groups = flagged.withColumn(
        "call", count_if("far").over(symbol_window)
    ).groupBy("symbol", "call")
    requests = request_groups.agg(
        F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date")
    ).drop("call")
    # Deduplicate because an archive provider returns the same response to every request for a symbol.
    responses = save(provider.answer(requests).distinct(), f"{run_dir}/answers")
    save(answer_problems(responses), f"{run_dir}/errors")

    calendar_days = ranges.selectExpr(
        "symbol", "explode(sequence(from_date, to_date)) AS trade_date"
    )
    missing_days = calendar_days.join(trading_days, "trade_date", "left_semi")
    valid_bars = filter_finished_bars(unpack_history(with_codes(responses))).filter(
        is_positive("close")
    )
    matched_bars = valid_bars.withColumn("trade_date", date_of("datetime")).join(
        missing_days, ["symbol", "trade_date"], "left_semi"
    )
    return upsert_bars(
        table, get_latest_bar_per_day(matched_bars, "datetime", "position")
    )
