"""Approximate aggregations using small mergeable sketches built before the shuffle."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    trunc,
    xxhash64,
)

from candlemill.functions.times import date_of
from candlemill.operators.candles import filter_valid_ticks
from candlemill.operators.series import compute_close_ratios

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14


def estimate_return_quantiles(
    stocks: DataFrame,
    percentiles: tuple[int, ...] = (1, 5, 50, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate daily return quantiles per month and overall (``all``), to within ``rank_error``."""
    returns = compute_close_ratios(stocks).filter("ratio IS NOT NULL")
    monthly_rollup = returns.selectExpr(
        "trunc(trade_date, 'month') AS month", "ratio - 1 AS value"
    ).rollup("month")
    summaries = monthly_rollup.agg(
        count("*").alias("return_count"), _approx_quantiles(percentiles, rank_error)
    )
    return summaries.selectExpr(
        "coalesce(left(STRING(month), 7), 'all') AS period",
        "return_count",
        *_quantile_select_exprs(percentiles),
    )


def estimate_trade_value_quantiles(
    ticks: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate trade value quantiles per code to within ``rank_error``, and compute the exact maximum."""
    code_groups = (
        filter_valid_ticks(ticks)
        .selectExpr("code", "price * qty AS value")
        .groupBy("code")
    )
    summaries = code_groups.agg(
        count("*").alias("messages"),
        _approx_quantiles(percentiles, rank_error),
        F.max("value").alias("max_value"),
    )
    return summaries.selectExpr(
        "code", "messages", *_quantile_select_exprs(percentiles), "max_value"
    )


def build_monthly_sketches(stocks: DataFrame) -> DataFrame:
    """Build monthly row counts and HyperLogLog sketches of distinct codes and (code, date) pairs."""
    bar_keys = stocks.select("code", date_of("datetime").alias("day"))
    return bar_keys.groupBy(trunc("day", "month").alias("month")).agg(
        count("*").alias("stored_rows"),
        hll_sketch_agg(xxhash64("code"), _HLL_PRECISION).alias("codes"),
        hll_sketch_agg(xxhash64("code", "day"), _HLL_PRECISION).alias("bars"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct codes and bars per month, per year and overall (``all``) by merging monthly sketches."""
    month_start = col("month").cast("string")
    periods = sketches.withColumns(
        {"year": month_start.substr(1, 4), "month": month_start.substr(1, 7)}
    )
    totals = periods.rollup("year", "month").agg(
        F.sum("stored_rows").alias("stored_rows"),
        hll_sketch_estimate(hll_union_agg("codes")).alias("codes"),
        hll_sketch_estimate(hll_union_agg("bars")).alias("bars"),
    )
    return totals.selectExpr(
        "coalesce(month, year, 'all') AS period", "stored_rows", "codes", "bars"
    )


def find_heavy_hitters(ticks: DataFrame, share: float = 0.005) -> DataFrame:
    """Find all codes with at least ``share`` of a day's messages. Codes below half that share are never reported.

    A frequent-items sketch that tracks m codes has an error below 3.5 / m of the day's messages.
    It is sized for an error of ``share / 16``, and the reporting threshold is ``0.75 * share``.
    """
    threshold = 0.75 * share
    top_codes = expr(f"approx_top_k(code, {ceil(2 / share)}, {ceil(16 * 3.5 / share)})")
    daily_groups = ticks.filter("code IS NOT NULL").groupBy(
        date_of("received_at").alias("feed_date")
    )
    summaries = daily_groups.agg(
        top_codes.alias("leaders"), count("*").alias("day_messages")
    )
    candidates = summaries.select(
        "feed_date", inline("leaders").alias("code", "messages"), "day_messages"
    )
    return candidates.filter(col("messages") >= threshold * col("day_messages"))


def _approx_quantiles(percentiles: tuple[int, ...], rank_error: float) -> Column:
    # Reserve half of the allowed error for rank rounding.
    accuracy = ceil(2 / rank_error)
    return percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    ).alias("quantiles")


def _quantile_select_exprs(percentiles: tuple[int, ...]) -> list[str]:
    return [
        f"quantiles[{index}] AS p{percentile:02d}"
        for index, percentile in enumerate(percentiles)
    ]
