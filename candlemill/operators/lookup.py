"""Lookups in the bar table by stock code."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    when,
)

from candlemill.functions.text import normalize_code
from candlemill.functions.times import date_of
from candlemill.operators.skew import count_duplicates, skew_join, repeat_rows
from candlemill.schemas import BAR_COLUMNS, OHLCV_COLUMNS

Codes = Iterable[str] | DataFrame


def select_codes(stocks: DataFrame, codes: Codes) -> DataFrame:
    """Filter to exact matches of ``codes``: a list, which is pushed down to the scan, or a DataFrame with ``code``."""
    if isinstance(codes, DataFrame):
        return skew_join(stocks, codes.select("code").distinct(), ["code"], "left_semi")
    return stocks.filter(
        col("code").isin([codes] if isinstance(codes, str) else list(codes))
    )


def get_price_history(stocks: DataFrame, codes: Codes) -> DataFrame:
    """Return the stored bars for ``codes``, ordered by code and time.

    A sort cannot split identical rows across partitions, so they are collapsed to a count and expanded after sorting.
    """
    bar_counts = count_duplicates(select_codes(stocks, codes).select(*BAR_COLUMNS))
    return repeat_rows(bar_counts, BAR_COLUMNS, in_order=True).drop("copy_no")


def number_bars(bars: DataFrame) -> DataFrame:
    """Add ``bar_no``, a 1-based row number per code, ordered by time and OHLCV values.

    Duplicates are counted first, then rows are ranked within each day and offset by the row count
    of earlier days. This avoids sorting all of a code's rows in a single task.
    """
    bar_counts = count_duplicates(
        bars.select(*BAR_COLUMNS, date_of("datetime").alias("day")).filter(
            "day IS NOT NULL"
        )
    )
    # Both join sides derive from identically filtered counts, so Spark reuses the shuffle and scans the bars once.
    daily_counts = bar_counts.groupBy("code", "day").agg(F.sum("copies").alias("size"))
    day_offset = F.sum("size").over(Window.partitionBy("code").orderBy("day")) - col(
        "size"
    )
    with_offsets = bar_counts.join(
        daily_counts.select("code", "day", day_offset.alias("before")), ["code", "day"]
    )
    day_window = (
        Window.partitionBy("code", "day")
        .orderBy("datetime", *OHLCV_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = with_offsets.withColumn(
        "before", col("before") + F.sum("copies").over(day_window) - col("copies")
    )
    numbered = repeat_rows(with_offsets, ["code", "before"])
    return numbered.selectExpr(
        "code", "INT(before + copy_no) AS bar_no", "datetime", *OHLCV_COLUMNS
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Remove duplicate log entries from the chart requests."""
    return requests.select(
        "request_id", "requested_at", "code", "horizon_days"
    ).distinct()


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the chart requests from the most recent request date."""
    last_midnight = requests.agg(
        date_of(F.max("requested_at")).cast("timestamp_ntz")
    ).scalar()
    return requests.filter(col("requested_at") >= last_midnight)


def resolve_codes(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Resolve each user-entered code to a stored code and count its requests.

    ``status`` is ``exact``, ``tidied`` if only the normalized code matches, or ``unknown``.
    """
    request_counts = (
        deduplicate_requests(requests)
        .groupBy(col("code").alias("typed"))
        .agg(count("*").alias("requests"))
    )
    candidates = request_counts.withColumn(
        "code", explode(array_distinct(array("typed", normalize_code("typed"))))
    )
    stored_codes = stocks.select("code").distinct().withColumn("stored", col("code"))
    best_match = coalesce(
        expr("max(stored) FILTER (WHERE stored = typed)"), F.max("stored")
    )
    resolved = (
        skew_join(candidates, stored_codes, ["code"], "left")
        .groupBy("typed", "requests")
        .agg(best_match.alias("code"))
    )
    status = (
        when(isnull("code"), "unknown")
        .when(expr("code = typed"), "exact")
        .otherwise("tidied")
    )
    return resolved.withColumn("status", status)
