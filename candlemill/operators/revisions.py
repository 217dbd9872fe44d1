"""Upserts, change detection and version history for bars revised by the provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, lit, row_number, struct

from candlemill.functions.numbers import is_positive
from candlemill.functions.times import date_of
from candlemill.operators.skew import skew_join, compute_weighted_median
from candlemill.schemas import BAR_COLUMNS, OHLCV_COLUMNS

_BAR_KEY = ["code", "trade_date"]
_FETCH_ORDER = ("fetched_at", "line_id", "position")
_LINES_PER_SLICE = 65_536


def merge_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` (one bar per code and ``trade_date``), replacing all stored rows with the same key.

    ``origin`` marks each row as ``kept``, ``replaced`` or ``inserted``.
    """
    stored_bars = stored.select(*BAR_COLUMNS, date_of("datetime").alias("trade_date"))
    retained = skew_join(
        stored_bars, incoming.select(*_BAR_KEY), _BAR_KEY, "left_anti"
    ).withColumn("origin", lit("kept"))
    stored_keys = (
        stored_bars.select(*_BAR_KEY).distinct().withColumn("origin", lit("replaced"))
    )
    upserts = incoming.join(stored_keys, _BAR_KEY, "left").fillna(
        "inserted", ["origin"]
    )
    return retained.select(*BAR_COLUMNS, "origin").union(
        upserts.select(*BAR_COLUMNS, "origin")
    )


def find_changed_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``incoming`` (one bar per code and ``trade_date``) minus bars already stored as their key's only row."""
    stored_bars = stored.select(
        "code",
        date_of("datetime").alias("trade_date"),
        struct(*BAR_COLUMNS).alias("held"),
    )
    matched = skew_join(
        stored_bars,
        incoming.select(*_BAR_KEY, struct(*BAR_COLUMNS).alias("offered")),
        _BAR_KEY,
    )
    unchanged_keys = (
        matched.groupBy(*_BAR_KEY)
        .agg(expr("count(*) = 1 AND every(held = offered) AS same"))
        .filter("same")
    )
    return incoming.join(unchanged_keys, _BAR_KEY, "left_anti")


def count_close_ratios(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Join bars on code and timestamp, and count the ``pairs`` per code and ``ratio`` of stored to fetched close."""
    fetched_counts = (
        fetched.filter(is_positive("close"))
        .groupBy("code", "datetime", col("close").alias("offered"))
        .count()
    )
    stored_closes = stored.filter(is_positive("close")).select(
        "code", "datetime", "close"
    )
    matched = skew_join(stored_closes, fetched_counts, ["code", "datetime"])
    return matched.groupBy("code", expr("close / offered AS ratio")).agg(
        F.sum("count").alias("pairs")
    )


def find_restated(
    stored: DataFrame,
    ratios: DataFrame,
    min_pairs: int = 5,
    ratio_bounds: tuple[float, float] = (0.99, 1.01),
) -> DataFrame:
    """Flag stored codes as ``restated`` given at least ``min_pairs`` pairs and a median ratio outside ``ratio_bounds``."""
    medians = compute_weighted_median(ratios, "code", "ratio", "pairs").toDF(
        "code", "pairs", "price_ratio"
    )
    code_stats = (
        stored.groupBy("code")
        .agg(count("*").alias("rows_before"))
        .join(medians, "code", "left")
    )
    is_restated = (col("pairs") >= min_pairs) & ~col("price_ratio").between(
        *ratio_bounds
    )
    return code_stats.fillna(0, ["pairs"]).select(
        "code", "pairs", "price_ratio", is_restated.alias("restated"), "rows_before"
    )


def build_bar_versions(observations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each ``symbol``'s bars, with a validity interval per version.

    Consecutive duplicates are first dropped within bounded slices of each fetch, so a line ingested
    millions of times doesn't skew the window that numbers the versions.
    """
    bar_key = ["datetime", "symbol"]
    bars = observations.select(*bar_key, *_FETCH_ORDER, *OHLCV_COLUMNS)
    pre_deduplicated = _drop_consecutive_duplicates(
        bars, [*bar_key, "fetched_at", expr(f"line_id DIV {_LINES_PER_SLICE}")]
    )
    version_window = Window.partitionBy(*bar_key).orderBy(*_FETCH_ORDER)
    return _drop_consecutive_duplicates(pre_deduplicated, bar_key).select(
        "symbol",
        "datetime",
        row_number().over(version_window).alias("version_no"),
        *OHLCV_COLUMNS,
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(version_window).alias("valid_to"),
    )


def _drop_consecutive_duplicates(
    df: DataFrame, partition_by: list[Column | str]
) -> DataFrame:
    values = struct(*OHLCV_COLUMNS)
    is_duplicate = (
        lag(values)
        .over(Window.partitionBy(*partition_by).orderBy(*_FETCH_ORDER))
        .eqNullSafe(values)
    )
    return df.withColumn("repeats", is_duplicate).filter("NOT repeats").drop("repeats")
