"""Aggregate trades into OHLCV candles and resample daily bars to longer periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    first,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    rank,
    row_number,
    struct,
    trunc,
)

from candlemill.functions.columns import ColumnOrName
from candlemill.functions.numbers import is_non_negative, is_positive
from candlemill.functions.times import date_of, time_bucket_start
from candlemill.operators.calendar import broadcast_dates
from candlemill.schemas import BAR_COLUMNS, PRICE_COLUMNS

TRADE_COLUMNS = ("code", "ts", "seq", "price", "qty")
_LAST_PART = 2**63 - 1
# Fraction of the average shuffle partition that limits both an unchunked day's size and a partition's excess load.
_HEADROOM_FRACTION = 0.25


def is_valid_tick() -> Column:
    """Check that a tick has a code, a timestamp, and a finite positive price and quantity. May evaluate to null."""
    return (
        expr("code IS NOT NULL AND ts IS NOT NULL")
        & is_positive("price")
        & is_positive("qty")
    )


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(is_valid_tick()).select(*TRADE_COLUMNS)


def deduplicate_ticks(ticks: DataFrame, by_day: bool = False) -> DataFrame:
    """Return the valid ticks with duplicates removed.

    ``by_day`` adds ``trade_date`` and deduplicates by sorting each (code, date) group, which must fit in
    one task. A subsequent window over the same groups needs no further shuffle or sort.
    """
    if not by_day:
        return filter_valid_ticks(ticks).distinct()
    with_date = filter_valid_ticks(ticks).withColumn("trade_date", date_of("ts"))
    is_first_copy = row_number().over(_intraday_window()) == rank().over(
        _intraday_window()
    )
    return (
        with_date.withColumn("_is_first_copy", is_first_copy)
        .filter("_is_first_copy")
        .drop("_is_first_copy")
    )


def trade_sort_key() -> Column:
    """Return a struct that sorts ticks in execution order, regardless of arrival order."""
    return struct("ts", "seq", "price")


def ohlcv_aggs() -> list[Column]:
    """Return the aggregate expressions for the open, high, low, close and volume of a group of ticks."""
    return [
        F.min(trade_sort_key())["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(trade_sort_key())["price"].alias("close"),
        F.sum("qty").alias("volume"),
    ]


def aggregate_daily_candles(trades: DataFrame) -> DataFrame:
    """Aggregate all input rows into one candle per ``code`` and ``trade_date``, with a trade count."""
    grouped = trades.groupBy("code", date_of("ts").alias("trade_date"))
    return grouped.agg(*ohlcv_aggs(), count("*").alias("trades"))


def candles_to_bars(candles: DataFrame) -> DataFrame:
    """Convert daily candles to the bar table's seven-column schema, timestamped at midnight."""
    return candles.withColumn(
        "datetime", col("trade_date").cast("timestamp_ntz")
    ).select(*BAR_COLUMNS)


def build_daily_bars(ticks: DataFrame) -> DataFrame:
    """Build one bar table row per code and day from all valid ticks, including duplicates."""
    return candles_to_bars(aggregate_daily_candles(filter_valid_ticks(ticks)))


def build_intraday_bars(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Build one candle per code and time bucket, with its trade count and volume-weighted average price (VWAP)."""
    buckets = (
        deduplicate_ticks(ticks)
        .withColumn("bar_start", time_bucket_start("ts", minutes))
        .groupBy("code", "bar_start")
    )
    return buckets.agg(
        *ohlcv_aggs(),
        count("*").alias("trades"),
        expr("sum(price * qty) / sum(qty) AS vwap"),
    )


def build_running_bars(
    ticks: DataFrame, slot_seconds: int = 1, auction_piece: int = 1_000_000
) -> DataFrame:
    """Build each code's cumulative daily bar as of every timestamp at which it traded.

    A skewed code's day is too large for one window partition and is split into chunks, which takes four shuffles.
    This function eagerly runs a count to detect those codes, so that all other ticks are shuffled only once.
    """
    is_skewed = _has_skewed_days(ticks)
    chunked_bars = _build_running_bars_chunked(
        ticks.filter(is_skewed), slot_seconds, auction_piece
    )
    return _build_running_bars_by_day(ticks.filter(~is_skewed)).unionByName(
        chunked_bars
    )


def _has_skewed_days(ticks: DataFrame) -> Column:
    """Check whether a code has a day too large for one task, alone or added to the smaller days in its partition.

    Only the few largest days of a partition can qualify, so the collected list of codes is short at any data volume.
    Ticks with a null ``seq`` form separate chunks. They are counted under a null code, and if any exist, every code
    is treated as skewed.
    """
    num_partitions = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_keys = [
        expr("if(seq IS NULL, NULL, code) AS code"),
        date_of("ts").alias("trade_date"),
    ]
    daily_counts = filter_valid_ticks(ticks).groupBy(*group_keys).count()
    shares = daily_counts.withColumn(
        "share",
        col("count") / daily_counts.agg(F.sum("count") / num_partitions).scalar(),
    )
    # Reproduce the partition ID that Spark assigns when hash partitioning by code and date.
    partition_window = Window.partitionBy(
        pmod(F.hash("code", "trade_date"), num_partitions)
    )
    cumulative = shares.withColumn(
        "filled",
        F.sum("share").over(partition_window.orderBy("share", "code", "trade_date")),
    )
    skewed_days = cumulative.filter(
        f"share > {_HEADROOM_FRACTION} OR filled > {1 + _HEADROOM_FRACTION} OR code IS NULL"
    )
    skewed_codes = {code for (code,) in skewed_days.select("code").collect()}
    return lit(True) if None in skewed_codes else col("code").isin(sorted(skewed_codes))


def _build_running_bars_by_day(ticks: DataFrame) -> DataFrame:
    running_aggs = _running_aggregates(
        _intraday_window(), 0, "price", "price", "price", "qty", expr("price * qty")
    )
    running = deduplicate_ticks(ticks, by_day=True).withColumns(
        {"so_far": running_aggs, "next_ts": lead("ts").over(_intraday_window())}
    )
    return running.filter("next_ts IS DISTINCT FROM ts").selectExpr(
        "code",
        "ts",
        "so_far.open",
        "so_far.high",
        "so_far.low",
        "price AS close",
        "so_far.volume",
        "so_far.value / so_far.volume AS vwap",
    )


def _build_running_bars_chunked(
    ticks: DataFrame, slot_seconds: int, auction_piece: int
) -> DataFrame:
    """Compute running aggregates within each chunk of a day and combine them with the totals of earlier chunks.

    A chunk is a time bucket, or a range of sequence numbers among the trades at the exact start of a bucket,
    where auctions occur. A day's totals therefore have one row per chunk, regardless of its trade count.
    """
    chunk_keys = ["slot", "code", "part"]
    trades = (
        deduplicate_ticks(ticks)
        .withColumn("slot", time_bucket_start("ts", seconds=slot_seconds))
        .withColumn(
            "part", expr(f"if(ts = slot, seq DIV {auction_piece}, {_LAST_PART})")
        )
        .repartition(*chunk_keys)
    )
    totals = trades.groupBy(*chunk_keys).agg(
        *ohlcv_aggs(), expr("sum(price * qty) AS value"), F.min("ts").alias("since")
    )
    day_window = Window.partitionBy("code", date_of("slot")).orderBy("slot", "part")
    prior_aggs = _running_aggregates(
        day_window, -1, "open", "high", "low", "volume", "value"
    )
    prior_totals = totals.select(
        *chunk_keys,
        prior_aggs.alias("earlier"),
        lead("since").over(day_window).alias("resumes_at"),
    )

    chunk_window = Window.partitionBy(*chunk_keys).orderBy("ts", "seq", "price")
    chunk_aggs = _running_aggregates(
        chunk_window, 0, "price", "price", "price", "qty", expr("price * qty")
    )
    running = trades.withColumns(
        {"own": chunk_aggs, "next_ts": lead("ts").over(chunk_window)}
    )
    # An inner join would add a filter to one side, preventing Spark from reusing the shuffle exchange for both.
    last_per_ts = running.join(prior_totals, chunk_keys, "left").filter(
        "coalesce(next_ts, resumes_at) IS DISTINCT FROM ts"
    )
    return last_per_ts.selectExpr(
        "code",
        "ts",
        "coalesce(earlier.open, own.open) AS open",
        "greatest(earlier.high, own.high) AS high",
        "least(earlier.low, own.low) AS low",
        "price AS close",
        "coalesce(earlier.volume, 0) + own.volume AS volume",
        "(coalesce(earlier.value, 0) + own.value) / (coalesce(earlier.volume, 0) + own.volume) AS vwap",
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message received for each trade, keyed by ``code`` and ``seq``."""
    grouped = messages.filter("code IS NOT NULL").groupBy("seq", "code")
    latest = grouped.agg(
        F.max(struct("received_at", "ts", "price", "qty")).alias("message")
    )
    return latest.select("code", "seq", "message.*")


def filter_session_trades(trades: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Keep the valid trades executed between the open and close of a trading day, inclusive."""
    session_hours = broadcast_dates(
        trading_days.select("trade_date", "opens_at", "closes_at")
    )
    joined = (
        filter_valid_ticks(trades)
        .withColumn("trade_date", date_of("ts"))
        .join(session_hours, "trade_date")
    )
    return joined.filter("ts BETWEEN opens_at AND closes_at").select(*TRADE_COLUMNS)


def resample_bars(
    stocks: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample to weekly, monthly, quarterly or yearly candles, using one valid bar per code and date."""
    valid_bars = stocks.filter(is_non_negative("volume"))
    for price_col in PRICE_COLUMNS:
        valid_bars = valid_bars.filter(is_positive(price_col))
    earliest_bar = F.max(
        struct(earliest_bar_priority(), "volume", "close", "high", "low", "open")
    )
    daily_bars = valid_bars.groupBy("code", date_of("datetime").alias("day")).agg(
        earliest_bar.alias("bar")
    )
    period_starts = [
        struct(lit(name).alias("period"), trunc("day", name).alias("period_start"))
        for name in periods
    ]
    return (
        daily_bars.select("code", "day", "bar.*", inline(array(*period_starts)))
        .groupBy("code", "period", "period_start")
        .agg(
            min_by("open", "day").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "day").alias("close"),
            F.sum("volume").alias("volume"),
            count("*").cast("int").alias("dates"),
        )
    )


def earliest_bar_priority() -> Column:
    """Return a sort key that is highest for a day's earliest bar, which is the finalised one."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - datetime AS earliness")


def _intraday_window() -> WindowSpec:
    """Return a window per ``code`` and ``trade_date`` in execution order. Only duplicate ticks tie."""
    return Window.partitionBy("code", "trade_date").orderBy("ts", "seq", "price", "qty")


def _running_aggregates(
    window: WindowSpec, frame_end: int, *columns: ColumnOrName
) -> Column:
    """Compute the running open, high, low, volume and value from five ``columns``, up to row offset ``frame_end``."""
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    aggregates = {
        "open": first,
        "high": F.max,
        "low": F.min,
        "volume": F.sum,
        "value": F.sum,
    }
    return struct(
        *(
            aggregates[name](column).over(frame).alias(name)
            for name, column in zip(aggregates, columns)
        )
    )
