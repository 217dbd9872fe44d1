"""Streaming jobs over trade messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    window,
)

from candlemill import schemas
from candlemill.functions.times import date_of
from candlemill.operators.candles import (
    deduplicate_ticks,
    trade_sort_key,
    filter_valid_ticks,
)
from candlemill.sources.tables import TableLayout, Table
from candlemill.streaming.batches import MicroBatch, StreamJob, upsert_aggregate, start

_TRADE_STRUCT = "struct<ts timestamp_ntz, seq bigint, price double>"
_CANDLES_LAYOUT = TableLayout(
    f"{schemas.DAY_CANDLES}, first {_TRADE_STRUCT}, last {_TRADE_STRUCT}",
    "trade_date",
    "day",
    order=("code",),
)
_SEEN_TICKS_LAYOUT = TableLayout(
    "seq bigint, code string, ts timestamp_ntz, price double, qty double",
    "ts",
    "day",
    order=("seq",),
)
_QUOTE_BOARD_LAYOUT = TableLayout(
    f"code string, ts timestamp_ntz, price double, previous_close double, ratio double, closing array<{_TRADE_STRUCT}>",
    order=("code",),
)
_DELAYS_LAYOUT = TableLayout(
    "window_start timestamp_ntz, messages bigint, late bigint, very_late bigint, unstamped bigint",
    dated_by="window_start",
    order=("window_start",),
)


def maintain_daily_bars(
    ticks: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain each code's daily candle in ``bars``, deduplicating redelivered ticks.

    Duplicates can arrive arbitrarily late, so streaming state would grow without bound. Processed ticks are instead
    stored in the ``seen`` Parquet table, partitioned by day and sorted by sequence number. For each day, a batch reads
    only the sequence range spanned by its own ticks. Small files are compacted as they accumulate.
    """
    spark = ticks.sparkSession
    bars = Table(spark, f"{folder}/bars", _CANDLES_LAYOUT)
    seen_ticks = Table(spark, f"{folder}/seen", _SEEN_TICKS_LAYOUT)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(seen_ticks):
            return
        new_ticks = deduplicate_ticks(batch.rows)
        if seen_ticks.partitions:
            # Semi-join the stored ticks first so Spark can broadcast a small batch instead of shuffling whole days.
            duplicates = read_ticks_in_seq_range(
                seen_ticks, filter_valid_ticks(batch.rows)
            ).join(new_ticks, seen_ticks.schema.names, "left_semi")
            new_ticks = new_ticks.join(duplicates, seen_ticks.schema.names, "left_anti")
        staged = seen_ticks.stage(new_ticks)
        if batch.is_new_to(bars):
            candles = _combine_candles(_trades_to_candles(seen_ticks.scan(staged)))
            bars.merge(
                candles,
                lambda stored, new: _combine_candles(stored.unionByName(new)),
                batch.notes,
            )
        # Publish last so that a replayed batch identifies the same ticks as new.
        seen_ticks.publish(staged, notes=batch.notes)
        seen_ticks.compact(recent_only=True)

    return StreamJob(
        start(ticks, folder, process_batch, every), bars, internal=("first", "last")
    )


def read_ticks_in_seq_range(seen_ticks: Table, trades: DataFrame) -> DataFrame:
    """For each day in ``trades``, read the stored ticks within that day's range of sequence numbers."""
    seq_ranges = (
        trades.groupBy(date_of("ts").cast("string"))
        .agg(F.min("seq"), F.max("seq"))
        .collect()
    )
    daily_ticks = (
        seen_ticks.read([day]).filter(col("seq").between(*bounds))
        for day, *bounds in seq_ranges
        if day in seen_ticks.partitions
    )
    return reduce(DataFrame.union, daily_ticks, seen_ticks.read([]))


def maintain_quote_board(
    ticks: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain each code's latest trade in ``board``, with its ratio to the close of its previous trading date."""
    board = Table(ticks.sparkSession, f"{folder}/board", _QUOTE_BOARD_LAYOUT)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(board):
            stored_trades = board.read().select("code", inline("closing"))
            board.replace(
                _build_quote_board(
                    filter_valid_ticks(batch.rows)
                    .drop("qty")
                    .unionByName(stored_trades)
                ),
                notes=batch.notes,
            )

    return StreamJob(
        start(ticks, folder, process_batch, every), board, internal=("closing",)
    )


def monitor_feed_delays(
    ticks: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain counts in ``delays`` of messages over a minute and over an hour late, per one-hour sliding window."""
    delays = ticks.withColumn("delay", expr("received_at - ts"))
    windowed = delays.groupBy(window("received_at", "1 hour", "15 minutes"))
    counts = windowed.agg(
        expr("count(*) AS messages"),
        expr("count_if(delay > INTERVAL 1 MINUTE) AS late"),
        expr("count_if(delay > INTERVAL 1 HOUR) AS very_late"),
        expr("count_if(delay IS NULL) AS unstamped"),
    )
    table = Table(ticks.sparkSession, f"{folder}/delays", _DELAYS_LAYOUT)
    rows = counts.withColumn("window_start", col("window.start")).drop("window")
    return upsert_aggregate(rows, folder, table, ["window_start"], every)


def _trades_to_candles(trades: DataFrame) -> DataFrame:
    return trades.select(
        "code",
        date_of("ts").alias("trade_date"),
        col("price").alias("high"),
        col("price").alias("low"),
        col("qty").alias("volume"),
        lit(1).alias("trades"),
        trade_sort_key().alias("first"),
        trade_sort_key().alias("last"),
    )


def _combine_candles(candles: DataFrame) -> DataFrame:
    merged = candles.groupBy("code", "trade_date").agg(
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return merged.withColumns({"open": col("first.price"), "close": col("last.price")})


def _build_quote_board(trades: DataFrame) -> DataFrame:
    """Build the quote board. ``closing`` holds all state needed for updates: the last trades of a code's two latest dates."""
    daily_last_trades = trades.groupBy("code", date_of("ts").alias("day")).agg(
        F.max(trade_sort_key()).alias("trade")
    )
    recency_rank = row_number().over(Window.partitionBy("code").orderBy(desc("day")))
    latest = (
        daily_last_trades.withColumn("recency", recency_rank)
        .filter("recency <= 2")
        .groupBy("code")
    )
    return latest.agg(
        sort_array(collect_list("trade"), asc=False).alias("closing")
    ).selectExpr(
        "code",
        "closing[0].ts AS ts",
        "closing[0].price AS price",
        "get(closing, 1).price AS previous_close",
        "closing[0].price / get(closing, 1).price AS ratio",
        "closing",
    )
