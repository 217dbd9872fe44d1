"""Incremental updates to official daily bars for late, corrected and cancelled trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill import schemas
from candlemill.functions.times import date_of
from candlemill.operators.candles import (
    aggregate_daily_candles,
    get_latest_messages,
    filter_session_trades,
)
from candlemill.operators.skew import skew_join
from candlemill.sources.files import materialize, materialize_with_metrics
from candlemill.sources.tables import TableLayout, Table

_BARS_LAYOUT = TableLayout(
    schemas.DAY_CANDLES, dated_by="trade_date", order=("code", "trade_date")
)
_TRADES_LAYOUT = TableLayout(schemas.TICKS, dated_by="ts", grain="day")
_BAR_KEY = ["code", "trade_date"]


def apply_trade_messages(
    messages: DataFrame, trading_days: DataFrame, base_dir: str
) -> Table:
    """Apply a batch of trade messages to the ``bars`` table in ``base_dir`` and return that table.

    A cancelled high cannot be retracted from an aggregated bar, so each trade's latest message is kept
    in ``trades``. Affected bars, including those that lose a trade to another date, are recomputed from
    that table. Batches may arrive out of order or more than once; an interrupted batch must be reapplied.
    ``messages`` is read only once, since its source may be expensive.
    """
    spark = messages.sparkSession
    bars = Table(spark, f"{base_dir}/bars", _BARS_LAYOUT)
    trades = Table(spark, f"{base_dir}/trades", _TRADES_LAYOUT)
    incoming = messages.filter("code IS NOT NULL").select(*trades.schema.names)
    if bars.partitions or trades.partitions:
        _apply_incremental_load(bars, trades, incoming, trading_days)
    else:
        _apply_initial_load(bars, trades, incoming, trading_days)
    return bars


def _apply_initial_load(
    bars: Table, trades: Table, incoming: DataFrame, trading_days: DataFrame
) -> None:
    """Populate the empty tables. Every bar is new, so there is no need to identify affected bars."""
    staged = trades.stage(get_latest_messages(incoming))
    bars.append(
        aggregate_daily_candles(
            filter_session_trades(trades.scan(staged), trading_days)
        )
    )
    trades.publish(staged)


def _apply_incremental_load(
    bars: Table, trades: Table, incoming: DataFrame, trading_days: DataFrame
) -> None:
    # Materialize the batch so that the steps below do not each rescan the whole source.
    incoming, (min_seq, max_seq) = materialize_with_metrics(
        incoming, "arriving", "min(seq)", "max(seq)"
    )
    all_versions = incoming.unionByName(
        _read_stored_versions(trades, incoming, min_seq, max_seq)
    )
    affected_keys = materialize(
        all_versions.select("code", date_of("ts").alias("trade_date")).distinct(),
        "affected",
    )

    trade_partitions = trades.partitions_of(
        affected_keys.withColumnRenamed("trade_date", "ts")
    )
    staged = trades.stage(
        get_latest_messages(trades.read(trade_partitions).union(incoming))
    )
    session_trades = filter_session_trades(
        trades.scan(staged), trading_days
    ).withColumn("trade_date", date_of("ts"))
    rebuilt = aggregate_daily_candles(
        skew_join(session_trades, affected_keys, _BAR_KEY, "left_semi")
    )

    # Publish the trades last so that a retry after a failure finds the same affected bars.
    bar_partitions = bars.partitions_of(affected_keys)
    bars.replace(
        bars.read(bar_partitions)
        .join(affected_keys, _BAR_KEY, "left_anti")
        .unionByName(rebuilt),
        bar_partitions,
    )
    trades.publish(staged, trade_partitions)


def _read_stored_versions(
    trades: Table, incoming: DataFrame, min_seq: int | None, max_seq: int | None
) -> DataFrame:
    """Read the stored messages for the incoming trades. The ``seq`` range filter lets the scan skip older days."""
    in_range = trades.read().filter(col("seq").between(min_seq, max_seq))
    return in_range.join(
        incoming.select("seq", "code").distinct(), ["seq", "code"], "left_semi"
    )
