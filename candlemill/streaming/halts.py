"""Detects stocks that stop trading during market hours.

A stock's on-time ticks form session windows on the *trading clock*, which excludes the midday break. A halt is
the gap between two sessions on the same day. Late ticks never shorten a halt; they are counted separately, to
distinguish a real halt from a delayed feed.

Two jobs use these sessions. :func:`detect_halts` maintains an exact record, regardless of the order ticks are read in.
:func:`alert_on_inactivity` monitors a live feed with a watermark, and alerts while the stock is still inactive.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    lag,
    least,
    lit,
    make_interval,
    session_window,
)

from candlemill import schemas
from candlemill.functions.times import as_instant, date_of, time_bucket_start
from candlemill.operators.calendar import broadcast_dates
from candlemill.operators.candles import is_valid_tick, trade_sort_key
from candlemill.operators.skew import skew_join
from candlemill.session import overridden
from candlemill.sources.files import cached
from candlemill.sources.tables import TableLayout, Table
from candlemill.streaming.batches import (
    MicroBatch,
    StreamJob,
    append_finalized_rows,
    start,
)

_TRADE_STRUCT = "struct<ts timestamp_ntz, seq bigint, price double>"
_SESSIONS_LAYOUT = TableLayout(
    f"code string, trade_date date, first {_TRADE_STRUCT}, last {_TRADE_STRUCT}",
    "trade_date",
    "day",
    ("code",),
)
_LATE_TICKS_LAYOUT = TableLayout(schemas.TICKS, "ts", "day", order=("code", "ts"))
_HALTS_LAYOUT = TableLayout(
    "code string, halt_start timestamp_ntz, halt_end timestamp_ntz, price_before double, price_after double, "
    "late_trades bigint",
    dated_by="halt_start",
    grain="day",
    order=("code", "halt_start"),
)
_INACTIVITY_ALERTS_LAYOUT = TableLayout(
    "code string, silent_since timestamp_ntz, last_price double",
    "silent_since",
    order=("code",),
)


@dataclass(frozen=True)
class HaltConfig:
    """Halt detection settings. A gap between trades longer than ``longest_pause``, excluding the break, is a halt.

    A tick is late if it arrives more than ``max_delay`` after its trade. Break times are offsets from midnight.
    """

    longest_pause: timedelta = timedelta(minutes=60)
    max_delay: timedelta = timedelta(minutes=10)
    break_start: timedelta = timedelta(hours=11, minutes=30)
    break_end: timedelta = timedelta(hours=12, minutes=30)

    def __post_init__(self) -> None:
        if (
            self.longest_pause < timedelta(minutes=1)
            or self.break_end < self.break_start
        ):
            raise ValueError(
                f"a pause needs a minute, and a break must not end before it starts: {self}"
            )

    def is_late(self) -> Column:
        return col("received_at") - col("ts") > lit(self.max_delay)

    def clock(self, ts_col: str) -> Column:
        """Convert ``ts_col`` to the trading clock by subtracting the elapsed part of that day's break."""
        since_break_start = (
            col(ts_col) - date_of(ts_col).cast("timestamp_ntz") - lit(self.break_start)
        )
        break_duration = lit(self.break_end - self.break_start)
        return col(ts_col) - least(
            greatest(since_break_start, lit(timedelta(0))), break_duration
        )


def detect_halts(
    ticks: DataFrame,
    trading_days: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    config: HaltConfig = HaltConfig(),
) -> StreamJob:
    """Record every halt in ``halts``, with the prices before and after it and its count of distinct late trades.

    Late ticks are deduplicated into ``late``, and on-time ticks are summarized as a few ``sessions`` per code and
    day. A batch rewrites only the daily partitions that it has ticks for. Every step is idempotent, so a failure
    between steps causes no data loss or duplicates.
    """
    spark = ticks.sparkSession
    sessions = Table(spark, f"{folder}/sessions", _SESSIONS_LAYOUT)
    late_table = Table(spark, f"{folder}/late", _LATE_TICKS_LAYOUT)
    halts = Table(spark, f"{folder}/halts", _HALTS_LAYOUT)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(halts):
            return
        trades = _filter_trading_hours(batch.rows, trading_days)
        late_ticks = (
            trades.filter(config.is_late()).select(*late_table.schema.names).distinct()
        )
        with cached(
            _aggregate_trade_spans(trades.filter(~config.is_late()), config)
        ) as spans, cached(late_ticks):
            on_time_days = sessions.partitions_of(spans)
            late_days = late_table.partitions_of(late_ticks)
            sessions.replace(
                _sessionize_spans(
                    sessions.read(on_time_days).unionByName(spans), config
                ),
                on_time_days,
            )
            late_table.append(
                late_ticks.join(
                    late_table.read(late_days), late_table.schema.names, "left_anti"
                )
            )
        affected_days = {*on_time_days, *late_days}
        halts.replace(
            _find_halts_between_sessions(
                sessions.read(affected_days), late_table.read(affected_days)
            ),
            affected_days,
            batch.notes,
        )
        late_table.compact(recent_only=True)

    return StreamJob(start(ticks, folder, process_batch, trigger_interval), halts)


def alert_on_inactivity(
    ticks: DataFrame,
    trading_days: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    config: HaltConfig = HaltConfig(),
) -> StreamJob:
    """Append a stock's last trade to ``silences`` as soon as the feed shows that it has been inactive for too long.

    This includes a stock that never trades again that day, unless the market closes first. Spark keeps open session
    windows in state, and finalizes each when the watermark, ``max_delay`` behind the latest trade, passes it.
    If ticks are read in arrival order, no on-time tick ever falls behind the watermark.
    """
    on_time_ticks = _filter_trading_hours(ticks, trading_days).filter(~config.is_late())
    with_clock = on_time_ticks.withColumn("clock", as_instant(config.clock("ts")))
    window = session_window("clock", f"{config.longest_pause.total_seconds()} seconds")
    watermarked = with_clock.withWatermark(
        "clock", f"{config.max_delay.total_seconds()} seconds"
    )
    sessions = watermarked.groupBy("code", "closes_at", window).agg(
        F.max(trade_sort_key()).alias("last")
    )
    inactive = sessions.filter(
        config.clock("closes_at") - config.clock("last.ts") > lit(config.longest_pause)
    )
    alerts = inactive.selectExpr(
        "code", "last.ts AS silent_since", "last.price AS last_price"
    )
    table = Table(ticks.sparkSession, f"{folder}/silences", _INACTIVITY_ALERTS_LAYOUT)
    # Merge sessions before the shuffle to limit skew: each task emits only a few windows, even for the busiest stock.
    with overridden(
        ticks.sparkSession,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition",
        "true",
    ):
        return append_finalized_rows(alerts, folder, table, trigger_interval)


def _filter_trading_hours(ticks: DataFrame, trading_days: DataFrame) -> DataFrame:
    valid_ticks = ticks.filter(is_valid_tick()).withColumn("trade_date", date_of("ts"))
    return valid_ticks.join(broadcast_dates(trading_days), "trade_date").filter(
        "ts BETWEEN opens_at AND closes_at"
    )


def _aggregate_trade_spans(trades: DataFrame, config: HaltConfig) -> DataFrame:
    """Pre-aggregate, map-side, each code's ``first`` and ``last`` trade in time buckets too short to contain a halt."""
    bucket_minutes = max(
        length
        for length in (1, 5, 15, 60)
        if timedelta(minutes=length) <= config.longest_pause
    )
    buckets = trades.withColumn(
        "slot", time_bucket_start("ts", bucket_minutes)
    ).groupBy("code", "trade_date", "slot")
    return buckets.agg(
        F.min(trade_sort_key()).alias("first"), F.max(trade_sort_key()).alias("last")
    ).drop("slot")


def _sessionize_spans(spans: DataFrame, config: HaltConfig) -> DataFrame:
    """Merge possibly overlapping spans into sessions. A span's window ends ``longest_pause`` after its last trade."""
    duration = (
        config.clock("last.ts") - config.clock("first.ts") + lit(config.longest_pause)
    )
    with_clock = spans.withColumns(
        {"clock": config.clock("first.ts"), "seconds": duration.cast("decimal(18, 6)")}
    )
    window = session_window("clock", make_interval(secs=col("seconds")))
    sessions = with_clock.groupBy("code", "trade_date", window).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return sessions.select(*spans.columns)


def _find_halts_between_sessions(
    sessions: DataFrame, late_ticks: DataFrame
) -> DataFrame:
    previous_trade = lag("last").over(
        Window.partitionBy("code", "trade_date").orderBy("first")
    )
    gaps = sessions.withColumn("before", previous_trade).filter("before IS NOT NULL")
    gaps = gaps.selectExpr(
        "code",
        "trade_date",
        "before.ts AS halt_start",
        "first.ts AS halt_end",
        "before.price AS price_before",
        "first.price AS price_after",
    )
    joined = skew_join(
        late_ticks.withColumn("trade_date", date_of("ts")), gaps, ["code", "trade_date"]
    )
    late_by_halt = joined.filter("halt_start < ts AND ts < halt_end").groupBy(
        "code", "halt_start"
    )
    halts = gaps.join(
        late_by_halt.agg(count_distinct("seq").alias("late_trades")),
        ["code", "halt_start"],
        "left",
    )
    return halts.fillna({"late_trades": 0})
