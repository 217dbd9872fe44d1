"""Alerts for trades that deviate sharply from the previous close."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, struct, trunc, when

from candlemill.functions.times import date_of
from candlemill.operators.candles import filter_valid_ticks
from candlemill.operators.series import get_daily_closes, date_ordered_window
from candlemill.operators.skew import skew_join
from candlemill.sources.files import cached, materialize
from candlemill.sources.tables import TableLayout, Table
from candlemill.streaming.batches import MicroBatch, StreamJob, start

_ALERTS_LAYOUT = TableLayout(
    "code string, trade_date date, direction string, ts timestamp_ntz, seq bigint, price double, "
    "reference_close double",
    dated_by="trade_date",
    order=("code", "trade_date"),
)


def raise_price_alerts(
    ticks: DataFrame,
    stocks: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    thresholds: tuple[float, float] = (0.95, 1.05),
) -> StreamJob:
    """Record in ``alerts`` the first trade per code, day and direction with a price ratio at or beyond ``thresholds``.

    Each trade is compared with the latest close in ``stocks`` before its date. Closes are read once, at
    startup. A late-arriving trade with an earlier event time replaces the existing alert.
    """
    alerts = Table(ticks.sparkSession, f"{folder}/alerts", _ALERTS_LAYOUT)
    closes = materialize(_build_close_validity_ranges(stocks), "closes")
    ratio = col("price") / col("reference_close")
    direction = when(ratio <= thresholds[0], "down").when(ratio >= thresholds[1], "up")

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(alerts):
            return
        trades = filter_valid_ticks(batch.rows).withColumn("trade_date", date_of("ts"))
        code_dates = trades.select("code", "trade_date").distinct()
        with cached(code_dates), cached(
            _lookup_previous_closes(code_dates, closes)
        ) as previous_closes:
            # Materialize the cache so Spark sees how small it is and broadcasts it instead of shuffling the trades.
            previous_closes.count()
            joined = skew_join(trades, previous_closes, ["code", "trade_date"])
            breaches = _get_first_breaches(
                joined.withColumn("direction", direction).filter(
                    "direction IS NOT NULL"
                )
            )
            alerts.merge(
                breaches,
                lambda existing, new: _get_first_breaches(existing.unionByName(new)),
                batch.notes,
            )

    return StreamJob(
        start(ticks, folder, process_batch, trigger_interval), alerts, internal=("seq",)
    )


def _build_close_validity_ranges(stocks: DataFrame) -> DataFrame:
    """Return each close with the date range ``(after, through]`` in which it is the previous close."""
    next_date = coalesce(
        lead("trade_date").over(date_ordered_window()), expr("DATE '9999-12-31'")
    )
    return get_daily_closes(stocks).select(
        "code",
        col("close").alias("reference_close"),
        col("trade_date").alias("after"),
        next_date.alias("through"),
    )


def _lookup_previous_closes(code_dates: DataFrame, closes: DataFrame) -> DataFrame:
    """Look up the previous close for each code and date. Closes for other periods are filtered out at the scan."""
    # Use one range per month so that a single tick timestamped decades ago doesn't cause a full scan.
    monthly_ranges = (
        code_dates.groupBy(trunc("trade_date", "month"))
        .agg(F.min("trade_date"), F.max("trade_date"))
        .collect()
    )
    overlaps = [
        (col("after") < max_date) & (col("through") >= min_date)
        for _, min_date, max_date in monthly_ranges
    ]
    date_filter = reduce(or_, overlaps, lit(False))
    candidates = code_dates.join(closes.filter(date_filter), "code")
    return candidates.filter("after < trade_date AND trade_date <= through").drop(
        "after", "through"
    )


def _get_first_breaches(breaches: DataFrame) -> DataFrame:
    first_breach = F.min(struct("ts", "seq", "price", "reference_close")).alias("first")
    alerts = breaches.groupBy("code", "trade_date", "direction").agg(first_breach)
    return alerts.select("code", "trade_date", "direction", "first.*")
