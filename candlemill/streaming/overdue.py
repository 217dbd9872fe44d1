"""Alerts for symbols whose failed call is not followed by a successful one within a timeout.

This is a watermarked left interval join of two streams, failures and successes. Both are first aggregated to one row
per symbol and hour, mostly before the shuffle. State size and join fan-out are therefore bounded by time, regardless
of how often a symbol is called. Spark evicts an hour from state once no future row can match it.

Alerts are final, and the job never reads a table. :mod:`candlemill.streaming.recoveries` tracks each individual
failure exactly, and updates it no matter how late a line arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, window, window_time

from candlemill.functions.times import as_instant
from candlemill.session import overridden
from candlemill.sources.json_lines import classify_call_outcomes
from candlemill.sources.tables import TableLayout, Table
from candlemill.streaming.batches import StreamJob, append_finalized_rows

_HOUR = timedelta(hours=1)
_OVERDUE_LAYOUT = TableLayout(
    "symbol string, last_failed_at timestamp_ntz, failures bigint",
    "last_failed_at",
    order=("symbol",),
)


def alert_overdue_symbols(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    patience: timedelta = timedelta(hours=12),
    max_delay: timedelta = timedelta(days=4),
) -> StreamJob:
    """Append the last failure per symbol and hour to ``overdue`` if no success follows it within ``patience``.

    ``failures`` counts that hour's failed lines, including duplicates. The ``patience`` timeout must be a whole number
    of hours; the interval excludes the failure time and includes the deadline. The alert is emitted once a call is
    seen that was made more than ``patience`` plus ``max_delay`` after the end of the hour. Lines more than
    ``max_delay`` behind the latest call seen may be dropped as late data, which is reported in the query progress.
    """
    if patience < _HOUR or patience % _HOUR:
        raise ValueError(f"patience must be a whole number of hours, not {patience}")
    spark = lines.sparkSession
    calls = (
        classify_call_outcomes(lines)
        .dropna(subset=["fetched_at", "outcome"])
        .withColumn("clock", as_instant("fetched_at"))
    )
    calls = calls.withWatermark("clock", f"{max_delay.total_seconds()} seconds")
    last_fetched_at = F.max("fetched_at").alias("last")
    failures = _aggregate_hourly(
        calls, "failure", last_fetched_at, count("*").alias("failures")
    )
    successes = _aggregate_hourly(
        calls, "success", last_fetched_at, F.min("fetched_at").alias("first")
    )

    in_hour_range = col("success.hour").between(
        col("failure.hour"), col("failure.hour") + lit(patience)
    )
    # The timeout is at least an hour, so it is enough to check each hour's first and last success.
    within_timeout = expr("success.last > failure.last") & (
        expr("success.first - failure.last") <= lit(patience)
    )
    joined = failures.join(
        successes,
        expr("success.symbol = failure.symbol") & in_hour_range & within_timeout,
        "left",
    )
    unmatched = joined.filter("success.hour IS NULL")
    alerts = unmatched.selectExpr(
        "failure.symbol", "failure.last AS last_failed_at", "failures"
    )
    # Let either stream advance the watermark. Otherwise an outage with no successes would block its own alerts.
    with overridden(spark, "spark.sql.streaming.multipleWatermarkPolicy", "max"):
        return append_finalized_rows(
            alerts, folder, Table(spark, f"{folder}/overdue", _OVERDUE_LAYOUT), every
        )


def _aggregate_hourly(calls: DataFrame, outcome: str, *aggregates: Column) -> DataFrame:
    """Aggregate calls with ``outcome`` by ``symbol`` and ``hour`` (the window's last instant), aliased as ``outcome``."""
    hourly = (
        calls.filter(col("outcome") == outcome)
        .groupBy("symbol", window("clock", "1 hour"))
        .agg(*aggregates)
    )
    return (
        hourly.withColumn("hour", window_time("window")).drop("window").alias(outcome)
    )
