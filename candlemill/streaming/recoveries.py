"""Matching of each failed provider call to the successful call that recovered it.

This is an interval join of two streams, failures and successes, where either side may arrive first and arbitrarily
late. Spark's stream-stream join would have to drop lines behind a watermark or keep unbounded state, and would match
a failure to every success in the interval. Instead, both sides are stored in Parquet, partitioned by day. Each batch
reads only the partitions within the join interval of its lines, and looks up just the next success for each failure.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, struct, when

from candlemill.functions.times import date_of, time_bucket_start
from candlemill.operators.skew import skew_join
from candlemill.sources.files import cached
from candlemill.sources.json_lines import classify_call_outcomes
from candlemill.sources.tables import TableLayout, Table
from candlemill.streaming.batches import MicroBatch, StreamJob, start

_SUCCESSES_LAYOUT = TableLayout(
    "line_id bigint, symbol string, fetched_at timestamp_ntz",
    "fetched_at",
    "day",
    ("symbol",),
)
_FAILURES_LAYOUT = TableLayout(
    "line_id bigint, symbol string, failed_at timestamp_ntz, status string, recovery_line_id bigint, "
    "recovered_at timestamp_ntz",
    dated_by="failed_at",
    grain="day",
    order=("symbol",),
)
_LATEST_CALL_KEY = "newest call"


def track_recoveries(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    timeout: timedelta = timedelta(hours=72),
) -> StreamJob:
    """Record every failed call in ``failures``, with the next success for its symbol within ``timeout``.

    A matched failure has ``status`` ``recovered``. Otherwise it is ``open``, or ``expired`` once any line was fetched
    more than ``timeout`` later. Late data can still recover an expired failure or provide an earlier recovery.
    """
    spark = lines.sparkSession
    timeout_days = ceil(timeout / timedelta(days=1))
    successes = Table(spark, f"{folder}/successes", _SUCCESSES_LAYOUT)
    failures = Table(spark, f"{folder}/failures", _FAILURES_LAYOUT)

    def update_recoveries(batch: MicroBatch, calls: DataFrame) -> None:
        latest_by_day = (
            calls.groupBy(date_of("fetched_at"), "outcome")
            .agg(F.max("fetched_at"))
            .collect()
        )
        previous_latest = (
            [datetime.fromisoformat(failures.note(_LATEST_CALL_KEY))]
            if failures.note(_LATEST_CALL_KEY)
            else []
        )
        call_times = previous_latest + [latest for _, _, latest in latest_by_day]
        if not call_times:
            return
        if batch.is_new_to(successes):
            successes.append(calls.filter("outcome = 'success'"), batch.notes)
        failure_days, success_days = (
            [day for day, outcome, _ in latest_by_day if outcome == kind]
            for kind in ("failure", "success")
        )
        expiry_start = min(previous_latest or call_times) - timeout
        expiry_end = max(call_times) - timeout
        stored_days = set(map(date.fromisoformat, failures.partitions))
        affected_days = {
            *failure_days,
            *(stored_days & _shift_dates(success_days, range(-timeout_days, 1))),
        }
        affected_days |= {
            day
            for day in stored_days
            if expiry_start.date() <= day <= expiry_end.date()
        }

        new_failures = calls.filter("outcome = 'failure'").selectExpr(
            "line_id", "symbol", "fetched_at AS failed_at"
        )
        affected_failures = (
            failures.read(map(str, affected_days))
            .select(*new_failures.columns)
            .union(new_failures)
        )
        candidate_successes = successes.read(
            map(str, _shift_dates(affected_days, range(timeout_days + 1)))
        )
        updated_failures = pair_with_recoveries(
            affected_failures, candidate_successes, timeout, max(call_times)
        )
        failures.replace(
            updated_failures,
            map(str, affected_days),
            {**batch.notes, _LATEST_CALL_KEY: max(call_times).isoformat()},
        )
        successes.compact(recent_only=True)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(failures):
            with cached(
                classify_call_outcomes(batch.rows).filter("fetched_at IS NOT NULL")
            ) as calls:
                update_recoveries(batch, calls)

    return StreamJob(start(lines, folder, process_batch, every), failures)


def pair_with_recoveries(
    failures: DataFrame, successes: DataFrame, timeout: timedelta, now: datetime
) -> DataFrame:
    """Return ``failures`` with their ``status`` as of ``now`` and the line id and timestamp of their recovery."""
    failure_times = failures.selectExpr("symbol", "failed_at AS fetched_at")
    next_successes = _find_next_successes(failure_times, successes).withColumnRenamed(
        "fetched_at", "failed_at"
    )
    deadline = col("failed_at") + lit(timeout)
    recoveries = next_successes.filter(col("next.fetched_at") <= deadline)
    unrecovered_status = when(
        lit(now.isoformat()).cast("timestamp_ntz") > deadline, "expired"
    ).otherwise("open")
    return skew_join(failures, recoveries, ["symbol", "failed_at"], "left").select(
        *failures.columns,
        when(isnotnull("next"), "recovered")
        .otherwise(unrecovered_status)
        .alias("status"),
        col("next.line_id").alias("recovery_line_id"),
        col("next.fetched_at").alias("recovered_at"),
    )


def _find_next_successes(failure_times: DataFrame, successes: DataFrame) -> DataFrame:
    """Find the ``next`` success strictly after each distinct ``symbol`` and ``fetched_at`` in ``failure_times``.

    The lookup checks the same one-minute bucket, then the first success of each later bucket. This spreads a
    hot symbol across many tasks, and never joins a failure to more than one success.
    """
    success_events = successes.select(
        "symbol", "fetched_at", struct("fetched_at", "line_id").alias("success")
    )
    timeline = success_events.unionByName(
        failure_times.withColumn("asked", lit(True)), allowMissingColumns=True
    )
    by_timestamp = timeline.withColumn(
        "slot", time_bucket_start("fetched_at", minutes=1)
    ).groupBy("symbol", "slot", "fetched_at")
    by_timestamp = by_timestamp.agg(
        F.min("success").alias("success"), F.max("asked").alias("asked")
    )

    def first_success_after(time_col: str, *partition_cols: str) -> Column:
        descending_window = Window.partitionBy(*partition_cols).orderBy(desc(time_col))
        return F.min("success").over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    buckets = by_timestamp.groupBy("symbol", "slot").agg(
        F.min("success").alias("success")
    )
    next_in_later_bucket = buckets.select(
        "symbol", "slot", first_success_after("slot", "symbol").alias("in_later_slot")
    )
    next_in_same_bucket = by_timestamp.withColumn(
        "in_slot", first_success_after("fetched_at", "symbol", "slot")
    ).filter("asked")
    joined = skew_join(next_in_same_bucket, next_in_later_bucket, ["symbol", "slot"])
    return joined.select(
        "symbol", "fetched_at", coalesce("in_slot", "in_later_slot").alias("next")
    )


def _shift_dates(days: Iterable[date], offsets: range) -> set[date]:
    return {day + timedelta(offset) for day in days for offset in offsets}
