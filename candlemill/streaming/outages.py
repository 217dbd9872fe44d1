"""Detects bursts of provider errors, to distinguish an outage from a few bad symbols.

Failures are pre-aggregated into time slots as long as the inactivity gap that ends a burst. All failures
in a slot belong to the same burst, so burst detection runs on slots: a few hundred per error and day,
regardless of how many calls failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
)

from candlemill.functions.times import time_bucket_start
from candlemill.operators.skew import skew_join
from candlemill.sources.files import cached
from candlemill.sources.json_lines import extract_failed_calls
from candlemill.sources.tables import TableLayout, Table
from candlemill.streaming.batches import MicroBatch, StreamJob, start

_SPAN_COLUMNS = ("error", "first_at", "last_at")
_FAILURE_COUNT_FIELDS = (
    "error string, first_at timestamp_ntz, last_at timestamp_ntz, failures bigint"
)
_BURSTS_LAYOUT = TableLayout(f"{_FAILURE_COUNT_FIELDS}, symbols bigint")
_FAILURES_LAYOUT = TableLayout(
    f"{_FAILURE_COUNT_FIELDS}, slot timestamp_ntz, symbol string",
    dated_by="slot",
    grain="day",
)


def detect_outages(
    lines: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    gap_minutes: int = 5,
) -> StreamJob:
    """Group failures with the same error message into ``bursts`` with no gap longer than ``gap_minutes``.

    A late line may merge two bursts, and distinct symbol counts are not additive. The bursts affected by a
    batch are therefore recomputed from ``failures``, reading only the daily partitions they cover.
    """
    spark = lines.sparkSession
    bursts = Table(spark, f"{folder}/bursts", _BURSTS_LAYOUT)
    failures = Table(spark, f"{folder}/failures", _FAILURES_LAYOUT)
    gap = expr(f"INTERVAL {gap_minutes} MINUTES")

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(bursts):
            return
        new_failures = _count_by_slot(extract_failed_calls(batch.rows), gap_minutes)
        if batch.is_new_to(failures):
            new_failures = failures.scan(failures.append(new_failures, batch.notes))
        existing_bursts = bursts.read().withColumn(
            "slot", time_bucket_start("first_at", gap_minutes)
        )
        with cached(
            _find_affected_burst_slots(existing_bursts, new_failures, gap)
        ) as affected_slots:
            burst_failures = skew_join(
                failures.read(failures.partitions_of(affected_slots)),
                affected_slots,
                ["error", "slot"],
            )
            recomputed = burst_failures.groupBy("error", "burst").agg(
                *_time_range_aggregates(),
                F.sum("failures").alias("failures"),
                count_distinct("symbol").alias("symbols"),
            )
            unchanged = existing_bursts.join(
                affected_slots, ["error", "slot"], "left_anti"
            )
            bursts.replace(
                unchanged.drop("slot").unionByName(recomputed.drop("burst")),
                notes=batch.notes,
            )

    return StreamJob(start(lines, folder, process_batch, trigger_interval), bursts)


def _count_by_slot(failed_calls: DataFrame, slot_minutes: int) -> DataFrame:
    slots = failed_calls.withColumn(
        "slot", time_bucket_start("fetched_at", slot_minutes)
    ).groupBy("error", "slot", "symbol")
    return slots.agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        count("*").alias("failures"),
    )


def _find_affected_burst_slots(
    existing_bursts: DataFrame, new_failures: DataFrame, gap: Column
) -> DataFrame:
    """Return ``error``, ``burst`` and every ``slot`` of the bursts that ``new_failures`` start, extend or merge."""
    new_spans = (
        new_failures.groupBy("error", "slot")
        .agg(*_time_range_aggregates())
        .withColumn("fresh", lit(True))
    )
    spans = existing_bursts.select(
        *_SPAN_COLUMNS, "slot", lit(False).alias("fresh")
    ).unionByName(new_spans)
    window = Window.partitionBy("error").orderBy("first_at", "fresh")
    previous_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = coalesce(col("first_at") > previous_max_end + gap, lit(True))
    merged = (
        spans.withColumn("opens", is_burst_start)
        .withColumn("burst", count_if("opens").over(window))
        .groupBy("error", "burst")
        .agg(
            F.min("slot").alias("slot"),
            F.max("last_at").alias("last_at"),
            F.max("fresh").alias("fresh"),
        )
    )
    slot_offsets = sequence(
        lit(0), call_function("div", col("last_at") - col("slot"), gap)
    )
    affected_slots = merged.filter("fresh").withColumn("slot_no", explode(slot_offsets))
    return affected_slots.select(
        "error", "burst", (col("slot") + gap * col("slot_no")).alias("slot")
    )


def _time_range_aggregates() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
