"""Maintenance jobs that keep a bar table up to date. Every job is safe to interrupt and rerun."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from candlemill.conventions import HISTORY_YEARS, DateRange, midnight
from candlemill.operators.history import (
    get_latest_bar_per_day,
    get_new_finished_bars,
    get_latest_valid_payloads,
    to_stock_rows,
    unpack_history,
)
from candlemill.operators.lookup import select_codes
from candlemill.operators.revisions import count_close_ratios, find_restated, merge_bars
from candlemill.sources.files import materialize
from candlemill.sources.tables import Table

_PENDING_MOVE_KEY = "unfinished move"


def upsert_bars(table: Table, bars: DataFrame) -> DataFrame:
    """Upsert ``bars``, which must be unique by code and ``trade_date``, replacing all stored rows with those keys.

    Returns the upserted bars. If the table has an ``origin`` column, it records each row's merge outcome.
    """
    incoming = materialize(bars, "incoming")
    affected_partitions = table.partitions_of(incoming)
    table.replace(
        merge_bars(table.read(affected_partitions), incoming), affected_partitions
    )
    return to_stock_rows(incoming)


def upsert_responses(table: Table, responses: DataFrame) -> None:
    """Upsert each code's latest valid response by date to avoid appending duplicates."""
    upsert_bars(
        table,
        get_latest_bar_per_day(
            unpack_history(get_latest_valid_payloads(responses)), "datetime", "position"
        ),
    )


def append_new_bars(table: Table, responses: DataFrame) -> DataFrame:
    """Append and return the finished bars that are newer than each code's latest stored bar."""
    return table.scan(table.append(get_new_finished_bars(table.read(), responses)))


def expire_bars(
    table: Table, archive: Table, as_of: date, years: int = HISTORY_YEARS
) -> None:
    """Move bars older than ``years`` to ``archive`` by copying and then deleting them.

    A pending-move marker is saved in the table metadata before the copy is published, and cleared in
    the commit that deletes the bars. A leftover marker means the delete never happened, so the copy
    is rolled back and the move is retried from the table's current contents.
    """
    if table.note(_PENDING_MOVE_KEY):
        archive.withdraw(table.note(_PENDING_MOVE_KEY))
    cutoff = DateRange.trailing(as_of, years).start
    old_partitions = [
        partition_start
        for partition_start in table.partitions
        if partition_start < cutoff.isoformat()
    ]
    candidates = table.read(old_partitions)
    is_expired = col("datetime") < midnight(cutoff)
    staged = archive.stage(candidates.filter(is_expired))
    if not staged:
        return
    table.publish({}, notes={_PENDING_MOVE_KEY: staged})
    archive.publish(staged)
    table.replace(
        candidates.filter(~is_expired), old_partitions, {_PENDING_MOVE_KEY: None}
    )


def reload_restated(table: Table, responses: DataFrame) -> DataFrame:
    """Atomically replace the histories that the provider has restated, and return a per-code report."""
    stored = table.read()
    payloads = materialize(get_latest_valid_payloads(responses), "payloads")
    ratios = materialize(count_close_ratios(stored, unpack_history(payloads)), "ratios")
    report = materialize(find_restated(stored, ratios), "verdicts")
    restated_codes = report.filter("restated").select("code")
    affected_partitions = table.partitions_of(select_codes(stored, restated_codes))
    if affected_partitions:
        unchanged = to_stock_rows(
            table.read(affected_partitions).join(restated_codes, "code", "left_anti")
        )
        table.replace(
            unchanged.union(
                to_stock_rows(unpack_history(select_codes(payloads, restated_codes)))
            ),
            affected_partitions,
        )
    return report.join(
        table.read().groupBy("code").agg(count("*").alias("rows_after")), "code"
    )
