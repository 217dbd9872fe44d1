"""Streaming ingestion of provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months

from candlemill import schemas
from candlemill.conventions import HISTORY_YEARS
from candlemill.functions.times import date_of
from candlemill.operators.history import (
    answer_problems,
    get_latest_bar_per_day,
    unpack_history,
)
from candlemill.plans.nightly import LINE_PRECEDENCE, QUARANTINE_LAYOUT, get_latest_bars
from candlemill.sources.files import cached, materialize
from candlemill.sources.json_lines import filter_malformed_lines, parse_lines
from candlemill.sources.tables import TableLayout, Table
from candlemill.streaming.batches import MicroBatch, StreamJob, start

_RESPONSE_BARS_LAYOUT = TableLayout(
    f"response_id bigint, position int, {schemas.BARS}",
    "datetime",
    order=("code", "datetime"),
)
_ERRORS_LAYOUT = TableLayout(
    "response_id bigint, symbol string, fetched_at timestamp_ntz, problem string, error string"
)
_CURRENT_BARS_LAYOUT = TableLayout(
    f"code string, trade_date date, datetime timestamp_ntz, {schemas.OHLCV_FIELDS}, "
    "fetched_at timestamp_ntz, line_id bigint, position int",
    dated_by="trade_date",
    order=("code", "trade_date"),
)


def append_responses(
    responses: DataFrame,
    universe: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    years: int = HISTORY_YEARS,
) -> StreamJob:
    """Append each valid response for the universe to ``bars``, limited to the ``years`` up to its fetch date.

    Failed calls and invalid payloads go to ``errors``. The universe is read once, at startup.
    """
    spark = responses.sparkSession
    bars = Table(spark, f"{folder}/bars", _RESPONSE_BARS_LAYOUT)
    errors = Table(spark, f"{folder}/errors", _ERRORS_LAYOUT)
    symbol_lookup = materialize(
        universe.select("symbol", "code").distinct(), "universe"
    )
    fetch_date = date_of("fetched_at")
    in_period = date_of("datetime").between(
        add_months(fetch_date, -12 * years), fetch_date
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(errors):
            errors.append(answer_problems(batch.rows), batch.notes)
        if batch.is_new_to(bars):
            bars.append(
                unpack_history(batch.rows.join(symbol_lookup, "symbol")).filter(
                    in_period
                ),
                batch.notes,
            )

    return StreamJob(start(responses, folder, process_batch, trigger_interval), bars)


def upsert_lines(
    lines: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamJob:
    """Upsert the most recently fetched bar for each code and date into ``bars``, regardless of arrival order.

    Malformed lines go to ``quarantine``. A batch rewrites only the monthly partitions that it has bars for.
    """
    spark = lines.sparkSession
    bars = Table(spark, f"{folder}/bars", _CURRENT_BARS_LAYOUT)
    quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE_LAYOUT)

    def merge_latest_bars(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return get_latest_bar_per_day(existing.unionByName(updates), *LINE_PRECEDENCE)

    def process_batch(batch: MicroBatch) -> None:
        with cached(parse_lines(batch.rows)) as parsed:
            if batch.is_new_to(quarantine):
                quarantine.append(filter_malformed_lines(parsed), batch.notes)
            if batch.is_new_to(bars):
                bars.merge(get_latest_bars(parsed), merge_latest_bars, batch.notes)

    return StreamJob(
        start(lines, folder, process_batch, trigger_interval),
        bars,
        internal=("line_id", "position"),
    )
