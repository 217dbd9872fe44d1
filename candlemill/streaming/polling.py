"""Incremental polling of a price provider for daily bars."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlemill.operators.history import to_stock_rows
from candlemill.sources.files import save, temporary_folder
from candlemill.sources.history_source import HistorySource
from candlemill.sources.tables import TableLayout, Table, ensure_bar_table
from candlemill.streaming.batches import MicroBatch, StreamJob, start

_FAILED_REQUESTS_LAYOUT = TableLayout(
    "symbol string, from_date date, to_date date, error string", order=("symbol",)
)


def poll_provider(
    source: HistorySource, folder: str, every: str | None = None
) -> StreamJob:
    """Append each day's bars to ``bars`` after the close, requesting only new days from the provider.

    Failed calls are not retried. They are recorded in ``missed`` as requests that can be resubmitted to a provider.
    """
    bars = ensure_bar_table(source.spark, f"{folder}/bars")
    failed_requests = Table(source.spark, f"{folder}/missed", _FAILED_REQUESTS_LAYOUT)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(bars):
            return
        # Materialize the batch first, since every action on it would call the provider again.
        with temporary_folder(source.spark, "polled") as staging_dir:
            rows = save(batch.rows, staging_dir)
            failed = rows.filter("error IS NOT NULL").groupBy("symbol", "error")
            failed = failed.agg(
                F.min("trade_date").alias("from_date"),
                F.max("trade_date").alias("to_date"),
            )
            # Upsert, because different calls may fail when a batch is replayed.
            failed_requests.upsert(failed, ["symbol", "from_date"])
            bars.append(to_stock_rows(rows.filter("error IS NULL")), batch.notes)

    return StreamJob(start(source.read_stream(), folder, process_batch, every), bars)
