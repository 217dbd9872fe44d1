"""Exactly-once micro-batch writes from a stream to tables.

A job stores its checkpoint and its tables in one folder; start it on the same folder to resume.
After a restart, Spark replays the last batch with the same batch ID. Every table commits its latest
batch ID atomically with the data, and skips batches that it has already applied.

Late data is processed no matter how late it arrives. Only the inactivity and overdue-symbol alerts, which are
time-sensitive, set a watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.sources.tables import CommitMetadata, Table


@dataclass(frozen=True)
class MicroBatch:
    rows: DataFrame
    number: int

    def is_new_to(self, table: Table) -> bool:
        last_batch_id = table.note("batch", -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of its checkpoint; start the job in a new folder"
            )
        return last_batch_id < self.number

    @property
    def notes(self) -> CommitMetadata:
        """Commit metadata that must be passed with a table write for :meth:`is_new_to` to work."""
        return {"batch": self.number}


@dataclass(frozen=True)
class StreamJob:
    """A started query and its output table. ``internal`` columns are only used to merge later batches."""

    query: StreamingQuery
    table: Table
    internal: tuple[str, ...] = ()

    def result(self) -> DataFrame:
        """Return the table's current contents without the internal columns."""
        return self.table.read().drop(*self.internal)

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.result()


def start(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[MicroBatch], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run a batch every ``trigger_interval``, such as ``"1 minute"``. If unset, process available data and stop."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(MicroBatch(batch_df, batch_id))
    ).start()


def append_finalized_rows(
    stream: DataFrame, folder: str, table: Table, trigger_interval: str | None
) -> StreamJob:
    """Append to ``table``, exactly once, the rows that Spark emits from its state as the watermark passes them."""

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            table.append(batch.rows, batch.notes)
            table.compact(recent_only=True)
        else:
            # Spark only commits a batch's state when its rows are consumed, so a replayed batch must still be read.
            batch.rows.write.format("noop").mode("overwrite").save()

    return StreamJob(start(stream, folder, process_batch, trigger_interval), table)


def upsert_aggregate(
    aggregate: DataFrame,
    folder: str,
    table: Table,
    keys: list[str],
    trigger_interval: str | None,
) -> StreamJob:
    """Upsert a streaming aggregate into ``table``. Spark maintains the state and emits the updated rows.

    The upsert is idempotent, so replayed batches don't need to be skipped.
    """
    return StreamJob(
        start(
            aggregate,
            folder,
            lambda batch: table.upsert(batch.rows, keys),
            trigger_interval,
            "update",
        ),
        table,
    )
