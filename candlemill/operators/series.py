"""Daily time series: stored bars aggregated to one value per code and date.

The bar table has no unique key and may be heavily skewed toward one code. Series are built by grouping
on both code and date, with partial aggregation before the shuffle. Each code then has at most one
row per calendar day, so windows and per-stock functions operate on bounded groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.functions.numbers import is_positive
from candlemill.functions.times import date_of
from candlemill.session import ship_library

# An absolute close-to-close return above this threshold is treated as a data error.
MAX_PLAUSIBLE_RETURN = 0.25
# Buffered kernel results are flushed to Spark once they reach this many rows.
_ROWS_PER_BATCH = 32_768
# Spark sends Python up to 10,000 rows per batch. With this many entries per row, a batch is about 4 MB.
_ENTRIES_PER_CHUNK = 32

Kernel = Callable[[np.ndarray, np.ndarray], Mapping[str, np.ndarray]]


def date_ordered_window() -> WindowSpec:
    """Return a window partitioned by code and ordered by ascending trade date."""
    return Window.partitionBy("code").orderBy("trade_date")


def trailing_window(size: int) -> WindowSpec:
    """Return a rolling window of ``size`` rows ending at the current row."""
    return date_ordered_window().rowsBetween(1 - size, 0)


def expanding_window() -> WindowSpec:
    return date_ordered_window().rowsBetween(Window.unboundedPreceding, 0)


def get_daily_closes(stocks: DataFrame) -> DataFrame:
    """Return one valid ``close`` per ``code`` and ``trade_date``.

    Keep the earliest timestamp, because incomplete bars have later ones. Break ties by the lowest close.
    """
    daily_groups = stocks.where(is_positive("close")).groupBy(
        "code", date_of("datetime").alias("trade_date")
    )
    return daily_groups.agg(expr("min(struct(datetime, close)).close AS close"))


def get_daily_volumes(stocks: DataFrame) -> DataFrame:
    """Return the earliest positive ``volume`` per ``code`` and ``trade_date``, breaking ties by the highest."""
    daily_groups = stocks.where(is_positive("volume")).groupBy(
        "code", date_of("datetime").alias("trade_date")
    )
    return daily_groups.agg(
        expr("-min(struct(datetime, -volume AS negated)).negated AS volume")
    )


def compute_close_ratios(stocks: DataFrame) -> DataFrame:
    """Return daily closes with their ``ratio`` to the previous close, which is null for a code's first row."""
    return get_daily_closes(stocks).withColumn(
        "ratio", col("close") / lag("close").over(date_ordered_window())
    )


def compute_plausible_returns(stocks: DataFrame) -> DataFrame:
    """Compute ``daily_return`` per ``code`` and ``trade_date``, excluding outliers beyond ``MAX_PLAUSIBLE_RETURN``."""
    returns = compute_close_ratios(stocks).selectExpr(
        "code", "trade_date", "ratio - 1 AS daily_return"
    )
    return returns.where(F.abs("daily_return") <= MAX_PLAUSIBLE_RETURN)


def collect_sorted(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Collect ``columns`` into parallel arrays per group, sorted by those columns in the order given."""
    # Repartition first: partial aggregation would not shrink the shuffle and would sort every row a second time.
    groups = df.select(*keys, *columns).repartition(*keys).groupBy(*keys)
    collected = groups.agg(sort_array(collect_list(struct(*columns))).alias("entries"))
    return collected.select(
        *keys, *(col("entries")[name].alias(name) for name in columns)
    )


def pack_series(series: DataFrame, value_column: str) -> DataFrame:
    """Return one row per code, with date-ordered parallel arrays of ``days`` since the Unix epoch and ``values``."""
    entries = series.select(
        "code", unix_date("trade_date").alias("days"), col(value_column).alias("values")
    )
    return collect_sorted(entries, ["code"], ["days", "values"])


def flatten_series(
    packed: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten packed series into three parallel arrays: source row index, day and value."""
    days, values = packed["days"], packed["values"]
    if isinstance(packed, pa.Table):
        days = days.combine_chunks()
        values = values.combine_chunks()
    row_indices = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    return row_indices, days.flatten().to_numpy(), values.flatten().to_numpy()


def map_series(packed: DataFrame, kernel: Kernel, fields_ddl: str) -> DataFrame:
    """Apply a NumPy ``kernel(days, values)`` to each packed series, for recurrences that SQL cannot express.

    The kernel returns equal-length arrays for ``fields_ddl``, with dates as days since the Unix epoch. Input and
    output are streamed in small batches, so worker memory does not depend on the number of series per task.
    """
    ship_library(packed.sparkSession)
    schema = StructType.fromDDL(f"code string, {fields_ddl}")
    return _split_into_chunks(packed).mapInArrow(
        partial(_run_kernel, kernel, to_arrow_schema(schema)), schema
    )


def _split_into_chunks(packed: DataFrame) -> DataFrame:
    """Split each series into small chunks on consecutive rows, to bound batch size regardless of series length."""

    def build_chunk(start: Column) -> Column:
        slices = (
            F.slice(name, start, _ENTRIES_PER_CHUNK).alias(name)
            for name in ("days", "values")
        )
        return struct(
            *slices, (start + _ENTRIES_PER_CHUNK > F.size("days")).alias("is_last")
        )

    chunk_starts = sequence(
        lit(1), greatest(F.size("days"), lit(1)), lit(_ENTRIES_PER_CHUNK)
    )
    return packed.select("code", inline(transform(chunk_starts, build_chunk)))


def _reassemble_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble series split by :func:`_split_into_chunks`, buffering an incomplete series until the next batch."""
    pending_batches = []
    for batch in batches:
        chunks = pa.Table.from_batches([*pending_batches, batch])
        codes, days, values, is_last = (
            column.combine_chunks() for column in chunks.columns
        )
        bounds = np.append(0, np.flatnonzero(is_last) + 1)
        merged = [
            pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
            for lists in (days, values)
        ]
        yield pa.record_batch(
            [codes.take(bounds[:-1]), *merged], names=["code", "days", "values"]
        )
        pending_batches = chunks.slice(bounds[-1]).to_batches()


def _run_kernel(
    kernel: Kernel, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _reassemble_chunks(batches):
        results, buffered_rows = {}, 0
        for row_index, (days, values) in enumerate(zip(batch["days"], batch["values"])):
            results[row_index] = kernel(
                days.values.to_numpy(), values.values.to_numpy()
            )
            buffered_rows += len(results[row_index][schema.names[1]])
            if buffered_rows >= _ROWS_PER_BATCH or row_index == len(batch) - 1:
                yield _to_record_batch(batch["code"], results, schema)
                results, buffered_rows = {}, 0


def _to_record_batch(
    codes: pa.Array, results: Mapping[int, Mapping[str, np.ndarray]], schema: pa.Schema
) -> pa.RecordBatch:
    """Convert kernel ``results``, keyed by index into ``codes``, to a record batch."""
    lengths = [len(result[schema.names[1]]) for result in results.values()]
    columns = [
        np.concatenate([result[name] for result in results.values()])
        for name in schema.names[1:]
    ]
    return pa.record_batch(
        [codes.take(np.repeat(list(results), lengths)), *columns], schema=schema
    )
