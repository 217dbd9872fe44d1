"""Helpers for running vectorized code in Spark tasks, on slices small enough to fit in the CPU cache.

Texts are never split, so a task needs memory for one slice or its longest text, whichever is larger.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.llm.frames import text_column
from candlemill.session import ship_library

SLICE_BYTES = 1 << 18
SLICE_ROWS = 1024

Batches = Iterator[pa.RecordBatch]


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(row offset, slice)`` pairs of roughly ``max_bytes`` each. Nulls become empty strings."""
    texts = texts.fill_null("")
    costs = np.maximum(pc.binary_length(texts).to_numpy(), max_bytes // max_rows)
    offsets = np.flatnonzero(
        np.diff((np.cumsum(costs) - costs) // max_bytes, prepend=-1)
    ).tolist()
    for start, end in pairwise([*offsets, len(texts)]):
        yield start, texts[start:end]


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], list],
    schema: pa.Schema,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Compute a struct from the ``text`` column with an Arrow UDF. ``func`` maps a slice to one array per field."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(chunk), schema=schema)
            for _, chunk in iter_text_slices(texts, max_rows=max_rows)
        ]
        _release_memory()
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(schema)
        ).combine_chunks()

    ship_library(spark)
    return arrow_udf(apply, from_arrow_schema(schema))(text_column())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(apply, from_arrow_schema(schema))


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # Releasing the system pool trims the C heap, which NumPy and the tokenizer also allocate from.
    pa.system_memory_pool().release_unused()


def to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = SLICE_ROWS
) -> Batches:
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def lists(values, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
