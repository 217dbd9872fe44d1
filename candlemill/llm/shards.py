"""Assign rows to contiguous, size-balanced shards using global prefix sums. No Python runs on executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from candlemill.functions.columns import ColumnOrName, to_column
from candlemill.llm.frames import store, text_column, unwrap

RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text (0 if null) plus a fixed overhead."""
    return coalesce(octet_length(text_column()), lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order_by: Sequence[ColumnOrName] = ("doc_id",),
    size: ColumnOrName | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based, consecutive ``slot`` within that shard to each row.

    Rows are sorted by ``order_by``, nulls first, and their cumulative size is split into equal ranges. A row goes
    to the range containing its midpoint, so no shard differs from the mean size by more than the largest row; a
    row larger than a shard may leave a shard empty. Tied rows, including duplicates, each get their own slot,
    smallest first. ``size`` defaults to :func:`record_size` and is clamped to at least 1.

    Only the per-partition totals are gathered in a single task. All columns go through two shuffles, so
    pass just ids and sizes if only a manifest is needed.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = [to_column(key).alias(f"key_{i}") for i, key in enumerate(order_by)]
    row_size = greatest(
        (record_size() if size is None else to_column(size)).cast("long"), lit(1)
    )
    sized = df.select(struct("*").alias("row"), *sort_keys, row_size.alias("size"))
    sort_columns = sized.columns[1:]
    # Including the input partition id splits ties across partitions. Materialising fixes the sampled range bounds.
    repartitioned = sized.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_columns, "origin"
    )
    partitioned = store(
        repartitioned.withColumn("part", spark_partition_id()), "ranges"
    )

    window = (
        Window.partitionBy("part")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = partitioned.select(
        "*",
        F.sum("size").over(window).alias("end"),
        row_number().over(window).alias("number"),
    )
    assigned = prefix_sums.join(
        broadcast(_partition_offsets(partitioned)), "part"
    ).selectExpr(
        "row",
        f"int(cast(2 * (bytes_before + end) - size AS decimal(20)) * {n_shards} DIV (2 * total)) AS shard",
        "rows_before + number AS rank",
    )
    shard_starts = assigned.groupBy("shard").agg(F.min("rank").alias("first"))
    return unwrap(
        assigned.join(broadcast(shard_starts), "shard"),
        shard=col("shard"),
        slot=expr("rank - first"),
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, as ``shard=<n>/`` with files sorted by slot."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _partition_offsets(partitioned: DataFrame) -> DataFrame:
    """Return one row per partition with its byte offset, row offset and the total bytes across all partitions."""
    totals = partitioned.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("n_rows")
    )
    return totals.selectExpr(
        "part",
        "sum(bytes) OVER (ORDER BY part) - bytes AS bytes_before",
        "sum(n_rows) OVER (ORDER BY part) - n_rows AS rows_before",
        "sum(bytes) OVER () AS total",
    )
