"""Joins and aggregations for skewed data, where a hot key may account for a large share of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log2,
    sqrt,
    when,
    xxhash64,
)

from candlemill.sources.files import materialize

MIN_CHUNK_SIZE = 16
_BUCKETS_PER_DOUBLING = 4096


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, with ``lookup_df``, which has few rows per key.

    Spark broadcasts ``lookup_df`` if it is under the size threshold, and otherwise splits oversized
    partitions of ``skewed_df`` across tasks. Splitting requires both sides to be shuffled for the join
    itself, which is not the case after an aggregation on the same keys. Adding a hash of the keys to
    the join condition forces that shuffle without changing which rows match.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    return (
        skewed_df.select("*", key_hash)
        .join(lookup_df.select("*", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count as ``copies``. Duplicates are combined before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def repeat_rows(
    counts: DataFrame, keys: Sequence[str], in_order: bool = False
) -> DataFrame:
    """Invert :func:`count_duplicates` by repeating each row ``copies`` times, with a 1-based ``copy_no``.

    A row with n copies is split into about √n chunks. Before being exploded, these are
    repartitioned by ``keys`` and chunk, or sorted by them if ``in_order`` is set.
    """
    with_chunk_size = counts.withColumn(
        "_size", greatest(ceil(sqrt("copies")), lit(MIN_CHUNK_SIZE))
    )
    chunks = with_chunk_size.withColumn(
        "_first", expr("explode(sequence(1, copies, _size))")
    )
    chunks = (
        chunks.orderBy(*keys, "_first")
        if in_order
        else chunks.repartition(*keys, "_first")
    )
    exploded = chunks.withColumn(
        "copy_no", expr("explode(sequence(_first, least(_first + _size - 1, copies)))")
    )
    return exploded.drop("copies", "_size", "_first")


def compute_weighted_median(
    counts: DataFrame, key: str, value: str, weight: str
) -> DataFrame:
    """Compute the exact ``median`` and ``total`` weight per key, for positive values that occur ``weight`` times.

    A histogram locates the one or two narrow buckets that contain the median. Only these are sorted, so
    no task receives all the values of a key.
    """
    bucket = floor(coalesce(log2(value), lit(float("-inf"))) * _BUCKETS_PER_DOUBLING)
    bucketed = counts.select(
        key,
        col(value).alias("value"),
        col(weight).alias("weight"),
        bucket.alias("bucket"),
    )
    key_window = Window.partitionBy(key)
    histogram = bucketed.groupBy(key, "bucket").agg(F.sum("weight").alias("size"))
    histogram = histogram.withColumns(
        {
            "below": F.sum("size").over(key_window.orderBy("bucket")) - col("size"),
            "total": F.sum("size").over(key_window),
        }
    )
    lower_rank = expr("(total + 1) DIV 2")
    upper_rank = expr("total DIV 2 + 1")
    median_buckets = histogram.filter(
        (col("below") < upper_rank) & (col("below") + col("size") >= lower_rank)
    )
    rank = col("below") + F.sum("weight").over(
        Window.partitionBy(key, "bucket").orderBy("value")
    )
    ranked = bucketed.join(median_buckets, [key, "bucket"]).withColumn("rank", rank)
    low, high = (
        F.min(when(col("rank") >= target_rank, col("value")))
        for target_rank in (lower_rank, upper_rank)
    )
    return ranked.groupBy(key).agg(
        F.max("total").alias("total"), ((low + high) / 2).alias("median")
    )


def compute_order_statistic(
    df: DataFrame, key: str, value: str, rank_fn: Callable[[Column], Column]
) -> DataFrame:
    """Compute the exact k-th smallest non-negative ``value`` per ``key``, where ``rank_fn`` maps the row count to k.

    Duplicates count separately, and keys with fewer than k values are omitted. Two log-scale histograms narrow the
    search, the second refining one bucket of the first. Only the distinct values in the final bucket, whose bounds
    differ in the eighth digit, are then sorted.
    """
    log_value = coalesce(log2(value), lit(float("-inf")))
    key_window = Window.partitionBy(key)
    remaining = df.select(key, value, lit(None).cast("long").alias("rank"))

    def find_target_buckets(candidates: DataFrame, bucket: Column) -> DataFrame:
        histogram = candidates.groupBy(key, "rank", bucket.alias("bucket")).count()
        rank = coalesce("rank", rank_fn(F.sum("count").over(key_window)))
        preceding_count = F.sum("count").over(key_window.orderBy("bucket")) - col(
            "count"
        )
        return (
            histogram.withColumn("rank", rank - preceding_count)
            .filter("rank BETWEEN 1 AND count")
            .drop("count")
        )

    for bucket in (floor(log_value * 2**8), floor(log_value * 2**24)):
        # Without materializing, Spark only learns that this side is small after shuffling all rows for the join.
        target_buckets = materialize(find_target_buckets(remaining, bucket), "buckets")
        remaining = skew_join(
            df.select(key, value, bucket.alias("bucket")),
            target_buckets,
            [key, "bucket"],
        )
    return find_target_buckets(remaining, col(value)).select(
        key, col("bucket").alias(value)
    )
