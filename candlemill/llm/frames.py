"""DataFrame helpers shared by several operators."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, struct, xxhash64

from candlemill.session import overridden
from candlemill.sources.files import (
    materialize,
    save,
    new_scratch_path,
    temporary_folder,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_column() -> Column:
    return col("text").cast("string")


def identity(id_column: str = "doc_id") -> Column:
    """Build a null-safe join key from a row's id and text hash. The key sorts by id with nulls last."""
    row_id = col(id_column).cast("long")
    return struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        xxhash64(text_column()).alias("digest"),
    )


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in the ``row`` struct to avoid name collisions."""
    return docs.select(identity().alias("key"), struct("*").alias("row"))


def unwrap(wrapped: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``extra_columns`` replaces the column of the same name or is appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in wrapped.schema["row"].dataType.names
    }
    columns |= {name: value.alias(name) for name, value in extra_columns.items()}
    return wrapped.select(*columns.values())


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a column to ``docs`` for each field of ``struct_col``."""
    wrapped = docs.select(struct("*").alias("row"), struct_col.alias("result"))
    return unwrap(
        wrapped,
        **{
            name: col("result")[name]
            for name in wrapped.schema["result"].dataType.names
        },
    )


@contextmanager
def _materialization_conf(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup and cap the Arrow batch size, as each batch sent to Python has several off-heap copies."""
    with overridden(spark, _SHUFFLE_CLEANUP_CONF, "true"), overridden(
        spark, _ARROW_BATCH_BYTES_CONF, "2MB"
    ):
        yield


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage, then delete its shuffle files, which retries no longer need."""
    with _materialization_conf(df.sparkSession):
        return materialize(df, label)


def materialize_bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Materialize ``df`` like :func:`store`, bucketed so that grouping and joining by ``key`` do not shuffle it.

    There is one bucket per shuffle partition, and each task writes one file per bucket it has keys for. Spark only
    supports bucketing for catalog tables, so an external table is registered and dropped once it has been loaded.
    """
    spark = df.sparkSession
    table_name = f"candlemill_{label}_{uuid.uuid4().hex}"
    bucket_limit_confs = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = df.write.bucketBy(
        min(int(spark.conf.get(conf_key)) for conf_key in bucket_limit_confs), key
    )
    with _materialization_conf(spark):
        writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, label))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


class RollingCheckpoint(ExitStack):
    """Checkpoints an iterative computation, deleting each checkpoint once the next is written or the context exits."""

    def advance(self, df: DataFrame) -> DataFrame:
        # Keep the session's Arrow batch size here, since the state's blocks are sliced from those batches.
        with self.pop_all(), overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            return save(
                df, self.enter_context(temporary_folder(df.sparkSession, "step"))
            )


def lot(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def sample_documents(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows of ``ids`` by the hash of ``doc_id`` and attach each document's ``text``.

    If several texts share an id, the lexicographically smallest is used.
    """
    # Pre-filter so that not every task sends a full set of top rows to the single task that applies the global limit.
    fraction = (2 * size + 100) / max(ids.count(), 1)
    candidate_ids = ids.filter(col("doc_id").isNotNull() & (lot("doc_id") < fraction))
    sampled_ids = candidate_ids.orderBy(lot("doc_id"), "doc_id").limit(size)
    texts = docs.select("doc_id", text_column().alias("text")).filter(
        "text IS NOT NULL"
    )
    return (
        texts.join(broadcast(sampled_ids), "doc_id")
        .groupBy(*ids.columns)
        .agg(F.min("text").alias("text"))
    )
