"""Readers for a dataset directory, which stores each input table as a ``<name>.parquet`` file or subdirectory."""

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas

TABLES = {
    "listing_workbooks": schemas.WORKBOOK_ARCHIVE,
    "listing": schemas.LISTING,
    "skip_lists": schemas.SKIP_LISTS,
    "responses": schemas.RESPONSES,
    "response_lines": schemas.RESPONSE_LINES,
    "stocks": schemas.BARS,
    "stocks_legacy": schemas.LEGACY_BARS,
    "ticks": schemas.TICKS,
    "chart_requests": schemas.CHART_REQUESTS,
    "trading_days": schemas.TRADING_DAYS,
}

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream, with a micro-batch size that scales with cluster parallelism."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source rejects a path to a single file, but accepts a glob pattern that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
