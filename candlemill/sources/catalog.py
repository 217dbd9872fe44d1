"""The bar table as a standard Spark catalog table, for append-only writes and SQL queries.

Data is stored as Parquet, partitioned by ``month`` (the first day of each bar's month). Jobs that need atomic
updates use ``sources.tables`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, trunc

from candlemill.conventions import DateRange
from candlemill.functions.times import date_of
from candlemill.schemas import BAR_COLUMNS, BARS
from candlemill.sources.files import make_folder


def ensure_table(spark: SparkSession, name: str, path: str) -> None:
    """Create the table ``name`` at ``path`` if it is not in the catalog, preserving any existing data."""
    if spark.catalog.tableExists(name):
        return
    statement = f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({BARS}, month date)
        USING parquet PARTITIONED BY (month) LOCATION :path"""
    spark.sql(statement, {"name": name, "path": make_folder(spark, path)})
    spark.catalog.recoverPartitions(name)


def append_bars(bars: DataFrame, name: str) -> None:
    """Append bars without deduplicating. Each new file covers a range of codes within one month."""
    df = bars.select(*BAR_COLUMNS, trunc(date_of("datetime"), "month").alias("month"))
    # Include the input partition ID in the range key to spread duplicates of one bar across tasks.
    partitioned_df = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        "month", "code", "origin"
    )
    partitioned_df.drop("origin").sortWithinPartitions(
        "month", "code", "datetime"
    ).write.insertInto(name)


def read_bars(
    spark: SparkSession, name: str, period: DateRange | None = None
) -> DataFrame:
    """Read the table's ``BAR_COLUMNS``, optionally filtered to ``period`` with partition pruning on ``month``."""
    df = spark.table(name)
    if period:
        df = df.filter(
            col("month").between(period.start.replace(day=1), period.end)
            & period.covers("datetime")
        )
    return df.select(*BAR_COLUMNS)
