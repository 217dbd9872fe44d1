"""Spark catalog bar tables, bucketed and sorted by code to speed up repeated analyses.

Bars are shuffled by code once, on append. After that, windows and aggregations by code need no exchange, nor do
joins on code between tables with the same bucket count. Bucket pruning limits a lookup by code to one bucket.

Maintenance preserves the bucketing. Upserts and small-file compaction each write a new table bucket by bucket,
without shuffling existing bars, and leave the old table available to readers.

Each bucket is read by a single task. If a hot key has skewed a bucket, the table is therefore read as plain
Parquet, which returns the same rows and lets jobs distribute them across tasks like any other input.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from candlemill.conventions import DateRange
from candlemill.functions.times import date_of
from candlemill.operators.revisions import merge_bars
from candlemill.schemas import BAR_COLUMNS, BARS
from candlemill.session import overridden
from candlemill.sources import files

BUCKET_BYTES = 256 * 1024 * 1024
BARS_PER_BUCKET = 8_000_000

_SKEW_FACTOR = 4
# Spark ignores underscore-prefixed files on read, and adds the bucket ID as a file name suffix on write.
_BUCKET_COUNT_FILE = "_buckets"
_BUCKET_ID_PATTERN = re.compile(r"part-.*_(\d+)\.c\d+")


@dataclass(frozen=True)
class BucketedTable:
    """A handle to the bucketed catalog table ``name``. Create one with :func:`ensure_bucketed_table`."""

    spark: SparkSession
    name: str
    path: str
    buckets: int

    def append(self, bars: DataFrame) -> BucketedTable:
        """Append bars without deduplicating. Writes one sorted file per bucket, or several for a skewed bucket."""
        df = bars.select(
            *BAR_COLUMNS, pmod(F.hash("code"), lit(self.buckets)).alias("bucket")
        )
        df.hint("rebalance", "bucket").drop("bucket").write.insertInto(self.name)
        return self

    def read(self, max_bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
        """Read all bars, falling back to a plain Parquet scan if a bucket is skewed.

        A bucket is skewed if it exceeds both ``max_bucket_bytes`` and ``_SKEW_FACTOR`` times the others' mean size.
        """
        if self._is_lopsided(max_bucket_bytes):
            return self.spark.read.schema(BARS).parquet(self.path)
        return self.spark.table(self.name)

    def compact_into(
        self, target: BucketedTable, max_bucket_bytes: int = BUCKET_BYTES
    ) -> BucketedTable:
        """Copy all bars into the empty table ``target``, compacting small files into one per bucket.

        Bars are shuffled only if ``target`` has a different bucket count or a bucket is skewed.
        """
        target._require_empty()
        existing = self.read(max_bucket_bytes)
        return (
            target._fill_in_place(existing)
            if self._matches(target, max_bucket_bytes)
            else target.append(existing)
        )

    def merge_into(
        self,
        target: BucketedTable,
        bars: DataFrame,
        retention: DateRange | None = None,
        max_bucket_bytes: int = BUCKET_BYTES,
    ) -> BucketedTable:
        """Upsert ``bars`` into the existing bars by code and date, writing the result to the empty table ``target``.

        ``bars`` must be unique by code and date. Only ``bars`` is shuffled, with the same exceptions as
        :meth:`compact_into`. If ``retention`` is set, existing and incoming bars outside that range are dropped.
        """
        target._require_empty()
        in_range = retention.covers("datetime") if retention else lit(True)
        trade_date = date_of("datetime").alias("trade_date")
        existing, incoming = (
            df.filter(in_range).select(*BAR_COLUMNS, trade_date)
            for df in (self.read(max_bucket_bytes), bars)
        )
        with files.temporary_folder(self.spark, "incoming") as staging_dir:
            incoming = files.save(incoming, staging_dir)
            if not self._matches(target, max_bucket_bytes):
                return target.append(merge_bars(existing, incoming))
            incoming = incoming.repartition(self.buckets, "code")
            unmatched = existing.join(
                incoming.hint("merge"), ["code", "trade_date"], "left_anti"
            )
            return target._fill_in_place(
                unmatched.select(*BAR_COLUMNS).union(incoming.select(*BAR_COLUMNS))
            )

    def bucket_bytes(self) -> list[int]:
        """Return the on-disk size of each bucket in bytes."""
        sizes = Counter()
        for name, size in files.get_file_sizes(self.spark, self.path).items():
            if match := _BUCKET_ID_PATTERN.match(name):
                sizes[int(match[1])] += size
        return [sizes[bucket_id] for bucket_id in range(self.buckets)]

    def _is_lopsided(self, max_bucket_bytes: int) -> bool:
        *other_sizes, largest_size = sorted(self.bucket_bytes())
        return largest_size > max(
            max_bucket_bytes, _SKEW_FACTOR * sum(other_sizes) / max(len(other_sizes), 1)
        )

    def _matches(self, target: BucketedTable, max_bucket_bytes: int) -> bool:
        """Return whether buckets can be copied to ``target`` one per task: same bucket count and no skew."""
        return target.buckets == self.buckets and not self._is_lopsided(
            max_bucket_bytes
        )

    def _require_empty(self) -> None:
        if any(self.bucket_bytes()):
            raise FileExistsError(f"{self.path} holds bars already")

    def _fill_in_place(self, bars: DataFrame) -> BucketedTable:
        """Write bars that are already partitioned by bucket.

        Without these overrides, Spark would disable the bucketed scan and shuffle by code and date for the join.
        """
        with (
            overridden(
                self.spark,
                "spark.sql.sources.bucketing.autoBucketedScan.enabled",
                "false",
            ),
            overridden(
                self.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
            ),
        ):
            bars.write.insertInto(self.name)
        return self


def ensure_bucketed_table(
    spark: SparkSession, name: str, path: str, num_buckets: int | None = None
) -> BucketedTable:
    """Create the table ``name`` at ``path`` if it is not in the catalog, preserving any existing data.

    Reading files with a different bucket count than they were written with gives incorrect join results. The count
    is therefore persisted in ``path`` to outlive the session catalog. ``num_buckets`` is required only the first time.
    """
    path = files.make_folder(spark, path)
    if spark.catalog.tableExists(name) and _location(spark, name) != path:
        raise FileExistsError(
            f"the table {name} exists already, in {_location(spark, name)}"
        )
    existing_files = files.list_names(spark, path)
    if not existing_files:
        if num_buckets is None or num_buckets < 1:
            raise ValueError(
                f"a new table needs a positive number of buckets, not {num_buckets}"
            )
        files.create_file(
            spark, f"{path}/{_BUCKET_COUNT_FILE}", str(num_buckets).encode()
        )
    elif _BUCKET_COUNT_FILE not in existing_files:
        raise FileExistsError(f"{path} holds files that were not written in buckets")
    stored_num_buckets = int(files.read_bytes(spark, f"{path}/{_BUCKET_COUNT_FILE}"))
    if num_buckets not in (None, stored_num_buckets):
        raise ValueError(
            f"{path} has {stored_num_buckets} buckets, not {num_buckets}; append its bars to a new table to change that"
        )
    statement = f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({BARS}) USING parquet
        CLUSTERED BY (code) SORTED BY (code, datetime) INTO {stored_num_buckets} BUCKETS LOCATION :path"""
    spark.sql(statement, {"name": name, "path": path})
    return BucketedTable(spark, name, path, stored_num_buckets)


def choose_bucket_count(bars: DataFrame) -> int:
    """Return a power-of-two bucket count that uses every core and keeps each bucket small enough for one task."""
    min_buckets = max(
        bars.sparkSession.sparkContext.defaultParallelism,
        bars.count() // BARS_PER_BUCKET,
    )
    return 1 << (min_buckets - 1).bit_length()


def _location(spark: SparkSession, name: str) -> str:
    metadata_json = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    ).first()[0]
    return files.make_folder(spark, unquote(json.loads(metadata_json)["location"]))
