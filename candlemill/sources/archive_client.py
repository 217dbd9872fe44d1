"""A client that replays archived responses, for jobs that need individual requests without a live service."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, max_by, struct

from candlemill.sources import files
from candlemill.sources.providers import ProviderError

_RESPONSES_PER_FILE = 1024
_RESPONSES_PER_ROW_GROUP = 16


@dataclass(frozen=True)
class ArchiveClient:
    """Replays a symbol's latest response, ignoring the date range. Each call reads one row group of one file."""

    folder: str
    shelves: int

    @classmethod
    def over(cls, responses: DataFrame) -> ArchiveClient:
        """Create a client by writing the latest responses to shared scratch space, hash-partitioned by symbol."""
        spark = responses.sparkSession
        num_partitions = responses.count() // _RESPONSES_PER_FILE + 1
        latest_expr = max_by(
            struct("payload", "error"), struct("fetched_at", "response_id")
        )
        latest_responses = responses.groupBy("symbol").agg(latest_expr.alias("answer"))
        archive_df = latest_responses.select(
            "symbol", "answer.*", (crc32("symbol") % num_partitions).alias("shelf")
        )
        folder = f"{files.make_folder(spark, files.new_scratch_path(spark, 'archive'))}/answers"
        writer = (
            archive_df.repartition("shelf")
            .sortWithinPartitions("shelf", "symbol")
            .write.partitionBy("shelf")
        )
        writer.option(
            "parquet.block.row.count.limit", _RESPONSES_PER_ROW_GROUP
        ).parquet(folder)
        return cls(folder, num_partitions)

    def __call__(self, symbol: str, start: date, end: date) -> pa.StructScalar | None:
        fs, partition_path = files.get_executor_file_system(
            f"{self.folder}/shelf={zlib.crc32(symbol.encode()) % self.shelves}"
        )
        try:
            matches = pq.read_table(
                partition_path,
                filesystem=fs,
                filters=[("symbol", "=", symbol)],
                use_threads=False,
            )
        except FileNotFoundError:
            return None
        if not len(matches):
            return None
        if matches["error"][0].is_valid:
            raise ProviderError(matches["error"][0].as_py(), matches["payload"][0])
        return matches["payload"][0]
