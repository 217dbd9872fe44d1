"""A Spark data source for a price provider, using filter pushdown to fetch only the data a query needs.

    source = register_history_source(symbols, client, DateRange.trailing(today))
    source.read().where("symbol IN ('1301.T', '1332.T') AND trade_date >= '2025-03-01'").show()

This makes two calls, each for the dates from March onward. See ``providers`` for the client interface. Symbols are
written to shared storage, one file per task, so they are never collected to the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from itertools import tee
from uuid import uuid4
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, lit, xxhash64

from candlemill import schemas
from candlemill.conventions import CLOSING_HOUR, EXCHANGE_ZONE, DateRange
from candlemill.functions.times import EPOCH_MS_RANGE
from candlemill.session import ship_library
from candlemill.sources import files
from candlemill.sources.providers import (
    PAYLOAD_ARROW_TYPE,
    RateLimits,
    Client,
    SharedBackoff,
    call_with_rate_limit,
)

HISTORY_SCHEMA = f"symbol string, trade_date date, datetime timestamp_ntz, {schemas.OHLCV_FIELDS}, error string"
INVALID_PAYLOAD_ERROR = "unsound payload"

_HISTORY_ARROW_SCHEMA = pa.schema(
    {"symbol": pa.string(), "trade_date": pa.date32(), "datetime": pa.timestamp("us")}
    | dict.fromkeys(schemas.OHLCV_COLUMNS, pa.float64())
    | {"error": pa.string()}
)
_SYMBOL_FILTER_OPERATORS: dict[type, Callable] = {
    datasource.EqualTo: operator.eq,
    datasource.EqualNullSafe: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda symbol, values: symbol in values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


@dataclass(frozen=True)
class HistorySource:
    """A data source that is registered with the session under ``name``."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        """Return a DataFrame with ``HISTORY_SCHEMA``. Every action calls the provider again.

        Spark caches one set of pushed filters per loaded source. Call this again for each branch of a union or join.
        """
        # Always push at least one filter so that a query never reuses stale filters from an earlier plan.
        return self.spark.read.format(self.name).load().filter(isnotnull("symbol"))

    def read_stream(self) -> DataFrame:
        """Return the same rows as a stream. Each micro-batch fetches the period's newly closed days.

        The checkpoint stores only a date, so a query can resume on a source with different symbols or a later end date.
        """
        return self.spark.readStream.format(self.name).load()


def register_history_source(
    symbols: DataFrame,
    client: Client,
    period: DateRange,
    limits: RateLimits = RateLimits(),
    tz: str = EXCHANGE_ZONE,
    since: str | None = None,
) -> HistorySource:
    """Register a source for each distinct ``symbol``'s bars in ``period`` and enable filter pushdown on the session.

    Comparison, IN and string predicates on ``symbol``, and their negations, select the symbols passed to ``client``.
    Comparison and IN predicates on ``trade_date`` or ``datetime`` narrow the date range. Spark applies all other
    filters. ``since`` optionally names a column of ``symbols`` with per-symbol start dates; null means the full period.

    A failed call or an invalid payload produces one ``error`` row per requested calendar day, so that a filter on
    ``trade_date`` cannot make a failure look like missing data.
    """
    spark = symbols.sparkSession
    limits.require_enforceable(spark)
    ship_library(spark)
    folder = files.make_folder(spark, files.new_scratch_path(spark, "source"))
    start_date = greatest(since, lit(period.start)) if since else lit(period.start)
    requested_symbols = (
        symbols.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(F.min(start_date).alias("since"))
    )
    files.save(
        requested_symbols.repartition(limits.simultaneous, xxhash64("symbol")),
        f"{folder}/symbols",
    )
    part_files = [
        name
        for name in files.list_names(spark, f"{folder}/symbols")
        if name.startswith("part-")
    ]
    partition_paths = [f"{folder}/symbols/{name}" for name in part_files]
    backoff_folder = files.make_folder(spark, f"{folder}/pauses")
    source_name = f"price_history_{uuid4().hex}"

    class PriceHistory(datasource.DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return HISTORY_SCHEMA

        def reader(self, schema) -> HistoryReader:
            return HistoryReader(
                client,
                partition_paths,
                backoff_folder,
                limits,
                tz,
                period.start,
                period.end,
            )

        def streamReader(self, schema) -> HistoryStreamReader:
            return HistoryStreamReader(self.reader(schema))

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PriceHistory)
    return HistorySource(spark, source_name)


@dataclass
class HistoryReader(datasource.DataSourceReader):
    """Reads one symbol file per partition and calls ``client`` for the symbols that match ``symbol_filters``."""

    client: Client
    lanes: list[str]
    pauses: str
    limits: RateLimits
    tz: str
    start: date
    end: date
    symbol_filters: tuple[datasource.Filter, ...] = ()

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            predicate = (
                condition.child if isinstance(condition, datasource.Not) else condition
            )
            column = getattr(predicate, "attribute", None)
            if (
                column == ("symbol",)
                and type(predicate) in _SYMBOL_FILTER_OPERATORS
                and None not in _get_filter_values(predicate)
            ):
                self.symbol_filters += (condition,)
                continue
            if column in (("trade_date",), ("datetime",)):
                self._narrow(condition)
            yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        return [
            datasource.InputPartition(partition_id)
            for partition_id in range(len(self.lanes))
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        if self.start > self.end:
            return
        requests, requests_copy = tee(self._requests(self.lanes[partition.value]))
        responses = call_with_rate_limit(
            self.client,
            requests,
            self.limits,
            SharedBackoff(self.pauses),
            partition.value,
        )
        for (symbol, start, _), response in zip(requests_copy, responses, strict=True):
            table = self._rows(
                symbol,
                start,
                pa.array([response["payload"]], PAYLOAD_ARROW_TYPE)[0],
                response.get("error"),
            )
            yield from table.to_batches()

    def _narrow(self, condition: datasource.Filter) -> None:
        def to_date_bound(value: date, offset: int = 0) -> date:
            shifted = (
                value + offset * value.resolution
                if date.min.year < value.year < date.max.year
                else value
            )
            return shifted.date() if isinstance(shifted, datetime) else shifted

        match condition:
            case datasource.GreaterThan() | datasource.GreaterThanOrEqual():
                self.start = max(
                    self.start,
                    to_date_bound(
                        condition.value, isinstance(condition, datasource.GreaterThan)
                    ),
                )
            case datasource.LessThan() | datasource.LessThanOrEqual():
                self.end = min(
                    self.end,
                    to_date_bound(
                        condition.value, -isinstance(condition, datasource.LessThan)
                    ),
                )
            case datasource.EqualTo() | datasource.In():
                dates = [
                    to_date_bound(value)
                    for value in _get_filter_values(condition)
                    if value is not None
                ]
                self.start = max(self.start, min(dates, default=date.max))
                self.end = min(self.end, max(dates, default=date.min))

    def _requests(self, partition_path: str) -> Iterator[tuple[str, date, date]]:
        file_system, path = files.get_executor_file_system(partition_path)
        with pq.ParquetFile(path, filesystem=file_system) as parquet_file:
            for batch in parquet_file.iter_batches():
                for symbol, since in zip(
                    batch["symbol"].to_pylist(), batch["since"].to_pylist()
                ):
                    if since <= self.end and all(
                        _matches_filter(condition, symbol)
                        for condition in self.symbol_filters
                    ):
                        yield symbol, max(since, self.start), self.end

    def _rows(
        self, symbol: str, start: date, payload: pa.StructScalar, error: str | None
    ) -> pa.Table:
        if error is None and not payload.is_valid:
            return _HISTORY_ARROW_SCHEMA.empty_table()
        columns = (
            None if error is not None else _payload_to_bar_columns(payload, self.tz)
        )
        if columns is None:
            dates = [
                start + timedelta(offset)
                for offset in range((self.end - start).days + 1)
            ]
            columns = {
                "trade_date": dates,
                "error": [INVALID_PAYLOAD_ERROR if error is None else error]
                * len(dates),
            }
        num_rows = len(columns["trade_date"])
        null_columns = {
            field.name: pa.nulls(num_rows, field.type)
            for field in _HISTORY_ARROW_SCHEMA
        }
        table = pa.table(
            null_columns | columns | {"symbol": pa.repeat(symbol, num_rows)},
            _HISTORY_ARROW_SCHEMA,
        )
        trade_dates = table["trade_date"]
        return table.filter(
            pc.and_(
                pc.greater_equal(trade_dates, start),
                pc.less_equal(trade_dates, self.end),
            )
        )


@dataclass
class HistoryStreamReader(datasource.DataSourceStreamReader):
    """Reads the date range of the batch reader ``whole`` in micro-batches. An offset is the first unread date."""

    whole: HistoryReader

    def initialOffset(self) -> dict:
        return {"day": self.whole.start.isoformat()}

    def latestOffset(self) -> dict:
        last_closed_date = (
            datetime.now(ZoneInfo(self.whole.tz)) - timedelta(hours=CLOSING_HOUR)
        ).date()
        return {
            "day": max(
                min(last_closed_date, self.whole.end) + timedelta(1), self.whole.start
            ).isoformat()
        }

    def partitions(self, start: dict, end: dict) -> list[datasource.InputPartition]:
        start_date = date.fromisoformat(start["day"])
        end_exclusive = date.fromisoformat(end["day"])
        if end_exclusive < start_date:
            raise ValueError(
                f"the days before {start_date} have been read, and an earlier end would repeat them later"
            )
        return [
            datasource.InputPartition(
                (partition, start_date, end_exclusive - timedelta(1))
            )
            for partition in self.whole.partitions()
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        batch_partition, start, end = partition.value
        return replace(self.whole, start=start, end=end).read(batch_partition)


def _get_filter_values(condition: datasource.Filter) -> tuple:
    return (
        condition.value if isinstance(condition, datasource.In) else (condition.value,)
    )


def _matches_filter(condition: datasource.Filter, symbol: str) -> bool:
    if isinstance(condition, datasource.Not):
        return not _matches_filter(condition.child, symbol)
    return _SYMBOL_FILTER_OPERATORS[type(condition)](symbol, condition.value)


def _payload_to_bar_columns(
    payload: pa.StructScalar, tz: str
) -> dict[str, pa.Array] | None:
    """Convert a payload to bar columns, or return ``None`` if it is invalid."""
    epoch_ms, *values = arrays = [
        payload[name].values for name in schemas.PAYLOAD_ARRAYS
    ]
    if (
        any(array is None or len(array) != len(epoch_ms) for array in arrays)
        or epoch_ms.null_count
    ):
        return None
    timestamps = pa.array(
        epoch_ms.to_numpy().clip(*EPOCH_MS_RANGE), pa.timestamp("ms", tz)
    )
    local_timestamps = pc.local_timestamp(timestamps).cast(pa.timestamp("us"))
    ohlcv = {
        name: pc.if_else(pc.is_nan(array), None, array)
        for name, array in zip(schemas.OHLCV_COLUMNS, values)
    }
    return {
        "trade_date": local_timestamps.cast(pa.date32()),
        "datetime": local_timestamps,
    } | ohlcv
