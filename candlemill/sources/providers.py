"""Fetch price histories from a provider in parallel.

A *client* is any picklable function ``client(symbol, start, end)``. It returns a mapping of the six
payload arrays, returns ``None`` if there is no data, or raises :class:`ProviderError`. Spark may
retry a task, so a client must be idempotent.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import Any, Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, xxhash64

from candlemill import schemas
from candlemill.conventions import HISTORY_YEARS, DateRange
from candlemill.functions.times import epoch_ms_to_local
from candlemill.session import ship_library
from candlemill.sources.files import (
    make_folder,
    materialize,
    new_scratch_path,
    get_executor_file_system,
)

Client = Callable[..., Any]

_RESPONSES_PER_BATCH = 256
PAYLOAD_ARROW_TYPE = pa.struct(
    {"timestamp": pa.list_(pa.int64())}
    | {name: pa.list_(pa.float64()) for name in schemas.OHLCV_COLUMNS}
)
_CALLS_SCHEMA = (
    f"symbol string, called_ms bigint, payload {schemas.PAYLOAD}, error string"
)
_CALLS_ARROW_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "called_ms": pa.int64(),
        "payload": PAYLOAD_ARROW_TYPE,
        "error": pa.string(),
    }
)


class ProviderError(Exception):
    """A failure for a single symbol. It becomes an error row; any other exception fails the job.

    ``payload`` is any data returned with the error, usually ``None``. If ``pause_seconds`` is set,
    all tasks in the fetch back off for that long before starting another call.
    """

    def __init__(self, message: str, payload: Any = None, pause_seconds: float = 0.0):
        super().__init__(message)
        self.payload = payload
        self.pause_seconds = pause_seconds


class Provider(Protocol):
    def answer(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Return one response row for each request ``(symbol, from_date, to_date)``."""


@dataclass(frozen=True)
class RateLimits:
    """Cluster-wide concurrency and rate limits for provider calls, regardless of executor count.

    Calls run in ``simultaneous`` tasks, sequentially within each. If ``per_second`` is set, the
    tasks split that rate equally and stagger their starts, so they need no coordination.
    """

    simultaneous: int = 8
    per_second: float | None = None

    def __post_init__(self):
        if self.simultaneous < 1 or (
            self.per_second is not None and self.per_second <= 0
        ):
            raise ValueError(f"limits must be positive, not {self}")

    def require_enforceable(self, spark: SparkSession) -> None:
        if (
            self.per_second
            and spark.conf.get("spark.speculation", "false").lower() == "true"
        ):
            raise ValueError(
                "speculative tasks would exceed the request rate; turn spark.speculation off"
            )

    def turns(self, partition_id: int) -> Iterator[None]:
        """Yield whenever the task for ``partition_id`` may make a call. Slow calls cause no catch-up burst."""
        spacing = 1 / self.per_second if self.per_second else 0.0
        interval = spacing * self.simultaneous
        if interval:
            # Align to this partition's wall-clock slot so that tasks are staggered no matter when they start.
            time.sleep((partition_id * spacing - time.time()) % interval)
        while True:
            next_call_at = time.monotonic() + interval
            yield
            time.sleep(max(0.0, next_call_at - time.monotonic()))


class SharedBackoff:
    """Backoff shared across tasks through marker files in ``folder``, each named after its expiry time.

    If Python cannot access the folder, each task honors only the backoffs triggered by its own calls.
    """

    def __init__(self, folder: str):
        self._folder, self._end = folder, 0.0

    def announce(self, seconds: float) -> None:
        self._end = max(self._end, time.time() + seconds)
        with suppress(OSError, pa.ArrowInvalid):
            file_system, folder = self._location
            file_system.open_output_stream(f"{folder}/{self._end}").close()

    def wait(self) -> bool:
        """Sleep until all known backoffs expire, and return whether any was active."""
        with suppress(OSError, pa.ArrowInvalid):
            file_system, folder = self._location
            marker_files = file_system.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
            self._end = max(
                [self._end, *(float(file.base_name) for file in marker_files)]
            )
        remaining = self._end - time.time()
        if remaining > 0:
            time.sleep(remaining)
        return remaining > 0

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return get_executor_file_system(self._folder)


@dataclass(frozen=True)
class LiveProvider:
    """Calls ``client`` on the executors, once per request, and timestamps each response."""

    client: Client
    limits: RateLimits = RateLimits()

    def answer(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        responses = _execute_requests(
            requests, self.client, self.limits, ("symbol", "from_date", "to_date")
        )
        return responses.select(
            xxhash64("symbol", "called_ms", lit(attempt)).alias("response_id"),
            "symbol",
            epoch_ms_to_local("called_ms").alias("fetched_at"),
            "payload",
            "error",
        )


@dataclass(frozen=True)
class ReplayProvider:
    """Replays archived ``responses`` to rebuild a table without calling the service.

    Each symbol gets its latest response or, if ``in_order``, its k-th on attempt k (its last if there
    are fewer). Only the responses for the requested symbols are shuffled, once. With ``limits``,
    they then pass through the same number of fetch tasks as live responses would.
    """

    responses: DataFrame
    limits: RateLimits | None = None
    in_order: bool = False

    def answer(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        # Materializing gives Spark size statistics, so a small request set can filter the archive during the scan.
        requests = materialize(requests, "requests")
        archived = self.responses.join(requests, "symbol", "left_semi")
        if self.in_order:
            row_number = F.row_number().over(
                Window.partitionBy("symbol").orderBy("fetched_at", "response_id")
            )
            archived = archived.withColumn("turn", row_number).filter(
                col("turn") <= attempt
            )
        response = struct("response_id", "fetched_at", "payload", "error")
        latest_response = max_by(response, struct("fetched_at", "response_id"))
        latest_by_symbol = (
            archived.groupBy("symbol")
            .agg(latest_response.alias("answer"))
            .select("symbol", "answer.*")
        )
        # Force a sort-merge join: Spark decides to broadcast by on-disk size, but payloads are far larger in memory.
        responses = requests.join(latest_by_symbol.hint("merge"), "symbol", "left")
        if self.limits:
            arguments = ("symbol", "from_date", "to_date", "payload", "error")
            responses = _execute_requests(
                responses,
                _replay_response,
                self.limits,
                arguments,
                carried=("response_id", "fetched_at"),
            )
        return responses.select(
            "response_id", "symbol", "fetched_at", "payload", "error"
        )


def build_history_requests(symbols: DataFrame, period: DateRange) -> DataFrame:
    """Build one request covering ``period`` for each distinct ``symbol``."""
    date_columns = {"from_date": lit(period.start), "to_date": lit(period.end)}
    return symbols.select("symbol").dropna().distinct().withColumns(date_columns)


def fetch_history(
    symbols: DataFrame,
    provider: Provider | Client,
    as_of: date,
    years: int = HISTORY_YEARS,
    attempt: int = 1,
) -> DataFrame:
    """Fetch ``years`` of history up to ``as_of``, returning one response row per distinct ``symbol``.

    Every action on the result calls the provider again, so write it to storage before reusing it.
    """
    if not hasattr(provider, "answer"):
        provider = LiveProvider(provider)
    return provider.answer(
        build_history_requests(symbols, DateRange.trailing(as_of, years)), attempt
    )


def call_with_rate_limit(
    client: Client,
    requests: Iterable[tuple],
    limits: RateLimits,
    pause: SharedBackoff,
    partition_id: int,
) -> Iterator[dict[str, Any]]:
    """Run a partition's requests under the rate limit, yielding ``symbol``, ``payload`` and any ``error`` for each."""
    for request, _ in zip(requests, _wait_for_call_slots(limits, pause, partition_id)):
        yield _call_client(client, pause, *request)


def _replay_response(
    symbol: str, start: date, end: date, payload: pa.StructScalar, error: str | None
) -> pa.StructScalar:
    if error is not None:
        raise ProviderError(error, payload)
    return payload


def _execute_requests(
    requests: DataFrame,
    client: Client,
    limits: RateLimits,
    arguments: tuple[str, ...],
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Call ``client`` with the ``arguments`` columns of each request; ``carried`` columns pass through unchanged."""
    spark = requests.sparkSession
    limits.require_enforceable(spark)
    ship_library(spark)
    column_types = dict(requests.dtypes)
    schema = ", ".join(
        [_CALLS_SCHEMA, *(f"{name} {column_types[name]}" for name in carried)]
    )
    # Hash the symbol: after a join on it, Spark would skip a repartition by symbol and coalesce the small partitions.
    partitioned = requests.select(*arguments, *carried).repartition(
        limits.simultaneous, xxhash64("symbol")
    )
    pause = SharedBackoff(make_folder(spark, new_scratch_path(spark, "pauses")))
    return partitioned.mapInArrow(
        partial(_fetch_partition, client, limits, pause, arguments, carried), schema
    )


def _fetch_partition(
    client: Client,
    limits: RateLimits,
    pause: SharedBackoff,
    arguments: tuple[str, ...],
    carried: tuple[str, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    call_slots = _wait_for_call_slots(limits, pause, TaskContext.get().partitionId())
    for batch in batches:
        for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
            requests = batch.slice(offset, _RESPONSES_PER_BATCH)
            # Keep replayed payloads in Arrow memory to avoid converting them to thousands of Python floats.
            columns = [
                requests[name] if name == "payload" else requests[name].to_pylist()
                for name in arguments
            ]
            responses = [
                _call_client(client, pause, *request)
                for request, _ in zip(zip(*columns), call_slots)
            ]
            response_batch = pa.RecordBatch.from_pylist(responses, _CALLS_ARROW_SCHEMA)
            for name in carried:
                response_batch = response_batch.append_column(name, requests[name])
            yield response_batch


def _wait_for_call_slots(
    limits: RateLimits, pause: SharedBackoff, partition_id: int
) -> Iterator[None]:
    """Yield when a call is allowed, realigning to the partition's slot after a backoff to avoid a thundering herd."""
    while True:
        for _ in limits.turns(partition_id):
            if pause.wait():
                break
            yield


def _call_client(
    client: Client, pause: SharedBackoff, symbol: str, *args: Any
) -> dict[str, Any]:
    call_metadata = {"symbol": symbol, "called_ms": time.time_ns() // 1_000_000}
    try:
        return call_metadata | {"payload": client(symbol, *args)}
    except ProviderError as error:
        if error.pause_seconds:
            pause.announce(error.pause_seconds)
        return call_metadata | {"payload": error.payload, "error": str(error)}
