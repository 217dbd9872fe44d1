"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.sources.dataset import TABLES
from candlemill.sources.providers import Client, ProviderError

Rows = DataFrame | pa.Table | Iterable[tuple]


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def tokyo_to_epoch_ms(text: str) -> int:
    return round(at(text).replace(tzinfo=ZoneInfo("Asia/Tokyo")).timestamp() * 1000)


def bar(
    code: str,
    timestamp: str | datetime,
    close: float | None,
    volume: float | None = 100.0,
) -> tuple:
    """Build an OHLCV row in storage format with all four prices set to ``close``."""
    price = None if close is None else float(close)
    return (
        code,
        at(timestamp) if isinstance(timestamp, str) else timestamp,
        price,
        price,
        price,
        price,
        volume,
    )


def payload(closes: Mapping[str, float | None], **overrides) -> dict:
    """Build a provider payload that parses to :func:`bar` rows, given close prices keyed by exchange-local time."""
    prices = {name: list(closes.values()) for name in ("open", "high", "low", "close")}
    timestamps = [tokyo_to_epoch_ms(local_time) for local_time in closes]
    return {
        "timestamp": timestamps,
        **prices,
        "volume": [100.0] * len(closes),
        **overrides,
    }


def make_logging_client(
    log_dir: Path,
    responses: Mapping[str, dict | str | list],
    delay_seconds: float = 0.0,
) -> Client:
    """Create a fake client that logs its calls. Each response is a payload, an error message, or a list with one per attempt."""
    log_path = log_dir / "calls.jsonl"
    log_path.touch()

    def client(symbol, start, end):
        started_at = time.time()
        response = responses.get(symbol)
        if isinstance(response, list):
            response = response[log_path.read_text().count(f"[{json.dumps(symbol)},")]
        time.sleep(delay_seconds)
        with log_path.open("a") as log_file:
            log_file.write(
                json.dumps([symbol, str(start), str(end), started_at, time.time()])
                + "\n"
            )
        if isinstance(response, str):
            raise ProviderError(response)
        return response

    return client


def read_logged_calls(log_dir: Path) -> list[list]:
    """Return ``[symbol, start, end, started_at, finished_at]`` for each call to a :func:`make_logging_client` client."""
    return [
        json.loads(line) for line in (log_dir / "calls.jsonl").read_text().splitlines()
    ]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write the given rows as a Parquet dataset and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(query).arrow())


def collect_rows(result: Rows) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats may differ by ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance) or (
            actual != actual and expected != expected
        )
    return actual == expected
