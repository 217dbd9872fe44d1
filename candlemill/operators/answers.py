"""Data quality checks and error summaries for provider responses."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    size,
    sort_array,
    substring_index,
    when,
)

from candlemill.functions.numbers import to_double
from candlemill.functions.payloads import DEFECTS, payload_defect
from candlemill.operators.skew import skew_join
from candlemill.schemas import OHLCV_COLUMNS


def classify_responses(responses: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each response and profile the payloads of those that are ``ok``."""
    timestamps = col("payload.timestamp")
    bars = arrays_zip(*(col(f"payload.{name}").alias(name) for name in OHLCV_COLUMNS))
    incomplete_bars = F.filter(
        bars,
        lambda bar: reduce(
            or_, (to_double(bar[name]).isNull() for name in OHLCV_COLUMNS)
        ),
    )
    metrics = {
        "bars": size(timestamps),
        "incomplete_bars": size(incomplete_bars),
        "repeated_timestamps": size(timestamps) - size(array_distinct(timestamps)),
        "in_order": timestamps == sort_array(timestamps),
    }
    is_ok = col("verdict") == "ok"
    return responses.withColumn("verdict", _response_verdict()).select(
        "response_id",
        "symbol",
        "verdict",
        *(when(is_ok, value).alias(name) for name, value in metrics.items()),
    )


def find_malformed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with a malformed payload, adding a ``verdict`` column that names the defect."""
    return responses.withColumn("verdict", _response_verdict()).filter(
        col("verdict").isin(*DEFECTS)
    )


def summarise_errors(responses: DataFrame) -> DataFrame:
    """Aggregate failures by the first line of the error message, counting the symbols that later recovered."""
    failures = (
        responses.filter("error IS NOT NULL")
        .groupBy(substring_index("error", "\n", 1).alias("message"), "symbol")
        .agg(
            count("*").alias("calls"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    # Referencing one array enables nested column pruning, so the payload null check skips the other five.
    successes = responses.filter(
        "error IS NULL AND (array_size(payload.timestamp) > 0 OR payload IS NOT NULL)"
    )
    latest_successes = successes.groupBy("symbol").agg(
        F.max("fetched_at").alias("succeeded")
    )
    return (
        skew_join(failures, latest_successes, ["symbol"], "left")
        .groupBy("message")
        .agg(
            F.sum("calls").alias("failures"),
            count("*").alias("symbols"),
            count_if(col("succeeded") > col("last")).alias("recovered_symbols"),
            F.min("first").alias("first_at"),
            F.max("last").alias("last_at"),
        )
    )


def classify_fetch_outcomes(universe: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify the request for each distinct code as ``error``, ``no_data`` or ``fetched``."""
    outcome = (
        when(isnotnull("error"), "error")
        .when(isnull("payload"), "no_data")
        .otherwise("fetched")
    )
    timestamp_count = when(isnull("error"), array_size("payload.timestamp"))
    outcomes = responses.select(
        "symbol", outcome.alias("outcome"), timestamp_count.alias("timestamps"), "error"
    )
    return universe.select("symbol", "code").distinct().join(outcomes, "symbol")


def _response_verdict() -> Column:
    return coalesce(
        when(isnotnull("error"), "error").when(isnull("payload"), "no_data"),
        payload_defect(),
        when(size("payload.timestamp") == 0, "empty").otherwise("ok"),
    )
