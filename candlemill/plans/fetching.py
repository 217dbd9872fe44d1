"""Jobs that call the provider and land its raw responses to avoid repeating requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, when

from candlemill.conventions import HISTORY_YEARS, MAX_ATTEMPTS
from candlemill.operators.history import get_fetch_errors
from candlemill.schemas import RESPONSES
from candlemill.sources.files import save
from candlemill.sources.providers import Client, Provider, fetch_history


def land_responses(
    symbols: DataFrame,
    provider: Provider | Client,
    landing_dir: str,
    as_of: date,
    years: int = HISTORY_YEARS,
    file_format: str = "parquet",
) -> DataFrame:
    """Fetch each distinct symbol once, write the responses to a new ``landing_dir`` and read them back."""
    return save(
        fetch_history(symbols, provider, as_of, years), landing_dir, file_format
    )


def land_with_retries(
    symbols: DataFrame,
    provider: Provider | Client,
    run_dir: str,
    as_of: date,
    years: int = HISTORY_YEARS,
    max_tries: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Fetch with retries and return each symbol's final response, attempt count (``tries``) and ``outcome``.

    In ``run_dir``, all attempts are written to ``answers`` and symbols that exhaust their retries to ``given_up``.
    """
    final_responses = land_attempts(
        symbols, provider, f"{run_dir}/answers", as_of, years, max_tries
    )
    save(get_fetch_errors(final_responses), f"{run_dir}/given_up")
    outcome = (
        when(isnotnull("error"), "gave_up")
        .when(isnull("payload"), "no_data")
        .otherwise("fetched")
    )
    return final_responses.withColumn("outcome", outcome)


def land_attempts(
    symbols: DataFrame,
    provider: Provider | Client,
    landing_dir: str,
    as_of: date,
    years: int,
    max_tries: int,
) -> DataFrame:
    """Fetch up to ``max_tries`` times, land each attempt in a new ``landing_dir`` and return the final responses.

    Each retry is a separate pass over the previous attempt's failures, which gives a transient outage time to clear.
    """
    if max_tries < 1:
        raise ValueError(f"max_tries must be at least 1, not {max_tries}")
    for attempt in range(1, max_tries + 1):
        attempt_columns = {
            "tries": lit(attempt),
            "final": isnull("error") | lit(attempt == max_tries),
        }
        responses = fetch_history(symbols, provider, as_of, years, attempt).withColumns(
            attempt_columns
        )
        symbols = get_fetch_errors(save(responses, f"{landing_dir}/try={attempt}"))
        if attempt == max_tries or symbols.isEmpty():
            break
    return read_final_responses(symbols.sparkSession, [landing_dir])


def read_final_responses(spark: SparkSession, landing_dirs: Sequence[str]) -> DataFrame:
    """Read each symbol's final response and attempt count (``tries``) as written by :func:`land_attempts`."""
    reader = spark.read.schema(f"{RESPONSES}, tries int, final boolean").option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*landing_dirs).filter("final").drop("final")
