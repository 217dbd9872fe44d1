"""Jobs that fetch price histories from the provider and validate its responses.

Pass a ``provider`` to call a live service. By default, the dataset's archived responses are replayed.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.conventions import DateRange
from candlemill.operators import answers, history
from candlemill.operators.coverage import plan_incremental_requests
from candlemill.plans.fetching import land_responses, land_with_retries
from candlemill.plans.read_through import read_through
from candlemill.queries import sql
from candlemill.queries.common import (
    LOAD_DATE,
    create_history_source,
    read_listed_universe,
    resolve_output_folder,
    create_replay_provider,
)
from candlemill.sources import providers
from candlemill.sources.archive_client import ArchiveClient
from candlemill.sources.dataset import read_table
from candlemill.sources.files import save
from candlemill.sources.providers import RateLimits, Client, Provider

_TIMESTAMP_COUNT_EXPR = "array_size(payload.timestamp) AS timestamps"


def fetch_history(
    spark: SparkSession,
    data_dir: str,
    provider: Provider | Client | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Fetch each eligible symbol and return its timestamp count or error, without landing the responses."""
    provider = provider or create_replay_provider(spark, data_dir)
    responses = providers.fetch_history(
        read_listed_universe(spark, data_dir), provider, as_of
    )
    return responses.selectExpr("symbol", "response_id", _TIMESTAMP_COUNT_EXPR, "error")


FETCH_HISTORY_SQL = f"""
SELECT symbol, response_id, len(payload.timestamp)::INT AS timestamps, error
FROM (SELECT DISTINCT symbol FROM {sql.UNIVERSE}) LEFT JOIN {sql.LATEST_RESPONSES} USING (symbol)
"""


def query_provider_as_table(
    spark: SparkSession,
    data_dir: str,
    client: Client | None = None,
    as_of: date = LOAD_DATE,
    days: int = 30,
) -> DataFrame:
    """Read the last ``days`` days for each eligible symbol from the provider's three-year data source.

    The date filter is pushed down to the provider. A symbol whose request fails gets an ``error`` row for each day.
    """
    return (
        create_history_source(spark, data_dir, client, as_of)
        .read()
        .filter(col("trade_date") > as_of - timedelta(days))
    )


QUERY_PROVIDER_AS_TABLE_SQL = f"""
WITH answers AS (SELECT * FROM {sql.LATEST_RESPONSES} WHERE symbol IN (SELECT symbol FROM {sql.UNIVERSE}))
SELECT symbol, datetime::DATE AS trade_date, datetime, {sql.OHLCV}, error FROM {sql.unnest_bars("answers")}
WHERE error IS NULL AND datetime::DATE BETWEEN DATE '2025-02-13' AND DATE '2025-03-14'
UNION ALL BY NAME
SELECT symbol, DATE '2025-02-13' + unnest(range(30))::INT AS trade_date, coalesce(error, 'unsound payload') AS error
FROM answers WHERE error IS NOT NULL OR (payload IS NOT NULL AND ({sql.IS_VALID_PAYLOAD}) IS NOT TRUE)
"""


def read_through_bars(
    spark: SparkSession,
    data_dir: str,
    client: Client | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Read three years of bars per eligible code without running a load, fetching only days after the last stored bar."""
    client = client or ArchiveClient.over(read_table(spark, data_dir, "responses"))
    stocks = read_table(spark, data_dir, "stocks")
    limits = RateLimits(spark.sparkContext.defaultParallelism)
    return read_through(
        stocks,
        read_listed_universe(spark, data_dir),
        client,
        DateRange.trailing(as_of),
        limits,
    )


READ_THROUGH_BARS_SQL = f"""
WITH held AS (SELECT * FROM stocks SEMI JOIN {sql.UNIVERSE} USING (code) WHERE datetime::DATE {sql.LOAD_PERIOD}),
answers AS (
    SELECT * FROM (
        SELECT code, symbol, coalesce(max(datetime::DATE) + 1, DATE '2022-03-14') AS since
        FROM {sql.UNIVERSE} LEFT JOIN held USING (code) GROUP BY 1, 2)
    JOIN {sql.LATEST_RESPONSES} USING (symbol) WHERE since <= DATE '2025-03-14')
SELECT *, 'stored' AS origin FROM held
UNION ALL BY NAME
SELECT code, datetime, {sql.OHLCV}, 'provider' AS origin FROM {sql.unnest_bars("answers")}
WHERE error IS NULL AND datetime::DATE BETWEEN since AND DATE '2025-03-14'
UNION ALL BY NAME
SELECT code, 'provider' AS origin, coalesce(error, 'unsound payload') AS error
FROM answers WHERE error IS NOT NULL OR (payload IS NOT NULL AND ({sql.IS_VALID_PAYLOAD}) IS NOT TRUE)
"""


def fetch_and_land_histories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    provider: Provider | Client | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Land each eligible symbol's response as JSON Lines, then classify fetch outcomes from the landed files."""
    universe = read_listed_universe(spark, data_dir)
    landing_dir = f"{resolve_output_folder(spark, out_dir)}/answers"
    provider = provider or create_replay_provider(
        spark, data_dir, limits=RateLimits(spark.sparkContext.defaultParallelism)
    )
    landed = land_responses(universe, provider, landing_dir, as_of, file_format="json")
    return answers.classify_fetch_outcomes(universe, landed)


FETCH_AND_LAND_HISTORIES_SQL = f"""
SELECT symbol, code,
    CASE WHEN error IS NOT NULL THEN 'error' WHEN payload IS NULL THEN 'no_data' ELSE 'fetched' END AS outcome,
    CASE WHEN error IS NULL THEN len(payload.timestamp)::INT END AS timestamps, error
FROM (SELECT DISTINCT * FROM {sql.UNIVERSE}) LEFT JOIN {sql.LATEST_RESPONSES} USING (symbol)
"""


def fetch_with_retries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    provider: Provider | Client | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Fetch each eligible symbol with up to three attempts, and record the symbols that still fail."""
    provider = provider or create_replay_provider(spark, data_dir, in_order=True)
    landed = land_with_retries(
        read_listed_universe(spark, data_dir),
        provider,
        resolve_output_folder(spark, out_dir),
        as_of,
    )
    return landed.select("symbol", "tries", "outcome", "response_id")


FETCH_WITH_RETRIES_SQL = f"""
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) AS turn,
        count(*) OVER (PARTITION BY symbol) AS recorded
    FROM responses),
tries AS (SELECT symbol, unnest([1, 2, 3]) AS tries FROM (SELECT DISTINCT symbol FROM {sql.UNIVERSE}))
SELECT t.symbol, t.tries,
    CASE WHEN error IS NOT NULL THEN 'gave_up' WHEN payload IS NULL THEN 'no_data' ELSE 'fetched' END AS outcome,
    response_id
FROM tries t LEFT JOIN turns r ON t.symbol = r.symbol AND turn = least(t.tries, recorded)
WHERE error IS NULL OR t.tries = 3
QUALIFY row_number() OVER (PARTITION BY t.symbol ORDER BY t.tries) = 1
"""


def plan_next_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Write the incremental date range to request for each eligible symbol, to avoid refetching all three years."""
    stocks = read_table(spark, data_dir, "stocks")
    trading_days = read_table(spark, data_dir, "trading_days")
    requests = plan_incremental_requests(
        read_listed_universe(spark, data_dir),
        stocks,
        trading_days,
        DateRange.trailing(as_of),
    )
    return save(requests, f"{resolve_output_folder(spark, out_dir)}/requests")


PLAN_NEXT_FETCH_SQL = f"""
WITH stored AS (
    SELECT code, max(datetime::DATE) AS last_stored FROM stocks
    WHERE isfinite(close) AND datetime::DATE <= DATE '2025-03-14' GROUP BY code)
SELECT symbol, last_stored, min(trade_date) AS from_date, max(trade_date) AS to_date, count(*)::INT AS wanted_days
FROM (SELECT DISTINCT * FROM {sql.UNIVERSE}) LEFT JOIN stored USING (code)
JOIN trading_days ON trade_date {sql.LOAD_PERIOD} AND (last_stored IS NULL OR trade_date > last_stored)
GROUP BY symbol, last_stored
"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived responses that have a non-null payload."""
    responses_with_payload = history.drop_missing_payloads(
        read_table(spark, data_dir, "responses")
    )
    return responses_with_payload.selectExpr(
        "response_id", "symbol", "fetched_at", _TIMESTAMP_COUNT_EXPR
    )


DROP_MISSING_SQL = """
SELECT response_id, symbol, fetched_at, len(payload.timestamp)::INT AS timestamps
FROM responses WHERE payload IS NOT NULL
"""


def fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol and error message of each failed request in the archive."""
    return history.get_fetch_errors(read_table(spark, data_dir, "responses"))


FETCH_ERRORS_SQL = "SELECT symbol, error FROM responses WHERE error IS NOT NULL"


def provider_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise provider errors by message, including how many affected symbols later recovered."""
    return answers.summarise_errors(read_table(spark, data_dir, "responses"))


PROVIDER_ERROR_SUMMARY_SQL = """
WITH failures AS (
    SELECT *, max(fetched_at) OVER (PARTITION BY message, symbol) AS last_failure
    FROM (SELECT string_split(error, chr(10))[1] AS message, symbol, fetched_at
          FROM responses WHERE error IS NOT NULL)),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM responses r
        WHERE r.symbol = f.symbol AND r.error IS NULL AND r.payload IS NOT NULL AND r.fetched_at > f.last_failure
    ) AS recovered FROM failures f)
SELECT message, count(*) AS failures, count(DISTINCT symbol) AS symbols,
    count(DISTINCT symbol) FILTER (recovered) AS recovered_symbols,
    min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM judged GROUP BY message
"""


def validate_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a validation result for each archived response, and quarantine malformed responses unchanged."""
    responses = read_table(spark, data_dir, "responses")
    save(
        answers.find_malformed_responses(responses),
        f"{resolve_output_folder(spark, out_dir)}/quarantine",
    )
    return answers.classify_responses(responses)


VALIDATE_PAYLOADS_SQL = f"""
WITH verdicts AS (
    SELECT response_id, symbol, CASE
        WHEN error IS NOT NULL THEN 'error' WHEN payload IS NULL THEN 'no_data'
        WHEN list_count(sizes) < 6 THEN 'missing_array' WHEN list_min(sizes) < list_max(sizes) THEN 'unequal_lengths'
        WHEN list_count(payload.timestamp) < sizes[1] THEN 'null_timestamp'
        WHEN sizes[1] = 0 THEN 'empty' ELSE 'ok' END AS verdict
    FROM (SELECT *, [len(payload.timestamp), len(payload.open), len(payload.high), len(payload.low),
                     len(payload.close), len(payload.volume)] AS sizes FROM responses)),
profiles AS (
    SELECT response_id, 'ok' AS verdict, count(*)::INT AS bars,
        (count(*) FILTER (list_count([{sql.OHLCV}]) < 5))::INT AS incomplete_bars,
        (count(*) - count(DISTINCT "timestamp"))::INT AS repeated_timestamps,
        bool_and(previous IS NULL OR previous <= "timestamp") AS in_order
    FROM (SELECT *, lag("timestamp") OVER (PARTITION BY response_id ORDER BY position) AS previous
          FROM {sql.unnest_bars("responses")})
    GROUP BY response_id)
SELECT * FROM verdicts LEFT JOIN profiles USING (response_id, verdict)
"""
