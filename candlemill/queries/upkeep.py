"""Maintenance jobs that keep the bar table up to date and deduplicated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from candlemill.operators import history
from candlemill.operators.revisions import build_bar_versions
from candlemill.plans import cleaning, maintenance, nightly, refetching
from candlemill.queries import sql
from candlemill.queries.checks import MISSING_DAY_GAPS_SQL
from candlemill.queries.common import (
    LOAD_DATE,
    read_listed_universe,
    resolve_output_folder,
    create_replay_provider,
    get_seeded_table,
)
from candlemill.queries.fetches import PLAN_NEXT_FETCH_SQL
from candlemill.sources.dataset import read_table
from candlemill.sources.files import save
from candlemill.sources.json_lines import filter_lines_with_bars, parse_lines
from candlemill.sources.tables import BAR_LAYOUT, ensure_bar_table

_LATEST_VALID_BARS = sql.unnest_bars(
    sql.with_code(
        f"(SELECT * FROM responses WHERE {sql.IS_VALID_PAYLOAD} {sql.QUALIFY_LATEST_RESPONSE})"
    )
)
_PROVIDER_BARS = f"""(
    SELECT * FROM {sql.unnest_bars(sql.with_code(sql.LATEST_RESPONSES))} JOIN trading_days ON datetime::DATE = trade_date
    WHERE isfinite(close) AND close > 0 AND fetched_at >= trade_date + INTERVAL 15 HOUR
    QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY datetime DESC, position DESC) = 1)"""


def lookback(spark: SparkSession, data_dir: str, as_of: date = LOAD_DATE) -> DataFrame:
    """Return the stored bars for the three years ending on ``as_of``."""
    return history.lookback(read_table(spark, data_dir, "stocks"), as_of)


LOOKBACK_SQL = f"SELECT * FROM stocks WHERE datetime::DATE {sql.LOAD_PERIOD}"


def upsert_fetched_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert bars from the latest responses by code and date, recording each row's ``origin``."""
    table = ensure_bar_table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/stocks",
        BAR_LAYOUT.plus("origin string"),
    )
    if table.version == 0:
        table.append(
            read_table(spark, data_dir, "stocks").withColumn("origin", lit("kept"))
        )
    maintenance.upsert_responses(table, read_table(spark, data_dir, "responses"))
    return table.read()


UPSERT_FETCHED_BARS_SQL = f"""
WITH incoming AS (
    SELECT code, datetime, {sql.OHLCV} FROM {_LATEST_VALID_BARS}
    QUALIFY row_number() OVER (PARTITION BY code, datetime::DATE ORDER BY datetime DESC, position DESC) = 1)
SELECT s.*, 'kept' AS origin
FROM stocks s ANTI JOIN incoming i ON s.code = i.code AND s.datetime::DATE = i.datetime::DATE
UNION ALL
SELECT *, CASE WHEN EXISTS (SELECT 1 FROM stocks s WHERE s.code = i.code AND s.datetime::DATE = i.datetime::DATE)
    THEN 'replaced' ELSE 'inserted' END
FROM incoming i
"""


def append_new_bars_only(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append completed bars newer than the stored ones. Returns the rows added by two runs; the second adds none."""
    table = get_seeded_table(spark, data_dir, resolve_output_folder(spark, out_dir))
    responses = read_table(spark, data_dir, "responses")
    return maintenance.append_new_bars(table, responses).union(
        maintenance.append_new_bars(table, responses)
    )


APPEND_NEW_BARS_ONLY_SQL = f"""
SELECT code, datetime, {sql.OHLCV} FROM {sql.unnest_bars(sql.with_code("responses"))}
LEFT JOIN (SELECT code, max(datetime::DATE) AS last_stored FROM stocks GROUP BY code) USING (code)
WHERE fetched_at >= datetime::DATE + INTERVAL 15 HOUR AND (last_stored IS NULL OR datetime::DATE > last_stored)
QUALIFY row_number() OVER (
    PARTITION BY code, datetime::DATE ORDER BY fetched_at DESC, response_id DESC, datetime DESC, position DESC) = 1
"""


def fetch_planned_top_ups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Incrementally fetch and store bars for the days after each eligible code's last stored close."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = get_seeded_table(spark, data_dir, out_dir)
    trading_days = read_table(spark, data_dir, "trading_days")
    universe = read_listed_universe(spark, data_dir)
    provider = create_replay_provider(spark, data_dir)
    return refetching.fetch_new_bars(
        table, universe, trading_days, provider, out_dir, as_of
    )


FETCH_PLANNED_TOP_UPS_SQL = f"""
SELECT code, datetime, {sql.OHLCV} FROM {_PROVIDER_BARS} JOIN ({PLAN_NEXT_FETCH_SQL}) USING (symbol)
WHERE trade_date BETWEEN from_date AND to_date
"""


def backfill_missing_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill gaps in the stored histories with any bars now available from the provider."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = get_seeded_table(spark, data_dir, out_dir)
    trading_days = read_table(spark, data_dir, "trading_days")
    return refetching.backfill_gaps(
        table, trading_days, create_replay_provider(spark, data_dir), out_dir
    )


BACKFILL_MISSING_DAYS_SQL = f"""
SELECT code, datetime, {sql.OHLCV} FROM {_PROVIDER_BARS} JOIN ({MISSING_DAY_GAPS_SQL}) USING (code)
WHERE trade_date BETWEEN gap_start AND gap_end
"""


def deduplicate_stocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate bars from repeated loads by code and date, saving conflicting rows separately."""
    return cleaning.write_deduplicated(
        read_table(spark, data_dir, "stocks"), resolve_output_folder(spark, out_dir)
    )


DEDUPLICATE_STOCKS_SQL = f"""
SELECT *, count(*) OVER same_day AS copies, count(DISTINCT (datetime, {sql.OHLCV})) OVER same_day AS versions
FROM (SELECT code, datetime, {sql.OHLCV_NAN_TO_NULL} FROM stocks)
WINDOW same_day AS (PARTITION BY code, datetime::DATE)
QUALIFY row_number() OVER (
    PARTITION BY code, datetime::DATE ORDER BY close IS NULL, datetime, volume DESC NULLS LAST,
    close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) = 1
"""


def expire_old_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Archive bars older than three years and return the retained and archived row counts per code."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = get_seeded_table(spark, data_dir, out_dir)
    archive = ensure_bar_table(spark, f"{out_dir}/archive")
    maintenance.expire_bars(table, archive, as_of)
    retained_stats = (
        table.read()
        .groupBy("code")
        .agg(expr("count(*) AS kept_rows"), expr("min(datetime) AS first_kept"))
    )
    archived_stats = (
        archive.read()
        .groupBy("code")
        .agg(expr("count(*) AS archived_rows"), expr("max(datetime) AS last_archived"))
    )
    summary = retained_stats.join(archived_stats, "code", "full").fillna(0)
    return summary.select(
        "code", "kept_rows", "archived_rows", "first_kept", "last_archived"
    )


EXPIRE_OLD_BARS_SQL = """
SELECT code, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS archived_rows,
    min(datetime) FILTER (kept) AS first_kept, max(datetime) FILTER (NOT kept) AS last_archived
FROM (SELECT *, datetime::DATE >= DATE '2022-03-14' AS kept FROM stocks) GROUP BY code
"""


def reload_restated_histories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect and fully reload stock histories that the provider has restated, e.g. after a split."""
    table = get_seeded_table(spark, data_dir, resolve_output_folder(spark, out_dir))
    return maintenance.reload_restated(table, read_table(spark, data_dir, "responses"))


RELOAD_RESTATED_HISTORIES_SQL = f"""
WITH fetched AS {_LATEST_VALID_BARS},
paired AS (
    SELECT code, count(*) AS n, median(s.close / f.close) AS price_ratio
    FROM stocks s JOIN fetched f USING (code, datetime)
    WHERE isfinite(s.close) AND s.close > 0 AND isfinite(f.close) AND f.close > 0 GROUP BY code)
SELECT code, coalesce(n, 0) AS pairs, price_ratio,
    pairs >= 5 AND (price_ratio < 0.99 OR price_ratio > 1.01) AS restated,
    rows_before, CASE WHEN restated THEN offered ELSE rows_before END AS rows_after
FROM (SELECT code, count(*) AS rows_before FROM stocks GROUP BY code) LEFT JOIN paired USING (code)
LEFT JOIN (SELECT code, count(*) AS offered FROM fetched GROUP BY code) USING (code)
"""


def repair_split_jumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split-adjust histories that mix pre-split and post-split loads, without refetching."""
    return cleaning.write_split_adjusted(
        read_table(spark, data_dir, "stocks"), resolve_output_folder(spark, out_dir)
    )


def bar_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each bar from the nightly fetches with its validity interval (SCD Type 2)."""
    responses = filter_lines_with_bars(
        parse_lines(read_table(spark, data_dir, "response_lines"))
    )
    return save(
        build_bar_versions(history.unpack_history(responses)),
        f"{resolve_output_folder(spark, out_dir)}/versions",
    )


BAR_REVISION_HISTORY_SQL = f"""
WITH changes AS (
    SELECT * FROM {sql.unnest_bars(sql.JSON_RESPONSES)}
    QUALIFY [{sql.OHLCV}] IS DISTINCT FROM
        lag([{sql.OHLCV}]) OVER (PARTITION BY symbol, datetime ORDER BY fetched_at, line_id, position))
SELECT symbol, datetime, (row_number() OVER bar)::INT AS version_no, {sql.OHLCV},
    fetched_at AS valid_from, lead(fetched_at) OVER bar AS valid_to
FROM changes WINDOW bar AS (PARTITION BY symbol, datetime ORDER BY fetched_at, line_id, position)
"""


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = LOAD_DATE,
) -> DataFrame:
    """Upsert the landed incremental responses, apply three-year retention and recompute each stock's projection."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = get_seeded_table(spark, data_dir, out_dir)
    lines = read_table(spark, data_dir, "response_lines")
    return nightly.refresh_nightly(table, lines, out_dir, as_of)


NIGHTLY_REFRESH_SQL = f"""
WITH incoming AS (
    SELECT code, datetime, close FROM {sql.unnest_bars(sql.with_code(sql.JSON_RESPONSES))}
    WHERE fetched_at < DATE '2025-03-15' {sql.QUALIFY_LATEST_LINE}),
merged AS (
    SELECT s.code, s.datetime, s.close
    FROM stocks s ANTI JOIN incoming i ON s.code = i.code AND s.datetime::DATE = i.datetime::DATE
    UNION ALL SELECT * FROM incoming)
SELECT code, count(*) AS closes, max(datetime::DATE) AS last_date,
    {sql.trend_value_at("DATE '2025-03-19'")} AS projected_close
FROM merged WHERE isfinite(close) AND datetime::DATE {sql.LOAD_PERIOD} GROUP BY code
"""
