"""Queries that read the exchange's listing workbooks, select the codes to load and track listing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.conventions import HEADER_ROWS, LISTING_SHEET, EXCLUDED_MARKET_KEYWORDS
from candlemill.functions import text
from candlemill.operators import editions, listing, names
from candlemill.plans.ingest import read_workbooks
from candlemill.plans.membership import merge_editions
from candlemill.queries import sql
from candlemill.queries.common import resolve_output_folder, restore_workbook_folder
from candlemill.sources import workbooks
from candlemill.sources.dataset import read_table
from candlemill.sources.files import save


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of every readable workbook, with each row's cells as an array of strings."""
    rows = workbooks.read_listing(spark, restore_workbook_folder(spark, data_dir))
    return rows.select(workbooks.workbook_id_from_path(), "row_no", "cells")


def read_listing_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheet: str = LISTING_SHEET,
    skip_rows: int = HEADER_ROWS,
) -> DataFrame:
    """Return the non-empty cells of ``sheet`` in each workbook and report files that lack the sheet."""
    out_dir = resolve_output_folder(spark, out_dir)
    archive = read_table(spark, data_dir, "listing_workbooks")
    rows = read_workbooks(
        spark,
        restore_workbook_folder(spark, data_dir, out_dir),
        out_dir,
        sheet,
        skip_rows,
        archive,
    )
    return listing.explode_listing_cells(
        rows.select(workbooks.workbook_id_from_path(), "row_no", "cells")
    )


def project_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and market of every workbook row that has a code, before market exclusions."""
    return listing.project_listing(read_listing(spark, data_dir))


def eligible_symbols(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the eligible codes from the workbooks, along with their provider symbols."""
    out_dir = resolve_output_folder(spark, out_dir)
    archive = read_table(spark, data_dir, "listing_workbooks")
    rows = read_workbooks(
        spark,
        restore_workbook_folder(spark, data_dir, out_dir),
        out_dir,
        archive=archive,
    )
    universe = listing.to_universe(listing.project_listing(rows))
    return save(
        universe.select(
            workbooks.workbook_id_from_path(), "row_no", "code", "market", "symbol"
        ),
        f"{out_dir}/symbols",
    )


def contains_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listing rows whose market contains an excluded keyword. The flag is null if the market is null."""
    is_excluded = text.contains_any("market", EXCLUDED_MARKET_KEYWORDS).alias(
        "has_skip_word"
    )
    return read_table(spark, data_dir, "listing").select(
        "row_id", "market", is_excluded
    )


CONTAINS_ANY_SQL = """
SELECT row_id, market, contains(market, 'ETF・ETN') OR contains(market, 'PRO Market') AS has_skip_word FROM listing
"""


def exclude_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing rows from all editions, filtering out excluded markets."""
    return listing.exclude_markets(read_table(spark, data_dir, "listing")).select(
        "row_id", "edition", "code", "market"
    )


EXCLUDE_MARKETS_SQL = (
    f"SELECT row_id, edition, code, market FROM listing WHERE {sql.ELIGIBLE}"
)


def to_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider symbol for each listing row."""
    return read_table(spark, data_dir, "listing").select(
        "row_id", "code", text.to_symbol("code").alias("symbol")
    )


TO_SYMBOL_SQL = "SELECT row_id, code, code || '.T' AS symbol FROM listing"


def screen_markets_by_skip_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the universe of every edition, filtered by each user's list of excluded market keywords."""
    skip_lists = read_table(spark, data_dir, "skip_lists")
    return listing.screen_by_skip_lists(
        read_table(spark, data_dir, "listing"), skip_lists
    )


SCREEN_MARKETS_BY_SKIP_LIST_SQL = """
SELECT list_id, row_id, edition, code, market FROM listing JOIN skip_lists
ON coalesce(len(list_filter(words, lambda word: contains(market, word))), 0) = 0
WHERE code IS NOT NULL
"""


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new listings, delistings, market transfers and issuer name changes between consecutive editions."""
    return editions.diff_editions(read_table(spark, data_dir, "listing"))


LISTING_CHANGES_SQL = f"""
WITH steps AS (
    SELECT lag(edition) OVER (ORDER BY edition) AS earlier, edition AS later
    FROM (SELECT DISTINCT edition FROM listing) QUALIFY earlier IS NOT NULL),
a AS (SELECT later, code, market, issuer FROM {sql.EDITION_ENTRIES} JOIN steps ON edition = earlier),
b AS (SELECT later, code, market, issuer FROM {sql.EDITION_ENTRIES} JOIN steps ON edition = later)
SELECT later AS edition, code,
    CASE WHEN a.code IS NULL THEN 'added' WHEN b.code IS NULL THEN 'removed' ELSE 'changed' END AS change,
    a.market AS old_market, b.market AS new_market, a.issuer AS old_issuer, b.issuer AS new_issuer
FROM a FULL JOIN b USING (later, code)
WHERE change != 'changed' OR a.market IS DISTINCT FROM b.market OR a.issuer IS DISTINCT FROM b.issuer
"""


def listing_market_spans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each code's market membership history as validity intervals (SCD Type 2).

    The table is initialized from the quarter-end editions. A second batch backfills the
    remaining months and redelivers the year-end editions.
    """
    rows = read_table(spark, data_dir, "listing")
    month = F.month("edition")
    table_path = f"{resolve_output_folder(spark, out_dir)}/spans"
    merge_editions(rows.filter(month.isin(3, 6, 9, 12)), table_path)
    return merge_editions(rows.filter(~month.isin(3, 6, 9)), table_path).read()


LISTING_MARKET_SPANS_SQL = f"""
WITH editions AS (
    SELECT edition, row_number() OVER (ORDER BY edition) AS n FROM (SELECT DISTINCT edition FROM listing)),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY code, market ORDER BY n) AS run
    FROM {sql.EDITION_ENTRIES} JOIN editions USING (edition)),
spans AS (SELECT code, market, min(edition) AS valid_from, max(n) + 1 AS n FROM runs GROUP BY code, market, run)
SELECT code, valid_from, edition AS valid_to, market, {sql.ELIGIBLE} AS eligible
FROM spans LEFT JOIN editions USING (n)
"""


def audit_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing rows that would cause duplicate loads, request an incorrect symbol or bypass market exclusions."""
    return editions.validate_listing(read_table(spark, data_dir, "listing"))


def bars_with_listing_of_the_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored close to the stock's market as of that date, to avoid survivorship bias."""
    closes = read_table(spark, data_dir, "stocks").select("code", "datetime", "close")
    return editions.join_listing_as_of(closes, read_table(spark, data_dir, "listing"))


BARS_WITH_LISTING_OF_THE_DAY_SQL = f"""
WITH dated AS (
    SELECT code, datetime, close, edition
    FROM stocks ASOF LEFT JOIN (SELECT DISTINCT edition FROM listing) ON datetime::DATE >= edition)
SELECT code, datetime, close, edition, market,
    CASE WHEN edition IS NULL THEN 'no_edition' WHEN row_id IS NULL THEN 'unlisted'
         WHEN {sql.ELIGIBLE} THEN 'eligible' ELSE 'skipped' END AS status
FROM dated LEFT JOIN {sql.EDITION_ENTRIES} USING (code, edition)
"""


def link_issuer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster issuer names from all editions within edit distance 2 to find spelling variants and near duplicates."""
    return names.link_issuers(read_table(spark, data_dir, "listing"))


def trace_latest_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each issuer in the latest edition as known, a spelling variant of an earlier name, or new."""
    return names.trace_issuers(read_table(spark, data_dir, "listing"))
