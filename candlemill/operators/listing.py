"""Transformations from the exchange listing to the universe of codes to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    length,
    max_by,
    posexplode,
    struct,
)

from candlemill.conventions import CODE_COLUMN, MARKET_COLUMN, EXCLUDED_MARKET_KEYWORDS
from candlemill.functions.text import Words, is_eligible, to_symbol
from candlemill.operators.skew import skew_join


def explode_listing_cells(rows: DataFrame) -> DataFrame:
    """Explode ``cells`` into one row per non-null cell, with ``column_no`` (column A is 1) and ``cell_text``."""
    cells = rows.select("*", posexplode("cells").alias("column_no", "cell_text")).drop(
        "cells"
    )
    return cells.filter("cell_text IS NOT NULL").withColumn(
        "column_no", col("column_no") + 1
    )


def project_listing(
    rows: DataFrame, code_pos: int = CODE_COLUMN, market_pos: int = MARKET_COLUMN
) -> DataFrame:
    """Extract ``code`` and ``market`` as strings by zero-based position, dropping rows with a null code.

    Positions index into ``cells`` for spreadsheet rows, and into the columns for any other table.
    """
    if "cells" not in rows.columns:
        rows = rows.select(
            array(*(rows[i].cast("string") for i in range(len(rows.columns)))).alias(
                "cells"
            )
        )
    projected = rows.withColumns(
        {"code": get("cells", code_pos), "market": get("cells", market_pos)}
    )
    return projected.drop("cells").filter("code IS NOT NULL")


def exclude_markets(
    listing: DataFrame, excluded_keywords: Words = EXCLUDED_MARKET_KEYWORDS
) -> DataFrame:
    """Drop rows whose market contains any of ``excluded_keywords``. Rows with a null market are kept."""
    return listing.filter(is_eligible("market", excluded_keywords))


def to_universe(
    listing: DataFrame, excluded_keywords: Words = EXCLUDED_MARKET_KEYWORDS
) -> DataFrame:
    """Return the listing rows to load, each with its ``symbol``. Duplicate codes are preserved."""
    return exclude_markets(
        listing.filter("code IS NOT NULL"), excluded_keywords
    ).withColumn("symbol", to_symbol("code"))


def get_latest_edition(listing: DataFrame) -> DataFrame:
    return listing.filter(col("edition") == listing.agg(F.max("edition")).scalar())


def get_current_universe(
    listing: DataFrame, excluded_keywords: Words = EXCLUDED_MARKET_KEYWORDS
) -> DataFrame:
    """Return ``code`` and ``symbol`` for every eligible row in the latest edition."""
    return to_universe(get_latest_edition(listing), excluded_keywords).select(
        "code", "symbol"
    )


def deduplicate_edition_entries(listing: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by code and edition, taking ``columns`` from the row with the highest ``row_id``."""
    entries = listing.filter("code IS NOT NULL").groupBy("code", "edition")
    return entries.agg(*(max_by(name, "row_id").alias(name) for name in columns))


def get_latest_entries(listing: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest row for each code across all editions."""
    entries = listing.filter("code IS NOT NULL").groupBy("code")
    latest_entry = max_by(struct(*columns), struct("edition", "row_id"))
    return entries.agg(latest_entry.alias("entry")).select("code", "entry.*")


def screen_by_skip_lists(listing: DataFrame, skip_lists: DataFrame) -> DataFrame:
    """Return the listing rows that each user's skip list does not exclude, tagged with its ``list_id``.

    Each distinct market is exploded into substrings of every keyword length. An equi-join with the keywords
    finds the lists that exclude the market, and its rows are emitted once for each remaining list.
    """
    keywords = skip_lists.selectExpr("list_id", "explode(words) AS word").filter(
        "word IS NOT NULL"
    )
    keyword_lengths = keywords.agg(collect_set(length("word"))).scalar()
    markets = listing.select("market").distinct().withColumn("lengths", keyword_lengths)
    widths = markets.selectExpr("market", "explode(lengths) AS width").filter(
        "width <= length(market)"
    )
    starts = widths.selectExpr(
        "*", "explode(sequence(1, length(market) - width + 1)) AS start"
    )
    matches = (
        starts.selectExpr("market", "substring(market, start, width) AS word")
        .distinct()
        .join(keywords, "word")
    )
    exclusions = matches.groupBy("market").agg(collect_set("list_id").alias("skipping"))

    # Safe to collect: this array is no larger than the output a single listing row can produce.
    all_list_ids = skip_lists.agg(collect_list("list_id")).scalar()
    joined = skew_join(
        listing.filter("code IS NOT NULL"), exclusions, ["market"], "left"
    )
    screened = joined.withColumn(
        "passed", array_except(all_list_ids, coalesce("skipping", array()))
    )
    return screened.select(
        explode("passed").alias("list_id"), "row_id", "edition", "code", "market"
    )
