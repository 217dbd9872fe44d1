"""Change tracking across listing editions. Windows run over one row per code and edition, never over raw rows."""

from __future__ import annotations

import unicodedata
from collections.abc import Collection
from datetime import date
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    max_by,
    pandas_udf,
    struct,
    when,
)

from candlemill.conventions import EXCLUDED_MARKET_KEYWORDS
from candlemill.functions.rules import violated_rules
from candlemill.functions.text import contains_any, is_eligible
from candlemill.functions.times import date_of
from candlemill.operators.calendar import (
    broadcast_dates,
    build_date_index,
    join_dates_as_of,
)
from candlemill.operators.listing import deduplicate_edition_entries
from candlemill.operators.skew import skew_join
from candlemill.session import ship_library


def diff_editions(listing: DataFrame) -> DataFrame:
    """Return the codes ``added``, ``removed`` or ``changed`` (market or issuer) between consecutive editions."""
    editions = broadcast_dates(build_date_index(listing, "edition"))
    entries = deduplicate_edition_entries(listing, "market", "issuer").join(
        editions, "edition"
    )
    window = Window.partitionBy("code").orderBy("edition")
    current = struct("market", "issuer")
    compared = entries.withColumns(
        {
            "before": when(
                lag("edition").over(window) == col("previous_day"),
                lag(current).over(window),
            ),
            "leaves": ~lead("edition").over(window).eqNullSafe(col("next_day")),
        }
    )

    def build_change(edition_col: str, kind: str, old: Column, new: Column) -> Column:
        return struct(
            col(edition_col).alias("on"),
            lit(kind).alias("kind"),
            old.alias("old"),
            new.alias("new"),
        )

    previous = col("before")
    null_entry = lit(None)
    changes = array(
        when(
            previous.isNull() & isnotnull("previous_day"),
            build_change("edition", "added", previous, current),
        ),
        when(
            previous != current, build_change("edition", "changed", previous, current)
        ),
        when(col("leaves"), build_change("next_day", "removed", current, null_entry)),
    )
    return compared.select("code", inline(array_compact(changes))).selectExpr(
        "`on` AS edition",
        "code",
        "kind AS change",
        "old.market AS old_market",
        "new.market AS new_market",
        "old.issuer AS old_issuer",
        "new.issuer AS new_issuer",
    )


def merge_spans(
    spans: DataFrame,
    existing: Collection[date],
    listing: DataFrame,
    incoming: Collection[date],
) -> DataFrame:
    """Merge the ``incoming`` editions in ``listing`` into the SCD Type 2 market ``spans`` of the ``existing`` editions.

    An incoming edition may predate existing editions or replace one. Stored spans are clipped to
    the date ranges that no incoming edition covers, and the incoming entries fill the rest.
    """
    editions = sorted({*existing, *incoming})
    intervals = list(zip(editions, [*editions[1:], None]))
    runs = [
        list(run)
        for is_incoming, run in groupby(
            intervals, lambda interval: interval[0] in incoming
        )
        if not is_incoming
    ]
    retained_ranges = arrays_zip(
        _date_array_literal([run[0][0] for run in runs]).alias("start"),
        _date_array_literal([run[-1][1] for run in runs]).alias("stop"),
    )
    retained_spans = spans.select("*", inline(retained_ranges)).selectExpr(
        "code",
        "greatest(valid_from, start) AS valid_from",
        "least(valid_to, stop) AS valid_to",
        "market",
    )
    next_edition = map_from_arrays(
        _date_array_literal(editions),
        _date_array_literal([end for _, end in intervals]),
    )
    new_spans = deduplicate_edition_entries(listing, "market").select(
        "code",
        col("edition").alias("valid_from"),
        next_edition[col("edition")].alias("valid_to"),
        "market",
    )
    return _merge_adjacent_spans(
        retained_spans.where("valid_to IS NULL OR valid_from < valid_to").unionByName(
            new_spans
        )
    )


def join_listing_as_of(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the ``edition`` effective on each bar's date, the code's ``market`` in that edition, and a ``status``."""
    with_edition = join_dates_as_of(
        bars, date_of("datetime"), build_date_index(listing, "edition"), "edition"
    )
    entries = deduplicate_edition_entries(listing, "market").withColumn(
        "listed", lit(True)
    )
    status = (
        when(isnull("edition"), "no_edition")
        .when(isnull("listed"), "unlisted")
        .when(is_eligible("market"), "eligible")
        .otherwise("skipped")
    )
    joined = skew_join(with_edition, entries, ["code", "edition"], "left")
    return joined.select(*bars.columns, "edition", "market", status.alias("status"))


def validate_listing(listing: DataFrame) -> DataFrame:
    """Return one row per listing row and violated rule.

    The rules flag rows that would load twice, load incorrectly, or bypass the excluded market keywords.
    """
    ship_library(listing.sparkSession)
    duplicates = (
        listing.where("code IS NOT NULL")
        .groupBy("edition", "code")
        .agg(F.min("row_id").alias("first_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    # Spark has no built-in Unicode normalisation, so apply a pandas UDF to the distinct markets only.
    normalised = pandas_udf(_normalise_text_series, "string")("market")
    markets = (
        listing.select("market")
        .where(~contains_any("market", EXCLUDED_MARKET_KEYWORDS))
        .distinct()
    )
    markets = markets.withColumn(
        "look_alike",
        contains_any(
            normalised,
            [_normalise_text(keyword) for keyword in EXCLUDED_MARKET_KEYWORDS],
        ),
    )
    joined = skew_join(listing, duplicates, ["edition", "code"], "left")
    joined = skew_join(joined, markets, ["market"], "left")
    rules = {
        "no_code": isnull("code"),
        "odd_code": ~col("code").rlike(r"\A[0-9A-Z]+\z"),
        "repeated_code": expr("row_id > first_id"),
        "no_market": expr("market IS NULL OR market = ''"),
        "near_miss": col("look_alike"),
    }
    return joined.select(
        "row_id",
        explode(violated_rules(rules)).alias("problem"),
        "edition",
        "code",
        "market",
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge each code's contiguous spans that have the same market."""
    window = Window.partitionBy("code").orderBy("valid_from")
    is_continuation = (
        lag(struct(col("valid_to").alias("valid_from"), "market"))
        .over(window)
        .eqNullSafe(struct("valid_from", "market"))
    )
    with_start = spans.withColumn("start", when(~is_continuation, col("valid_from")))
    grouped = with_start.withColumn("start", F.max("start").over(window)).groupBy(
        "code", "start", "market"
    )
    return grouped.agg(max_by("valid_to", "valid_from").alias("valid_to")).select(
        "code",
        col("start").alias("valid_from"),
        "valid_to",
        "market",
        is_eligible("market").alias("eligible"),
    )


def _date_array_literal(dates: list[date | None]) -> Column:
    return lit(dates).cast("array<date>")


def _normalise_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).lower()


def _normalise_text_series(texts: pd.Series) -> pd.Series:
    return texts.map(_normalise_text, na_action="ignore")
