"""Correlation, clustering and similarity queries across stocks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from candlemill.conventions import DateRange
from candlemill.models.correlation import (
    closest_peers,
    comoving_groups,
    pair_correlations,
)
from candlemill.models.factor import compute_market_factor
from candlemill.models.minimum_risk import compute_min_variance_weights
from candlemill.models.neighbours import find_similar_stocks
from candlemill.models.shapes import cluster_shapes, compute_monthly_shapes
from candlemill.models.stretches import (
    MatchConfig,
    find_pattern,
    find_similar_subsequences,
)
from candlemill.queries import sql
from candlemill.queries.common import (
    CHART_DATE,
    read_listed_universe,
    resolve_output_folder,
)
from candlemill.sources.dataset import read_table
from candlemill.sources.files import save

# A price pattern that falls to the same low twice and then recovers.
DOUBLE_BOTTOM = (10, 8, 6, 4, 2, 0, 1, 3, 4, 5, 5, 4, 3, 1, 0, 2, 4, 6, 8, 10)


def industry_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations within each industry."""
    return pair_correlations(
        read_table(spark, data_dir, "stocks"), read_table(spark, data_dir, "listing")
    )


INDUSTRY_PAIR_CORRELATIONS_SQL = f"""
WITH members AS (SELECT code, industry, trade_date, r FROM {sql.RETURNS} JOIN {sql.LATEST_ENTRIES} USING (code))
SELECT a.code AS code_a, b.code AS code_b, industry, count(*) AS shared_dates,
    if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM members a JOIN members b USING (industry, trade_date) WHERE a.code < b.code
GROUP BY 1, 2, 3 HAVING count(*) >= 60
"""


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's top five industry peers by return correlation."""
    return closest_peers(
        read_table(spark, data_dir, "stocks"), read_table(spark, data_dir, "listing")
    )


TOP_CORRELATED_PEERS_SQL = f"""
WITH pairs AS (SELECT * FROM ({INDUSTRY_PAIR_CORRELATIONS_SQL}) WHERE correlation IS NOT NULL)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY round(correlation, 9) DESC, peer)::INT AS place,
    peer, shared_dates, correlation
FROM (SELECT *, unnest([code_a, code_b]) AS code, unnest([code_b, code_a]) AS peer FROM pairs) QUALIFY place <= 5
"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks by the connected components of each industry's return correlation graph."""
    return comoving_groups(
        read_table(spark, data_dir, "stocks"), read_table(spark, data_dir, "listing")
    )


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE links AS (SELECT code_a, code_b FROM ({INDUSTRY_PAIR_CORRELATIONS_SQL}) WHERE correlation >= 0.5),
both_ways AS (SELECT code_a, code_b FROM links UNION ALL SELECT code_b, code_a FROM links),
reach(code, reached) AS (
    SELECT DISTINCT code, code FROM stocks
    UNION SELECT code, code_b FROM reach JOIN both_ways ON reached = code_a)
SELECT code, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY code
"""


def leading_market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loading on the first principal component of returns."""
    return compute_market_factor(read_table(spark, data_dir, "stocks"))


def cluster_price_shapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Group stocks into eight clusters by price shape over ``year`` and write the centroids to ``centres``."""
    clustering = cluster_shapes(
        compute_monthly_shapes(read_table(spark, data_dir, "stocks"), year)
    )
    save(clustering.centres, f"{resolve_output_folder(spark, out_dir)}/centres")
    return clustering.members


def approx_similar_stocks(
    spark: SparkSession, data_dir: str, as_of: date = CHART_DATE
) -> DataFrame:
    """Find each stock's five approximate nearest neighbours market-wide, using the last 365 days of returns."""
    return find_similar_stocks(
        read_table(spark, data_dir, "stocks"), _trailing_year(as_of)
    ).neighbours


def similar_past_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stock's last 20 closes to the three nearest past subsequences in its industry, with their outcomes."""
    return find_similar_subsequences(
        read_table(spark, data_dir, "stocks"), read_table(spark, data_dir, "listing")
    )


def chart_pattern_matches(
    spark: SparkSession,
    data_dir: str,
    pattern: Sequence[float] = DOUBLE_BOTTOM,
    as_of: date = CHART_DATE,
) -> DataFrame:
    """Return the 20 stocks with the closest historical match to ``pattern``, with match dates and outcomes."""
    match_config = MatchConfig(length=len(pattern), matches=20)
    return find_pattern(
        read_table(spark, data_dir, "stocks"),
        pattern,
        as_of + timedelta(1),
        match_config,
    )


def minimum_risk_portfolio(
    spark: SparkSession, data_dir: str, as_of: date = CHART_DATE
) -> DataFrame:
    """Compute the long-only minimum-variance portfolio of eligible stocks over the last 365 days."""
    stocks = read_table(spark, data_dir, "stocks")
    universe = read_listed_universe(spark, data_dir)
    return compute_min_variance_weights(stocks, universe, _trailing_year(as_of))


def _trailing_year(as_of: date) -> DateRange:
    return DateRange(as_of - timedelta(days=364), as_of)
