"""Pairwise return correlations between stocks in the same industry.

To avoid a self-join on daily rows, each stock is packed into one row and each industry is partitioned
into blocks of about ``block_size`` stocks. A task correlates one pair of blocks (a tile) by matrix
multiplication, so a large industry is split into many fixed-size tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    row_number,
    size,
)

from candlemill.operators.components import connected_components
from candlemill.operators.listing import get_latest_entries
from candlemill.operators.series import (
    flatten_series,
    pack_series,
    compute_plausible_returns,
)
from candlemill.operators.skew import skew_join
from candlemill.session import ship_library

BLOCK_SIZE = 512


class _Pairs(NamedTuple):
    """Stock pairs as indices into a tile's sorted ``codes``, with the smaller index in ``first``."""

    codes: pa.ChunkedArray
    first: np.ndarray
    second: np.ndarray
    shared_dates: np.ndarray
    correlation: np.ndarray


def pair_correlations(
    stocks: DataFrame,
    listing: DataFrame,
    min_dates: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the correlation of each stock pair in an industry over their shared dates; null if either is constant.

    The output grows quadratically with industry size, unlike that of :func:`closest_peers`.
    """

    def correlate_tile(tile: pa.Table) -> pa.Table:
        pairs = _correlate(tile, min_dates)
        return pa.table(
            {
                "code_a": pairs.codes.take(pairs.first),
                "code_b": pairs.codes.take(pairs.second),
                "industry": pa.repeat(tile["industry"][0], len(pairs.first)),
                "shared_dates": pairs.shared_dates.astype(np.int64),
                "correlation": pa.array(pairs.correlation, from_pandas=True),
            }
        )

    schema = "code_a string, code_b string, industry string, shared_dates bigint, correlation double"
    return _group_into_tiles(stocks, listing, min_dates, block_size).applyInArrow(
        correlate_tile, schema
    )


def closest_peers(
    stocks: DataFrame,
    listing: DataFrame,
    top_k: int = 5,
    min_dates: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the exact ``top_k`` most correlated industry peers of each code, with their rank in ``place``.

    Correlations are compared to nine decimals, and ties go to the smaller code. Each task emits only its local top k
    per stock, so the full set of pairs is never materialised as rows.
    """

    def select_top_peers(tile: pa.Table) -> pa.Table:
        pairs = _correlate(tile, min_dates)
        valid_idx = np.flatnonzero(~np.isnan(pairs.correlation))
        endpoints = np.array([pairs.first[valid_idx], pairs.second[valid_idx]])
        code_idx = endpoints.ravel()
        peer_idx = endpoints[::-1].ravel()
        pair_idx = np.tile(valid_idx, 2)
        rounded = pairs.correlation[pair_idx].round(9)
        order = np.lexsort((peer_idx, -rounded, code_idx))
        top_idx = order[
            np.arange(len(order)) - code_idx[order].searchsorted(code_idx[order])
            < top_k
        ]
        return pa.table(
            {
                "code": pairs.codes.take(code_idx[top_idx]),
                "peer": pairs.codes.take(peer_idx[top_idx]),
                "shared_dates": pairs.shared_dates[pair_idx[top_idx]].astype(np.int64),
                "correlation": pairs.correlation[pair_idx[top_idx]],
                "rounded": rounded[top_idx],
            }
        )

    schema = "code string, peer string, shared_dates bigint, correlation double, rounded double"
    candidates = _group_into_tiles(stocks, listing, min_dates, block_size).applyInArrow(
        select_top_peers, schema
    )
    rank = (
        row_number()
        .over(Window.partitionBy("code").orderBy(desc("rounded"), "peer"))
        .alias("place")
    )
    return candidates.select("code", rank, "peer", "shared_dates", "correlation").where(
        col("place") <= top_k
    )


def comoving_groups(
    stocks: DataFrame,
    listing: DataFrame,
    threshold: float = 0.5,
    min_dates: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group all stored codes into connected components of same-industry pairs correlated at ``threshold`` or above.

    Each task emits at most one edge per stock, which preserves the connectivity of its full edge set.
    """

    def build_edges(tile: pa.Table) -> pa.Table:
        pairs = _correlate(tile, min_dates)
        is_edge = pairs.correlation >= threshold
        roots = _find_component_roots(
            len(pairs.codes), pairs.first[is_edge], pairs.second[is_edge]
        )
        return pa.table({"code": pairs.codes, "linked": pairs.codes.take(roots)})

    edges = _group_into_tiles(stocks, listing, min_dates, block_size).applyInArrow(
        build_edges, "code string, linked string"
    )
    non_root_members = connected_components(edges).toDF("code", "group_code")
    group_sizes = non_root_members.groupBy("group_code").agg(
        expr("count(*) + 1 AS group_size")
    )
    codes = stocks.select("code").distinct().join(non_root_members, "code", "left")
    assignments = codes.withColumn("group_code", coalesce("group_code", "code"))
    with_sizes = skew_join(assignments, group_sizes, ["group_code"], "left")
    return with_sizes.selectExpr(
        "code", "group_code", "coalesce(group_size, 1) AS group_size"
    )


def _group_into_tiles(
    stocks: DataFrame, listing: DataFrame, min_dates: int, block_size: int
) -> GroupedData:
    ship_library(stocks.sparkSession)
    members = get_latest_entries(listing, "industry").where("industry IS NOT NULL")
    block_counts = members.groupBy("industry").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    packed = pack_series(compute_plausible_returns(stocks), "daily_return").where(
        size("days") >= min_dates
    )
    replicated = packed.join(
        skew_join(members, block_counts, ["industry"]), "code"
    ).selectExpr(
        "*",
        "pmod(xxhash64(code), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS partner",
    )
    tiled = replicated.withColumns(
        {"lower": least("block", "partner"), "upper": greatest("block", "partner")}
    )
    return tiled.drop("blocks", "partner").groupBy("industry", "lower", "upper")


def _correlate(tile: pa.Table, min_dates: int) -> _Pairs:
    tile = tile.sort_by("code")
    rows, days, values = flatten_series(tile)
    dates, columns = np.unique(days, return_inverse=True)
    returns, observed = np.zeros((2, len(tile), len(dates)))
    returns[rows, columns], observed[rows, columns] = values, 1
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("lower", "upper")
    )

    overlap_counts = observed[left] @ observed[right].T
    is_unique_pair = (left[:, None] < right) | (block[left][:, None] != block[right])
    valid_idx = np.nonzero(is_unique_pair & (overlap_counts >= max(min_dates, 1)))
    x_idx = left[valid_idx[0]]
    y_idx = right[valid_idx[1]]
    count = overlap_counts[valid_idx]

    def mean_product(left_matrix: np.ndarray, right_matrix: np.ndarray) -> np.ndarray:
        return (left_matrix[left] @ right_matrix[right].T)[valid_idx] / count

    mean_x = mean_product(returns, observed)
    mean_y = mean_product(observed, returns)
    mean_sq_x = mean_product(returns**2, observed)
    mean_sq_y = mean_product(observed, returns**2)
    variance_x = mean_sq_x - mean_x**2
    variance_y = mean_sq_y - mean_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (mean_product(returns, returns) - mean_x * mean_y) / np.sqrt(
            variance_x * variance_y
        )
    # All-zero series already give NaN. Other near-constant series suffer catastrophic cancellation, so recompute them.
    for pair_idx in np.flatnonzero(
        (variance_x < 1e-4 * mean_sq_x) | (variance_y < 1e-4 * mean_sq_y)
    ):
        pair_rows = [x_idx[pair_idx], y_idx[pair_idx]]
        shared_returns = returns[pair_rows][:, observed[pair_rows].all(axis=0)]
        correlation[pair_idx] = (
            np.corrcoef(shared_returns)[0, 1]
            if np.ptp(shared_returns, axis=1).all()
            else np.nan
        )
    return _Pairs(
        tile["code"],
        np.minimum(x_idx, y_idx),
        np.maximum(x_idx, y_idx),
        count,
        np.clip(correlation, -1, 1),
    )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots
