"""Near-duplicate embedding detection using an exact metric range join.

A cosine threshold corresponds to a search radius, ``reach``, between unit vectors. Within each label, some
vectors are sampled as pivots, and a vector's home cell is the Voronoi cell of its nearest pivot. If x is within
``reach`` of a vector in pivot p's cell, then by the triangle inequality p is at most ``2 * reach`` farther from x
than x's own pivot. So x is replicated only to such cells, and each cell is joined independently. Small cells are
bundled into one task, so a vector is shuffled once per bundle however many of its cells it is assigned to.

Pruning effectiveness depends on the data. Clustered vectors are replicated to few cells; uniformly distributed
high-dimensional vectors are replicated to most, and the join degrades to a blocked all-pairs comparison per label.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.llm.batches import lists, numbers
from candlemill.llm.frames import lot, store
from candlemill.llm.graph import (
    replicate_to_tiles,
    find_connected_components,
    find_local_components,
    with_representatives,
)
from candlemill.operators.skew import skew_join
from candlemill.session import ship_library

_ROUTE_SCHEMA = pa.schema(
    {"bundle": pa.int64(), "skipped": pa.int32(), "n_cells": pa.int32()}
)
_CELL_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "home": pa.int64(),
        "cells": pa.list_(pa.int64()),
        "trips": pa.list_(pa.struct(_ROUTE_SCHEMA)),
        "share": pa.float64(),
    }
)
_TILE_RESULT_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)
# Added to the radius during replication, so that rounding error can add a replica but never drop one.
_MARGIN = 1e-6
_VECTORS_PER_BATCH = 512
_BLOCK_COMPONENTS = 1 << 21


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    pivot_rate: float = 0.125,
    block_size: int = 8192,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the connected component's minimum id) and ``kept`` per row.

    Rows of ``vec_id``, ``embedding`` and ``label`` are linked if their labels and dimensions match and their
    double-precision cosine similarity is at least ``threshold``. A row is never linked if its label is null or its
    vector is null, empty, zero or has a null or non-finite element. Duplicate rows count as links to each other.
    Rows with null ids are linked as usual; ``component_id`` is null only if every id in the component is null.

    A label with n distinct vectors gets about ``1 + pivot_rate * sqrt(n)`` pivots, and a task compares blocks of
    ``block_size`` vectors, or fewer if they are high-dimensional. Neither parameter affects the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    ship_library(vectors.sparkSession)
    fingerprinted = _with_fingerprint(vectors)
    nodes = store(_distinct_vectors(fingerprinted), "vectors")
    assignments = store(
        assign_cells(nodes, math.sqrt(2 - 2 * threshold), pivot_rate, block_size),
        "visits",
    )

    members = assignments.select("*", inline("trips")).selectExpr(
        "node",
        "home",
        "share",
        "bundle AS cell",
        "skipped = 0 AS host",
        "slice(cells, skipped + 1, n_cells) AS cells",
    )
    tiles = replicate_to_tiles(members, col("share")).drop("share")
    tiles = tiles.join(nodes.select("node", "embedding", "copies"), "node")
    by_tile = tiles.groupBy("cell", "low", "high")
    matches = store(
        by_tile.applyInArrow(
            lambda tile: _join_tile(tile, threshold),
            from_arrow_schema(_TILE_RESULT_SCHEMA),
        ),
        "found",
    )

    roots = find_connected_components(
        matches.where("node != root").select("node", "root")
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    node_results = with_representatives(
        nodes.join(degrees, "node", "left"), roots, "vec_id"
    ).selectExpr("fingerprint", "leader", "coalesce(links, 0) + copies - 1 AS n_links")
    result = skew_join(
        fingerprinted.select("vec_id", "fingerprint"),
        node_results,
        ["fingerprint"],
        "left",
    )
    result = result.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
    )
    return result.selectExpr("*", "vec_id <=> component_id AS kept")


def assign_cells(
    nodes: DataFrame, reach: float, pivot_rate: float, block_size: int
) -> DataFrame:
    """Return each ``node`` with its ``home`` cell and all its assigned ``cells``, identified by pivot node id.

    The home cell is listed first. ``trips`` groups the cells by ``bundle``, and ``share`` is the fraction of a
    block that the vector occupies. Each bundle holds about one block of vectors, excluding replicas.

    Each ``space`` is split into chunks and its pivots are replicated to every chunk, which avoids a broadcast.
    """
    nodes = nodes.select("node", "space", "embedding", lot("embedding").alias("lot"))
    block_fraction = greatest(
        lit(1 / block_size), F.max(size("embedding")) / _BLOCK_COMPONENTS
    ).alias("share")
    space_stats = nodes.groupBy("space").agg(
        count("*").alias("size"), F.min("lot").alias("least_lot"), block_fraction
    )
    space_stats = space_stats.selectExpr(
        "space",
        "share",
        "size * share AS blocks",
        f"least_lot + {pivot_rate} / sqrt(size) AS pivot_lot",
        f"int(ceil(size / greatest(1 / share, 8 * {pivot_rate} * sqrt(size)))) AS chunks",
    )
    nodes_with_stats = skew_join(nodes, store(space_stats, "spaces"), ["space"])
    chunks = nodes_with_stats.selectExpr(
        "space", "int(pmod(xxhash64(node), chunks)) AS chunk", "node", "embedding"
    )
    pivots = nodes_with_stats.where("lot <= pivot_lot").selectExpr(
        "space AS pivot_space",
        "explode(sequence(0, chunks - 1)) AS pivot_chunk",
        "node AS cell",
        "embedding AS pivot",
        "share",
        "blocks",
    )
    cogrouped = chunks.groupBy("space", "chunk").cogroup(
        pivots.groupBy("pivot_space", "pivot_chunk")
    )
    return cogrouped.applyInArrow(
        partial(_assign_chunk_to_cells, reach + _MARGIN),
        from_arrow_schema(_CELL_ASSIGNMENT_SCHEMA),
    )


def _with_fingerprint(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit ``fingerprint`` of the label and vector, or null for rows that can't be linked."""
    is_valid = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
    fingerprint = "struct(xxhash64(label, embedding) AS one, xxhash64(1, embedding, label) AS other)"
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "struct(label, size(embedding) AS dimensions) AS space",
        f"if(label IS NOT NULL AND {is_valid}, {fingerprint}, NULL) AS fingerprint",
    )


def _distinct_vectors(fingerprinted: DataFrame) -> DataFrame:
    by_fingerprint = fingerprinted.where("fingerprint IS NOT NULL").groupBy(
        "fingerprint", "space"
    )
    nodes = by_fingerprint.agg(
        first("embedding").alias("embedding"),
        F.min("vec_id").alias("vec_id"),
        count("*").alias("copies"),
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _to_scaled_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row exactly by a power of two so squaring can't overflow."""
    vectors = (
        numbers(pc.list_flatten(column)).astype(np.float64).reshape(len(column), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * _cosine_similarities(left, right), 0))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )


def _assign_chunk_to_cells(reach: float, chunk: pa.Table, pivots: pa.Table) -> pa.Table:
    pivots = pivots.sort_by("cell")
    cells = numbers(pivots["cell"])
    centres = _to_scaled_matrix(pivots["pivot"])
    cells_per_bundle = max(int(len(cells) / pivots["blocks"][0].as_py()), 1)
    bundles = cells[np.arange(len(cells)) // cells_per_bundle * cells_per_bundle]
    results = []
    for batch in chunk.to_batches(_VECTORS_PER_BATCH):
        distances = _pairwise_distances(_to_scaled_matrix(batch["embedding"]), centres)
        home_idx = distances.argmin(axis=1)
        min_distances = distances.min(axis=1, keepdims=True)
        is_assigned = distances <= min_distances + 2 * reach
        # Hyperplane pruning: a neighbour in another cell lies beyond the bisector of the two pivots.
        is_assigned &= (
            distances**2 - min_distances**2
            <= 2 * reach * _pairwise_distances(centres[home_idx], centres) + _MARGIN
        )
        # Only one vector of each cross-cell pair needs to be replicated.
        is_assigned &= np.arange(len(cells)) >= home_idx[:, None]
        row_idx, cell_idx = np.nonzero(is_assigned)
        assigned_cells = lists(cells[cell_idx], is_assigned.sum(axis=1))
        routes = _build_routes(row_idx, bundles[cell_idx])
        block_fractions = pa.repeat(pivots["share"][0], len(batch))
        results.append(
            pa.record_batch(
                [
                    batch["node"],
                    cells[home_idx],
                    assigned_cells,
                    routes,
                    block_fractions,
                ],
                schema=_CELL_ASSIGNMENT_SCHEMA,
            )
        )
    return pa.Table.from_batches(results, _CELL_ASSIGNMENT_SCHEMA)


def _build_routes(row_idx: np.ndarray, bundles: np.ndarray) -> pa.ListArray:
    """Run-length encode each row's cell assignments by bundle. ``row_idx`` must be sorted."""
    run_starts = np.flatnonzero(
        np.append(True, (np.diff(row_idx) != 0) | (np.diff(bundles) != 0))
    )
    offsets = run_starts - np.searchsorted(row_idx, row_idx[run_starts])
    routes = pa.record_batch(
        [bundles[run_starts], offsets, np.diff(run_starts, append=len(row_idx))],
        schema=_ROUTE_SCHEMA,
    )
    return lists(routes.to_struct_array(), np.bincount(row_idx[run_starts]))


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's component root and number of linked rows within the tile."""
    node, home, copies = (numbers(tile[name]) for name in ("node", "home", "copies"))
    vectors = _to_scaled_matrix(tile["embedding"])
    # A float32 prefilter, allowing for worst-case rounding error, prunes most pairs. The rest are verified in float64.
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    prefilter_threshold = threshold - (vectors.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )
    degrees = np.zeros(len(node), np.int64)
    roots = np.arange(len(node))
    for left_idx, right_idx in _iter_candidate_blocks(tile):
        is_candidate = (
            unit_vectors[left_idx] @ unit_vectors[right_idx].T >= prefilter_threshold
        )
        left_idx = left_idx[is_candidate.any(axis=1)]
        right_idx = right_idx[is_candidate.any(axis=0)]
        is_match = (
            _cosine_similarities(vectors[left_idx], vectors[right_idx]) >= threshold
        )
        is_match &= (home[left_idx, None] != home[right_idx]) | (
            node[left_idx, None] < node[right_idx]
        )
        degrees[left_idx] += is_match @ copies[right_idx]
        degrees[right_idx] += copies[left_idx] @ is_match
        rows, columns = np.nonzero(
            is_match & (roots[left_idx, None] != roots[right_idx])
        )
        if len(rows):
            old_roots, new_roots = find_local_components(
                roots[left_idx[rows]], roots[right_idx[columns]]
            )
            roots[old_roots] = new_roots
            roots = roots[roots]
    linked_idx = np.flatnonzero(degrees)
    return pa.table(
        [node[linked_idx], node[roots[linked_idx]], degrees[linked_idx]],
        schema=_TILE_RESULT_SCHEMA,
    )


def _iter_candidate_blocks(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row index batches: each cell's home rows in one block against all its rows in the other."""
    home, is_home_bundle, block = (
        numbers(tile[name]) for name in ("home", "host", "block")
    )
    cells = tile["cells"].combine_chunks()
    row_idx = numbers(pc.list_parent_indices(cells))
    cell_ids = numbers(cells.flatten())
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()

    def to_batches(rows: np.ndarray) -> list[np.ndarray]:
        return [
            rows[start : start + _VECTORS_PER_BATCH]
            for start in range(0, len(rows), _VECTORS_PER_BATCH)
        ]

    for cell in np.unique(home[is_home_bundle]):
        cell_rows = row_idx[cell_ids == cell]
        home_rows = cell_rows[home[cell_rows] == cell]
        for left, right in {(low, high), (high, low)}:
            yield from product(
                to_batches(home_rows[block[home_rows] == left]),
                to_batches(cell_rows[block[cell_rows] == right]),
            )
