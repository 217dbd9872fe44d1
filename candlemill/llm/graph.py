"""Helpers for both near-duplicate searches: bounded-size tiles for pairwise comparison, and connected components."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, when

from candlemill.llm.batches import Batches, map_batches, numbers
from candlemill.llm.frames import store
from candlemill.operators.components import connected_components
from candlemill.operators.skew import skew_join

EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})
EDGES_PER_TASK = 1_000_000


def replicate_to_tiles(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Replicate the members of each ``cell`` so that every ``host`` shares a tile with every other member of its cell.

    ``block_fraction`` is the fraction of a block that one row occupies. A cell's rows are hash-partitioned by ``node``
    into as many blocks as they need, with hosts in the lowest-numbered blocks. Tile ``(cell, low, high)`` contains
    blocks ``low`` and ``high``, and exists only if at least one is a host block. A small cell is a single tile.
    """
    host_blocks, non_host_blocks = (
        ceil(F.sum(when(col("host") == is_host, block_fraction))).cast("int")
        for is_host in (True, False)
    )
    block_counts = members.groupBy("cell").agg(
        host_blocks.alias("host_blocks"), non_host_blocks.alias("guest_blocks")
    )
    block_counts = block_counts.filter("host_blocks > 0").selectExpr(
        "*", "greatest(host_blocks, guest_blocks) AS blocks"
    )
    block_assignments = skew_join(members, block_counts, ["cell"]).selectExpr(
        "*", "int(pmod(xxhash64(node), if(host, host_blocks, blocks))) AS block"
    )
    replicated = block_assignments.selectExpr(
        "*",
        "explode(sequence(0, if(block < host_blocks, blocks, host_blocks) - 1)) AS partner",
    )
    tile_exprs = "least(block, partner) AS low", "greatest(block, partner) AS high"
    return replicated.selectExpr(*members.columns, "block", *tile_exprs)


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the smallest node in each one's connected component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = endpoint_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return nodes, nodes[parents]


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` in ``edges`` with the ``root`` of its connected component.

    Each task first contracts its own partition of the edges to star graphs, which saves passes over the full graph.
    """
    edges = store(edges, "links")
    partitioned_edges = edges.repartition(
        max(math.ceil(edges.count() / links_per_task), 1)
    )
    return connected_components(
        map_batches(partitioned_edges, _contract_edges, EDGE_SCHEMA)
    )


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each ``node`` to ``df``. A node missing from ``roots`` is its own root."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Update ``roots`` with new ``edges``. Only the components they connect are recomputed, each as a single node."""
    for _ in EDGE_SCHEMA.names:
        edges = with_roots(edges.toDF("node", "other"), roots).select("other", "root")
    cross_component_edges = store(
        edges.toDF(*EDGE_SCHEMA.names).filter("node != root"), "bridges"
    )
    if cross_component_edges.isEmpty():
        return roots
    merged_roots = find_connected_components(cross_component_edges)
    remapped = skew_join(roots, merged_roots.toDF("root", "merged"), ["root"], "left")
    return store(
        remapped.selectExpr("node", "coalesce(merged, root) AS root").union(
            merged_roots
        ),
        "roots",
    )


def with_representatives(
    nodes: DataFrame, roots: DataFrame, rank_col: str
) -> DataFrame:
    """Add a ``leader`` column to ``nodes`` with the minimum value of ``rank_col`` in each node's component."""
    nodes_with_roots = with_roots(nodes, roots)
    return skew_join(
        nodes_with_roots,
        nodes_with_roots.groupBy("root").agg(F.min(rank_col).alias("leader")),
        ["root"],
    )


def _contract_edges(batches: Batches) -> Batches:
    edges = pa.Table.from_batches(batches, EDGE_SCHEMA)
    yield pa.record_batch(
        list(find_local_components(numbers(edges["node"]), numbers(edges["root"]))),
        schema=EDGE_SCHEMA,
    )
