"""Connected components, using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and no task ever holds a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from candlemill.operators.skew import skew_join
from candlemill.sources.files import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` is a two-column list of undirected edges.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = skew_join(edges, _find_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(is_leaf) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
