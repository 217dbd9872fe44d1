"""Exact prefix, length and positional filtering for set similarity joins (Xiao, Wang, Lin and Yu, WWW 2008).

Shingles are ordered by ascending frequency. The overlap of two sets is bounded by the number of shingles remaining in
each from their first shared shingle onward. Each set is therefore indexed only by its *prefix*: the rare shingles at
which enough remain to reach the threshold. Pages that share only boilerplate have their unique content in the prefix,
so they never become a candidate pair.

Input rows have a ``node`` and the ``root`` of its connected component. Pairs within a component are ignored.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    size,
    struct,
)

from candlemill.llm.frames import store
from candlemill.operators.skew import skew_join


def prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a prefix index from ``shingles`` arrays: ``shingle``, ``node``, set ``size`` and ``room``.

    ``room`` is the maximum size of a matching set. Any two nodes in different components whose Jaccard similarity
    reaches ``threshold`` have entries for a shared shingle where each ``size`` is at most the other's ``room``.
    """
    members = sets.select("node", "root", size("shingles").alias("size"), "shingles")
    members = members.select(
        "node", "root", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = members.groupBy("shingle").agg(
        count("*").alias("holders"), expr("min(root) < max(root) AS crossing")
    )
    cross_component_shingles = store(
        shingle_stats.filter("crossing").drop("crossing"), "shingles"
    )
    remaining = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    entries = (
        members.drop("root")
        .join(cross_component_shingles, "shingle")
        .withColumn("left", remaining)
    )
    max_size_expr = f"left * {threshold.numerator + threshold.denominator} DIV {threshold.numerator} - size AS room"
    in_prefix = (
        col("left") * threshold.denominator
        >= col("size").cast("long") * threshold.numerator
    )
    entries = store(
        entries.filter(in_prefix).selectExpr("shingle", "node", "size", max_size_expr),
        "prefixes",
    )
    size_bounds = entries.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.max("room").alias("roomiest")
    )
    candidates = skew_join(entries, size_bounds, ["shingle"]).filter(
        "smallest <= room AND size <= roomiest"
    )
    return candidates.select(*entries.columns)


def around_hubs(entries: DataFrame) -> DataFrame:
    """Group each shingle's hub with size-compatible nodes from other components as ``cell``, ``node`` and ``host``.

    The hub is the entry with the most slack (``room - size``).
    """
    hub = F.max(
        struct(expr("room - size AS spare"), "node", "root", "size", "room")
    ).alias("hub")
    paired = skew_join(entries, entries.groupBy("shingle").agg(hub), ["shingle"])
    compatible = paired.filter(
        "root != hub.root AND size <= hub.room AND hub.size <= room"
    )
    members = compatible.selectExpr(
        "hub.node AS cell", "explode(array(node, hub.node)) AS node"
    ).distinct()
    return members.selectExpr("*", "node = cell AS host")


def assign_cells_by_largest_component(df: DataFrame, *group_cols: str) -> DataFrame:
    """Assign cells so that all nodes in a group that are not yet connected are compared.

    Returns ``cell``, ``node``, ``root`` and ``host``. A group's cell is the root of its largest component, and nodes
    outside that component are hosts. Groups with a single component produce no rows.
    """
    components_by_group = df.groupBy(*group_cols, "root").count().groupBy(*group_cols)
    group_cells = components_by_group.agg(
        expr("max(struct(count, root)).root AS cell"), count("*").alias("parts")
    ).filter("parts > 1")
    return (
        skew_join(df, group_cells, group_cols)
        .selectExpr("cell", "node", "root", "root != cell AS host")
        .distinct()
    )
