"""K-means clustering of stocks by shape, the vector of their monthly returns over a year."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    expr,
    get,
    lit,
    transform,
    zip_with,
)

from candlemill.conventions import up_to
from candlemill.operators.series import compute_plausible_returns
from candlemill.sources.files import materialize

_MONTHS = range(1, 13)
_MIN_TASKS = 4
_SHAPES_PER_TASK = 100_000
_MAX_REASSIGNED_FRACTION = 0.005
_MAX_ITERATIONS = 200


class ClusteringResult(NamedTuple):
    members: DataFrame
    centres: DataFrame


def compute_monthly_shapes(stocks: DataFrame, year: int) -> DataFrame:
    """Sum daily returns into a 12-month vector for each code that has a return in every month of ``year``."""
    returns = compute_plausible_returns(
        stocks.filter(up_to("datetime", date(year, 12, 31)))
    ).filter(F.year("trade_date") == year)
    monthly_sums = ", ".join(
        f"sum(daily_return) FILTER (WHERE month = {month})" for month in _MONTHS
    )
    shapes = (
        returns.withColumn("month", F.month("trade_date"))
        .groupBy("code")
        .agg(expr(f"array({monthly_sums}) AS shape"))
    )
    return shapes.filter("forall(shape, total -> total IS NOT NULL)")


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 8, seed: int = 1
) -> ClusteringResult:
    """Cluster the shapes with k-means and compute each code's distance to its cluster centre.

    Clusters are numbered from 1 in order of their smallest code. No cluster is empty, so there are fewer than
    ``num_clusters`` only if there are fewer distinct shapes.
    """
    shapes = materialize(shapes, "shapes")
    row_count, distinct_count = shapes.agg(count("*"), count_distinct("shape")).first()
    num_clusters = min(num_clusters, distinct_count)
    centres = [np.zeros(len(_MONTHS))]
    if num_clusters > 1:
        # K-means samples per partition. Partition by the data alone to get the same result in any environment.
        partitioned = shapes.repartition(
            _MIN_TASKS + row_count // _SHAPES_PER_TASK, "code"
        ).sortWithinPartitions("code")
        features = partitioned.select(array_to_vector("shape").alias("features"))
        centres = (
            KMeans(k=num_clusters, seed=seed, maxIter=100)
            .fit(features)
            .clusterCenters()
        )
    return refine_clusters(shapes, centres, num_clusters)


def refine_clusters(
    shapes: DataFrame, centres: list, num_clusters: int
) -> ClusteringResult:
    """Run Lloyd's algorithm from ``centres`` until no cluster is empty and reassignments are within tolerance."""
    for _ in range(_MAX_ITERATIONS):
        assigned = shapes.withColumn("gaps", _squared_distances(centres))
        assigned = assigned.selectExpr(
            "code", "shape", "array_position(gaps, array_min(gaps)) AS home"
        )
        mean_shape = array(*(avg(get("shape", month - 1)) for month in _MONTHS))
        cluster_stats = assigned.groupBy("home").agg(
            F.min("code").alias("first"),
            count("*").alias("codes"),
            mean_shape.alias("centre"),
        )
        cluster_rows = sorted(cluster_stats.collect(), key=lambda row: row.first)
        centres = [row.centre for row in cluster_rows]

        cluster_id = array_position(
            lit([row.home for row in cluster_rows]).cast("array<bigint>"), col("home")
        )
        with_distances = assigned.withColumns(
            {"cluster": cluster_id.cast("int"), "gaps": _squared_distances(centres)}
        )
        with_distances = with_distances.withColumn("gap", expr("gaps[cluster - 1]"))
        num_reassigned, farthest_shape = with_distances.selectExpr(
            "count_if(gap > array_min(gaps))",
            "max(struct(array_min(gaps), shape)).shape",
        ).first()
        if len(cluster_rows) < num_clusters:
            centres.append(farthest_shape)
        elif num_reassigned <= _MAX_REASSIGNED_FRACTION * sum(
            row.codes for row in cluster_rows
        ):
            return ClusteringResult(
                members=with_distances.selectExpr(
                    "code", "cluster", "sqrt(gap) AS distance"
                ),
                centres=cluster_stats.select(
                    cluster_id.cast("int").alias("cluster"), "codes", "centre"
                ),
            )
    raise ArithmeticError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _squared_distances(centres: list) -> Column:
    centres_array = array(
        *(lit(np.asarray(centre, dtype=float)) for centre in centres)
    ).cast("array<array<double>>")

    def squared_distance(centre: Column) -> Column:
        squared_diffs = zip_with("shape", centre, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(centres_array, squared_distance)
