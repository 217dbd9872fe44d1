"""PCA whitening of embeddings: project onto the leading principal components and scale each to unit variance.

Executors sum the vectors in a first pass and the outer products of the centred vectors in a second, so a large mean
causes no loss of precision. Only the mean and the covariance are collected to the driver, and only the projection is
broadcast. Their sizes depend on the vector dimension, not on the row count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size, struct, when

from candlemill.functions.columns import with_pushdown_barrier
from candlemill.functions.numbers import elementwise_sum
from candlemill.llm.batches import SLICE_ROWS, Batches, lists, map_batches, numbers
from candlemill.llm.eigen import leading_eigenpairs
from candlemill.llm.frames import store, with_struct_fields
from candlemill.llm.vectors import as_matrix, is_complete
from candlemill.session import ship_library

# Eigenvalues below this fraction of the largest are rounding error and must not be scaled to unit variance.
_VARIANCE_TOLERANCE = 1e-13
_MATRIX_ROW_SCHEMA = pa.schema({"row": pa.int64(), "cells": pa.list_(pa.float64())})


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets (Chan, Golub and LeVeque, 1979), so a growing corpus is read only once."""
        dim = max(len(self.mean), len(other.mean))
        count = self.count + other.count
        means = [np.pad(part.mean, (0, dim - len(part.mean))) for part in (self, other)]
        scatter = sum(
            part.count * np.pad(part.covariance, (0, dim - len(part.mean)))
            for part in (self, other)
        )
        weight = other.count / max(count, 1)
        delta = means[1] - means[0]
        return Moments(
            count,
            means[0] + weight * delta,
            scatter / max(count, 1) + weight * (1 - weight) * np.outer(delta, delta),
        )


@dataclass(frozen=True)
class WhiteningModel:
    """The mean of ``count`` vectors, their principal components as unit columns, and the variances, descending."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: pa.ListArray) -> pa.ListArray:
        whitened = (
            (as_matrix(vectors, len(self.mean)) - self.mean)
            @ self.components
            / np.sqrt(self.variances)
        )
        return lists(whitened.ravel(), np.full(len(vectors), len(self.variances)))


def centred_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of the non-null, finite vectors in ``column``, zero-padded to the length of the longest."""
    vectors = df.select(col(column).alias("vector")).filter(is_complete("vector"))
    count, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    if not dim:
        return Moments(count, np.zeros(0), np.zeros((0, 0)))
    mean = (
        _sum_over_blocks(vectors, dim, lambda block: block.sum(axis=0, keepdims=True))[
            0
        ]
        / count
    )

    def compute_scatter_matrix(block: np.ndarray) -> np.ndarray:
        block -= mean
        return block.T @ block

    return Moments(
        count, mean, _sum_over_blocks(vectors, dim, compute_scatter_matrix) / count
    )


def fit_whitening(
    df: DataFrame, components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit up to ``components`` leading principal components on all vectors in ``column``.

    Vectors that are null or contain a null or non-finite element are ignored; duplicates are counted each time.
    Zero-variance directions are dropped, so an empty table or a single vector yields no components. Repeated
    eigenvalues get an orthonormal basis of their eigenspace. Each component's largest element is positive.
    """
    return fit_whitening_from_moments(centred_moments(df, column), components)


def fit_whitening_from_moments(moments: Moments, components: int) -> WhiteningModel:
    """Fit the same model as :func:`fit_whitening` from precomputed moments."""
    if components < 1:
        raise ValueError(f"components must be at least 1, not {components}")
    variances, eigenvectors = leading_eigenpairs(moments.covariance, components)
    # Even identical vectors differ from their computed mean by its rounding error.
    noise_floor = _VARIANCE_TOLERANCE * (
        variances.max(initial=0) + _VARIANCE_TOLERANCE * (moments.mean @ moments.mean)
    )
    above_noise = variances > noise_floor
    return WhiteningModel(
        moments.count,
        moments.mean,
        eigenvectors[:, above_noise],
        variances[above_noise],
        moments.covariance.trace(),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add the array column ``whitened``: the centred vector projected onto each component, in standard deviations.

    The result is null if the vector is null or contains a null or non-finite element. Vectors are zero-padded or
    truncated to the model's dimension. Each row is projected independently.
    """
    ship_library(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def project(vectors: pa.Array) -> pa.Array:
        with np.errstate(invalid="ignore"):
            return broadcast_model.value.project(vectors)

    whitened = when(is_complete(column), arrow_udf(project, "array<double>")(column))
    return with_struct_fields(
        df, with_pushdown_barrier(struct(whitened.alias("whitened")))
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 for empty input.

    On the training data this validates the fit; on other data it measures drift.
    """
    whitened = store(
        whiten(df.select(column), model, column).select("whitened"), "whitened"
    )
    covariance = centred_moments(whitened, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _sum_over_blocks(
    vectors: DataFrame, dim: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the matrices ``block_fn`` returns for blocks of vectors. Partial sums are merged by row in a shuffle."""

    def sum_partition(batches: Batches) -> Batches:
        total = 0
        for batch in batches:
            for offset in range(0, len(batch), SLICE_ROWS):
                total += block_fn(
                    as_matrix(batch["vector"][offset : offset + SLICE_ROWS], dim)
                )
        if np.ndim(total):
            cells = lists(total.ravel(), np.full(len(total), dim))
            yield pa.record_batch(
                [np.arange(len(total)), cells], schema=_MATRIX_ROW_SCHEMA
            )

    sums = (
        map_batches(vectors, sum_partition, _MATRIX_ROW_SCHEMA)
        .groupBy("row")
        .agg(elementwise_sum("cells").alias("cells"))
    )
    return np.stack(numbers(sums.toArrow().sort_by("row")["cells"]))
