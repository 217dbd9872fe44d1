"""The market factor: the single common factor that explains the largest share of all returns.

The returns matrix A has one row per stock and one column per date. Rows grow with the market and
stay on the executors; columns are bounded by the calendar. The leading singular vector is therefore
computed over dates, from A^T A, and each stock's loading is its dot product with that vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, inline, lit

from candlemill.functions.numbers import elementwise_sum
from candlemill.operators.series import (
    flatten_series,
    map_series,
    pack_series,
    compute_plausible_returns,
)
from candlemill.session import ship_library
from candlemill.sources.files import materialize

_ROWS_PER_MATMUL = 1024
_TOLERANCE = 1e-10
_LANCZOS_BLOCK_SIZE = 64


def compute_market_factor(stocks: DataFrame) -> DataFrame:
    """Return each code's ``loading`` on the leading factor and the share of all squared returns the factor explains."""
    spark = stocks.sparkSession
    ship_library(spark)
    packed = materialize(
        pack_series(compute_plausible_returns(stocks), "daily_return"), "returns"
    )
    returns = packed.select(inline(arrays_zip("days", "values")).alias("day", "value"))
    daily_sums = returns.groupBy("day").agg(
        expr("sum(value) AS total"), expr("sum(value * value) AS squares")
    )
    days, totals, squares = (
        column.to_numpy() for column in daily_sums.toArrow().sort_by("day").columns
    )
    if not squares.any():
        return spark.createDataFrame(
            [], "code string, loading double, explained_share double"
        )
    eigenvalue, eigenvector = _compute_leading_eigenpair(packed, days, totals)
    weights = (
        eigenvector / np.sqrt(eigenvalue) * (1 if totals @ eigenvector >= 0 else -1)
    )
    loadings = map_series(
        packed, partial(_compute_loading, days, weights), "loading double"
    )
    return loadings.withColumn(
        "explained_share", lit(float(eigenvalue / squares.sum()))
    )


def _compute_leading_eigenpair(
    packed: DataFrame, days: np.ndarray, initial_guess: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue of A^T A and its eigenvector with the block Lanczos method.

    Each iteration multiplies one narrow block by A^T A and adds it to an orthonormal basis. It usually converges
    in a few iterations, and in the worst case is exact once the basis spans all dates.
    """
    basis = products = np.empty((len(days), 0))
    product = np.column_stack(
        [
            initial_guess,
            np.random.default_rng(0).standard_normal(
                (len(days), _LANCZOS_BLOCK_SIZE - 1)
            ),
        ]
    )
    while True:
        block = np.linalg.qr(np.hstack([basis, product])).Q[:, basis.shape[1] :]
        product = _multiply_gram_matrix(packed, days, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        eigenvalue = eigenvalues[-1]
        coeffs = eigenvectors[:, -1]
        if (
            basis.shape[1] == len(days)
            or np.linalg.norm((products - eigenvalue * basis) @ coeffs)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, basis @ coeffs


def _multiply_gram_matrix(
    packed: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply A^T A by ``basis``. Each task computes a partial product, and these are summed by row in a shuffle."""
    broadcast_basis = packed.sparkSession.sparkContext.broadcast(basis)
    partial_products = packed.mapInArrow(
        partial(_compute_partial_gram_product, days, broadcast_basis),
        "row bigint, cells array<double>",
    )
    rows = partial_products.groupBy("row").agg(elementwise_sum("cells").alias("cells"))
    try:
        return np.stack(rows.toArrow().sort_by("row")["cells"].to_numpy())
    finally:
        broadcast_basis.unpersist()


def _compute_partial_gram_product(
    days: np.ndarray, basis: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_product = 0
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_MATMUL):
            rows, entry_days, values = flatten_series(
                batch.slice(offset, _ROWS_PER_MATMUL)
            )
            returns = np.zeros((rows[-1] + 1, len(days)))
            returns[rows, np.searchsorted(days, entry_days)] = values
            partial_product += returns.T @ (returns @ basis.value)
    if np.ndim(partial_product):
        yield pa.record_batch(
            {"row": np.arange(len(days)), "cells": list(partial_product)}
        )


def _compute_loading(
    all_days: np.ndarray, weights: np.ndarray, days: np.ndarray, returns: np.ndarray
) -> dict[str, list]:
    return {"loading": [returns @ weights[np.searchsorted(all_days, days)]]}
