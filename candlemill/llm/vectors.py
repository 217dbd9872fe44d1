"""Helpers for array columns that hold one vector per row."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import floor, forall, transform

from candlemill.functions.numbers import is_finite
from candlemill.llm.batches import numbers


def is_complete(vector: Column | str) -> Column:
    """Return whether the vector is non-null and all its elements are finite. The result is never null."""
    return forall(vector, is_finite).eqNullSafe(True)


def quantised(vector: Column | str, scale: int) -> Column:
    """Multiply each element by ``scale`` and floor it to a 64-bit integer, so that sums and products are exact."""
    return transform(vector, lambda x: floor(x.cast("double") * scale))


def as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows of ``dim`` doubles, zero-padding short or null ones and truncating long ones."""
    sizes = numbers(vectors.value_lengths().fill_null(0))
    values = numbers(vectors.flatten())
    if (sizes == dim).all():
        return values.astype(float).reshape(len(vectors), dim)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns = np.arange(len(values)) - (np.cumsum(sizes) - sizes)[rows]
    matrix = np.zeros((len(sizes), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix
