"""Numeric predicates and conversions for prices and volumes.

Spark sorts NaN above infinity, so ``x < inf`` excludes both and, unlike ``isnan``, is pushed
down to Parquet.
"""

from math import inf

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl

from candlemill.functions.columns import ColumnOrName, to_column


def to_double(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null, matching the storage format."""
    return nanvl(to_column(value).cast("double"), lit(None))


def to_double_columns(*names: str) -> list[Column]:
    """Apply :func:`to_double` to each column, preserving its name."""
    return [to_double(name).alias(name) for name in names]


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input."""
    column = to_column(value)
    return (column > -inf) & (column < inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check that the value is finite and greater than zero. Returns null for null input."""
    column = to_column(value)
    return (column > 0.0) & (column < inf)


def is_non_negative(value: ColumnOrName) -> Column:
    """Check that the value is finite and at least zero. Returns null for null input."""
    column = to_column(value)
    return (column >= 0.0) & (column < inf)


def elementwise_sum(values: ColumnOrName) -> Column:
    """Sum equal-length arrays of doubles element-wise, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(to_column(values))))
