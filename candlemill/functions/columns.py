"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive select expression so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines the expression into each filter, but Spark never pushes those past a generator.
    """
    return explode(array(expr))
