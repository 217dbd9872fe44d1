"""Row-level validation against multiple named rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nullif, split, when


def violated_rules(violations: Mapping[str, Column]) -> Column:
    """Return an array of the rule names whose condition is true, or null if none is. Names must not contain spaces.

    Concatenating and splitting strings supports whole-stage codegen, whereas filtering an array does not.
    """
    names = concat_ws(
        " ", *(when(condition, name) for name, condition in violations.items())
    )
    return split(nullif(names, lit("")), " ")
