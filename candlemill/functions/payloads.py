"""Validation of provider payloads, which are structs of six parallel arrays."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import exists, greatest, isnotnull, isnull, least, size, when

from candlemill.functions.columns import ColumnOrName, to_column
from candlemill.schemas import PAYLOAD_ARRAYS

DEFECTS = ("missing_array", "unequal_lengths", "null_timestamp")


def payload_defect(payload: ColumnOrName = "payload") -> Column:
    """Return the first matching entry of :data:`DEFECTS`, or null if the payload is valid or null."""
    payload = to_column(payload)
    arrays = [payload[name] for name in PAYLOAD_ARRAYS]
    sizes = [size(array) for array in arrays]
    defect = (
        when(reduce(or_, map(isnull, arrays)), "missing_array")
        .when(least(*sizes) != greatest(*sizes), "unequal_lengths")
        .when(exists(arrays[0], lambda timestamp: timestamp.isNull()), "null_timestamp")
    )
    return when(payload.isNotNull(), defect)


def is_valid_payload(payload: ColumnOrName = "payload") -> Column:
    """Check that the payload is non-null and can be exploded into bars without padding."""
    return isnotnull(payload) & isnull(payload_defect(payload))
