"""Helpers for local (wall-clock) timestamps.

Timestamps are ``timestamp_ntz``. ``date_trunc``, ``date_format`` and ``timestampdiff`` are avoided
because they convert through the session time zone and shift values that fall in its DST gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    from_utc_timestamp,
    rpad,
    timestamp_micros,
    timestamp_millis,
    to_utc_timestamp,
    unix_micros,
    unix_millis,
    when,
    window,
)

from candlemill.conventions import EXCHANGE_ZONE
from candlemill.functions.columns import ColumnOrName, to_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
# Epoch milliseconds of 0001-01-02 and 9999-12-31: instants that have a four-digit year in any time zone.
EPOCH_MS_RANGE = (-62_135_510_400_000, 253_402_214_400_000)
_DATETIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?\z"
)


def epoch_ms_to_local(ms: ColumnOrName, tz: str = EXCHANGE_ZONE) -> Column:
    """Convert epoch milliseconds to a local timestamp in ``tz``. Returns null outside the years 1 to 9999.

    ``from_utc_timestamp`` resolves the time zone once per task, whereas ``convert_timezone`` resolves it
    per row and takes four times as long.
    """
    ms = to_column(ms)
    instant = timestamp_millis(when(ms.between(*EPOCH_MS_RANGE), ms))
    return expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(
        from_utc_timestamp(instant, tz)
    )


def local_to_epoch_ms(timestamp: ColumnOrName, tz: str = EXCHANGE_ZONE) -> Column:
    """Convert a local timestamp in ``tz`` to epoch milliseconds, rounding down."""
    return unix_millis(to_utc_timestamp(as_instant(timestamp), tz))


def as_instant(timestamp: ColumnOrName) -> Column:
    """Interpret a local timestamp as UTC, for APIs that need time-zone-aware timestamps, such as watermarks."""
    return timestamp_micros(
        _whole_units(to_column(timestamp) - expr(_EPOCH), _MICROSECOND)
    )


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return _whole_units(to_column(end) - to_column(start), "INTERVAL '0.001' SECOND")


def format_datetime(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, appending six fractional digits unless all are zero."""
    text = to_column(timestamp).cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def parse_datetime(text: ColumnOrName) -> Column:
    """Parse the output of :func:`format_datetime`. Returns null for other formats and invalid dates."""
    text = to_column(text)
    return when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def date_of(timestamp: ColumnOrName) -> Column:
    return to_column(timestamp).cast("date")


def time_bucket_start(
    timestamp: ColumnOrName, minutes: int = 0, seconds: int = 0
) -> Column:
    """Return the start of the tumbling window containing ``timestamp``. Drops rows with a null timestamp."""
    seconds += 60 * minutes
    if seconds < 1 or (24 * 60 * 60) % seconds:
        raise ValueError(f"slots of {seconds} seconds do not divide a day")
    return window(timestamp, f"{seconds} seconds")["start"]


def _whole_units(interval: Column, unit: str) -> Column:
    return call_function("div", interval, expr(unit))
