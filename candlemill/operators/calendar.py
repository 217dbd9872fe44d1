"""Date indexes and as-of joins for sets of dates, such as trading days or listing editions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    date_sub,
    explode,
    get,
    inline,
    least,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
)


def broadcast_dates(dates: DataFrame) -> DataFrame:
    """Broadcast a table with at most one row per date, so at most 366 rows per year regardless of market size."""
    return broadcast(dates)


def build_date_index(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Return the distinct dates in ``date_col`` with a 1-based ``day_no``, ``previous_day`` and ``next_day``."""
    dates = (
        df.select(date_col)
        .distinct()
        .agg(sort_array(collect_list(date_col)).alias("dates"))
    )
    index_entries = transform(
        "dates",
        lambda date, index: struct(
            date.alias(date_col),
            (index + 1).alias("day_no"),
            get("dates", index - 1).alias("previous_day"),
            get("dates", index + 1).alias("next_day"),
        ),
    )
    return dates.select(inline(index_entries))


def join_dates_as_of(
    df: DataFrame, as_of: Column, date_index: DataFrame, date_col: str = "trade_date"
) -> DataFrame:
    """Add the latest date in ``date_index`` on or before ``as_of``, with its ``day_no``.

    Rows before the first date get a null date and a ``day_no`` of 0. Each date is exploded into the
    calendar days on which it is effective, which turns the as-of join into an equi-join.
    """
    effective_days = sequence(date_col, coalesce(date_sub("next_day", 1), date_col))
    lookup = date_index.select(
        explode(effective_days).alias("_day"), date_col, "day_no"
    )
    max_date = date_index.agg(F.max(date_col)).scalar()
    # With a date join key, the lookup would allocate a whole memory page. Spark stores integer keys compactly.
    lookup = lookup.withColumn("_day", unix_date("_day"))
    joined = df.withColumn("_day", unix_date(least(as_of, max_date))).join(
        broadcast_dates(lookup), "_day", "left"
    )
    return joined.drop("_day").fillna(0, ["day_no"])
