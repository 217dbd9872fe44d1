"""Bar import and export for legacy stores, which keep timestamps as strings in the host's time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    col,
    concat,
    convert_timezone,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    median,
    split,
    struct,
    when,
)

from candlemill.conventions import EXCHANGE_ZONE
from candlemill.functions.numbers import is_positive, to_double_columns, to_double
from candlemill.functions.times import date_of, format_datetime, parse_datetime
from candlemill.schemas import PRICE_COLUMNS, OHLCV_COLUMNS

MIN_COMMON_DATES = 5

# IANA names missing from Java's available zone IDs, mapped to their canonical zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def to_text_bars(stocks: DataFrame) -> DataFrame:
    """Convert bars to the seven-column legacy schema, with ``datetime`` as a string."""
    return stocks.select(
        "code",
        format_datetime("datetime").alias("datetime"),
        *to_double_columns(*OHLCV_COLUMNS),
    )


def with_exchange_time(legacy: DataFrame, tz: str = EXCHANGE_ZONE) -> DataFrame:
    """Add a ``status`` (``ok``, ``bad_time`` or ``bad_zone``) and, if ``ok``, the ``exchange_time``.

    Ambiguous or nonexistent local times, such as at a DST transition, use the offset from before the transition.
    """
    zones = legacy.sparkSession.range(1, numPartitions=1).select(
        explode(_iana_zone_map()).alias("host_zone", "zone")
    )
    parsed = legacy.withColumn("local_time", parse_datetime("datetime"))
    # Safe to broadcast: the time zone database has only about 600 names.
    joined = parsed.join(broadcast(zones), "host_zone", "left")
    status = (
        when(isnull("local_time"), "bad_time")
        .when(isnull("zone"), "bad_zone")
        .otherwise("ok")
    )
    exchange_time = convert_timezone(col("zone"), lit(tz), "local_time")
    return joined.select(
        *legacy.columns, status.alias("status"), exchange_time.alias("exchange_time")
    )


def pair_by_day(stocks: DataFrame, legacy: DataFrame) -> DataFrame:
    """Full-join ``stored`` and ``older`` bars on code and date, adding ``common_dates`` and ``ratio`` per code.

    ``ratio`` is the median ratio of legacy to stored closes, or 1 if too few dates overlap for a reliable estimate.
    """
    paired = _deduplicate_daily_bars(stocks, "stored").join(
        _deduplicate_daily_bars(legacy, "older"), ["code", "trade_date"], "full"
    )
    ratio = expr("older.close / stored.close")
    code_window = Window.partitionBy("code")
    overlap_count = count(ratio).over(code_window)
    adjustment_factor = when(
        overlap_count >= MIN_COMMON_DATES, median(ratio).over(code_window)
    ).otherwise(1.0)
    return paired.withColumns(
        {"common_dates": overlap_count, "ratio": adjustment_factor}
    )


def splice_histories(paired: DataFrame) -> DataFrame:
    """Select the stored bar for each row of :func:`pair_by_day`, falling back to the ratio-adjusted legacy bar."""
    coalesced = paired.selectExpr(
        "code",
        "coalesce(stored, older) AS bar",
        "nvl2(stored, 'stocks', 'legacy') AS source",
        "nvl2(stored, 1D, ratio) AS level_factor",
    )
    prices = (f"bar.{name} / level_factor AS {name}" for name in PRICE_COLUMNS)
    volume = "bar.volume * level_factor AS volume"
    return coalesced.selectExpr(
        "code", "bar.datetime", *prices, volume, "source", "level_factor"
    )


def find_unadjusted_codes(paired: DataFrame) -> DataFrame:
    """Return legacy codes with too little overlap for a :func:`pair_by_day` ratio, with their ``common_dates``."""
    insufficient_overlap = isnotnull("older") & (col("common_dates") < MIN_COMMON_DATES)
    return paired.filter(insufficient_overlap).select("code", "common_dates").distinct()


def _deduplicate_daily_bars(bars: DataFrame, alias: str) -> DataFrame:
    """Keep the earliest bar with a valid close per code and date, breaking ties by ascending values, nulls last."""
    other_columns = [name for name in OHLCV_COLUMNS if name != "close"]
    tiebreakers = [
        key
        for name in other_columns
        for key in (
            to_double(name).isNull().alias(f"no_{name}"),
            *to_double_columns(name),
        )
    ]
    by_day = bars.filter(is_positive("close")).groupBy(
        "code", date_of("datetime").alias("trade_date")
    )
    return by_day.agg(F.min(struct("datetime", "close", *tiebreakers)).alias(alias))


def _iana_zone_map() -> Column:
    """Map each IANA name to a zone Spark supports. Spark alone would also accept IDs such as ``JST`` or ``+09``."""
    java_zone_ids = split(
        btrim(expr("reflect('java.time.ZoneId', 'getAvailableZoneIds')"), lit("[]")),
        ", ",
    )
    names = F.filter(
        java_zone_ids,
        lambda name: ~name.startswith("SystemV/") & ~name.isin(*_ZONE_ALIASES),
    )
    alias_names = lit(list(_ZONE_ALIASES))
    alias_zones = lit(list(_ZONE_ALIASES.values()))
    return map_from_arrays(concat(names, alias_names), concat(names, alias_zones))
