"""Completeness checks for the bar table against the listing and the trading calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from candlemill.conventions import DateRange, up_to
from candlemill.functions.numbers import is_finite, is_positive
from candlemill.functions.text import to_symbol
from candlemill.functions.times import date_of
from candlemill.operators.calendar import (
    broadcast_dates,
    build_date_index,
    join_dates_as_of,
)
from candlemill.operators.series import get_daily_closes, date_ordered_window


def coverage(universe: DataFrame, stocks: DataFrame) -> DataFrame:
    """Classify each expected or stored code as ``current``, ``stale``, ``never_loaded`` or ``not_eligible``."""
    daily_counts = stocks.groupBy("code", date_of("datetime").alias("day")).count()
    stored_stats = daily_counts.groupBy("code").agg(
        F.sum("count").alias("stored_rows"),
        count("*").alias("stored_dates"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    expected_codes = universe.select("code").distinct().withColumn("wanted", lit(True))
    status = (
        when(isnull("wanted"), "not_eligible")
        .when(isnull("last_date"), "never_loaded")
        .when(
            col("last_date") < stocks.agg(date_of(F.max("datetime"))).scalar(), "stale"
        )
        .otherwise("current")
    )
    codes = expected_codes.join(stored_stats, "code", "full").fillna(
        0, ["stored_rows", "stored_dates"]
    )
    return codes.select(
        "code",
        status.alias("status"),
        "stored_rows",
        "stored_dates",
        "first_date",
        "last_date",
    )


def plan_incremental_requests(
    universe: DataFrame, stocks: DataFrame, trading_days: DataFrame, period: DateRange
) -> DataFrame:
    """Return each symbol's range of trading days in ``period`` after its last stored close, if there are any."""
    closes = stocks.filter(is_finite("close") & up_to("datetime", period.end))
    watermarks = closes.groupBy("code").agg(
        date_of(F.max("datetime")).alias("last_stored")
    )
    codes = universe.select("code").distinct().join(watermarks, "code", "left")
    period_days = trading_days.filter(
        col("trade_date").between(period.start, period.end)
    )
    calendar = build_date_index(period_days)
    watermark = coalesce("last_stored", date_sub(lit(period.start), 1))
    start_days = join_dates_as_of(codes, watermark, calendar).selectExpr(
        "code", "last_stored", "day_no + 1 AS day_no"
    )
    return start_days.join(broadcast_dates(calendar), "day_no").select(
        to_symbol("code").alias("symbol"),
        "last_stored",
        col("trade_date").alias("from_date"),
        period_days.agg(F.max("trade_date")).scalar().alias("to_date"),
        (period_days.agg(count("*")).scalar() - col("day_no") + 1)
        .cast("int")
        .alias("wanted_days"),
    )


def gaps(stocks: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find the runs of consecutive trading days without a valid close within each code's history."""
    has_valid_close = F.max(coalesce(is_positive("close"), lit(False)))
    stored_days = stocks.groupBy("code", date_of("datetime").alias("trade_date")).agg(
        has_valid_close.alias("priced")
    )
    window = Window.partitionBy("code").orderBy("day_no")
    indexed_days = stored_days.join(
        broadcast_dates(build_date_index(trading_days)), "trade_date"
    )
    valid_days = indexed_days.withColumn("stored_no", row_number().over(window)).filter(
        "priced"
    )
    intervals = valid_days.select(
        "code",
        lag("next_day").over(window).alias("gap_start"),
        col("previous_day").alias("gap_end"),
        (col("day_no") - lag("day_no").over(window) - 1).alias("missing_days"),
        (col("stored_no") - lag("stored_no").over(window) - 1).alias("days_with_rows"),
    )
    return intervals.filter("missing_days > 0")


def forward_fill_closes(stocks: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return a close for every trading day in each code's history, forward-filling missing values."""
    calendar = broadcast_dates(
        build_date_index(trading_days).select("trade_date", "day_no")
    )
    closes = get_daily_closes(stocks).join(calendar, "trade_date")
    days_to_fill = coalesce(
        lead("day_no").over(date_ordered_window()) - col("day_no") - 1, lit(0)
    )
    filled = closes.withColumn("carried_for", days_to_fill).selectExpr(
        "code",
        "close",
        "day_no",
        "trade_date AS source_date",
        "explode(sequence(0, carried_for)) AS days_stale",
    )
    with_date = filled.withColumn("day_no", expr("day_no + days_stale")).join(
        calendar, "day_no"
    )
    return with_date.select("code", "trade_date", "close", "source_date", "days_stale")
