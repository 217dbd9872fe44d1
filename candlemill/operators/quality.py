"""Data quality checks for stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    sort_array,
    struct,
    when,
)

from candlemill.functions.columns import with_pushdown_barrier
from candlemill.functions.numbers import is_finite, is_positive, to_double_columns
from candlemill.functions.rules import violated_rules
from candlemill.functions.times import date_of
from candlemill.operators.calendar import broadcast_dates
from candlemill.operators.candles import (
    earliest_bar_priority,
    trade_sort_key,
    filter_valid_ticks,
)
from candlemill.operators.series import (
    get_daily_closes,
    expanding_window,
    date_ordered_window,
)
from candlemill.operators.skew import skew_join
from candlemill.schemas import BAR_COLUMNS, OHLCV_COLUMNS
from candlemill.sources.files import materialize

# Maps each rule name to a SQL predicate that is true when a bar violates it.
BAR_RULES = {
    "missing_value": "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL",
    "nonpositive_price": "least(open, high, low, close) <= 0",
    "negative_volume": "volume < 0",
    "high_below_low": "high < low",
    "outside_range": "greatest(open, close) > high OR least(open, close) < low",
    "closed_day": "opens_at IS NULL",
    "unfinished": "datetime > opens_at AND datetime < closes_at",
}


def with_rule_violations(stocks: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Add ``rules``, the names of the rules that each bar violates, or null for a valid bar."""
    trading_hours = broadcast_dates(
        trading_days.select("trade_date", "opens_at", "closes_at")
    )
    with_hours = stocks.withColumn("trade_date", date_of("datetime")).join(
        trading_hours, "trade_date", "left"
    )
    # Replace non-finite values with null so that the rules' comparisons ignore them.
    finite_columns = [
        when(is_finite(name), col(name)).alias(name) for name in OHLCV_COLUMNS
    ]
    bars = with_hours.select(
        struct(*stocks.columns).alias("stored"),
        "datetime",
        "opens_at",
        "closes_at",
        *finite_columns,
    )
    violations = violated_rules(
        {name: expr(predicate) for name, predicate in BAR_RULES.items()}
    )
    return bars.select("stored.*", with_pushdown_barrier(violations).alias("rules"))


def deduplicate_bars(stocks: DataFrame) -> DataFrame:
    """Deduplicate to one bar per code and date, counting total rows (``copies``) and distinct rows (``versions``).

    Prefer a bar with a close, then the earliest, then the one with the highest volume and prices.
    """
    versions = (
        stocks.select("code", "datetime", *to_double_columns(*OHLCV_COLUMNS))
        .groupBy(*BAR_COLUMNS)
        .count()
    )
    priority = struct(
        isnotnull("close"),
        earliest_bar_priority(),
        "volume",
        "close",
        "high",
        "low",
        "open",
        "datetime",
    )
    daily_bars = versions.groupBy("code", date_of("datetime")).agg(
        F.max(priority).alias("bar"),
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
    )
    return daily_bars.select(
        "code", *(f"bar.{name}" for name in BAR_COLUMNS[1:]), "copies", "versions"
    )


def find_discarded_bars(stocks: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the stored rows that differ from the deduplicated bar for their code and date."""
    bar_values = struct("datetime", *to_double_columns(*OHLCV_COLUMNS))
    day = date_of("datetime").alias("day")
    conflicts = deduplicated.filter("versions > 1").select(
        "code", day, bar_values.alias("survivor")
    )
    candidates = skew_join(stocks.select(*BAR_COLUMNS, day), conflicts, ["code", "day"])
    return candidates.filter(bar_values != col("survivor")).select(*BAR_COLUMNS)


def spikes(stocks: DataFrame, window_radius: int = 5, factor: float = 2.0) -> DataFrame:
    """Find closes more than ``factor`` times above or below the centered rolling median (``window_radius`` per side)."""
    window = date_ordered_window()
    window_closes = array(
        *(
            lag("close", offset).over(window)
            for offset in range(-window_radius, window_radius + 1)
        )
    )
    # The median lies between the min and max, so compute it only for the few closes that are far from either.
    candidates = (
        get_daily_closes(stocks)
        .withColumn("around", window_closes)
        .filter(
            f"close > {factor}D * array_min(around) OR close < array_max(around) / {factor}D"
        )
    )
    with_sorted_closes = candidates.withColumn(
        "around", sort_array(array_compact("around"))
    )
    median = expr("(around[(size(around) - 1) DIV 2] + around[size(around) DIV 2]) / 2")
    outliers = with_sorted_closes.withColumn("local_median", median).filter(
        f"close > {factor}D * local_median OR close < local_median / {factor}D"
    )
    return outliers.selectExpr(
        "code", "trade_date", "close", "local_median", "close / local_median AS ratio"
    )


def find_stale_price_runs(stocks: DataFrame, min_closes: int = 5) -> DataFrame:
    """Find runs of at least ``min_closes`` consecutive equal closes, and flag those still ``ongoing``.

    Each run is derived from its last row. Most runs have length 1, so grouping by run would keep
    about as many groups in memory as there are rows.
    """
    window = date_ordered_window()
    with_neighbors = get_daily_closes(stocks).withColumns(
        {
            "place": row_number().over(window),
            "previous": lag("close").over(window),
            "next": lead("close").over(window),
        }
    )
    is_run_start = ~col("previous").eqNullSafe(col("close"))
    run_start, start_row_number = (
        F.max(when(is_run_start, col(name))).over(expanding_window())
        for name in ("trade_date", "place")
    )
    with_runs = with_neighbors.withColumns(
        {"run_start": run_start, "closes": col("place") - start_row_number + 1}
    )
    run_ends = with_runs.filter(
        ~col("next").eqNullSafe(col("close")) & (col("closes") >= min_closes)
    )
    return run_ends.selectExpr(
        "code",
        "run_start",
        "trade_date AS run_end",
        "closes",
        "close",
        "next IS NULL AS ongoing",
    )


def reconcile_closes(
    ticks: DataFrame,
    stocks: DataFrame,
    ratio_bounds: tuple[float, float] = (0.99, 1.01),
) -> DataFrame:
    """Compare each stored close with the day's last trade price, on the dates that both sources cover."""
    trades = filter_valid_ticks(ticks).withColumn("trade_date", date_of("ts"))
    last_prices = trades.groupBy("code", "trade_date").agg(
        F.max(trade_sort_key())["price"].alias("last_price")
    )
    # Materialize so the ticks are scanned once, then filter each side to the other's dates before the join.
    last_prices = materialize(last_prices, "last-prices")
    feed_dates = broadcast_dates(last_prices.select("trade_date").distinct())
    bars = stocks.filter(is_positive("close")).withColumn(
        "trade_date", date_of("datetime")
    )
    bars = bars.join(feed_dates, "trade_date", "left_semi")
    last_prices = last_prices.join(
        broadcast_dates(bars.select("trade_date").distinct()), "trade_date", "left_semi"
    )
    closes = get_daily_closes(bars).withColumnRenamed("close", "stored_close")
    status = (
        when(isnull("stored_close"), "no_bar")
        .when(isnull("last_price"), "no_trades")
        .when(expr("last_price / stored_close").between(*ratio_bounds), "agree")
        .otherwise("differ")
    )
    return last_prices.join(closes, ["code", "trade_date"], "full").withColumn(
        "status", status
    )
