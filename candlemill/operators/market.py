"""Stock performance relative to sectors and the overall market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    max_by,
    row_number,
    struct,
    trunc,
)

from candlemill.functions.numbers import is_non_negative, is_positive
from candlemill.functions.times import date_of
from candlemill.operators.calendar import broadcast_dates
from candlemill.operators.candles import earliest_bar_priority
from candlemill.operators.listing import get_latest_entries
from candlemill.operators.series import (
    compute_close_ratios,
    get_daily_closes,
    compute_plausible_returns,
)

UNKNOWN = "unknown"


def compute_gains_to_date(stocks: DataFrame, recent_bars: DataFrame) -> DataFrame:
    """Compute each daily close's return and its gain up to the code's latest close in ``recent_bars``.

    The gain is null if ``recent_bars`` has no close on or after that date. Equal bucket counts avoid a shuffle.
    """
    latest_closes = (
        get_daily_closes(recent_bars)
        .groupBy("code")
        .agg(
            F.max("trade_date").alias("latest_date"),
            max_by("close", "trade_date").alias("latest_close"),
        )
    )
    return (
        compute_close_ratios(stocks)
        .join(latest_closes.hint("merge"), "code", "left")
        .selectExpr(
            "code",
            "trade_date",
            "close",
            "ratio - 1 AS daily_return",
            "latest_date",
            "if(latest_date >= trade_date, latest_close / close - 1, NULL) AS gain_to_date",
        )
    )


def find_top_daily_movers(stocks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers (``up``) and losers (``down``) for each date.

    Spark also applies the limit before the shuffle, so each task emits only its local top rows.
    """
    moves = (
        compute_close_ratios(stocks)
        .filter("ratio != 1")
        .withColumn("side", expr("if(ratio > 1, 'up', 'down')"))
    )
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        expr("if(ratio > 1, -ratio, ratio)"), "code"
    )
    ranked = moves.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select("trade_date", "side", "place", "code", "close", "ratio")


def compute_sector_indices(stocks: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute an equal-weighted index per sector (base 100), with daily counts of advancers and decliners."""
    returns = compute_plausible_returns(stocks).join(
        get_latest_entries(listing, "sector"), "code", "left"
    )
    by_sector_date = returns.fillna(UNKNOWN, ["sector"]).groupBy("sector", "trade_date")
    breadth = by_sector_date.agg(
        expr("count(*) AS members"),
        expr("count_if(daily_return > 0) AS risers"),
        expr("count_if(daily_return < 0) AS fallers"),
        expr("log1p(avg(daily_return)) AS growth"),
    )
    cumulative_log_return = F.sum("growth").over(
        Window.partitionBy("sector").orderBy("trade_date")
    )
    return breadth.withColumn("index_level", 100 * exp(cumulative_log_return)).drop(
        "growth"
    )


def compute_monthly_turnover(stocks: DataFrame, listing: DataFrame) -> DataFrame:
    """Roll up monthly volume and turnover by market and sector, by market, and overall (``all``)."""
    valid_bars = stocks.filter(is_positive("close") & is_non_negative("volume"))
    daily_bars = valid_bars.groupBy("code", date_of("datetime").alias("day")).agg(
        F.max(struct(earliest_bar_priority(), "volume", "close")).alias("bar")
    )
    # With one row per code and month, the row count equals the distinct code count at every rollup level.
    monthly_totals = daily_bars.groupBy(
        "code", trunc("day", "month").alias("month_start")
    ).agg(
        expr("sum(bar.volume) AS volume"),
        expr("sum(bar.close * bar.volume) AS turnover"),
    )
    enriched = monthly_totals.join(
        get_latest_entries(listing, "market", "sector"), "code", "left"
    )
    levels = ["month_start", "market", "sector"]
    totals = (
        enriched.fillna(UNKNOWN, ["market", "sector"])
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'sector' WHEN 1 THEN 'market' ELSE 'all' END AS scope"
            ),
            count("*").alias("codes"),
            F.sum("volume").alias("volume"),
            F.sum("turnover").alias("turnover"),
        )
    )
    return totals.select(
        "month_start", "scope", "market", "sector", "codes", "volume", "turnover"
    )


def compute_betas(stocks: DataFrame, min_returns: int = 30) -> DataFrame:
    """Regress each code's daily returns on the equal-weighted market return for the same dates."""
    returns = compute_plausible_returns(stocks)
    market_returns = returns.groupBy("trade_date").agg(avg("daily_return").alias("x"))
    paired = returns.withColumnRenamed("daily_return", "y").join(
        broadcast_dates(market_returns), "trade_date"
    )
    moments = paired.groupBy("code").agg(
        expr("count(*) AS return_count"),
        expr("avg(x) AS mean_x"),
        expr("avg(y) AS mean_y"),
        expr("covar_pop(x, y) AS covariance"),
        expr("if(min(x) < max(x), var_pop(x), NULL) AS variance_x"),
        expr("if(min(y) < max(y), var_pop(y), NULL) AS variance_y"),
    )
    return moments.filter(col("return_count") >= min_returns).selectExpr(
        "code",
        "return_count",
        "try_divide(covariance, variance_x) AS beta",
        "mean_y - mean_x * try_divide(covariance, variance_x) AS alpha",
        "try_divide(covariance, sqrt(variance_x * variance_y)) AS correlation",
    )
