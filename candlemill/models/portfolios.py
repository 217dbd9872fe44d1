"""Backtest of trend-following portfolios, rebalanced at each listing snapshot (``edition``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lead,
    product,
    regr_slope,
    row_number,
    spark_partition_id,
    when,
)

from candlemill.operators.calendar import (
    broadcast_dates,
    build_date_index,
    join_dates_as_of,
)
from candlemill.operators.listing import to_universe
from candlemill.operators.series import (
    MAX_PLAUSIBLE_RETURN,
    compute_close_ratios,
    date_ordered_window,
)
from candlemill.sources.files import materialize


def backtest_trend_portfolios(
    stocks: DataFrame, listing: DataFrame, num_portfolios: int = 5, closes: int = 60
) -> DataFrame:
    """Return ``holdings``, ``mean_gain`` and compounded ``wealth`` per edition and ``portfolio``.

    To avoid look-ahead bias, a code is included only if it is eligible in that edition and has a close on that date.
    Its trend score is the slope of its last ``closes`` closing prices divided by their mean. Portfolios are numbered
    from the weakest trend to the strongest and held until the next edition.
    """
    editions_df = materialize(build_date_index(listing, "edition"), "editions")
    bars_df = _assign_editions(compute_close_ratios(stocks), editions_df, closes)
    is_scored = expr(
        f"bool_or(trade_date = edition) AND count_if(is_known) = {closes} AS is_scored"
    )
    aggregated_df = bars_df.groupBy("edition", "code").agg(
        _trend_score_agg(), _compound_return_agg(), is_scored
    )
    scored_df = aggregated_df.filter("is_scored").drop("is_scored")
    eligible_df = to_universe(listing).select("edition", "code").distinct()
    # Materialize because ranking scans its input twice, first to sample the range partition boundaries.
    holdings_df = materialize(
        scored_df.join(eligible_df, ["edition", "code"], "left_semi"), "held"
    )

    portfolio = expr(f"int(({num_portfolios} * rank - 1) DIV members + 1) AS portfolio")
    groups = _rank_within_edition(holdings_df).groupBy("edition", portfolio)
    wealth = product(1 + col("mean_gain")).over(
        Window.partitionBy("portfolio").orderBy("edition")
    )
    return groups.agg(
        count("*").alias("holdings"), avg("gain").alias("mean_gain")
    ).withColumn("wealth", wealth)


def _assign_editions(
    series_df: DataFrame, editions_df: DataFrame, closes: int
) -> DataFrame:
    """Join each row to every ``edition`` it contributes to, except the last, which opens no positions.

    A row's return belongs to the latest edition before its date, and its close to each later edition whose lookback
    of ``closes`` rows includes it. These editions are numbered consecutively, so the series needs no shuffle.
    ``is_known`` is true unless the row is dated after the edition; null dates sort first.
    """
    dated_df = join_dates_as_of(
        series_df,
        coalesce("trade_date", expr("DATE '0001-01-01'")),
        editions_df,
        "edition",
    )
    unbounded_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_index = expr("if(trade_date = edition, day_no - 1, day_no)")
    last_index = coalesce(
        lead("day_no", closes - 1).over(date_ordered_window()),
        F.max("day_no").over(unbounded_window),
    )
    spans_df = dated_df.withColumns({"first_no": first_index, "last_no": last_index})
    exploded_df = spans_df.selectExpr(
        *series_df.columns, "explode(sequence(first_no, last_no)) AS day_no"
    )
    rebalance_dates_df = editions_df.filter("next_day IS NOT NULL").select(
        "day_no", "edition"
    )
    joined_df = exploded_df.join(broadcast_dates(rebalance_dates_df), "day_no")
    return joined_df.withColumn(
        "is_known", expr("trade_date IS NULL OR trade_date <= edition")
    )


def _trend_score_agg() -> Column:
    """Build an aggregate for the slope of the closes up to the edition date, divided by their mean."""
    close = when(col("is_known"), col("close"))
    return F.round(
        regr_slope(close, datediff("trade_date", "edition")) / avg(close), 9
    ).alias("score")


def _compound_return_agg() -> Column:
    """Build an aggregate that compounds the plausible returns after the edition date, or gives 0 if there are none."""
    is_holding_return = ~col("is_known") & (
        F.abs(col("ratio") - 1) <= MAX_PLAUSIBLE_RETURN
    )
    return (product(when(is_holding_return, col("ratio")).otherwise(1.0)) - 1).alias(
        "gain"
    )


def _rank_within_edition(holdings_df: DataFrame) -> DataFrame:
    """Add each code's ``rank`` and edition size (``members``), range partitioning to avoid a single-task sort."""
    partitioned_df = holdings_df.repartitionByRange(
        "edition", "score", "code"
    ).withColumn("part", spark_partition_id())
    partitioned_df = materialize(partitioned_df, "ranges")
    partition_sizes_df = partitioned_df.groupBy("edition", "part").count()
    offsets_df = partition_sizes_df.selectExpr(
        "edition",
        "part",
        "sum(count) OVER (PARTITION BY edition ORDER BY part) - count AS before",
        "sum(count) OVER (PARTITION BY edition) AS members",
    )
    local_rank = row_number().over(
        Window.partitionBy("edition", "part").orderBy("score", "code")
    )
    return partitioned_df.join(offsets_df, ["edition", "part"]).withColumn(
        "rank", col("before") + local_rank
    )
