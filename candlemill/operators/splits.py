"""Split adjustment for price histories that mix pre-split and post-split loads.

Bars have no load timestamp, so splits must be detected from the data. There are two signals:

* an *overlap*: duplicate dates with a constant price ratio and the same traded value;
* a *seam*: a persistent price jump by a split ratio between consecutive observations, with a
  persistent inverse change in volume.

A price spike is transient and does not affect volume, and the volume surge after a crash is temporary.
The latest dates can only come from the latest load, so they define the target price level. Jumps that
are not confirmed as splits are left unadjusted and reported by :func:`doubtful_seams`.
"""

from __future__ import annotations

from collections import deque
from math import log, log10
from statistics import median

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)

from candlemill.functions.numbers import is_positive
from candlemill.functions.times import date_of
from candlemill.operators.series import date_ordered_window
from candlemill.operators.skew import skew_join
from candlemill.schemas import PRICE_COLUMNS
from candlemill.session import ship_library
from candlemill.sources.files import materialize

_MIN_OVERLAP_RATIO = 1.1
_MIN_OVERLAP_DAYS = 3
_OVERLAP_TOLERANCE = 0.02
# A jump includes one day's market move, so it needs a larger ratio and a wider tolerance than an overlap.
_MIN_JUMP_RATIO = 1.5
_JUMP_TOLERANCE = 0.06
# For gaps longer than a weekend, the tolerance scales with the square root of time, as volatility does.
_WEEKEND_DAYS = 3
# Observations on each side of a jump used to check that the price is stable, and to average the volume.
_JUMP_PRICE_WINDOW = 3
_JUMP_VOLUME_WINDOW = 60
# Observations that a news-driven volume surge may last. Only a longer-lasting change indicates a split.
_SURGE_WINDOW = 25
_MIN_CANDIDATE_RATIO = 1.2
# A price level expires after this many observations without a matching bar.
_LEVEL_LOOKBACK = 20
# Penalty for assuming a price spike, in log10 units. Equivalent to a market move of about 25%.
_SPIKE_PENALTY = 0.1


def adjust_for_splits(stocks: DataFrame) -> DataFrame:
    """Return every row with prices divided, and volume multiplied, by its ``split_factor``.

    The factor is 1 for rows already at the current price level and for all codes without a split.
    """
    ship_library(stocks.sparkSession)
    bars = _with_date_and_price(stocks)
    split_signals = _filter_codes_with_any(
        _with_split_signals(_find_candidate_days(bars)),
        expr("overlap IS NOT NULL OR seam IS NOT NULL"),
    )
    levels = split_signals.groupBy("code").applyInPandas(
        _infer_split_factors,
        "code string, trade_date date, level double, factors array<double>",
    )
    nearest_factor = "array_min(transform(factors, f -> struct(abs(ln(price / f / level)) AS miss, f AS factor))).factor"
    joined = skew_join(
        bars, materialize(levels, "levels"), ["code", "trade_date"], "left"
    )
    return joined.withColumn(
        "split_factor", expr(f"if(price * level IS NULL, 1D, {nearest_factor})")
    ).selectExpr(
        "code",
        "datetime",
        *(f"{name} / split_factor AS {name}" for name in PRICE_COLUMNS),
        "volume * split_factor AS volume",
        "split_factor",
    )


def doubtful_seams(stocks: DataFrame) -> DataFrame:
    """Return price jumps of 20% or more in ``stocks`` that persist or are too recent to confirm.

    The price falls by ``price_ratio`` from ``last_date`` to ``next_date``, and the volume, excluding any
    initial surge, rises by ``volume_ratio``. For a split, the two ratios are approximately equal.
    """
    jumps = _filter_codes_with_any(
        _aggregate_daily_stats(_with_date_and_price(stocks)), _is_persistent_jump()
    ).select(
        "code",
        col("trade_date").alias("last_date"),
        lead("trade_date").over(date_ordered_window()).alias("next_date"),
        _price_drop_ratio(1).alias("price_ratio"),
        exp(_log_volume_change(_SURGE_WINDOW)).alias("volume_ratio"),
        _is_persistent_jump().alias("jumps"),
    )
    return jumps.where("jumps").drop("jumps")


def _find_candidate_days(bars: DataFrame) -> DataFrame:
    """Return daily stats for the few codes that may have had a split."""
    has_two_levels = expr(
        "least(highest / lowest, volume_ratio)"
    ) > _MIN_OVERLAP_RATIO * (1 - 2 * _OVERLAP_TOLERANCE)
    return _filter_codes_with_any(
        _aggregate_daily_stats(bars), has_two_levels | _is_persistent_jump()
    )


def _with_date_and_price(stocks: DataFrame) -> DataFrame:
    price = coalesce(
        *(when(is_positive(name), col(name)) for name in reversed(PRICE_COLUMNS))
    )
    return stocks.withColumns({"trade_date": date_of("datetime"), "price": price})


def _aggregate_daily_stats(bars: DataFrame) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` price, log volume and volume ratio per code and date."""
    return (
        bars.where("price IS NOT NULL")
        .groupBy("code", "trade_date")
        .agg(
            expr("min(struct(price, volume)) AS low"),
            expr("max(struct(price, volume)) AS high"),
        )
        .selectExpr(
            "code",
            "trade_date",
            "low.price AS lowest",
            "high.price AS highest",
            "ln(nanvl(low.volume, NULL)) AS log_volume",
            "try_divide(low.volume, high.volume) AS volume_ratio",
        )
    )


def _filter_codes_with_any(days: DataFrame, condition: Column) -> DataFrame:
    """Keep all rows of the codes that have at least one row matching ``condition``."""
    flagged = days.withColumn("met", condition).withColumn(
        "met", F.max("met").over(Window.partitionBy("code"))
    )
    return flagged.where("met").drop("met")


def _with_split_signals(days: DataFrame) -> DataFrame:
    """Add the split signals: the ``overlap`` ratio within a date and the ``seam`` ratio to the next date."""
    same_day_ratio = _snap_to_split_ratio(
        expr("highest / lowest"), _MIN_OVERLAP_RATIO, lit(_OVERLAP_TOLERANCE), finest=20
    )
    days = days.withColumns({"seam": _jump_split_ratio(), "overlap": same_day_ratio})
    # Once a ratio is confirmed, it also applies to days whose volume is too low or incomplete to confirm it.
    has_same_value = F.abs(expr("volume_ratio / overlap - 1")) < _OVERLAP_TOLERANCE
    supporting_days = count_if(has_same_value).over(
        Window.partitionBy("code", "overlap")
    )
    has_seam = count("seam").over(Window.partitionBy("code")) > 0
    overlap = when(
        supporting_days >= when(has_seam, 1).otherwise(_MIN_OVERLAP_DAYS),
        col("overlap"),
    )
    return days.select(
        "code", "trade_date", "lowest", "highest", overlap.alias("overlap"), "seam"
    )


def _jump_split_ratio() -> Column:
    jump = _price_drop_ratio(1)
    gap_days = datediff(lead("trade_date").over(date_ordered_window()), "trade_date")
    tolerance = _JUMP_TOLERANCE * sqrt(greatest(gap_days / _WEEKEND_DAYS, lit(1.0)))
    ratio = _snap_to_split_ratio(
        greatest(jump, 1 / jump), _MIN_JUMP_RATIO, tolerance, finest=2
    )
    price_persists = try_divide(
        F.log(_price_drop_ratio(_JUMP_PRICE_WINDOW)), F.log(jump)
    ).between(0.75, 1.25)
    volume_matches, volume_persists = (
        try_divide(_log_volume_change(skip_rows), F.log(jump)).between(0.6, 1.4)
        for skip_rows in (0, _SURGE_WINDOW)
    )
    return when(
        price_persists & volume_matches & volume_persists,
        when(jump > 1, ratio).otherwise(1 / ratio),
    )


def _is_persistent_jump() -> Column:
    log_drops = [F.log(_price_drop_ratio(offset)) for offset in (1, _JUMP_PRICE_WINDOW)]
    return greatest(least(*log_drops), -greatest(*log_drops)) >= log(
        _MIN_CANDIDATE_RATIO
    )


def _log_volume_change(skip_rows: int) -> Column:
    """Return the mean log volume after this date, excluding the first ``skip_rows``, minus the trailing mean."""
    trailing_mean = avg("log_volume").over(
        date_ordered_window().rowsBetween(1 - _JUMP_VOLUME_WINDOW, 0)
    )
    return (
        avg("log_volume").over(
            date_ordered_window().rowsBetween(skip_rows + 1, _JUMP_VOLUME_WINDOW)
        )
        - trailing_mean
    )


def _price_drop_ratio(offset: int) -> Column:
    """Return the price ``offset - 1`` rows before this date divided by the price ``offset`` rows after it."""
    return lag("lowest", offset - 1).over(date_ordered_window()) / lead(
        "lowest", offset
    ).over(date_ordered_window())


def _snap_to_split_ratio(
    observed: Column, min_ratio: float, tolerance: Column, finest: int
) -> Column:
    """Round ``observed`` to a plausible split ratio, or return null if none is within ``tolerance``.

    Split ratios get coarser as they grow: 1.25, 2.5, 7, 25. The smallest use a step size of 1 / ``finest``.
    """
    nearest = (
        when(observed < 1.75, rint(observed * finest) / finest)
        .when(observed < 2.75, rint(observed * 2) / 2)
        .when(observed < 10, rint(observed))
        .otherwise(rint(observed / 5) * 5)
    )
    return when(
        (nearest >= min_ratio) & (F.abs(observed / nearest - 1) <= tolerance), nearest
    )


def _infer_split_factors(days: pd.DataFrame) -> pd.DataFrame:
    """Infer each date's adjusted price ``level`` and candidate split ``factors``, latest date first.

    A new factor is introduced only on a split signal, so market moves of any size are preserved.
    """
    days = days.sort_values("trade_date", ascending=False)
    seen_factors = {1.0}
    recent_factors = deque([1.0], maxlen=2 * _LEVEL_LOOKBACK)
    recent_levels = deque([days["lowest"].head(3).median()], maxlen=3)
    levels, factors = [], []
    for day in days.itertuples():
        level = median(recent_levels)
        candidates = sorted(
            factor
            for factor in seen_factors
            if min(recent_factors) <= factor <= max(recent_factors)
        )
        if pd.notna(day.overlap):
            low_factor = _find_nearest_factor(
                day.lowest / level,
                candidates + [factor / day.overlap for factor in candidates],
            )
            high_factor = low_factor * day.overlap
        else:
            candidates += [
                factor * day.seam for factor in candidates if pd.notna(day.seam)
            ]
            low_factor, high_factor = _find_nearest_factor(
                day.lowest / level, candidates
            ), _find_nearest_factor(day.highest / level, candidates)
        seen_factors.update((low_factor, high_factor))
        recent_factors.extend((low_factor, high_factor))
        recent_levels.append(day.lowest / low_factor)
        levels.append(day.lowest / low_factor)
        factors.append(
            sorted(
                factor for factor in seen_factors if low_factor <= factor <= high_factor
            )
        )
    return days[["code", "trade_date"]].assign(level=levels, factors=factors)


def _find_nearest_factor(ratio: float, factors: list[float]) -> float:
    """Return the factor that best fits ``ratio``, allowing for a price spike by a power of ten."""

    def fit_error(factor: float) -> float:
        log_residual = log10(ratio / factor)
        return min(
            abs(log_residual), abs(log_residual - round(log_residual)) + _SPIKE_PENALTY
        )

    return min(factors, key=fit_error)
