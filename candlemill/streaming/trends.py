"""Trend projections updated incrementally from a stream of bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add

from candlemill.conventions import DAYS_AHEAD
from candlemill.operators.projection import (
    fit_trends,
    validate_days_ahead,
    evaluate_trend,
)
from candlemill.sources.tables import TableLayout, Table
from candlemill.streaming.batches import StreamJob, upsert_aggregate

_TRENDS_LAYOUT = TableLayout(
    "code string, closes bigint, last_date date, fitted_close double, projected_close double",
    order=("code",),
)


def refresh_trends(
    bars: DataFrame, folder: str, every: str | None = None, days_ahead: int = DAYS_AHEAD
) -> StreamJob:
    """Maintain each code's trend line in ``projection``, evaluated on its last date and ``days_ahead`` days later.

    The state is a few running statistical moments per code, so earlier bars are never reread.
    """
    validate_days_ahead(days_ahead)
    trends = fit_trends(bars).select(
        "code",
        "closes",
        "last_date",
        evaluate_trend("last_date").alias("fitted_close"),
        evaluate_trend(date_add("last_date", days_ahead)).alias("projected_close"),
    )
    return upsert_aggregate(
        trends,
        folder,
        Table(bars.sparkSession, f"{folder}/projection", _TRENDS_LAYOUT),
        ["code"],
        every,
    )
