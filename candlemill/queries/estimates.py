"""Low-cost approximate aggregations with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import sketches
from candlemill.queries.common import resolve_output_folder
from candlemill.sources.dataset import read_table
from candlemill.sources.files import save


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns across the market, per month and overall."""
    return sketches.estimate_return_quantiles(read_table(spark, data_dir, "stocks"))


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper-tail quantiles of trade value for each stock."""
    return sketches.estimate_trade_value_quantiles(read_table(spark, data_dir, "ticks"))


def approx_distinct_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct stock and bar counts alongside row counts, to measure duplication from reruns.

    Only the monthly sketches scan the bars. Yearly and overall estimates are merged from the saved sketches.
    """
    monthly_sketches = sketches.build_monthly_sketches(
        read_table(spark, data_dir, "stocks")
    )
    return sketches.estimate_distinct_counts(
        save(monthly_sketches, f"{resolve_output_folder(spark, out_dir)}/summaries")
    )


def approx_busiest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: codes that account for at least 0.5% of a day's ticks."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "ticks"))
