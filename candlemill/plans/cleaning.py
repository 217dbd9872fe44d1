"""Jobs that write a cleaned copy of the bars and save rejected rows for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from candlemill.operators.legacy import (
    pair_by_day,
    splice_histories,
    find_unadjusted_codes,
    with_exchange_time,
)
from candlemill.operators.quality import (
    find_discarded_bars,
    deduplicate_bars,
    with_rule_violations,
)
from candlemill.operators.splits import doubtful_seams, adjust_for_splits
from candlemill.sources.files import materialize, save
from candlemill.sources.tables import BAR_LAYOUT, ensure_bar_table


def write_deduplicated(stocks: DataFrame, run_dir: str) -> DataFrame:
    """Write and return the ``bars`` table, deduplicated by code and date.

    Duplicates that conflict with the retained row are written to ``discarded``.
    """
    table = ensure_bar_table(
        stocks.sparkSession,
        f"{run_dir}/bars",
        BAR_LAYOUT.plus("copies bigint, versions bigint"),
    )
    deduplicated = table.replace(deduplicate_bars(stocks)).read()
    save(find_discarded_bars(stocks, deduplicated), f"{run_dir}/discarded")
    return deduplicated


def write_validated(
    stocks: DataFrame, trading_days: DataFrame, run_dir: str
) -> DataFrame:
    """Write valid rows to ``bars`` and invalid rows to ``quarantine``, and return one row per rule violation."""
    checked = with_rule_violations(stocks, trading_days)
    ensure_bar_table(stocks.sparkSession, f"{run_dir}/bars").replace(
        checked.filter("rules IS NULL")
    )
    quarantined = save(checked.filter("rules IS NOT NULL"), f"{run_dir}/quarantine")
    return quarantined.select("code", "datetime", explode("rules").alias("rule"))


def write_split_adjusted(stocks: DataFrame, run_dir: str) -> DataFrame:
    """Write and return the ``bars`` table with every history split-adjusted to its current price level.

    Each row keeps its ``split_factor``, so the adjustment can be audited and reversed. Unadjusted
    price jumps are written to ``doubtful_seams``.
    """
    table = ensure_bar_table(
        stocks.sparkSession, f"{run_dir}/bars", BAR_LAYOUT.plus("split_factor double")
    )
    adjusted = table.replace(adjust_for_splits(stocks)).read()
    save(doubtful_seams(adjusted), f"{run_dir}/doubtful_seams")
    return adjusted


def write_spliced_histories(
    legacy: DataFrame, stocks: DataFrame, run_dir: str
) -> DataFrame:
    """Write and return the ``bars`` table: the stored bars plus legacy bars rescaled to the same price level.

    Legacy rows with an invalid timestamp or time zone are written to ``quarantine``. Codes with too few
    overlapping dates to be rescaled are written to ``unlevelled``.
    """
    converted = with_exchange_time(legacy)
    save(
        converted.filter("status != 'ok'").drop("exchange_time"),
        f"{run_dir}/quarantine",
    )
    legacy_bars = converted.filter("status = 'ok'").withColumn(
        "datetime", col("exchange_time")
    )
    paired_days = materialize(pair_by_day(stocks, legacy_bars), "days")
    save(find_unadjusted_codes(paired_days), f"{run_dir}/unlevelled")
    table = ensure_bar_table(
        stocks.sparkSession,
        f"{run_dir}/bars",
        BAR_LAYOUT.plus("source string, level_factor double"),
    )
    return table.replace(splice_histories(paired_days)).read()
