"""Tests that jobs using a large table in two ways scan it only once."""

from candlemill.queries.charts import lookup_price_history, project_prices
from candlemill.queries.checks import reconcile_trades_with_bars
from tests.support import get_executed_plan, settings


def test_price_history_lookup_scans_bars_once(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            get_executed_plan(lookup_price_history(spark, sample)).count(
                "stocks.parquet"
            )
            == 1
        )


def test_linear_fit_and_residuals_use_one_scan_and_no_join(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(project_prices(spark, sample))
    assert plan.count("stocks.parquet") == 1 and "Join" not in plan


def test_reconciliation_does_not_rescan_ticks_after_aggregation(spark, sample):
    files = reconcile_trades_with_bars(spark, sample).inputFiles()
    assert any("stocks.parquet" in file for file in files) and not any(
        "ticks.parquet" in file for file in files
    )
