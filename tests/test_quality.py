"""Tests for the records that data quality jobs flag, quarantine or discard."""

import re
import unicodedata
from collections import Counter

from candlemill.queries import (
    charts,
    checks,
    conversions,
    fetches,
    listings,
    sql,
    upkeep,
)
from candlemill.sources.dataset import read_table
from candlemill.sources.tables import open_table
from tests.support import assert_same_rows, read_records, run_sql


def test_listing_audit_matches_python_reference(spark, dataset):
    seen, expected = set(), []
    for row in sorted(read_records(dataset, "listing"), key=lambda row: row["row_id"]):
        code, market = row["code"], row["market"] or ""
        normalized = unicodedata.normalize("NFKC", market).lower()
        is_excluded = "ETF・ETN" in market or "PRO Market" in market
        violations = {
            "no_code": code is None,
            "odd_code": code is not None and not re.fullmatch("[0-9A-Z]+", code),
            "repeated_code": code is not None and (row["edition"], code) in seen,
            "no_market": not market,
            "near_miss": not is_excluded
            and ("etf・etn" in normalized or "pro market" in normalized),
        }
        seen.add((row["edition"], code))
        expected += [
            (row["row_id"], rule, row["edition"], code, row["market"])
            for rule in violations
            if violations[rule]
        ]
    assert len({row[1] for row in expected}) == 5
    assert_same_rows(listings.audit_listing(spark, dataset), expected)


def test_requested_code_resolution_matches_python_reference(spark, dataset):
    stored_codes = {row["code"] for row in read_records(dataset, "stocks")}
    requests = {
        row["request_id"]: row["code"]
        for row in read_records(dataset, "chart_requests")
    }
    expected = []
    for raw_code, count in Counter(requests.values()).items():
        normalized = raw_code and unicodedata.normalize("NFKC", raw_code).strip(
            " \t\r\n'\""
        ).upper().removesuffix(".T")
        resolution = (
            (raw_code, "exact")
            if raw_code in stored_codes
            else (
                (normalized, "tidied")
                if normalized in stored_codes
                else (None, "unknown")
            )
        )
        expected.append((raw_code, count, *resolution))
    assert len({row[-1] for row in expected}) == 3
    assert_same_rows(charts.resolve_requested_codes(spark, dataset), expected)


def test_every_bar_is_either_valid_or_quarantined(spark, awkward, tmp_path):
    checks.validate_stored_bars(spark, awkward, str(tmp_path))
    valid_bars = open_table(spark, f"{tmp_path}/bars").read()
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(
        valid_bars.union(quarantine.drop("rules")), read_table(spark, awkward, "stocks")
    )


def test_deduplication_saves_conflicting_duplicates_for_audit(spark, awkward, tmp_path):
    upkeep.deduplicate_stocks(spark, awkward, str(tmp_path))
    expected_sql = f"""
        SELECT stored.* FROM (SELECT stocks AS stored, code, datetime, {sql.OHLCV_NAN_TO_NULL} FROM stocks) AS s
        WHERE NOT EXISTS (
            SELECT 1 FROM ({upkeep.DEDUPLICATE_STOCKS_SQL}) k WHERE k.code = s.code AND k.datetime = s.datetime
            AND [k.open, k.high, k.low, k.close, k.volume]
                IS NOT DISTINCT FROM [s.open, s.high, s.low, s.close, s.volume])
    """
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/discarded"), run_sql(awkward, expected_sql)
    )


def test_malformed_responses_are_quarantined_unchanged(spark, awkward, tmp_path):
    validation_results = fetches.validate_payloads(
        spark, awkward, str(tmp_path)
    ).select("response_id", "verdict")
    malformed = validation_results.filter(
        "verdict NOT IN ('ok', 'empty', 'error', 'no_data')"
    )
    assert malformed.count() > 0
    expected = read_table(spark, awkward, "responses").join(malformed, "response_id")
    assert spark.read.parquet(f"{tmp_path}/quarantine").exceptAll(expected).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == expected.count()


def test_invalid_payloads_are_reported_by_symbol(spark, awkward, tmp_path):
    conversions.unpack_all_responses(spark, awkward, str(tmp_path))
    expected_sql = f"SELECT response_id, symbol FROM responses WHERE payload IS NOT NULL AND ({sql.IS_VALID_PAYLOAD}) IS NOT TRUE"
    reported = spark.read.parquet(f"{tmp_path}/unsound").select("response_id", "symbol")
    assert_same_rows(reported, run_sql(awkward, expected_sql))
