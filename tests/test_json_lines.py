"""Tests for strict parsing of raw JSON lines. The malformed lines are synthetic."""

import json

from candlemill.schemas import RESPONSE_LINES
from candlemill.sources.json_lines import extract_failed_calls, parse_lines
from tests.support import at, make_dataframe, payload, get_executed_plan

ONE = {"2025-03-14 09:00:00": 10.0}
VALID_LINE = json.dumps({"symbol": "A.T", "payload": payload(ONE), "error": None})


def make_json_line(**overrides) -> str:
    return json.dumps({"symbol": "A.T", "payload": payload(ONE, **overrides)})


EXPECTED_REJECTION_REASONS = {
    VALID_LINE: None,
    f" {VALID_LINE}\r\n": None,
    '{"symbol": ""}': None,
    '{"symbol": "A", "__seal": "x"}': None,
    '{"symbol": "A", "__seal": [{}]}': None,
    '{"error": "", "symbol": "A", "more": {"symbol": 1}}': None,
    make_json_line(open=[None], high=[1], low=[1e3], unit="円"): None,
    "": "not_an_object",
    "null": "not_an_object",
    "7": "not_an_object",
    "<html>": "not_an_object",
    VALID_LINE[:-1]: "not_an_object",
    VALID_LINE[:40]: "not_an_object",
    f"[{VALID_LINE}]": "not_an_object",
    f"{VALID_LINE} x": "not_an_object",
    f"{VALID_LINE}{VALID_LINE}": "not_an_object",
    f"{VALID_LINE},{VALID_LINE}": "not_an_object",
    f"{VALID_LINE}]}}": "not_an_object",
    VALID_LINE.replace('"', "'"): "not_an_object",
    make_json_line(open=[float("nan")]): "not_an_object",
    make_json_line(open=["10"]): "wrong_types",
    make_json_line(open=["NaN"]): "wrong_types",
    make_json_line(open=[""]): "wrong_types",
    make_json_line(open=[True]): "wrong_types",
    make_json_line(open=[[1]]): "wrong_types",
    make_json_line(timestamp=[1.5]): "wrong_types",
    '{"symbol": "A", "payload": []}': "wrong_types",
    '{"symbol": "A", "payload": ""}': "wrong_types",
    "{}": "no_symbol",
    '{"symbol": 1301}': "no_symbol",
    '{"Symbol": "A"}': "no_symbol",
    '{"symbol": "A", "payload": {}}': "missing_array",
    make_json_line(open=[]): "unequal_lengths",
    make_json_line(timestamp=[None]): "null_timestamp",
    '{"symbol": "A", "error": {"code": 1}}': "error_not_text",
}


def lines(spark, raw_lines):
    return make_dataframe(
        spark,
        [(i, at("2025-03-14 16:00:00"), text) for i, text in enumerate(raw_lines)],
        RESPONSE_LINES,
    )


def test_parse_lines_assigns_expected_rejection_reasons(spark):
    assert {
        row.raw_line: row.reason
        for row in parse_lines(lines(spark, EXPECTED_REJECTION_REASONS)).collect()
    } == EXPECTED_REJECTION_REASONS


def test_failed_calls_are_extracted_regardless_of_payload(spark):
    raw_lines = ['{"symbol": "A", "payload": 5, "error": "\\u9280\\n"}']
    raw_lines += ['{"symbol": "B", "error": 5}', '{"error": "x"}', VALID_LINE]
    assert [
        (row.symbol, row.error)
        for row in extract_failed_calls(lines(spark, raw_lines)).collect()
    ] == [("A", "銀\n")]


def test_filter_does_not_reparse_json(spark):
    parsed = parse_lines(lines(spark, [VALID_LINE]).repartition(1)).filter(
        "symbol = 'A.T' AND payload IS NOT NULL"
    )
    assert get_executed_plan(parsed.select("symbol", "payload")).count("from_json") == 1
