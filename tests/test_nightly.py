"""Tests for the nightly refresh: incremental processing and late-arriving lines."""

import json
from datetime import date

import pytest

from candlemill import schemas
from candlemill.plans import nightly
from candlemill.sources.tables import ensure_bar_table, open_table
from tests.support import assert_same_rows, at, bar, make_dataframe, payload

JANUARY, FEBRUARY, MARCH = (f"2025-0{month}-05 09:00:00" for month in (1, 2, 3))


def make_response_line(line_id: int, fetched_day: int, closes: dict) -> tuple:
    return (
        line_id,
        at(f"2025-03-{fetched_day} 18:00"),
        json.dumps({"symbol": "A.T", "payload": payload(closes)}),
    )


@pytest.fixture
def table(spark, tmp_path):
    bar_table = ensure_bar_table(spark, f"{tmp_path}/stocks")
    bar_table.append(
        make_dataframe(
            spark,
            [bar("A", timestamp, 1) for timestamp in (JANUARY, FEBRUARY, MARCH)],
            schemas.BARS,
        )
    )
    return bar_table


@pytest.fixture
def night(spark, table, tmp_path, monkeypatch):
    """Provide a function that runs a nightly refresh and returns the parsed line IDs and rewritten month partitions."""
    original_parse = nightly.parse_lines_once
    parser_inputs = []
    monkeypatch.setattr(
        nightly,
        "parse_lines_once",
        lambda lines: parser_inputs.append(lines) or original_parse(lines),
    )

    def run_refresh(lines: list[tuple], day: int) -> tuple[list[int], list[str]]:
        files_before = {
            month: table.read([month]).inputFiles() for month in table.partitions
        }
        nightly.refresh_nightly(
            table,
            make_dataframe(spark, lines, schemas.RESPONSE_LINES),
            str(tmp_path),
            date(2025, 3, day),
        )
        rewritten_partitions = [
            month
            for month, files in files_before.items()
            if table.read([month]).inputFiles() != files
        ]
        return (
            sorted(row.line_id for row in parser_inputs[-1].collect()),
            rewritten_partitions,
        )

    return run_refresh


def test_refresh_parses_only_new_lines_and_rewrites_only_changed_partitions(
    spark, table, night, tmp_path
):
    # The second line is deliberately malformed, and the third is fetched after the first run date.
    lines = [
        make_response_line(1, 11, {JANUARY: 1.0, FEBRUARY: 1.0, MARCH: 2.0}),
        (3, at(MARCH), "{"),
        make_response_line(2, 12, {MARCH: 3.0}),
    ]
    assert night(lines, 11) == ([1, 3], ["2025-03-01"])
    assert night(lines, 11) == ([], [])
    assert night(lines, 12) == ([2], ["2025-03-01"])
    assert_same_rows(
        table.read(), [bar("A", JANUARY, 1), bar("A", FEBRUARY, 1), bar("A", MARCH, 3)]
    )
    assert open_table(spark, f"{tmp_path}/quarantine").read().count() == 1


def test_late_arriving_line_is_applied_without_overwriting_newer_bars(table, night):
    future_timestamp = "2025-03-13 09:00:00"
    lines = [make_response_line(5, 12, {MARCH: 5.0, future_timestamp: 6.0})]
    night(lines, 12)
    lines.append(make_response_line(6, 10, {FEBRUARY: 4.0, MARCH: 4.0}))
    assert night(lines, 13)[0] == [6]
    assert_same_rows(table.read().select("close"), [(1.0,), (4.0,), (5.0,), (6.0,)])
    lines.append(make_response_line(1, 11, {FEBRUARY: 7.0}))
    assert night(lines, 13) == ([1, 5, 6], ["2025-02-01"])
    assert_same_rows(table.read().select("close"), [(1.0,), (7.0,), (5.0,), (6.0,)])
