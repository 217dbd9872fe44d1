"""The provider responses and error messages in these tests are synthetic."""

import json
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq

from candlemill.schemas import RESPONSE_LINES
from candlemill.streaming.recoveries import pair_with_recoveries, track_recoveries
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_dataframe,
    payload,
)

START = at("2025-03-06 23:59:30")
SUCCESS_RESPONSE = {"payload": payload({"2025-03-06 09:00": 1.0})}
ERROR_RESPONSE = {"error": ""}


def make_response_line(line_id: int, symbol: str, hours: float, fields: dict) -> tuple:
    return (
        line_id,
        START + timedelta(hours=hours),
        json.dumps({"symbol": symbol} | fields),
    )


def test_failure_opens_expires_and_is_recovered_by_late_data(spark, tmp_path):
    (tmp_path / "lines").mkdir()

    def ingest(*lines: tuple):
        pq.write_table(
            make_arrow_table(lines, RESPONSE_LINES),
            tmp_path / f"lines/{lines[0][0]}.parquet",
        )
        stream_df = spark.readStream.schema(RESPONSE_LINES).parquet(f"{tmp_path}/lines")
        return (
            track_recoveries(stream_df, f"{tmp_path}/out")
            .finish()
            .select("line_id", "status", "recovery_line_id")
        )

    non_recoveries = [
        make_response_line(3, "A", 0, SUCCESS_RESPONSE),
        make_response_line(4, "A", 1, {"payload": payload({})}),
        make_response_line(5, "A", 1, SUCCESS_RESPONSE | {"error": 5}),
    ]
    initial_df = ingest(
        make_response_line(1, "A", 0, ERROR_RESPONSE),
        make_response_line(2, "B", 0, ERROR_RESPONSE | {"payload": 7}),
        *non_recoveries,
        make_response_line(6, "C", 72, SUCCESS_RESPONSE),
    )
    assert_same_rows(initial_df, [(1, "open", None), (2, "open", None)])
    assert_same_rows(
        ingest(make_response_line(7, "B", 72.001, SUCCESS_RESPONSE)),
        [(1, "expired", None), (2, "expired", None)],
    )
    late_recovery_df = ingest(
        make_response_line(8, "A", 72, SUCCESS_RESPONSE),
        make_response_line(9, "C", 0, ERROR_RESPONSE | SUCCESS_RESPONSE),
    )
    assert_same_rows(
        late_recovery_df,
        [(1, "recovered", 8), (2, "expired", None), (9, "recovered", 6)],
    )
    earlier_recovery_df = ingest(
        make_response_line(11, "A", 0.001, SUCCESS_RESPONSE),
        make_response_line(10, "A", 0.001, SUCCESS_RESPONSE),
        (12, START + timedelta(20), "no answer"),
    )
    assert_same_rows(
        earlier_recovery_df,
        [(1, "recovered", 10), (2, "expired", None), (9, "recovered", 6)],
    )
    assert (
        ingest(make_response_line(13, "A", 1000, SUCCESS_RESPONSE)).inputFiles()
        == earlier_recovery_df.inputFiles()
    )


def test_hot_symbol_avoids_pairwise_join(spark):
    """A pairwise join of these lines would produce 200 million rows."""
    rng = Random(0)
    calls = [
        (line_id, "A", START + timedelta(milliseconds=100 * rng.randrange(30_000)))
        for line_id in range(40_000)
    ]
    failures = calls[::2]
    successes = sorted((ts, line_id) for line_id, _, ts in calls[1::2])
    paired_df = pair_with_recoveries(
        make_dataframe(
            spark, failures, "line_id bigint, symbol string, failed_at timestamp_ntz"
        ),
        make_dataframe(
            spark,
            calls[1::2],
            "line_id bigint, symbol string, fetched_at timestamp_ntz",
        ),
        timedelta(hours=72),
        START,
    )
    expected = []
    success_iter = iter([*successes, (at("9999-01-01"), None)])
    next_success = next(success_iter)
    for line_id, _, ts in sorted(failures, key=lambda call: call[2]):
        while next_success[0] <= ts:
            next_success = next(success_iter)
        expected.append((line_id, next_success[1]))
    assert_same_rows(paired_df.select("line_id", "recovery_line_id"), expected)
