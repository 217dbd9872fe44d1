"""Tests for streaming alerts on overdue symbols. Provider responses and error messages are synthetic."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlemill.schemas import RESPONSE_LINES
from candlemill.streaming.overdue import alert_overdue_symbols
from tests.support import make_arrow_table, assert_same_rows
from tests.test_recoveries import (
    ERROR_RESPONSE,
    SUCCESS_RESPONSE,
    START,
    make_response_line,
)

HOUR = timedelta(hours=1)
PATIENCE, MAX_DELAY = 3 * HOUR, 2 * HOUR


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes any given lines to an input file and starts the job from its last checkpoint."""
    (tmp_path / "lines").mkdir()

    def start_job(*lines: tuple, recovery_timeout: timedelta = PATIENCE):
        if lines:
            pq.write_table(
                make_arrow_table(lines, RESPONSE_LINES),
                tmp_path / f"lines/{lines[0][0]}.parquet",
            )
        input_stream = spark.readStream.schema(RESPONSE_LINES).parquet(
            f"{tmp_path}/lines"
        )
        return alert_overdue_symbols(
            input_stream,
            f"{tmp_path}/out",
            patience=recovery_timeout,
            max_delay=MAX_DELAY,
        )

    return start_job


def test_alerts_wait_for_late_data_and_fire_during_outage(land):
    failures = [
        make_response_line(line_id, symbol, 0, ERROR_RESPONSE)
        for line_id, symbol in enumerate("AABCD")
    ]
    responses = [
        make_response_line(5, "A", 0, SUCCESS_RESPONSE),
        make_response_line(6, "B", 3, SUCCESS_RESPONSE),
        make_response_line(7, "C", 3.001, SUCCESS_RESPONSE),
        (8, START + 99 * HOUR, "junk"),
    ]
    assert_same_rows(land(*failures, *responses).finish(), [])
    outage_job = land(
        make_response_line(9, "D", 1.5, SUCCESS_RESPONSE),
        make_response_line(10, "E", 5.1, ERROR_RESPONSE),
    )
    assert_same_rows(outage_job.finish(), [("A", START, 2), ("C", START, 1)])


def test_alerts_match_brute_force_after_restart_with_bounded_state(
    land, stop_before_publishing
):
    """Calls are skewed toward symbol 0, and each line arrives up to MAX_DELAY late."""
    rng = Random(0)
    symbols = [str(max(rng.randrange(-300, 9), 0)) for _ in range(9000)]
    calls = [(symbol, rng.uniform(0, 100), rng.random() < 0.4) for symbol in symbols]
    calls.sort(key=lambda call: call[1] + rng.uniform(0, MAX_DELAY / HOUR))
    lines = [
        make_response_line(
            line_id, *call[:2], SUCCESS_RESPONSE if call[2] else ERROR_RESPONSE
        )
        for line_id, call in enumerate(calls)
    ]
    successes = defaultdict(list)
    failures = defaultdict(list)
    for (symbol, _, succeeded), (_, timestamp, _) in zip(calls, lines):
        hour = timestamp.replace(minute=0, second=0, microsecond=0)
        (successes[symbol] if succeeded else failures[symbol, hour]).append(timestamp)
    finalized_before = (
        max(timestamp for _, timestamp, _ in lines) - MAX_DELAY - PATIENCE - HOUR
    )
    expected = [
        (symbol, last_failure, len(failure_times))
        for (symbol, hour), failure_times in failures.items()
        for last_failure in [max(failure_times)]
        if hour < finalized_before
        and not any(
            last_failure < timestamp <= last_failure + PATIENCE
            for timestamp in successes[symbol]
        )
    ]

    stop_before_publishing("overdue", after=1)
    with pytest.raises(StreamingQueryException, match="stopped before publishing"):
        land(*lines[:4000]).finish()
    job = land(*lines[4000:])
    assert_same_rows(job.finish(), expected)
    assert len(expected) > 50
    assert (
        sum(operator.numRowsTotal for operator in job.query.lastProgress.stateOperators)
        <= 9 * 2 * 7
    )


def test_fractional_hour_recovery_timeout_is_rejected(land):
    with pytest.raises(ValueError, match="whole number of hours"):
        land(recovery_timeout=timedelta(minutes=90))
