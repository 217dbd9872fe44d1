from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlemill.queries import streams
from candlemill.schemas import TICKS, TRADING_DAYS
from candlemill.sources.dataset import read_table
from candlemill.sources.tables import open_table
from candlemill.streaming.halts import alert_on_inactivity, detect_halts
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_dataframe,
    run_sql,
)
from tests.test_streaming import delete_checkpoint_commit

DAYS = [
    (date(2025, 3, day), at(f"2025-03-0{day} 09:00"), at(f"2025-03-0{day} 15:00"))
    for day in (3, 4)
]


def monday_timestamp(time_of_day: str):
    return at(f"2025-03-03 {time_of_day}")


def tick(
    code: str,
    time_of_day: str,
    seq: int = 1,
    price: float = 1.0,
    delay: float = 0,
    day: int = 3,
) -> tuple:
    event_time = at(f"2025-03-0{day} {time_of_day}")
    return code, event_time, seq, price, 100.0, event_time + timedelta(minutes=delay)


def test_halt_detection_handles_out_of_order_ticks(spark, tmp_path):
    (tmp_path / "feed").mkdir()

    def ingest_batch(name: str, *ticks: tuple):
        pq.write_table(
            make_arrow_table(ticks, TICKS), tmp_path / f"feed/{name}.parquet"
        )
        feed = spark.readStream.schema(TICKS).parquet(f"{tmp_path}/feed")
        return detect_halts(
            feed, make_dataframe(spark, DAYS, TRADING_DAYS), f"{tmp_path}/out"
        ).finish()

    one_hour_gap_ticks = [
        tick("A", "10:00"),
        tick("A", "11:00"),
        tick("A", "13:00"),
        tick("A", "15:00:01"),
    ]
    lunch_gap_ticks = [tick("B", "11:45"), tick("B", "13:30:00.000001")]
    all_day_gap_ticks = [
        tick("C", "09:00", 2, 5.0),
        tick("C", "09:00", 1, 9.0),
        tick("C", "15:00", 7, 4.0),
        tick("C", "15:00", 7),
    ]
    late_ticks = [
        tick("C", "09:30", 3, delay=11),
        tick("C", "09:30", 3, 2.0, delay=99),
        tick("C", "09:00", 4, delay=11),
    ]
    expected_halt_b = (
        "B",
        monday_timestamp("11:45"),
        monday_timestamp("13:30:00.000001"),
        1.0,
        1.0,
        0,
    )
    assert_same_rows(
        ingest_batch(
            "first",
            *one_hour_gap_ticks,
            *lunch_gap_ticks,
            *all_day_gap_ticks,
            *late_ticks,
        ),
        [
            expected_halt_b,
            ("C", monday_timestamp("09:00"), monday_timestamp("15:00"), 5.0, 1.0, 1),
        ],
    )
    very_late_tick = tick("C", "14:00", 6, delay=5000)
    split_halts = [
        (monday_timestamp("09:00"), monday_timestamp("11:00"), 5.0, 3.0),
        (monday_timestamp("11:00"), monday_timestamp("15:00"), 3.0, 1.0),
    ]
    updated_halts = ingest_batch(
        "second", tick("C", "11:00", 5, 3.0, delay=10), very_late_tick, late_ticks[0]
    )
    assert_same_rows(
        updated_halts, [expected_halt_b, *(("C", *halt, 1) for halt in split_halts)]
    )
    assert_same_rows(
        open_table(spark, f"{tmp_path}/out/late").read(), [*late_ticks, very_late_tick]
    )
    assert (
        ingest_batch("next day", tick("C", "14:00", day=4)).inputFiles()
        == updated_halts.inputFiles()
    )


def test_inactivity_alerts_on_arrival_ordered_feed_survive_restarts_and_evict_state(
    spark, sample, tmp_path, stop_before_publishing
):
    ticks = pq.read_table(f"{sample}/ticks.parquet").sort_by("received_at")
    (tmp_path / "feed").mkdir()

    def write_feed_part(part: int) -> None:
        pq.write_table(
            ticks[part * len(ticks) // 3 : (part + 1) * len(ticks) // 3],
            tmp_path / f"feed/{part}.parquet",
        )

    def start_stream():
        feed = spark.readStream.schema(TICKS).parquet(f"{tmp_path}/feed")
        return alert_on_inactivity(
            feed, read_table(spark, sample, "trading_days"), f"{tmp_path}/out"
        )

    write_feed_part(0)
    initial_alert_count = start_stream().finish().count()
    write_feed_part(1)
    stop_before_publishing("silences", after=1)
    with pytest.raises(StreamingQueryException, match="stopped before publishing"):
        start_stream().finish()
    start_stream().finish()
    delete_checkpoint_commit(tmp_path / "out", 3)
    write_feed_part(2)

    job = start_stream()
    expected = run_sql(sample, streams.STREAM_SILENCE_ALERTS_SQL)
    assert_same_rows(job.finish(), expected)
    assert 0 < initial_alert_count < len(expected)
    assert job.query.lastProgress.stateOperators[0].numRowsTotal <= 2 * len(
        ticks["code"].unique()
    )
