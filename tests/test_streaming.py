"""Check that each streaming job matches its batch SQL query despite out-of-order input and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlemill.operators.history import answer_problems
from candlemill.queries import streams
from candlemill.schemas import TICKS
from candlemill.sources.dataset import read_table
from candlemill.sources.json_lines import filter_malformed_lines, parse_lines
from candlemill.sources.tables import ensure_bar_table, open_table
from candlemill.streaming.batches import MicroBatch
from candlemill.streaming.outages import detect_outages
from candlemill.streaming.trades import (
    maintain_daily_bars,
    maintain_quote_board,
    read_ticks_in_seq_range,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_dataframe,
    get_executed_plan,
    run_sql,
    settings,
)

# Maps each job to its source table and its output tables, in publish order.
JOBS = {
    "stream_responses_to_table": ("responses", ["errors", "bars"]),
    "stream_landed_json_upsert": ("response_lines", ["quarantine", "bars"]),
    "stream_provider_outages": ("response_lines", ["failures", "bursts"]),
    "stream_failure_recoveries": ("response_lines", ["successes", "failures"]),
    "stream_trading_halts": ("ticks", ["sessions", "late", "halts"]),
    "stream_daily_bars": ("ticks", ["bars", "seen"]),
    "stream_latest_quotes": ("ticks", ["board"]),
    "stream_price_alerts": ("ticks", ["alerts"]),
    "stream_feed_delays": ("ticks", ["delays"]),
    "stream_trend_refresh": ("stocks", ["projection"]),
}
SIDE_TABLES = {
    "errors": answer_problems,
    "quarantine": lambda lines: filter_malformed_lines(parse_lines(lines)),
}


def delete_checkpoint_commit(out_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between the job's last write and Spark's commit."""
    for commit_file in (out_dir / "checkpoint/commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_failure_at_each_step(
    spark, awkward, tmp_path, stop_before_publishing, name
):
    source, tables = JOBS[name]
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    shutil.copytree(
        awkward, data_dir, ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    (data_dir / f"{source}.parquet").mkdir()
    rows = pq.read_table(f"{awkward}/{source}.parquet")

    def write_input_part(part: int) -> None:
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))),
            data_dir / f"{source}.parquet/{part}.parquet",
        )

    def run_job():
        return getattr(streams, name)(spark, str(data_dir), str(out_dir))

    write_input_part(0)
    run_job()
    write_input_part(1)
    for table in tables:
        stop_before_publishing(table)
        with pytest.raises(
            StreamingQueryException, match=f"stopped before publishing {table}"
        ):
            run_job()
    run_job()
    delete_checkpoint_commit(out_dir, 1)
    write_input_part(2)

    assert_same_rows(
        run_job(), run_sql(awkward, getattr(streams, f"{name.upper()}_SQL"))
    )
    for table in SIDE_TABLES.keys() & tables:
        expected = SIDE_TABLES[table](read_table(spark, awkward, source))
        assert_same_rows(open_table(spark, f"{out_dir}/{table}").read(), expected)


def test_reset_checkpoint_raises_instead_of_skipping_rows(spark, tmp_path):
    table = ensure_bar_table(spark, str(tmp_path))
    table.publish({}, notes=MicroBatch(table.read(), 3).notes)
    assert MicroBatch(table.read(), 4).is_new_to(table) and not MicroBatch(
        table.read(), 3
    ).is_new_to(table)
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        MicroBatch(table.read(), 0).is_new_to(table)


def test_late_arriving_failure_merges_two_bursts(spark, tmp_path):
    schema = "fetched_at timestamp_ntz, raw_line string"
    (tmp_path / "lines").mkdir()

    def ingest_failures(file_stem: str, *failures: tuple[str, str]):
        rows = [
            (at(timestamp), f'{{"symbol": "{symbol}", "error": "busy"}}')
            for timestamp, symbol in failures
        ]
        pq.write_table(
            make_arrow_table(rows, schema), tmp_path / f"lines/{file_stem}.parquet"
        )
        return detect_outages(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/lines"),
            f"{tmp_path}/out",
        ).finish()

    initial_bursts = ingest_failures(
        "first",
        ("2025-03-12 23:54", "A"),
        ("2025-03-13 00:04", "A"),
        ("2025-03-13 00:09:01", "B"),
    )
    assert initial_bursts.count() == 3
    assert_same_rows(
        ingest_failures("late", ("2025-03-12 23:59", "B")),
        [
            ("busy", at("2025-03-12 23:54"), at("2025-03-13 00:04"), 3, 2),
            ("busy", at("2025-03-13 00:09:01"), at("2025-03-13 00:09:01"), 1, 1),
        ],
    )


def test_deduplication_state_is_compacted_and_read_with_range_pushdown(spark, tmp_path):
    def make_tick(seq: int) -> tuple:
        return "A", at("2025-03-04 10:00"), seq, float(seq), 1.0, at("2025-03-04 10:00")

    (tmp_path / "feed").mkdir()
    for batch_index, batch_seqs in enumerate(
        [*([seq] for seq in range(2, 11)), [1, 2, 10]]
    ):
        pq.write_table(
            make_arrow_table(map(make_tick, batch_seqs), TICKS),
            tmp_path / f"feed/{batch_index}.parquet",
        )
    ticks = (
        spark.readStream.schema(TICKS)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/feed")
    )
    bars = maintain_daily_bars(ticks, f"{tmp_path}/out").finish()
    assert_same_rows(bars.select("open", "close", "trades"), [(1.0, 10.0, 10)])

    seen_table = open_table(spark, f"{tmp_path}/out/seen")
    assert (
        seen_table.read().count() == 10
        and len(
            {Path(file_path).parent for file_path in seen_table.read().inputFiles()}
        )
        <= 4
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            read_ticks_in_seq_range(
                seen_table, make_dataframe(spark, [make_tick(9), make_tick(12)], TICKS)
            )
        )
    assert "GreaterThanOrEqual(seq,9), LessThanOrEqual(seq,12)" in plan


def test_running_job_processes_new_ticks(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    ticks = spark.readStream.schema(TICKS).parquet(f"{tmp_path}/feed")
    job = maintain_quote_board(ticks, f"{tmp_path}/out", every="0 seconds")

    def ingest_tick(seq: int, timestamp: str, price: float):
        pq.write_table(
            make_arrow_table(
                [("A", at(timestamp), seq, price, 1.0, at(timestamp))], TICKS
            ),
            tmp_path / "next",
        )
        (tmp_path / "next").rename(tmp_path / f"feed/{seq}.parquet")
        job.query.processAllAvailable()
        return job.result().select("price", "previous_close")

    try:
        assert_same_rows(ingest_tick(2, "2025-03-04 10:00", 12.0), [(12.0, None)])
        assert_same_rows(ingest_tick(1, "2025-03-03 10:00", 10.0), [(12.0, 10.0)])
    finally:
        job.query.stop()
