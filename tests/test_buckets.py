from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from candlemill.cli import main
from candlemill.conventions import DateRange
from candlemill.operators.series import get_daily_closes
from candlemill.queries.loads import bucketed_gains_to_date
from candlemill.schemas import BARS
from candlemill.sources.buckets import ensure_bucketed_table
from candlemill.sources.tables import ensure_bar_table
from tests.support import (
    assert_same_rows,
    bar,
    make_dataframe,
    get_executed_plan,
    collect_rows,
    settings,
)

ROWS = [
    bar(f"{i % 30:04d}", datetime(2024, 1, 1, 9) + timedelta(i * 7 % 100), i + 1)
    for i in range(300)
]
INCOMING_BARS = [
    bar(code, datetime(2024, 1, 1, 15) + timedelta(day), 0.5)
    for code in ("0007", "NEW")
    for day in range(60)
]
RETENTION_PERIOD = DateRange(date(2024, 1, 11), date(2024, 3, 31))


def create_bucketed_table(spark, path: Path, num_buckets: int | None):
    return ensure_bucketed_table(spark, f"bars_{uuid4().hex}", str(path), num_buckets)


def count_shuffled_rows(spark, action) -> int:
    """Run ``action`` and return the number of shuffle records written, according to Spark's stage metrics."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    assert stage_ids
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def assert_one_sorted_file_per_bucket(path: Path, num_buckets: int) -> None:
    rows_per_file = [collect_rows(pq.read_table(file)) for file in path.glob("part-*")]
    assert len(rows_per_file) == num_buckets and all(
        rows == sorted(rows, key=lambda row: row[:2]) for rows in rows_per_file
    )


def reference_upsert(
    existing: list[tuple], incoming: list[tuple], retention: DateRange
) -> list[tuple]:
    incoming_keys = {(code, timestamp.date()) for code, timestamp, *_ in incoming}
    rows = [
        row for row in existing if (row[0], row[1].date()) not in incoming_keys
    ] + incoming
    return [row for row in rows if retention.start <= row[1].date() <= retention.end]


def test_window_and_join_on_bucket_key_avoid_shuffle(spark, sample):
    plan = get_executed_plan(bucketed_gains_to_date(spark, sample))
    assert "Window" in plan and "SortMergeJoin" in plan and "Exchange" not in plan


def test_append_writes_sorted_files_readable_from_new_catalog_entry(spark, tmp_path):
    table = create_bucketed_table(spark, tmp_path, 4).append(
        make_dataframe(spark, ROWS, BARS).repartition(3)
    )
    assert_one_sorted_file_per_bucket(tmp_path, 4)
    table.append(make_dataframe(spark, ROWS[:50], BARS))

    reopened_df = create_bucketed_table(spark, tmp_path, None).read()
    assert_same_rows(reopened_df, ROWS + ROWS[:50])
    plan = get_executed_plan(get_daily_closes(reopened_df.filter("code = '0007'")))
    assert "SelectedBucketsCount: 1 out of 4" in plan and "Exchange" not in plan


def test_ensure_bucketed_table_validates_location_and_bucket_count(spark, tmp_path):
    table = create_bucketed_table(spark, tmp_path / "in buckets", 4)
    assert ensure_bucketed_table(spark, table.name, f"{tmp_path}/in buckets") == table
    with pytest.raises(FileExistsError, match="exists already"):
        ensure_bucketed_table(spark, table.name, f"{tmp_path}/elsewhere", 4)
    with pytest.raises(ValueError, match="has 4 buckets"):
        create_bucketed_table(spark, tmp_path / "in buckets", 8)
    with pytest.raises(ValueError, match="number of buckets"):
        create_bucketed_table(spark, tmp_path / "new", None)
    make_dataframe(spark, ROWS, BARS).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(FileExistsError):
        create_bucketed_table(spark, tmp_path / "plain", 4)


def test_skewed_key_is_written_and_read_by_multiple_tasks(spark, tmp_path):
    rng = Random(0)
    rows = ROWS + [
        bar("HOT", ROWS[i % 100][1], 1 + rng.random()) for i in range(20_000)
    ]
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB"}):
        table = create_bucketed_table(spark, tmp_path, 4).append(
            make_dataframe(spark, rows, BARS).repartition(8)
        )
    assert len(list(tmp_path.glob("part-*"))) > 6
    shuffled_closes = get_daily_closes(table.read(max_bucket_bytes=10_000))
    assert "Exchange" in get_executed_plan(shuffled_closes)
    assert_same_rows(shuffled_closes, get_daily_closes(table.read()))


def test_merge_shuffles_only_incoming_bars_and_preserves_source_table(spark, tmp_path):
    table = (
        create_bucketed_table(spark, tmp_path / "old", 4)
        .append(make_dataframe(spark, ROWS * 5, BARS))
        .append(make_dataframe(spark, ROWS, BARS))
    )
    target = create_bucketed_table(spark, tmp_path / "new", 4)
    incoming = make_dataframe(spark, INCOMING_BARS, BARS)
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: table.merge_into(target, incoming, RETENTION_PERIOD)
        )
        <= 2 * len(INCOMING_BARS)
    )
    expected = reference_upsert(ROWS * 6, INCOMING_BARS, RETENTION_PERIOD)
    assert_same_rows(target.read(), expected)
    assert_same_rows(
        target.read().filter("code = 'NEW'"),
        [row for row in expected if row[0] == "NEW"],
    )
    assert_one_sorted_file_per_bucket(tmp_path / "new", 4)
    assert_same_rows(table.read(), ROWS * 6)
    for nonempty_table in (target, table):
        with pytest.raises(FileExistsError, match="holds bars already"):
            table.merge_into(nonempty_table, incoming)


def test_compaction_shuffles_only_when_bucket_count_changes(spark, tmp_path):
    table = (
        create_bucketed_table(spark, tmp_path / "old", 4)
        .append(make_dataframe(spark, ROWS, BARS))
        .append(make_dataframe(spark, ROWS, BARS))
    )
    for num_buckets, expected_shuffled_rows in ((4, 0), (2, 2 * len(ROWS))):
        target = create_bucketed_table(spark, tmp_path / str(num_buckets), num_buckets)
        assert (
            count_shuffled_rows(spark, partial(table.compact_into, target))
            == expected_shuffled_rows
        )
        assert_same_rows(target.read(), ROWS * 2)
        assert_one_sorted_file_per_bucket(tmp_path / str(num_buckets), num_buckets)


def test_merge_splits_skewed_key_across_tasks(spark, tmp_path):
    rng = Random(0)
    rows = ROWS + [
        bar("0007", ROWS[i % 100][1], rng.randrange(10**6)) for i in range(40_000)
    ]
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB"}):
        table = create_bucketed_table(spark, tmp_path / "old", 4).append(
            make_dataframe(spark, rows, BARS).repartition(8)
        )
        merged = table.merge_into(
            create_bucketed_table(spark, tmp_path / "new", 4),
            make_dataframe(spark, INCOMING_BARS, BARS),
            RETENTION_PERIOD,
            10_000,
        )
    assert len(list(tmp_path.glob("new/part-*"))) > 4
    assert_same_rows(
        merged.read(), reference_upsert(rows, INCOMING_BARS, RETENTION_PERIOD)
    )


def test_bucket_command_copies_table_and_rejects_rerun(spark, tmp_path, capsys):
    ensure_bar_table(spark, f"{tmp_path}/stocks").append(
        make_dataframe(spark, ROWS, BARS)
    )
    command = [
        "bucket",
        "--table",
        f"{tmp_path}/stocks",
        "--out",
        f"{tmp_path}/copy",
        "--buckets",
        "2",
    ]
    main(command)
    assert "300 bars in 2 buckets" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(command)
    assert_same_rows(spark.table("bucketed_stocks"), ROWS)
