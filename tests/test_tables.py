from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, when

from candlemill.conventions import DateRange
from candlemill.schemas import BARS
from candlemill.sources import catalog, files
from candlemill.sources.tables import BAR_LAYOUT, ensure_bar_table, open_table
from tests.support import assert_same_rows, bar, make_dataframe

JANUARY = bar("1301", "2025-01-06 09:00:00", 1)
FEBRUARY = bar("1301", "2025-02-03 09:00:00", 2)


@pytest.fixture
def table(spark, tmp_path):
    bar_table = ensure_bar_table(spark, f"{tmp_path}/my stocks")
    bar_table.append(make_dataframe(spark, [JANUARY, FEBRUARY], BARS))
    return bar_table


def test_new_table_is_empty_with_bar_schema(spark, tmp_path):
    df = ensure_bar_table(spark, str(tmp_path)).read()
    assert df.dtypes == make_dataframe(spark, [], BARS).dtypes
    assert df.count() == 0


def test_ensure_table_is_idempotent_and_append_preserves_files(spark, table):
    existing_files = set(table.read().inputFiles())
    reopened_table = ensure_bar_table(spark, table.path)
    reopened_table.append(
        make_dataframe(spark, [JANUARY, bar("1301", None, None)], BARS)
    )
    assert_same_rows(
        open_table(spark, table.path).read(),
        [JANUARY, JANUARY, FEBRUARY, bar("1301", None, None)],
    )
    assert existing_files < set(reopened_table.read().inputFiles())


def test_upsert_rewrites_only_affected_partitions(spark, table):
    snapshot_df = table.read()
    january_files = table.read(["2025-01-01"]).inputFiles()
    updated_bar = bar("1301", "2025-02-03 09:00:00", 3)
    table.upsert(make_dataframe(spark, [updated_bar], BARS), ["code", "datetime"])
    assert_same_rows(table.read(), [JANUARY, updated_bar])
    assert table.read(["2025-01-01"]).inputFiles() == january_files
    assert_same_rows(snapshot_df, [JANUARY, FEBRUARY])
    table.stage(make_dataframe(spark, [JANUARY], BARS))
    assert_same_rows(spark.read.parquet(*table.unused_folders()), [FEBRUARY])


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn(
                "close", when(col("close") > 1, raise_error("disk full"))
            )
        )
    assert_same_rows(open_table(spark, table.path).read(), [JANUARY, FEBRUARY])


def test_stale_writer_is_rejected(spark, table):
    stale_table = open_table(spark, table.path)
    table.replace(make_dataframe(spark, [JANUARY], BARS))
    with pytest.raises(FileExistsError):
        stale_table.append(make_dataframe(spark, [FEBRUARY], BARS))
    assert_same_rows(open_table(spark, table.path).read(), [JANUARY])


def test_rolling_back_one_write_preserves_other_writes(spark, table):
    staged = table.stage(
        make_dataframe(spark, [JANUARY, bar("1301", "2025-03-03 09:00:00", 3)], BARS)
    )
    table.publish(staged)
    table.append(make_dataframe(spark, [FEBRUARY], BARS))
    table.withdraw(staged)
    assert_same_rows(table.read(), [JANUARY, FEBRUARY, FEBRUARY])
    assert table.partitions == ["2025-01-01", "2025-02-01"]


def test_named_table_updates_are_visible_in_sql(spark, table):
    named_table = ensure_bar_table(spark, table.path, name="stocks")
    assert_same_rows(spark.sql("SELECT * FROM stocks"), [JANUARY, FEBRUARY])
    named_table.append(make_dataframe(spark, [JANUARY], BARS))
    assert_same_rows(
        spark.sql("SELECT * FROM stocks WHERE close = 1"), [JANUARY, JANUARY]
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    for batch_id in range(2):
        table.append(make_dataframe(spark, [FEBRUARY], BARS), {"batch": batch_id})
    january_files = table.read(["2025-01-01"]).inputFiles()
    table.compact(min_writes=3)
    assert_same_rows(table.read(), [JANUARY] + [FEBRUARY] * 3)
    assert len(table.read(["2025-02-01"]).inputFiles()) == 1
    assert table.read(["2025-01-01"]).inputFiles() == january_files
    assert table.note("batch") == 1


def test_read_period_prunes_partitions(table):
    df = table.read_period(DateRange(date(2025, 2, 3), date(2025, 3, 1)))
    assert_same_rows(df, [FEBRUARY])
    assert df.inputFiles() == table.read(["2025-02-01"]).inputFiles()
    assert table.partitions_beyond(DateRange(date(2025, 1, 2), date(2025, 2, 28))) == [
        "2025-01-01"
    ]


def test_catalog_table_supports_sql_reregistration_and_partition_pruning(
    spark, tmp_path
):
    undated_bar = bar("1301", None, None)
    for _ in range(2):
        catalog.ensure_table(spark, "plain_bars", str(tmp_path))
        catalog.append_bars(
            make_dataframe(spark, [JANUARY, FEBRUARY, undated_bar], BARS), "plain_bars"
        )
    catalog.ensure_table(spark, "reopened_bars", str(tmp_path))
    assert_same_rows(
        spark.sql("SELECT * EXCEPT (month) FROM reopened_bars"),
        [JANUARY, FEBRUARY, undated_bar] * 2,
    )

    # Corrupt January's files to verify that reading February prunes the January partition.
    for file in tmp_path.glob("month=2025-01-01/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    february_df = catalog.read_bars(
        spark, "plain_bars", DateRange(date(2025, 2, 2), date(2025, 2, 28))
    )
    assert_same_rows(february_df, [FEBRUARY] * 2)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        catalog.read_bars(spark, "plain_bars").collect()


def test_missing_or_conflicting_paths_are_rejected(spark, table, tmp_path):
    with pytest.raises(ValueError, match="holds a table of"):
        ensure_bar_table(spark, table.path, BAR_LAYOUT.plus("origin string"))
    with pytest.raises(FileNotFoundError):
        open_table(spark, f"{tmp_path}/misspelt")
    files.save(table.read(), f"{tmp_path}/plain")
    with pytest.raises(FileExistsError, match="would not show"):
        ensure_bar_table(spark, f"{tmp_path}/plain")
    with pytest.raises(AnalysisException, match="already exists"):
        files.save(spark.range(1), table.path)


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    shared_folder = files.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path
        for path in files.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=spark_context
    )
    assert files.get_shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
