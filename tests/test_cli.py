from datetime import date

import pytest

from candlemill.cli import main
from candlemill.sources.tables import open_table
from tests.support import assert_same_rows, at, bar, payload, write_dataset
from tests.workbook_files import build_listing_workbook


def test_load_chart_and_nightly_commands_end_to_end(spark, tmp_path, capsys):
    history = payload(
        {
            "2023-03-13 09:00:00": 1.0,
            "2025-03-13 09:00:00": 10.0,
            "2025-03-14 09:00:00": 12.0,
        }
    )
    data_dir = write_dataset(
        tmp_path / "data",
        {"responses": [(1, "1301.T", at("2025-03-14 16:00:00"), history, None)]},
    )
    (tmp_path / "list.xlsx").write_bytes(build_listing_workbook([(1301, "Prime")]))
    table_args = ["--table", f"{tmp_path}/stocks", "--as-of", "2025-03-14"]

    source_args = [
        "--workbooks",
        f"{tmp_path}/list.xlsx",
        "--replay",
        f"{data_dir}/responses.parquet",
    ]
    main(["load", *table_args, *source_args, "--years", "1", "--zone", "UTC"])
    expected_bars = [
        bar("1301", "2025-03-13 00:00:00", 10),
        bar("1301", "2025-03-14 00:00:00", 12),
    ]
    assert_same_rows(open_table(spark, f"{tmp_path}/stocks").read(), expected_bars)

    main(
        [
            "chart",
            "1301",
            *table_args,
            "--years",
            "1",
            "--days",
            "1",
            "--out",
            f"{tmp_path}/chart",
        ]
    )
    projected = spark.read.parquet(f"{tmp_path}/chart").filter("kind = 'projected'")
    assert_same_rows(projected, [("1301", "projected", date(2025, 3, 15), 14.0)])

    main(
        [
            "nightly",
            *table_args,
            "--lines",
            f"{data_dir}/response_lines.parquet",
            "--out",
            f"{tmp_path}/nightly",
        ]
    )
    assert_same_rows(
        open_table(spark, f"{tmp_path}/nightly/projection").read(),
        [("1301", 2, date(2025, 3, 14), 22.0)],
    )
    assert "now holds 2 bars" in capsys.readouterr().out


def test_run_command_executes_job_by_name(spark, awkward, tmp_path, capsys):
    main(["run", "max_drawdown", "--data", awkward])
    assert "trough_date" in capsys.readouterr().out
    main(["run", "plan_next_fetch", "--data", awkward, "--out", str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result-*"),
        spark.read.parquet(f"{tmp_path}/requests"),
    )


def test_missing_table_reports_single_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "chart",
                "1301",
                "--table",
                f"{tmp_path}/stokcs/",
                "--as-of",
                "2025-03-14",
                "--out",
                f"{tmp_path}/out",
            ]
        )
    assert (
        capsys.readouterr().err
        == f"candlemill: error: there is no table in {tmp_path}/stokcs\n"
    )


def test_chart_rejects_horizon_below_one_day(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "chart",
                "1301",
                "--table",
                "t",
                "--as-of",
                "2025-03-14",
                "--days",
                "0",
                "--out",
                "o",
            ]
        )
    assert "at least 1" in capsys.readouterr().err
