import os
from pathlib import Path

import pytest

from candlemill.session import build_session
from candlemill.sources.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.support import SimulatedCrash, write_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Four cores, and two attempts per task.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            # Use a DST time zone far from the exchange's to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # One session runs thousands of tiny jobs. Their history would fill the default heap, and none
            # runs long enough to benefit from the optimising JIT compiler.
            "spark.driver.memory": "3g",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a dataset of about sixty stocks with typical data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return the path to a small dataset that consists mostly of edge cases."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Inject one crash between staging and publishing a change to the named table, once ``after`` publishes succeed."""
    original_publish = Table.publish
    crash_schedules = {}

    def schedule_crash(name: str, after: int = 0) -> None:
        crash_schedules[name] = iter([False] * after + [True])

    def publish_or_crash(table, *args, **kwargs):
        name = Path(table.path).name
        if name in crash_schedules and next(crash_schedules[name], False):
            raise SimulatedCrash(f"stopped before publishing {name}")
        original_publish(table, *args, **kwargs)

    monkeypatch.setattr(Table, "publish", publish_or_crash)
    return schedule_crash
