"""Helpers for creating a SparkSession and distributing this package to its Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from candlemill.sources import files

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site for every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load or micro-batch generates more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a table's monthly partitions on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
}

_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Any session with adaptive query execution also works."""
    builder = SparkSession.builder.appName("candlemill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Streaming queries started inside the block keep the override."""
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application. Called by steps that use Python workers."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    # A package imported from an archive was submitted with --py-files and is already on the executors.
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{files.new_scratch_path(spark, 'candlemill')}.zip"
    files.create_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_app_ids.add(app_id)
