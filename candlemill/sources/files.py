"""Utilities for any file system accessible to Spark. Existing paths are never overwritten."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

_scratch_roots: dict[str, str] = {}


def new_unique_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``. Paths with the same label sort chronologically."""
    return f"{parent.rstrip('/')}/{label}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on storage shared by all executors.

    The path is inside a per-application folder under ``spark.checkpoint.dir``, which is deleted
    when the application exits.
    """
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_roots:
        _scratch_roots[app_id] = make_folder(
            spark, new_unique_path(get_shared_folder(spark), "candlemill")
        )
        file_system, scratch_root = _resolve_hadoop_path(spark, _scratch_roots[app_id])
        file_system.deleteOnExit(scratch_root)
    return new_unique_path(_scratch_roots[app_id], label)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path` and delete it when the context exits."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def save(rows: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Write ``rows`` to a new folder and return a DataFrame that reads them back."""
    rows.write.format(file_format).save(folder)
    # Without FAILFAST, a corrupt JSON line would be read as an all-null row and mistaken for missing data.
    return (
        rows.sparkSession.read.format(file_format)
        .schema(rows.schema)
        .option("mode", "FAILFAST")
        .load(folder)
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and write them to shared storage so that they survive executor loss."""
    return save(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, *aggregates: str
) -> tuple[DataFrame, tuple]:
    """Like :func:`materialize`, but also return the values of the SQL ``aggregates`` observed during the write."""
    observation = Observation()
    metrics = [
        expr(aggregate).alias(str(index)) for index, aggregate in enumerate(aggregates)
    ]
    return materialize(rows.observe(observation, *metrics), label), tuple(
        observation.get.values()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits, leaving no files behind. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified URI, which resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each entry in a folder, keyed by name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(hadoop_path)
    }


def list_hidden_entries(spark: SparkSession, path: str) -> dict[str, bool]:
    """Recursively find the hidden entries that Spark's readers skip, mapping each path to whether it is a folder."""
    file_system, glob_path = _resolve_hadoop_path(spark, path)
    hidden_entries = {}
    if glob_path.getName().startswith((".", "_")) and file_system.isFile(glob_path):
        hidden_entries[file_system.makeQualified(glob_path).toString()] = False
    while file_system.globStatus(glob_path.suffix("/*")):
        for status in file_system.globStatus(glob_path.suffix("/[._]*")):
            entry = status.getPath().toString()
            if not any(
                entry.startswith(f"{folder}/")
                for folder in hidden_entries
                if hidden_entries[folder]
            ):
                hidden_entries[entry] = status.isDirectory()
        glob_path = glob_path.suffix("/*")
    return hidden_entries


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(f"another writer has already made {path}")


def get_executor_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use on executors."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
