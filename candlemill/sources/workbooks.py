"""Reads a folder of listing workbooks into a DataFrame.

A workbook is a zip file and is not splittable, so the work is parallelized by file. The format itself
bounds memory use per task: a sheet has at most 1,048,576 rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from py4j.java_collections import JavaArray
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from candlemill.conventions import HEADER_ROWS, LISTING_SHEET
from candlemill.session import ship_library
from candlemill.sources.files import (
    list_hidden_entries,
    make_folder,
    new_unique_path,
    get_executor_file_system,
)
from candlemill.sources.xlsx import WorkbookError, read_sheet

_FILES_PER_TASK = 256
_SCAN_SCHEMA = (
    "path string, row_no int, cells array<string>, problem string, detail string"
)
_SCAN_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
        "detail": pa.string(),
    }
)


def scan_workbooks(
    spark: SparkSession,
    path: str,
    sheet: str = LISTING_SHEET,
    skip_rows: int = HEADER_ROWS,
) -> DataFrame:
    """Decode every file under ``path`` into sheet rows, or into a single error row if it cannot be read.

    Persist the result and split it with :func:`get_sheet_rows` and :func:`get_unreadable_files` to get
    both from one pass over the files. Files are read regardless of name, but folders whose name starts
    with ``.`` or ``_``, such as a trash folder, are reported without being scanned.
    """
    if skip_rows < 0:
        raise ValueError(f"skip_rows must not be negative, not {skip_rows}")
    ship_library(spark)
    workbooks = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    uris = workbooks._jdf.inputFiles()
    # Spark assigns at most 32 files to a task, however small, so Python startup would dominate decoding time.
    workbooks = workbooks.coalesce(
        max(spark.sparkContext.defaultParallelism, len(uris) // _FILES_PER_TASK)
    )
    decoded = workbooks.select("path", "content").mapInArrow(
        partial(_decode_batches, sheet, skip_rows), _SCAN_SCHEMA
    )
    if hidden := list_hidden_entries(spark, path):
        hidden_df = spark.createDataFrame(
            pa.table({"path": list(hidden), "is_folder": list(hidden.values())})
        )
        decoded = decoded.union(
            hidden_df.mapInArrow(
                partial(_decode_hidden_entries, sheet, skip_rows), _SCAN_SCHEMA
            )
        )
    return decoded.unionByName(
        _find_empty_files(uris, workbooks), allowMissingColumns=True
    )


def get_sheet_rows(scan_df: DataFrame) -> DataFrame:
    """Return ``path``, ``row_no`` and ``cells`` (strings starting at column A, null for empty cells)."""
    return scan_df.filter("problem IS NULL").select("path", "row_no", "cells")


def get_unreadable_files(scan_df: DataFrame) -> DataFrame:
    """Return ``path``, ``problem`` and ``detail`` for files that are corrupt or missing the sheet."""
    return scan_df.filter("problem IS NOT NULL").select("path", "problem", "detail")


def read_listing(
    spark: SparkSession,
    path: str,
    sheet: str = LISTING_SHEET,
    skip_rows: int = HEADER_ROWS,
) -> DataFrame:
    """Read the rows below the header of ``sheet`` from every readable workbook under ``path``."""
    return get_sheet_rows(scan_workbooks(spark, path, sheet, skip_rows))


def extract_archive(archive: DataFrame, parent: str) -> str:
    """Extract a table of archived workbooks to a new folder in ``parent``, each as ``<workbook_id>.xlsx``.

    The executors write the files. File names are derived from the ID alone, so a stored path
    cannot cause a name collision or path traversal.
    """
    ship_library(archive.sparkSession)
    folder = make_folder(archive.sparkSession, new_unique_path(parent, "workbooks"))
    written_ids = archive.select("workbook_id", "file_bytes").mapInArrow(
        partial(_write_workbook_files, folder), "workbook_id bigint"
    )
    written_ids.write.format("noop").mode("append").save()
    return folder


def workbook_id_from_path(path_col: str = "path") -> Column:
    """Parse the ``workbook_id`` from the path of a file written by :func:`extract_archive`."""
    return (
        regexp_extract(path_col, r"(-?\d+)\.xlsx$", 1)
        .try_cast("bigint")
        .alias("workbook_id")
    )


def with_archived_paths(errors: DataFrame, archive: DataFrame) -> DataFrame:
    """Replace the :func:`extract_archive` paths in ``errors`` with each workbook's original ``file_path``."""
    joined = errors.select(workbook_id_from_path(), "problem", "detail").join(
        archive, "workbook_id"
    )
    return joined.select(col("file_path").alias("path"), "problem", "detail")


def _decode_batches(
    sheet: str, skip_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield _decode_file(path, content.as_py, sheet, skip_rows)


def _decode_hidden_entries(
    sheet: str, skip_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode hidden entries by opening them directly on the executors, since Spark's readers skip them."""

    def read_bytes(path: str, is_folder: bool) -> bytes:
        if is_folder:
            raise WorkbookError(
                "hidden_folder", "folders named with a leading . or _ are not searched"
            )
        try:
            fs, fs_path = get_executor_file_system(path)
            with fs.open_input_file(fs_path) as stream:
                return stream.read()
        except (OSError, pa.ArrowInvalid) as error:
            raise WorkbookError("unreadable", str(error)) from error

    for batch in batches:
        for entry in batch.to_pylist():
            yield _decode_file(
                entry["path"], partial(read_bytes, **entry), sheet, skip_rows
            )


def _decode_file(
    path: str, read_bytes: Callable[[], bytes], sheet: str, skip_rows: int
) -> pa.RecordBatch:
    try:
        rows = read_sheet(read_bytes(), sheet)
        records = [
            {"path": path, "row_no": row_no, "cells": cells}
            for row_no, cells in rows.items()
            if row_no > skip_rows
        ]
    except WorkbookError as error:
        records = [{"path": path, "problem": error.problem, "detail": str(error)}]
    return pa.RecordBatch.from_pylist(records, _SCAN_ARROW_SCHEMA)


def _find_empty_files(uris: JavaArray, workbooks: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists but never reads, by anti-joining the file listing with the scan.

    The listing is already in the JVM and is converted to a DataFrame there, without passing through Python.
    """
    spark = workbooks.sparkSession
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(uris)
    listed_files = DataFrame(
        spark._jsparkSession.createDataset(uri_seq, spark._jvm.Encoders.STRING()), spark
    ).toDF("uri")
    # Normalize the listed URIs to match the scan's paths, which are unescaped and omit an empty authority.
    path = regexp_replace(
        url_decode(replace("uri", lit("+"), lit("%2B"))), r"^(\w+):///", "$1:/"
    )
    empty_files = listed_files.select(path.alias("path")).join(
        workbooks.select("path"), "path", "left_anti"
    )
    return empty_files.withColumns(
        {"problem": lit("unreadable"), "detail": lit("the file is empty")}
    )


def _write_workbook_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = get_executor_file_system(folder)
    # Write to a temp file and rename it, so an interrupted task attempt cannot corrupt another attempt's output.
    temp_path = f"{root}/.attempt-{TaskContext.get().taskAttemptId()}"
    for batch in batches:
        for workbook_id, content in zip(
            batch["workbook_id"].to_pylist(), batch["file_bytes"]
        ):
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            fs.move(temp_path, f"{root}/{workbook_id}.xlsx")
        yield batch.select(["workbook_id"])
