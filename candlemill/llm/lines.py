"""Deduplicate spans of consecutive lines across the corpus, keeping the first. No Python runs on executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from candlemill.functions.columns import with_pushdown_barrier
from candlemill.llm.frames import identity, wrap_with_key, store, text_column, unwrap
from candlemill.operators.skew import skew_join


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every window of ``window_size`` consecutive lines that occurs earlier in the corpus.

    The first occurrence of a window is at its earliest position in the document with the smallest id; the
    text hash breaks ties between equal ids. Lines are split on line feeds and compared after trimming spaces, tabs
    and carriage returns. Windows skip blank lines, which are removed only if they fall inside a removed window.
    A duplicate window is removed entirely, even where it overlaps the first: four identical lines become one.

    ``text`` is replaced. ``removed_lines`` lists the merged ``(start, end)`` line ranges, zero-based and
    end-exclusive, and ``n_removed`` counts their lines. A text with all its lines removed becomes empty; null
    texts and those shorter than a window are unchanged. Duplicate rows count as one document and get the same result.
    Texts are never truncated, and empty input gives an empty result.
    """
    deduplicated = _deduplicate_lines(docs, window_size)
    n_removed = expr(
        "aggregate(removed, 0L, (total, range) -> total + range.end - range.start)"
    )
    return unwrap(
        deduplicated,
        text=col("text"),
        n_removed=n_removed,
        removed_lines=col("removed"),
    )


def strip_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Apply :func:`remove_repeated_lines` and keep the columns of ``docs``.

    Documents left with only whitespace by the removal are dropped. ``n_chars`` is updated where the text changes.
    """
    remaining_docs = _deduplicate_lines(docs, window_size).filter(
        r"size(removed) = 0 OR text RLIKE '\\S'"
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(size("removed") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unwrap(remaining_docs, **updated_columns)


def _deduplicate_lines(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each input ``row`` with its ``removed`` line ranges and the remaining ``text``."""
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    # Materialize the windows: they are both aggregated and joined, and rereading is far cheaper than rehashing.
    removed_ranges = _merge_ranges(
        _find_duplicate_windows(store(_hash_line_windows(docs, window_size), "windows"))
    )
    docs_with_ranges = skew_join(wrap_with_key(docs), removed_ranges, ["key"], "left")
    lines = when(
        col("removed").isNotNull(), split(col("row.text").cast("string"), "\n")
    )
    remaining_lines_sql = """flatten(zip_with(
        array_prepend(removed.end, 0), array_append(removed.start, size(lines)),
        (start, end) -> slice(lines, start + 1, end - start)))"""
    text = expr(
        f"if(removed IS NULL, string(row.text), array_join({remaining_lines_sql}, '\\n'))"
    )
    docs_with_lines = docs_with_ranges.select(
        "row", "removed", with_pushdown_barrier(lines).alias("lines")
    )
    return docs_with_lines.select(
        "row",
        with_pushdown_barrier(text).alias("text"),
        coalesce("removed", array()).alias("removed"),
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each window's document ``key``, its ``start`` and ``end`` lines, and both halves of its 128-bit hash."""
    trimmed_lines = transform(
        split(text_column(), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    hashed_lines = transform(
        trimmed_lines,
        lambda line, i: when(
            line != "", struct(i.alias("number"), xxhash64(line).alias("hash"))
        ),
    )
    non_blank_lines = docs.select(
        identity().alias("key"),
        with_pushdown_barrier(array_compact(hashed_lines)).alias("lines"),
    )
    hash_args_sql = ", ".join(
        f"lines[place + {offset}].hash" for offset in range(window_size)
    )
    return non_blank_lines.selectExpr(
        "key",
        f"""inline(transform(slice(lines, {window_size}, size(lines)), (last, place) -> struct(
            lines[place].number AS start, last.number + 1 AS end,
            xxhash64({hash_args_sql}) AS high, xxhash64(1, {hash_args_sql}) AS low)))""",
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    occurrences = windows.selectExpr("high", "low", "struct(key, start, end) AS place")
    first_occurrences = occurrences.groupBy("high", "low").agg(
        F.min("place").alias("first"), count("*").alias("times")
    )
    duplicates = skew_join(
        occurrences, first_occurrences.filter("times > 1"), ["high", "low"]
    )
    return duplicates.filter("place != first").select("place.*")


def _merge_ranges(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows. Sorting them by start also sorts them by end."""
    windows_by_doc = windows.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("windows")
    )
    starts_sql = "filter(windows, (this, place) -> coalesce(get(windows, place - 1).end < this.start, true)).start"
    ends_sql = "filter(windows, (this, place) -> coalesce(get(windows, place + 1).start > this.end, true)).end"
    return windows_by_doc.selectExpr(
        "key",
        f"zip_with({starts_sql}, {ends_sql}, (start, end) -> named_struct('start', start, 'end', end)) AS removed",
    )
