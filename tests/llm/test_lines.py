import random

from pyspark.sql.functions import lit

from candlemill.llm import queries
from candlemill.llm.lines import remove_repeated_lines, strip_repeated_lines
from tests.llm.corpus import (
    collect_by_id,
    collect_dicts,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, read_records, settings


def reference_deduplicate_lines(rows: list[tuple]) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_number, line.strip(" \t\r"))
            for line_number, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            line_numbers, content = zip(*window)
            if content in seen:
                removed.update(range(line_numbers[0], line_numbers[2] + 1))
            seen.add(content)
        result.append(
            (
                doc_id,
                "\n".join(
                    line
                    for line_number, line in enumerate(lines)
                    if line_number not in removed
                ),
                len(removed),
            )
        )
    return result


def test_deduplicates_sample_corpus_without_python_udfs(spark, sample):
    result_df = queries.deduplicated_lines(spark, sample).drop("removed_lines")
    expected = reference_deduplicate_lines(
        [(row["doc_id"], row["text"]) for row in read_records(sample, "documents")]
    )
    assert any(count for *_, count in expected)
    assert_same_rows(result_df, expected)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_handles_overlapping_windows_blank_lines_and_long_text(spark):
    rng = random.Random(0)
    choices = ["a", "b", "c", "d", "e", "f", "g", " a\r", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(choices, k=rng.randint(0, 20))))
        for doc_id in range(80)
    ]
    rows.append((100, "\n".join(str(rng.randrange(60)) for _ in range(100_000))))
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)).drop("removed_lines"),
        reference_deduplicate_lines(rows),
    )


def test_edge_case_rows(spark):
    passage = "a\nb\nc"
    rows = [(1, None), (2, ""), (None, passage), (5, passage), (5, passage)]
    rows += [(6, f"x\n{passage}\n{passage}\ny\n{passage}")]
    rows += [(7, "z\nz\nz\nz"), (8, "p\nq\nr\n1"), (8, "p\nq\nr\n2")]
    actual = collect_dicts(
        remove_repeated_lines(
            with_conflicting_columns(documents(spark, rows), "n_removed")
        )
    )
    assert preserves_conflicting_columns(actual)
    assert_same_rows(
        [
            (row["doc_id"], row["text"], row["n_removed"])
            for row in actual
            if row["doc_id"] != 8
        ],
        [
            (1, None, 0),
            (2, "", 0),
            (None, "", 3),
            (5, passage, 0),
            (5, passage, 0),
            (6, "x\ny", 9),
            (7, "z", 3),
        ],
    )
    assert sorted(row["n_removed"] for row in actual if row["doc_id"] == 8) == [0, 3]
    merged_ranges = next(row["removed_lines"] for row in actual if row["doc_id"] == 6)
    assert merged_ranges == [{"start": 1, "end": 7}, {"start": 8, "end": 11}]


def test_strip_preserves_schema_and_drops_emptied_documents(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "a\nb\nc\né"), (4, None), (5, "")]
    docs_df = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", lit(-1))
    )
    result_df = strip_repeated_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    remaining = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert remaining == {1: ("a\nb\nc", -1), 3: ("é", 1), 4: (None, -1), 5: ("", -1)}


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_source_is_rescanned_only_once_after_hashing_windows(spark, tmp_path):
    documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nd")]).write.parquet(
        f"{tmp_path}/texts"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            remove_repeated_lines(spark.read.parquet(f"{tmp_path}/texts"))
        )
    assert plan.count(f"{tmp_path}/texts") == 1
