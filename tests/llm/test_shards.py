import random
import zlib
from collections import Counter
from itertools import groupby

from candlemill.llm import queries
from candlemill.llm.shards import assign_shards, write_shards
from tests.llm.corpus import (
    collect_dicts,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, read_records, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def estimate_row_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 16


def reference_shard_assignments(rows: list[tuple], n_shards: int) -> list[tuple]:
    total_bytes = sum(estimate_row_bytes(text) for _, text in rows)
    byte_offset = 0
    shard_counts = Counter()
    assignments = []
    for doc_id, text in sorted(
        rows,
        key=lambda row: (row[0] is not None, row[0] or 0, estimate_row_bytes(row[1])),
    ):
        shard = (
            (2 * byte_offset + estimate_row_bytes(text)) * n_shards // (2 * total_bytes)
        )
        assignments.append((doc_id, text, shard, shard_counts[shard]))
        shard_counts[shard] += 1
        byte_offset += estimate_row_bytes(text)
    return assignments


def test_sample_corpus_shards_are_balanced_without_python_udfs(spark, sample):
    result_df = queries.balanced_shards(spark, sample)
    rows = sorted(collect_dicts(result_df), key=lambda row: (row["shard"], row["slot"]))
    expected = [
        (d["doc_id"], estimate_row_bytes(d["text"]), zlib.crc32(d["text"].encode()))
        for d in read_records(sample, "documents")
    ]
    assert_same_rows(
        [(row["doc_id"], row["size"], row["text_crc32"]) for row in rows], expected
    )
    sizes = [row["size"] for row in rows]
    for shard in range(40):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - sum(sizes) / 40) <= max(
            sizes
        )
    checksum_runs = [
        checksum for checksum, _ in groupby(row["text_crc32"] for row in rows)
    ]
    assert len(checksum_runs) == len(set(checksum_runs)) < len(rows)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_cumulative_sums_span_partitions_and_duplicate_rows(spark):
    rng = random.Random(0)
    rows = [(doc_id, "é" * rng.randrange(300)) for doc_id in range(400)] + [
        (77, "again")
    ] * 200
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(
            assign_shards(documents(spark, rows, 5), 7),
            reference_shard_assignments(rows, 7),
        )


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    rows = [
        (None, "x"),
        (1, None),
        (2, ""),
        (3, "long" * 500_000),
        (3, "tie"),
        (4, "last"),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "shard"), 3
    )
    assert preserves_conflicting_columns(collect_dicts(sharded_df))
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.select("doc_id", "text", "shard", "slot"),
        reference_shard_assignments(rows, 3),
    )


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
