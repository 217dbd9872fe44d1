import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import minhash, queries
from candlemill.llm.graph import find_connected_components
from candlemill.llm.minhash import (
    LSHForestConfig,
    cut_leaves,
    drop_near_duplicates,
    near_duplicate_groups,
    shingle_sets,
)
from tests.llm.corpus import (
    collect_dicts,
    documents,
    preserves_conflicting_columns,
    brute_force_component_ids,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, read_records


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_duplicate_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    doc_ids = [row[0] for row in rows]
    doc_shingles = [shingles(row[1], shingle_size) for row in rows]

    def is_near_duplicate(i: int, j: int) -> bool:
        small, large = sorted((doc_shingles[i], doc_shingles[j]), key=len)
        return 5 * len(small) >= 4 * len(large) > 0 and 100 * len(
            small & large
        ) >= 80 * len(small | large)

    component_ids = brute_force_component_ids(doc_ids, is_near_duplicate)
    return [
        (doc_id, len(shingle_set), component_id, doc_id == component_id)
        for doc_id, shingle_set, component_id in zip(
            doc_ids, doc_shingles, component_ids
        )
    ]


def make_near_duplicates(seed: int, count: int, max_edits: int) -> list[str]:
    rng = random.Random(seed)
    original, copies = random_words(rng, 100), []
    for _ in range(count):
        words = original.copy()
        for word in random_words(rng, rng.randint(1, max_edits)):
            words[rng.randrange(len(words))] = word
        copies.append(" ".join(words))
    return copies


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAbÉé \t\n\x0b\x0c\r\xa0\0", max_size=30), min_size=1, max_size=5
    ),
    st.integers(1, 5),
)
def test_shingle_sets_have_one_hash_per_distinct_shingle(texts, shingle_size):
    hash_counts = [
        len(hashes) for hashes in shingle_sets(pa.array(texts), shingle_size)
    ]
    assert hash_counts == [len(shingles(text, shingle_size)) for text in texts]


def test_sample_corpus_groups_match_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_records(sample, "documents")]
    assert_same_rows(
        queries.near_duplicate_documents(spark, sample),
        brute_force_duplicate_groups(rows, 2),
    )


def test_finds_borderline_duplicates_in_dense_buckets(spark):
    """Many of these copies meet the similarity threshold with only one or two of the hundreds in their LSH buckets."""
    texts = (
        make_near_duplicates(1, 400, 7)
        + make_near_duplicates(2, 100, 2)
        + [random_text(3)] * 300
        + [random_text(seed) for seed in range(4, 100)]
    )
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_duplicate_groups(rows, 2)
    assert 150 < sum(is_kept for *_, is_kept in expected) < 400
    assert_same_rows(
        near_duplicate_groups(
            documents(spark, rows), LSHForestConfig(2, leaf_size=4, block_size=32)
        ),
        expected,
    )


@pytest.mark.parametrize("own_words", [range(40, 41), range(25, 35), range(12, 60)])
def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, own_words
):
    """A tiled all-pairs comparison would shuffle 150 copies of each text."""
    original_confirm = minhash._confirm
    row_counts = []

    def confirm_spy(texts_df, config):
        row_counts.append(texts_df.count())
        return original_confirm(texts_df, config)

    monkeypatch.setattr(minhash, "_confirm", confirm_spy)
    rows = [
        (
            doc_id,
            f"{random_text(-1.5, 160)} {random_text(doc_id, own_words[doc_id % len(own_words)])}",
        )
        for doc_id in range(600)
    ]
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), LSHForestConfig(2, block_size=4)),
        brute_force_duplicate_groups(rows, 2),
    )
    assert sum(row_counts[1:]) < len(rows)


def test_edge_case_rows(spark):
    words = random_text(1, 11).split()
    long_text = random_text(2, 200_000)
    rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \n"),
            (5, "One"),
            (6, " oNE\t"),
            (7, "É"),
            (8, "é"),
        ],
        *[(10, " ".join(words)), (11, " ".join(words[:9])), (12, " ".join(words[3:]))],
        *[
            (20, long_text),
            (21, long_text + " more"),
            (22, long_text[: len(long_text) // 2]),
        ],
        *[
            (30, random_text(3)),
            (30, random_text(3)),
            (30, random_text(4)),
            (29, random_text(4)),
            (None, random_text(3)),
            (None, random_text(5)),
        ],
    ]
    expected = brute_force_duplicate_groups(rows, 2)
    assert {(11, 8, 10, False), (12, 7, 12, True), (None, 59, None, True)} <= set(
        expected
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_shingles", "component_id", "kept"
    )
    assert_same_rows(near_duplicate_groups(docs_df, LSHForestConfig(2)), expected)


def test_keeps_one_row_per_duplicate_group(spark):
    text_a = random_text(1, 200)
    text_b = random_text(2, 200)
    rows = [
        (2, text_a),
        (1, text_a + " x"),
        (1, text_a + " x"),
        (3, text_b),
        (3, text_b + " y"),
        (4, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, text_a), (None, random_text(3))])
    )
    result_df = drop_near_duplicates(docs_df)
    deduplicated_rows = collect_dicts(result_df)
    assert result_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduplicated_rows
    )
    assert_same_rows(
        [(row["doc_id"],) for row in deduplicated_rows],
        [(1,), (3,), (4,), (5,), (None,)],
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_only_oversized_buckets_are_split():
    config = LSHForestConfig(leaf_size=2)
    prefix_a = 1 << int(config.shifts[0])
    prefix_b = 2 << int(config.shifts[0])
    labels = [
        (1, 0),
        (2, prefix_a),
        (2, prefix_b),
        (3, 0),
        (4, prefix_a),
        (4, prefix_a + 1),
        (4, prefix_b),
        (5, 0),
    ]
    regions, subtree_labels = zip(*labels)
    tree_ids = pa.array([0] * 8, pa.int32())
    batch = pa.record_batch(
        {
            "tree": tree_ids,
            "region": regions,
            "deeper": subtree_labels,
            "node": range(8),
        }
    )
    leaves = {
        row["node"]: (row["anchor"], row["whole"])
        for row in cut_leaves(batch, config).to_pylist()
    }
    unsplit_leaves = {1: (1, True), 2: (1, True)}
    split_leaves = {4: (4, False), 5: (4, False), 6: (5, False)}
    assert leaves == {0: (0, False), **unsplit_leaves, **split_leaves, 7: (7, False)}


def test_connected_components_are_merged_across_tasks(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges_df = make_dataframe(
        spark, [*zip(nodes, nodes[1:]), (100, 101)], "node bigint, root bigint"
    )
    assert_same_rows(
        find_connected_components(edges_df, links_per_task=15),
        [*((node, 0) for node in range(1, 60)), (101, 100)],
    )


def test_rejects_out_of_range_similarity_threshold():
    with pytest.raises(ValueError, match="threshold"):
        LSHForestConfig(threshold=80)
