import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.maxscore import (
    SearchConfig,
    Segment,
    best_matches,
    search,
    search_shard,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_executed_plan,
    collect_rows,
)

ROWS = "id bigint, terms array<bigint>, weights array<bigint>"


def table(rows: list[tuple], min_score: int | None = None) -> pa.Table:
    schema = pa.schema(
        {
            "id": pa.int64(),
            "terms": pa.list_(pa.int64()),
            "weights": pa.list_(pa.int64()),
        }
    )
    rows = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return rows.append_column("serial", rows["id"]).append_column(
        "floor", pa.array([min_score] * len(rows), pa.int64())
    )


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def dot_product(left: tuple, right: tuple) -> int:
        return sum(
            x * y
            for left_term, x in zip(*left[1:])
            for right_term, y in zip(*right[1:])
            if left_term == right_term
        )

    return [
        (query[0], rank, candidate_id, -negated_score)
        for query in queries
        for scores in [
            sorted(
                (-dot_product(query, row), row[0])
                for row in candidates
                if row[0] != query[0]
            )
        ]
        for rank, (negated_score, candidate_id) in enumerate(scores[:k], start=1)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(-2, 5), st.integers(-4, 4)), max_size=6),
        max_size=30,
    ),
    st.integers(1, 4),
    st.none() | st.integers(-5, 9),
)
def test_pruned_search_matches_brute_force_with_ties_and_negative_scores(
    vectors, k, min_score
):
    rows = [
        (row_id, [term for term, _ in row], [weight for _, weight in row])
        for row_id, row in enumerate(vectors)
    ]
    actual = search_shard(
        table(rows, min_score),
        table(rows[::-1]),
        k,
        SearchConfig(first_segment=2, growth=2),
    )
    top_k = [
        (query_id, query_id, candidate_id, score)
        for query_id, _, candidate_id, score in brute_force_top_k(rows, rows, k)
    ]
    assert collect_rows(actual) == [
        match for match in top_k if min_score is None or match[-1] >= min_score
    ]


@given(st.integers(1, 10**6), st.integers(2, 16))
def test_logarithmic_number_of_waves_covers_each_shard_once(num_shards, growth):
    waves = SearchConfig(growth=growth).waves(num_shards)
    assert [*(wave.start for wave in waves), num_shards] == [
        0,
        *(wave.stop for wave in waves),
    ]
    assert all(waves) and growth ** (len(waves) - 1) <= num_shards


def test_score_threshold_prunes_shard_from_first_candidate():
    rows = [
        (row_id, [0, 1, 2 + row_id % 50], [1, 1, 40 + row_id // 50])
        for row_id in range(500)
    ]
    baseline_segment = Segment(table(rows))
    pruned_segment = Segment(table(rows))
    query = (-1, np.array([0, 1, 7]), np.array([1, 1, 9]))
    assert best_matches([baseline_segment], 3, *query).T.tolist() == [
        [455, 443],
        [405, 434],
        [355, 425],
    ]
    assert best_matches([pruned_segment], 3, *query, floor=443).T.tolist() == [
        [455, 443]
    ]
    assert (baseline_segment.traversed, pruned_segment.traversed) == (1010, 10)


def test_postings_of_frequent_low_weight_terms_are_probed_not_traversed():
    rows = [
        (row_id, [0, 1, 2 + row_id % 50], [1, 1 + row_id % 2, 40 + row_id % 7])
        for row_id in range(5000)
    ]
    segments = [Segment(table(rows[:500])), Segment(table(rows[500:]))]
    top_k = best_matches(segments, 3, -1, np.array([0, 1, 7]), np.array([1, 1, 9]))
    assert top_k.T.tolist() == [
        [candidate_id, score]
        for *_, candidate_id, score in brute_force_top_k(
            [(-1, [0, 1, 7], [1, 1, 9])], rows, 3
        )
    ]
    assert segments[1].traversed == 90 and 0 < segments[1].probed <= 2 * 90


@pytest.mark.parametrize("growth", [2, 100], ids=["four waves", "one wave"])
def test_search_across_shards_and_blocks_matches_brute_force(spark, growth):
    rng = random.Random(0)
    rows = [
        (row_id, rng.sample(range(20), 6), [rng.randint(-9, 9) for _ in range(6)])
        for row_id in range(300)
    ]
    rows += [(row_id, *rows[0][1:]) for row_id in range(300, 450)]
    config = SearchConfig(
        shard_postings=400, block_postings=60, first_segment=8, growth=growth
    )
    result_df = search(
        make_dataframe(spark, rows[::15], ROWS),
        make_dataframe(spark, rows, ROWS).repartition(3),
        5,
        config,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::15], rows, 5))
    plan = get_executed_plan(result_df)
    assert "hashpartitioning(tile" not in plan
    # The only join attaches a score threshold to each query; candidates are never joined or broadcast.
    assert all(
        "serial" in line and growth == 2 for line in plan.splitlines() if "Join" in line
    )
    assert plan.count("BroadcastExchange") <= (growth == 2)


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2], [3, -4]),
        (1, [1], [5]),
        (2, [2, 2], [1, 1]),
        (3, [], []),
        *[(4, [1], [2**31 + 1])] * 2,
    ]
    long_row = (5, list(range(100_000)), [1] * 100_000)
    invalid_rows = [
        (None, [1], [9]),
        (6, None, [1]),
        (7, [1], None),
        (8, [None], [1]),
        (9, [1], [None]),
        (10, [1], []),
    ]
    queries_df, candidates_df = (
        with_conflicting_columns(
            make_dataframe(spark, rows + invalid_rows, ROWS),
            "serial",
            "shard",
            "block",
            "score",
        )
        for rows in (valid_rows, [*valid_rows, long_row])
    )
    assert_same_rows(
        search(queries_df, candidates_df),
        brute_force_top_k(valid_rows, [*valid_rows, long_row], 10),
    )


def test_raises_when_scores_overflow_int64():
    with pytest.raises(OverflowError):
        search_shard(
            table([(1, [0], [2**32])]), table([(2, [0], [2**32])]), 1, SearchConfig()
        )


def test_empty_tables(spark):
    empty_df = make_dataframe(spark, [], ROWS)
    single_row_df = make_dataframe(spark, [(1, [1], [1])], ROWS)
    assert (
        search(empty_df, single_row_df).collect()
        == search(single_row_df, empty_df).collect()
        == []
    )
    assert search(single_row_df, single_row_df).collect() == []
