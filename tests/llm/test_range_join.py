import math

import numpy as np
import pytest

from candlemill.llm import queries
from candlemill.llm.range_join import assign_cells, near_duplicate_vectors
from tests.llm.corpus import (
    collect_dicts,
    brute_force_component_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, read_records

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    def is_valid(vector, label) -> bool:
        return (
            label is not None
            and any(vector or [])
            and all(x is not None and math.isfinite(x) for x in vector)
        )

    def is_near_duplicate(left, right) -> bool:
        if left[2] != right[2] or len(left[1]) != len(right[1]):
            return False
        return (
            np.dot(left[1], right[1])
            / math.sqrt(np.dot(left[1], left[1]) * np.dot(right[1], right[1]))
            >= 0.98
        )

    valid_indices = [i for i, row in enumerate(rows) if is_valid(*row[1:])]
    adjacency = {
        i: {j for j in valid_indices if j != i and is_near_duplicate(rows[i], rows[j])}
        for i in valid_indices
    }
    component_ids = brute_force_component_ids(
        [row[0] for row in rows], lambda i, j: j in adjacency.get(i, ())
    )
    return [
        (
            row[0],
            len(adjacency.get(i, ())),
            component_ids[i],
            row[0] == component_ids[i],
        )
        for i, row in enumerate(rows)
    ]


def test_sample_embeddings_match_brute_force(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_records(sample, "embeddings")
    ]
    assert_same_rows(
        queries.near_duplicate_embeddings(spark, sample),
        brute_force_duplicate_groups(rows),
    )


@pytest.mark.parametrize(
    ("dimensions", "block_size"), [(3, 16), (24, 16), (3, 100), (24, 100)]
)
def test_links_across_cells_and_tiles_are_counted_once(spark, dimensions, block_size):
    rng = np.random.default_rng(dimensions)
    dense_cluster = 1 + 0.15 * rng.normal(size=(200, dimensions))
    vectors = np.vstack(
        [
            rng.normal(size=(300, dimensions)),
            dense_cluster,
            np.tile(dense_cluster[0], (40, 1)),
        ]
    )
    rows = [
        (int(vec_id), vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in zip(rng.permutation(540), vectors)
    ]
    expected = brute_force_duplicate_groups(rows)
    assert len({row[1] for row in expected}) > 20
    assert_same_rows(
        near_duplicate_vectors(
            make_dataframe(spark, rows, VECTOR_SCHEMA),
            pivot_rate=1,
            block_size=block_size,
        ),
        expected,
    )


def test_component_stays_connected_across_chunks_of_large_cell(spark):
    """Use evenly spaced points on a circle, so each has the same number of near duplicates on either side."""
    n_points = 1500
    angles = 2 * math.pi * np.random.default_rng(0).permutation(n_points) / n_points
    rows = [
        (vec_id, [math.cos(angle), math.sin(angle)], 0)
        for vec_id, angle in enumerate(angles)
    ]
    n_links = 2 * int(math.acos(0.98) * n_points / (2 * math.pi))
    expected = [(vec_id, n_links, 0, vec_id == 0) for vec_id in range(n_points)]
    assert_same_rows(
        near_duplicate_vectors(
            make_dataframe(spark, rows, VECTOR_SCHEMA), pivot_rate=0
        ),
        expected,
    )


def test_similarity_threshold_uses_double_precision(spark):
    cosines = {0: 0.98 + 1e-12, 1: 0.98 - 1e-12}
    rows = [(2 * label, [1, 0], label) for label in cosines]
    rows += [
        (2 * label + 1, [cosine, math.sqrt(1 - cosine**2)], label)
        for label, cosine in cosines.items()
    ]
    expected = [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True), (3, 0, 3, True)]
    assert_same_rows(
        near_duplicate_vectors(make_dataframe(spark, rows, VECTOR_SCHEMA)), expected
    )


def test_vector_is_shuffled_once_per_cell_group(spark):
    rows = [
        (node, 0, vector.tolist())
        for node, vector in enumerate(np.random.default_rng(0).normal(size=(900, 64)))
    ]
    assignments = collect_dicts(
        assign_cells(
            make_dataframe(
                spark, rows, "node bigint, space int, embedding array<double>"
            ),
            0.2,
            1,
            300,
        )
    )
    assert all(
        sum(cell_group["n_cells"] for cell_group in row["trips"]) == len(row["cells"])
        for row in assignments
    )
    assert (
        max(len(row["trips"]) for row in assignments)
        <= 4
        < np.mean([len(row["cells"]) for row in assignments])
    )


def test_vectors_are_replicated_only_to_nearby_cells(spark):
    rows = [
        (node, 0, vector.tolist())
        for node, vector in enumerate(np.random.default_rng(0).normal(size=(900, 3)))
    ]
    assignments = collect_dicts(
        assign_cells(
            make_dataframe(
                spark, rows, "node bigint, space int, embedding array<double>"
            ),
            0.2,
            1,
            100,
        )
    )
    assert len({row["home"] for row in assignments}) > 15
    assert 1 < np.mean([len(row["cells"]) for row in assignments]) < 3


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
    ]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        *[
            (20, [7, 1, 0], 1),
            (21, [7, 0, 1], 1),
            (22, [7, 1, 0], 2),
            (23, [7, 1], 1),
            (24, [-7, -1, 0], 1),
        ],
        *[(25, [7, 1, 0], None), (26, [7, 1, 0], None)],
        *[
            (30, [0, 1, 0], 1),
            (30, [0, 1, 0], 1),
            (30, [0, 0, 1], 1),
            (None, [0, 2, 0], 1),
            (None, [0, -1, 0], 1),
        ],
    ]
    expected = brute_force_duplicate_groups(rows)
    assert {(21, 1, 20, False), (30, 2, 30, True), (None, 2, 30, False)} <= set(
        expected
    )
    extreme_rows = [(40, [1e200, 1e200], 3), (41, [1e-200, 1e-200], 3)]
    vectors_df = with_conflicting_columns(
        make_dataframe(spark, rows + extreme_rows, VECTOR_SCHEMA),
        "n_links",
        "space",
        "fingerprint",
    )
    assert_same_rows(
        near_duplicate_vectors(vectors_df),
        [*expected, (40, 1, 40, True), (41, 1, 40, False)],
    )


def test_empty_table(spark):
    assert (
        near_duplicate_vectors(make_dataframe(spark, [], VECTOR_SCHEMA)).collect() == []
    )
