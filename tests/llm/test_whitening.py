import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import queries
from candlemill.llm.eigen import (
    count_eigenvalues_below,
    leading_eigenpairs,
    tridiagonalise,
)
from candlemill.llm.whitening import (
    centred_moments,
    fit_whitening,
    identity_error,
    whiten,
    fit_whitening_from_moments,
)
from tests.llm.corpus import (
    collect_dicts,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    get_executed_plan,
    read_records,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def vectors(spark, matrix):
    return make_dataframe(
        spark, enumerate(np.asarray(matrix, float).tolist()), VECTOR_SCHEMA
    ).repartition(3)


def assert_leading_eigenpairs(matrix: np.ndarray, count: int) -> None:
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
    tolerance = 1e-12 * np.abs(matrix).max()
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:count], rel=0, abs=tolerance
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-11
    )


def reference_whitening_report(rows: list[tuple]) -> list[tuple]:
    """Compute the expected ``whitened_embeddings`` rows using exact integers and a general-purpose eigensolver."""
    valid_rows = [
        (vec_id, row)
        for vec_id, row in rows
        if row is not None and all(x is not None and x - x == 0 for x in row)
    ]
    quantized_rows = [
        (vec_id, tuple(math.floor(256 * x) for x in row)) for vec_id, row in valid_rows
    ]
    distinct_vectors = np.array(sorted({row for _, row in quantized_rows}))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0).tolist()
    covariance = np.cov(distinct_vectors.T, bias=True)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    report = []
    for component, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues[:-5:-1], eigenvectors.T[::-1]), start=1
    ):
        eigenvector = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        for vec_id, row in quantized_rows if eigenvalue > 1e-9 else ():
            deviation = sum((n * x - total) ** 2 for x, total in zip(row, sums))
            whitened = float(
                (row - distinct_vectors.mean(axis=0)) @ eigenvector / eigenvalue**0.5
            )
            explained_ratio = float(eigenvalue / covariance.trace())
            report.append(
                (
                    vec_id,
                    component,
                    n,
                    deviation if deviation < 2**63 else None,
                    whitened,
                    explained_ratio,
                    0.0,
                )
            )
    return report


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([0, 1e-9, 1, 1 + 1e-13, 1 + 1e-6, 2, -3]),
        min_size=1,
        max_size=12,
    ),
    st.integers(0, 99),
)
def test_repeated_and_clustered_eigenvalues_have_orthogonal_eigenvectors(
    eigenvalues, seed
):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    ).Q
    matrix = basis * eigenvalues @ basis.T
    assert_leading_eigenpairs((matrix + matrix.T) / 2, len(eigenvalues))
    assert_leading_eigenpairs(np.diag(eigenvalues).astype(float), 4)


@pytest.mark.parametrize("scale", [1e-150, 1, 1e150])
def test_resolves_close_eigenvalue_pairs_of_wilkinson_matrix(scale):
    wilkinson = (
        np.diag(np.abs(np.arange(-10.0, 11))) + np.eye(21, k=1) + np.eye(21, k=-1)
    )
    assert_leading_eigenpairs(scale * np.kron(np.eye(3), wilkinson), 30)


def test_tridiagonal_sturm_counts_match_original_matrix():
    matrix = np.cov(np.random.default_rng(0).standard_normal((9, 30)))
    shifts = np.linspace(-1, 3, 50)
    assert (
        count_eigenvalues_below(*tridiagonalise(matrix)[:2], shifts)
        == np.linalg.eigvalsh(matrix).searchsorted(shifts)
    ).all()


def test_covariance_is_numerically_stable_with_large_mean(spark):
    offsets = np.random.default_rng(0).integers(-50, 50, (3000, 5))
    moments = centred_moments(vectors(spark, offsets + 1e10))
    assert moments.count == 3000 and moments.covariance == pytest.approx(
        np.cov(offsets.T, bias=True), abs=1e-9
    )


def test_identity_error_is_zero_on_training_data_and_detects_drift(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) + 5
    model = fit_whitening(vectors(spark, matrix), components=10)
    assert len(model.variances) == 6 and model.explained.sum() == pytest.approx(1)
    assert identity_error(vectors(spark, matrix), model) < 1e-10
    assert identity_error(vectors(spark, 2 * matrix), model) == pytest.approx(3)


def test_merged_batch_moments_match_full_dataset(spark):
    matrix = np.random.default_rng(0).integers(-50, 50, (300, 3)) + np.repeat(
        [[1e8, 0, 0], [1e8, 90, 9]], 150, axis=0
    )
    matrix[:100, 2] = 0
    moments_2d, empty_moments, moments_3d = (
        centred_moments(vectors(spark, batch))
        for batch in (matrix[:100, :2], [], matrix[100:])
    )
    merged = empty_moments + empty_moments + moments_2d + moments_3d
    assert merged.count == 300 and merged.mean == pytest.approx(
        matrix.mean(axis=0), rel=1e-12
    )
    assert merged.covariance == pytest.approx(np.cov(matrix.T, bias=True), abs=1e-6)
    assert fit_whitening_from_moments(merged, 2).variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[:0:-1]
    )


def test_filter_on_result_does_not_reevaluate_projection_udf(spark):
    vectors_df = vectors(spark, np.eye(3))
    assert (
        get_executed_plan(
            whiten(vectors_df, fit_whitening(vectors_df, 1)).filter("whitened[0] > 0")
        ).count("ArrowEvalPython")
        == 1
    )


def test_sample_corpus_matches_reference(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_records(sample, "embeddings")
    ]
    assert_same_rows(
        queries.whitened_embeddings(spark, sample), reference_whitening_report(rows)
    )


@pytest.mark.parametrize("scale", [1, 1e9])
def test_job_fits_on_distinct_vectors_and_skips_zero_variance_components(
    spark, tmp_path, scale
):
    rows = [
        (1, [scale, 0.0, 7.0]),
        (None, [0.0, -2.0 * scale, 7.0]),
        (3, [-0.0, 0.001, 7.0]),
        (3, [0.0, 0.0, 7.0]),
    ]
    rows += [
        rows[0],
        (4, None),
        (5, [None, 1.0, 1.0]),
        (6, [math.nan, 1.0, 1.0]),
        (7, [1.0, -math.inf, 1.0]),
    ]
    pq.write_table(
        make_arrow_table(rows, VECTOR_SCHEMA), tmp_path / "embeddings.parquet"
    )
    expected = reference_whitening_report(rows)
    assert len(expected) == 10
    assert_same_rows(queries.whitened_embeddings(spark, str(tmp_path)), expected)


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 1.0]),
        (None, [0.0, -1.0]),
        (5, []),
    ] * 2
    vectors_df = with_conflicting_columns(
        make_dataframe(
            spark,
            [*valid_rows, (6, None), (7, [None, 1.0]), (8, [math.inf])],
            VECTOR_SCHEMA,
        )
    )
    model = fit_whitening(with_conflicting_columns(vectors_df, "vector"), components=2)
    assert model.count == 10 and model.variances == pytest.approx([0.4, 0.4])
    results = collect_dicts(
        whiten(with_conflicting_columns(vectors_df, "whitened"), model)
    )
    assert preserves_conflicting_columns(results)
    assert_same_rows(
        [
            (row["vec_id"], row["whitened"] and math.hypot(*row["whitened"]))
            for row in results
        ],
        [(vec_id, 2.5**0.5 if vector else 0.0) for vec_id, vector in valid_rows]
        + [(6, None), (7, None), (8, None)],
    )
    assert whiten(
        vectors(spark, [[0, 0, *range(100_000)]]), model
    ).first().whitened == [0, 0]


@pytest.mark.parametrize("matrix", [[], [[]], [[0.1, 0.7]] * 3])
def test_zero_variance_tables_have_no_components(spark, tmp_path, matrix):
    model = fit_whitening(vectors(spark, matrix), components=2)
    assert [
        row.whitened for row in whiten(vectors(spark, matrix), model).collect()
    ] == [[]] * len(matrix)
    vectors(spark, matrix).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
