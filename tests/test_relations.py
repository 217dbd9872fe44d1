"""Tests for correlations, factors, clusters and nearest neighbours, including code paths only large markets reach."""

from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest

from candlemill.conventions import DateRange
from candlemill.models.correlation import (
    closest_peers,
    comoving_groups,
    pair_correlations,
)
from candlemill.models.factor import compute_market_factor
from candlemill.models.neighbours import find_similar_stocks
from candlemill.models.shapes import cluster_shapes, refine_clusters
from candlemill.operators.components import connected_components
from candlemill.queries import relations
from candlemill.schemas import BARS, LISTING
from candlemill.sources.dataset import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    bar,
    make_dataframe,
    collect_rows,
    run_sql,
    settings,
    write_dataset,
)

YEAR = DateRange(date(2024, 3, 1), date(2025, 2, 28))
SHAPE_SCHEMA = "code string, shape array<double>"


def build_return_matrix(returns: brute_force.Series) -> np.ndarray:
    days = sorted({day for entries in returns.values() for day in entries})
    return np.array(
        [[entries.get(day, 0.0) for day in days] for entries in returns.values()]
    )


def check_neighbours_and_get_recall(
    result_df, data_dir: str, min_returns: int
) -> float:
    """Validate ranks, uniqueness and similarities, then return recall against the exact five nearest neighbours."""
    year_returns = {
        code: {
            day: value
            for day, value in entries.items()
            if YEAR.start <= day <= YEAR.end
        }
        for code, entries in brute_force.returns(data_dir).items()
    }
    eligible_returns = {
        code: entries
        for code, entries in year_returns.items()
        if len(entries) >= min_returns and any(entries.values())
    }
    vectors = build_return_matrix(eligible_returns)
    index_by_code = {code: i for i, code in enumerate(eligible_returns)}
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T - 9 * np.eye(len(vectors))
    fifth_best = np.sort(cosines, axis=1)[:, -5]

    rows = sorted(collect_rows(result_df))
    assert [row[:2] for row in rows] == [
        (code, rank) for code in sorted(index_by_code) for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    exact_similarities = [
        cosines[index_by_code[code], index_by_code[neighbour]]
        for code, _, neighbour, _ in rows
    ]
    assert [row[3] for row in rows] == pytest.approx(exact_similarities, abs=1e-12)
    return np.mean(
        [
            similarity >= fifth_best[index_by_code[code]] - 1e-12
            for code, _, _, similarity in rows
        ]
    )


def test_splitting_industry_into_blocks_preserves_pairs_and_groups(spark, dataset):
    stocks_df = read_table(spark, dataset, "stocks")
    listing_df = read_table(spark, dataset, "listing")
    pairs_sql = relations.INDUSTRY_PAIR_CORRELATIONS_SQL
    groups_sql = relations.COMOVEMENT_GROUPS_SQL
    assert_same_rows(
        pair_correlations(stocks_df, listing_df, block_size=3),
        run_sql(dataset, pairs_sql),
    )
    assert_same_rows(
        comoving_groups(stocks_df, listing_df, block_size=3),
        run_sql(dataset, groups_sql),
    )
    assert_same_rows(
        closest_peers(stocks_df, listing_df, block_size=3),
        run_sql(dataset, relations.TOP_CORRELATED_PEERS_SQL),
    )


def test_correlation_is_undefined_for_constant_returns_and_exact_for_near_constant_returns(
    spark,
):
    noise = np.random.default_rng(4).normal(size=16)
    returns = {
        "STEADY": 0 * noise + 0.25,
        "NEARLY": 1e-7 * noise + 0.1,
        "FROZEN": 0 * noise,
        "NOISY": 0.01 * noise,
    }
    rows = [
        bar(code, datetime(2024, 6, 1 + day), close)
        for code in returns
        for day, close in enumerate(np.cumprod(1 + returns[code]))
    ]
    listing = [
        (row_id, date(2025, 2, 28), code, None, None, None, "Fish")
        for row_id, code in enumerate(returns)
    ]
    pairs_df = pair_correlations(
        make_dataframe(spark, rows, BARS),
        make_dataframe(spark, listing, LISTING),
        min_dates=15,
    )
    assert pairs_df.count() == 6
    assert_same_rows(
        pairs_df.dropna().select("code_a", "code_b", "correlation"),
        [("NEARLY", "NOISY", 1.0)],
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(500, 700)),
        (1000, 1000),
        (900, 500),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 500) for node in [*range(501, 700), 900]
    ]
    assert_same_rows(
        connected_components(make_dataframe(spark, edges, "a int, b int")), expected
    )


def write_market_dataset(
    output_dir: Path, returns: np.ndarray, start: datetime = datetime(2024, 6, 1)
) -> str:
    """Write a dataset with one stock per row of ``returns``, given as daily log returns in percent."""
    closes = 100 * np.exp(np.cumsum(0.01 * returns, axis=1))
    rows = [
        bar(f"{code:04d}", start + timedelta(day), close)
        for (code, day), close in np.ndenumerate(closes)
    ]
    return write_dataset(output_dir, {"stocks": rows})


def assert_leading_singular_vector(spark, dataset: str) -> None:
    returns = brute_force.returns(dataset)
    vectors, singular_values, _ = np.linalg.svd(
        build_return_matrix(returns), full_matrices=False
    )
    loadings = vectors[:, 0] * np.sign(vectors[:, 0].sum())
    explained_ratio = float(singular_values[0] ** 2 / (singular_values**2).sum())
    expected = [
        (code, float(loading), explained_ratio)
        for code, loading in zip(returns, loadings)
    ]
    assert_same_rows(relations.leading_market_factor(spark, dataset), expected)


def test_market_factor_is_leading_singular_vector(spark, dataset):
    assert_leading_singular_vector(spark, dataset)


@pytest.mark.parametrize("dates", [90, 2500])
def test_finds_weak_factor_in_short_and_long_histories(spark, tmp_path, dates):
    assert_leading_singular_vector(
        spark,
        write_market_dataset(
            tmp_path, np.random.default_rng(0).normal(size=(70, dates))
        ),
    )


def test_market_factor_is_empty_for_constant_prices(spark, awkward):
    assert (
        compute_market_factor(
            read_table(spark, awkward, "stocks").filter("code = 'FLAT'")
        ).collect()
        == []
    )


def test_clustering_converges_and_is_deterministic(spark, dataset, tmp_path):
    shapes = {}
    for code, entries in brute_force.returns(dataset).items():
        year_returns = {
            day: value for day, value in entries.items() if day.year == 2024
        }
        returns_by_month = [
            [value for day, value in year_returns.items() if day.month == month]
            for month in range(1, 13)
        ]
        if all(returns_by_month):
            shapes[code] = [sum(month_returns) for month_returns in returns_by_month]
    rows = sorted(
        collect_rows(relations.cluster_price_shapes(spark, dataset, str(tmp_path)))
    )
    assert [row[0] for row in rows] == sorted(shapes)

    points = np.array([shapes[row[0]] for row in rows])
    labels = np.array([row[1] for row in rows])
    assert list(dict.fromkeys(labels)) == list(range(1, 9))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 9)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels - 1]
    assert [row[2] for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances > distances.min(axis=1)).mean() <= 0.01
    expected_centroids = [
        (i + 1, int((labels == i + 1).sum()), *centroid)
        for i, centroid in enumerate(centroids.tolist())
    ]
    stored_centroids = collect_rows(spark.read.parquet(f"{tmp_path}/centres"))
    assert_same_rows(
        [(label, size, *centroid) for label, size, centroid in stored_centroids],
        expected_centroids,
    )
    alternate_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, alternate_conf):
        assert_same_rows(relations.cluster_price_shapes(spark, dataset), rows)


@pytest.mark.parametrize("distinct", [1, 3])
def test_cluster_count_is_capped_by_distinct_shapes(spark, distinct):
    shapes_df = make_dataframe(
        spark,
        [(f"{i:02d}", [0.1 * (i % distinct + 1)] * 12) for i in range(30)],
        SHAPE_SCHEMA,
    )
    assert_same_rows(
        cluster_shapes(shapes_df).members,
        [(f"{i:02d}", i % distinct + 1, 0.0) for i in range(30)],
    )


def test_empty_cluster_is_reseeded(spark):
    shapes_df = make_dataframe(
        spark,
        [(code, [float(i**2)] * 12) for i, code in enumerate("ABC")],
        SHAPE_SCHEMA,
    )
    members_df = refine_clusters(
        shapes_df, [[0.0] * 12, [50.0] * 12, [60.0] * 12], 3
    ).members
    assert_same_rows(members_df, [("A", 1, 0.0), ("B", 2, 0.0), ("C", 3, 0.0)])


def test_neighbour_search_meets_recall_target(spark, dataset):
    assert (
        check_neighbours_and_get_recall(
            relations.approx_similar_stocks(spark, dataset), dataset, 120
        )
        >= 0.9
    )


def test_neighbour_search_meets_recall_target_on_larger_dataset(spark, sample):
    data_dir = str(Path(sample).with_name("sf0.1"))
    assert (
        check_neighbours_and_get_recall(
            relations.approx_similar_stocks(spark, data_dir), data_dir, 120
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "industry_weight", [1.0, 0.0], ids=["industries", "pure noise"]
)
def test_recall_holds_across_many_cells_with_duplicate_series(
    spark, tmp_path, industry_weight
):
    rng = np.random.default_rng(3)
    returns = industry_weight * rng.normal(size=(60, 40)).repeat(
        10, axis=0
    ) + rng.normal(size=(600, 40))
    data_dir = write_market_dataset(
        tmp_path, np.vstack([returns, returns[:1].repeat(300, axis=0)])
    )
    search = find_similar_stocks(
        read_table(spark, data_dir, "stocks"), YEAR, min_returns=30, shard_size=64
    )
    assert check_neighbours_and_get_recall(search.neighbours, data_dir, 30) >= 0.9


def test_cell_larger_than_one_tile_keeps_full_recall(spark, tmp_path):
    rng = np.random.default_rng(5)
    returns = rng.normal(size=(80, 40))
    data_dir = write_market_dataset(
        tmp_path, np.vstack([returns, returns[:1].repeat(150, axis=0)])
    )
    search = find_similar_stocks(
        read_table(spark, data_dir, "stocks"),
        YEAR,
        min_returns=30,
        recall=1,
        shard_size=2,
    )
    assert (
        check_neighbours_and_get_recall(search.neighbours, data_dir, 30) == 1
        and search.compared_share == 1
    )


def test_compared_pair_fraction_decreases_with_market_size(spark, tmp_path):
    rng = np.random.default_rng(4)
    compared_fractions = []
    for num_industries in (10, 400):
        industry_returns = rng.normal(size=(num_industries, 32)).repeat(10, axis=0)
        data_dir = write_market_dataset(
            tmp_path / str(num_industries),
            industry_returns + 0.3 * rng.normal(size=industry_returns.shape),
        )
        search = find_similar_stocks(
            read_table(spark, data_dir, "stocks"), YEAR, min_returns=30
        )
        assert check_neighbours_and_get_recall(search.neighbours, data_dir, 30) >= 0.9
        compared_fractions.append(search.compared_share)
    assert compared_fractions[1] < 0.6 * compared_fractions[0]
