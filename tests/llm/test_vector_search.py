"""Test exact and approximate vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from farehouse.llm import queries, queries_sql
from farehouse.llm.kmeans_tree import CosineIndex, KMeansTree
from farehouse.llm.threshold_search import SortedLists, top_inner_products
from tests.compare import assert_tables_equal, to_multiset, run_sql
from tests.llm.made_up import make_embeddings_df, with_conflicting_columns

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_threshold_search_matches_brute_force(spread):
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-spread, spread + 1, (2000, 4))
    ids = rng.permutation(2000)
    index = SortedLists(ids, matrix)
    for query in [*rng.integers(-spread, spread + 1, (40, 4)), np.zeros(4, np.int64)]:
        row_indices, scores = index.top(query, 7, excluded_id=0)
        expected = sorted(
            (-score, row_id)
            for score, row_id in zip(matrix @ query, ids)
            if row_id != 0
        )[:7]
        assert list(zip(-scores, ids[row_indices])) == expected


def test_threshold_search_prunes_most_rows():
    matrix = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    index = SortedLists(np.arange(len(matrix)), matrix)
    index.top(np.array([3, -2]), 5)
    assert index.rows_scored < len(matrix) / 8


def test_exact_search_across_blocks_with_edge_case_vectors(spread_spark):
    vectors = np.random.default_rng(1).normal(size=(60, 3)).round(1).tolist()
    vectors += [*[[0.5, 0.5, 0.5]] * 30, [], [9.0], [1e30] * 4]
    ids = [*range(len(vectors)), 5]
    df = make_embeddings_df(
        spread_spark,
        [*vectors, vectors[5], *INVALID_VECTORS, [1.0]],
        [*ids, 200, 202, 204, 206, None],
    )
    df = with_conflicting_columns(df)
    actual_df = top_inner_products(
        df,
        df.filter("vec_id % 2 = 0 OR vec_id = 5"),
        4,
        rows_per_block=20,
        queries_per_block=20,
    )

    def score(left_id, right_id):
        quantized = (
            [min(math.floor(256 * x), 2**63 - 1) for x in vectors[index]]
            for index in (left_id, right_id)
        )
        return min(max(sum(x * y for x, y in zip(*quantized)), -(2**63)), 2**63 - 1)

    assert to_multiset(actual_df) == to_multiset(
        (query, rank, vec_id, score(query, vec_id))
        for query in [*range(0, len(vectors), 2), 5]
        for rank, vec_id in enumerate(
            sorted((i for i in ids if i != query), key=lambda i: (-score(query, i), i))[
                :4
            ],
            1,
        )
    )


def test_exact_neighbours_match_reference_sql(spark, data_dir):
    snapshot_dir = data_dir / "sf0.01"
    assert_tables_equal(
        queries.exact_neighbours(spark, str(snapshot_dir)),
        run_sql(snapshot_dir, queries_sql.HIGHEST_INNER_PRODUCTS),
    )


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(0).normal(size=(600, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree(points, branching=3, leaf_size=10)
    for point, leaf in zip(points[:30], tree.leaf_of(points)):
        visit_order = list(tree.best_bins_first(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.leaves)
        )


def test_approximate_neighbours_meet_recall_target_with_exact_scores(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = points @ points.T
    np.fill_diagonal(cosines, -2)
    ground_truth = {
        (query, vec_id)
        for query in range(0, len(points), 50)
        for vec_id in np.argsort(-cosines[query])[:5]
    }
    actual = queries.approximate_neighbours(spark, str(data_dir / "sf0.1")).collect()
    assert len(actual) == len(ground_truth)
    assert sum(
        (row.query_id, row.vec_id) in ground_truth for row in actual
    ) >= 0.9 * len(ground_truth)
    expected = [cosines[row.query_id, row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-14)


def test_calibration_generalizes_to_out_of_sample_queries_and_rows(spread_spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 12))[rng.integers(0, 40, 3000)] + rng.normal(
        scale=0.3, size=(3000, 12)
    )
    df = make_embeddings_df(spread_spark, points.tolist())
    index = CosineIndex(
        df, sample_size=1000, branching=6, leaf_size=10, rows_per_block=400
    )
    actual = index.search(
        df.filter("vec_id % 5 = 0"), 5, calibration_queries=100, queries_per_block=250
    ).collect()
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ground_truth = {
        (query, vec_id)
        for query in range(0, 3000, 5)
        for vec_id in np.argsort(-points @ points[query])[1:6]
    }
    assert (
        0.9 * len(ground_truth)
        <= sum((row.query_id, row.id) in ground_truth for row in actual)
        < len(ground_truth)
    )


def test_duplicate_vectors_are_distributed_across_blocks_and_ties_break_by_id(spark):
    vectors = [
        *[[0.1, 0.7, 0.3]] * 200,
        [1e300, 0.0],
        [1e-300],
        [0.0, 0.0],
        [],
        *INVALID_VECTORS,
    ]
    df = with_conflicting_columns(make_embeddings_df(spark, vectors))
    index = CosineIndex(df, rows_per_block=40)
    assert max(to_multiset(index.rows, "row_block").values()) < 70
    actual = index.search(df.filter("vec_id IN (1, 201) OR vec_id > 201"), 3).collect()
    assert sorted(row[:3] for row in actual) == [
        (1, 1, 0),
        (1, 2, 2),
        (1, 3, 3),
        (201, 1, 200),
        (201, 2, 0),
        (201, 3, 1),
    ]


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([[1.0]], []), ([[1.0], [2.0]], [(0, 1, 1), (1, 1, 0)])],
)
def test_search_with_fewer_than_k_candidates(spark, vectors, expected):
    df = make_embeddings_df(spark, vectors)
    for actual_df in (top_inner_products(df, df, 5), CosineIndex(df).search(df, 5)):
        assert to_multiset(actual_df, "query_id", "rank", "id") == to_multiset(expected)
