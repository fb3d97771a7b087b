"""Test exact top-k nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import kdtree, neighbours, queries
from hearthline.operators.distribution import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_records

LONG_MAX = 2**63 - 1


def brute_force_neighbours(
    rows, query_rows, k, measure="inner_product", skip_own_id=True
):
    def score(left, right):
        n_dims = max(len(left), len(right))
        pairs = zip(
            *([*vector, *[0] * (n_dims - len(vector))] for vector in (left, right))
        )
        terms = (
            a * b if measure == "inner_product" else (a - b) ** 2 for a, b in pairs
        )
        return max(-LONG_MAX, min(LONG_MAX, sum(terms)))

    sign = -1 if measure == "inner_product" else 1
    results = []
    for query_id, query in query_rows:
        candidates = (row for row in rows if not (skip_own_id and row[0] == query_id))
        top_k = sorted(
            (sign * score(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, row[1], sign * row[0]) for rank, row in enumerate(top_k, 1)
        ]
    return sorted(results)


def make_vectors_df(spark, rows, element_type="long"):
    return create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def make_unbounded_nearest(n_queries, k):
    return kdtree.TopKNeighbours(
        np.full(n_queries, np.inf), np.full(n_queries, LONG_MAX), k
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=60
    ),
    st.integers(1, 7),
    st.integers(2, 9),
    st.sampled_from(list(neighbours.MEASURES)),
    st.booleans(),
)
def test_kdtree_search_matches_brute_force(points, k, leaf_rows, measure, as_integer):
    ids = np.arange(len(points))[::-1] - 5
    matrix = np.array(points, float)
    metric, sign = neighbours.MEASURES[measure]
    tree = kdtree.build_tree(ids, matrix, leaf_rows)
    nearest = make_unbounded_nearest(len(ids), k)
    kdtree.search_tree(tree, metric, matrix, ids, nearest, as_integer)
    query_indices, distances, neighbour_ids = nearest.found()
    rows = list(zip(ids.tolist(), points))
    expected = [
        (row[0], *row[2:]) for row in brute_force_neighbours(rows, rows, k, measure)
    ]
    assert sorted(zip(ids[query_indices], neighbour_ids, sign * distances)) == sorted(
        expected
    )


def test_bounding_boxes_are_tight_and_split_at_median():
    points = np.random.default_rng(0).normal(size=(1000, 4)) * [1, 50, 1, 1]
    tree = kdtree.build_tree(np.arange(1000), points, 100)
    assert {len(ids) for ids in tree.ids} == {62, 63}
    assert tree.highs[1][1] <= np.median(points[:, 1]) <= tree.lows[2][1]
    for leaf, leaf_points in enumerate(tree.points):
        assert (tree.lows[15 + leaf] == leaf_points.min(axis=0)).all()
        assert (tree.highs[15 + leaf] == leaf_points.max(axis=0)).all()


@pytest.mark.parametrize("measure", neighbours.MEASURES)
def test_bounds_prune_most_leaves_and_propagated_bound_prunes_more(measure):
    rng = np.random.default_rng(1)
    metric = neighbours.MEASURES[measure][0]
    query_vectors = rng.normal(size=(200, 3))
    large_tree = kdtree.build_tree(np.arange(40_000), rng.normal(size=(40_000, 3)), 16)
    small_tree = kdtree.build_tree(np.arange(4096), rng.normal(size=(4096, 3)), 16)
    first_pass = make_unbounded_nearest(200, 5)
    unbounded = make_unbounded_nearest(200, 5)
    kdtree.search_tree(large_tree, metric, query_vectors, None, first_pass)
    kdtree.search_tree(small_tree, metric, query_vectors, None, unbounded)
    bounded = kdtree.TopKNeighbours(
        first_pass.distances[:, -1], first_pass.ids[:, -1], 5
    )
    kdtree.search_tree(small_tree, metric, query_vectors, None, bounded)
    assert unbounded.n_leaves_scanned < 200 * len(small_tree.ids) / 10
    assert bounded.n_leaves_scanned < 0.7 * unbounded.n_leaves_scanned


def test_search_over_duplicate_vectors_scans_one_leaf():
    tree = kdtree.build_tree(np.arange(4096), np.ones((4096, 8)), 64)
    nearest = make_unbounded_nearest(1, 20)
    kdtree.search_tree(
        tree, kdtree.NEGATIVE_INNER_PRODUCT, np.ones((1, 8)), None, nearest
    )
    assert (nearest.ids[0].tolist(), nearest.n_leaves_scanned) == (list(range(20)), 1)


@pytest.mark.parametrize("measure", neighbours.MEASURES)
def test_search_across_shards_and_query_blocks_matches_brute_force(spark, measure):
    points = np.random.default_rng(2).integers(-3, 4, (900, 5))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    forest = neighbours.build_forest(
        make_vectors_df(spark, rows), shard_rows=45, leaf_rows=4
    )
    assert forest.n_shards == 20
    queries_df = make_vectors_df(spark, rows[::10])
    result_df = neighbours.search_forest(
        forest, queries_df, 7, measure, block_queries=30
    )
    assert collect_records(result_df) == brute_force_neighbours(
        rows, rows[::10], 7, measure
    )


def test_handles_null_duplicate_ragged_and_overflowing_vectors(spark):
    overflow_rows = [
        (20, [2**31 + 1, 2**31]),
        (21, [2**31, 2**31 - 1]),
        (22, [LONG_MAX, LONG_MAX]),
    ]
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (-4, [0, 1, 9]),
        (5, [3, 3]),
        *overflow_rows,
    ]
    rows = [*valid_rows, (5, [4, 4]), (None, [9, 9]), (6, None), (7, [1, None])]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, rows), "id", "vector", "shard", "serial", "score"
    )
    forest = neighbours.build_forest(vectors_df, shard_rows=4, leaf_rows=2)
    result_df = neighbours.search_forest(forest, vectors_df, 50, skip_own_id=False)
    assert collect_records(result_df) == brute_force_neighbours(
        [*valid_rows, (5, [4, 4])], valid_rows[1:], 50, skip_own_id=False
    )


def test_float_search_returns_double_scores_and_skips_non_finite_vectors(spark):
    rows = list(
        enumerate((np.random.default_rng(3).integers(-99, 99, (60, 4)) / 8).tolist())
    )
    vectors_df = make_vectors_df(
        spark, [*rows, (98, [math.nan] * 4), (99, [-math.inf, 0, 0, 0])], "float"
    )
    result_df = neighbours.search_forest(
        neighbours.build_forest(vectors_df, leaf_rows=8), vectors_df, 3
    )
    assert dict(result_df.dtypes)["score"] == "double"
    assert collect_records(result_df) == brute_force_neighbours(rows, rows, 3)


@pytest.mark.parametrize("measure", neighbours.MEASURES)
def test_large_magnitude_vectors_preserve_ranking_and_duplicates_tie(spark, measure):
    points = 1e9 + np.random.default_rng(4).normal(size=(300, 5))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    forest = neighbours.build_forest(
        make_vectors_df(spark, rows, "double"), leaf_rows=7
    )
    result_df = neighbours.search_forest(
        forest, make_vectors_df(spark, rows[::10], "double"), 9, measure
    )
    expected = []
    for query_id, vector in rows[::10]:
        terms = (
            points * vector if measure == "inner_product" else (points - vector) ** 2
        )
        scores = terms.sum(axis=1)
        order = np.argsort(neighbours.MEASURES[measure][1] * scores, kind="stable")
        top_k = enumerate(order[order != query_id][:9], 1)
        expected += [(query_id, rank, vec_id, scores[vec_id]) for rank, vec_id in top_k]
    assert collect_records(result_df) == expected


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors_df(spark, [])
    for indexed_df, queries_df in ((empty_df, vectors_df), (vectors_df, empty_df)):
        result_df = neighbours.search_forest(
            neighbours.build_forest(indexed_df), queries_df
        )
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.isEmpty()
        )


def test_nearest_embeddings_query_matches_full_matrix_product(spark, medium):
    table = pq.read_table(f"{medium}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    quantized = np.floor(64 * np.array(table["embedding"].to_pylist())).astype(int)
    expected = []
    for query_index in np.flatnonzero(ids % 20 == 0):
        scores = quantized @ quantized[query_index]
        top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_index][:20]
        expected += [
            (ids[query_index], rank, ids[i], scores[i])
            for rank, i in enumerate(top_k, 1)
        ]
    result_df = queries.nearest_embeddings(spark, medium)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_records(result_df) == expected
