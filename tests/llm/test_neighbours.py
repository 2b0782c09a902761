"""Check the k-means tree and approximate nearest neighbour search against brute force."""

from dataclasses import replace
from functools import reduce
from math import inf, nan
from operator import add

import numpy as np
import pytest

from tablesync.llm import jobs
from tablesync.llm.kmeans_tree import KMeansTree
from tablesync.llm.neighbours import SearchConfig, VectorIndex, nearest_neighbours
from tests.helpers import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        products = {
            vec_id: np.multiply(vectors[query_id], vectors[vec_id]).tolist()
            for vec_id in vectors
        }
        scores = sorted(
            (-reduce(add, terms), vec_id)
            for vec_id, terms in products.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(scores[:k], 1)
        ]
    return rows


def recall(actual, expected) -> float:
    pairs = [
        {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def make_clustered_vectors(count: int) -> dict:
    """Return vectors with widely varying norms, clustered around twelve directions."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))[rng.integers(0, 12, count)]
    points = (centres + rng.normal(0, 0.3, (count, 8))) * rng.uniform(
        0.2, 3, (count, 1)
    )
    return dict(enumerate(points.tolist()))


def test_traversal_visits_each_leaf_once_and_best_leaf_early():
    points = np.array(list(make_clustered_vectors(2000).values()))
    tree = KMeansTree.fit(points, branching=4, leaf_rows=20)
    leaves = tree.leaves_of(points)
    assert set(leaves) == set(range(tree.leaves))
    visit_orders = [list(tree.best_bins(query)) for query in points[:50]]
    assert all(sorted(order) == list(range(tree.leaves)) for order in visit_orders)
    best_leaves = leaves[np.argmax(points[:50] @ points.T, axis=1)]
    assert (
        np.mean([order.index(leaf) for order, leaf in zip(visit_orders, best_leaves)])
        < tree.leaves / 20
    )


def test_calibration_increases_leaf_visits_until_target_recall_is_met(frame):
    vectors = make_clustered_vectors(2000)
    config = SearchConfig(recall=0.95, calibration_queries=40)
    vectors_df = frame("id bigint, vector array<double>", vectors.items()).coalesce(2)
    index = VectorIndex.build(vectors_df, config)
    queries = vectors_df.where("id % 20 = 0")
    low_recall_calibration = replace(
        index, search=replace(config, recall=0.5)
    ).calibrate(queries)
    calibration = index.calibrate(queries)
    assert low_recall_calibration.visits < calibration.visits < index.tree.leaves / 3
    assert calibration.recall >= 0.95
    actual = index.find(queries, calibration.visits).collect()
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 2000, 20), 20)) >= 0.9
    )


@pytest.mark.parametrize("block_rows", [4096, 12])
def test_breaks_ties_by_smallest_id_when_many_vectors_are_identical(frame, block_rows):
    vectors = make_clustered_vectors(150) | dict.fromkeys(
        range(0, 150, 3), [0.1 * n + 7 for n in range(8)]
    )
    vectors_df = frame(VECTORS_SCHEMA, vectors.items()).coalesce(2)
    config = SearchConfig(neighbours=5, recall=1.0, block_rows=block_rows)
    actual = nearest_neighbours(vectors_df.where("vec_id < 60"), vectors_df, config)
    assert_rows_equal(actual, brute_force_neighbours(vectors, range(60), 5))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(frame):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = frame(VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    vectors_df = with_conflicting_columns(
        vectors_df, "id", "vector", "leaf", "score", "rank"
    )
    actual = nearest_neighbours(
        vectors_df.where("vec_id IS DISTINCT FROM 3"), vectors_df
    )
    assert_rows_equal(
        actual, [(1, 1, 2, 3.0), (1, 2, 3, -1.0), (2, 1, 1, 3.0), (2, 2, 3, -3.0)]
    )


@pytest.mark.parametrize(("queries", "vectors"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(frame, queries, vectors):
    tables = (
        frame(VECTORS_SCHEMA, [(1, [1.0])] * count) for count in (queries, vectors)
    )
    assert_rows_equal(nearest_neighbours(*tables), [])


def test_job_reaches_90_percent_recall_with_exact_scores(spark, sample_dir):
    embeddings = jobs.read(spark, sample_dir, "embeddings")
    vectors = dict(embeddings.select("vec_id", "embedding").collect())
    all_pairs = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], len(vectors)
    )
    expected = [row for row in all_pairs if row[1] <= 20]
    actual = jobs.similar_embeddings(spark, sample_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert {(q, vec_id, s) for q, _, vec_id, s in actual} <= {
        (q, vec_id, s) for q, _, vec_id, s in all_pairs
    }
