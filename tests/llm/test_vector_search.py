"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import sql
from tests.samples import make_df, collect_sorted
from tickloom.llm import queries, queries_sql
from tickloom.llm.kd_tree import Best, KdTree, lowest
from tickloom.llm.vector_search import top_inner_products


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


def search(
    tree: KdTree, points: np.ndarray, k: int, kth_scores: np.ndarray | None = None
) -> tuple[Best, int]:
    lower_bounds = (
        np.full(len(points), lowest(points.dtype)) if kth_scores is None else kth_scores
    )
    top_k = Best(lower_bounds, np.zeros(len(points), np.int64), k)
    return top_k, tree.search(np.arange(len(points)), points, top_k)


@pytest.mark.parametrize("largest", [3, 10**9], ids=["many ties", "beyond doubles"])
def test_kd_tree_returns_exact_top_k(largest):
    points = np.random.default_rng(0).integers(-largest, largest, (300, 5))
    top_k, _ = search(
        KdTree.build(np.arange(300), points, leaf_rows=7), points[:20], k=6
    )
    actual = [
        (query_id, rank + 1, top_k.ids[query_id, rank], top_k.scores[query_id, rank])
        for query_id in range(20)
        for rank in range(6)
    ]
    assert actual == brute_force_top_k(
        dict(enumerate(points.tolist())), list(range(20)), 6
    )


def test_bounding_boxes_and_propagated_bound_prune_most_leaves():
    points = np.random.default_rng(1).integers(-1000, 1000, (4096, 3))
    tree = KdTree.build(np.arange(4096), points, leaf_rows=16)
    top_k, leaves_read = search(tree, points[:50], k=5)
    assert leaves_read < 0.05 * 50 * 256
    bounded_top_k, bounded_leaves_read = search(
        tree, points[:50], k=5, kth_scores=top_k.scores[:, 0] + 1
    )
    assert bounded_leaves_read < leaves_read and not bounded_top_k.found.any()


def test_sharded_search_handles_nulls_duplicates_and_mixed_dimensions(spark):
    rng = np.random.default_rng(2)
    vectors = dict(enumerate(rng.integers(-4, 5, (150, 4)).tolist()))
    vectors |= {vec_id: [4, 4, 4, 4] for vec_id in range(150, 230)} | {
        230: [],
        240: [3],
        -10: [1, 2, 3, 4, 5],
    }
    invalid_rows = [(None, [9, 9, 9, 9]), (250, None), (260, [9, None, 9, 9])]
    duplicate_id_rows = [(0, vectors[0]), (10, [9, 9, 9, 9])]
    vectors_df = make_df(
        spark,
        "vec_id long, embedding array<int>, score string, shard string",
        [*vectors.items(), *invalid_rows, *duplicate_id_rows],
    )
    result_df = top_inner_products(
        vectors_df,
        vectors_df.where("vec_id % 10 = 0"),
        7,
        shard_rows=20,
        block_rows=10,
        leaf_rows=4,
    )
    assert collect_sorted(result_df) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 7
    )


def test_search_handles_floats_and_fewer_candidates_than_k(spark):
    vectors = {1: [0.5, -1.0], 2: [0.25, 2.0], 3: [-1.5, 0.125]}
    vectors_df = make_df(
        spark,
        "vec_id long, embedding array<float>",
        [*vectors.items(), (4, [math.nan, 1.0]), (5, [math.inf, 1.0])],
    )
    assert collect_sorted(
        top_inner_products(vectors_df, vectors_df, 20)
    ) == brute_force_top_k(vectors, [1, 2, 3], 20)
    assert collect_sorted(top_inner_products(vectors_df.limit(0), vectors_df, 20)) == []


def test_nearest_vectors_matches_reference_sql(spark, dataset):
    assert_same_rows(
        queries.nearest_vectors(spark, dataset),
        sql(dataset, queries_sql.NEAREST_VECTORS),
    )
