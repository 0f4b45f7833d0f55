"""Test ball-tree top-k search against brute-force scoring."""

import random

import numpy as np

from billgauge.llm.ball_tree import MAX_SCORE, NO_SCORE, BallTree, TopKSearch
from billgauge.llm.top_k import quantize_embeddings, top_k

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def score(a: list[int], b: list[int]) -> int:
        return max(-MAX_SCORE, min(MAX_SCORE, sum(x * y for x, y in zip(a, b))))

    return sorted(
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in queries
        for rank, (negated_score, vec_id) in enumerate(
            sorted((-score(query, v), i) for i, v in vectors if i != query_id)[:k], 1
        )
    )


def test_matches_reference_across_shards_and_blocks_with_ties_and_edge_cases(spark):
    rng = random.Random(0)
    values = [[rng.randint(-3, 3) for _ in range(4)] for _ in range(300)] + [
        [3, 3, 2, 3]
    ] * 150
    values += [
        [],
        [0, 0, 0, 0],
        [5],
        [1, 1, 1, 1, 9],
        [2**62, 1, 0, 0],
        [-(2**62), 0, 0, 2**53 + 1],
    ]
    vectors = list(zip(rng.sample(range(-500, 500), len(values)), values))
    queries = vectors[::9] + vectors[-5:]
    vectors_df = spark.createDataFrame(
        [*vectors, (600, None), (601, [1, None]), (None, [9])], VECTOR_SCHEMA
    )
    result_df = top_k(
        vectors_df,
        spark.createDataFrame(queries, VECTOR_SCHEMA),
        5,
        shard_rows=90,
        block_rows=20,
        leaf_size=8,
    )
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(
        vectors, queries, 5
    )


def test_quantization_and_search_with_fewer_than_k_vectors(spark):
    invalid_embeddings = [None, [None], [float("nan")], [float("inf")], [float("-inf")]]
    rows = list(enumerate([[0.5, -0.001], [0.999, 1.0], *invalid_embeddings]))
    vectors_df = quantize_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert sorted(map(tuple, vectors_df.collect())) == [(0, [128, -1]), (1, [255, 256])]
    assert sorted(map(tuple, top_k(vectors_df, vectors_df, 5).collect())) == [
        (0, 1, 1, 32384),
        (1, 1, 0, 32384),
    ]


def test_bounds_and_shared_score_thresholds_prune_most_pairs():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-500, 500, (40, 8)).repeat(100, axis=0) + rng.integers(
        -9, 9, (4000, 8)
    )
    tree = BallTree.build(np.arange(4000), vectors, 16)
    queries = vectors[::40]
    baseline = TopKSearch(tree, queries, 5, np.full(100, NO_SCORE))
    assert (
        baseline.run()[2].reshape(100, 5) == -np.sort(-queries @ vectors.T)[:, :5]
    ).all()
    thresholded = TopKSearch(tree, queries, 5, baseline.floors * 2)
    assert not len(thresholded.run()[0])
    assert thresholded.pairs_scored < baseline.pairs_scored < 100 * 4000 / 4
