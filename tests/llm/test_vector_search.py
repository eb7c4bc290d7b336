"""Compare ball-tree search with brute-force search."""

import math

import numpy as np

from flowscope.llm import queries
from flowscope.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from flowscope.llm.vector_search import quantize, top_k_inner_products
from tests.checks import assert_rows
from tests.llm.corpora import assert_matches_sql, with_clashing_columns


def make_quantized_vectors(spark, rows: list):
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return quantize(with_clashing_columns(df))


def brute_force_knn(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query in query_ids:
        candidates = vectors.keys() - {query}
        ranked = sorted(
            (-sum(map(int.__mul__, vectors[query], vectors[n])), n) for n in candidates
        )
        neighbours += [
            (query, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def test_sharded_search_handles_ties_duplicates_and_mixed_dimensions(spark):
    points = np.random.default_rng(0).integers(-2, 3, (600, 4)) / 256
    points[::3] = points[0]
    rows = [
        *enumerate(points.tolist()),
        (700, []),
        (707, [-1.0]),
        (-7, [0.0, 0.0, 0.0, 0.0, 9.0]),
    ]
    vectors = make_quantized_vectors(spark, rows)
    actual = top_k_inner_products(
        vectors,
        vectors.filter("vec_id % 7 = 0"),
        5,
        shard_rows=50,
        block_rows=9,
        leaf_size=4,
    )
    by_id = dict(vectors.collect())
    assert_rows(actual, brute_force_knn(by_id, [n for n in by_id if n % 7 == 0], 5))


def test_invalid_vectors_are_dropped_and_large_scores_stay_exact(spark):
    large = 2**22 + 1 / 256
    valid = [
        (1, [large, -0.001]),
        (2, [0.0, 0.0]),
        (2, [large, 0.5]),
        (3, [-1.0] * 3_000),
    ]
    invalid = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
    ]
    vectors = make_quantized_vectors(spark, [*valid, *valid, *invalid, (None, [1.0])])
    by_id = {1: [2**30 + 1, -1], 2: [2**30 + 1, 128], 3: [-256] * 3_000}
    assert dict(vectors.collect()) == by_id
    actual = top_k_inner_products(vectors, vectors, 5, shard_rows=1)
    assert_rows(actual, brute_force_knn(by_id, by_id, 5))


def test_empty_corpus_or_query_set_returns_no_rows(spark):
    vectors = make_quantized_vectors(spark, [(1, [1.0]), (2, [1.0])])
    empty = make_quantized_vectors(spark, [])
    assert top_k_inner_products(empty, vectors, 5).count() == 0
    assert top_k_inner_products(vectors, empty, 5).count() == 0


def test_bounds_prune_clustered_data_and_initial_threshold_prunes_more():
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (40, 16))
    points = centres.repeat(100, axis=0) + rng.integers(-5, 5, (4_000, 16))
    tree = BallTreeNode(np.arange(4_000), points, leaf_size=16)
    baseline = TopKSearch(np.full(40, -1), centres, np.full(40, NO_SCORE), 5)
    baseline.run(tree)
    assert (baseline.scores == -np.sort(-centres @ points.T)[:, :5]).all()
    with_threshold = TopKSearch(np.full(40, -1), centres, baseline.scores[:, -1], 5)
    with_threshold.run(tree)
    assert (with_threshold.ids == baseline.ids).all()
    assert with_threshold.comparisons < baseline.comparisons < 0.5 * 40 * 4_000


def test_nearest_vectors_match_sql(spark, medium_tables):
    actual = queries.nearest_vectors(spark, medium_tables)
    assert_matches_sql(actual, medium_tables, queries.NEAREST_VECTORS_SQL)
