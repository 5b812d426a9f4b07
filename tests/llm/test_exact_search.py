import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import create_embeddings_df, collect_sorted_rows, query_duckdb
from wardhouse.llm.exact_search import top_inner_products
from wardhouse.llm.kd_tree import MIN_SCORE, KdTree
from wardhouse.llm.queries import TOP_INNER_PRODUCTS_SQL, highest_inner_products


def brute_force_top_k(vectors, query_ids, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], v))
            for vec_id, v in quantized.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    ("size", "leaf_rows"), [(1, 2), (2, 2), (5, 2), (257, 2), (1000, 16)]
)
def test_kd_tree_matches_full_sort_with_tied_scores(size, leaf_rows):
    points = np.random.default_rng(size).integers(-3, 4, (size, 3))
    query_rows = np.arange(min(size, 50))
    rows, _ = KdTree(points, leaf_rows).search(
        points[query_rows], query_rows, np.full(len(query_rows), MIN_SCORE), 7
    )
    for query_row, top_rows in zip(query_rows, rows):
        order = np.argsort(-(points @ points[query_row]), kind="stable")
        assert (
            top_rows[top_rows < size].tolist() == order[order != query_row][:7].tolist()
        )


def test_score_lower_bounds_improve_bounding_box_pruning():
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    queries = points[:100]
    query_rows = np.arange(100)
    scan_ratios = []
    for lower_bounds in (np.full(100, MIN_SCORE), (queries @ points.T).max(axis=1)):
        tree = KdTree(points, 32)
        tree.search(queries, query_rows, lower_bounds, 10)
        scan_ratios.append(tree.scanned_leaves / (100 * tree.leaves))
    assert scan_ratios[1] < scan_ratios[0] < 0.02


@pytest.mark.parametrize("spread", [1, 2e5])
def test_sharded_search_matches_brute_force_with_duplicate_vectors(spark, spread):
    points = np.random.default_rng(1).normal(0, spread, (600, 6))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -100))
    df = create_embeddings_df(spark, vectors.items())
    result_df = top_inner_products(
        df, df.filter("vec_id % 20 = 0"), shard_rows=150, block_rows=8
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, range(-100, 500, 20), 10
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_vectors = {
        0: [1.0, -0.5],
        1: [0.0, 0.0],
        2: [-0.0001],
        3: [],
        4: [0.5, 0.5, 9.0],
    }
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    duplicate_id_rows = [(0, [1.0, -0.5]), (4, [0.6])]
    df = create_embeddings_df(
        spark, [*valid_vectors.items(), *invalid_rows, *duplicate_id_rows]
    )
    colliding_df = df.withColumn("floor", F.lit("x"))
    result_df = top_inner_products(colliding_df, colliding_df, shard_rows=2)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        valid_vectors, valid_vectors, 10
    )
    assert top_inner_products(df.limit(0), df).count() == 0
    assert top_inner_products(df, df.limit(0)).count() == 0


def test_raises_when_scores_could_overflow(spark):
    df = create_embeddings_df(spark, [(0, [1e9]), (1, [1e9])])
    with pytest.raises(PythonException, match="62 bits"):
        top_inner_products(df, df).collect()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(TOP_INNER_PRODUCTS_SQL, sample_dir, "embeddings")
    assert collect_sorted_rows(highest_inner_products(spark, sample_dir)) == expected


def test_kd_tree_handles_multiple_query_batches():
    rng = np.random.default_rng(9)
    points = rng.integers(-50, 50, (1024, 2))
    queries = rng.integers(-50, 50, (2500, 2))
    excluded_rows = np.arange(2500) % 1024
    scores = queries @ points.T
    scores[np.arange(2500), excluded_rows] = MIN_SCORE
    rows, top_scores = KdTree(points, leaf_rows=2).search(
        queries, excluded_rows, np.full(2500, MIN_SCORE), 3
    )
    assert (rows == np.argsort(-scores, kind="stable")[:, :3]).all()
    assert (top_scores == np.take_along_axis(scores, rows, axis=1)).all()
