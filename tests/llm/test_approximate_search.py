import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_embeddings_df, collect_sorted_rows
from wardhouse.llm.approximate_search import build_index, nearest_neighbours
from wardhouse.llm.cross_polytope import CrossPolytopeHash, pseudo_rotations
from wardhouse.llm.queries import approximate_neighbours


def validate_and_compute_recall(result_df, points, query_ids):
    """Validate each query's ranks and distances, then return recall@10."""
    rows, hits = collect_sorted_rows(result_df), 0
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    for query_index, query_id in enumerate(query_ids):
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        distances[query_id] = math.inf
        neighbours = [
            (score, vec_id) for _, _, vec_id, score in rows[10 * query_index :][:10]
        ]
        assert neighbours == sorted(neighbours)
        assert [score for score, _ in neighbours] == pytest.approx(
            distances[[i for _, i in neighbours]], rel=1e-12
        )
        hits += len(
            {i for _, i in neighbours} & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / len(rows)


def test_fast_transform_matches_hadamard_matrix_multiplication():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(5, 16))
    signs = rng.choice(np.float32([-1, 1]), (3, 16, 2))
    hadamard = np.array(
        [[(-1) ** (i & j).bit_count() / 4 for j in range(16)] for i in range(16)]
    )
    for rotation in range(2):
        expected = vectors
        for sign_flips in signs[..., rotation]:
            expected = (expected * sign_flips) @ hadamard
        assert pseudo_rotations(vectors, signs)[:, rotation] == pytest.approx(
            expected, abs=1e-5
        )


def test_multiprobe_starts_at_query_bucket_and_covers_all_buckets():
    family = CrossPolytopeHash(np.zeros(8), tables=3, bits=6)
    vectors = np.random.default_rng(1).normal(size=(20, 8))
    probes = family.buckets(vectors, 64)
    assert (probes[..., :1] == family.buckets(7 * vectors)).all()
    assert (probes[..., :5] == family.buckets(vectors, 5)).all()
    assert (np.sort(probes.reshape(20, -1)) == np.arange(3 * 64)).all()


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(size=(150, 24)), 20, axis=0)
    points = centres + rng.normal(5, 0.2, centres.shape)
    df = create_embeddings_df(spark, enumerate(points.tolist()))
    index = build_index(df, bucket_rows=20)
    assert index.entries.count() == 3000
    assert index.probes <= 2 and index.measured_recall >= 0.98
    result_df = nearest_neighbours(index, df.filter("vec_id % 50 = 0"))
    assert validate_and_compute_recall(result_df, points, range(0, 3000, 50)) >= 0.95


def test_hash_table_count_grows_with_query_volume(spark):
    points = np.random.default_rng(5).normal(size=(4000, 16))
    df = create_embeddings_df(spark, enumerate(points.tolist()))
    small_index, large_index = (
        build_index(df, bucket_rows=8, queries_per_vector=n) for n in (0.001, 10)
    )
    assert 2 == small_index.family.tables < large_index.family.tables
    assert small_index.probes > large_index.probes
    for index in (small_index, large_index):
        result_df = nearest_neighbours(index, df.filter("vec_id % 50 = 0"))
        assert (
            validate_and_compute_recall(result_df, points, range(0, 4000, 50)) >= 0.95
        )


def test_small_tiles_handle_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(900, 12)) * rng.lognormal(0, 1, (900, 1))
    points[::3] = points[0]
    df = create_embeddings_df(spark, enumerate(points.tolist()))
    index = build_index(df, tables=4)
    queries_df = df.filter("vec_id % 2 = 0")
    result_df = nearest_neighbours(index, queries_df, tile_rows=100)
    assert validate_and_compute_recall(result_df, points, range(0, 900, 2)) >= 0.95
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        nearest_neighbours(index, queries_df)
    )


def test_falls_back_to_exact_search_with_too_few_candidates(spark):
    points = np.random.default_rng(4).normal(size=(30, 16))
    df = create_embeddings_df(spark, enumerate(points.tolist()))
    index = replace(build_index(df, tables=1), probes=1)
    assert (
        validate_and_compute_recall(nearest_neighbours(index, df), points, range(30))
        == 1
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (1, [3.0]),
        (2, [3.0, 8.0]),
        (2, [9.0, 9.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [0.0, -0.0]),
        (7, []),
    ]
    df = create_embeddings_df(spark, valid_rows + invalid_rows).withColumn(
        "buckets", F.lit("x")
    )
    index = build_index(df)
    result_df = nearest_neighbours(index, df.filter("vec_id NOT IN (1, 2)"))
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 4.0), (0, 2, 2, 4.0)]
    assert nearest_neighbours(index, df.limit(0)).count() == 0
    assert nearest_neighbours(build_index(df.limit(0)), df).count() == 0


def test_job_meets_recall_target(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    result_df = approximate_neighbours(spark, str(data_root / "sf0.1"))
    assert (
        validate_and_compute_recall(result_df, points, range(0, len(points), 100))
        >= 0.9
    )
