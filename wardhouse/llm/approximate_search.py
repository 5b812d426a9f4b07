"""Approximate nearest neighbour search using multiprobe cross-polytope LSH.

The index is a table of vectors and their buckets. Each query is compared only with the buckets it
probes, and candidates are reranked by exact distance. The number of buckets grows with the data,
and the number of probes is tuned to meet a target recall, measured against brute force.
A search shuffles every vector once per hash table, so small query sets are cheaper with few tables.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.batches import to_list_array
from wardhouse.llm.cross_polytope import CrossPolytopeHash
from wardhouse.llm.vectors import (
    as_matrix,
    top_k_per_query,
    partition_and_replicate,
    count_required_partitions,
    search_tiles,
    tile_matrices,
    clean_vectors,
)
from wardhouse.scratch import materialize

TILE_ROWS = 1500
MAX_PROBES = 256
_MIN_BUCKETS = 32
# Approximate number of pairs a tile can compare in the time it takes to shuffle one row.
_PAIRS_PER_SHUFFLED_ROW = 200


@dataclass(frozen=True)
class HashIndex:
    """LSH index. ``entries`` has ``vec_id``, ``embedding`` and ``buckets`` per valid vector."""

    entries: DataFrame
    family: CrossPolytopeHash
    k: int
    probes: int
    measured_recall: float


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    tables: int = 8,
    bucket_rows: int = 400,
    sample_rows: int = 256,
    queries_per_vector: float | None = None,
) -> HashIndex:
    """Build an index over ``vec_id`` and ``embedding`` for ``k``-nearest-neighbour search.

    The centre and the number of probes are fitted on ``sample_rows`` vectors, whose true neighbours
    are computed over all rows by brute force. If ``MAX_PROBES`` per table do not reach
    ``target_recall``, the buckets are made coarser until they do. If the expected
    ``queries_per_vector`` is given, a half and a quarter of ``tables`` are also evaluated, and the
    configuration with the lowest estimated search cost is used.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite component,
    are dropped. Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors
    are zero-padded and other columns are ignored. Empty input produces an empty index.
    """
    vectors = materialize(_filter_searchable_vectors(vectors), "vectors")
    num_vectors, max_dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    padded_dim = 1 << ((max_dim or 1) - 1).bit_length()
    sample_key = F.pmod(
        F.xxhash64(F.lit("sample"), "vec_id"), F.lit(max(1, num_vectors))
    )
    sample_df = (
        vectors.filter(sample_key < 2 * sample_rows)
        .orderBy(sample_key, "vec_id")
        .limit(sample_rows)
    )
    sample = sample_df.toArrow()
    ground_truth = _compute_ground_truth(vectors, sample, k)
    query_matrix, neighbours = (
        as_matrix(table["embedding"], padded_dim) for table in (sample, ground_truth)
    )
    query_rows = pc.index_in(
        ground_truth["query_id"], sample["vec_id"].combine_chunks()
    ).to_numpy()
    centre = query_matrix.sum(axis=0) / max(1, len(query_matrix))
    bits = round(math.log2(max(_MIN_BUCKETS, num_vectors / bucket_rows)))
    divisors = (1,) if queries_per_vector is None else (1, 2, 4)
    configs = (
        _fit_probes(
            CrossPolytopeHash(centre, num_tables, bits),
            query_matrix,
            query_rows,
            neighbours,
            target_recall,
        )
        for num_tables in sorted({math.ceil(tables / divisor) for divisor in divisors})
    )
    family, num_probes, measured_recall = min(
        configs,
        key=lambda config: _estimate_search_cost(
            *config[:2], num_vectors, queries_per_vector or 0
        ),
    )
    entries_df = materialize(
        vectors.withColumn("buckets", _hash_to_buckets(family, 1)), "vector-index"
    )
    return HashIndex(entries_df, family, k, num_probes, measured_recall)


def nearest_neighbours(
    index: HashIndex, queries: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, excluding self-matches.

    The result has ``query_id``, ``rank`` (1-based, ties broken by ascending id), ``vec_id`` and
    ``score``, the double-precision Euclidean distance between the original vectors. Queries are
    cleaned like the indexed vectors. Buckets with more than ``tile_rows`` vectors or queries are
    split into tiles, and queries with fewer than ``k`` candidates fall back to brute force.
    """
    hashed_queries_df = _filter_searchable_vectors(queries).withColumn(
        "buckets", _hash_to_buckets(index.family, index.probes)
    )
    queries = materialize(hashed_queries_df, "probes")
    entries_df, probes_df = (
        df.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))
        for df in (index.entries, queries)
    )
    skewed_df = materialize(
        _find_skewed_buckets(entries_df, probes_df, tile_rows), "crowded-buckets"
    )
    shards, blocks = (
        (name, F.coalesce(f"{name}s", F.lit(1))) for name in ("shard", "block")
    )
    neighbours_df = search_tiles(
        partition_and_replicate(
            entries_df.join(skewed_df, "bucket", "left"), shards, blocks
        ).drop("shards", "blocks"),
        partition_and_replicate(
            probes_df.join(skewed_df, "bucket", "left"), blocks, shards
        ).drop("shards", "blocks"),
        ["bucket", "shard", "block"],
        partial(_rerank, index.k),
        "float64",
    )
    neighbours_df = materialize(
        top_k_per_query(neighbours_df, F.asc("score"), index.k), "neighbours"
    )
    complete_ids_df = neighbours_df.filter(F.col("rank") == index.k).select("query_id")
    incomplete_queries_df = queries.join(
        complete_ids_df.toDF("vec_id"), "vec_id", "left_anti"
    )
    if incomplete_queries_df.isEmpty():
        return neighbours_df
    exact_df = exact_neighbours(
        index.entries, incomplete_queries_df, index.k, tile_rows
    )
    return neighbours_df.join(complete_ids_df, "query_id", "left_semi").union(exact_df)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find exact nearest neighbours by tiled brute force. Inputs must already be cleaned."""
    shards = ("shard", F.lit(count_required_partitions(vectors, tile_rows)))
    blocks = ("block", F.lit(count_required_partitions(queries, tile_rows)))
    candidates_df = search_tiles(
        partition_and_replicate(vectors.select("vec_id", "embedding"), shards, blocks),
        partition_and_replicate(queries.select("vec_id", "embedding"), blocks, shards),
        ["shard", "block"],
        partial(_rerank, k),
        "float64",
    )
    return top_k_per_query(candidates_df, F.asc("score"), k)


def _filter_searchable_vectors(df: DataFrame) -> DataFrame:
    return clean_vectors(
        df.filter(F.exists("embedding", lambda component: component != 0))
    )


def _compute_ground_truth(vectors: DataFrame, sample: pa.Table, k: int) -> pa.Table:
    """Find the exact ``k`` nearest neighbours of each sampled vector.

    The sample is sent to every task to avoid shuffling ``vectors``.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                tile = pa.table(batch.slice(start, TILE_ROWS)).sort_by("vec_id")
                yield from _rerank(k, tile, sample).to_batches()

    candidates_df = vectors.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    # Small enough to broadcast: at most k rows per sampled vector.
    return (
        F.broadcast(top_k_per_query(candidates_df, F.asc("score"), k))
        .join(vectors, "vec_id")
        .toArrow()
    )


def _estimate_search_cost(
    family: CrossPolytopeHash,
    num_probes: int,
    num_vectors: int,
    queries_per_vector: float,
) -> float:
    """Estimate the cost of searching ``num_vectors`` vectors, in shuffled rows per vector."""
    cost_per_probe = 1 + num_vectors / (1 << family.bits) / _PAIRS_PER_SHUFFLED_ROW
    return family.tables * (1 + queries_per_vector * num_probes * cost_per_probe)


def _fit_probes(
    family: CrossPolytopeHash,
    queries: np.ndarray,
    query_rows: np.ndarray,
    neighbours: np.ndarray,
    target_recall: float,
) -> tuple[CrossPolytopeHash, int, float]:
    """Find the fewest probes that reach ``target_recall``, reducing the hash bits if necessary.

    Return the hash family, the number of probes and the measured recall.
    """
    if not len(neighbours):
        return family, 1, 1.0
    while True:
        hits = family.buckets(queries, MAX_PROBES)[query_rows] == family.buckets(
            neighbours
        )
        recall_curve = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(axis=0)
        passing_indices = np.flatnonzero(recall_curve >= min(target_recall, 1))
        if len(passing_indices):
            return (
                family,
                int(passing_indices[0]) + 1,
                float(recall_curve[passing_indices[0]]),
            )
        family = replace(family, bits=family.bits - 1)


def _hash_to_buckets(family: CrossPolytopeHash, num_probes: int) -> Column:
    @F.arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        bucket_ids = family.buckets(as_matrix(vectors, len(family.centre)), num_probes)
        return to_list_array(
            bucket_ids.ravel(), np.arange(len(vectors) + 1) * bucket_ids[0].size
        )

    return compute_buckets("embedding")


def _find_skewed_buckets(
    entries_df: DataFrame, probes_df: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the buckets that need multiple vector ``shards`` or query ``blocks``."""
    combined_df = entries_df.select("bucket", F.lit(True).alias("is_entry")).union(
        probes_df.select("bucket", F.lit(False))
    )

    def count_partitions(is_entry: bool) -> Column:
        return F.greatest(
            F.lit(1), F.ceil(F.count_if(F.col("is_entry") == is_entry) / tile_rows)
        )

    counts_df = combined_df.groupBy("bucket").agg(
        count_partitions(True).alias("shards"), count_partitions(False).alias("blocks")
    )
    return counts_df.filter("shards > 1 OR blocks > 1")


def _rerank(k: int, vectors: pa.Table, queries: pa.Table) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within a tile.

    A pair's distance is identical regardless of which tile computes it.
    """
    points, query_matrix = tile_matrices(vectors, queries)
    is_self_match = (
        queries["vec_id"].to_numpy()[:, None] == vectors["vec_id"].to_numpy()
    )
    query_rows, vector_rows = _select_candidate_pairs(
        points, query_matrix, is_self_match, k
    )
    squared_distances = np.zeros(len(vector_rows))
    for point_axis, query_axis in zip(points.T, query_matrix.T):
        squared_distances += (query_axis[query_rows] - point_axis[vector_rows]) ** 2
    distances = np.sqrt(squared_distances)
    order = np.lexsort((distances, query_rows))
    top_indices = order[
        np.arange(len(vector_rows)) - np.searchsorted(query_rows, query_rows) < k
    ]
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_rows[top_indices]),
            "vec_id": vectors["vec_id"].take(vector_rows[top_indices]),
            "score": distances[top_indices],
        }
    )


def _select_candidate_pairs(
    points: np.ndarray, queries: np.ndarray, is_self_match: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Select possible top-``k`` pairs with one matrix product, allowing for rounding error."""
    squared_norm_sums = (queries**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)
    squared_distances = np.where(
        is_self_match, np.inf, squared_norm_sums - 2 * queries @ points.T
    )
    error_bound = squared_norm_sums * (4 * (points.shape[1] + 2) * np.finfo(float).eps)
    kth_index = min(k, len(points)) - 1
    threshold = np.partition(squared_distances + error_bound, kth_index, axis=1)[
        :, [kth_index]
    ]
    return np.nonzero((squared_distances - error_bound <= threshold) & ~is_self_match)
