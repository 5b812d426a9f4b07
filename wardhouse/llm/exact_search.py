"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so per-task memory is
bounded regardless of how similar the vectors are. Each block first searches a single shard. Each
query's k-th score from that pass is sent to all other shards as a lower bound, which is used to
prune KD-tree nodes that cannot improve the result.

Each shard is replicated to every block and each block to every shard, so for a given task size,
shuffle volume is minimized when shards and blocks are the same size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.kd_tree import MIN_SCORE, KdTree
from wardhouse.llm.vectors import (
    top_k_per_query,
    partition_and_replicate,
    count_required_partitions,
    search_tiles,
    tile_matrices,
    clean_vectors,
)
from wardhouse.scratch import materialize


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 16_000,
    block_rows: int = 16_000,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product per query, excluding self-matches.

    Both inputs must have ``vec_id`` and ``embedding`` columns. Each component ``x`` is quantized to
    ``floor(scale * x)``, so scores are exact integers. The output columns are ``query_id``,
    ``rank`` (1-based, ties broken by ascending id), ``vec_id`` and ``score``.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded and other
    columns are ignored. The result is empty if either input is empty. Raises ``OverflowError`` if
    components are large enough that a score might need more than 62 bits.
    """
    vectors = materialize(clean_vectors(vectors), "vectors")
    queries = materialize(clean_vectors(queries), "queries")
    shard_count = count_required_partitions(vectors, shard_rows)
    block_count = count_required_partitions(queries, block_rows)
    shard_spec = ("shard", F.lit(shard_count))
    block_spec = ("block", F.lit(block_count))
    is_first_shard = F.col("shard") == F.col("block") % shard_count

    def search(queries_df: DataFrame, first: bool) -> DataFrame:
        return search_tiles(
            partition_and_replicate(vectors, shard_spec, block_spec).filter(
                is_first_shard == first
            ),
            partition_and_replicate(queries_df, block_spec, shard_spec).filter(
                is_first_shard == first
            ),
            ["shard", "block"],
            partial(_search_shard, k, scale),
            "int64",
        )

    candidates = search(queries.withColumn("floor", F.lit(MIN_SCORE)), first=True)
    if shard_count > 1:
        candidates = materialize(candidates, "first-finds")
        kth_score = F.when(F.count("*") == k, F.min("score"))
        lower_bounds = candidates.groupBy(F.col("query_id").alias("vec_id")).agg(
            kth_score.alias("floor")
        )
        candidates = candidates.union(
            search(queries.join(lower_bounds, "vec_id", "left"), first=False)
        )
    return top_k_per_query(candidates, F.desc("score"), k)


def _search_shard(k: int, scale: int, vectors: pa.Table, queries: pa.Table) -> pa.Table:
    points, query_points = (
        np.floor(scale * matrix) for matrix in tile_matrices(vectors, queries)
    )
    exact_dtype = _select_exact_dtype(points, query_points)
    self_indices = pc.index_in(
        queries["vec_id"], vectors["vec_id"].combine_chunks()
    ).fill_null(-1)
    lower_bounds = queries["floor"].fill_null(MIN_SCORE).to_numpy().astype(exact_dtype)
    tree = KdTree(points.astype(exact_dtype))
    row_indices, scores = tree.search(
        query_points.astype(exact_dtype), self_indices.to_numpy(), lower_bounds, k
    )
    valid_mask = row_indices < tree.size
    return pa.table(
        {
            "query_id": queries["vec_id"].take(valid_mask.nonzero()[0]),
            "vec_id": vectors["vec_id"].take(row_indices[valid_mask]),
            "score": scores[valid_mask].astype(np.int64),
        }
    )


def _select_exact_dtype(points: np.ndarray, queries: np.ndarray) -> type:
    """Return float64 (much faster to multiply) if all partial sums stay exact, otherwise int64."""
    abs_score_bound = (np.abs(queries) @ np.abs(points).max(axis=0)).max()
    if not abs_score_bound < -MIN_SCORE:
        raise OverflowError(
            "Inner products may need more than 62 bits; use a smaller scale"
        )
    return np.float64 if abs_score_bound < 1 << 52 else np.int64
