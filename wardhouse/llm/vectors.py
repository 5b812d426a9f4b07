"""Shared vector search helpers: input cleaning, bounded-size tiling and top-k ranking."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.batches import flatten_lists
from wardhouse.llm.tables import deduplicate_by_id


def clean_vectors(df: DataFrame) -> DataFrame:
    """Return one ``embedding`` per ``vec_id``, dropping rows with nulls or non-finite components.

    Duplicate ids resolve to the lexicographically smallest valid vector.
    """
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    keyed_df = df.select(F.col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    min_vector = F.min(F.struct("vec_id", "embedding"))
    return deduplicate_by_id(
        keyed_df.filter(is_finite), keyed_df.select("vec_id"), min_vector
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors as rows of a float64 matrix, zero-padded to at least ``min_width`` columns."""
    components, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def tile_matrices(
    vectors: pa.Table, queries: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's vector and query matrices, zero-padded to the same width."""
    query_matrix = as_matrix(queries["embedding"])
    vector_matrix = as_matrix(vectors["embedding"], query_matrix.shape[1])
    return vector_matrix, np.pad(
        query_matrix, [(0, 0), (0, vector_matrix.shape[1] - query_matrix.shape[1])]
    )


def count_required_partitions(df: DataFrame, rows_per_partition: int) -> int:
    """Return the number of partitions needed for about ``rows_per_partition`` rows each."""
    return max(1, math.ceil(df.count() / rows_per_partition))


def partition_and_replicate(
    df: DataFrame, this_side: tuple[str, Column], other_side: tuple[str, Column]
) -> DataFrame:
    """Hash-partition rows by id on ``this_side`` and replicate them per ``other_side`` partition.

    Each side is a tuple of partition column name and partition count.
    """
    partition_id = F.pmod(F.xxhash64("vec_id"), this_side[1]).cast("int")
    other_partition_ids = F.sequence(F.lit(0), (other_side[1] - 1).cast("int"))
    return df.withColumn(this_side[0], partition_id).withColumn(
        other_side[0], F.explode(other_partition_ids)
    )


def search_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Cogroup vectors and queries by tile and apply ``search`` to each tile that has both."""
    empty_result = pa.schema(
        {"query_id": "int64", "vec_id": "int64", "score": score_type}
    ).empty_table()

    def search_tile(tile_vectors: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if not (tile_vectors.num_rows and tile_queries.num_rows):
            return empty_result
        return search(tile_vectors.sort_by("vec_id"), tile_queries)

    spark_type = {"int64": "long", "float64": "double"}[score_type]
    tiles = vectors.groupBy(*keys).cogroup(
        queries.toDF(*queries.columns).groupBy(*keys)
    )
    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {spark_type}"
    )


def top_k_per_query(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query, breaking ties by smallest id.

    Each task shuffles only its local top ``k``.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()
