"""Helpers for balancing tasks when keys or input file sizes are skewed."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config for the hot key threshold. Keys with at most this many rows aren't worth splitting.
HOT_KEY_ROWS_CONF = "spark.wardhouse.crowdedKeyRows"
_DEFAULT_HOT_KEY_ROWS = 5000
# Chained windows buffer several uncompressed copies of a task's rows.
WINDOW_TASK_ROWS = 100_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_window_partitions(rows: DataFrame) -> int | None:
    """Count ``rows`` and return how many partitions their windows need; ``None`` if one is enough.

    AQE sizes partitions by compressed bytes, and would give a task millions of narrow rows.
    """
    num_partitions = math.ceil(rows.count() / WINDOW_TASK_ROWS)
    return (
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def build_hot_key_filter(
    rows: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> Column | None:
    """Count ``rows`` by key and return a predicate for the hot keys, or ``None`` if there are none.

    The number of key hashes collected is capped at the shuffle partition count. That is enough,
    since any other key has fewer rows than an average partition.
    """
    spark = rows.sparkSession
    key_hash = F.xxhash64(*keys)
    threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    counts_df = rows.groupBy(key_hash).count().filter(F.col("count") > threshold)
    hot_keys = counts_df.orderBy(F.desc("count")).take(
        max(get_shuffle_partitions(spark), tasks or 0)
    )
    return key_hash.isin([row[0] for row in hot_keys]) if hot_keys else None


def apply_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    transform_fn: Callable[[DataFrame, bool], DataFrame],
    tasks: int | None = None,
) -> DataFrame:
    """Apply the per-key ``transform_fn`` separately to non-skewed keys and hot keys.

    Its second argument is true for hot keys. Non-skewed rows arrive partitioned by key, so all
    their steps share one shuffle. Rows are counted by key first, so use this where the keys are
    cheap to read. ``tasks`` is the number of partitions, which the session chooses by default.
    """
    is_hot_key = build_hot_key_filter(rows, keys, tasks)
    partition_args = [tasks, *keys] if tasks else keys
    if is_hot_key is None:
        return transform_fn(rows.repartition(*partition_args), False)
    non_skewed_df = transform_fn(
        rows.filter(~is_hot_key).repartition(*partition_args), False
    )
    return non_skewed_df.unionByName(transform_fn(rows.filter(is_hot_key), True))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer than two partitions per core.

    Spark splits files by size, and gives the largest files to the same task. That leaves most
    cores idle when a small input is expensive to process, as JSON is.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if rows.rdd.getNumPartitions() < 2 * num_cores
        else rows
    )
