"""Equi-joins designed so that adaptive query execution (AQE) can split a hot key across tasks.

A side is broadcast only if its size is bounded, or has been measured and found small.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.skew import build_hot_key_filter, get_shuffle_partitions

BROADCAST_BYTES = 16 << 20
_KEY_HASH_COL = "_key_hash"
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 1 << 20


def lookup(
    many: DataFrame, one: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per join key.

    Spark splits a skewed partition only if both inputs come straight from a shuffle and nothing
    downstream relies on the join's partitioning. A side that was just deduplicated or grouped by
    the key would share its partitioning with the join, as would a later aggregation on that key.
    Adding the key's hash to the join keys forces a separate shuffle, so the split always applies.
    """
    # Two bytes are enough to sort by, and a hash does not compress in the shuffle.
    key_hash = F.xxhash64(*keys).bitwiseAND(0xFFFF)
    return (
        many.withColumn(_KEY_HASH_COL, key_hash)
        .join(one.withColumn(_KEY_HASH_COL, key_hash), [_KEY_HASH_COL, *keys], how)
        .drop(_KEY_HASH_COL)
    )


def join_children(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join parents to their children, handling skew in the number of children per parent.

    Spark cannot split the right side of a left join, so the matches come from an inner join and
    the unmatched parents from an anti join against the distinct child keys.
    """
    unmatched_df = parents.join(
        children.select(*keys).distinct(), list(keys), "left_anti"
    )
    return lookup(children, parents, keys, "inner").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key. Both are read twice.

    AQE splits partitions by input size, so a key with a small input but a large output would stay
    in one task. Hot keys therefore use a fragment-and-replicate join that spans all tasks.
    """
    is_hot_key = build_hot_key_filter(
        left.select(*keys).union(right.select(*keys)), keys
    )
    if is_hot_key is None:
        return left.join(right, list(keys))
    non_skewed_df = left.filter(~is_hot_key).join(right.filter(~is_hot_key), list(keys))
    return non_skewed_df.unionByName(
        fragment_replicate_join(left.filter(is_hot_key), right.filter(is_hot_key), keys)
    )


def fragment_replicate_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join on a salt grid: left rows replicate along a grid row, right rows down a column."""
    num_partitions = get_shuffle_partitions(left.sparkSession)
    grid_size = math.isqrt(num_partitions) + 1
    salted_keys = [*keys, "_row", "_column"]

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted_df = rows.withColumn(salt_col, F.pmod(F.hash("*"), F.lit(grid_size)))
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.lit(list(range(grid_size))))
        )
        return replicated_df.repartition(num_partitions, *salted_keys)

    joined_df = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), salted_keys
    )
    return joined_df.drop("_row", "_column")


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys_df`` and the rest.

    Each key in ``keys_df`` sets four bits in one word of a Bloom filter. There are no false
    negatives, but false positives increase as the filter fills, so an exact join must follow.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(_SIEVE_WORDS))
    bit_mask = F.lit(0).cast("long")
    for shift in (32, 40, 48, 56):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bit_mask = bit_mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) == bit_mask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a join side of this measured size is small enough to broadcast."""
    return size_bytes <= BROADCAST_BYTES


def hint_hash_join(keys: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a hash join with ``keys`` as the build side, to avoid sorting the other side."""
    return keys.hint("broadcast" if fits_broadcast(size_bytes) else "shuffle_hash")
