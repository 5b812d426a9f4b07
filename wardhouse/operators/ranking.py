"""Exact ranks and medians from value counts, so that no group is sorted or held in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.joins import lookup
from wardhouse.operators.ordered import KeyOrder, running_sum


def with_count_rank(
    rows: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the rank within each key by descending ``count_col``. Ties leave gaps.

    The window runs over a key's distinct counts only. If the counts sum to n, fewer than
    sqrt(2n) of them are distinct.
    """
    # Struct equality is null-safe for each field, so null keys form their own group.
    keyed_df = rows.withColumn("_group", F.struct(*keys))
    higher_counts_window = (
        Window.partitionBy("_group")
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks_df = (
        keyed_df.groupBy("_group", count_col)
        .agg(F.count("*").alias("_ties"))
        .withColumn(
            output_col,
            (F.coalesce(F.sum("_ties").over(higher_counts_window), F.lit(0)) + 1).cast(
                "int"
            ),
        )
    )
    return lookup(keyed_df, ranks_df, ["_group", count_col]).select(
        *rows.columns, output_col
    )


def value_distribution(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows ``below``, ``equal`` to and ``above`` each distinct value, per key."""
    counts_df = rows.groupBy(*keys, value_col).agg(F.count("*").alias("equal"))
    return KeyOrder(keys, [value_col]).with_running(
        counts_df, below=running_sum("equal"), above=running_sum("equal", after=True)
    )


def exact_medians(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` of a non-null column per key. Even counts average the middle two."""
    return (
        value_distribution(rows, keys, value_col)
        .filter("abs(below - above) <= equal")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def with_fraction_below(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the fraction of the key's rows with a strictly smaller ``value_col``."""
    fractions_df = value_distribution(rows, keys, value_col).select(
        *keys, value_col, F.expr("below / (below + equal + above)").alias(output_col)
    )
    return lookup(rows, fractions_df, [*keys, value_col]).select(
        *rows.columns, output_col
    )
