"""Small DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.sql_text import quote_identifier


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, pushes down to Parquet."""
    return rows.filter(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
    )


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the top row per key by descending ``order_cols``, with nulls last.

    Spark turns the filter on the row number into a group limit that also runs before the shuffle,
    so at most one row per key is shuffled from each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    return (
        rows.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def values_to_df(
    spark: SparkSession, output_col: str, values: Sequence[str]
) -> DataFrame:
    """Build a one-column DataFrame from a few ``values``, for reports that need a row for each."""
    values_array = F.lit(list(values)).cast("array<string>")
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(values_array).alias(output_col)
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
