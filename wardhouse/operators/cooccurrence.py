"""Co-occurrence counts for pairs of distinct items across baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import fragment_replicate_join
from wardhouse.operators.skew import apply_with_skew_split
from wardhouse.scratch import materialize


def count_cooccurrences(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Count the ``baskets`` that contain each pair ``item_a`` < ``item_b``.

    Items are deduplicated per basket before pairing, so every emitted pair appears in the result.
    Non-skewed baskets with identical item sets are grouped and exploded once. Skewed baskets are
    never collected into an array; a fragment-replicate join spreads their pairs across all tasks.
    """

    def generate_pairs(subset_df: DataFrame, is_skewed: bool) -> DataFrame:
        if is_skewed:
            sides = (
                subset_df.withColumnRenamed(item_col, name)
                for name in ("item_a", "item_b")
            )
            return fragment_replicate_join(*sides, [basket_col]).selectExpr(
                "item_a", "item_b", "1L AS baskets"
            )
        return (
            subset_df.groupBy(basket_col)
            .agg(F.sort_array(F.collect_list(item_col)).alias("items"))
            .filter(F.size("items") > 1)
            .groupBy("items")
            .agg(F.count("*").alias("baskets"))
            .withColumn("item_a", F.explode("items"))
            .select("item_a", F.explode("items").alias("item_b"), "baskets")
        )

    distinct_df = materialize(df.select(basket_col, item_col).distinct(), "holdings")
    return (
        apply_with_skew_split(distinct_df, [basket_col], generate_pairs)
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
