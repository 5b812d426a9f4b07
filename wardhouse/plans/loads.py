"""Load metrics, late arrivals, version conflicts and row count reconciliation across layers.

The ``bronze`` argument maps each resource to its bronze DataFrame.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.clinical import reference_id
from wardhouse.functions.times import utc_date
from wardhouse.operators.drift import RESCUED_DATA_COL
from wardhouse.operators.history import latest_versions, filter_valid_changes
from wardhouse.operators.joins import split_by_bloom_filter
from wardhouse.operators.ordered import KeyOrder, running_min
from wardhouse.operators.rows import (
    filter_not_null,
    values_to_df,
    alias_columns,
    union_by_name,
)
from wardhouse.operators.skew import apply_with_skew_split
from wardhouse.resources import CONDITION, ENCOUNTER, UPDATED_AT, Resource
from wardhouse.sources.paging import LOOKBACK_DAYS

VERSION_KEYS = ["resource_type", "id", "updated_at"]
LOAD_KEYS = ["resource_type", "extraction_timestamp"]


def union_deliveries(bronze: Mapping[Resource, DataFrame]) -> DataFrame:
    """Union the columns common to all bronze tables into one batch or streaming DataFrame."""
    updated_at = UPDATED_AT.column()
    return union_by_name(
        df.select(
            F.lit(resource.name).alias("resource_type"),
            "id",
            updated_at,
            "extraction_timestamp",
            RESCUED_DATA_COL,
        )
        for resource, df in bronze.items()
    )


def load_metrics(
    bronze: Mapping[Resource, DataFrame], load_filter: Column | None = None
) -> DataFrame:
    """Count each load's rows, split into null keys, null sequences, new versions and duplicates.

    ``load_filter`` selects each resource's latest loads. A single aggregation over these computes
    both per-load counts and distinct versions. Earlier loads are read only to find the existing
    versions of the same IDs.
    """
    all_rows = union_deliveries(bronze)
    is_version = F.grouping("id") == 0
    is_usable = F.isnotnull("id") & F.isnotnull("updated_at")
    selected_rows = (
        all_rows if load_filter is None else all_rows.filter(load_filter)
    ).withColumns(
        {
            "loaded": F.col(LOAD_KEYS[1]),
            "has_key": F.isnotnull("id"),
            "is_usable": is_usable,
        }
    )
    count_exprs = {
        "rows_read": F.count("*"),
        "null_keys": F.count_if(~F.col("has_key")),
        "null_sequences": F.count_if(F.col("has_key") & ~F.col("is_usable")),
        "rescued_rows": F.count(RESCUED_DATA_COL),
    }
    aggregated = selected_rows.groupingSets(
        [LOAD_KEYS, VERSION_KEYS], *VERSION_KEYS, LOAD_KEYS[1]
    ).agg(*alias_columns(is_version=is_version, loaded=F.min("loaded"), **count_exprs))
    if load_filter is not None:
        earlier_rows, _ = split_by_bloom_filter(
            all_rows.filter(~load_filter), selected_rows, ["resource_type", "id"]
        )
        existing_versions = earlier_rows.select(*VERSION_KEYS).distinct()
        aggregated = aggregated.join(existing_versions, VERSION_KEYS, "left_anti")
    load_totals = {
        name: F.sum(F.when(~F.col("is_version"), F.col(name))) for name in count_exprs
    }
    return (
        aggregated.groupBy("resource_type", F.col("loaded").alias(LOAD_KEYS[1]))
        .agg(*alias_columns(new_versions=F.count_if(is_usable), **load_totals))
        .selectExpr(
            *LOAD_KEYS,
            "rows_read",
            "null_keys",
            "null_sequences",
            "new_versions",
            "rows_read - null_keys - null_sequences - new_versions AS duplicates",
            "rescued_rows",
        )
    )


def late_arrivals(
    bronze: Mapping[Resource, DataFrame], lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find versions first loaded beyond the lookback window or later than a newer version."""

    def with_newer_extraction_time(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        earliest_newer = running_min("first_extracted", after=True)
        return key_order.with_running(
            _first_deliveries(df), newer_extracted=earliest_newer
        )

    version_order = KeyOrder(["resource_type", "id"], ["updated_at"])
    versions = version_order.transform(
        filter_not_null(union_deliveries(bronze), "id"), with_newer_extraction_time
    )
    delay_days = F.datediff(utc_date("first_extracted"), utc_date("updated_at"))
    return versions.select(
        *VERSION_KEYS,
        "first_extracted",
        delay_days.alias("delay_days"),
        (delay_days >= lookback_days).alias("beyond_lookback"),
        F.expr("(newer_extracted < first_extracted) IS TRUE").alias("out_of_order"),
    ).filter("beyond_lookback OR out_of_order")


def version_conflicts(bronze: Mapping[Resource, DataFrame]) -> DataFrame:
    """Find versions ingested with conflicting content and list the columns that differ."""
    return union_by_name(
        _find_conflicts(resource, df) for resource, df in bronze.items()
    )


def layer_reconciliation(bronze: Mapping[Resource, DataFrame]) -> DataFrame:
    """Count each resource's bronze rows as dropped, duplicate, closed, published or unpublished.

    Only conditions can be unpublished, because they need a matching encounter to appear in a mart.
    """
    is_usable = F.isnotnull("id") & F.isnotnull("updated_at")
    record_counts = (
        union_deliveries(bronze)
        .groupBy(*VERSION_KEYS)
        .agg(F.count("*").alias("rows"))
        .groupBy("resource_type", "id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(is_usable, F.col("rows"))).alias("usable"),
            F.count_if(is_usable).alias("versions"),
            F.max(is_usable).cast("int").alias("records"),
        )
    )
    resource_types = values_to_df(
        record_counts.sparkSession,
        "resource_type",
        [resource.name for resource in bronze],
    )
    count_cols = ["rows", "usable", "versions", "records", "unpublished"]
    return (
        union_by_name(
            [resource_types, record_counts, _conditions_without_encounter(bronze)]
        )
        .groupBy("resource_type")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .selectExpr(
            "resource_type",
            "rows AS bronze_rows",
            "rows - usable AS dropped_rows",
            "usable - versions AS duplicate_rows",
            "versions - records AS closed_versions",
            "records - unpublished AS published_records",
            "unpublished AS unpublished_records",
        )
    )


def _first_deliveries(df: DataFrame) -> DataFrame:
    return (
        filter_not_null(df, *VERSION_KEYS)
        .groupBy(*VERSION_KEYS)
        .agg(F.min("extraction_timestamp").alias("first_extracted"))
    )


def _find_conflicts(resource: Resource, bronze_df: DataFrame) -> DataFrame:
    version_keys = resource.versioning.version
    # A column conflicts if it has multiple distinct values or a mix of null and non-null values.
    conflict_exprs = [
        F.expr(
            f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in sorted(resource.attribute_names)
    ]

    def compare_variants(df: DataFrame, is_skewed: bool) -> DataFrame:
        variants = (
            filter_not_null(df, *version_keys)
            .groupBy(*version_keys, *resource.attribute_names)
            .count()
        )
        if not is_skewed:
            # Most versions have one variant; filter them out early to skip the column comparison.
            variant_count = F.count("*").over(Window.partitionBy(*version_keys))
            variants = variants.withColumn("siblings", variant_count).filter(
                "siblings > 1"
            )
        return variants.groupBy(*version_keys).agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("variants"),
            F.concat_ws(",", *conflict_exprs).alias("differing_columns"),
        )

    return (
        apply_with_skew_split(
            filter_not_null(resource.flatten(bronze_df), resource.key),
            [resource.key],
            compare_variants,
        )
        .filter("variants > 1")
        .withColumnRenamed(resource.key, "id")
        .select(F.lit(resource.name).alias("resource_type"), "*")
    )


def _conditions_without_encounter(bronze: Mapping[Resource, DataFrame]) -> DataFrame:
    conditions = CONDITION.flatten(bronze[CONDITION], through="encounter_reference")
    encounters = filter_valid_changes(
        ENCOUNTER.flatten(bronze[ENCOUNTER]), ENCOUNTER.versioning
    )
    return (
        latest_versions(conditions, CONDITION.versioning)
        .groupBy(reference_id("encounter_reference").alias("encounter_id"))
        .agg(F.count("*").alias("unpublished"))
        .join(encounters.select("encounter_id").distinct(), "encounter_id", "left_anti")
        .withColumn("resource_type", F.lit(CONDITION.name))
    )
