"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.times import utc_month
from wardhouse.operators.rows import filter_not_null, union_by_name
from wardhouse.plans.observations import (
    EFFECTIVE_TIME_COL,
    filter_series_observations,
    filter_measurements,
)
from wardhouse.resources import Resource

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
HLL_PRECISION = 14
# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 2000
# Per-partition sketches are first merged in this many buckets, so no single task merges them all.
MERGE_BUCKETS = 256


def distinct_patients(observations: DataFrame) -> DataFrame:
    """Estimate distinct patients per observation name, by month and overall (period ``all``).

    The overall estimate merges the monthly sketches, which avoids a second pass.
    """
    monthly_sketches = (
        filter_not_null(filter_series_observations(observations), EFFECTIVE_TIME_COL)
        .groupBy("observation_name", utc_month(EFFECTIVE_TIME_COL).alias("month"))
        .agg(
            F.count("*").alias("observations"),
            F.hll_sketch_agg("patient_id", HLL_PRECISION).alias("sketch"),
        )
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("observation_name", "period")
        .agg(
            F.sum("observations").alias("observations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_patients"),
        )
    )


def value_percentiles(observations: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the measurements per observation name."""
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        "value_numeric", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        filter_measurements(observations)
        .groupBy("observation_name")
        .agg(
            F.count("*").alias("numeric_values"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def heavy_hitter_patients(
    bronze: Mapping[Resource, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find patient references with roughly ``min_share`` or more of a resource's bronze rows.

    Every reference with at least ``min_share`` is reported, and none with less than half of it. A
    frequent-items sketch with 15 / ``min_share`` counters has an error below ``min_share`` / 4, so
    a threshold of 0.75 * ``min_share`` satisfies both guarantees.
    """
    num_counters = int(15 / min_share)
    top_k = int(2 / min_share)
    references = union_by_name(
        df.select(F.lit(resource.name).alias("resource_type"), "subject.reference")
        for resource, df in bronze.items()
    )
    return (
        filter_not_null(references, "reference")
        .withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy("resource_type", "lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(reference, {num_counters}) AS sketch"),
            F.count("*").alias("total_rows"),
        )
        .groupBy("resource_type")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select(
            "resource_type",
            F.inline("top").alias("patient_reference", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
