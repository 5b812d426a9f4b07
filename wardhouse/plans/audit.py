"""Ingestion audit log records, freshness checks and backfill planning."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.times import DAY, utc_date
from wardhouse.operators.rows import values_to_df, alias_columns
from wardhouse.sources.paging import LOOKBACK_DAYS, plan_searches

AUDIT_SCHEMA = (
    "run_timestamp timestamp, pipeline_step string, target_catalog string, status string, "
    "objects_processed string"
)
# Audit log values for the ingestion step and its two statuses.
FETCH_STEP = "REST_API_INGESTION"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


def audit_rows(
    pages: DataFrame, resource_types: Sequence[str], started_at: datetime, catalog: str
) -> DataFrame:
    """Build one audit row per resource type, including types with no requests.

    A resource type is marked as failed if any of its requests failed.
    """
    error_counts = pages.groupBy("resource_type").agg(F.count("error").alias("errors"))
    return (
        values_to_df(pages.sparkSession, "resource_type", resource_types)
        .join(error_counts, "resource_type", "left")
        .select(
            alias_columns(
                run_timestamp=F.lit(started_at),
                pipeline_step=F.lit(FETCH_STEP),
                target_catalog=F.lit(catalog),
                status=F.when(F.col("errors") > 0, FAILED).otherwise(SUCCESS),
                objects_processed=F.col("resource_type"),
            )
        )
    )


def freshness(
    audit_log: DataFrame,
    resource_types: Sequence[str],
    as_of: datetime,
    max_age: timedelta = DAY,
) -> DataFrame:
    """Report run failures and data freshness per resource type.

    A resource type is fresh if a run succeeded within ``max_age`` before ``as_of``.
    """
    runs = audit_log.filter(F.col("run_timestamp") <= as_of).select(
        F.col("objects_processed").alias("resource_type"),
        "run_timestamp",
        (F.col("status") != SUCCESS).alias("failed"),
    )
    last_successes = (
        runs.filter("NOT failed")
        .groupBy("resource_type")
        .agg(F.max("run_timestamp").alias("last_success"))
    )
    is_unresolved = F.expr(
        "failed AND (last_success IS NULL OR run_timestamp > last_success)"
    )
    return (
        values_to_df(audit_log.sparkSession, "resource_type", resource_types)
        .join(last_successes, "resource_type", "left")
        .join(runs, "resource_type", "left")
        .groupBy("resource_type")
        .agg(
            F.count("run_timestamp").alias("runs"),
            F.count_if("failed").alias("failed_runs"),
            F.max("run_timestamp").alias("last_run"),
            F.max("last_success").alias("last_success"),
            F.count_if(is_unresolved).alias("failures_since_success"),
        )
        .withColumn(
            "is_fresh", (F.col("last_success") >= as_of - max_age).eqNullSafe(True)
        )
    )


def backfill_plan(
    endpoints: DataFrame,
    audit_log: DataFrame,
    resource_types: Sequence[str],
    start_date: date,
    end_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Plan paginated searches for the dates not covered by any successful run.

    A run covers the complete days in its lookback window. The run date itself is excluded
    because it was only partially fetched.
    """
    run_date = utc_date("run_timestamp")
    complete_dates = F.array(
        *(F.date_sub(run_date, offset) for offset in range(1, lookback_days))
    )
    covered = audit_log.filter(F.col("status") == SUCCESS).select(
        F.col("objects_processed").alias("resource_type"),
        F.explode(complete_dates.cast("array<date>")).alias("fetch_date"),
    )
    # Guard against start_date > end_date, which would produce a descending sequence.
    dates = F.when(
        F.lit(start_date <= end_date), F.sequence(F.lit(start_date), F.lit(end_date))
    )
    expected = values_to_df(
        audit_log.sparkSession, "resource_type", resource_types
    ).withColumn("fetch_date", F.explode(dates))
    # Safe to collect: there is at most one row per resource type and date.
    gaps = expected.join(
        covered, ["resource_type", "fetch_date"], "left_anti"
    ).collect()
    return plan_searches(endpoints, sorted(gaps))
