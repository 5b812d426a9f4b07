"""Jobs that maintain SCD Type 2 history tables, and reports based on version history."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.jobs.defaults import (
    FIRST_DAY,
    PREVIOUS_REFRESH,
    DEFAULT_FETCH_RUN,
    open_database,
)
from wardhouse.operators.history import (
    END_AT_COL,
    START_AT_COL,
    deduplicate_versions_with_counts,
    classify_merge_actions,
)
from wardhouse.operators.rows import filter_not_null
from wardhouse.plans import conditions, encounters, patients
from wardhouse.resources import (
    AUDIT_COLUMNS,
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    Resource,
)
from wardhouse.scratch import materialize
from wardhouse.sources.datasets import open_dataset
from wardhouse.streaming import silver


def flatten_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each ingested patient record with a non-null id into a typed row."""
    return _read_flattened_records(spark, data_dir, PATIENT)


def flatten_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each ingested encounter record with a non-null id into a typed row."""
    return _read_flattened_records(spark, data_dir, ENCOUNTER)


def flatten_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each ingested condition record with a non-null id into a typed row."""
    return _read_flattened_records(spark, data_dir, CONDITION)


def flatten_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each ingested observation record with a non-null id into a typed row."""
    return _read_flattened_records(spark, data_dir, OBSERVATION)


def silver_patient_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream all patient versions into an SCD Type 2 history table."""
    return _history(spark, data_dir, root, PATIENT)


def silver_encounter_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream all encounter versions into an SCD Type 2 history table."""
    return _history(spark, data_dir, root, ENCOUNTER)


def silver_condition_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream all condition versions into an SCD Type 2 history table."""
    return _history(spark, data_dir, root, CONDITION)


def silver_observation_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream all observation versions into an SCD Type 2 history table."""
    return _history(spark, data_dir, root, OBSERVATION)


def change_only_history(
    spark: SparkSession,
    data_dir: str,
    untracked: Sequence[str] = ("updated_at", *AUDIT_COLUMNS),
    root: str | None = None,
) -> DataFrame:
    """Stream patients into a history table, adding a version only when demographics change."""
    bronze_stream = open_dataset(spark, data_dir).record_stream(PATIENT)
    database = open_database(spark, root)
    return silver.merge_change_only_history(
        database, PATIENT, bronze_stream, untracked
    ).read()


def change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations to one row per version, with its delivery count."""
    changes_df = open_dataset(spark, data_dir).changes(
        OBSERVATION, through="value_boolean"
    )
    first_extracted = F.min("extraction_timestamp").alias("first_extracted")
    return deduplicate_versions_with_counts(
        changes_df, OBSERVATION.versioning, first_extracted
    ).select(
        *OBSERVATION.versioning.version,
        "status",
        "value_numeric",
        "value_text",
        "value_boolean",
        "extraction_timestamp",
        "first_extracted",
        "deliveries",
    )


def history_late_merge(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PREVIOUS_REFRESH,
    root: str | None = None,
) -> DataFrame:
    """Merge encounters loaded from ``since`` onward into history; return each version's action."""
    changes_df = open_dataset(spark, data_dir).changes(ENCOUNTER)
    versioning = ENCOUNTER.versioning
    history_table = silver.history_table(open_database(spark, root), ENCOUNTER)
    is_new = F.col("extraction_timestamp") >= since
    silver.merge_history(history_table, changes_df.filter(~is_new), versioning)
    columns = [
        "encounter_id",
        START_AT_COL,
        END_AT_COL,
        "status",
        "discharge_time",
        "extraction_timestamp",
    ]
    before_df = materialize(history_table.read().select(*columns), "history")
    silver.merge_history(history_table, changes_df.filter(is_new), versioning)
    return classify_merge_actions(
        before_df, history_table.read().select(*columns), versioning
    )


def patient_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an attribute-level change log from patient history."""
    changes_df = open_dataset(spark, data_dir).changes(
        PATIENT, through="primary_language"
    )
    return patients.attribute_changes(changes_df)


def encounter_patient_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each encounter to the patient's demographics as of admission."""
    dataset = open_dataset(spark, data_dir)
    return encounters.patient_at_admission(
        dataset.current(ENCOUNTER, through="admission_time"),
        dataset.versions(PATIENT, through="state"),
    )


def encounter_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and durations of encounter status transitions."""
    changes_df = open_dataset(spark, data_dir).changes(ENCOUNTER, through="status")
    return encounters.status_transitions(changes_df)


def condition_month_end_status(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_DAY,
    last_month: date = DEFAULT_FETCH_RUN.day,
) -> DataFrame:
    """Count diagnoses by status as of each month end."""
    changes_df = open_dataset(spark, data_dir).changes(
        CONDITION, through="condition_name"
    )
    return conditions.month_end_status(changes_df, first_month, last_month)


def condition_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to resolution for each diagnosis and flag recurrences."""
    changes_df = open_dataset(spark, data_dir).changes(
        CONDITION, through="condition_name"
    )
    return conditions.resolution_times(changes_df)


def _read_flattened_records(
    spark: SparkSession, data_dir: str, resource: Resource
) -> DataFrame:
    return filter_not_null(
        open_dataset(spark, data_dir).changes(resource), resource.key
    )


def _history(
    spark: SparkSession, data_dir: str, root: str | None, resource: Resource
) -> DataFrame:
    bronze_stream = open_dataset(spark, data_dir).record_stream(resource)
    return silver.keep_history(
        open_database(spark, root), resource, bronze_stream
    ).read()
