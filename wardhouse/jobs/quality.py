"""Jobs for data quality checks and reconciliation across warehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.jobs.defaults import SOURCE_URL, open_database
from wardhouse.plans import flattening, integrity, loads, units
from wardhouse.refresh_log import record_load_metrics
from wardhouse.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, RESOURCES
from wardhouse.sources.datasets import Dataset, open_dataset


def load_quality_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Record the input, dropped, duplicate and rescued row counts for each load."""
    bronze_dfs = open_dataset(spark, data_dir).all_records()
    return record_load_metrics(open_database(spark, root), bronze_dfs).read()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from bronze through to the marts."""
    return loads.layer_reconciliation(open_dataset(spark, data_dir).all_records())


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions delivered with conflicting content that the history merge had to resolve."""
    return loads.version_conflicts(open_dataset(spark, data_dir).all_records())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List record versions that arrived after the lookback window or out of order."""
    return loads.late_arrivals(open_dataset(spark, data_dir).all_records())


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly completeness of each silver column and flag sudden drops."""
    dataset = open_dataset(spark, data_dir)
    return flattening.field_completeness(
        {
            resource: dataset.versions(resource, through=resource.attribute_names[-1])
            for resource in RESOURCES
        }
    )


def cast_failure_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine date and time strings that fail to parse during flattening."""
    failures_df = flattening.unparseable_times(
        open_dataset(spark, data_dir).all_records()
    )
    comment = "Dates and times that could not be read, as they were sent"
    return (
        open_database(spark, root)
        .publish("time_quarantine", failures_df, comment, "ops")
        .read()
    )


def first_element_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data lost when flattening keeps only the first element of each array."""
    return flattening.first_element_loss(open_dataset(spark, data_dir).all_records())


def rescued_value_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover observation units, numeric strings and issued timestamps from rescued data."""
    observations_df = open_dataset(spark, data_dir).current(OBSERVATION)
    return flattening.recover_rescued_values(observations_df).select(
        "observation_id", "value_numeric", "value_source", "unit", "issued_timestamp"
    )


def observation_unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source units of each measurement type."""
    return flattening.unit_profile(open_dataset(spark, data_dir).current(OBSERVATION))


def observation_unit_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each measurement type to a standard unit so that values are comparable."""
    dataset = open_dataset(spark, data_dir)
    return units.standardise_units(
        dataset.current(OBSERVATION), dataset.unit_conversions()
    )


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting cross-resource references by resolution status."""
    return integrity.reference_integrity(
        *_read_linked_records(open_dataset(spark, data_dir))
    )


def missing_record_requests(
    spark: SparkSession, data_dir: str, source_url: str = SOURCE_URL
) -> DataFrame:
    """List the requests for patients and encounters that are referenced but were never loaded."""
    dataset = open_dataset(spark, data_dir)
    _patients_df, *referencing_dfs = _read_linked_records(dataset)
    bronze_dfs = {
        resource: dataset.records(resource) for resource in (PATIENT, ENCOUNTER)
    }
    return integrity.missing_records(*referencing_dfs, bronze_dfs, source_url)


def clinical_consistency_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current records with inconsistent timestamps or patient references."""
    dataset = open_dataset(spark, data_dir)
    return integrity.consistency_findings(
        dataset.current(PATIENT, through="birth_date"),
        dataset.current(ENCOUNTER, through="discharge_time"),
        dataset.current(CONDITION, through="recorded_time"),
        dataset.current(OBSERVATION, through="issued_timestamp"),
    )


def _read_linked_records(dataset: Dataset) -> list[DataFrame]:
    return [
        dataset.current(PATIENT, through="updated_at"),
        dataset.current(ENCOUNTER, through="patient_reference"),
        dataset.current(CONDITION, through="encounter_reference"),
        dataset.current(OBSERVATION, through="encounter_reference"),
    ]
