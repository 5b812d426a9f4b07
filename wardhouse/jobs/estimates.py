"""Jobs that produce approximate aggregates, model predictions and patient segments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.jobs.defaults import MODEL_CUTOFF
from wardhouse.models import segments, stays
from wardhouse.plans import sketches
from wardhouse.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT
from wardhouse.sources.datasets import open_dataset


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each observation type, per month and overall."""
    observations_df = open_dataset(spark, data_dir).current(
        OBSERVATION, through="effective_timestamp"
    )
    return sketches.distinct_patients(observations_df)


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and percentile range for each measurement type."""
    observations_df = open_dataset(spark, data_dir).current(
        OBSERVATION, through="value_numeric"
    )
    return sketches.value_percentiles(observations_df)


def approx_heavy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter patient references in each feed."""
    dataset = open_dataset(spark, data_dir)
    resources = (ENCOUNTER, CONDITION, OBSERVATION)
    return sketches.heavy_hitter_patients(
        {resource: dataset.records(resource) for resource in resources}
    )


def length_of_stay_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Predict inpatient length of stay at admission."""
    return stays.predict_length_of_stay(*_read_stay_sources(spark, data_dir), cutoff)


def readmission_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Score 30-day readmission risk at discharge."""
    return stays.predict_readmission(*_read_stay_sources(spark, data_dir), cutoff)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by their typical heart rate, weight and glucose."""
    observations_df = open_dataset(spark, data_dir).current(
        OBSERVATION, through="value_numeric"
    )
    return segments.segment_patients(observations_df)


def _read_stay_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = open_dataset(spark, data_dir)
    return (
        dataset.current(ENCOUNTER, through="discharge_time"),
        dataset.current(PATIENT, through="gender"),
    )
