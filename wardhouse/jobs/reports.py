"""Clinical and operational reports over current records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.jobs.defaults import FIRST_DAY, DEFAULT_FETCH_RUN
from wardhouse.plans import conditions, encounters, marts, observations, patients
from wardhouse.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT
from wardhouse.sources.datasets import open_dataset


def patient_demographics_cube(
    spark: SparkSession, data_dir: str, as_of: date | None = DEFAULT_FETCH_RUN.day
) -> DataFrame:
    """Count patients by gender, state and age band, with every subtotal."""
    patients_df = open_dataset(spark, data_dir).current(PATIENT, through="state")
    return patients.demographics_cube(marts.patient_snapshot(patients_df, as_of))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounters, diagnoses and observations into one row per patient."""
    dataset = open_dataset(spark, data_dir)
    return patients.patient_summary(
        dataset.current(PATIENT, through="gender"),
        dataset.current(ENCOUNTER, through="discharge_time"),
        dataset.current(CONDITION, through="clinical_status"),
        dataset.current(OBSERVATION, through="effective_timestamp"),
    )


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each patient's admissions, diagnoses, observations and discharges chronologically."""
    dataset = open_dataset(spark, data_dir)
    return patients.patient_timeline(
        dataset.current(ENCOUNTER, through="discharge_time"),
        dataset.current(CONDITION, through="recorded_time"),
        dataset.current(OBSERVATION, through="effective_timestamp"),
    )


def patient_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient ids that may refer to the same person."""
    patients_df = open_dataset(spark, data_dir).current(
        PATIENT, through="primary_phone_or_email"
    )
    return patients.duplicate_clusters(patients_df)


def encounter_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits, patients and first-time patients per month and encounter class."""
    return encounters.monthly_volume(_read_current_encounters(spark, data_dir))


def length_of_stay_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length-of-stay statistics per encounter class and diagnosis."""
    conditions_df = open_dataset(spark, data_dir).current(
        CONDITION, through="condition_name"
    )
    return encounters.stay_by_condition(
        _read_current_encounters(spark, data_dir), conditions_df
    )


def admission_discharge_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions by admission source and discharge disposition."""
    return encounters.admission_discharge_flows(
        _read_current_encounters(spark, data_dir)
    )


def daily_inpatient_census(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = DEFAULT_FETCH_RUN.day,
) -> DataFrame:
    """Count admissions, discharges and occupied beds per day."""
    return encounters.daily_census(
        _read_current_encounters(spark, data_dir), first_day, last_day
    )


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each inpatient stay's next admission and flag those within 30 days."""
    return encounters.readmissions(_read_current_encounters(spark, data_dir)).select(
        "encounter_id",
        "patient_id",
        "discharge_time",
        "next_encounter_id",
        "next_admission_time",
        "readmitted",
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping or closely spaced encounters into episodes of care."""
    return encounters.care_episodes(_read_current_encounters(spark, data_dir))


def practitioner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank practitioners by encounter count within each month."""
    return encounters.practitioner_workload(_read_current_encounters(spark, data_dir))


def encounter_fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate diagnoses and observations into one row per encounter."""
    dataset = open_dataset(spark, data_dir)
    return encounters.encounter_fact_rollup(
        dataset.current(ENCOUNTER, through="encounter_class"),
        dataset.current(CONDITION, through="condition_name"),
        dataset.current(OBSERVATION, through="effective_timestamp"),
    )


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank diagnoses by current prevalence among the patients in each state."""
    dataset = open_dataset(spark, data_dir)
    return conditions.prevalence(
        dataset.current(CONDITION, through="condition_name"),
        dataset.current(PATIENT, through="state"),
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of diagnoses that co-occur in the same patients."""
    conditions_df = open_dataset(spark, data_dir).current(
        CONDITION, through="condition_name"
    )
    return conditions.comorbidity_pairs(conditions_df)


def observation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode multi-component observations into one row per reading."""
    return observations.component_readings(
        open_dataset(spark, data_dir).records(OBSERVATION)
    )


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result for each patient and observation type."""
    observations_df = open_dataset(spark, data_dir).current(
        OBSERVATION, through="value_boolean"
    )
    return observations.latest_results(observations_df)


def observation_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize numeric and non-numeric observation results by month and gender."""
    dataset = open_dataset(spark, data_dir)
    mart_df = marts.observation_analytics(
        dataset.current(OBSERVATION, through="value_boolean"),
        dataset.current(PATIENT, through="gender"),
    )
    return observations.monthly_trends(mart_df)


def observation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers within each measurement type."""
    return observations.find_outliers(_read_current_observations(spark, data_dir))


def observation_rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the patient's previous value and seven-day rolling mean to each measurement."""
    return observations.rolling_baseline(_read_current_observations(spark, data_dir))


def observation_encounter_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the encounter for observations with a missing or unresolved encounter reference."""
    observations_df = open_dataset(spark, data_dir).current(
        OBSERVATION, through="effective_timestamp"
    )
    return observations.encounter_attribution(
        observations_df, _read_current_encounters(spark, data_dir)
    )


def measurements_around_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measurements in the 90 days before and after a diagnosis was first recorded."""
    conditions_df = open_dataset(spark, data_dir).current(
        CONDITION, through="recorded_time"
    )
    return observations.pre_post_diagnosis_means(
        _read_current_observations(spark, data_dir), conditions_df
    )


def _read_current_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_dataset(spark, data_dir).current(ENCOUNTER, through="discharge_time")


def _read_current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_dataset(spark, data_dir).current(OBSERVATION, through="value_numeric")
