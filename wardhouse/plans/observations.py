"""Observation reports. Inputs are current records, and no unit conversion is applied."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.clinical import is_finite, named_id, reference_id
from wardhouse.functions.times import DAY, shift_timestamp, utc_month
from wardhouse.operators.history import latest_versions
from wardhouse.operators.joins import join_many_to_many, lookup
from wardhouse.operators.ordered import KeyOrder
from wardhouse.operators.rows import filter_not_null
from wardhouse.operators.temporal import (
    join_covering,
    trailing_totals,
    with_trailing_totals,
)
from wardhouse.plans.conditions import filter_patient_diagnoses
from wardhouse.resources import OBSERVATION
from wardhouse.scratch import materialize

# A series is one patient's observations with the same observation name.
SERIES_KEYS = ["patient_id", "observation_name"]
EFFECTIVE_TIME_COL = "effective_timestamp"


def filter_series_observations(observations: DataFrame) -> DataFrame:
    """Add ``patient_id`` and drop observations with a null patient id or observation name."""
    return filter_not_null(
        observations.withColumn("patient_id", named_id("patient_reference")),
        *SERIES_KEYS,
    )


def filter_measurements(observations: DataFrame) -> DataFrame:
    """Return the observations that have a name and a finite numeric value."""
    return filter_not_null(observations, "observation_name").filter(
        is_finite("value_numeric")
    )


def component_readings(bronze: DataFrame) -> DataFrame:
    """Explode current multi-value observations, such as blood pressure, to one row per component.

    Silver does not store component values, so this reads the ``bronze`` observation rows.
    """
    readings = F.col("component.valueQuantity.value").alias("readings")
    changes = OBSERVATION.flatten(bronze, extra=[readings])
    return (
        latest_versions(changes, OBSERVATION.versioning)
        .select("*", F.posexplode("readings").alias("component_pos", "component_value"))
        .select(
            "observation_id",
            "component_pos",
            reference_id("patient_reference").alias("patient_id"),
            "observation_name",
            EFFECTIVE_TIME_COL,
            "component_value",
        )
    )


def latest_results(observations: DataFrame) -> DataFrame:
    """Return the latest observation per patient and name, breaking ties by the highest id."""
    value_cols = ["value_numeric", "value_text", "value_boolean"]
    return (
        filter_not_null(filter_series_observations(observations), EFFECTIVE_TIME_COL)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(F.struct(EFFECTIVE_TIME_COL, "observation_id", *value_cols)).alias(
                "latest"
            ),
            F.count("*").alias("observations"),
        )
        .select(*SERIES_KEYS, "latest.*", "observations")
        .select(
            *SERIES_KEYS,
            "observation_id",
            EFFECTIVE_TIME_COL,
            *value_cols,
            "observations",
        )
    )


def monthly_trends(mart: DataFrame) -> DataFrame:
    """Aggregate the observation mart by month, category, observation name and gender."""
    finite_value = F.when(is_finite("value_numeric"), F.col("value_numeric"))
    return (
        filter_not_null(mart, EFFECTIVE_TIME_COL)
        .groupBy(
            utc_month(EFFECTIVE_TIME_COL).alias("month"),
            "category_name",
            "observation_name",
            "gender",
        )
        .agg(
            F.count("*").alias("observations"),
            F.count(finite_value).alias("numeric_values"),
            F.avg(finite_value).alias("mean_value"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(F.col("value_boolean").cast("int")).alias("true_share"),
        )
    )


def find_outliers(observations: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Return measurements whose absolute z-score, per observation name, exceeds ``z_threshold``."""
    measurements = filter_measurements(observations)
    stats = (
        measurements.groupBy("observation_name")
        .agg(
            F.avg("value_numeric").alias("mean"),
            F.stddev_samp("value_numeric").alias("deviation"),
            # Floating-point error can give identical values a nonzero standard deviation.
            (F.min("value_numeric") < F.max("value_numeric")).alias("varies"),
        )
        .filter("varies")
    )
    z_score = F.try_divide(F.col("value_numeric") - F.col("mean"), F.col("deviation"))
    return (
        lookup(measurements, stats, ["observation_name"], "inner")
        .select(
            "observation_id",
            reference_id("patient_reference").alias("patient_id"),
            "observation_name",
            "value_numeric",
            z_score.alias("z_score"),
        )
        .filter((F.abs("z_score") > z_threshold) & ~F.isnan("z_score"))
    )


def rolling_baseline(
    observations: DataFrame, window_size: timedelta = 7 * DAY
) -> DataFrame:
    """Return each measurement with its series' previous value and trailing ``window_size`` mean."""
    measurements = filter_not_null(
        filter_series_observations(filter_measurements(observations)),
        EFFECTIVE_TIME_COL,
    ).select("observation_id", *SERIES_KEYS, EFFECTIVE_TIME_COL, "value_numeric")

    def add_baseline_columns(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        lagged = key_order.with_previous(df, previous_value="value_numeric")
        return trailing_totals(lagged, key_order, "value_numeric", window_size)

    with_baseline = KeyOrder(
        SERIES_KEYS, [EFFECTIVE_TIME_COL, "observation_id"]
    ).transform_derived(measurements, add_baseline_columns)
    return with_baseline.select(
        *measurements.columns,
        "previous_value",
        F.col("trailing_count").alias("baseline_count"),
        F.try_divide("trailing_sum", "trailing_count").alias("baseline_mean"),
    )


def encounter_attribution(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Assign observations without a known encounter to the patient's encounter at that time.

    If several encounters cover that time, the one with the latest admission is used.
    """
    encounter_ids = encounters.select("encounter_id")
    observation_refs = observations.select(
        "observation_id",
        reference_id("patient_reference").alias("patient_id"),
        EFFECTIVE_TIME_COL,
        named_id("encounter_reference").alias("encounter_id"),
    )
    unmatched = lookup(
        observation_refs, encounter_ids, ["encounter_id"], "left_anti"
    ).drop("encounter_id")
    patient_encounters = encounters.withColumn(
        "patient_id", named_id("patient_reference")
    )
    return join_covering(
        unmatched,
        patient_encounters,
        ["patient_id"],
        EFFECTIVE_TIME_COL,
        ("admission_time", "discharge_time"),
        "encounter_id",
    )


def pre_post_diagnosis_means(
    observations: DataFrame, conditions: DataFrame, window_size: timedelta = 90 * DAY
) -> DataFrame:
    """Average measurements over ``window_size`` before and after a diagnosis was first recorded.

    Only patients with values in both periods are included, each with equal weight. Diagnoses are
    joined to one row per series rather than to individual measurements, and skewed patients with
    many diagnoses and series are distributed across all tasks.
    """
    measurements = filter_not_null(
        filter_series_observations(filter_measurements(observations)),
        EFFECTIVE_TIME_COL,
    )
    measurements = materialize(
        measurements.select(*SERIES_KEYS, EFFECTIVE_TIME_COL, "value_numeric"),
        "measurements",
    )
    first_diagnoses = materialize(
        filter_not_null(filter_patient_diagnoses(conditions), "recorded_time")
        .groupBy("patient_id", "condition_name")
        .agg(F.min("recorded_time").alias("index_time")),
        "diagnoses",
    )
    series_bounds = measurements.groupBy(*SERIES_KEYS).agg(
        F.min(EFFECTIVE_TIME_COL).alias("first"),
        F.max(EFFECTIVE_TIME_COL).alias("last"),
    )
    period_ends = F.array("index_time", shift_timestamp("index_time", window_size))
    periods = (
        join_many_to_many(first_diagnoses, series_bounds, ["patient_id"])
        .filter("first < index_time AND index_time <= last")
        .select(
            *SERIES_KEYS,
            "condition_name",
            F.posexplode(period_ends).alias("period", EFFECTIVE_TIME_COL),
        )
    )
    mean = F.try_divide("trailing_sum", "trailing_count")
    patient_means = (
        with_trailing_totals(
            periods,
            measurements,
            SERIES_KEYS,
            EFFECTIVE_TIME_COL,
            "value_numeric",
            window_size,
        )
        .groupBy(*SERIES_KEYS, "condition_name")
        .agg(
            F.max(F.when(F.col("period") == 0, mean)).alias("before"),
            F.max(F.when(F.col("period") == 1, mean)).alias("after"),
        )
    )
    return (
        filter_not_null(patient_means, "before", "after")
        .groupBy("condition_name", "observation_name")
        .agg(
            F.count("*").alias("patients"),
            F.avg("before").alias("mean_before"),
            F.avg("after").alias("mean_after"),
        )
    )
