"""Encounter reports.

Inputs are current records, except ``patient_versions`` (a full version history) and ``changes``
(a full version history or flattened bronze rows).
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.clinical import (
    INPATIENT_CLASS,
    length_of_stay_days,
    named_id,
    null_if_negative,
    reference_id,
)
from wardhouse.functions.times import (
    DAY,
    HOUR,
    elapsed_time,
    to_microseconds,
    shift_timestamp,
    utc_date,
    utc_month,
)
from wardhouse.operators.history import deduplicate_versions
from wardhouse.operators.joins import join_children, lookup
from wardhouse.operators.ordered import KeyOrder
from wardhouse.operators.ranking import with_count_rank
from wardhouse.operators.rows import filter_not_null, union_by_name
from wardhouse.operators.temporal import join_latest, join_next
from wardhouse.resources import ENCOUNTER


def monthly_volume(encounters: DataFrame) -> DataFrame:
    """Count encounters, patients and new patients per admission month and encounter class."""
    # Pre-aggregate to one row per patient, month and class, regardless of encounter volume.
    patient_months = (
        filter_not_null(encounters, "admission_time")
        .groupBy(
            utc_month("admission_time").alias("month"),
            "encounter_class",
            named_id("patient_reference").alias("patient_id"),
        )
        .agg(F.count("*").alias("encounters"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
    )
    month_window = Window.partitionBy("encounter_class").orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    previous_count = F.when(
        is_consecutive, F.lag("encounters").over(month_window)
    ).otherwise(0)
    return (
        patient_months.groupBy("month", "encounter_class")
        .agg(
            F.sum("encounters").alias("encounters"),
            F.count("patient_id").alias("patients"),
            F.expr("count(patient_id) FILTER (WHERE month = first_month)").alias(
                "new_patients"
            ),
        )
        .withColumn("change_from_previous", F.col("encounters") - previous_count)
    )


def stay_by_condition(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """Summarize length of stay by class and condition, counting each encounter once per group."""
    stays = encounters.select(
        "encounter_id", "encounter_class", length_of_stay_days().alias("days")
    ).filter("days >= 0")
    diagnoses = conditions.select(
        reference_id("encounter_reference").alias("encounter_id"), "condition_name"
    ).distinct()
    # Exact percentiles keep one counter per distinct value, and whole days have low cardinality.
    return (
        join_children(stays, diagnoses, ["encounter_id"])
        .groupBy("encounter_class", "condition_name")
        .agg(
            F.count("*").alias("encounters"),
            F.avg("days").alias("mean_days"),
            F.percentile("days", [0.5, 0.9])[0].alias("median_days"),
            F.percentile("days", [0.5, 0.9])[1].alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def admission_discharge_flows(encounters: DataFrame) -> DataFrame:
    """Summarize encounters by admit source and discharge disposition, with per-source shares."""
    source_total = F.sum("encounters").over(Window.partitionBy("admit_source"))
    return (
        encounters.filter(
            "admit_source IS NOT NULL OR discharge_disposition IS NOT NULL"
        )
        .groupBy("admit_source", "discharge_disposition")
        .agg(
            F.count("*").alias("encounters"),
            F.avg(null_if_negative(length_of_stay_days())).alias("mean_stay_days"),
        )
        .select(
            "admit_source",
            "discharge_disposition",
            "encounters",
            (F.col("encounters") / source_total).alias("share_of_source"),
            "mean_stay_days",
        )
    )


def daily_census(encounters: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count inpatient admissions, discharges and midnight occupancy for each date in a range."""
    start, end = F.lit(start_date), F.lit(end_date)
    events = (
        inpatient_stays(encounters)
        .filter("discharge_time IS NULL OR discharge_time >= admission_time")
        .withColumns(
            {"came": utc_date("admission_time"), "left": utc_date("discharge_time")}
        )
        .selectExpr("stack(2, came, 1, 0, left, 0, 1) AS (day, admissions, discharges)")
        .filter(F.col("day") <= end)
    )
    seed_row = encounters.sparkSession.range(1).select(
        start.alias("day"), F.lit(0).alias("admissions"), F.lit(0).alias("discharges")
    )
    # Aggregate to one row per day, collapsing all events before the range into an opening balance.
    daily_counts = (
        union_by_name([events, seed_row])
        .groupBy(F.greatest("day", F.date_sub(start, 1)).alias("day"))
        .agg(
            F.sum("admissions").alias("admissions"),
            F.sum("discharges").alias("discharges"),
        )
    )
    return (
        daily_counts.withColumn(
            "census_date", F.explode(F.sequence(F.greatest("day", start), end))
        )
        .groupBy("census_date")
        .agg(
            F.expr("sum(IF(day = census_date, admissions, 0)) AS admissions"),
            F.expr("sum(IF(day = census_date, discharges, 0)) AS discharges"),
            F.expr("sum(admissions - discharges) AS occupied"),
        )
    )


def readmissions(encounters: DataFrame, max_gap: timedelta = 30 * DAY) -> DataFrame:
    """Join each completed inpatient stay to the patient's next admission, with no time limit.

    ``readmitted`` is true if that admission is within ``max_gap`` of the discharge. All columns
    of ``encounters`` are preserved.
    """
    stays = filter_not_null(
        inpatient_stays(encounters).withColumn(
            "patient_id", named_id("patient_reference")
        ),
        "patient_id",
    )
    admissions = stays.selectExpr(
        "patient_id",
        "admission_time AS next_admission_time",
        "encounter_id AS next_encounter_id",
    )
    completed_stays = stays.filter("discharge_time >= admission_time")
    is_readmitted = F.col("next_admission_time") <= shift_timestamp(
        "discharge_time", max_gap
    )
    return join_next(
        completed_stays,
        admissions,
        ["patient_id"],
        "discharge_time",
        "next_admission_time",
    ).withColumn("readmitted", is_readmitted.eqNullSafe(True))


def care_episodes(encounters: DataFrame, max_gap: timedelta = DAY) -> DataFrame:
    """Sessionize each patient's encounters into numbered episodes.

    Encounters are merged if they overlap or are at most ``max_gap`` apart. Those that start in
    the same time bucket of width ``max_gap`` always share an episode, so they are pre-aggregated.
    The window then processes at most one row per patient and bucket, even for hot keys.
    """
    time_bucket = F.floor(
        F.unix_micros("admission_time") / max(to_microseconds(max_gap), 1)
    )
    with_patient_id = encounters.withColumn("patient_id", named_id("patient_reference"))
    intervals = (
        filter_not_null(with_patient_id, "patient_id", "admission_time")
        .groupBy("patient_id", time_bucket.alias("slot"))
        .agg(
            F.min("admission_time").alias("start"),
            F.max(F.greatest("admission_time", "discharge_time")).alias("end"),
            F.count("*").alias("encounters"),
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("slot")
    max_previous_end = F.max("end").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_break", F.col("start") > shift_timestamp(max_previous_end, max_gap)
        )
        .withColumn(
            "episode_no",
            (F.count_if("after_break").over(patient_window) + 1).cast("int"),
        )
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("start").alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.sum("encounters").alias("encounters"),
        )
    )


def practitioner_workload(encounters: DataFrame) -> DataFrame:
    """Total encounters, patients and hours per practitioner and month, ranked within each month."""
    with_practitioner_id = encounters.withColumn(
        "practitioner_id", named_id("practitioner_reference")
    )
    hours = F.greatest(
        elapsed_time("admission_time", "discharge_time", HOUR), F.lit(0.0)
    )
    monthly_totals = (
        filter_not_null(with_practitioner_id, "practitioner_id", "admission_time")
        .groupBy("practitioner_id", utc_month("admission_time").alias("month"))
        .agg(
            F.count("*").alias("encounters"),
            F.count_distinct(named_id("patient_reference")).alias("patients"),
            F.sum(hours).alias("encounter_hours"),
        )
    )
    return with_count_rank(monthly_totals, ["month"], "encounters", "month_rank")


def status_transitions(changes: DataFrame) -> DataFrame:
    """Count encounter status transitions and summarize the time spent in the previous status."""
    versioning = ENCOUNTER.versioning

    def find_transitions(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        lagged = key_order.with_previous(
            deduplicate_versions(df, versioning),
            from_status="status",
            last_update="updated_at",
        )
        status_starts = lagged.filter(
            "last_update IS NULL OR status IS DISTINCT FROM from_status"
        )
        return filter_not_null(
            key_order.with_previous(status_starts, since="updated_at"), "since"
        )

    transitions = versioning.in_order.transform(
        filter_not_null(changes, ENCOUNTER.key), find_transitions
    )
    hours = elapsed_time("since", "updated_at", HOUR)
    return transitions.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("encounter_id").alias("encounters"),
        F.avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )


def patient_at_admission(
    encounters: DataFrame, patient_versions: DataFrame
) -> DataFrame:
    """Join each encounter to the patient version as of admission.

    ``moved_since`` is true if the city in that version differs from the patient's current city.
    """
    patient_cols = ["gender", "city", "state", "marital_status"]
    current_cities = patient_versions.groupBy("patient_id").agg(
        F.max_by("city", "updated_at").alias("current_city")
    )
    versions = lookup(
        patient_versions, current_cities, ["patient_id"], "inner"
    ).selectExpr(
        "patient_id",
        "updated_at AS patient_version_at",
        *patient_cols,
        "city IS DISTINCT FROM current_city AS moved_since",
    )
    admissions = encounters.select(
        "encounter_id",
        reference_id("patient_reference").alias("patient_id"),
        "admission_time",
    )
    return join_latest(
        admissions, versions, ["patient_id"], "admission_time", "patient_version_at"
    )


def encounter_fact_rollup(
    encounters: DataFrame, conditions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate conditions and observations separately, then join to one row per encounter."""
    encounter_id = reference_id("encounter_reference").alias("encounter_id")
    condition_names = F.sort_array(F.collect_set("condition_name"))
    condition_stats = conditions.groupBy(encounter_id).agg(
        F.count("*").alias("conditions"),
        F.count_if(F.col("severity") == "Severe").alias("severe_conditions"),
        F.when(F.size(condition_names) > 0, F.array_join(condition_names, "|")).alias(
            "condition_names"
        ),
    )
    observation_stats = observations.groupBy(encounter_id).agg(
        F.count("*").alias("observations"),
        F.count_distinct("observation_name").alias("observation_kinds"),
        F.min("effective_timestamp").alias("first_observed"),
        F.max("effective_timestamp").alias("last_observed"),
    )
    return (
        encounters.select("encounter_id", "encounter_class")
        .join(condition_stats, "encounter_id", "left")
        .join(observation_stats, "encounter_id", "left")
        .fillna(
            0, ["conditions", "severe_conditions", "observations", "observation_kinds"]
        )
    )


def inpatient_stays(encounters: DataFrame) -> DataFrame:
    """The inpatient encounters that have an admission time, whatever their status."""
    return filter_not_null(
        encounters.filter(F.col("encounter_class") == INPATIENT_CLASS), "admission_time"
    )
