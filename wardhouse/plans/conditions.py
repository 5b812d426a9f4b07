"""Condition reports.

Inputs are current records, except ``changes``, which holds flattened bronze rows or a full
version history.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.clinical import ONGOING_STATUSES, named_id
from wardhouse.functions.times import DAY, elapsed_time, utc_month
from wardhouse.operators.cooccurrence import count_cooccurrences
from wardhouse.operators.history import deduplicate_versions, latest_versions
from wardhouse.operators.joins import lookup
from wardhouse.operators.ordered import KeyOrder, running_min
from wardhouse.operators.ranking import with_count_rank
from wardhouse.operators.rows import filter_not_null
from wardhouse.operators.skew import apply_with_skew_split
from wardhouse.resources import CONDITION
from wardhouse.scratch import materialize


def prevalence(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute and rank the prevalence of each ongoing condition within each state."""
    # Wrap state in a struct for a null-safe join key, since null states form their own group.
    patient_states = patients.select("patient_id", F.struct("state").alias("home"))
    populations = patient_states.groupBy("home").agg(F.count("*").alias("population"))
    ongoing = filter_patient_diagnoses(
        conditions.filter(F.col("clinical_status").isin(*ONGOING_STATUSES))
    )
    patient_conditions = ongoing.select("patient_id", "condition_name").distinct()
    case_counts = (
        lookup(patient_conditions, patient_states, ["patient_id"], "inner")
        .groupBy("home", "condition_name")
        .agg(F.count("*").alias("patients"))
    )
    ranked = with_count_rank(case_counts, ["home"], "patients", "state_rank")
    return lookup(ranked, populations, ["home"]).selectExpr(
        "home.state",
        "condition_name",
        "patients",
        "population",
        "patients / population AS prevalence",
        "state_rank",
    )


def comorbidity_pairs(conditions: DataFrame) -> DataFrame:
    """Count patients for each pair of co-occurring conditions.

    ``lift`` is the ratio of the observed count to the count expected under independence.
    """
    patient_conditions = materialize(
        filter_patient_diagnoses(conditions)
        .select("patient_id", "condition_name")
        .distinct(),
        "diagnoses",
    )
    total_patients = patient_conditions.select("patient_id").distinct().count()
    patient_counts = patient_conditions.groupBy("condition_name").count()
    pairs = count_cooccurrences(
        patient_conditions, "patient_id", "condition_name"
    ).toDF("condition_a", "condition_b", "patients_both")
    for suffix in "ab":
        join_key = f"condition_{suffix}"
        pairs = lookup(
            pairs, patient_counts.toDF(join_key, f"patients_{suffix}"), [join_key]
        )
    count_product = F.col("patients_a").cast("double") * F.col("patients_b")
    return pairs.select(
        "condition_a",
        "condition_b",
        "patients_both",
        "patients_a",
        "patients_b",
        (F.col("patients_both") * float(total_patients) / count_product).alias("lift"),
    )


def month_end_status(
    changes: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Count conditions and patients by condition name and status as of each month end."""
    start = F.lit(start_month.replace(day=1))
    end = F.lit(end_month.replace(day=1))
    monthly_versioning = replace(CONDITION.versioning, keys=("condition_id", "since"))
    next_change = F.lead("since").over(
        Window.partitionBy("condition_id").orderBy("since")
    )

    def build_validity_ranges(df: DataFrame, _is_skewed: bool) -> DataFrame:
        # Only the latest version in a month is valid at month end, so the window processes at
        # most one row per condition and month, even for hot keys.
        with_month = df.withColumn("since", F.greatest(utc_month("updated_at"), start))
        month_end = latest_versions(
            with_month.filter(F.col("since") <= end), monthly_versioning
        )
        return month_end.withColumn(
            "until", F.coalesce(F.add_months(next_change, -1), end)
        )

    return (
        apply_with_skew_split(
            filter_not_null(changes, CONDITION.key),
            [CONDITION.key],
            build_validity_ranges,
        )
        .withColumn(
            "month", F.explode(F.expr("sequence(since, until, INTERVAL 1 MONTH)"))
        )
        .groupBy("month", "condition_name", "clinical_status")
        .agg(
            F.count("*").alias("conditions"),
            F.count_distinct(named_id("patient_reference")).alias("patients"),
        )
    )


def resolution_times(changes: DataFrame) -> DataFrame:
    """Compute time to resolution and flag recurrence for each condition that was ever active."""
    versioning = CONDITION.versioning

    def updated_at_if_status(*statuses: str) -> Column:
        return F.when(F.col("clinical_status").isin(*statuses), F.col("updated_at"))

    def summarize_history(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        versions = key_order.with_running(
            deduplicate_versions(df, versioning),
            activated=running_min(updated_at_if_status("active")),
        )
        return versions.groupBy("condition_id").agg(
            F.max_by("condition_name", "updated_at").alias("condition_name"),
            F.min(updated_at_if_status("active")).alias("active_at"),
            F.min(
                F.when(F.isnotnull("activated"), updated_at_if_status("resolved"))
            ).alias("resolved_at"),
            F.max(updated_at_if_status(*ONGOING_STATUSES)).alias("last_ongoing"),
        )

    summaries = versioning.in_order.transform(
        filter_not_null(changes, CONDITION.key), summarize_history
    )
    return filter_not_null(summaries, "active_at").select(
        "condition_id",
        "condition_name",
        "active_at",
        "resolved_at",
        elapsed_time("active_at", "resolved_at", DAY).alias("days_to_resolve"),
        F.expr("(last_ongoing > resolved_at) IS TRUE").alias("recurred"),
    )


def filter_patient_diagnoses(conditions: DataFrame) -> DataFrame:
    """Add ``patient_id`` and drop conditions with a null patient ID or condition name."""
    with_patient_id = conditions.withColumn("patient_id", named_id("patient_reference"))
    return filter_not_null(with_patient_id, "patient_id", "condition_name")
