"""Patient reports.

Inputs are current records, except ``changes``, which is flattened bronze rows or a full history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.clinical import (
    INPATIENT_CLASS,
    ONGOING_STATUSES,
    length_of_stay_days,
    named_id,
    null_if_negative,
    reference_id,
)
from wardhouse.operators.components import connected_components
from wardhouse.operators.history import deduplicate_versions
from wardhouse.operators.joins import lookup
from wardhouse.operators.ordered import KeyOrder, running_sum
from wardhouse.operators.rows import filter_not_null, alias_columns, union_by_name
from wardhouse.plans.observations import EFFECTIVE_TIME_COL
from wardhouse.resources import PATIENT
from wardhouse.scratch import materialize

# Tie-break order for events with the same timestamp.
EVENT_TYPES = ("admission", "condition", "observation", "discharge")


def demographics_cube(snapshot: DataFrame) -> DataFrame:
    """Aggregate the snapshot mart by gender, state and ten-year age band, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: gender 4, state 2 and age band 1.
    """
    dimensions = ["gender", "state", "age_band"]
    metrics = {
        "patients": F.count("*"),
        "active_patients": F.count_if("is_active"),
        "deceased_patients": F.count_if("is_deceased"),
        "mean_age": F.avg("age"),
    }
    return (
        snapshot.withColumn("age", null_if_negative(F.col("current_age")))
        .withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"), *alias_columns(**metrics)
        )
        .select("rollup_level", *dimensions, *metrics)
    )


def attribute_changes(changes: DataFrame) -> DataFrame:
    """Return the old and new value of each attribute that changed between consecutive versions."""
    attribute_names = PATIENT.attribute_names
    versioning = PATIENT.versioning

    def add_old_and_new_values(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        string_values = F.array(
            *(F.col(name).cast("string") for name in attribute_names)
        )
        versions = deduplicate_versions(df, versioning).withColumn(
            "new_value", string_values
        )
        return key_order.with_previous(versions, old_value="new_value")

    lagged = versioning.in_order.transform(
        filter_not_null(changes, PATIENT.key), add_old_and_new_values
    )
    value_pairs = F.arrays_zip(
        F.lit(attribute_names).alias("attribute"), "old_value", "new_value"
    )
    return (
        filter_not_null(lagged, "old_value")
        .select(
            "patient_id", F.col("updated_at").alias("changed_at"), F.inline(value_pairs)
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def patient_summary(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Return one summary row per patient. Each resource is aggregated before it is joined."""
    patient_id = reference_id("patient_reference").alias("patient_id")
    is_inpatient = F.col("encounter_class") == INPATIENT_CLASS
    inpatient_days = F.when(is_inpatient, null_if_negative(length_of_stay_days()))
    encounter_stats = encounters.groupBy(patient_id).agg(
        F.count("*").alias("encounters"),
        F.sum(inpatient_days).alias("inpatient_days"),
        F.max("admission_time").alias("last_admission"),
    )
    condition_stats = conditions.groupBy(patient_id).agg(
        F.count("*").alias("conditions"),
        F.count_if(F.col("clinical_status").isin(*ONGOING_STATUSES)).alias(
            "active_conditions"
        ),
    )
    observation_stats = observations.groupBy(patient_id).agg(
        F.count("*").alias("observations"),
        F.max("effective_timestamp").alias("last_observed"),
    )
    count_cols = [
        "encounters",
        "inpatient_days",
        "conditions",
        "active_conditions",
        "observations",
    ]
    return (
        patients.join(encounter_stats, "patient_id", "left")
        .join(condition_stats, "patient_id", "left")
        .join(observation_stats, "patient_id", "left")
        .fillna(0, count_cols)
        .select(
            "patient_id",
            "gender",
            "birth_date",
            *count_cols,
            "last_admission",
            "last_observed"
        )
    )


def patient_timeline(
    encounters: DataFrame, conditions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each patient's timestamped events, numbered from 1 in chronological order."""
    encounter_time_cols = {"admission": "admission_time", "discharge": "discharge_time"}
    events = union_by_name(
        [
            _explode_events(
                encounters, "encounter_id", "encounter_class", **encounter_time_cols
            ),
            _explode_events(
                conditions, "condition_id", "condition_name", condition="recorded_time"
            ),
            _explode_events(
                observations,
                "observation_id",
                "observation_name",
                observation=EFFECTIVE_TIME_COL,
            ),
        ]
    )
    numbered = KeyOrder(
        ["patient_id"], ["event_time", "type_no", "record_id"]
    ).transform_derived(
        filter_not_null(events, "patient_id", "event_time"),
        lambda df, key_order: key_order.with_running(
            df, earlier_events=running_sum(F.lit(1))
        ),
    )
    return numbered.select(
        "patient_id",
        (F.col("earlier_events") + 1).alias("event_no"),
        "event_time",
        F.get(F.lit(list(EVENT_TYPES)), "type_no").alias("event_type"),
        "record_id",
        "label",
    )


def duplicate_clusters(patients: DataFrame) -> DataFrame:
    """Cluster patients that match transitively on contact details, or on name and birth date.

    The cluster id is its lowest patient id. Unmatched patients form singleton clusters.
    """
    contact_key = _match_key(_normalize_text("primary_phone_or_email"))
    identity_key = _match_key(
        _normalize_text("last_name"),
        _normalize_text("first_name"),
        F.col("birth_date").cast("string"),
    )
    keyed_patients = materialize(
        patients.select(
            "patient_id", F.array(contact_key, identity_key).alias("clues")
        ),
        "people",
    )
    match_keys = keyed_patients.select("patient_id", F.explode("clues").alias("clue"))
    non_root_members = connected_components(
        filter_not_null(match_keys, "clue"), "patient_id", "clue", "cluster_id"
    )
    cluster_sizes = non_root_members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    assignments = keyed_patients.join(non_root_members, "patient_id", "left").select(
        "patient_id", F.coalesce("cluster_id", "patient_id").alias("cluster_id")
    )
    return (
        lookup(assignments, cluster_sizes, ["cluster_id"])
        .fillna(1, ["cluster_size"])
        .select("patient_id", "cluster_id", "cluster_size")
    )


def _explode_events(
    records: DataFrame, id_col: str, label_col: str, **time_cols: str
) -> DataFrame:
    event_structs = [
        F.struct(
            alias_columns(
                type_no=F.lit(EVENT_TYPES.index(event_type)), event_time=F.col(time_col)
            )
        )
        for event_type, time_col in time_cols.items()
    ]
    return records.select(
        named_id("patient_reference").alias("patient_id"),
        F.col(id_col).alias("record_id"),
        F.col(label_col).alias("label"),
        F.inline(F.array(event_structs)),
    )


def _normalize_text(col_name: str) -> Column:
    return F.nullif(F.lower(F.trim(col_name)), F.lit(""))


def _match_key(*parts: Column) -> Column:
    """Serialize ``parts`` into a composite match key, or return null if any part is null."""
    parts_array = F.array(*parts)
    return F.when(F.forall(parts_array, F.isnotnull), F.to_json(parts_array))
