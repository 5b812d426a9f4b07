"""The three gold tables, built from current records.

Encounters and observations are kept in separate marts to avoid join fan-out.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.clinical import age_years, length_of_stay_days, reference_id
from wardhouse.operators.joins import join_children, lookup
from wardhouse.operators.rows import union_by_name
from wardhouse.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, Resource


def patient_snapshot(patients: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``current_age`` on ``as_of`` (default: today) to all current patients, active or not."""
    return patients.withColumn("current_age", age_years("birth_date", as_of))


def encounter_master(
    encounters: DataFrame,
    patients: DataFrame,
    conditions: DataFrame,
    with_condition_id: bool = False,
) -> DataFrame:
    """Build one row per encounter and condition, or one row for an encounter with no conditions.

    Conditions with identical attributes produce duplicate rows, which are preserved. Patient
    columns, including ``patient_id``, are null if there is no matching patient.
    """
    encounter_facts = encounters.select(
        "encounter_id",
        "encounter_class",
        "admission_time",
        "discharge_time",
        length_of_stay_days().alias("length_of_stay_days"),
        "admit_source",
        "discharge_disposition",
        reference_id("patient_reference").alias("subject"),
    )
    patient_cols = ["patient_id", "gender", "city", "state", "marital_status"]
    condition_cols = ["condition_name", "clinical_status", "severity"]
    if with_condition_id:
        condition_cols.append("condition_id")
    diagnoses = conditions.select(
        reference_id("encounter_reference").alias("encounter_id"), *condition_cols
    )
    patient_dim = patients.select(F.col("patient_id").alias("subject"), *patient_cols)
    joined = lookup(
        join_children(encounter_facts, diagnoses, ["encounter_id"]),
        patient_dim,
        ["subject"],
    )
    return joined.select(
        *encounter_facts.drop("subject").columns, *patient_cols, *condition_cols
    )


def observation_analytics(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Build one row per observation, preserving patient and encounter IDs even if unmatched."""
    id_cols = {
        "patient_id": reference_id("patient_reference"),
        "encounter_id": reference_id("encounter_reference"),
    }
    return with_demographics(observations.withColumns(id_cols), patients).select(
        "observation_id",
        *id_cols,
        "gender",
        "birth_date",
        "category_name",
        "observation_name",
        "effective_timestamp",
        "status",
        "value_numeric",
        "value_text",
        "value_boolean",
    )


def with_demographics(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``gender`` and ``birth_date`` by joining on ``patient_id``; unmatched rows get nulls."""
    demographic_cols = ["gender", "birth_date"]
    joined = lookup(
        df, patients.select("patient_id", *demographic_cols), ["patient_id"]
    )
    return joined.select(*df.columns, *demographic_cols)


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return rows whose occurrence count changed, with ``row_delta`` as new minus old count."""
    deltas = union_by_name(
        [
            old_df.withColumn("row_delta", F.lit(-1)),
            new_df.withColumn("row_delta", F.lit(1)),
        ]
    )
    return (
        deltas.groupBy(*new_df.columns)
        .agg(F.sum("row_delta").alias("row_delta"))
        .filter("row_delta != 0")
    )


@dataclass(frozen=True)
class Mart:
    """A gold table definition.

    ``build`` takes the current records of ``sources``, plus an as-of date if ``dated`` is true.
    """

    name: str
    comment: str
    sources: tuple[Resource, ...]
    build: Callable[..., DataFrame]
    dated: bool = False

    def rows(
        self, source_dfs: Sequence[DataFrame], as_of: date | None = None
    ) -> DataFrame:
        """Build the mart from the current records in ``source_dfs``, given in ``sources`` order."""
        return self.build(*source_dfs, as_of) if self.dated else self.build(*source_dfs)


PATIENT_SNAPSHOT = Mart(
    "gold_patient_snapshot",
    "The latest version of every patient, with age",
    (PATIENT,),
    patient_snapshot,
    dated=True,
)
ENCOUNTER_MASTER = Mart(
    "gold_encounter_master",
    "Current encounters with their patient, one row per diagnosis",
    (ENCOUNTER, PATIENT, CONDITION),
    encounter_master,
)
OBSERVATION_ANALYTICS = Mart(
    "gold_observation_analytics",
    "Current measurements and answers with the patient's gender and birth date",
    (OBSERVATION, PATIENT),
    observation_analytics,
)
MARTS = (PATIENT_SNAPSHOT, ENCOUNTER_MASTER, OBSERVATION_ANALYTICS)
