"""Referential integrity and consistency checks on current records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.clinical import named_id, reference_id
from wardhouse.functions.times import utc_date
from wardhouse.operators.joins import lookup
from wardhouse.operators.rows import alias_columns, union_by_name
from wardhouse.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, Resource


def reference_integrity(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Count references by source type, target type and validation outcome.

    ``matched_by_id`` counts the references that the marts would match. The marts join on ID
    alone, so they also match ``Group/1`` to patient ``1``.
    """
    return (
        _validate_references(patients, encounters, conditions, observations)
        .groupBy("source_type", "target_type", "outcome")
        .agg(
            F.sum("records").alias("records"),
            F.count("reference").alias("distinct_references"),
            F.sum(F.when(F.col("known"), F.col("records")).otherwise(0)).alias(
                "matched_by_id"
            ),
        )
    )


def missing_records(
    encounters: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    bronze: Mapping[Resource, DataFrame],
    source_url: str,
) -> DataFrame:
    """Return the targets of well-formed references that were never loaded, with their URLs.

    Searching by update date misses records last modified before the first run. IDs are trimmed
    before comparison. Any ``bronze`` row counts as loaded, even without a parseable update time,
    because refetching would not fix it.
    """
    referenced = (
        _distinct_references(encounters, conditions, observations)
        .filter(
            _trim_whitespace(F.substring_index("reference", "/", 1))
            == F.col("target_type")
        )
        .groupBy(
            alias_columns(
                resource_type=F.col("target_type"), id=_trim_whitespace(F.col("id"))
            )
        )
        .agg(F.sum("records").alias("referring_records"))
        .filter("id != ''")
    )
    loaded = union_by_name(
        df.select(
            alias_columns(
                resource_type=F.lit(resource.name), id=_trim_whitespace(F.col("id"))
            )
        )
        for resource, df in bronze.items()
    )
    encoded_id = F.replace(F.url_encode("id"), F.lit("+"), F.lit("%20"))
    url = F.concat_ws("/", F.lit(source_url), "resource_type", encoded_id)
    return referenced.join(loaded.distinct(), loaded.columns, "left_anti").withColumn(
        "url", url
    )


def consistency_findings(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Return one row per record and violated rule. Null inputs do not count as violations."""
    encounter_id = named_id("encounter_reference").alias("encounter_id")
    is_issued_early = utc_date("issued_timestamp") < utc_date("effective_timestamp")
    facts = union_by_name(
        [
            encounters.select(
                *_fact_columns(ENCOUNTER, "admission_time"),
                F.expr("discharge_time < admission_time AS ends_before_start"),
            ),
            conditions.select(*_fact_columns(CONDITION, "recorded_time"), encounter_id),
            observations.select(
                *_fact_columns(OBSERVATION, "effective_timestamp"),
                encounter_id,
                is_issued_early.alias("issued_before_effective"),
            ),
        ]
    )
    birth_dates = patients.select("patient_id", "birth_date")
    encounter_patients = encounters.select(
        "encounter_id", named_id("patient_reference").alias("visitor_id")
    )
    rules = {
        "ends_before_start": F.col("ends_before_start"),
        "issued_before_effective": F.col("issued_before_effective"),
        "before_birth": F.col("day") < F.col("birth_date"),
        "other_patient": F.col("patient_id") != F.col("visitor_id"),
    }
    violations = F.array_compact(
        F.array(*(F.when(predicate, rule) for rule, predicate in rules.items()))
    )
    return lookup(
        lookup(facts, birth_dates, ["patient_id"]), encounter_patients, ["encounter_id"]
    ).select("resource_type", "id", F.explode(violations).alias("rule"))


def _validate_references(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Classify the distinct references for each source and target type.

    Each row includes the ``records`` count, target ``id`` and validation ``outcome``.
    """
    references = _distinct_references(encounters, conditions, observations)
    targets = union_by_name(
        df.select(
            alias_columns(
                target_type=F.lit(resource.name),
                id=F.col(resource.key),
                known=F.lit(True),
            )
        )
        for resource, df in ((PATIENT, patients), (ENCOUNTER, encounters))
    )
    outcome = (
        F.when(F.isnull("reference"), "missing")
        .when(F.isnull("id") | (F.col("id") == ""), "malformed")
        .when(
            F.substring_index("reference", "/", 1) != F.col("target_type"), "wrong_type"
        )
        .when(F.isnull("known"), "orphan")
        .otherwise("resolved")
    )
    return lookup(references, targets, ["target_type", "id"]).withColumn(
        "outcome", outcome
    )


def _distinct_references(
    encounters: DataFrame, conditions: DataFrame, observations: DataFrame
) -> DataFrame:
    reference_dfs = [
        _explode_references(ENCOUNTER, encounters, [PATIENT]),
        _explode_references(CONDITION, conditions, [PATIENT, ENCOUNTER]),
        _explode_references(OBSERVATION, observations, [PATIENT, ENCOUNTER]),
    ]
    return (
        union_by_name(reference_dfs)
        .groupBy("source_type", "target_type", "reference")
        .agg(F.count("*").alias("records"))
        .withColumn("id", reference_id("reference"))
    )


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def _explode_references(
    source: Resource, df: DataFrame, targets: list[Resource]
) -> DataFrame:
    references = [
        F.struct(
            alias_columns(
                target_type=F.lit(target.name),
                reference=F.col(f"{target.slug}_reference"),
            )
        )
        for target in targets
    ]
    return df.select(
        F.lit(source.name).alias("source_type"), F.inline(F.array(references))
    )


def _fact_columns(resource: Resource, time_col: str) -> list[Column]:
    return alias_columns(
        resource_type=F.lit(resource.name),
        id=F.col(resource.key),
        patient_id=named_id("patient_reference"),
        day=utc_date(time_col),
    )
