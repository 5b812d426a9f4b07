"""Conversion of measurements to a standard unit per observation name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.clinical import is_finite, reference_id
from wardhouse.operators.joins import lookup
from wardhouse.operators.rows import max_row_per_key, filter_not_null, alias_columns
from wardhouse.plans.flattening import recover_rescued_values

OBSERVATION_NAME_COL = "observation_name"


def get_active_rules(conversions: DataFrame) -> DataFrame:
    """Return each observation name's ``standard_unit`` and its ``rules``, keyed by source unit.

    Rows with a null factor are ignored. The latest rule per observation name sets the standard
    unit, and rules that target a previous standard unit are dropped.
    """
    latest_standard_unit = F.max_by("standard_unit", "conversion_id").over(
        Window.partitionBy(OBSERVATION_NAME_COL)
    )
    active_conversions = (
        filter_not_null(conversions, OBSERVATION_NAME_COL, "unit", "factor")
        .withColumn("in_force", F.col("standard_unit") == latest_standard_unit)
        .filter("in_force")
    )
    rule = F.struct(
        "unit", F.struct("factor", F.zeroifnull("value_offset").alias("value_offset"))
    )
    return (
        max_row_per_key(
            active_conversions, [OBSERVATION_NAME_COL, "unit"], ["conversion_id"]
        )
        .groupBy(OBSERVATION_NAME_COL, "standard_unit")
        .agg(F.map_from_entries(F.collect_list(rule)).alias("rules"))
    )


def standardise_units(observations: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add ``standard_value`` to each finite measurement. If it is null, ``outcome`` says why."""
    measurements = recover_rescued_values(observations).select(
        "observation_id",
        reference_id("patient_reference").alias("patient_id"),
        OBSERVATION_NAME_COL,
        "effective_timestamp",
        "value_numeric",
        "unit",
    )
    value = F.col("value_numeric")
    unit = F.col("unit")
    rule = F.try_element_at("rules", unit)
    is_standard = unit == F.col("standard_unit")
    outcome = (
        F.when(unit.isNull(), "no_unit")
        .when(is_standard, "standard")
        .when(rule.isNotNull(), "converted")
        .otherwise("no_rule")
    )
    standard_value = F.when(is_standard, value).otherwise(
        value * rule["factor"] + rule["value_offset"]
    )
    return lookup(
        measurements.filter(is_finite(value)),
        get_active_rules(conversions),
        [OBSERVATION_NAME_COL],
    ).select(
        *measurements.columns,
        *alias_columns(
            standard_value=standard_value,
            standard_unit=F.col("standard_unit"),
            outcome=outcome,
        ),
    )
