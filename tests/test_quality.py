"""Test integrity checks and unit conversions on synthetic rows with hand-computed results."""

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from wardhouse import ENCOUNTER, OBSERVATION, PATIENT
from wardhouse.operators.rows import values_to_df
from wardhouse.plans.integrity import missing_records
from wardhouse.plans.units import standardise_units
from wardhouse.sources.datasets import TABLE_SCHEMAS


def test_missing_records_excludes_already_loaded_records(spark):
    references = [
        "Patient/1 ",
        "Patient/timeless",
        "Patient/2",
        " Patient/a b ",
        "Patient/a b",
        "Group/9",
    ]
    refs_df = values_to_df(spark, "patient_reference", [*references, "Patient/ ", "9"])
    refs_df = refs_df.withColumn("encounter_reference", F.lit("Encounter/1"))
    bronze = {
        PATIENT: values_to_df(spark, "id", ["1", "timeless", "2 "]),
        ENCOUNTER: values_to_df(spark, "id", []),
    }
    assert_same_rows(
        missing_records(
            refs_df.limit(0), refs_df, refs_df.limit(0), bronze, "http://x"
        ),
        [
            ("Patient", "a b", 2, "http://x/Patient/a%20b"),
            ("Encounter", "1", 8, "http://x/Encounter/1"),
        ],
    )


def test_conversion_uses_only_latest_rules_for_latest_standard_unit(spark):
    rules = [
        (1, "Heat", "K", "F", 1.8, -459.67),
        (2, "Heat", "F", "C", 9.0, 9.0),
        (3, "Heat", "F", "C", 0.5, -16.0),
        (4, "Heat", "mC", "C", 0.001, None),
        (5, "Heat", "C", "K", None, 273.0),
    ]
    cases = [
        ("Heat", '{"valueQuantity.unit": "F"}', (34.0, "C", "converted")),
        ("Heat", '{"valueQuantity.unit": "mC"}', (0.1, "C", "converted")),
        ("Heat", '{"valueQuantity.unit": "C"}', (100.0, "C", "standard")),
        ("Heat", '{"valueQuantity.unit": "K"}', (None, "C", "no_rule")),
        ("Heat", '{"valueQuantity.unit": "f"}', (None, "C", "no_rule")),
        ("Heat", None, (None, "C", "no_unit")),
        (None, '{"valueQuantity.unit": "F"}', (None, None, "no_rule")),
    ]
    rows = [
        {
            "observation_id": str(i),
            "observation_name": name,
            "value_numeric": 100.0,
            "_rescued_data": rescued_data,
        }
        for i, (name, rescued_data, _) in enumerate(cases)
    ]
    observations_df = spark.createDataFrame(
        [*rows, {"value_numeric": float("inf")}], OBSERVATION.flat_schema()
    )
    converted_df = standardise_units(
        observations_df, spark.createDataFrame(rules, TABLE_SCHEMAS["unit_conversions"])
    )
    assert_same_rows(
        converted_df.select(
            "observation_id", "standard_value", "standard_unit", "outcome"
        ),
        [(str(i), *expected) for i, (_, _, expected) in enumerate(cases)],
    )
