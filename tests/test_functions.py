from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from wardhouse import PATIENT, RESOURCES
from wardhouse.functions.clinical import (
    age_years,
    length_of_stay_days,
    named_id,
    reference_id,
)
from wardhouse.functions.json_text import is_json, is_json_object
from wardhouse.functions.paths import extract_path
from wardhouse.functions.times import (
    parse_date,
    parse_instant,
    utc_date,
    utc_hour,
    utc_month,
)
from wardhouse.sources.datasets import Dataset, records_schema

TIMESTAMP_CASES = {
    "1980": datetime(1980, 1, 1),
    "1980-05": datetime(1980, 5, 1),
    "2024-02-29": datetime(2024, 2, 29),
    "2024-01-01T10:15": datetime(2024, 1, 1, 10, 15),
    "2024-01-01T10:15Z": datetime(2024, 1, 1, 10, 15),
    "2024-01-01T10:15+01:00": datetime(2024, 1, 1, 9, 15),
    "2024-01-01T10:15-01:00": datetime(2024, 1, 1, 11, 15),
    "2024-09-29T03:00:00": datetime(2024, 9, 29, 3),
    "2024-01-01 10:15:30.5": datetime(2024, 1, 1, 10, 15, 30, 500000),
    "2024-01-01T23:30:00-05:00": datetime(2024, 1, 2, 4, 30),
    "2024-01-01T10:00:00+0530": datetime(2024, 1, 1, 4, 30),
    "2024-01-01T10:00:00.123456789Z": datetime(2024, 1, 1, 10, 0, 0, 123456),
    "1969-12-31T23:59:59.9999999Z": datetime(1969, 12, 31, 23, 59, 59, 999999),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "now",
    "31/12/2024",
    "2023-02-29",
    "2024-13",
    "12345",
    "0000",
]
INVALID_TIMESTAMPS += [
    "2016-12-31T23:59:60Z",
    "10:00:00",
    "T10:00:00Z",
    "2024-01-01T10:00:00+99:00",
]


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(collect_rows(df.select("text", column_fn(F.col("text")))))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_instant_returns_utc_timestamp_or_null(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    expected = TIMESTAMP_CASES | dict.fromkeys(INVALID_TIMESTAMPS)
    assert evaluate(spark, parse_instant, expected) == expected


def test_parse_date_ignores_timezone_offset(spark):
    expected = dict.fromkeys(INVALID_TIMESTAMPS) | {
        "1980": date(1980, 1, 1),
        "1980-05": date(1980, 5, 1),
        "1980-05-17T23:30:00-05:00": date(1980, 5, 17),
    }
    assert evaluate(spark, parse_date, expected) == expected


def test_utc_truncation_handles_pre_epoch_timestamps(spark):
    timestamp = F.lit(datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC))
    truncated_df = spark.range(1).select(
        utc_hour(timestamp), utc_date(timestamp), utc_month(timestamp)
    )
    assert collect_rows(truncated_df) == [
        (datetime(1969, 12, 31, 23), date(1969, 12, 31), date(1969, 12, 1))
    ]


def test_reference_ids_are_extracted_by_position(spark):
    expected = dict.fromkeys(["Patient/1", "Group/1", "Patient/1/_history/2"], "1")
    expected |= {"https://h/Patient/1": "", "Patient/": "", "Patient/1 ": "1 "}
    expected |= dict.fromkeys(["#p", "urn:uuid:1", None])
    assert evaluate(spark, reference_id, expected) == expected
    assert evaluate(spark, named_id, expected) == {
        text: id or None for text, id in expected.items()
    }


def test_age_is_unrounded_and_defaults_to_today(spark):
    birth_date = F.lit(date(2023, 1, 1))
    age_at_date, current_age = (
        spark.range(1)
        .select(age_years(birth_date, date(2024, 1, 1)), age_years(birth_date))
        .first()
    )
    assert age_at_date == 365 / 365.25
    age_days = (datetime.now(UTC).date() - date(2023, 1, 1)).days
    assert current_age * 365.25 == pytest.approx(age_days, abs=1)


def test_length_of_stay_counts_utc_midnights(spark):
    admission_time = F.lit(datetime(2024, 1, 1, 23, 50, tzinfo=UTC))
    expected = {
        "2024-01-02T00:10": 1,
        "2024-01-01T23:59": 0,
        "2023-12-31": -1,
        None: None,
    }
    actual = evaluate(
        spark,
        lambda end: length_of_stay_days(admission_time, parse_instant(end)),
        expected,
    )
    assert actual == expected


def test_extract_path_uses_first_element_even_if_value_is_missing(spark):
    names = [None, [], [None], [(None, []), ("B", ["b"])], [("A", ["a", "z"])]]
    df = spark.createDataFrame([{"name": name} for name in names], PATIENT.schema)
    assert collect_rows(df.select(extract_path("name[0].given[0]"))) == [
        (None,)
    ] * 4 + [("a",)]


def test_json_validation_requires_single_complete_value(spark):
    objects = ["{}", ' {"a": [1]}\n']
    non_objects = ["[]", "1", "null", '"{}"']
    # Intentionally malformed inputs.
    malformed = [
        None,
        "",
        " ",
        "{",
        "{} x",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    inputs = objects + non_objects + malformed
    assert evaluate(spark, is_json, inputs) == {
        text: text not in malformed for text in inputs
    }
    assert evaluate(spark, is_json_object, inputs) == {
        text: text in objects for text in inputs
    }


@pytest.mark.parametrize("resource", RESOURCES, ids=lambda resource: resource.name)
def test_derived_resource_schemas_match_stored_data(spark, sample_dir, resource):
    stored_df = spark.read.parquet(f"{sample_dir}/{resource.slug}_records.parquet")
    assert records_schema(resource).simpleString() == stored_df.schema.simpleString()
    assert Dataset(spark, sample_dir).changes(resource).schema == resource.flat_schema()
