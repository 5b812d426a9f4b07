"""Edge-case tests for parsing raw JSON pages. Inputs are synthetic and intentionally malformed."""

import json

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from wardhouse import PATIENT
from wardhouse.operators.drift import rescue_drift
from wardhouse.operators.json_records import (
    page_state,
    recover_truncated_records,
    split_records,
)
from wardhouse.operators.schemas import infer_record_shapes

EXACT_NUMBERS = [
    "12345678901234567.5",
    "0.12345678901234567890123",
    "-5.50",
    "1e400",
    "9" * 45,
]
LONG_TEXT = 'a "quoted" }, line\n' * 100_000


def page(spark, content):
    return spark.createDataFrame([(content,)], "content string")


def load(pages_df):
    return rescue_drift(split_records(pages_df), PATIENT.schema).select(
        "id", "_rescued_data"
    )


def test_duplicate_json_key_marks_only_its_record_corrupt(spark):
    assert_same_rows(
        load(page(spark, '[{"id":"1","id":"2"},{"id":"3"}]')),
        [(None, r'{"_corrupt":"{\"id\":\"1\",\"id\":\"2\"}"}'), ("3", None)],
    )


@pytest.mark.parametrize(
    "content",
    ['{"id":"1"},{"id":"2"}]', '[{"id":"5"}],[{"id":"6"}]]', '[{"id":"7"}],[]]'],
)
def test_page_with_trailing_content_is_rescued_as_one_corrupt_record(spark, content):
    ((record_id, rescued),) = load(page(spark, content)).collect()
    assert (record_id, json.loads(rescued)) == (None, {"_corrupt": content})
    assert (
        page(spark, content).select(page_state(F.col("content"))).first()[0]
        == "corrupt"
    )


@pytest.mark.parametrize("number", EXACT_NUMBERS)
def test_rescued_data_preserves_numeric_literals(spark, number):
    members = f'"a":{number},"b":{{"c":[{number},"{number}, \\"1.0,"]}}'
    assert load(page(spark, f'[{{"id":"1",{members}}}, {number} ]')).collect() == [
        ("1", f"{{{members}}}"),
        (None, f'{{"_corrupt":"{number}"}}'),
    ]


def test_rescue_schema_inference_and_recovery_handle_long_strings(spark):
    content = json.dumps([{"id": "1", "note": LONG_TEXT}])
    assert json.loads(load(page(spark, content)).first()._rescued_data) == {
        "note": LONG_TEXT
    }

    shapes = infer_record_shapes(split_records(page(spark, content)), F.lit("all"))
    assert shapes["all"].data_type().names == ["id", "note"]

    (recovered,) = recover_truncated_records(
        page(spark, f"{content[:-1]}, {content[1:-9]}")
    ).collect()
    assert json.loads(recovered.record_text)["note"] == LONG_TEXT


def test_deeply_nested_json_does_not_fail_load(spark):
    deep_json, too_deep_json = (
        '{"id":"1","x":' + "[" * n + "]" * n + "}" for n in (500, 50_000)
    )
    assert load(page(spark, deep_json)).first().id == "1"
    assert json.loads(load(page(spark, too_deep_json)).first()._rescued_data) == {
        "_corrupt": too_deep_json
    }
