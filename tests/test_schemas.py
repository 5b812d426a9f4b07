import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wardhouse.operators.drift import rescue_drift
from wardhouse.operators.json_records import split_records
from wardhouse.operators.schemas import (
    LEVELS_PER_PASS,
    apply_hints,
    infer_record_shapes,
)

NESTING_DEPTH = LEVELS_PER_PASS + 1
DEEPLY_NESTED_RECORD = json.loads('{"x":[' * NESTING_DEPTH + "1" + "]}" * NESTING_DEPTH)
# Each case pairs a field's values across records with the expected inferred type.
CASES = [
    ([2**63 - 1, None, -(2**63)], "bigint"),
    ([1, 2**63], "decimal(38,0)"),
    ([10**30, 1 - 10**38], "decimal(38,0)"),
    ([1, 10**38], "double"),
    ([[], [7]], "array<bigint>"),
    ([[7], []], "array<bigint>"),
    ([1, 2.0], "double"),
    ([1e300, 0.5], "double"),
    ([True, None], "boolean"),
    (["2024-01-01", "12"], "string"),
    ([None], "string"),
    ([1, True], "string"),
    ([{"x": 1}, [{"x": 1}]], "string"),
    ([[], [None]], "array<string>"),
    ([[[1]], [[2.5], []]], "array<array<double>>"),
    ([{}], "struct<>"),
    ([[{"text": 1}, {"Text": 1}]], "array<struct<Text:bigint,text:bigint>>"),
    (
        [DEEPLY_NESTED_RECORD],
        "struct<x:array<" * NESTING_DEPTH + "bigint" + ">>" * NESTING_DEPTH,
    ),
]


def create_records_df(spark, pages_by_group):
    pages_df = spark.createDataFrame(
        list(pages_by_group.items()), "source string, content string"
    )
    return split_records(pages_df)


def compute_record_shapes(spark, records_by_group, **options):
    pages = {group: json.dumps(records) for group, records in records_by_group.items()}
    return infer_record_shapes(
        create_records_df(spark, pages), F.col("source"), **options
    )


@pytest.fixture(scope="module")
def shapes(spark):
    return compute_record_shapes(
        spark, {str(values): [{"a": value} for value in values] for values, _ in CASES}
    )


@pytest.mark.parametrize(("values", "expected"), CASES)
def test_inferred_type(shapes, values, expected):
    assert shapes[str(values)].data_type()["a"].dataType.simpleString() == expected


def test_inference_preserves_known_types_and_adds_new_fields(spark):
    records = [
        {"id": {"x": 1}, "kind": [{"hidden": 1}]},
        {"kind": {"code": 7}, "tags": [{"n": 1}]},
    ]
    known_schema = DataType.fromDDL("id string, kind struct<display: string>")
    assert compute_record_shapes(spark, {"all": records})["all"].data_type(
        known_schema
    ) == DataType.fromDDL(
        "id string, kind struct<display: string, code: bigint>, tags array<struct<n: bigint>>"
    )


def test_large_number_with_decimal_point_is_inferred_as_double(spark):
    records_df = create_records_df(
        spark, {"all": '{"a": 12345678901234567890.0, "b": 12345678901234567890}'}
    )
    inferred_schema = infer_record_shapes(records_df, F.col("source"))[
        "all"
    ].data_type()
    assert inferred_schema == DataType.fromDDL("a double, b decimal(38,0)")


def test_values_not_matching_inferred_schema_are_rescued(spark):
    schema = compute_record_shapes(
        spark, {"all": [{"n": []}, {"n": [7]}, {"big": 2**70}]}
    )["all"].data_type()
    incoming_df = create_records_df(
        spark, {"all": json.dumps([{"n": ["x"], "big": 2**71}, {"big": 1.5}])}
    )
    assert rescue_drift(incoming_df, schema).select(
        "big", "_rescued_data"
    ).collect() == [
        (2**71, '{"n":["x"]}'),
        (None, '{"big":1.5}'),
    ]


def test_too_many_dynamic_keys_raise_instead_of_truncating_schema(spark):
    with pytest.raises(ValueError, match="over 50 different paths"):
        compute_record_shapes(
            spark, {"all": [{f"id{n}": n} for n in range(60)]}, max_sightings=50
        )


def test_hints_replace_whole_fields(spark):
    inferred_schema = DataType.fromDDL(
        "amount struct<value: bigint, unit: string>, id string"
    )
    hints = DataType.fromDDL("amount struct<value: double>, extra boolean")
    expected = DataType.fromDDL(
        "amount struct<value: double>, id string, extra boolean"
    )
    assert apply_hints(inferred_schema, hints) == expected
