"""Row-by-row Python reference implementation of raw JSON parsing, used to verify the Spark jobs."""

import json
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tests.odd_extract import records_table
from wardhouse import RESOURCES

INVALID_JSON = object()
KNOWN_SCHEMAS = {resource.name: resource.schema for resource in RESOURCES}


class NumberLiteral(float):
    """A float that preserves its original JSON literal so comparisons can detect rounding."""

    def __init__(self, literal: str):
        self.spelling = literal


_PYTHON_TYPES = {
    StructType: (dict,),
    ArrayType: (list,),
    BooleanType: (bool,),
    LongType: (int,),
    DoubleType: (int, NumberLiteral),
}


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def parse_json(text: str | None):
    try:
        return json.loads(text, parse_float=NumberLiteral)
    except (TypeError, ValueError):
        return INVALID_JSON


def canonical(value) -> str:
    if isinstance(value, dict):
        members = (
            f"{canonical(name)}:{canonical(value[name])}" for name in sorted(value)
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return (
        value.spelling
        if isinstance(value, NumberLiteral)
        else json.dumps(value, ensure_ascii=False)
    )


def elements(content: str) -> list[tuple[object, str]]:
    """Return each record in a raw file with the text to rescue if it is not a JSON object."""
    if not content.strip():
        return []
    parsed = parse_json(content)
    if isinstance(parsed, list):
        return [(element, canonical(element)) for element in parsed]
    return [(parsed, content)]


def coerce_to_type(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, StringType):
        return value if isinstance(value, str) else canonical(value)
    if type(value) not in _PYTHON_TYPES[type(data_type)]:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [coerce_to_type(element, data_type.elementType) for element in value]
    return float(value) if isinstance(data_type, DoubleType) else value


def find_schema_mismatches(
    value, data_type: DataType, path: tuple = ()
) -> Iterator[tuple[str, str, object]]:
    """Yield ``(path, reason, value)`` for each schema mismatch that belongs in rescued data."""
    if value is None or isinstance(data_type, StringType):
        return
    if type(value) not in _PYTHON_TYPES[type(data_type)]:
        yield ".".join(path), "mismatch", value
    elif isinstance(data_type, ArrayType):
        if any(
            list(find_schema_mismatches(element, data_type.elementType))
            for element in value
        ):
            yield ".".join(path), "in_array", value
    elif isinstance(data_type, StructType):
        for name, field_value in value.items():
            if name in data_type.names:
                yield from find_schema_mismatches(
                    field_value, data_type[name].dataType, (*path, name)
                )
            else:
                yield ".".join((*path, name)), "unknown", field_value


def load(
    files: list[dict], schemas: dict[str, StructType] = KNOWN_SCHEMAS
) -> Iterator[dict]:
    """Yield one row per record, containing its source file's columns and the parse results.

    Adds ``record_pos``, ``is_object``, ``fields`` and ``misfits`` (schema mismatches).
    """
    for file in files:
        schema = schemas[file["resource_type"]]
        for position, (record, text) in enumerate(elements(file["content"])):
            is_object = isinstance(record, dict)
            mismatches = (
                find_schema_mismatches(record, schema)
                if is_object
                else [("_corrupt", "corrupt", text)]
            )
            yield file | {
                "record_pos": position,
                "is_object": is_object,
                "fields": coerce_to_type(record if is_object else {}, schema),
                "misfits": list(mismatches),
            }


def parse_json_objects(files: list[dict], resource_type: str) -> list[dict]:
    resource_files = (file for file in files if file["resource_type"] == resource_type)
    return [
        record
        for file in resource_files
        for record, _ in elements(file["content"])
        if type(record) is dict
    ]


def infer_type(values: list, known_type: DataType | None = None) -> DataType:
    """Infer the Spark type of ``values``, or extend ``known_type`` with any new fields."""
    if known_type is not None:
        if not isinstance(known_type, StructType | ArrayType):
            return known_type
        python_types = set(_PYTHON_TYPES[type(known_type)])
    else:
        python_types = {type(value) for value in values if value is not None}
    values = [value for value in values if type(value) in python_types]
    if python_types == {dict}:
        field_types = {field.name: field.dataType for field in known_type or []}
        field_names = dict.fromkeys(
            [*field_types, *(name for value in values for name in value)]
        )
        field_values = {
            name: [value.get(name) for value in values] for name in field_names
        }
        return StructType(
            [
                StructField(n, infer_type(field_values[n], field_types.get(n)))
                for n in field_names
            ]
        )
    if python_types == {list}:
        flattened = [element for value in values for element in value]
        return ArrayType(infer_type(flattened, known_type and known_type.elementType))
    scalars = [
        ({bool}, BooleanType()),
        ({int}, LongType()),
        ({int, NumberLiteral}, DoubleType()),
    ]
    return next(
        (
            scalar
            for allowed, scalar in scalars
            if python_types and python_types <= allowed
        ),
        StringType(),
    )


def read_bundles(data_dir: str) -> dict[str, dict]:
    """Return the JSON object bodies of successful responses, keyed by URL."""
    successful_responses = (
        row
        for row in read_rows(data_dir, "api_responses")
        if (row["http_status"] or 400) < 400
    )
    bodies = {row["url"]: parse_json(row["body"]) for row in successful_responses}
    return {url: body for url, body in bodies.items() if isinstance(body, dict)}


def entry_resources(bundle: dict) -> list[tuple[int, object]]:
    entries = enumerate(bundle.get("entry") or [])
    resources = (
        (i, entry.get("resource")) for i, entry in entries if isinstance(entry, dict)
    )
    return [
        (position, resource) for position, resource in resources if resource is not None
    ]


def build_record_tables(files: list[dict], source_url: str) -> dict[str, pa.Table]:
    """Build the rows ``files`` append to each record table, using ``landed_at`` as the load time."""

    def build_row(record: dict) -> dict:
        rescued_data = {path: value for path, _, value in record["misfits"]}
        loaded_at: datetime = record["landed_at"]
        return record["fields"] | {
            "date": loaded_at.date(),
            "_rescued_data": canonical(rescued_data) if rescued_data else None,
            "extraction_timestamp": loaded_at,
            "api_url_or_params": f"{source_url}/{record['resource_type']}/_history",
        }

    records = list(load(files))
    return {
        f"{resource.slug}_records": records_table(
            resource,
            [
                build_row(record)
                for record in records
                if record["resource_type"] == resource.name
            ],
        )
        for resource in RESOURCES
    }
