"""Generate a small extract with many ties, nulls, boundary values and malformed strings.

All records, names, contacts and corrupt pages here are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, StructType

from wardhouse import RESOURCES, Resource
from wardhouse.sources.datasets import TABLE_SCHEMAS, records_schema

FILES_PER_TABLE = 3

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ID_COUNTS = {"Patient": 14, "Encounter": 90, "Condition": 70, "Observation": 220}
# The last two IDs sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_IDS = ["", "A", "a", " 1", "～", "\U0001f600"]
_WORDS = ["Oslo", "oslo", " Oslo ", "", "Bærum", "～", "\U0001f600", 'two\n"lines"']
_VOCABULARIES = {
    "status": ["planned", "in-progress", "finished", "Finished"],
    "class.display": ["inpatient encounter"] * 4
    + ["ambulatory", "Inpatient encounter"],
    "clinicalStatus.coding.code": [
        "active",
        "active",
        "resolved",
        "recurrence",
        "Active",
    ],
    "severity.coding.display": ["Severe", "severe", "Mild"],
    "code.coding.display": ["Heart rate", "Body weight", "Blood glucose"] * 3
    + ["", "\U0001f600"],
}
_INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "31/12/2024",
    "2025-02-30",
    "2024-12-31T23:59:60Z",
    "10:00:00Z",
]
_TIME_FIELDS = {
    "lastUpdated",
    "start",
    "end",
    "onsetDateTime",
    "recordedDate",
    "issued",
}
_NUMBERS = [70.0] * 12 + [71.5, 68.25, 72.0, 69.0] * 4 + [0.0, -3.5, 9000.0]
_NUMBERS += [float("nan"), float("inf")]
_RESCUED_DATA_SAMPLES = [
    None,
    None,
    '{"maritalStatus.coding": [{"display": ""}], "class": [{"display": "x"}], "severity.text": 5, '
    '"clinicalStatus": "active"}',
    "{}",
    "null",
    "[1]",
    '{"cut":',
    '{"a": 1} and more',
    '{"a": 1, "a": 2, "A": null}',
    '{"valueQuantity.unit": "kg", "valueQuantity.value": " -7.50 "}',
    '{"valueQuantity.unit": 5, "valueQuantity.value": "7,5", "issuedAt": "2025-06"}',
    '{"valueQuantity": {"unit": "kg"}, "valueQuantity.value": 8, "issuedAt": "soon"}',
]
_UNIT_CONVERSIONS = [
    (1, "Body weight", "kg", "g", 999.0, 1.0),
    (2, "Body weight", "kg", "g", 1000.0, None),
    (3, "Body weight", "kg", "lb", None, 0.0),
    (4, "Heart rate", "kg", "former", 2.0, 0.0),
    (5, "Heart rate", "KG", "/min", 3.0, 1.0),
    (6, "Blood glucose", "kg", "kg", 4.0, 1.0),
]
_TYPE_MISMATCH_VALUES = [
    "yes",
    "7.5",
    7,
    45.0,
    True,
    [],
    [1, None],
    {},
    {"x": {"y": [2.5]}},
    ["a", {}],
]
_UNKNOWN_FIELD_NAMES = ["note", "Id", "date", "a b", "it's", "tag`s", "é", "DECIMAL"]
_MALFORMED_PAGES = [
    "",
    " \t",
    "[]",
    " [ ] ",
    "null",
    '"text"',
    "<html>\n</html>",
    '[{"id": "cut',
    '[{"id": "}], \\"{"}, null, {"id": "\U0001f600", "x": [{}]}, {"id": "}, cut\\',
    '[{"id": "x"}] trailing',
    '{"id": "x"}{"id": "y"}',
    "[{'id': 'x'}]",
    '[null, "{\\"id\\": \\"inside a string\\"}", 5, [1], {}]',
    '\n{\n  "id": 12,\n  "meta": {"lastUpdated": "2025-06-27"}\n}\n',
]


def write_edge_case_extract(folder: Path, seed: int = 7) -> str:
    """Write the extract, splitting record tables across files to allow streaming micro-batches."""
    generator = _ExtractGenerator(seed)
    for resource in RESOURCES:
        table_dir = folder / f"{resource.slug}_records.parquet"
        table_dir.mkdir()
        rows = generator.bronze_rows(resource)
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                records_table(resource, rows[part::FILES_PER_TABLE]),
                table_dir / f"{part}.parquet",
            )
    base_urls = [f"https://site-{i}.example/r4" for i in range(4)]
    _write(folder, "api_endpoints", [(base_url, None) for base_url in base_urls])
    _write(folder, "api_responses", generator.responses(base_urls))
    _write(folder, "landed_pages", generator.landed_pages(base_urls))
    _write(folder, "audit_log", generator.audit_rows())
    _write(folder, "unit_conversions", _UNIT_CONVERSIONS)
    return str(folder)


def write_empty_extract(folder: Path) -> str:
    for resource in RESOURCES:
        pq.write_table(
            records_table(resource, []), folder / f"{resource.slug}_records.parquet"
        )
    for name in TABLE_SCHEMAS:
        _write(folder, name, [])
    return str(folder)


def records_table(resource: Resource, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(records_schema(resource)))


def _write(folder: Path, name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, folder / f"{name}.parquet")


class _ExtractGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def identifier(self, resource_type: str, hot_key_probability: float) -> str:
        if self.chance(hot_key_probability):
            return "0"
        if self.chance(0.1):
            return self.choice(_EDGE_CASE_IDS)
        return str(self.randrange(_ID_COUNTS[resource_type]))

    def reference(self, resource_type: str) -> str:
        formats = ["{0}/{1}"] * 12 + [
            "Group/{1}",
            "{1}",
            "https://h/{0}/{1}",
            "{0}/{1}/_history/2",
        ]
        target_id = self.identifier(resource_type, 0.35)
        return self.choice([*formats, "{0}/gone-{1}"]).format(resource_type, target_id)

    def time(self) -> str:
        """Sample a timestamp from a coarse grid, so values often tie or are exactly a window apart."""
        if self.chance(0.05):
            return self.choice(_INVALID_TIMESTAMPS)
        if self.chance(0.05):
            return self.choice(
                ["2025", "2025-03", "1969-12-31T23:30:00", "2025-02-15T00:00+00:00"]
            )
        days = self.choice([-240, -90, -30, -7, -1, 0, 0, 1, 2, 7, 14, 30, 31, 90, 136])
        utc_time = datetime(2025, 2, 15) + timedelta(
            days, microseconds=self.choice([0, 0, 0, 1, -1])
        )
        local_time = utc_time + timedelta(hours=5, minutes=30)
        iso_strings = [
            f"{utc_time.isoformat()}Z",
            utc_time.isoformat(),
            f"{local_time.isoformat()}+05:30",
        ]
        return self.choice([*iso_strings, f"{utc_time:%Y-%m-%dT%H:%M:%S.%f}999Z"])

    def value(self, data_type: DataType, path: str):
        if self.chance(0.04):
            return None
        if isinstance(data_type, StructType):
            return {
                f.name: self.value(f.dataType, f"{path}.{f.name}") for f in data_type
            }
        if isinstance(data_type, ArrayType):
            length = self.choice([0] + [1] * 9 + [2, 3])
            return [self.value(data_type.elementType, path) for _ in range(length)]
        if isinstance(data_type, BooleanType):
            return self.chance(0.5)
        if isinstance(data_type, DoubleType):
            return self.choice(_NUMBERS)
        if path.endswith("reference"):
            return self.reference(
                "Encounter" if path.startswith("encounter") else "Patient"
            )
        if path == "birthDate":
            return self.choice(
                ["1980", "1980-01-01", "1935-06-30T23:00:00-05:00", "2031-05", "n/a"]
            )
        if path == "effectiveDateTime" or path.split(".")[-1] in _TIME_FIELDS:
            return self.time()
        return self.choice(_VOCABULARIES.get(path, _WORDS))

    def record(self, resource: Resource) -> dict:
        record = {
            field.name: self.value(field.dataType, field.name)
            for field in resource.schema
        }
        return record | {
            "id": None if self.chance(0.03) else self.identifier(resource.name, 0.15)
        }

    def bronze_rows(self, resource: Resource) -> list[dict]:
        rows = []
        for _ in range(2 * _ID_COUNTS[resource.name] + 40):
            record = self.record(resource)
            if rows and self.chance(0.4):
                changed_field = self.choice(["meta", *resource.schema.names])
                record = self.choice(rows) | {changed_field: record[changed_field]}
            loaded_at = datetime(2025, 6, 1, tzinfo=UTC) + timedelta(
                self.choice([-104, -103, 0, 20])
            )
            row = record | {
                "date": loaded_at.date(),
                "_rescued_data": self.choice(_RESCUED_DATA_SAMPLES),
                "extraction_timestamp": loaded_at,
                "api_url_or_params": self.choice(
                    ["https://a.example", "https://b.example"]
                ),
            }
            rows += [row] * self.choice([1, 1, 1, 2])
        self.shuffle(rows)
        return rows

    def drifted(self, value):
        """Return a JSON-safe ``value`` with random schema drift: extra fields and type mismatches."""
        if self.chance(0.03):
            return self.choice(
                [
                    candidate
                    for candidate in _TYPE_MISMATCH_VALUES
                    if not isinstance(candidate, float)
                ]
            )
        if isinstance(value, list):
            return [self.drifted(element) for element in value]
        if isinstance(value, dict):
            fields = {
                name: self.drifted(field_value) for name, field_value in value.items()
            }
            if self.chance(0.06):
                fields[self.choice(_UNKNOWN_FIELD_NAMES)] = self.choice(
                    [None, *_TYPE_MISMATCH_VALUES]
                )
            return fields
        return (
            12 if isinstance(value, float) and not abs(value) < float("inf") else value
        )

    def landed_pages(self, base_urls: list[str]) -> list[tuple]:
        rows = []
        for resource in RESOURCES:
            pages = [
                [self.drifted(self.record(resource)) for _ in range(6)]
                for _ in range(12)
            ]
            payloads = [
                json.dumps(page, ensure_ascii=self.chance(0.5)) for page in pages
            ]
            for payload in [
                *payloads,
                payloads[0],
                json.dumps(pages[0][0]),
                *_MALFORMED_PAGES,
            ]:
                landed_at = datetime(
                    2025, 6, self.choice([27, 28, 29]), self.choice([0, 23]), tzinfo=UTC
                )
                partition_date = self.choice([date(2025, 6, 26), date(2024, 1, 31)])
                rows.append(
                    (
                        3 * len(rows),
                        base_urls[0],
                        resource.name,
                        partition_date,
                        1,
                        landed_at,
                        payload,
                    )
                )
        return rows

    def responses(self, base_urls: list[str]) -> list[tuple]:
        searches = [
            (f"{base_url}/{resource.name}?_lastUpdated=2025-06-{day}", resource)
            for base_url in base_urls
            for resource in RESOURCES
            for day in (27, 28, 29, 30)
        ]
        rows = []
        for first_url, resource in searches:
            page_count = (
                self.choice([0, 1, 1, 2, 3, 3, 9])
                if len(rows) > 140
                else len(rows) // 49 + 49
            )
            urls = [
                first_url,
                *(f"{first_url}&page={page}" for page in range(2, page_count + 2)),
            ]
            for page, url in enumerate(urls[:page_count], start=1):
                rows.append(
                    (
                        url,
                        *self.response(
                            resource, urls[page], urls[0], page == page_count
                        ),
                    )
                )
        return rows

    def response(
        self, resource: Resource, next_url: str, first_url: str, is_last_page: bool
    ) -> tuple:
        entries = [{"resource": self.drifted(self.record(resource))}]
        entries += self.sample(
            [{}, {"resource": None}, None, 5, {"resource": {"id": 7}}], 2
        )
        self.shuffle(entries)
        links = [
            {"relation": "self", "url": first_url},
            None,
            {"relation": "Next", "url": "x"},
        ]

        def build_response(*next_links: dict, entry=entries) -> tuple:
            body = {
                "link": [*links, *({"relation": "next"} | link for link in next_links)],
                "entry": entry,
            }
            return 200, json.dumps(body, indent=self.choice([None, 1]))

        if not is_last_page:
            return build_response({"url": next_url}, {"url": first_url})
        final_responses = [
            build_response(),
            build_response({}, {"url": first_url}),
            build_response({"url": ""}),
            build_response(entry=[{}]),
        ]
        final_responses += [
            build_response({"url": next_url}, entry=[]),
            (200, "{}"),
            build_response({"url": first_url}),
        ]
        failures = [
            (500, build_response()[1]),
            (None, None),
            (200, None),
            (200, "[]"),
            (200, "<html>"),
        ]
        failures += [
            (200, build_response()[1][:-1]),
            (200, build_response()[1] + "x"),
            build_response({"url": next_url}),
        ]
        return self.choice(final_responses + failures * (resource.name != "Patient"))

    def audit_rows(self) -> list[tuple]:
        rows = []
        for days_ago in [-1, 0, 1, 1, *self.sample(range(2, 366), 240)]:
            run_at = datetime(
                2025, 6, 30, self.choice([6, 6, 23]), tzinfo=UTC
            ) - timedelta(days_ago)
            for name in self.sample(
                ["Patient", "Encounter", "Observation", "patient"], 3
            ):
                status = self.choice(["SUCCESS", "SUCCESS", "FAILED", "success"])
                rows.append(
                    (run_at, "REST_API_INGESTION", "clinical_catalog", status, name)
                )
        return rows + rows[:5]
