"""Test the raw JSON jobs against a record-by-record Python reference implementation."""

import json

import pytest

from tests import plain_python as plain
from tests.comparing import (
    assert_matches_sql_definition,
    assert_same_rows,
    run_sql_definition,
)
from wardhouse.jobs.defaults import DEFAULT_FETCH_RUN, SOURCE_URL
from wardhouse.operators.schemas import apply_hints, schema_paths
from wardhouse.plans.marts import MARTS
from wardhouse.resources import QUANTITY_HINTS, RESOURCES


def parametrize_job(name):
    return pytest.mark.parametrize("job", [name])


@pytest.fixture
def files(any_dir):
    return plain.read_rows(any_dir, "landed_pages")


def record_key(record):
    return (
        record["file_id"],
        record["record_pos"],
        record["resource_type"],
        record["fields"]["id"],
    )


def rescued_paths(record):
    return ",".join(sorted(path for path, _, _ in record["misfits"])) or None


def canonicalize_json(text):
    return text and plain.canonical(plain.parse_json(text))


@parametrize_job("warehouse_refresh")
def test_incremental_refresh_matches_full_rebuild(job, result_of, any_dir, files):
    new_records = plain.build_record_tables(files, SOURCE_URL)
    assert_matches_sql_definition(
        result_of(job), "gold_encounter_master", any_dir, new_records
    )


@parametrize_job("daily_workflow")
def test_daily_workflow_also_loads_paginated_api_results(
    job, result_of, any_dir, files
):
    bundles = plain.read_bundles(any_dir)
    fetched_pages = [
        {
            "resource_type": resource_type,
            "landed_at": DEFAULT_FETCH_RUN.started,
            "content": plain.canonical(
                [record for _, record in plain.entry_resources(bundles[url])]
            ),
        }
        for _, resource_type, _, _, url, _, _ in run_sql_definition(
            "api_ingest", any_dir
        )[1]
    ]
    new_records = plain.build_record_tables(files + fetched_pages, SOURCE_URL)
    assert_matches_sql_definition(
        result_of(job), "gold_observation_analytics", any_dir, new_records
    )


@parametrize_job("refresh_restart")
def test_restarted_refresh_counts_match_uninterrupted_run(
    job, result_of, files, empty_dir
):
    new_records = plain.build_record_tables(files, SOURCE_URL)
    ids_by_table = {
        f"bronze_{r.slug}": new_records[f"{r.slug}_records"]["id"].to_pylist()
        for r in RESOURCES
    }
    definitions = {f"silver_{r.slug}": f"silver_{r.slug}_history" for r in RESOURCES}
    for table, definition in (
        definitions | {mart.name: mart.name for mart in MARTS}
    ).items():
        ids_by_table[table] = [
            row[0] for row in run_sql_definition(definition, empty_dir, new_records)[1]
        ]
    expected = [
        (table, len(ids), len(set(ids) - {None})) for table, ids in ids_by_table.items()
    ]
    assert_same_rows(result_of(job), expected)


@parametrize_job("bronze_ingest")
def test_bronze_contains_all_records_with_rescued_data_and_lineage(
    job, result_of, files
):
    expected = [
        (
            *record_key(record),
            (record["fields"]["meta"] or {}).get("lastUpdated"),
            record["folder_date"],
            rescued_paths(record),
            plain.canonical({path: value for path, _, value in record["misfits"]}),
            f"{SOURCE_URL}/{record['resource_type']}/_history",
        )
        for record in plain.load(files)
    ]
    rows = result_of(job).collect()
    assert all(row.extraction_timestamp and row._rescued_data != "{}" for row in rows)
    assert_same_rows(
        [(*row[:7], canonicalize_json(row[7] or "{}"), row[9]) for row in rows],
        expected,
    )


@parametrize_job("bronze_first_load")
def test_fields_outside_first_day_schema_are_rescued(job, result_of, files):
    schemas = {}
    for resource in RESOURCES:
        resource_files = [
            file for file in files if file["resource_type"] == resource.name
        ]
        first_day = min(
            (file["landed_at"].date() for file in resource_files), default=None
        )
        first_day_files = [
            file for file in resource_files if file["landed_at"].date() == first_day
        ]
        schema = plain.infer_type(
            plain.parse_json_objects(first_day_files, resource.name), resource.schema
        )
        needs_hints = "component" in resource.schema.names
        schemas[resource.name] = (
            apply_hints(schema, QUANTITY_HINTS) if needs_hints else schema
        )
    expected = [
        (*record_key(record), rescued_paths(record))
        for record in plain.load(files, schemas)
    ]
    assert_same_rows(result_of(job), expected)


@parametrize_job("landing_file_metrics")
def test_reports_one_metrics_row_per_file(job, result_of, files):
    def compute_file_metrics(file):
        records = list(plain.load([file]))
        valid_records = [record for record in records if record["is_object"]]
        json_type = type(plain.parse_json(file["content"]))
        return (
            file["file_id"],
            file["resource_type"],
            len(file["content"].encode()),
            (
                {list: "array", dict: "object"}.get(json_type, "corrupt")
                if records
                else "empty"
            ),
            len(records),
            len(records) - len(valid_records),
            sum(bool(record["misfits"]) for record in valid_records),
            sum(record["fields"]["id"] is None for record in valid_records),
        )

    rows = result_of(job).collect()
    assert all(row.processing_ms >= 0 for row in rows)
    assert_same_rows([row[:-1] for row in rows], map(compute_file_metrics, files))


@parametrize_job("rescued_fields")
def test_lists_every_rescued_field_with_reason_and_full_value(job, result_of, files):
    expected = [
        (
            *record_key(record)[:2],
            path,
            record["resource_type"],
            reason,
            plain.canonical(value),
        )
        for record in plain.load(files)
        for path, reason, value in record["misfits"]
    ]
    actual = [
        (
            *row[:5],
            (
                plain.canonical(row[5])
                if row.reason == "corrupt"
                else canonicalize_json(row[5])
            ),
        )
        for row in result_of(job).collect()
    ]
    assert_same_rows(actual, expected)


@parametrize_job("schema_inference")
def test_inferred_paths_and_types(job, result_of, files):
    records_by_type = {
        resource.name: plain.parse_json_objects(files, resource.name)
        for resource in RESOURCES
    }
    expected = [
        (resource_type, path, data_type, field.name in QUANTITY_HINTS.names)
        for resource_type, records in records_by_type.items()
        if records
        for field in apply_hints(plain.infer_type(records), QUANTITY_HINTS)
        for path, data_type in schema_paths(field.dataType, field.name)
    ]
    assert sum(is_hinted for *_, is_hinted in expected) == 6 * sum(
        map(bool, records_by_type.values())
    )
    assert_same_rows(result_of(job), expected)


@parametrize_job("bundle_entries")
def test_extracts_bundle_resources_unchanged(job, result_of, any_dir):
    def build_expected_row(url, bundle, position, resource):
        fields = plain.coerce_to_type(resource, RESOURCES[0].schema) or {}
        next_links = [
            link
            for link in bundle.get("link") or []
            if link and link["relation"] == "next"
        ]
        return (
            url,
            position,
            fields.get("id"),
            (fields.get("meta") or {}).get("lastUpdated"),
            plain.canonical(resource),
            next_links[0].get("url") if next_links else None,
        )

    expected = [
        build_expected_row(url, bundle, *entry)
        for url, bundle in plain.read_bundles(any_dir).items()
        for entry in plain.entry_resources(bundle)
    ]
    rows = result_of(job).collect()
    assert_same_rows(
        [(*row[:4], canonicalize_json(row.resource), row.next_url) for row in rows],
        expected,
    )


@parametrize_job("cut_off_record_salvage")
def test_recovers_longest_valid_prefix_of_truncated_file(job, result_of, files):
    expected = []
    for file in files:
        text = file["content"]
        if plain.parse_json(text) is plain.INVALID_JSON:
            end_offsets = (
                end for end in range(len(text), 0, -1) if text[end - 1] == "}"
            )
            parsed_prefixes = (
                plain.parse_json(text[:end] + "]") for end in end_offsets
            )
            records = next(
                (prefix for prefix in parsed_prefixes if isinstance(prefix, list)), []
            )
            expected += [
                (*record_key(record), plain.canonical(records[record["record_pos"]]))
                for record in plain.load([file | {"content": json.dumps(records)}])
                if record["is_object"]
            ]
    rows = result_of(job).collect()
    assert_same_rows(
        [(*row[:4], canonicalize_json(row.resource)) for row in rows], expected
    )
