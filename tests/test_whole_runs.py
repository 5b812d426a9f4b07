"""Check multi-step warehouse jobs against the SQL definitions of each step's tables."""

from datetime import UTC, datetime

import pyarrow.compute as pc
import pytest

from tests import plain_python as plain
from tests.comparing import assert_same_rows, run_sql_definition
from tests.odd_extract import records_table
from wardhouse import CONDITION, ENCOUNTER, PATIENT, RESOURCES
from wardhouse.jobs.defaults import PREVIOUS_REFRESH, SOURCE_URL
from wardhouse.plans.marts import MARTS

FIELD_REMAPPINGS = {
    PATIENT: {"marital_status": ("maritalStatus.coding", 0, "display")},
    ENCOUNTER: {"encounter_class": ("class", 0, "display")},
    CONDITION: {"severity": ("severity.text",), "clinical_status": ("clinicalStatus",)},
}


def get_expected_rows(name, data_dir, extra_tables=None):
    columns, rows = run_sql_definition(name, data_dir, extra_tables)
    return [dict(zip(columns, row, strict=True)) for row in rows]


@pytest.mark.parametrize("job", ["mart_safe_publish"])
def test_failed_publish_preserves_previous_marts(job, result_of, any_dir, empty_dir):
    previous_tables = {}
    for resource in RESOURCES:
        rows = records_table(
            resource, plain.read_rows(any_dir, f"{resource.slug}_records")
        )
        is_before_refresh = pc.field("extraction_timestamp") < PREVIOUS_REFRESH
        previous_tables[f"{resource.slug}_records"] = rows.filter(is_before_refresh)
    expected = []
    for mart in MARTS:
        old_rows = get_expected_rows(mart.name, empty_dir, previous_tables)
        new_rows = get_expected_rows(mart.name, any_dir)
        for stage, rows in {
            "before": old_rows,
            "failed": old_rows,
            "after": new_rows,
        }.items():
            patient_ids = {row["patient_id"] for row in rows} - {None}
            expected.append((stage, mart.name, len(rows), len(patient_ids)))
    assert_same_rows(result_of(job), expected)


@pytest.mark.parametrize("job", ["refresh_event_log"])
def test_event_log_records_metrics_per_refresh(job, result_of, any_dir):
    files = plain.read_rows(any_dir, "landed_pages")
    cutoff = datetime(2025, 6, 29, tzinfo=UTC)
    cumulative_files = [
        [],
        [file for file in files if file["landed_at"] < cutoff],
        files,
    ]
    cumulative_metrics, expected = [], []
    for refresh_no, loaded in enumerate(cumulative_files):
        record_tables = plain.build_record_tables(loaded, SOURCE_URL)
        cumulative_metrics.append(
            get_expected_rows("load_quality_metrics", any_dir, record_tables)
        )
        for mart in MARTS if refresh_no else ():
            expected.append(
                (
                    refresh_no,
                    mart.name,
                    len(get_expected_rows(mart.name, any_dir, record_tables)),
                    *[None] * 4,
                )
            )

    def get_metric_deltas(refresh_no, resource, *metric_names):
        before, after = (
            [row for row in loads if row["resource_type"] == resource.name]
            for loads in cumulative_metrics[refresh_no - 1 : refresh_no + 1]
        )
        return [
            sum(r[name] for r in after) - sum(r[name] for r in before)
            for name in metric_names
        ]

    for refresh_no, resource in (
        (refresh_no, resource) for refresh_no in (1, 2) for resource in RESOURCES
    ):
        loaded = get_metric_deltas(refresh_no, resource, "rows_read", "rescued_rows")
        new_versions, *dropped_counts = get_metric_deltas(
            refresh_no,
            resource,
            "new_versions",
            "null_keys",
            "null_sequences",
            "duplicates",
        )
        expected.append((refresh_no, resource.bronze_table, *loaded, None, None, None))
        expected.append(
            (refresh_no, resource.silver_table, new_versions, None, *dropped_counts)
        )
    assert_same_rows(
        result_of(job).filter("duration_ms >= 0").drop("duration_ms"), expected
    )


@pytest.mark.parametrize("job", ["silver_remap_rebuild"])
def test_remapping_backfills_values_from_rescued_data(job, result_of, any_dir):
    def get_rescued_string(delivery, path):
        value = plain.parse_json(delivery["_rescued_data"])
        for segment in path:
            children = dict(enumerate(value)) if isinstance(value, list) else value
            value = children.get(segment) if isinstance(children, dict) else None
        return value if isinstance(value, str) else None

    expected = []
    for resource, remappings in FIELD_REMAPPINGS.items():
        deliveries = get_expected_rows(f"{resource.slug}_deliveries", any_dir)
        for row in deliveries:
            row |= {
                name: get_rescued_string(row, path)
                for name, path in remappings.items()
                if row[name] is None
            }
        deliveries.sort(
            key=lambda row: (
                row["extraction_timestamp"],
                *((v is not None, v) for v in row.values()),
            )
        )
        latest_by_version = {
            (row[resource.key], row["updated_at"]): row for row in deliveries
        }
        for old_row in get_expected_rows(f"silver_{resource.slug}_history", any_dir):
            version = old_row[resource.key], old_row["updated_at"]
            expected += [
                (
                    resource.name,
                    *version,
                    name,
                    old_row["__END_AT"],
                    old_row[name],
                    latest_by_version[version][name],
                )
                for name in remappings
                if old_row[name] != latest_by_version[version][name]
            ]
    assert_same_rows(result_of(job), expected)
