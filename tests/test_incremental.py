"""Test that merging one day into a year of synthetic data leaves most stored bytes untouched."""

import json
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.comparing import assert_same_rows, collect_rows
from wardhouse import CONDITION, ENCOUNTER, PATIENT, Database, Warehouse
from wardhouse.concurrency import run_concurrently
from wardhouse.operators.history import (
    collapse_unchanged,
    latest_versions,
    version_history,
)
from wardhouse.plans.marts import encounter_master
from wardhouse.resources import AUDIT_COLUMNS
from wardhouse.streaming import silver
from wardhouse.streaming.live_marts import MASTER_SOURCES, update_encounter_master

UNTRACKED_COLUMNS = ["updated_at", *AUDIT_COLUMNS]
TODAY = 365


def day(offset):
    return (date(2024, 1, 1) + timedelta(offset)).isoformat()


def make_patient(index, updated_day, city):
    return {
        "id": f"p{index}",
        "meta": {"lastUpdated": day(updated_day)},
        "address": [{"city": city}],
    }


def make_encounter(index, updated_day, admission_day):
    fields = {
        "subject": {"reference": f"Patient/p{index}"},
        "period": {"start": day(admission_day)},
    }
    return {"id": f"e{index}", "meta": {"lastUpdated": day(updated_day)}} | fields


def make_condition(index, updated_day, encounter_index):
    fields = {"encounter": {"reference": f"Encounter/e{encounter_index}"}}
    return {"id": f"c{index}", "meta": {"lastUpdated": day(updated_day)}} | fields


INITIAL_RECORDS = {
    PATIENT: [make_patient(n, n, "Oslo") for n in range(TODAY)],
    ENCOUNTER: [make_encounter(n, n, n) for n in range(TODAY)],
    CONDITION: [make_condition(n, n, n) for n in range(TODAY)],
}
# Inserts, an address change, a no-op update, a corrected admission date and a reassigned condition.
INCREMENTAL_RECORDS = {
    PATIENT: [
        make_patient(TODAY, TODAY, "Oslo"),
        make_patient(10, TODAY, "Bodø"),
        make_patient(50, TODAY, "Oslo"),
    ],
    ENCOUNTER: [make_encounter(TODAY, TODAY, TODAY), make_encounter(100, TODAY, 200)],
    CONDITION: [make_condition(TODAY, TODAY, TODAY), make_condition(300, TODAY, 364)],
}


def file_sizes(table):
    return {
        file: Path(urlparse(file).path).stat().st_size
        for file in table.read().inputFiles()
    }


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(
        Database(spark, str(tmp_path_factory.mktemp("year"))), "https://clinic.example"
    )


@pytest.fixture(scope="module")
def tables_and_earlier_files(spark, warehouse):
    database = warehouse.database
    stream = warehouse.bronze_stream
    updaters = {
        "mart": lambda: update_encounter_master(
            database, {r: stream(r) for r in MASTER_SOURCES}
        ),
        "latest": lambda: silver.upsert_latest(database, ENCOUNTER, stream(ENCOUNTER)),
        "history": lambda: warehouse.merge_silver(ENCOUNTER),
        "change_only": lambda: silver.merge_change_only_history(
            database, PATIENT, stream(PATIENT), UNTRACKED_COLUMNS
        ),
    }

    def ingest_batch(batch_name, records_by_resource):
        for resource, records in records_by_resource.items():
            file = (
                warehouse.landing.root
                / f"{resource.name}/date=2025-01-01/{batch_name}.json"
            )
            file.write_text(json.dumps(records))
        run_concurrently(spark, warehouse.load_bronze, MASTER_SOURCES)
        return dict(
            zip(
                updaters,
                run_concurrently(
                    spark, lambda update: update(), list(updaters.values())
                ),
            )
        )

    initial_files = {
        name: file_sizes(table)
        for name, table in ingest_batch("year", INITIAL_RECORDS).items()
    }
    return ingest_batch("day", INCREMENTAL_RECORDS), initial_files


@pytest.mark.parametrize("name", ["mart", "latest", "history", "change_only"])
def test_most_stored_bytes_are_not_rewritten(tables_and_earlier_files, name):
    tables, initial_files = tables_and_earlier_files
    sizes = file_sizes(tables[name])
    assert sum(sizes[file] for file in sizes.keys() & initial_files[name]) > 0.75 * sum(
        sizes.values()
    )


def test_incremental_tables_match_full_rebuild(warehouse, tables_and_earlier_files):
    tables, _ = tables_and_earlier_files
    change_dfs = {r: r.flatten(warehouse.bronze(r).read()) for r in MASTER_SOURCES}
    current_dfs = [latest_versions(change_dfs[r], r.versioning) for r in MASTER_SOURCES]
    patient_history_df = version_history(change_dfs[PATIENT], PATIENT.versioning)
    expected_dfs = {
        "mart": encounter_master(*current_dfs, with_condition_id=True),
        "latest": current_dfs[0],
        "history": version_history(change_dfs[ENCOUNTER], ENCOUNTER.versioning),
        "change_only": collapse_unchanged(
            patient_history_df, PATIENT.versioning, UNTRACKED_COLUMNS
        ),
    }
    for name, expected_df in expected_dfs.items():
        assert_same_rows(tables[name].read(), collect_rows(expected_df))


def test_updates_leave_no_stale_mart_rows(tables_and_earlier_files):
    mart_df = tables_and_earlier_files[0]["mart"].read()
    updated_df = mart_df.filter("encounter_id IN ('e10', 'e100', 'e300', 'e364')")
    assert_same_rows(
        updated_df.selectExpr(
            "encounter_id",
            "unix_seconds(admission_time) DIV 86400 - 19723",
            "city",
            "condition_id",
        ),
        [
            ("e10", 10, "Bodø", "c10"),
            ("e100", 200, "Oslo", "c100"),
            ("e300", 300, "Oslo", None),
            ("e364", 364, "Oslo", "c300"),
            ("e364", 364, "Oslo", "c364"),
        ],
    )
