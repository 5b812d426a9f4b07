"""End-to-end warehouse tests: write files to the landing zone, then refresh.

All records are synthetic.
"""

import json
import os
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import plain_python as plain
from tests.comparing import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_rows,
)
from wardhouse import OBSERVATION, PATIENT, RESOURCES, Warehouse, workflow
from wardhouse.concurrency import run_concurrently
from wardhouse.drill import interrupt_refresh
from wardhouse.jobs.catalog import JOBS
from wardhouse.operators.drift import rescue_drift
from wardhouse.operators.json_records import split_records
from wardhouse.operators.rows import values_to_df
from wardhouse.resources import MOVED_FIELDS, Fallback
from wardhouse.sources.datasets import Dataset
from wardhouse.sources.files import ManagedFolder
from wardhouse.sources.recorded_api import RecordedApi
from wardhouse.sources.tables import Database, Table

SOURCE_URL = "https://clinic.example/r4"


@pytest.fixture
def warehouse(database):
    return Warehouse(database, SOURCE_URL)


@pytest.fixture
def drop(tmp_path):
    def write_landing_file(name, *records, resource="Patient"):
        file = tmp_path / f"tables/landing/{resource}/date=2025-03-01/{name}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps(records))
        return file

    return write_landing_file


def make_patient(day, city, **extra_fields):
    meta = {"lastUpdated": f"2025-01-0{day}"}
    return {"id": "p1", "meta": meta, "address": [{"city": city}]} | extra_fields


def test_refresh_is_incremental_and_handles_late_arriving_versions(
    warehouse, drop, tmp_path
):
    drop(
        "page_1",
        make_patient(1, "Oslo"),
        make_patient(3, "Bergen", birthDate="2000-01-01"),
    )
    warehouse.refresh()
    # A file copied in with its old modification time must still be ingested.
    os.utime(
        drop("page_2", make_patient(2, "Bodø"), make_patient(1, "Oslo")), (1e9, 1e9)
    )
    tables = warehouse.refresh(as_of=date(2024, 1, 1))

    assert len(tables) == 11
    assert tables["bronze_patient"].read().count() == 4
    assert_same_rows(
        tables["silver_patient"].read().select("city", "__END_AT"),
        [
            ("Oslo", datetime(2025, 1, 2)),
            ("Bodø", datetime(2025, 1, 3)),
            ("Bergen", None),
        ],
    )
    snapshot_df = tables["gold_patient_snapshot"].read()
    assert collect_rows(
        snapshot_df.select("city", "current_age", "api_url_or_params")
    ) == [("Bergen", 24.0, f"{SOURCE_URL}/Patient/_history")]

    assert (
        warehouse.current(PATIENT, at=datetime(2025, 1, 2, tzinfo=UTC)).first().city
        == "Bodø"
    )

    files_before = set(tmp_path.rglob("*.parquet"))
    warehouse.refresh(as_of=date(2024, 1, 1))
    changed_files = set(tmp_path.rglob("*.parquet")) ^ files_before
    assert {file.parent.name for file in changed_files} == {"refresh_no=3"}
    reopened_db = Database(warehouse.spark, str(tmp_path / "tables"), "opened_again")
    assert Warehouse(reopened_db, SOURCE_URL).open_tables().keys() == tables.keys()
    assert (
        warehouse.spark.table("opened_again.gold_patient_snapshot").first().city
        == "Bergen"
    )
    later_snapshot = warehouse.refresh(as_of=date(2028, 1, 1))["gold_patient_snapshot"]
    assert later_snapshot.read().first().current_age == 28.0


def test_jobs_on_warehouse_match_sql_definitions(spark, warehouse, odd_dir):
    dataset = Dataset(spark, odd_dir)
    for resource in RESOURCES * 2:
        warehouse.import_bronze(resource, dataset.records(resource), "once")
    workflow.audit_log(warehouse.database, earlier=dataset.audit_log())
    warehouse.refresh()

    def check_job(job):
        assert_matches_sql_definition(
            JOBS[job](spark, warehouse.database.root.path), job, odd_dir
        )

    jobs = [
        "patient_summary",
        "field_completeness",
        "layer_reconciliation",
        "audit_freshness",
    ]
    jobs.append("gold_encounter_master")
    run_concurrently(
        spark, check_job, [*jobs, "stream_drift_alerts", "observation_components"]
    )


def test_interrupted_refresh_resumes_and_is_logged_once(spark, warehouse, drop):
    drop("page_1", make_patient(1, "Oslo"), make_patient(2, "Bodø"))
    silver = warehouse.refresh()["silver_patient"]
    drop(
        "page_2",
        make_patient(3, "Bergen", nickname="Bo"),
        make_patient(2, "Bodø"),
        {"id": "p2"},
        {},
        7,
    )
    interrupt_refresh(warehouse)
    assert warehouse.bronze(PATIENT).read().count() == 7
    assert_same_rows(silver.read().select("city"), [("Oslo",), ("Bodø",)])
    warehouse.refresh()
    assert_same_rows(silver.read().select("city"), [("Oslo",), ("Bodø",), ("Bergen",)])
    assert warehouse.events().filter("duration_ms >= 0").count() == 22
    assert_same_rows(
        warehouse.events().filter("table_name LIKE '%patient%'").drop("duration_ms"),
        [
            (1, "bronze_patient", 2, 0, None, None, None),
            (1, "silver_patient", 2, None, 0, 0, 0),
            (1, "gold_patient_snapshot", 1, None, None, None, None),
            (2, "bronze_patient", 5, 2, None, None, None),
            (2, "silver_patient", 1, None, 2, 1, 1),
            (2, "gold_patient_snapshot", 1, None, None, None, None),
        ],
    )


def test_refresh_updates_load_metrics_incrementally(spark, warehouse, drop):
    def land_and_refresh(month, *records):
        drop(f"page_{month}", *records)
        warehouse.refresh(load_time=F.lit(datetime(2025, month, 1, tzinfo=UTC)))
        return spark.table(f"{warehouse.database.name}.load_metrics")

    initial_files = set(
        land_and_refresh(
            3, make_patient(1, "Oslo"), make_patient(1, "Oslo"), {"x": 1}
        ).inputFiles()
    )
    metrics_df = land_and_refresh(
        5, make_patient(1, "Oslo"), make_patient(2, "Bodø"), {"id": "p2"}
    )
    assert initial_files < set(metrics_df.inputFiles())
    metric_columns = [
        "rows_read",
        "null_keys",
        "null_sequences",
        "new_versions",
        "duplicates",
        "rescued_rows",
    ]
    assert_same_rows(
        metrics_df.select(metric_columns), [(3, 1, 0, 1, 1, 1), (3, 0, 1, 1, 1, 0)]
    )
    with_late_load_df = land_and_refresh(4, make_patient(2, "Bodø")).select(
        metric_columns
    )
    assert_same_rows(
        with_late_load_df, [(3, 1, 0, 1, 1, 1), (1, 0, 0, 1, 0, 0), (3, 0, 1, 0, 2, 0)]
    )


def test_remapping_persists_across_refreshes(warehouse, drop):
    def make_patient_with_coded_status(day, status):
        return make_patient(
            day, "Oslo", maritalStatus={"coding": [{"display": status}]}
        )

    def get_marital_statuses(table):
        return [
            row.marital_status for row in table.read().orderBy("updated_at").collect()
        ]

    drop(
        "page_1",
        make_patient(1, "Oslo", maritalStatus={"text": "Single"}),
        make_patient_with_coded_status(2, 5),
        make_patient_with_coded_status(3, "Wed"),
    )
    tables = warehouse.refresh()
    assert get_marital_statuses(tables["silver_patient"]) == ["Single", None, None]
    warehouse.remap(MOVED_FIELDS)
    assert get_marital_statuses(tables["gold_patient_snapshot"]) == ["Wed"]
    drop(
        "page_2",
        make_patient_with_coded_status(3, "Wed"),
        make_patient_with_coded_status(4, ""),
    )
    Warehouse(warehouse.database, SOURCE_URL).refresh()
    assert get_marital_statuses(tables["silver_patient"]) == ["Single", None, "Wed", ""]
    with pytest.raises(ValueError, match="no text column birth_date"):
        warehouse.remap([Fallback("Patient", "birth_date", "born")])


def test_zero_byte_file_appears_once_in_file_metrics(warehouse, drop):
    warehouse = replace(warehouse, measure_files=True)
    for name in ("page_1", "page_2"):
        drop(name).write_bytes(b"")
        warehouse.load_bronze(PATIENT)
    drop("page_3", make_patient(1, "Oslo"))
    warehouse.load_bronze(PATIENT)
    assert_same_rows(
        warehouse.file_metrics()
        .read()
        .selectExpr(
            "right(source_file, 6)", "file_state", "size_bytes = 0", "rows_loaded"
        ),
        [
            ("1.json", "empty", True, 0),
            ("2.json", "empty", True, 0),
            ("3.json", "array", False, 1),
        ],
    )


def test_interrupted_restore_adds_no_rows(spark, warehouse, odd_dir, monkeypatch):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    files_df = Dataset(spark, odd_dir).landed_pages().filter("file_id = 0")
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(ManagedFolder, "rename_to", simulate_crash)
        patched.setattr(ManagedFolder, "discard", simulate_crash)
        warehouse.landing.restore(files_df, ["Patient"], "archive")
    assert warehouse.load_bronze(PATIENT).is_empty()
    for _ in range(2):
        warehouse.landing.restore(files_df, ["Patient"], "archive")
        assert warehouse.load_bronze(PATIENT).read().count() == 6


def test_new_checkpoint_cannot_overwrite_existing_load(
    warehouse, drop, monkeypatch, tmp_path
):
    drop("page_1", make_patient(1, "Oslo"))
    warehouse.load_bronze(PATIENT)
    monkeypatch.setattr(
        warehouse.database, "checkpoint", lambda name: str(tmp_path / "new" / name)
    )
    with pytest.raises(RuntimeError, match="knows nothing of"):
        warehouse.load_bronze(PATIENT)


def test_bronze_batch_replay_is_idempotent(warehouse, drop, monkeypatch):
    warehouse = replace(warehouse, measure_files=True, max_files_per_batch=1)
    drop("page_1", make_patient(1, "Oslo"), "not a record")
    drop("page_2", make_patient(1, "Oslo"), {"nickname": "Bo"})
    original_overwrite = Table.overwrite

    def overwrite_then_fail(self, df):
        original_overwrite(self, df)
        raise OSError("made-up crash")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Table, "overwrite", overwrite_then_fail)
        warehouse.load_bronze(PATIENT)
    assert warehouse.load_bronze(PATIENT).read().count() == 4
    counts_df = (
        warehouse.file_metrics()
        .read()
        .select("rows_loaded", "corrupt_rows", "keyless_rows")
    )
    assert_same_rows(counts_df, [(2, 1, 0), (2, 0, 1)])


def test_inferred_schema_is_frozen_and_handles_colliding_and_dotted_names(
    spark, warehouse, drop
):
    warehouse = replace(warehouse, infer_schemas=True)
    assert warehouse.load_bronze(OBSERVATION).is_empty()
    weight = {"value": 7, "unit": "kg"}
    first_record = {"id": "1", "Id": 5, "date": "x", "a.b": {}, "valueQuantity": weight}
    drop("page_1", first_record, resource="Observation")
    initial_columns = warehouse.load_bronze(OBSERVATION).read().columns
    drop("page_2", {"id": "2", "Id": 45.0, "note": "new"}, resource="Observation")
    bronze = warehouse.load_bronze(OBSERVATION)

    assert bronze.read().columns == initial_columns
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {bronze.name} ('layer')").first().value
        == "bronze"
    )
    assert_same_rows(
        bronze.read().select(
            "Id_", "date_", "`a.b`", "valueQuantity.value", "date", "_rescued_data"
        ),
        [
            (5, "x", "{}", 7.0, date(2025, 3, 1), '{"valueQuantity.unit":"kg"}'),
            (None, None, None, None, date(2025, 3, 1), '{"Id":45.0,"note":"new"}'),
        ],
    )


@pytest.mark.parametrize("resource", RESOURCES, ids=lambda resource: resource.name)
def test_typed_columns_preserve_values_matching_schema(spark, odd_dir, resource):
    files_df = (
        Dataset(spark, odd_dir)
        .landed_pages()
        .filter(f"resource_type = '{resource.name}'")
    )
    typed_df = rescue_drift(
        split_records(files_df.select("file_id", "content")), resource.schema
    )
    actual = {
        (row.pop("file_id"), row.pop("record_pos")): row
        for row in (
            row.asDict(recursive=True)
            for row in typed_df.drop("_rescued_data").collect()
        )
    }
    records = plain.load(plain.read_rows(odd_dir, "landed_pages"))
    expected = (
        record for record in records if record["resource_type"] == resource.name
    )
    assert actual == {
        (record["file_id"], record["record_pos"]): record["fields"]
        for record in expected
    }


def test_refetched_day_is_included_in_next_load(spark, warehouse, tmp_path):
    run = workflow.FetchRun(
        datetime(2025, 1, 3, tzinfo=UTC), resource_types=["Patient"], max_pages=2
    )
    plan_df = run.plan(values_to_df(spark, "base_url", [SOURCE_URL]))
    for day, city in enumerate(["Oslo", "Bodø"], start=1):
        body = json.dumps({"entry": [{"resource": make_patient(day, city)}]}, indent=2)
        response = (f"{SOURCE_URL}/Patient?_lastUpdated=2025-01-03", 200, body)
        api = RecordedApi(
            spark.createDataFrame(
                [response], "url string, http_status int, body string"
            )
        )
        workflow.ingest(warehouse, api, plan_df, run)
        assert warehouse.load_bronze(PATIENT).read().count() == day

    landed_files = (tmp_path / "tables/landing/Patient/date=2025-01-03").glob("part-*")
    pages = [
        json.loads(line)
        for file in landed_files
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(pages, key=str) == [
        [make_patient(1, "Oslo")],
        [make_patient(2, "Bodø")],
    ]
    audit_df = workflow.audit_log(warehouse.database).read()
    assert collect_rows(audit_df.select("status")) == [("FAILED",)] * 2
    assert_same_rows(
        workflow.failed_chains_table(warehouse.database)
        .read()
        .select("fetch_date", "error"),
        [(date(2025, 1, 1), "no response"), (date(2025, 1, 2), "no response")] * 2,
    )
