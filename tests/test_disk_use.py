"""Tests for shuffle volume and disk usage during a refresh. All records are synthetic."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from wardhouse import PATIENT, Warehouse
from wardhouse.operators import joins
from wardhouse.operators.history import latest_versions, version_history
from wardhouse.plans.loads import load_metrics
from wardhouse.plans.marts import PATIENT_SNAPSHOT
from wardhouse.sources import switched
from wardhouse.sources.datasets import records_schema
from wardhouse.streaming import silver

ROWS = 6000
SOURCE_URL = "https://clinic.example"


def create_bronze_patients_df(spark, ids, month):
    """Create bronze patient rows for a range of IDs, all updated and loaded in the given month."""
    timestamp = F.lit(f"2025-{month:02d}-01T00:00:00Z")
    df = spark.range(ids.start, ids.stop, 1, 2).select(
        F.col("id").cast("string"),
        F.struct(timestamp.alias("lastUpdated")).alias("meta"),
        timestamp.cast("timestamp").alias("extraction_timestamp"),
    )
    return df.to(records_schema(PATIENT))


@contextmanager
def measured(spark):
    """Capture shuffle write records and peak execution memory for each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag))
    stages = list(
        map(store.lastStageAttempt, {stage for job in jobs for stage in job.stageIds})
    )
    metrics.shuffled = [stage.shuffleWriteRecords() for stage in stages]
    metrics.memory = [stage.peakExecutionMemory() for stage in stages]


@pytest.fixture(autouse=True)
def nothing_is_small(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(switched, "SMALL_PARTITION_BYTES", 0)


@pytest.mark.parametrize(
    ("open_table", "merge", "rebuild"),
    [
        (silver.history_table, silver.merge_history, version_history),
        (silver.latest_table, silver.merge_latest, latest_versions),
    ],
)
def test_merge_shuffles_only_rows_with_changed_keys(
    spark, database, open_table, merge, rebuild
):
    table = open_table(database, PATIENT)
    initial_df = PATIENT.flatten(create_bronze_patients_df(spark, range(ROWS), 1))
    updates_df = PATIENT.flatten(
        create_bronze_patients_df(spark, range(ROWS - 30, ROWS + 30), 2)
    )
    merge(table, initial_df, PATIENT.versioning)
    with measured(spark) as metrics:
        merge(table, updates_df, PATIENT.versioning)
    assert max(metrics.shuffled) < ROWS / 10
    assert_same_rows(
        table.read(),
        collect_rows(rebuild(initial_df.union(updates_df), PATIENT.versioning)),
    )


def test_load_metrics_do_not_shuffle_previous_loads(spark):
    bronze_df = create_bronze_patients_df(spark, range(ROWS), 1).union(
        create_bronze_patients_df(spark, range(30), 2)
    )
    loaded_at = F.lit("2025-02-01T00:00:00Z").cast("timestamp")
    duplicates_df = create_bronze_patients_df(spark, range(25, 35), 1).withColumn(
        "extraction_timestamp", loaded_at
    )
    load_metrics_df = load_metrics(
        {PATIENT: bronze_df.union(duplicates_df)},
        F.col("extraction_timestamp") >= loaded_at,
    )
    with measured(spark) as metrics:
        assert_same_rows(
            load_metrics_df.select("rows_read", "new_versions", "duplicates"),
            [(40, 30, 10)],
        )
    assert max(metrics.shuffled) < ROWS / 10


@pytest.mark.parametrize("words", [1, 8, 1 << 20])
def test_bloom_filter_split_preserves_rows_at_any_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id % 500, 0) AS key", "id")
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, df.filter("id < 100"), ["key"]
    )
    assert unmatched_df.filter("id % 500 < 100").isEmpty()
    assert_same_rows(candidates_df.union(unmatched_df), collect_rows(df))


def test_restored_files_are_compressed(spark, database):
    archive_df = create_bronze_patients_df(spark, range(ROWS), 1).selectExpr(
        "bigint(id) AS file_id",
        "'Patient' AS resource_type",
        "DATE '2025-01-01' AS folder_date",
        "extraction_timestamp AS landed_at",
        "to_json(array(struct(id, meta))) AS content",
    )
    landing = Warehouse(database, SOURCE_URL).landing
    columns = ["file_id", "landed_at", "content"]
    landing.restore(archive_df, ["Patient"], "archive")
    assert (
        landing.root.size() < archive_df.agg(F.sum(F.length("content"))).first()[0] / 2
    )
    assert_same_rows(
        landing.read("Patient").select(columns),
        collect_rows(archive_df.select(columns)),
    )


def test_large_fetch_lands_compressed_and_unchanged(spark, database, tmp_path):
    pages_df = create_bronze_patients_df(spark, range(2 * ROWS), 1).selectExpr(
        "'Patient' AS resource_type",
        "DATE '2025-01-01' AS fetch_date",
        f"'{SOURCE_URL}' AS base_url",
        "array(to_json(struct(id, meta))) AS entries",
    )
    landing = Warehouse(database, SOURCE_URL).landing
    landing.land(pages_df, ["Patient"])
    files = tmp_path.glob("tables/landing/Patient/date=2025-01-01/part-*")
    assert [file.suffix for file in files] == [".gz", ".gz"]
    expected = collect_rows(pages_df.selectExpr("'[' || entries[0] || ']'"))
    assert_same_rows(landing.read("Patient").select("content"), expected)


def test_large_initial_load_avoids_extra_shuffle(spark, database, monkeypatch):
    monkeypatch.setattr(silver, "LARGE_LOAD_ROWS", ROWS, raising=False)
    history_table = silver.history_table(database, PATIENT)
    changes_df = PATIENT.flatten(
        create_bronze_patients_df(spark, range(ROWS), 1).union(
            create_bronze_patients_df(spark, range(9), 2)
        )
    )
    with measured(spark) as baseline_metrics:
        version_history(changes_df, PATIENT.versioning).write.save(
            format="noop", mode="append"
        )
    with measured(spark) as merge_metrics:
        silver.merge_history(history_table, changes_df, PATIENT.versioning)
    assert sum(merge_metrics.shuffled) < sum(baseline_metrics.shuffled) + ROWS / 10
    assert_same_rows(
        history_table.read(),
        collect_rows(version_history(changes_df, PATIENT.versioning)),
    )


def test_bronze_import_does_not_buffer_rows_in_memory(spark, database):
    patients_df = create_bronze_patients_df(spark, range(ROWS), 1)
    with measured(spark) as metrics:
        bronze_table = Warehouse(database, SOURCE_URL).import_bronze(
            PATIENT, patients_df, "Bodø 1/2"
        )
    assert max(metrics.memory) == 0
    assert bronze_table.partitions() == ["import-Bodø 1/2"]
    assert_same_rows(
        PATIENT.flatten(bronze_table.read()), collect_rows(PATIENT.flatten(patients_df))
    )


def test_every_layer_is_stored_with_zstd(spark, database, tmp_path):
    warehouse = Warehouse(database, SOURCE_URL)
    warehouse.import_bronze(
        PATIENT, create_bronze_patients_df(spark, range(10), 1), "earlier"
    )
    warehouse.merge_silver(PATIENT)
    warehouse.publish(PATIENT_SNAPSHOT)
    for table in (PATIENT.bronze_table, PATIENT.silver_table, PATIENT_SNAPSHOT.name):
        files = map(pq.read_metadata, (tmp_path / "tables" / table).rglob("*.parquet"))
        codecs = {
            file.row_group(0).column(0).compression for file in files if file.num_rows
        }
        assert codecs == {"ZSTD"}


def test_history_files_are_sorted_by_updated_at(spark, database, tmp_path):
    history_table = silver.history_table(database, PATIENT)
    jittered_timestamp = F.expr(
        "updated_at + make_dt_interval(0, 0, pmod(hash(patient_id), 1000))"
    )
    for ids in (range(100), range(100, 200)):
        changes_df = PATIENT.flatten(
            create_bronze_patients_df(spark, ids, 1)
        ).withColumn("updated_at", jittered_timestamp)
        silver.merge_history(history_table, changes_df, PATIENT.versioning)
    files = map(pq.ParquetFile, tmp_path.rglob("*.parquet"))
    timestamps = [file.read()["updated_at"].to_pylist() for file in files]
    assert timestamps and timestamps == list(map(sorted, timestamps))


def test_large_fetch_lands_compressed_and_unchanged(spark, database, tmp_path):
    pages_df = create_bronze_patients_df(spark, range(2 * ROWS), 1).selectExpr(
        "'Patient' AS resource_type",
        "DATE '2025-01-01' AS fetch_date",
        f"'{SOURCE_URL}' AS base_url",
        "array(to_json(struct(id, meta))) AS entries",
    )
    landing = Warehouse(database, SOURCE_URL).landing
    landing.land(pages_df, ["Patient"])
    files = tmp_path.glob("tables/landing/Patient/date=2025-01-01/part-*")
    assert [file.suffix for file in files] == [".gz", ".gz"]
    expected = collect_rows(pages_df.selectExpr("'[' || entries[0] || ']'"))
    assert_same_rows(landing.read("Patient").select("content"), expected)
