"""Jobs that incrementally update tables from the bronze streams."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.concurrency import run_concurrently
from wardhouse.jobs.defaults import PREVIOUS_REFRESH, open_database, open_warehouse
from wardhouse.resources import ENCOUNTER, OBSERVATION, PATIENT, RESOURCES, Resource
from wardhouse.scratch import materialize
from wardhouse.sources.datasets import open_dataset
from wardhouse.sources.tables import Table
from wardhouse.streaming import live_marts, monitors, silver
from wardhouse.streaming.live_marts import MASTER_SOURCES


def stream_current_encounters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the latest version of each encounter into a current-state table."""
    bronze_stream = open_dataset(spark, data_dir).record_stream(ENCOUNTER)
    return silver.upsert_latest(
        open_database(spark, root), ENCOUNTER, bronze_stream
    ).read()


def stream_observation_enrichment(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a deduplicated feed of observation results enriched with patient demographics."""
    dataset = open_dataset(spark, data_dir)
    patients_df = materialize(dataset.current(PATIENT, through="gender"), "patients")
    bronze_stream = dataset.record_stream(OBSERVATION)
    return live_marts.update_observation_feed(
        open_database(spark, root), bronze_stream, patients_df
    ).read()


def stream_hourly_update_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain hourly counts of source record updates."""
    bronze_streams = _read_record_streams(spark, data_dir)
    return monitors.update_hourly_counts(
        open_database(spark, root), bronze_streams
    ).read()


def stream_drift_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track schema drift by recording rescued fields and when each was first seen."""
    bronze_streams = _read_record_streams(spark, data_dir)
    return monitors.update_drift_register(
        open_database(spark, root), bronze_streams
    ).read()


def stream_encounter_master(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PREVIOUS_REFRESH,
    root: str | None = None,
) -> DataFrame:
    """Build the encounter mart from the loads before ``since``, then update it with the rest."""
    dataset = open_dataset(spark, data_dir)
    warehouse = open_warehouse(spark, root)

    def process_batch(batch_name: str, predicate: Column) -> Table:
        def ingest_resource(resource: Resource) -> tuple[Resource, DataFrame]:
            warehouse.import_bronze(
                resource, dataset.records(resource).filter(predicate), batch_name
            )
            return resource, warehouse.bronze_stream(resource)

        bronze_streams = dict(run_concurrently(spark, ingest_resource, MASTER_SOURCES))
        return live_marts.update_encounter_master(warehouse.database, bronze_streams)

    is_new = F.col("extraction_timestamp") >= since
    process_batch("earlier", ~is_new)
    return process_batch("later", is_new).read().drop("condition_id")


def _read_record_streams(
    spark: SparkSession, data_dir: str
) -> dict[Resource, DataFrame]:
    dataset = open_dataset(spark, data_dir)
    return {resource: dataset.record_stream(resource) for resource in RESOURCES}
