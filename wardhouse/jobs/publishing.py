"""Jobs that publish gold tables, from individual marts to the full daily pipeline."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import workflow
from wardhouse.concurrency import run_concurrently
from wardhouse.drill import interrupt_publish, interrupt_refresh, table_counts
from wardhouse.jobs.defaults import (
    SNAPSHOT_TIME,
    PREVIOUS_REFRESH,
    DEFAULT_FETCH_RUN,
    open_warehouse,
)
from wardhouse.operators.history import latest_versions
from wardhouse.operators.rows import union_by_name
from wardhouse.plans.flattening import remapped_values
from wardhouse.plans.marts import (
    ENCOUNTER_MASTER,
    MARTS,
    OBSERVATION_ANALYTICS,
    PATIENT_SNAPSHOT,
    Mart,
    diff_rows,
)
from wardhouse.resources import (
    MOVED_FIELDS,
    RESOURCE_TYPES,
    RESOURCES,
    Fallback,
    Resource,
)
from wardhouse.scratch import materialize
from wardhouse.sources.datasets import Dataset, WarehouseDataset, open_dataset
from wardhouse.sources.recorded_api import RecordedApi
from wardhouse.streaming.silver import keep_history, merge_history
from wardhouse.warehouse import Warehouse
from wardhouse.workflow import FetchRun

_LOG = logging.getLogger(__name__)


def gold_patient_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = DEFAULT_FETCH_RUN.day,
    root: str | None = None,
) -> DataFrame:
    """Publish every current patient with their age on ``as_of``; ``None`` means today."""
    return _publish_mart(open_dataset(spark, data_dir), root, PATIENT_SNAPSHOT, as_of)


def gold_encounter_master(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish current encounters with their patient and their diagnoses."""
    return _publish_mart(open_dataset(spark, data_dir), root, ENCOUNTER_MASTER)


def gold_observation_analytics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish current observations with patient demographics."""
    return _publish_mart(open_dataset(spark, data_dir), root, OBSERVATION_ANALYTICS)


def encounter_master_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rebuild the encounter mart as of source time ``instant``, regardless of ingestion time."""
    return _build_filtered_encounter_master(
        open_dataset(spark, data_dir), F.col("updated_at") <= instant
    )


def encounter_master_changes(
    spark: SparkSession, data_dir: str, since: datetime = PREVIOUS_REFRESH
) -> DataFrame:
    """List the inserts and deletes for an encounter mart built from loads before ``since``."""
    dataset = open_dataset(spark, data_dir)
    return diff_rows(
        _build_filtered_encounter_master(
            dataset, F.col("extraction_timestamp") < since
        ),
        _build_filtered_encounter_master(dataset, F.lit(True)),
    )


def warehouse_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh a preloaded warehouse with pending files and return the encounter mart."""
    dataset = open_dataset(spark, data_dir)
    warehouse = _prepare_warehouse(dataset, root, dataset.landed_pages())
    return warehouse.refresh(DEFAULT_FETCH_RUN.day, F.col("landed_at"))[
        ENCOUNTER_MASTER.name
    ].read()


def daily_workflow(
    spark: SparkSession,
    data_dir: str,
    run: FetchRun = DEFAULT_FETCH_RUN,
    root: str | None = None,
) -> DataFrame:
    """Fetch and log one day's data, refresh a preloaded warehouse; return the observation mart."""
    dataset = open_dataset(spark, data_dir)
    warehouse = _prepare_warehouse(dataset, root, dataset.landed_pages())
    workflow.audit_log(warehouse.database, earlier=dataset.audit_log())
    api = RecordedApi(dataset.responses())
    load_time = F.coalesce("landed_at", F.lit(run.started))
    tables = workflow.run_daily_pipeline(
        warehouse, api, dataset.endpoints(), run, load_time
    )
    return tables[OBSERVATION_ANALYTICS.name].read()


def refresh_restart(
    spark: SparkSession,
    data_dir: str,
    second_wave: datetime = datetime(2025, 6, 28, tzinfo=UTC),
    root: str | None = None,
) -> DataFrame:
    """Simulate a crash mid-merge, restart the refresh and return counts for every table."""
    warehouse = open_warehouse(spark, root)
    files_df = open_dataset(spark, data_dir).landed_pages()
    landed_at = F.col("landed_at")
    warehouse.landing.restore(
        files_df.filter(landed_at < second_wave), RESOURCE_TYPES, "first"
    )
    warehouse.refresh(DEFAULT_FETCH_RUN.day, landed_at)
    warehouse.landing.restore(
        files_df.filter(landed_at >= second_wave), RESOURCE_TYPES, "later"
    )
    interrupt_refresh(warehouse, landed_at)
    warehouse.refresh(DEFAULT_FETCH_RUN.day, landed_at)
    return table_counts(warehouse.refresh(DEFAULT_FETCH_RUN.day, landed_at))


def refresh_event_log(
    spark: SparkSession,
    data_dir: str,
    second_wave: datetime = datetime(2025, 6, 29, tzinfo=UTC),
    root: str | None = None,
) -> DataFrame:
    """Refresh a preloaded warehouse with two batches of files and return the event log."""
    dataset = open_dataset(spark, data_dir)
    files_df = dataset.landed_pages()
    landed_at = F.col("landed_at")
    warehouse = _prepare_warehouse(
        dataset, root, files_df.filter(landed_at < second_wave)
    )
    refresh_count = warehouse.events().select("refresh_no").distinct().count()
    if refresh_count < 1:
        warehouse.refresh(DEFAULT_FETCH_RUN.day, landed_at)
    if refresh_count < 2:
        warehouse.landing.restore(
            files_df.filter(landed_at >= second_wave), RESOURCE_TYPES, "later"
        )
        warehouse.refresh(DEFAULT_FETCH_RUN.day, landed_at)
    return warehouse.events()


def mart_safe_publish(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PREVIOUS_REFRESH,
    as_of: date = DEFAULT_FETCH_RUN.day,
    root: str | None = None,
) -> DataFrame:
    """Simulate a failed publish and return mart counts before it, after it and after a retry."""
    dataset = open_dataset(spark, data_dir)
    warehouse = open_warehouse(spark, root)

    def merge_changes(predicate: Column) -> None:
        def merge_resource(resource: Resource) -> None:
            changes_df = dataset.changes(resource).filter(predicate)
            merge_history(warehouse.silver(resource), changes_df, resource.versioning)

        run_concurrently(spark, merge_resource, RESOURCES)

    def snapshot_mart_counts(stage: str) -> DataFrame:
        counts_df = table_counts(marts, "patient_id").withColumnRenamed(
            "id_count", "patients"
        )
        return materialize(
            counts_df.select(F.lit(stage).alias("stage"), "*"), "mart-counts"
        )

    is_new = F.col("extraction_timestamp") >= since
    merge_changes(~is_new)
    marts = warehouse.publish_marts(as_of)
    before_df = snapshot_mart_counts("before")
    merge_changes(is_new)
    for failure in run_concurrently(
        spark, lambda mart: interrupt_publish(warehouse, mart, as_of), MARTS
    ):
        _LOG.warning("A publish failed, and readers keep the earlier mart: %s", failure)
    after_failure_df = snapshot_mart_counts("failed")
    warehouse.publish_marts(as_of)
    return union_by_name([before_df, after_failure_df, snapshot_mart_counts("after")])


def silver_remap_rebuild(
    spark: SparkSession,
    data_dir: str,
    mapping: Sequence[Fallback] = MOVED_FIELDS,
    as_of: date = DEFAULT_FETCH_RUN.day,
    root: str | None = None,
) -> DataFrame:
    """Rebuild history tables with moved fields read from rescued data; return changed values."""
    dataset = open_dataset(spark, data_dir)
    warehouse = open_warehouse(spark, root)
    resources = [resource.with_fallbacks(mapping) for resource in RESOURCES]
    remapped_resources = [resource for resource in resources if resource.fallbacks]

    def build_baseline_history(resource: Resource) -> DataFrame:
        warehouse.import_bronze(resource, dataset.records(resource), "earlier")
        columns = dict.fromkeys(fallback.column for fallback in resource.fallbacks)
        history_df = warehouse.merge_silver(resource).read()
        return materialize(
            history_df.select(*resource.versioning.version, *columns), "old-history"
        )

    baseline_dfs = run_concurrently(spark, build_baseline_history, remapped_resources)
    warehouse.remap(mapping, as_of)
    return union_by_name(
        remapped_values(resource, baseline_df, warehouse.silver(resource).read())
        for resource, baseline_df in zip(remapped_resources, baseline_dfs, strict=True)
    )


def _publish_mart(
    dataset: Dataset, root: str | None, mart: Mart, as_of: date | None = None
) -> DataFrame:
    """Publish a mart from a warehouse's existing silver, or merge an extract's new rows first."""
    warehouse = open_warehouse(dataset.spark, root)
    if isinstance(dataset, WarehouseDataset):
        source_warehouse = open_warehouse(dataset.spark, dataset.folder)
        return warehouse.publish(mart, as_of, source=source_warehouse).read()

    def merge_resource(resource: Resource) -> None:
        keep_history(warehouse.database, resource, dataset.record_stream(resource))

    run_concurrently(warehouse.spark, merge_resource, mart.sources)
    return warehouse.publish(mart, as_of).read()


def _build_filtered_encounter_master(dataset: Dataset, predicate: Column) -> DataFrame:
    """Build the encounter mart from the change records matching ``predicate``."""
    last_required_columns = ("discharge_time", "state", "condition_name")
    return ENCOUNTER_MASTER.rows(
        [
            latest_versions(
                dataset.changes(source, last_column).filter(predicate),
                source.versioning,
            )
            for source, last_column in zip(
                ENCOUNTER_MASTER.sources, last_required_columns, strict=True
            )
        ]
    )


def _prepare_warehouse(
    dataset: Dataset, root: str | None, pending_files_df: DataFrame
) -> Warehouse:
    """Seed a warehouse's bronze and silver tables from the dataset and land the pending files."""
    warehouse = open_warehouse(dataset.spark, root)

    def seed_resource(resource: Resource) -> None:
        warehouse.import_bronze(resource, dataset.records(resource), "earlier")
        warehouse.merge_silver(resource)

    tasks = [partial(seed_resource, resource) for resource in RESOURCES]
    tasks.append(
        partial(warehouse.landing.restore, pending_files_df, RESOURCE_TYPES, "waiting")
    )
    run_concurrently(dataset.spark, lambda task: task(), tasks)
    return warehouse
