"""Gold tables that are updated incrementally per micro-batch instead of being rebuilt."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.concurrency import run_concurrently
from wardhouse.functions.clinical import reference_id
from wardhouse.operators.history import filter_valid_changes
from wardhouse.operators.joins import lookup
from wardhouse.operators.rows import union_by_name
from wardhouse.plans.marts import encounter_master, with_demographics
from wardhouse.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, Resource
from wardhouse.scratch import cached
from wardhouse.sources.switched import SwitchedTable, partition_period
from wardhouse.sources.tables import Database, Table, by_month
from wardhouse.streaming.batches import process_available_batches
from wardhouse.streaming.silver import latest_table, merge_latest

MASTER_SOURCES = (ENCOUNTER, PATIENT, CONDITION)


def update_encounter_master(
    database: Database, bronze_streams: Mapping[Resource, DataFrame]
) -> SwitchedTable:
    """Incrementally update the encounter mart from the bronze streams of its three sources.

    Each batch upserts into the sources' latest-state tables, then replaces the mart rows of the
    affected encounters. The mart is partitioned by admission time, and only partitions with
    changed rows are rewritten. It also stores ``condition_id``, so a condition's previous
    encounter can be found even when a batch is replayed after the sources were updated.
    """
    latest = {
        resource: latest_table(database, resource, f"live_master_{resource.slug}")
        for resource in MASTER_SOURCES
    }

    def build_mart_rows(encounters_df: DataFrame) -> DataFrame:
        patients_df = latest[PATIENT].read()
        conditions_df = latest[CONDITION].read()
        return encounter_master(
            encounters_df, patients_df, conditions_df, with_condition_id=True
        )

    mart = database.switched_table(
        "live_encounter_master",
        build_mart_rows(latest[ENCOUNTER].read()).schema,
        "Current encounters with their patient and diagnoses, updated batch by batch",
        "gold",
        partition_period(database.spark, "admission_time", "week"),
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            changes = {
                resource: batch_df.filter(f"{resource.slug} IS NOT NULL").select(
                    f"{resource.slug}.*"
                )
                for resource in MASTER_SOURCES
            }
            run_concurrently(
                database.spark,
                lambda source: merge_latest(
                    latest[source], changes[source], source.versioning
                ),
                MASTER_SOURCES,
            )
            affected_df = _affected_encounters(
                latest[ENCOUNTER].read(), mart.read(), changes
            )
            with cached(affected_df):
                ids_df = affected_df.select(ENCOUNTER.key)
                mart.revise(
                    lambda existing_df: lookup(
                        existing_df, ids_df, [ENCOUNTER.key], "left_semi"
                    ),
                    lambda _matched_df: build_mart_rows(affected_df),
                    [ENCOUNTER.key, CONDITION.key],
                )

    combined_df = union_by_name(
        resource.flatten(bronze_streams[resource]).select(
            F.struct("*").alias(resource.slug)
        )
        for resource in MASTER_SOURCES
    )
    process_available_batches(
        combined_df, write_batch, database.checkpoint("live_encounter_master")
    )
    return mart


def update_observation_feed(
    database: Database, bronze_df: DataFrame, patients_df: DataFrame
) -> Table:
    """Append new, distinct observation results, enriched with patient demographics.

    Batches are deduplicated against the feed table itself, which avoids unbounded streaming
    state. Duplicates share an update time, so only the months present in a batch are scanned.
    """
    results_df = filter_valid_changes(
        OBSERVATION.flatten(bronze_df), OBSERVATION.versioning
    ).select(
        "observation_id",
        "updated_at",
        reference_id("patient_reference").alias("patient_id"),
        "observation_name",
        "effective_timestamp",
        "status",
        "value_numeric",
        "value_text",
        "value_boolean",
    )
    feed = database.table(
        "observation_feed",
        with_demographics(results_df, patients_df).schema,
        "Every different observation result, once, with patient demographics",
        "gold",
        by_month("updated_at"),
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        feed.append(with_demographics(feed.missing(batch_df), patients_df))

    process_available_batches(
        results_df, write_batch, database.checkpoint("observation_feed")
    )
    return feed


def _affected_encounters(
    encounters_df: DataFrame, mart_df: DataFrame, changes: Mapping[Resource, DataFrame]
) -> DataFrame:
    """Return the encounters affected by encounter, patient or condition changes.

    A changed condition affects both its previous and its new encounter.
    """

    def get_affected_ids(resource: Resource, df: DataFrame) -> DataFrame:
        changed_keys_df = changes[resource].select(resource.key).distinct()
        return lookup(df, changed_keys_df, [resource.key], "left_semi").select(
            ENCOUNTER.key
        )

    with_patient_id_df = encounters_df.withColumn(
        PATIENT.key, reference_id("patient_reference")
    )
    affected_ids_df = union_by_name(
        [
            changes[ENCOUNTER].select(ENCOUNTER.key),
            get_affected_ids(PATIENT, with_patient_id_df),
            changes[CONDITION].select(
                reference_id("encounter_reference").alias(ENCOUNTER.key)
            ),
            get_affected_ids(CONDITION, mart_df),
        ]
    )
    return encounters_df.join(affected_ids_df.distinct(), ENCOUNTER.key, "left_semi")
