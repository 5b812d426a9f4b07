"""Merge change feeds into full or change-only history (SCD Type 2) or latest state (SCD Type 1).

All merges are idempotent and handle out-of-order changes. Changes cluster in time, so tables are
partitioned by time and a merge leaves most partitions untouched.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wardhouse.operators.history import (
    END_AT_COL,
    START_AT_COL,
    Versioning,
    affected_versions,
    collapse_unchanged,
    latest_versions,
    version_history,
)
from wardhouse.operators.joins import lookup, split_by_bloom_filter
from wardhouse.resources import Fallback, Resource
from wardhouse.scratch import cached
from wardhouse.sources.switched import (
    PARTITION_PERIOD_CONF,
    PERIOD,
    SwitchedTable,
    partition_period,
)
from wardhouse.sources.tables import Database
from wardhouse.streaming.batches import process_available_batches

# Initial loads of at least this many rows are written directly by the tasks that sort the versions.
LARGE_LOAD_ROWS = 250_000
_OPEN_PARTITION_PREFIX = "open-"


def merge_history(
    history: SwitchedTable, changes: DataFrame, versioning: Versioning
) -> None:
    """Insert each change into the history in order and update the preceding version's end time."""
    if history.is_empty():
        versions_df = version_history(changes, versioning)
        history.replace(
            versions_df,
            history.content().note,
            gather=_would_create_small_files(changes),
        )
        return
    with cached(changes):
        history.revise(
            lambda existing_df: affected_versions(existing_df, changes, versioning),
            lambda matched_df: version_history(
                matched_df.drop(START_AT_COL, END_AT_COL).unionByName(changes),
                versioning,
            ),
            versioning.version,
        )


def merge_latest(
    latest: SwitchedTable, changes: DataFrame, versioning: Versioning
) -> None:
    """Upsert ``changes``, keeping the latest version of each key."""
    latest.revise(
        lambda existing_df: _filter_to_changed_keys(existing_df, changes, versioning),
        lambda matched_df: latest_versions(matched_df.unionByName(changes), versioning),
        versioning.keys,
    )


def history_table(database: Database, resource: Resource) -> SwitchedTable:
    """Open or create the silver history table for a resource."""
    return database.switched_table(
        resource.silver_table,
        resource.history_schema(),
        f"Every version of each {resource.slug}, valid from {START_AT_COL} until {END_AT_COL}",
        "silver",
        _validity_partition(database.spark, "month"),
        [START_AT_COL],
    )


def read_current_rows(history: SwitchedTable) -> DataFrame:
    """Read the current rows of a history table, pruning the partitions of closed versions."""
    return history.read(F.col(PERIOD).startswith(_OPEN_PARTITION_PREFIX))


def latest_table(
    database: Database, resource: Resource, name: str | None = None
) -> SwitchedTable:
    """Open or create the latest-state table for a resource, with one row per record."""
    return database.switched_table(
        name or f"current_{resource.slug}",
        resource.flat_schema(),
        f"The latest version of each {resource.slug}",
        "silver",
        partition_period(database.spark, resource.versioning.sequence, "week"),
    )


def keep_history(
    database: Database, resource: Resource, bronze_df: DataFrame
) -> SwitchedTable:
    """Merge new rows from a bronze stream into the silver table, using its stored fallbacks."""
    history = history_table(database, resource)
    _merge_stream(
        resource.with_fallbacks(Fallback.from_json(history.content().note)),
        bronze_df,
        lambda changes: merge_history(history, changes, resource.versioning),
        database.checkpoint(resource.silver_table),
    )
    return history


def rebuild_history(
    database: Database, resource: Resource, bronze_df: DataFrame
) -> SwitchedTable:
    """Rebuild the silver history table from all rows in ``bronze_df``.

    The resource's fallbacks are saved in the same commit and reused by later merges.
    """
    history = history_table(database, resource)
    versions_df = version_history(resource.flatten(bronze_df), resource.versioning)
    history.replace(versions_df, Fallback.to_json(resource.fallbacks))
    return history


def upsert_latest(
    database: Database, resource: Resource, bronze_df: DataFrame
) -> SwitchedTable:
    """Upsert new rows from a bronze stream into the resource's latest-state table."""
    latest = latest_table(database, resource)
    _merge_stream(
        resource,
        bronze_df,
        lambda changes: merge_latest(latest, changes, resource.versioning),
        database.checkpoint(f"current_{resource.slug}"),
    )
    return latest


def merge_change_only_history(
    database: Database,
    resource: Resource,
    bronze_df: DataFrame,
    untracked_cols: Sequence[str],
) -> SwitchedTable:
    """Maintain a history in which changes only to ``untracked_cols`` do not create a new row.

    A collapsed row loses its intermediate versions, but a late-arriving version may fall between
    two of them. The full history is therefore maintained too, and changed keys are rebuilt from it.
    """
    versioning = resource.versioning
    name = f"change_only_{resource.slug}"
    history = history_table(database, resource)
    change_only_history = database.switched_table(
        name,
        resource.history_schema().add("versions_merged", LongType()),
        f"One row per unchanged stretch of each {resource.slug}",
        "silver",
        _validity_partition(database.spark, "week"),
    )

    def merge_changes(changes: DataFrame) -> None:
        merge_history(history, changes, versioning)
        versions_df = _filter_to_changed_keys(history.read(), changes, versioning)
        change_only_history.revise(
            lambda existing_df: _filter_to_changed_keys(
                existing_df, changes, versioning
            ),
            lambda _matched_df: collapse_unchanged(
                versions_df, versioning, untracked_cols
            ),
            [*versioning.keys, START_AT_COL],
        )

    mapped_resource = resource.with_fallbacks(
        Fallback.from_json(history.content().note)
    )
    _merge_stream(mapped_resource, bronze_df, merge_changes, database.checkpoint(name))
    return change_only_history


def _validity_partition(spark: SparkSession, period: str) -> Column:
    """Partition open rows by start time and closed rows by end time.

    This way, only late-arriving changes rewrite older partitions of closed rows.
    """
    prefix = F.when(F.isnull(END_AT_COL), _OPEN_PARTITION_PREFIX).otherwise("closed-")
    return F.concat(
        prefix, partition_period(spark, F.coalesce(END_AT_COL, START_AT_COL), period)
    )


def _would_create_small_files(changes: DataFrame) -> bool:
    """Check if the load is too small, or the periods too short, for a file per task and period."""
    is_short_period = changes.sparkSession.conf.get(PARTITION_PERIOD_CONF, None) in (
        "day",
        "week",
    )
    return is_short_period or changes.count() < LARGE_LOAD_ROWS


def _filter_to_changed_keys(
    rows: DataFrame, changes: DataFrame, versioning: Versioning
) -> DataFrame:
    keys = versioning.keys
    candidates_df, _ = split_by_bloom_filter(rows, changes, keys)
    return lookup(candidates_df, changes.select(*keys).distinct(), keys, "left_semi")


def _merge_stream(
    resource: Resource,
    bronze_df: DataFrame,
    merge_changes: Callable[[DataFrame], None],
    checkpoint_path: str,
) -> None:
    # Flatten inside the micro-batch so that steps needing only the keys skip parsing other columns.
    projected_df = bronze_df.select(*resource.bronze_columns)
    process_available_batches(
        projected_df,
        lambda batch_df, _batch_id: merge_changes(resource.flatten(batch_df)),
        checkpoint_path,
    )
