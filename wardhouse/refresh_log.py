"""The per-table refresh event log and per-load row metrics."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.operators.drift import RESCUED_DATA_COL
from wardhouse.operators.rows import values_to_df, alias_columns, union_by_name
from wardhouse.plans.loads import LOAD_KEYS, union_deliveries, load_metrics
from wardhouse.resources import Resource
from wardhouse.sources.switched import SwitchedTable, partition_period
from wardhouse.sources.tables import Database, Partitioning, Table
from wardhouse.streaming.bronze import LOAD_ID

_EVENT_LOG_SCHEMA = (
    "refresh_no int, table_name string, rows_written bigint, rescued_rows bigint, "
    "null_keys bigint, null_sequences bigint, duplicates bigint, duration_ms bigint"
)
_LOAD_METRICS_SCHEMA = (
    "resource_type string, extraction_timestamp timestamp, rows_read bigint, null_keys bigint, "
    "null_sequences bigint, new_versions bigint, duplicates bigint, rescued_rows bigint"
)


@dataclass(frozen=True)
class Refresh:
    """State at the start of a refresh: the loads merged into silver and row counts per table."""

    number: int
    merged_loads: Mapping[str, list[str]]
    versions: Mapping[str, int]


def event_log(database: Database) -> DataFrame:
    """Read the event log, with one row per completed refresh and table."""
    return (
        _event_table(database)
        .read()
        .select(StructType.fromDDL(_EVENT_LOG_SCHEMA).names)
    )


def begin_refresh(
    database: Database,
    silver: Mapping[Resource, SwitchedTable],
    get_merged_loads: Callable[[Resource], list[str]],
) -> Refresh:
    """Persist the pre-refresh state, or resume the previous refresh if it was never logged."""
    refresh_no = 1 + max(map(int, _event_table(database).partitions()), default=0)
    state_file = database.root / f"refreshes/{refresh_no}.json"
    if not state_file.exists():
        merged_loads = {
            resource.name: get_merged_loads(resource) for resource in silver
        }
        non_empty_tables = {
            resource.silver_table: table
            for resource, table in silver.items()
            if not table.is_empty()
        }
        state_file.create_atomically(
            json.dumps([merged_loads, _row_counts(non_empty_tables)])
        )
    return Refresh(refresh_no, *json.loads(state_file.read_text()))


def log_refresh(
    database: Database,
    refresh: Refresh,
    bronze: Mapping[Resource, Table],
    derived_tables: Mapping[str, SwitchedTable],
    durations_ms: Mapping[str, int],
) -> None:
    """Append the refresh's metrics to the event log. Only new loads are read from bronze."""
    new_rows = {
        resource: table.read().filter(
            ~F.col(LOAD_ID).isin(refresh.merged_loads[resource.name])
        )
        for resource, table in bronze.items()
    }
    metrics = alias_columns(
        rows=F.count("*"),
        rescued=F.count(RESCUED_DATA_COL),
        null_keys=F.count_if(F.isnull("id")),
        null_sequences=F.count_if(F.isnotnull("id") & F.isnull("updated_at")),
    )
    metric_rows = (
        union_deliveries(new_rows).groupBy("resource_type").agg(*metrics).collect()
    )
    counts_by_resource = {
        resource_type: counts for resource_type, *counts in metric_rows
    }
    table_row_counts = dict.fromkeys(derived_tables, 0) | _row_counts(derived_tables)
    events = {
        name: {"rows_written": row_count}
        for name, row_count in table_row_counts.items()
    }
    for resource in bronze:
        row_count, rescued, null_keys, null_sequences = counts_by_resource.get(
            resource.name, (0, 0, 0, 0)
        )
        new_versions = table_row_counts[resource.silver_table] - refresh.versions.get(
            resource.silver_table, 0
        )
        events[resource.bronze_table] = {
            "rows_written": row_count,
            "rescued_rows": rescued,
        }
        events[resource.silver_table] = {
            "rows_written": new_versions,
            "null_keys": null_keys,
            "null_sequences": null_sequences,
            "duplicates": row_count - null_keys - null_sequences - new_versions,
        }
    json_lines = [
        json.dumps(
            {
                "refresh_no": refresh.number,
                "table_name": name,
                "duration_ms": durations_ms[name],
            }
            | counts
        )
        for name, counts in events.items()
    ]
    parsed_event = F.from_json("line", _EVENT_LOG_SCHEMA).alias("event")
    _event_table(database).overwrite(
        values_to_df(database.spark, "line", json_lines)
        .select(parsed_event)
        .select("event.*")
    )


def record_load_metrics(
    database: Database, bronze: Mapping[Resource, DataFrame]
) -> SwitchedTable:
    """Compute and store metrics for loads that have not been recorded yet.

    Pending loads are detected from the load timestamps alone. A load that arrives late or gains
    rows can turn new versions in later loads into duplicates, so those loads are recomputed too.
    """
    table = database.switched_table(
        "load_metrics",
        StructType.fromDDL(_LOAD_METRICS_SCHEMA),
        "What became of the rows of each load",
        "ops",
        partition_period(database.spark, "extraction_timestamp", "month"),
    )
    if table.is_empty():
        table.replace(load_metrics(bronze))
        return table
    load_row_counts = (
        union_deliveries(bronze)
        .groupBy(*LOAD_KEYS)
        .agg(F.count("*").alias("rows_read"))
    )
    unrecorded_loads = load_row_counts.join(
        table.read(), load_row_counts.columns, "left_anti"
    )
    earliest_pending = (
        unrecorded_loads.groupBy("resource_type")
        .agg(F.unix_micros(F.min(LOAD_KEYS[1])))
        .collect()
    )
    if earliest_pending:
        is_pending = reduce(or_, (_loaded_since(*row) for row in earliest_pending))
        table.revise(
            lambda existing: existing.filter(is_pending),
            lambda _: load_metrics(bronze, is_pending),
            LOAD_KEYS,
        )
    return table


def _loaded_since(resource_type: str, start_micros: int) -> Column:
    is_recent = F.col("extraction_timestamp") >= F.timestamp_micros(F.lit(start_micros))
    return (F.col("resource_type") == resource_type) & is_recent


def _event_table(database: Database) -> Table:
    """A refresh owns one partition, so logging it again replaces its rows."""
    return database.table(
        "refresh_events",
        StructType.fromDDL(_EVENT_LOG_SCHEMA),
        "What each refresh loaded, dropped and published, and how long it took",
        "ops",
        Partitioning("refresh_no", "int"),
    )


def _row_counts(tables: Mapping[str, SwitchedTable]) -> dict[str, int]:
    """Return the row count of each non-empty table, without reading any columns."""
    if not tables:
        return {}
    tagged_rows = union_by_name(
        table.read().select(F.lit(name).alias("name")) for name, table in tables.items()
    )
    return dict(tagged_rows.groupBy("name").count().collect())
