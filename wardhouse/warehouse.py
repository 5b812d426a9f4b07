"""The warehouse: a landing zone and bronze, silver and gold tables under one root directory."""

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardhouse import refresh_log
from wardhouse.concurrency import run_concurrently
from wardhouse.operators.history import valid_at
from wardhouse.operators.rows import union_by_name
from wardhouse.operators.schemas import merge_types
from wardhouse.plans.marts import MARTS, Mart
from wardhouse.resources import QUANTITY_HINTS, RESOURCES, Fallback, Resource
from wardhouse.sources.files import Location, fingerprint
from wardhouse.sources.landing import LandingZone
from wardhouse.sources.switched import SwitchedTable
from wardhouse.sources.tables import Database, StoredTable, Table
from wardhouse.streaming.bronze import (
    BY_LOAD,
    bronze_rows,
    bronze_schema,
    infer_initial_schema,
    load_pages,
    record_empty_files,
)
from wardhouse.streaming.silver import (
    history_table,
    keep_history,
    read_current_rows,
    rebuild_history,
)

_FILE_METRICS_SCHEMA = (
    "source_file string, file_id bigint, resource_type string, size_bytes bigint, "
    "file_state string, rows_loaded bigint, corrupt_rows bigint, drifted_rows bigint, "
    "keyless_rows bigint, processing_ms bigint"
)


@dataclass(frozen=True)
class Warehouse:
    """Orchestrates the pipeline. All state is stored in ``database``, so any step is safe to rerun.

    ``source_url`` is the server URL recorded in bronze lineage. ``infer_schemas`` adds the fields
    found in a resource's first files to its predefined bronze columns. ``measure_files`` records
    metrics for every raw file. ``max_files_per_batch`` limits how much work is lost in a crash;
    by default, all new files are processed in one batch.
    """

    database: Database
    source_url: str
    infer_schemas: bool = False
    measure_files: bool = False
    max_files_per_batch: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    @property
    def landing(self) -> LandingZone:
        """The landing zone for raw pages."""
        return LandingZone(self.database.root / "landing")

    def refresh(
        self, as_of: date | None = None, load_time: Column | None = None
    ) -> dict[str, StoredTable]:
        """Process newly landed files through every layer and return all eleven tables by name.

        ``as_of`` is the reference date for ages, and ``load_time`` is the timestamp for new bronze
        rows. Both default to now. Metrics are recorded for the new loads, and the refresh is
        written to the event log as the final step.
        """
        silver = {resource: self.silver(resource) for resource in RESOURCES}
        start_state = refresh_log.begin_refresh(
            self.database, silver, self._merged_loads
        )
        tables: dict[str, StoredTable] = {}
        durations_ms: dict[str, int] = {}

        def run_timed(
            name: str, step: Callable[..., StoredTable], *args: object
        ) -> None:
            start_time = time.monotonic()
            tables[name] = step(*args)
            durations_ms[name] = int(1000 * (time.monotonic() - start_time))

        def load_resource(resource: Resource) -> None:
            run_timed(resource.bronze_table, self.load_bronze, resource, load_time)
            run_timed(resource.silver_table, self.merge_silver, resource)

        run_concurrently(self.spark, load_resource, RESOURCES)
        bronze = {resource: tables[resource.bronze_table] for resource in RESOURCES}
        bronze_dfs = {resource: table.read() for resource, table in bronze.items()}
        final_steps = [
            partial(run_timed, mart.name, self.publish, mart, as_of) for mart in MARTS
        ]
        final_steps.append(
            partial(refresh_log.record_load_metrics, self.database, bronze_dfs)
        )
        run_concurrently(self.spark, lambda step: step(), final_steps)
        derived_tables = {
            name: table
            for name, table in tables.items()
            if isinstance(table, SwitchedTable)
        }
        refresh_log.log_refresh(
            self.database, start_state, bronze, derived_tables, durations_ms
        )
        return tables

    def load_bronze(self, resource: Resource, load_time: Column | None = None) -> Table:
        """Append the files that landed since the last load to the bronze table."""
        schema = self.record_schema(resource)
        history_url = f"{self.source_url}/{resource.name}/_history"
        bronze = self.bronze(resource)
        load_pages(
            self.landing.read_stream(resource.name, self._stream_options),
            partial(
                bronze_rows, schema=schema, source_url=history_url, load_time=load_time
            ),
            bronze,
            self.database.checkpoint(resource.bronze_table),
            resource.name,
            self.file_metrics() if self.measure_files else None,
        )
        if self.measure_files:
            empty_files = self.landing.empty_files(resource.name)
            record_empty_files(empty_files, resource.name, self.file_metrics())
        return bronze

    def import_bronze(self, resource: Resource, df: DataFrame, name: str) -> Table:
        """Import bronze rows that were loaded elsewhere. Each ``name`` is imported only once."""
        bronze = self.bronze(resource)
        # Union with an empty bronze DataFrame to add missing columns, including nested fields.
        aligned_df = union_by_name([bronze.read().filter("false"), df])
        marker_file = bronze.folder / f"_IMPORTED_{name}"
        marker_file.once(lambda: bronze.add_partition(aligned_df, f"import-{name}"))
        return bronze

    def merge_silver(self, resource: Resource) -> SwitchedTable:
        """Merge the bronze rows appended since the last merge into the history table."""
        bronze = self.bronze(resource)
        load_ids = bronze.partitions()
        history = keep_history(
            self.database, resource, bronze.read_stream(self._stream_options)
        )
        for load_id in set(load_ids).difference(self._merged_loads(resource)):
            (
                self.database.root / f"merged/{resource.name}/{quote(load_id, safe='')}"
            ).write_text("")
        return history

    def publish(
        self,
        mart: Mart,
        as_of: date | None = None,
        force: bool = False,
        source: "Warehouse | None" = None,
    ) -> SwitchedTable:
        """Rebuild a gold table from current silver rows if they or the as-of date have changed.

        Only silver tables are read, from ``source`` or by default this warehouse. Readers see the
        previous mart until the rebuild completes, and it remains in place if the rebuild fails.
        """
        as_of_date = (as_of or datetime.now(UTC).date()) if mart.dated else None
        sources = [(source or self).silver(resource) for resource in mart.sources]
        mart_df = mart.rows(
            [read_current_rows(silver) for silver in sources], as_of_date
        )
        gold = self._gold(mart, mart_df.schema)
        input_hash = fingerprint(
            as_of_date, mart_df.dtypes, *(silver.content().token for silver in sources)
        )
        if force or gold.content().note != input_hash:
            gold.replace(mart_df, input_hash)
        return gold

    def publish_marts(self, as_of: date | None = None) -> dict[str, SwitchedTable]:
        """Publish all three marts from the silver tables and return them by name."""
        published = run_concurrently(
            self.spark, partial(self.publish, as_of=as_of), MARTS
        )
        return {mart.name: table for mart, table in zip(MARTS, published, strict=True)}

    def remap(self, fallbacks: Sequence[Fallback], as_of: date | None = None) -> None:
        """Rebuild the histories affected by ``fallbacks`` from bronze and republish their marts.

        The fallbacks replace those resources' previous ones and also apply to later refreshes.
        """
        resources = [resource.with_fallbacks(fallbacks) for resource in RESOURCES]
        remapped = {
            resource.name: resource for resource in resources if resource.fallbacks
        }

        def rebuild(resource: Resource) -> None:
            rebuild_history(self.database, resource, self.bronze(resource).read())

        run_concurrently(self.spark, rebuild, list(remapped.values()))
        stale_marts = [
            mart
            for mart in MARTS
            if any(source.name in remapped for source in mart.sources)
        ]
        run_concurrently(self.spark, partial(self.publish, as_of=as_of), stale_marts)

    def open_tables(self) -> dict[str, StoredTable]:
        """Register all eleven tables in the catalog and return them by name. Data is unchanged."""
        tables: dict[str, StoredTable] = {}
        for resource in RESOURCES:
            tables[resource.bronze_table] = self.bronze(resource)
            tables[resource.silver_table] = self.silver(resource)
        for mart in MARTS:
            mart_df = mart.rows([self.current(source) for source in mart.sources])
            tables[mart.name] = self._gold(mart, mart_df.schema)
        return tables

    def bronze(self, resource: Resource) -> Table:
        """Return a resource's bronze table. Its schema is frozen when it is first opened."""
        return self.database.table(
            resource.bronze_table,
            bronze_schema(self.record_schema(resource)),
            f"Every delivered {resource.slug}, typed, with rescued data and lineage",
            "bronze",
            BY_LOAD,
        )

    def bronze_stream(self, resource: Resource) -> DataFrame:
        """Read a resource's bronze table as a stream for incrementally updated tables."""
        return self.bronze(resource).read_stream(self._stream_options)

    def silver(self, resource: Resource) -> SwitchedTable:
        """Return a resource's silver history table."""
        return history_table(self.database, resource)

    def current(self, resource: Resource, at: datetime | None = None) -> DataFrame:
        """Return each record's latest version, or the one valid at time ``at``, for reporting."""
        history = self.silver(resource)
        return (
            read_current_rows(history) if at is None else valid_at(history.read(), at)
        )

    def events(self) -> DataFrame:
        """Return the event log.

        It records what each refresh loaded, rescued, dropped, deduplicated and published per table.
        """
        return refresh_log.event_log(self.database)

    def file_metrics(self) -> Table:
        """Return the per-file metrics table, populated when ``measure_files`` is enabled."""
        schema = StructType.fromDDL(_FILE_METRICS_SCHEMA)
        return self.database.table(
            "file_metrics", schema, "What each raw file held", "ops", BY_LOAD
        )

    def record_schema(self, resource: Resource) -> StructType:
        """Return a resource's frozen record schema. Inference is deferred until files arrive."""
        schema = resource.schema
        if self.infer_schemas and not self._schema_file(resource.name).exists():
            if self.landing.is_empty(resource.name):
                return schema
            schema = infer_initial_schema(
                self.landing.read(resource.name), schema, QUANTITY_HINTS
            )
        # A stored schema that was purely inferred may omit or mistype fields that silver relies on.
        return merge_types(resource.schema, self.freeze_schema(resource.name, schema))

    def freeze_schema(self, resource_type: str, schema: StructType) -> StructType:
        """Save ``schema`` for all later loads unless one exists, and return the saved schema."""
        schema_file = self._schema_file(resource_type)
        if not schema_file.exists():
            schema_file.create_atomically(schema.json())
        return StructType.fromJson(json.loads(schema_file.read_text()))

    def _gold(self, mart: Mart, schema: StructType) -> SwitchedTable:
        return self.database.switched_table(mart.name, schema, mart.comment, "gold")

    def _merged_loads(self, resource: Resource) -> list[str]:
        return [
            unquote(name)
            for name in (self.database.root / f"merged/{resource.name}").names()
        ]

    def _schema_file(self, resource_type: str) -> Location:
        return self.database.root / f"schemas/{quote(resource_type, safe='')}.json"

    @property
    def _stream_options(self) -> dict[str, str]:
        # The default maxFileAge skips files over a week older than the latest, e.g. restored files.
        options = {"maxFileAge": "36500d"}
        if self.max_files_per_batch:
            options["maxFilesPerTrigger"] = str(self.max_files_per_batch)
        return options
