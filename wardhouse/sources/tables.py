"""Parquet tables registered in the Spark catalog, with writes that can be retried after a crash.

There is no file locking. Each table supports one writer at a time, unless every writer explicitly
targets a different partition.
"""

import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.functions.sql_text import quote_literal, quote_identifier, type_sql
from wardhouse.functions.times import utc_month
from wardhouse.sources.files import (
    TABLE_OPTIONS,
    Location,
    ManagedFolder,
    append_writer,
    fingerprint,
)
from wardhouse.sources.switched import PERIOD, CONTENT_PROPERTY, SwitchedTable

_REGISTRATION_LOCK = threading.Lock()


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A partition column. If ``value`` is set, it is derived on write and dropped on read."""

    name: str
    data_type: str
    value: Column | None = None


def by_month(timestamp_col: str) -> Partitioning:
    """Partition by UTC month, so that changes to recent data do not rewrite older files."""
    return Partitioning(f"{timestamp_col}_month", "date", utc_month(timestamp_col))


@dataclass(frozen=True)
class Table:
    """A table written by appending rows or whole partitions. Create with ``Database.table``."""

    name: str
    folder: Location
    partitioning: Partitioning | None

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def read(self) -> DataFrame:
        """Read the table, excluding any derived partition column."""
        return self._visible(self.spark.table(self.name))

    def read_stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read an append-only table as a stream, processing each file once."""
        return self._visible(
            self.spark.readStream.options(**(options or {})).table(self.name)
        )

    def is_empty(self) -> bool:
        """Return True if no data has been written to the table."""
        return not self.folder.has_match("[!_.]*")

    def partitions(self) -> list[str]:
        """Return the partition values, parsed from the directory names."""
        prefix = f"{self.partitioning.name}="
        partition_dirs = (
            name for name in self.folder.names() if name.startswith(prefix)
        )
        return [unquote(name.removeprefix(prefix)) for name in partition_dirs]

    def append(self, df: DataFrame) -> None:
        """Append ``df``. For an idempotent append, filter it with ``missing`` first."""
        self.write(self._clustered(df), overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if unpartitioned."""
        self.write(self._clustered(df), overwrite=True)

    def add_partition(self, df: DataFrame, value: str) -> None:
        """Add ``rows`` as one partition, unless it exists. Naming it spares sorting them."""
        partition_col = self.partitioning.name
        escaped = "".join(
            quote(char, safe="") if char.isascii() else char for char in value
        )
        partition_dir = self.folder / f"{partition_col}={escaped}"
        if not partition_dir.exists() and not df.isEmpty():
            aligned_df = df.to(self.spark.table(self.name).drop(partition_col).schema)
            staging_dir = ManagedFolder(self.folder, "_draft")
            try:
                aligned_df.write.options(**TABLE_OPTIONS).parquet(staging_dir.path)
                staging_dir.rename_to(partition_dir)
            finally:
                staging_dir.discard()
        self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def write(self, df: DataFrame, overwrite: bool) -> None:
        """Write without a shuffle. Each task writes one file per table partition in its data."""
        aligned_df = df.withColumns(self._derived).to(
            self.spark.table(self.name).schema
        )
        if overwrite:
            aligned_df.write.insertInto(self.name, overwrite=True)
        elif self.partitioning:
            writer = append_writer(aligned_df).partitionBy(self.partitioning.name)
            writer.options(**TABLE_OPTIONS).parquet(self.folder.path)
            self.spark.catalog.recoverPartitions(self.name)
        else:
            append_writer(aligned_df).options(**TABLE_OPTIONS).parquet(self.folder.path)
        self.spark.catalog.refreshTable(self.name)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return distinct rows of ``df`` not yet stored, by null-safe equality on its columns."""
        incoming_df = df.distinct()
        if self.is_empty():
            return incoming_df
        incoming_df = incoming_df.select(F.struct(*df.columns).alias("row"))
        existing_df = self._partitions_of(df).select(F.struct(*df.columns).alias("row"))
        # Semi join first to avoid shuffling the existing rows when the batch is small.
        matched_df = existing_df.join(incoming_df, "row", "left_semi")
        return incoming_df.join(matched_df, "row", "left_anti").select("row.*")

    @property
    def _derived(self) -> dict[str, Column]:
        if self.partitioning is None or self.partitioning.value is None:
            return {}
        return {self.partitioning.name: self.partitioning.value}

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.drop(*self._derived)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file each and large ones are split."""
        if not self._derived:
            return df
        return self._visible(
            df.withColumns(self._derived).hint("rebalance", *self._derived)
        )

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table, pruned to the partitions present in ``df``."""
        values = [
            row[0] for row in df.select(self.partitioning.value).distinct().collect()
        ]
        pruned_df = self.spark.table(self.name).filter(
            F.col(self.partitioning.name).isin(values)
        )
        return self._visible(pruned_df)


StoredTable = Table | SwitchedTable


class Database:
    """Manages tables, their catalog entries and streaming checkpoints under one root directory.

    The files are the source of truth: a table missing from the catalog, as happens between runs
    with an in-memory catalog, is re-registered from them. If ``name`` is omitted, it is derived
    from the root path.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = Location(spark, root)
        self.name = name or f"wardhouse_{fingerprint(self.root.path)}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} LOCATION {quote_literal(self.root.path)}"
        )

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream ``name``."""
        return f"{self.root.path}/checkpoints/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        comment: str,
        layer: str,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Open a table, creating it if needed. Columns missing from older files read as null."""
        table = Table(self._qualified(name), self.root / name, partitioning)
        with _REGISTRATION_LOCK:
            properties = self._register(
                table, table.folder, schema, comment, layer, partitioning
            )
            if not properties and partitioning and not table.is_empty():
                self.spark.catalog.recoverPartitions(table.name)
        return table

    def switched_table(
        self,
        name: str,
        schema: StructType,
        comment: str,
        layer: str,
        period: Column | None = None,
        sort_cols: Sequence[str] = (),
    ) -> SwitchedTable:
        """Open or create a table whose rows can be replaced. Read it by name, not by path."""
        table = SwitchedTable(
            self._qualified(name), self.root / name, period, sort_cols
        )
        partitioning = None if period is None else Partitioning(PERIOD, "string")
        if any(
            not entry.startswith(("side=", "_", ".")) for entry in table.folder.names()
        ):
            raise ValueError(
                f"{table.folder.path} holds files in another layout; use a new root"
            )
        with _REGISTRATION_LOCK:
            empty_dir = table.folder / "side=none"
            properties = self._register(
                table, empty_dir, schema, comment, layer, partitioning
            )
            snapshot = table.content()
            if snapshot.token and properties.get(CONTENT_PROPERTY) != snapshot.token:
                table.show_in_catalog(snapshot)
        return table

    def publish(
        self, name: str, df: DataFrame, comment: str, layer: str
    ) -> SwitchedTable:
        """Overwrite a table with ``df``. Readers see the old data until the write completes."""
        table = self.switched_table(name, df.schema, comment, layer)
        table.replace(df)
        return table

    def _qualified(self, name: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(name)}"

    def _register(
        self,
        table: StoredTable,
        location: Location,
        schema: StructType,
        comment: str,
        layer: str,
        partitioning: Partitioning | None,
    ) -> dict[str, str]:
        """Register the table. Return its properties if already up to date, else an empty dict."""
        columns = {field.name: type_sql(field.dataType) for field in schema}
        options_sql = ", ".join(
            f"{quote_literal(key)} {quote_literal(value)}"
            for key, value in TABLE_OPTIONS.items()
        )
        storage_sql = f"OPTIONS ({options_sql})"
        if partitioning:
            columns[partitioning.name] = partitioning.data_type
            storage_sql = (
                f"OPTIONS ({options_sql}, partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY ({quote_identifier(partitioning.name)})"
            )
        columns_sql = ", ".join(
            f"{quote_identifier(name)} {data_type}"
            for name, data_type in columns.items()
        )
        properties = {
            "layer": layer,
            "folder": fingerprint(table.folder.path),
            "definition": fingerprint(columns_sql, storage_sql, comment),
        }
        if self.spark.catalog.tableExists(table.name):
            existing_properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect()
            )
            if properties.items() <= existing_properties.items():
                return existing_properties
            if existing_properties.get("folder") != properties["folder"]:
                raise ValueError(f"{table.name} exists, but not in {table.folder.path}")
            # The table is external, so this only removes its outdated entry from the catalog.
            self.spark.sql(f"DROP TABLE {table.name}")
        properties_sql = ", ".join(
            f"{quote_literal(key)} = {quote_literal(value)}"
            for key, value in properties.items()
        )
        location.make_folder()
        self.spark.sql(
            f"CREATE TABLE {table.name} ({columns_sql}) USING parquet {storage_sql} "
            f"LOCATION {quote_literal(location.path)} COMMENT {quote_literal(comment)} "
            f"TBLPROPERTIES ({properties_sql})"
        )
        return {}
