"""Tables updated with blue-green writes: write to an idle directory, then switch to it.

Each partition has two directories, ``side=a`` and ``side=b``. One is live, and writes go to the
idle one. Only after a write succeeds is the manifest updated with the new live sides, followed by
the catalog. Data is therefore written once, readers see the previous version during the write, and
a failed write needs no rollback.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.sql_text import quote_literal
from wardhouse.functions.times import utc_date
from wardhouse.operators.joins import (
    fits_broadcast,
    hint_hash_join,
    split_by_bloom_filter,
)
from wardhouse.scratch import cached
from wardhouse.sources.files import TABLE_OPTIONS, Location

PERIOD = "stored_period"
# Session config that overrides each table's partition period: "day", "week", "month" or "year".
PARTITION_PERIOD_CONF = "spark.wardhouse.partitionPeriod"
CONTENT_PROPERTY = "content"
# Partitions whose combined size is below this threshold are compacted into one file each.
SMALL_PARTITION_BYTES = 32 << 20
_ADDED_ROWS_PER_TASK = 250_000
_WHOLE_TABLE = ""


def partition_period(
    spark: SparkSession, instant: Column | str, default: str
) -> Column:
    """Return the partition value for a timestamp: the first UTC date of its period."""
    granularity = spark.conf.get(PARTITION_PERIOD_CONF, default)
    day = utc_date(instant)
    if granularity not in ("day", "week", "month", "year"):
        raise ValueError(f"{PARTITION_PERIOD_CONF} must be day, week, month or year")
    period_start = day if granularity == "day" else F.trunc(day, granularity)
    return F.coalesce(period_start.cast("string"), F.lit("undated"))


@dataclass(frozen=True)
class Content:
    """Tracks each partition's live side. ``note`` is writer metadata committed with the data."""

    number: int = 0
    token: str = ""
    sides: Mapping[str, str] = field(default_factory=dict)
    note: str = ""

    def idle_side(self, partition: str) -> str:
        return "b" if self.sides.get(partition) == "a" else "a"


@dataclass(frozen=True, eq=False)
class SwitchedTable:
    """A table with blue-green writes. Create instances with ``Database.switched_table``.

    ``period`` is the partition expression, if any. Each partition's files are sorted by ``order``
    to cluster similar values.
    """

    name: str
    folder: Location
    period: Column | None
    order: Sequence[str] = ()

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the live rows, optionally pruning partitions with a predicate on ``PERIOD``."""
        df = self.spark.table(self.name)
        return (df if partition_filter is None else df.filter(partition_filter)).drop(
            PERIOD
        )

    def content(self) -> Content:
        """Return the latest manifest. Two files alternate, so a crash corrupts only the older."""
        manifests = [Content()]
        for file in filter(Location.exists, map(self._content_file, (0, 1))):
            try:
                manifests.append(Content(**json.loads(file.read_text())))
            except json.JSONDecodeError:
                continue
        return max(manifests, key=lambda manifest: manifest.number)

    def is_empty(self) -> bool:
        """Return True if the table has no live partitions."""
        return not self.content().sides

    def replace(self, rows: DataFrame, note: str = "", gather: bool = True) -> None:
        """Overwrite the entire table with ``rows``.

        ``gather=False`` skips the shuffle, so each task writes a file per partition it holds.
        """
        before = self.content()
        if self.period is None:
            self.write_idle(rows, before)
            written = [_WHOLE_TABLE]
        else:
            output_df = rows.withColumn(PERIOD, self.period)
            written = self._write_partitions(
                _rebalance(output_df) if gather else output_df, before
            )
        self._switch(before, written, before.sides, note)

    def revise(
        self,
        select_rows: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ) -> None:
        """Replace the existing rows chosen by ``select_rows`` with their ``transform`` output.

        ``keys`` uniquely identify a row. The full table scan reads only the columns that
        ``select_rows`` uses. Only partitions with changed rows are rewritten, and their unchanged
        rows are copied without a shuffle unless the partitions are small.
        """
        before = self.content()
        if not before.sides:
            self.replace(transform(self.read().limit(0)), before.note)
            return
        matched_partitions = (
            select_rows(self.spark.table(self.name)).select(PERIOD).distinct().collect()
        )
        with (
            cached(
                select_rows(self._stored([row[0] for row in matched_partitions]))
            ) as old_df,
            cached(
                self._differences(old_df, transform(old_df.drop(PERIOD)), keys)
            ) as diff_df,
        ):
            periods = F.array_union(
                F.collect_set(f"old.{PERIOD}"), F.collect_set(f"new.{PERIOD}")
            )
            size_aggs = F.count("*"), F.sum(F.length(F.to_json("key")))
            changed_partitions, change_count, key_bytes = diff_df.agg(
                periods, *size_aggs
            ).first()
            if not changed_partitions:
                return
            changed_keys_df = hint_hash_join(
                diff_df.select(F.col("key").alias("_key")), key_bytes
            )
            existing_df = self._stored(changed_partitions)
            key_match = F.struct(*keys) == F.col("_key")
            upserts_df = diff_df.filter("new IS NOT NULL").select("new.*")
            coalesced_df = upserts_df.coalesce(
                math.ceil(change_count / _ADDED_ROWS_PER_TASK)
            )
            if self._are_small(before, changed_partitions):
                merged_df = _rebalance(
                    existing_df.join(changed_keys_df, key_match, "anti").unionByName(
                        upserts_df
                    )
                )
            elif fits_broadcast(key_bytes):
                merged_df = existing_df.join(
                    changed_keys_df, key_match, "anti"
                ).unionByName(coalesced_df)
            else:
                candidates_df, unmatched_df = split_by_bloom_filter(
                    existing_df, diff_df.select("key.*"), keys
                )
                false_positives_df = candidates_df.join(
                    changed_keys_df, key_match, "anti"
                )
                merged_df = (
                    _rebalance(false_positives_df)
                    .unionByName(unmatched_df)
                    .unionByName(coalesced_df)
                )
            written = self._write_partitions(merged_df, before, changed_partitions)
        self._switch(before, written, changed_partitions, before.note)

    def write_idle(self, rows: DataFrame, manifest: Content) -> None:
        """Write ``rows``, overwriting the idle side of each partition they belong to."""
        rows = rows.to(self.spark.table(self.name).schema)
        if self.period is None:
            path = self._path(_WHOLE_TABLE, manifest.idle_side(_WHOLE_TABLE))
            rows.write.options(**TABLE_OPTIONS).parquet(path, "overwrite")
            return
        live_on_a = [name for name in manifest.sides if manifest.idle_side(name) == "b"]
        # An empty list would constant-fold the side column, making the writer drop the sort order.
        writes_to_b = F.col(PERIOD).isin(live_on_a or [_WHOLE_TABLE])
        output_df = rows.withColumn("side", F.when(writes_to_b, "b").otherwise("a"))
        writer = output_df.sortWithinPartitions("side", PERIOD, *self.order).write
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("side", PERIOD)
        writer.options(**TABLE_OPTIONS).parquet(self.folder.path, "overwrite")

    def show_in_catalog(
        self, manifest: Content, catalog_sides: Mapping[str, str] | None = None
    ) -> None:
        """Sync the catalog to ``manifest``. ``catalog_sides`` is its current state, if known."""
        alter = f"ALTER TABLE {self.name}"
        if self.period is None:
            path = self._path(_WHOLE_TABLE, manifest.sides[_WHOLE_TABLE])
            self.spark.sql(f"{alter} SET LOCATION {quote_literal(path)}")
        else:
            if catalog_sides is None:
                partition_rows = self.spark.sql(
                    f"SHOW PARTITIONS {self.name}"
                ).collect()
                catalog_sides = {
                    row[0].partition("=")[2]: "unknown" for row in partition_rows
                }
            drop_specs = [
                _partition_spec(name)
                for name, _ in catalog_sides.items() - manifest.sides.items()
            ]
            add_specs = [
                f"{_partition_spec(name)} LOCATION {quote_literal(self._path(name, side))}"
                for name, side in manifest.sides.items() - catalog_sides.items()
            ]
            if drop_specs:
                self.spark.sql(f"{alter} DROP IF EXISTS {', '.join(drop_specs)}")
            if add_specs:
                self.spark.sql(f"{alter} ADD {' '.join(add_specs)}")
        self.spark.sql(
            f"{alter} SET TBLPROPERTIES ({quote_literal(CONTENT_PROPERTY)} = {quote_literal(manifest.token)})"
        )
        self.spark.catalog.refreshTable(self.name)

    def _write_partitions(
        self,
        rows: DataFrame,
        manifest: Content,
        partitions: Collection[str] | None = None,
    ) -> list[str]:
        """Write to the idle sides and return the partitions that received rows."""
        stale_files = self._idle_files(manifest, partitions)
        self.write_idle(rows, manifest)
        return [
            name
            for name, _ in self._idle_files(manifest, partitions).items()
            - stale_files.items()
        ]

    def _are_small(self, manifest: Content, partitions: Collection[str]) -> bool:
        paths = (
            self._path(name, manifest.sides[name])
            for name in manifest.sides.keys() & partitions
        )
        return (
            sum(Location(self.spark, path).size() for path in paths)
            < SMALL_PARTITION_BYTES
        )

    def _switch(
        self,
        before: Content,
        written: Collection[str],
        replaced: Collection[str],
        note: str,
    ) -> None:
        """Commit a new manifest, dropping empty partitions (``replaced`` but not ``written``)."""
        sides = {
            name: side for name, side in before.sides.items() if name not in replaced
        }
        sides |= {name: before.idle_side(name) for name in written}
        after = Content(before.number + 1, uuid.uuid4().hex, sides, note)
        self._content_file(after.number % 2).write_text(json.dumps(asdict(after)))
        self.show_in_catalog(after, before.sides)

    def _differences(
        self, old: DataFrame, new: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return ``key``, ``old`` and ``new`` structs for each inserted, updated or deleted row."""
        new = new.withColumn(PERIOD, self.period).to(old.schema)
        key = F.struct(*keys).alias("key")
        row = F.struct("*")
        joined_df = old.select(key, row.alias("old")).join(
            new.select(key, row.alias("new")), "key", "full"
        )
        return joined_df.filter("old IS DISTINCT FROM new")

    def _stored(self, partitions: Sequence[str]) -> DataFrame:
        return self.spark.table(self.name).filter(F.col(PERIOD).isin(partitions))

    def _idle_files(
        self, manifest: Content, partitions: Collection[str] | None = None
    ) -> dict[str, str]:
        """Return one file name from each partition's idle side. File names are unique per write."""
        file_names = {}
        for side in "ab":
            for folder in (self.folder / f"side={side}").names():
                name = folder.partition("=")[2]
                if manifest.idle_side(name) == side and (
                    partitions is None or name in partitions
                ):
                    file_names[name] = self.folder.any_name(f"side={side}/{folder}")
        return file_names

    def _path(self, partition: str, side: str) -> str:
        return f"{self.folder.path}/side={side}" + (
            f"/{PERIOD}={partition}" if partition else ""
        )

    def _content_file(self, slot: int) -> Location:
        return self.folder / f"_LIVE_{slot}"


def _rebalance(rows: DataFrame) -> DataFrame:
    """Rebalance so that small partitions get one file each and large ones are split."""
    return rows.hint("rebalance", PERIOD)


def _partition_spec(partition: str) -> str:
    return f"PARTITION ({PERIOD} = {quote_literal(partition)})"
