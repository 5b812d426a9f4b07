"""Landing zone for raw pages, stored as text under ``<Resource>/date=<day>/``, one per line.

Files are never overwritten, because the streaming file source reads each path once and would miss
a re-fetched day. External tools may also write files here.

Restoring an archive file by file would create millions of small files, so ``restore`` packs them
into gzip files in which each line wraps one original file's content, ID and landing timestamp.
All date partitions of a restore are written under ``<Resource>/restored=<name>/``, which is
published atomically.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.concurrency import run_concurrently
from wardhouse.sources.files import Location, ManagedFolder, append_writer
from wardhouse.sources.paging import page_records

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILES_PER_PACK = 10_000
# Gzip is not splittable, so each packed file must stay small enough for a single task.
_PACK_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": str(_FILES_PER_PACK)}
_PACKED_FIELD = "packed_file"
_PACKED_SCHEMA = (
    f"{_PACKED_FIELD} struct<file_id: bigint, landed_micros: bigint, content: string>"
)


@dataclass(frozen=True)
class LandingZone:
    """Reads and writes raw pages under ``root``."""

    root: Location

    def __post_init__(self) -> None:
        # By default, Spark lists files with one task per directory, three times per batch.
        spark = self.root.spark
        if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
            spark.conf.set(
                _LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism
            )

    def land(self, pages_df: DataFrame, resource_types: Sequence[str]) -> None:
        """Write the resources of each non-empty page as one JSON array.

        Fetches of more than ``_FILES_PER_PACK`` pages are gzipped, with the same line format.
        """
        line = F.concat(F.lit("["), F.array_join(page_records(), ","), F.lit("]"))
        lines_df = pages_df.filter("entries IS NOT NULL").select(
            "resource_type",
            F.col("fetch_date").alias("date"),
            F.col("base_url").alias("share"),
            line.alias("line"),
        )
        options = _PACK_OPTIONS if pages_df.count() > _FILES_PER_PACK else {}
        run_concurrently(
            self.root.spark,
            lambda name: self._write(lines_df, name, self._folder(name), **options),
            resource_types,
        )

    def restore(
        self, archive_df: DataFrame, resource_types: Sequence[str], name: str
    ) -> None:
        """Restore archived raw files, one per row, to their partitions. Idempotent per ``name``."""
        packed = F.struct(
            "file_id", F.unix_micros("landed_at").alias("landed_micros"), "content"
        )
        lines_df = archive_df.select(
            "resource_type",
            F.col("folder_date").alias("date"),
            F.expr(f"file_id DIV {_FILES_PER_PACK}").alias("share"),
            F.to_json(F.struct(packed.alias(_PACKED_FIELD))).alias("line"),
        )

        def restore_resource(resource_type: str) -> None:
            target_dir = Location(
                self.root.spark, f"{self._folder(resource_type)}/restored={name}"
            )
            if target_dir.exists():
                return
            staging_dir = ManagedFolder(self.root / "_restoring", resource_type)
            try:
                self._write(lines_df, resource_type, staging_dir.path, **_PACK_OPTIONS)
                staging_dir.rename_to(target_dir)
            finally:
                staging_dir.discard()

        run_concurrently(self.root.spark, restore_resource, resource_types)

    def is_empty(self, resource_type: str) -> bool:
        """Return True if no files have landed for the resource type."""
        patterns = ("date=*/[!_.]*", "restored=*/date=*/[!_.]*")
        return not any(map((self.root / resource_type).has_match, patterns))

    def empty_files(self, resource_type: str) -> list[str]:
        """Return the paths of the resource type's zero-byte files, which contain no pages."""
        return Location(self.root.spark, self._folder(resource_type)).empty_files()

    def read(self, resource_type: str) -> DataFrame:
        """Read all pages with their ``content``, partition ``date`` and ``source_file``.

        ``file_id`` and ``landed_at`` are populated for restored files and null otherwise.
        """
        reader = self.root.spark.read.option("recursiveFileLookup", True)
        return _parse_pages(reader.text(self._folder(resource_type)))

    def read_stream(
        self, resource_type: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return a streaming version of ``read`` that processes each file once."""
        reader = self.root.spark.readStream.options(
            recursiveFileLookup=True, **(options or {})
        )
        return _parse_pages(reader.text(self._folder(resource_type)))

    def _folder(self, resource_type: str) -> str:
        folder = self.root / resource_type
        folder.make_folder()
        return folder.path

    def _write(
        self, lines_df: DataFrame, resource_type: str, folder: str, **options: str
    ) -> None:
        """Write few files per date partition while spreading large partitions across tasks."""
        resource_df = lines_df.filter(F.col("resource_type") == resource_type)
        num_partitions = max(
            resource_df.rdd.getNumPartitions(),
            self.root.spark.sparkContext.defaultParallelism,
        )
        repartitioned_df = resource_df.repartition(num_partitions, "date", "share")
        append_writer(repartitioned_df.select("date", "line")).options(
            **options
        ).partitionBy("date").text(folder)


def _parse_pages(lines_df: DataFrame) -> DataFrame:
    line = F.col("value")
    path = F.col("_metadata.file_path")
    packed = F.from_json(
        F.when(line.startswith(f'{{"{_PACKED_FIELD}":'), line), _PACKED_SCHEMA
    )
    return lines_df.select(
        "value", path.alias("source_file"), packed.alias("wrapper")
    ).select(
        F.coalesce(f"wrapper.{_PACKED_FIELD}.content", line).alias("content"),
        F.regexp_extract("source_file", r".*/date=([^/]+)/", 1)
        .try_cast("date")
        .alias("date"),
        "source_file",
        f"wrapper.{_PACKED_FIELD}.file_id",
        F.timestamp_micros(f"wrapper.{_PACKED_FIELD}.landed_micros").alias("landed_at"),
    )
