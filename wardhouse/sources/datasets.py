"""Input datasets for jobs: an extract of Parquet tables, or a warehouse root directory."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wardhouse.operators.history import deduplicate_versions, latest_versions
from wardhouse.operators.skew import repartition_if_small
from wardhouse.resources import RESOURCES, Resource
from wardhouse.sources.files import Location
from wardhouse.sources.switched import SwitchedTable
from wardhouse.sources.tables import Database
from wardhouse.streaming.silver import history_table, read_current_rows

_LOAD_FIELDS = [
    StructField("date", DateType()),
    StructField("_rescued_data", StringType()),
    StructField("extraction_timestamp", TimestampType()),
    StructField("api_url_or_params", StringType()),
]
TABLE_SCHEMAS = {
    "api_endpoints": "base_url string, site_name string",
    "api_responses": "url string, http_status int, body string",
    "landed_pages": (
        "file_id bigint, base_url string, resource_type string, folder_date date, page_no int, "
        "landed_at timestamp, content string"
    ),
    "audit_log": (
        "run_timestamp timestamp, pipeline_step string, target_catalog string, status string, "
        "objects_processed string"
    ),
    "unit_conversions": (
        "conversion_id bigint, observation_name string, unit string, standard_unit string, "
        "factor double, value_offset double"
    ),
}


def records_schema(resource: Resource) -> StructType:
    """Return the schema of a resource's ``<resource>_records`` table."""
    return StructType([*resource.schema, *_LOAD_FIELDS])


def open_dataset(spark: SparkSession, folder: str) -> "Dataset":
    """Open ``folder`` as an extract or a warehouse, depending on its layout."""
    is_warehouse = Location(spark, f"{folder}/{RESOURCES[0].bronze_table}").exists()
    return (WarehouseDataset if is_warehouse else Dataset)(spark, folder)


@dataclass(frozen=True)
class Dataset:
    """An extract with a ``<folder>/<table>.parquet`` file or directory for each pipeline stage."""

    spark: SparkSession
    folder: str

    def endpoints(self) -> DataFrame:
        """Read the API endpoints, with one ``base_url`` per site."""
        return self._table("api_endpoints")

    def responses(self) -> DataFrame:
        """Read the recorded API response for each URL."""
        return repartition_if_small(self._table("api_responses"))

    def landed_pages(self) -> DataFrame:
        """Read the archive of raw files pending ingestion, with one row per file."""
        return self._table("landed_pages")

    def audit_log(self) -> DataFrame:
        """Read the audit log, with one row per resource and past fetch run."""
        return self._table("audit_log")

    def unit_conversions(self) -> DataFrame:
        """Read the rules for converting measurements to their standard units."""
        return self._table("unit_conversions")

    def records(self, resource: Resource) -> DataFrame:
        """Read a resource's bronze rows, one per delivery of a record."""
        reader = self.spark.read.schema(records_schema(resource))
        return reader.parquet(self._records_path(resource))

    def all_records(self) -> dict[Resource, DataFrame]:
        """Read the bronze rows of every resource."""
        return {resource: self.records(resource) for resource in RESOURCES}

    def record_stream(self, resource: Resource) -> DataFrame:
        """Read bronze rows as a stream that processes each file once."""
        path = self._records_path(resource)
        if Location(self.spark, path).is_file():
            # The file stream source rejects a single-file path but accepts a glob that matches it.
            path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path[:-1]) + f"[{path[-1]}]"
        return self.spark.readStream.schema(records_schema(resource)).parquet(path)

    def changes(self, resource: Resource, through: str | None = None) -> DataFrame:
        """Return all bronze rows, flattened up to and including the column ``through``."""
        return resource.flatten(self.records(resource), through)

    def versions(self, resource: Resource, through: str | None = None) -> DataFrame:
        """Return all record versions, deduplicated."""
        return deduplicate_versions(
            self.changes(resource, through), resource.versioning
        )

    def current(self, resource: Resource, through: str | None = None) -> DataFrame:
        """Return the latest version of each record."""
        return latest_versions(self.changes(resource, through), resource.versioning)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _records_path(self, resource: Resource) -> str:
        return self._path(f"{resource.slug}_records")


class WarehouseDataset(Dataset):
    """A read-only view of a warehouse. It has no recorded responses or landed page archive.

    Versions and current records are read from the history tables, so they require only a scan.
    """

    def versions(self, resource: Resource, through: str | None = None) -> DataFrame:
        return self._history(resource).read().select(resource.flat_schema().names)

    def current(self, resource: Resource, through: str | None = None) -> DataFrame:
        return read_current_rows(self._history(resource)).select(
            resource.flat_schema().names
        )

    def _history(self, resource: Resource) -> SwitchedTable:
        return history_table(Database(self.spark, self.folder), resource)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _records_path(self, resource: Resource) -> str:
        return self._path(resource.bronze_table)
