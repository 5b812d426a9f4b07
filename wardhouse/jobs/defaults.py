"""Default reporting period and storage location for jobs."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from wardhouse.scratch import scratch_folder
from wardhouse.sources.paging import MAX_PAGES
from wardhouse.sources.tables import Database
from wardhouse.warehouse import Warehouse
from wardhouse.workflow import FetchRun

SOURCE_URL = "https://records.example/r4"

FIRST_DAY = date(2024, 7, 1)
DEFAULT_FETCH_RUN = FetchRun(
    started=datetime(2025, 6, 30, 6, tzinfo=UTC), max_pages=MAX_PAGES
)
# Loads before this timestamp count as already processed when comparing old and new states.
PREVIOUS_REFRESH = datetime(2025, 6, 1, tzinfo=UTC)
SNAPSHOT_TIME = datetime(2025, 2, 15, tzinfo=UTC)
# Models train on data available before this timestamp and score later data.
MODEL_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def open_database(spark: SparkSession, root: str | None) -> Database:
    """Open the database at ``root``, defaulting to a new scratch directory."""
    return Database(spark, root or scratch_folder(spark, "warehouse"))


def open_warehouse(spark: SparkSession, root: str | None, **options: bool) -> Warehouse:
    """Open the warehouse at ``root``, defaulting to a new scratch directory."""
    return Warehouse(open_database(spark, root), SOURCE_URL, **options)
