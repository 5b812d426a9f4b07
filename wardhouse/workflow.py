"""Daily pipeline: fetch API pages, write them to landing, log the run and refresh the warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.plans.audit import AUDIT_SCHEMA, audit_rows
from wardhouse.resources import RESOURCE_TYPES
from wardhouse.scratch import materialize_result, scratch_scope
from wardhouse.sources.files import PARQUET_CODEC
from wardhouse.sources.paging import (
    LOOKBACK_DAYS,
    PagedApi,
    build_fetch_plan,
    get_unfinished_chains,
)
from wardhouse.sources.tables import Database, StoredTable, Table
from wardhouse.warehouse import Warehouse

_FAILURE_SCHEMA = (
    "run_timestamp timestamp, base_url string, resource_type string, fetch_date date, "
    "page_no int, url string, error string"
)


@dataclass(frozen=True)
class FetchRun:
    """Configuration for one ingestion run. ``run_date`` defaults to the UTC date of ``started``.

    Each pagination chain is fetched to its last page unless limited by ``max_pages``.
    """

    started: datetime = field(default_factory=lambda: datetime.now(UTC))
    run_date: date | None = None
    resource_types: Sequence[str] = RESOURCE_TYPES
    lookback_days: int = LOOKBACK_DAYS
    max_pages: int | None = None
    catalog: str = "clinical_catalog"

    @property
    def day(self) -> date:
        """The inclusive end date of the lookback window."""
        return self.run_date or self.started.astimezone(UTC).date()

    def plan(self, endpoints_df: DataFrame) -> DataFrame:
        """Build this run's fetch plan for the sites in ``endpoints_df``."""
        return build_fetch_plan(
            endpoints_df, self.resource_types, self.day, self.lookback_days
        )


def run_daily_pipeline(
    warehouse: Warehouse,
    api: PagedApi,
    endpoints_df: DataFrame,
    run: FetchRun,
    load_time: Column | None = None,
) -> dict[str, StoredTable]:
    """Ingest from the API, then refresh every layer. Return the refreshed tables by name."""
    with scratch_scope():
        ingest(warehouse, api, run.plan(endpoints_df), run)
        return warehouse.refresh(run.day, load_time)


def ingest(
    warehouse: Warehouse, api: PagedApi, plan_df: DataFrame, run: FetchRun
) -> DataFrame:
    """Fetch the planned pages into the landing zone, log the run and return all request results.

    The audit log is written last so that it never reports files that have not been written.
    """
    pages_df = land_chains(warehouse, api, plan_df, run)
    log_run(warehouse.database, pages_df, run)
    return pages_df


def land_chains(
    warehouse: Warehouse, api: PagedApi, plan_df: DataFrame, run: FetchRun
) -> DataFrame:
    """Fetch the planned pages into the landing zone, log failures and return all request results.

    A failed request stops only its own pagination chain, and earlier pages are still written.
    A chain truncated by ``max_pages`` is also recorded in ``failed_chains``.
    """
    pages_df = materialize_result(
        lambda: api.fetch(plan_df, run.max_pages), "pages", PARQUET_CODEC
    )
    warehouse.landing.land(pages_df, run.resource_types)
    unfinished_df = get_unfinished_chains(pages_df).withColumn(
        "run_timestamp", F.lit(run.started)
    )
    failed_chains_table(warehouse.database).append(unfinished_df)
    return pages_df


def log_run(database: Database, pages_df: DataFrame, run: FetchRun) -> None:
    """Append one row per resource type in ``run`` to the audit log."""
    audit_log(database).append(
        audit_rows(pages_df, run.resource_types, run.started, run.catalog)
    )


def audit_log(database: Database, earlier: DataFrame | None = None) -> Table:
    """Return the audit log table. If empty, seed it with any historical rows in ``earlier``."""
    schema = StructType.fromDDL(AUDIT_SCHEMA)
    table = database.table(
        "audit_log", schema, "The outcome of each fetch, per resource", "ops"
    )
    if earlier is not None and table.is_empty():
        table.append(earlier)
    return table


def failed_chains_table(database: Database) -> Table:
    """Return the table of where and why pagination failed or hit the page limit, across all runs."""
    schema = StructType.fromDDL(_FAILURE_SCHEMA)
    return database.table(
        "failed_chains", schema, "Where each failed or capped chain would go on", "ops"
    )
