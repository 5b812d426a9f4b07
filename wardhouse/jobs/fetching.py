"""Jobs that ingest from the paginated API and maintain its audit log."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardhouse import workflow
from wardhouse.jobs.defaults import (
    FIRST_DAY,
    DEFAULT_FETCH_RUN,
    open_database,
    open_warehouse,
)
from wardhouse.plans import audit
from wardhouse.resources import RESOURCE_TYPES
from wardhouse.scratch import materialize
from wardhouse.sources import paging
from wardhouse.sources.datasets import Dataset, open_dataset
from wardhouse.sources.live_api import LiveApi
from wardhouse.sources.recorded_api import RecordedApi
from wardhouse.workflow import FetchRun


def fetch_plan(
    spark: SparkSession, data_dir: str, run: FetchRun = DEFAULT_FETCH_RUN
) -> DataFrame:
    """List the initial request of each pagination chain in a run."""
    return run.plan(open_dataset(spark, data_dir).endpoints())


def api_ingest(
    spark: SparkSession,
    data_dir: str,
    run: FetchRun = DEFAULT_FETCH_RUN,
    root: str | None = None,
) -> DataFrame:
    """Ingest from the recorded API, log the run and return a summary of the landed pages."""
    dataset = open_dataset(spark, data_dir)
    api = RecordedApi(dataset.responses())
    plan_df = run.plan(dataset.endpoints())
    return paging.summarize_landed_pages(
        workflow.ingest(open_warehouse(spark, root), api, plan_df, run)
    )


def live_api_fetch(
    spark: SparkSession,
    data_dir: str,
    run: FetchRun | None = None,
    api: LiveApi | None = None,
    root: str | None = None,
) -> DataFrame:
    """Ingest all of today's pages over HTTP, log the run and return each chain's outcome."""
    run = run or FetchRun()
    plan_df = run.plan(open_dataset(spark, data_dir).endpoints())
    pages_df = workflow.ingest(
        open_warehouse(spark, root), api or LiveApi(), plan_df, run
    )
    return paging.summarize_chains(pages_df)


def pagination_chain_outcomes(
    spark: SparkSession, data_dir: str, run: FetchRun = DEFAULT_FETCH_RUN
) -> DataFrame:
    """Report each pagination chain's outcome, and its resume point if it failed or was capped."""
    return paging.summarize_chains(
        _fetch_recorded_pages(open_dataset(spark, data_dir), run)
    )


def resumed_chain_pages(
    spark: SparkSession, data_dir: str, run: FetchRun = DEFAULT_FETCH_RUN
) -> DataFrame:
    """Resume a run's incomplete pagination chains and list the additional pages fetched."""
    dataset = open_dataset(spark, data_dir)
    api = RecordedApi(dataset.responses())
    pages_df = materialize(
        api.fetch(run.plan(dataset.endpoints()), run.max_pages), "pages"
    )
    return paging.summarize_landed_pages(paging.resume_chains(api, pages_df))


def bundle_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all recorded responses into one row per resource."""
    return paging.bundle_entries(open_dataset(spark, data_dir).responses())


def audit_log_append(
    spark: SparkSession,
    data_dir: str,
    run: FetchRun = DEFAULT_FETCH_RUN,
    root: str | None = None,
) -> DataFrame:
    """Append a run's outcome to the audit log table and return the full log."""
    dataset = open_dataset(spark, data_dir)
    database = open_database(spark, root)
    audit_table = workflow.audit_log(database, earlier=dataset.audit_log())
    workflow.log_run(database, _fetch_recorded_pages(dataset, run), run)
    return audit_table.read()


def audit_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_FETCH_RUN.started
) -> DataFrame:
    """Report per resource whether a fetch succeeded in the last day, and the failure count."""
    return audit.freshness(
        open_dataset(spark, data_dir).audit_log(), RESOURCE_TYPES, as_of
    )


def backfill_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = DEFAULT_FETCH_RUN.day - timedelta(days=2),
) -> DataFrame:
    """List the requests needed to backfill days missed because of outages or failed runs."""
    dataset = open_dataset(spark, data_dir)
    return audit.backfill_plan(
        dataset.endpoints(), dataset.audit_log(), RESOURCE_TYPES, first_day, last_day
    )


def _fetch_recorded_pages(dataset: Dataset, run: FetchRun) -> DataFrame:
    return RecordedApi(dataset.responses()).fetch(
        run.plan(dataset.endpoints()), run.max_pages
    )
