"""Run the warehouse pipeline or an individual job from the command line."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse import workflow
from wardhouse.jobs.catalog import JOBS
from wardhouse.operators.rows import values_to_df
from wardhouse.plans import audit
from wardhouse.resources import RESOURCE_TYPES, Fallback
from wardhouse.scratch import scratch_scope
from wardhouse.session import build_session
from wardhouse.sources.http_chains import HttpClient
from wardhouse.sources.live_api import LiveApi
from wardhouse.sources.paging import (
    CAPPED,
    CHAIN_KEYS,
    LOOKBACK_DAYS,
    get_unfinished_chains,
)
from wardhouse.sources.tables import Database
from wardhouse.warehouse import Warehouse
from wardhouse.workflow import FetchRun

# Exit code for a completed run in which some pagination chains failed or hit the page limit.
EXIT_FETCH_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    with scratch_scope():
        return options.command(options) or 0


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on a warehouse or an extract. as_of defaults to the current time."""
    job = JOBS[options.job]
    signature = inspect.signature(job)
    defaults = (
        [f"as_of={datetime.now(UTC).isoformat()}"]
        if "as_of" in signature.parameters
        else []
    )
    job_kwargs = dict(
        _parse_job_argument(signature, setting) for setting in [*defaults, *options.set]
    )
    result_df = job(build_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _fetch(options: argparse.Namespace) -> int:
    """Fetch the lookback window from each site into the landing zone and log the run."""
    warehouse = _build_warehouse(options)
    run = _build_fetch_run(options)
    pages_df = workflow.ingest(
        warehouse, _api(options), run.plan(_create_sites_df(options)), run
    )
    return _report_failures(pages_df)


def _backfill(options: argparse.Namespace) -> int:
    """Backfill days from --since with no successful run and resume chains at the page limit."""
    warehouse = _build_warehouse(options)
    run = _build_fetch_run(options)
    plan_df = audit.backfill_plan(
        _create_sites_df(options),
        workflow.audit_log(warehouse.database).read(),
        run.resource_types,
        options.since,
        run.day - timedelta(days=run.lookback_days - 1),
        run.lookback_days,
    )
    failed_df = workflow.failed_chains_table(warehouse.database).read()
    capped_df = failed_df.filter(
        (failed_df.error == CAPPED) & (failed_df.fetch_date >= options.since)
    )
    requested_df = capped_df.filter(capped_df.resource_type.isin(*run.resource_types))
    resume_urls_df = requested_df.groupBy(*CHAIN_KEYS).agg(
        F.min_by("url", "page_no").alias("url")
    )
    plan_df = plan_df.unionByName(resume_urls_df.join(plan_df, CHAIN_KEYS, "left_anti"))
    return _report_failures(
        workflow.land_chains(warehouse, _api(options), plan_df, run)
    )


def _refresh(options: argparse.Namespace) -> None:
    """Process newly landed files through the bronze, silver and gold layers."""
    _build_warehouse(options).refresh(options.date)


def _publish(options: argparse.Namespace) -> None:
    """Publish the marts using only the existing silver tables."""
    _build_warehouse(options).publish_marts(options.date)


def _remap(options: argparse.Namespace) -> None:
    """Rebuild history tables from bronze, recovering moved fields from rescued data."""
    _build_warehouse(options).remap(
        Fallback.from_json(options.mapping.read_text()), options.date
    )


def _daily(options: argparse.Namespace) -> int:
    """Fetch new data, then refresh the warehouse."""
    exit_code = _fetch(options)
    _refresh(options)
    return exit_code


def _status(options: argparse.Namespace) -> None:
    """Show whether each resource was fetched successfully in the last day."""
    audit_df = workflow.audit_log(
        Database(build_session(), options.root, options.database)
    ).read()
    audit.freshness(audit_df, RESOURCE_TYPES, datetime.now(UTC)).show(truncate=False)


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        Database(build_session(), options.root, options.database),
        options.source_url,
        infer_schemas=options.infer_schemas,
        measure_files=options.measure_files,
        max_files_per_batch=options.max_files_per_batch,
    )


def _build_fetch_run(options: argparse.Namespace) -> FetchRun:
    return FetchRun(
        run_date=options.date,
        resource_types=options.resource or RESOURCE_TYPES,
        lookback_days=options.lookback_days,
        max_pages=options.max_pages,
        catalog=options.database or FetchRun.catalog,
    )


def _create_sites_df(options: argparse.Namespace) -> DataFrame:
    return values_to_df(
        build_session(), "base_url", options.site or [options.source_url]
    )


def _api(options: argparse.Namespace) -> LiveApi:
    headers = json.loads(options.headers.read_text()) if options.headers else {}
    return LiveApi(HttpClient(headers, options.timeout), options.connections)


def _report_failures(pages_df: DataFrame) -> int:
    failed_count = get_unfinished_chains(pages_df).count()
    if failed_count:
        print(
            f"{failed_count} chains failed or were capped; the table failed_chains tells where and why."
        )
    return EXIT_FETCH_FAILED if failed_count else 0


def _parse_job_argument(
    signature: inspect.Signature, setting: str
) -> tuple[str, object]:
    """Parse ``name=value``, inferring the value's type from the parameter's default."""
    name, _, text = setting.partition("=")
    _spark, _data_dir, *configurable_params = signature.parameters
    if name not in configurable_params:
        raise SystemExit(
            f"This job takes: {', '.join(configurable_params) or 'nothing'}"
        )
    match signature.parameters[name].default:
        case datetime():
            return name, _parse_timestamp(text)
        case date():
            return name, _parse_timestamp(text).date()
        case FetchRun() | None if name == "run":
            return name, FetchRun(started=_parse_timestamp(text))
        case (Fallback(), *_):
            return name, Fallback.from_json(text)
        case tuple():
            return name, tuple(text.split(","))
    return name, text


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    storage_parser = argparse.ArgumentParser(add_help=False)
    storage_parser.add_argument("--root", required=True, help="folder of the warehouse")
    storage_parser.add_argument(
        "--database", help="name of the warehouse in Spark's catalog"
    )

    load_parser = argparse.ArgumentParser(add_help=False, parents=[storage_parser])
    load_parser.add_argument(
        "--source-url", required=True, help="base URL of the server"
    )
    load_parser.add_argument(
        "--date", type=date.fromisoformat, help="day of the run; default today"
    )
    load_parser.add_argument(
        "--infer-schemas", action="store_true", help="type further members too"
    )
    load_parser.add_argument(
        "--measure-files", action="store_true", help="keep figures per raw file"
    )
    load_parser.add_argument("--max-files-per-batch", type=int)

    fetch_parser = argparse.ArgumentParser(add_help=False, parents=[load_parser])
    fetch_parser.add_argument(
        "--site", action="append", help="base URL to ask; default --source-url"
    )
    fetch_parser.add_argument("--resource", action="append", choices=RESOURCE_TYPES)
    fetch_parser.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    fetch_parser.add_argument(
        "--max-pages", type=int, help="pages per chain; default all"
    )
    fetch_parser.add_argument(
        "--headers", type=Path, help="JSON file of request headers"
    )
    fetch_parser.add_argument(
        "--timeout", type=float, default=30, help="seconds to wait for data"
    )
    fetch_parser.add_argument(
        "--connections", type=int, help="requests in flight at most"
    )

    parser = argparse.ArgumentParser(prog="wardhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=list(parents), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("daily", _daily, fetch_parser)
    add_command("fetch", _fetch, fetch_parser)
    add_command("refresh", _refresh, load_parser)
    add_command("publish", _publish, load_parser)
    remap_parser = add_command("remap", _remap, load_parser)
    remap_parser.add_argument(
        "--mapping",
        required=True,
        type=Path,
        help="JSON list of [resource, column, rescued path]",
    )
    backfill_parser = add_command("backfill", _backfill, fetch_parser)
    backfill_parser.add_argument("--since", required=True, type=date.fromisoformat)
    add_command("status", _status, storage_parser)
    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--data", required=True, help="folder of the warehouse or extract"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: show some"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    return parser
