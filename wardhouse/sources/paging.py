"""Plan paginated API searches and parse their response bundles.

A chain is the sequence of pages for one search (one site, resource type and date). Both the live
and the recorded API return one row per request, with the columns in ``PAGE_COLUMNS``.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.json_text import (
    is_json_object,
    quote_json_string,
    restore_numbers,
    preserve_number_precision,
    get_variant_string,
)

LOOKBACK_DAYS = 3
MAX_PAGES = 50
CAPPED = "stopped at the page cap"

CHAIN_KEYS = ["base_url", "resource_type", "fetch_date"]
PAGE_COLUMNS = [*CHAIN_KEYS, "page_no", "url", "error", "entries", "next_url"]


class PagedApi(Protocol):
    """Interface for a paginated search API, backed by a live server or recorded responses."""

    def fetch(self, plan_df: DataFrame, max_pages: int | None = None) -> DataFrame:
        """Fetch each planned chain until an error, an empty page, the last page or ``max_pages``.

        A pagination loop repeats up to ``max_pages``, or fails at the first repeated URL if unset.
        """


def build_fetch_plan(
    endpoints_df: DataFrame,
    resource_types: Sequence[str],
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the first-page ``url`` per site, resource type and lookback day up to ``run_date``."""
    days = [run_date - timedelta(days=offset) for offset in range(lookback_days)]
    return plan_searches(
        endpoints_df, [(name, day) for name in resource_types for day in days]
    )


def plan_searches(
    endpoints_df: DataFrame, searches: Sequence[tuple[str, date]]
) -> DataFrame:
    """Return the first-page ``url`` for each site and (resource type, date) pair."""
    search_params = F.arrays_zip(
        F.lit([name for name, _ in searches])
        .cast("array<string>")
        .alias("resource_type"),
        F.lit([day.isoformat() for _, day in searches])
        .cast("array<date>")
        .alias("fetch_date"),
    )
    url = F.format_string(
        "%s/%s?_lastUpdated=%s",
        "base_url",
        "resource_type",
        F.col("fetch_date").cast("string"),
    )
    return endpoints_df.select("base_url", F.inline(search_params)).withColumn(
        "url", url
    )


def parse_bundles(responses_df: DataFrame) -> DataFrame:
    """Replace ``http_status`` and ``body`` with the columns parsed from them.

    ``error`` is the reason a request failed. ``entries`` holds each entry's resource as a JSON
    string, or null for an entry without one; the array is null if the request failed or the page
    is empty. ``next_url`` is the URL of the page's first ``next`` link.
    """
    status, body = F.col("http_status"), F.col("body")
    error = (
        F.when(status.isNull(), "no response")
        .when(status >= 400, F.format_string("HTTP %d", status))
        .when(~is_json_object(body), "body is no JSON object")
    )
    # Parse array elements as strings so that a type mismatch in one does not affect the others.
    valid_body = F.when(F.col("error").isNull(), preserve_number_precision(body))
    bundle = F.from_json(valid_body, "entry array<string>, link array<string>")
    resources = F.transform(
        F.transform("_bundle.entry", _resource_text), restore_numbers
    )
    next_links = F.filter(
        "_bundle.link", lambda link: F.get_json_object(link, "$.relation") == "next"
    )
    return (
        responses_df.withColumn("error", error)
        .withColumn("_bundle", bundle)
        .withColumns(
            {
                "entries": F.when(F.size("_bundle.entry") > 0, resources),
                "next_url": restore_numbers(
                    F.get_json_object(F.get(next_links, 0), "$.url")
                ),
            }
        )
        .drop("http_status", "body", "_bundle")
    )


def has_next_page() -> Column:
    """Return whether pagination continues after this page, ignoring the page limit."""
    return F.col("entries").isNotNull() & (F.col("next_url") != "")


def page_records() -> Column:
    """Return a page's resources as JSON strings, or null if the page has no entries."""
    return F.array_compact("entries")


def summarize_landed_pages(pages_df: DataFrame) -> DataFrame:
    """Return the record count and record IDs for each non-empty page."""
    ids = F.transform(page_records(), lambda record: F.get_json_object(record, "$.id"))
    return pages_df.filter("entries IS NOT NULL").select(
        *CHAIN_KEYS,
        "page_no",
        "url",
        F.size(page_records()).cast("bigint").alias("record_count"),
        F.array_join(ids, ",").alias("record_ids"),
    )


def summarize_chains(pages_df: DataFrame) -> DataFrame:
    """Return each chain's stop reason, page and record counts, and resume URL if unfinished."""
    failed = F.col("error").isNotNull()
    end_state = F.struct(
        F.when(failed, "error")
        .when(F.col("entries").isNull(), "empty_page")
        .when(has_next_page(), "page_cap")
        .otherwise("last_page")
        .alias("stop_reason"),
        F.when(failed, F.col("url"))
        .when(has_next_page(), F.col("next_url"))
        .alias("resume_url"),
    )
    return (
        pages_df.groupBy(*CHAIN_KEYS)
        .agg(
            F.max_by(end_state, "page_no").alias("ending"),
            F.count("entries").alias("pages_landed"),
            F.coalesce(F.sum(F.array_size(page_records())), F.lit(0)).alias(
                "records_landed"
            ),
        )
        .select(
            *CHAIN_KEYS,
            "ending.stop_reason",
            "pages_landed",
            "records_landed",
            "ending.resume_url",
        )
    )


def get_unfinished_chains(pages_df: DataFrame) -> DataFrame:
    """Return failed or capped chains, with the ``page_no`` and ``url`` to resume from."""
    failed = F.col("error").isNotNull()
    resume_point = F.struct(
        (F.col("page_no") + (~failed).cast("int")).alias("page_no"),
        F.when(failed, F.col("url"))
        .when(has_next_page(), F.col("next_url"))
        .alias("url"),
        F.coalesce("error", F.lit(CAPPED)).alias("error"),
    )
    resume_df = pages_df.groupBy(*CHAIN_KEYS).agg(
        F.max_by(resume_point, "page_no").alias("onward")
    )
    return resume_df.select(*CHAIN_KEYS, "onward.*").filter("url IS NOT NULL")


def resume_chains(api: PagedApi, pages_df: DataFrame) -> DataFrame:
    """Resume the failed and capped chains in ``pages_df`` with no page limit.

    Returns the additional requests, continuing the page numbering. Pages a chain has already
    fetched are excluded, so a chain that was capped because of a pagination loop adds no rows.
    """
    unfinished_df = get_unfinished_chains(pages_df)
    return (
        api.fetch(unfinished_df)
        .join(pages_df.filter("entries IS NOT NULL"), [*CHAIN_KEYS, "url"], "left_anti")
        .join(
            unfinished_df.select(*CHAIN_KEYS, F.col("page_no").alias("resumed_at")),
            CHAIN_KEYS,
        )
        .withColumn("page_no", F.expr("resumed_at + page_no - 1"))
        .select(*PAGE_COLUMNS)
    )


def bundle_entries(responses_df: DataFrame) -> DataFrame:
    """Return one row per resource in every successful response, even if no chain reaches it."""
    return (
        parse_bundles(responses_df)
        .select(
            "url",
            F.posexplode_outer("entries").alias("entry_pos", "resource"),
            "next_url",
        )
        .filter("resource IS NOT NULL")
        .select(
            "url",
            "entry_pos",
            F.get_json_object("resource", "$.id").alias("resource_id"),
            F.get_json_object("resource", "$.meta.lastUpdated").alias("last_updated"),
            "resource",
            "next_url",
        )
    )


def _resource_text(entry: Column) -> Column:
    resource_json = F.get_json_object(entry, "$.resource")
    # get_json_object preserves object key order but strips the quotes from string values.
    string_value = F.when(
        entry.contains('"resource":"'),
        get_variant_string(F.try_parse_json(entry), "$.resource"),
    )
    return F.coalesce(quote_json_string(string_value), resource_json)
