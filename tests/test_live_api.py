"""Tests for the HTTP fetcher using a fake ``urlopen``. No network connections are opened."""

import json
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pandas as pd
import pytest

from tests import plain_python as plain
from tests.comparing import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_rows,
)
from wardhouse import Warehouse, workflow
from wardhouse.jobs.defaults import DEFAULT_FETCH_RUN
from wardhouse.jobs.fetching import live_api_fetch
from wardhouse.operators.rows import values_to_df
from wardhouse.sources import paging
from wardhouse.sources.datasets import Dataset
from wardhouse.sources.http_chains import PAGINATION_LOOP_ERROR, HttpClient
from wardhouse.sources.live_api import LiveApi
from wardhouse.sources.recorded_api import RecordedApi

FIRST_PAGE_URL = "https://clinic.example/r4/Patient"
RESPONSE_SCHEMA = "url string, http_status int, body string"


def make_fake_opener(responses, requests=None):
    """Create an opener that returns each URL's responses in order and times out on unknown URLs."""

    def opener(request, timeout):
        if requests is not None:
            requests.append((request, timeout))
        queue = responses.get(request.full_url, [(None, None)])
        status, body = queue.pop(0) if len(queue) > 1 else queue[0]
        if status is None:
            raise TimeoutError("timed out")
        if status >= 400:
            raise HTTPError(request.full_url, status, "refused", {}, None)
        return nullcontext(SimpleNamespace(status=status, read=(body or "").encode))

    return opener


def page(next_url):
    return 200, json.dumps(
        {"entry": [{}], "link": [{"relation": "next", "url": next_url}]}
    )


def fetch_page_statuses(client):
    (responses,) = client.fetch_chains(
        [pd.DataFrame({"url": [FIRST_PAGE_URL]})], max_pages=50
    )
    return list(
        responses[["http_status", "failure"]].itertuples(index=False, name=None)
    )


@pytest.fixture
def live_api(odd_dir):
    recorded_rows = plain.read_rows(odd_dir, "api_responses")
    responses = {
        row["url"]: [(row["http_status"], row["body"])] for row in recorded_rows
    }
    return LiveApi(HttpClient(opener=make_fake_opener(responses)), connections=3)


def test_live_pagination_outcomes_match_recorded_outcomes(spark, odd_dir, live_api):
    outcomes_df = live_api_fetch(spark, odd_dir, DEFAULT_FETCH_RUN, live_api)
    assert_matches_sql_definition(outcomes_df, "pagination_chain_outcomes", odd_dir)
    assert outcomes_df.select("stop_reason").distinct().count() == 4


@pytest.mark.parametrize("max_pages", [1, 7, None])
def test_live_and_recorded_pages_match_for_any_page_limit(
    spark, odd_dir, live_api, max_pages
):
    dataset = Dataset(spark, odd_dir)
    live_df, recorded_df = (
        api.fetch(DEFAULT_FETCH_RUN.plan(dataset.endpoints()), max_pages).selectExpr(
            "* EXCEPT (error)", "error IS NULL"
        )
        for api in (live_api, RecordedApi(dataset.responses()))
    )
    assert_same_rows(live_df, collect_rows(recorded_df))


@pytest.fixture(params=["live", "recorded"])
def long_chains(request, spark):
    """Return a run, its plan and an API with two 130-page chains, one looping back to page 60."""
    run = replace(DEFAULT_FETCH_RUN, resource_types=["Patient"], lookback_days=1)
    plan_df, responses = (
        run.plan(values_to_df(spark, "base_url", ["http://ends", "http://loops"])),
        {},
    )
    for chain in plan_df.collect():
        urls = [
            chain.url,
            *(f"{chain.base_url}/{page_no}" for page_no in range(2, 131)),
        ]
        last_link = urls[59] if "loops" in chain.url else None
        responses |= {
            url: [page(next_url)] for url, next_url in zip(urls, [*urls[1:], last_link])
        }
    if request.param == "live":
        return (
            run,
            plan_df,
            LiveApi(HttpClient(opener=make_fake_opener(responses)), connections=2),
        )
    recorded_rows = [(url, *response) for url, (response,) in responses.items()]
    return (
        run,
        plan_df,
        RecordedApi(spark.createDataFrame(recorded_rows, RESPONSE_SCHEMA)),
    )


def test_resumed_chains_fetch_remaining_pages_and_detect_loops(long_chains):
    _, plan_df, api = long_chains
    resumed_df = paging.resume_chains(api, api.fetch(plan_df, 50)).select(
        "base_url", "page_no", "error"
    )
    expected_pages = [
        (base_url, n, None)
        for base_url in ("http://ends", "http://loops")
        for n in range(51, 131)
    ]
    assert_same_rows(
        resumed_df, [*expected_pages, ("http://loops", 131, PAGINATION_LOOP_ERROR)]
    )


def test_capped_chains_are_logged_and_uncapped_chains_land_all_pages(
    database, long_chains
):
    (run, plan_df, api), warehouse = long_chains, Warehouse(database, FIRST_PAGE_URL)
    workflow.land_chains(warehouse, api, plan_df, run)
    workflow.land_chains(warehouse, api, plan_df, replace(run, max_pages=None))
    assert warehouse.landing.read("Patient").count() == 2 * 50 + 2 * 130
    assert_same_rows(
        workflow.failed_chains_table(database).read().select("page_no", "url", "error"),
        [
            (51, "http://ends/51", paging.CAPPED),
            (51, "http://loops/51", paging.CAPPED),
            (131, "http://loops/60", PAGINATION_LOOP_ERROR),
        ],
    )


def test_daily_run_preserves_numeric_literals_and_cleans_up_scratch_data(
    spark, database
):
    resource = (
        '{"id":"1","n":[12345678901234567.5,0.12345678901234567890123,5.50,1e400]}'
    )
    entries = ", ".join(
        f'{{"resource": {value}}}' for value in (resource, "1.10", '"1.10"')
    )
    body = f'{{"entry": [{entries}]}}'
    api = RecordedApi(
        spark.createDataFrame(
            [(f"{FIRST_PAGE_URL}?_lastUpdated={DEFAULT_FETCH_RUN.day}", 200, body)],
            RESPONSE_SCHEMA,
        )
    )
    warehouse = Warehouse(database, FIRST_PAGE_URL)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    workflow.run_daily_pipeline(
        warehouse,
        api,
        values_to_df(spark, "base_url", [FIRST_PAGE_URL.rpartition("/")[0]]),
        DEFAULT_FETCH_RUN,
    )
    assert (
        warehouse.landing.read("Patient").first().content == f'[{resource},1.10,"1.10"]'
    )
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_headers_are_not_sent_cross_origin_and_non_http_links_are_rejected():
    cross_origin_url = "https://other.example/next"
    requests = []
    responses = {
        FIRST_PAGE_URL: [page(cross_origin_url)],
        cross_origin_url: [page("file:///etc/hostname")],
    }
    # Dummy token used only in this test.
    client = HttpClient(
        {"Authorization": "Bearer made-up"},
        5,
        opener=make_fake_opener(responses, requests),
    )
    assert fetch_page_statuses(client) == [
        (200, None),
        (200, None),
        (None, "not an HTTP URL"),
    ]
    sent = [
        (request.get_header("Authorization"), timeout) for request, timeout in requests
    ]
    assert sent == [("Bearer made-up", 5), (None, 5)]
    assert "made-up" not in repr(client)


@pytest.mark.parametrize(
    ("answers", "outcome"),
    [
        ([(429, None), (503, None), (200, "{}")], (200, None)),
        ([(503, None)] * 3 + [(200, "{}")], (503, None)),
        ([(404, None), (200, "{}")], (404, None)),
        ([(None, None)], (None, "TimeoutError: timed out")),
    ],
)
def test_retries_only_when_rate_limited_or_unavailable(answers, outcome):
    client = HttpClient(
        backoff_seconds=0, opener=make_fake_opener({FIRST_PAGE_URL: list(answers)})
    )
    assert fetch_page_statuses(client) == [outcome]
