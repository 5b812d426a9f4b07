"""Executor-side HTTP client for fetching pagination chains.

This module is pickled by value for the executors, so it imports nothing else from the package.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import count, islice
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pandas as pd

RESPONSE_COLUMNS = ["page_no", "url", "http_status", "body", "failure"]
PAGINATION_LOOP_ERROR = "link leads back to an earlier page"
_PAGES_PER_FRAME = 50
# Status codes that indicate rate limiting or a transient server error.
_RETRYABLE_STATUSES = {429, 502, 503, 504}

Response = tuple[int | None, str | None, str | None]


@dataclass(frozen=True)
class HttpClient:
    """HTTP client. ``headers`` may hold credentials, so they are sent only to a chain's origin."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    retries: int = 2
    backoff_seconds: float = 1
    opener: Callable = urlopen

    def fetch_chains(
        self, plan_batches: Iterator[pd.DataFrame], max_pages: int | None
    ) -> Iterator[pd.DataFrame]:
        """Yield each planned chain's responses in bounded batches, regardless of chain length."""
        for plan_batch in plan_batches:
            for chain in plan_batch.to_dict("records"):
                responses = self._follow(chain.pop("url"), max_pages)
                while batch := list(islice(responses, _PAGES_PER_FRAME)):
                    yield pd.DataFrame(
                        batch, columns=RESPONSE_COLUMNS, dtype=object
                    ).assign(**chain)

    def _follow(self, first_url: str, max_pages: int | None) -> Iterator[tuple]:
        url, visited = first_url, set()
        for page_no in islice(count(1), max_pages):
            if max_pages is None and url in visited:
                yield page_no, url, None, None, PAGINATION_LOOP_ERROR
                return
            visited.add(url)
            status, body, failure = self._get_patiently(url, first_url)
            yield page_no, url, status, body, failure
            url = _next_url(body)
            if not url:
                return

    def _get_patiently(self, url: str, first_url: str) -> Response:
        response = self._get(url, first_url)
        for attempt in range(self.retries):
            if response[0] not in _RETRYABLE_STATUSES:
                break
            time.sleep(self.backoff_seconds * 2**attempt)
            response = self._get(url, first_url)
        return response

    def _get(self, url: str, first_url: str) -> Response:
        try:
            url_parts = urlsplit(url)
            if url_parts.scheme not in ("http", "https"):
                return None, None, "not an HTTP URL"
            request = Request(url, headers={"Accept": "application/json"})
            if url_parts[:2] == urlsplit(first_url)[:2]:
                for name, value in self.headers.items():
                    request.add_unredirected_header(name, value)
            with self.opener(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode("utf-8-sig"), None
        except HTTPError as http_error:
            return http_error.code, None, None
        except (OSError, HTTPException, ValueError) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"


def _next_url(body: str | None) -> str | None:
    try:
        # NaN and Infinity are not valid JSON; parse_constant=int rejects them to match Spark.
        bundle = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return None
    match bundle:
        case {"entry": [_, *_], "link": [*links]}:
            for link in links:
                if isinstance(link, dict) and link.get("relation") == "next":
                    return None if link.get("url") is None else str(link["url"])
    return None
