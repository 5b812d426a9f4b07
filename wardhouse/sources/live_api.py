"""Fetch pagination chains from a live server in parallel."""

from dataclasses import dataclass, field
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.scratch import materialize
from wardhouse.sources import http_chains
from wardhouse.sources.http_chains import HttpClient
from wardhouse.sources.paging import CHAIN_KEYS, PAGE_COLUMNS, parse_bundles

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(http_chains)

_RESPONSE_SCHEMA = (
    "base_url string, resource_type string, fetch_date date, "
    "page_no int, url string, http_status int, body string, failure string"
)


@dataclass(frozen=True)
class LiveApi:
    """Calls the API from the executors, with at most ``connections`` concurrent requests.

    Defaults to one connection per core.
    """

    client: HttpClient = field(default_factory=HttpClient)
    connections: int | None = None

    def fetch(self, plan_df: DataFrame, max_pages: int | None = None) -> DataFrame:
        """Fetch each planned chain until an error, an empty page, the last page or ``max_pages``.

        Responses are materialized before use, so requests are not repeated when the result is
        read again or an executor is later lost.
        """
        if max_pages is not None and max_pages < 1:
            raise ValueError("max_pages must be at least 1")
        num_partitions = (
            self.connections or plan_df.sparkSession.sparkContext.defaultParallelism
        )
        responses_df = (
            plan_df.select(*CHAIN_KEYS, "url")
            .repartition(num_partitions, "url")
            .mapInPandas(
                partial(self.client.fetch_chains, max_pages=max_pages), _RESPONSE_SCHEMA
            )
        )
        return (
            parse_bundles(materialize(responses_df, "responses"))
            .withColumn("error", F.coalesce("failure", "error"))
            .select(*PAGE_COLUMNS)
        )
