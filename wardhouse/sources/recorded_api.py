"""Replay pagination chains from a table of recorded responses, using joins instead of requests."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import lookup
from wardhouse.operators.rows import union_by_name
from wardhouse.scratch import materialize
from wardhouse.sources.files import PARQUET_CODEC
from wardhouse.sources.http_chains import PAGINATION_LOOP_ERROR
from wardhouse.sources.paging import (
    CHAIN_KEYS,
    PAGE_COLUMNS,
    has_next_page,
    parse_bundles,
)

_HOPS_PER_ITERATION = 7


@dataclass(frozen=True)
class RecordedApi:
    """Replays ``responses`` (one row of url, http_status and body per URL) by exact URL match."""

    responses: DataFrame

    def fetch(self, plan_df: DataFrame, max_pages: int | None = None) -> DataFrame:
        """Fetch each planned chain until an error, an empty page, the last page or ``max_pages``.

        Following 49 links one by one would take 49 joins. Instead, the next seven URLs are
        precomputed for every page, so chains advance seven pages per join. These joins carry only
        URLs; each body is parsed once and joined once.
        """
        if max_pages is not None and max_pages < 1:
            raise ValueError("max_pages must be at least 1")
        bundles_df = materialize(
            parse_bundles(self.responses), "bundles", PARQUET_CODEC
        )
        links_df = bundles_df.filter(has_next_page()).select(
            "url", F.array("next_url").alias("path")
        )
        multi_hop_df = materialize(
            _extend_paths(links_df, links_df, _HOPS_PER_ITERATION - 1), "strides"
        )
        chains_df = plan_df.select(*CHAIN_KEYS, F.array("url").alias("path"))
        if max_pages is None:
            chains_df = _resolve_chain_paths(chains_df, multi_hop_df)
            max_length = F.size(F.array_distinct("path")) + 1
        else:
            iterations = math.ceil((max_pages - 1) / _HOPS_PER_ITERATION)
            chains_df = _extend_paths(chains_df, multi_hop_df, iterations)
            max_length = F.lit(max_pages)
        requests_df = chains_df.withColumn("length", max_length).select(
            *CHAIN_KEYS,
            "length",
            F.posexplode(F.slice("path", 1, "length")).alias("hops", "url")
        )
        is_loop = F.lit(max_pages is None) & (F.col("hops") + 1 == F.col("length"))
        error = (
            F.when(is_loop, PAGINATION_LOOP_ERROR)
            .when(F.col("recorded"), F.col("error"))
            .otherwise("no response")
        )
        response_cols = {
            name: F.when(~is_loop, F.col(name)) for name in ("entries", "next_url")
        }
        return (
            lookup(requests_df, bundles_df.withColumn("recorded", F.lit(True)), ["url"])
            .withColumns(
                {"page_no": F.col("hops") + 1, "error": error, **response_cols}
            )
            .select(*PAGE_COLUMNS)
        )


def _resolve_chain_paths(chains_df: DataFrame, multi_hop_df: DataFrame) -> DataFrame:
    """Extend each ``path`` until it stops growing or contains a duplicate URL."""
    size = F.size("path")
    is_active = (size == F.col("full_size")) & (
        size == F.size(F.array_distinct("path"))
    )
    resolved_dfs = []
    while not resolved_dfs or not chains_df.isEmpty():
        pending_df = chains_df.withColumn(
            "full_size", size + _HOPS_PER_ITERATION * _HOPS_PER_ITERATION
        )
        extended_df = materialize(
            _extend_paths(pending_df, multi_hop_df, _HOPS_PER_ITERATION), "paths"
        )
        resolved_dfs.append(extended_df.filter(~is_active))
        chains_df = extended_df.filter(is_active)
    return union_by_name(resolved_dfs)


def _extend_paths(
    paths_df: DataFrame, links_df: DataFrame, iterations: int
) -> DataFrame:
    """Extend each ``path`` with the ``links_df`` path of its last URL, ``iterations`` times."""
    links_df = links_df.selectExpr("url AS last_url", "path AS onward")
    for _ in range(iterations):
        paths_df = (
            lookup(
                paths_df.selectExpr("*", "element_at(path, -1) AS last_url"),
                links_df,
                ["last_url"],
            )
            .withColumn("path", F.expr("concat(path, coalesce(onward, array()))"))
            .drop("last_url", "onward")
        )
    return paths_df
