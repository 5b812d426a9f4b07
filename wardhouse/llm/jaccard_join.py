"""Exact Jaccard self-join of documents over word shingles, as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix ``A``, ``A @ A.T`` holds all pairwise overlaps. Only
the blocks that can contain a matching pair are computed:

1. Documents with identical sets are collapsed into one row. So are *equivalent* sets: sets of equal
   size that differ only in shingles unique to them, such as pages generated from one template.
2. Prefix filtering: columns are ordered by ascending document frequency. Matching rows overlap in
   at least the threshold fraction of each, so both have that fraction remaining at their first
   common column. A row is assigned only to the blocks of those prefix columns. Common boilerplate
   sorts last, so it only generates candidates among documents that consist mostly of it.
3. Large blocks are split into tiles. Each tile counts overlaps, discards pairs below the minimum
   overlap for their set sizes, and returns one row per document rather than per pair.
"""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.incidence import STRIPE_ENTRIES, count_overlaps, count_shared_columns
from wardhouse.llm.shingles import shingle_summary
from wardhouse.llm.tables import (
    filter_by_ids,
    limit_text_batches,
    deduplicate_by_id,
    sanitize_text,
)
from wardhouse.operators.components import connected_components
from wardhouse.operators.joins import lookup
from wardhouse.scratch import materialize

_SET_KEY_COLUMNS = ["set_key", "set_check", "n_shingles"]
_EQUIVALENCE_KEY_COLUMNS = ["signature", "n_shared", "n_shingles"]
# A column with a lower document frequency may be a hash collision between different shingles.
_MAX_EXACT_DOC_FREQUENCY = 4

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class BlockingConfig:
    """Limits on how much of the matrix each task holds. They do not affect the result."""

    stripe_entries: int = STRIPE_ENTRIES
    tile_rows: int = 1000
    tile_entries: int = 1_000_000


def jaccard_components(
    docs: DataFrame,
    min_percent: int = 80,
    width: int = 5,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets are at least ``min_percent`` similar.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other documents it matches directly,
    including exact duplicates).

    A text shorter than ``width`` words is one shingle. Null or blank text has no shingles and
    matches nothing. Rows with a null id are dropped, and rows sharing an id are treated as one
    document with the largest of their sets. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    limit_text_batches(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).dropna()
    doc_summaries = materialize(
        texts.select("doc_id", shingle_summary(F.col("text"), width).alias("set"))
        .groupBy("doc_id")
        .agg(F.max("set").alias("set"))
        .select("doc_id", "set.*"),
        "shingle-sets",
    )
    distinct_sets = materialize(
        doc_summaries.groupBy(*_SET_KEY_COLUMNS).agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        ),
        "distinct-sets",
    )
    n_docs, n_entries = distinct_sets.agg(F.sum("copies"), F.sum("n_shingles")).first()
    shared_counts = count_shared_columns(
        texts, width, n_docs or 0, n_entries or 0, blocking.stripe_entries
    )
    candidates = materialize(
        _find_candidate_sets(distinct_sets, shared_counts, min_percent), "candidates"
    )
    groups = materialize(_group_equivalent_sets(candidates), "twins")
    members = materialize(_assign_blocks(groups, blocking), "block-members")
    tile_links = materialize(
        _multiply(texts, members, min_percent, width), "linked-rows"
    )

    candidate_links = lookup(
        candidates.select("doc_id", *_EQUIVALENCE_KEY_COLUMNS),
        _resolve_group_links(groups, tile_links, min_percent),
        _EQUIVALENCE_KEY_COLUMNS,
    )
    set_components = distinct_sets.join(
        candidate_links.drop(*_EQUIVALENCE_KEY_COLUMNS), "doc_id", "left"
    ).filter("n_shingles > 0")
    set_components = set_components.select(
        *_SET_KEY_COLUMNS,
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.zeroifnull("links") + F.coalesce("linked_twins", "copies") - 1).alias(
            "n_links"
        ),
    )
    return lookup(doc_summaries, set_components, _SET_KEY_COLUMNS).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, with all its columns.

    Rows with a null id are dropped. Rows sharing an id are deduplicated, keeping the longest text.
    """
    duplicates = jaccard_components(docs, min_percent, width).filter(
        "doc_id != component_id"
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    retained_docs = filter_by_ids(
        docs_with_id, materialize(duplicates.select("doc_id"), "duplicates"), keep=False
    )
    longest_row = F.max_by(F.struct("*"), F.struct(F.length("text"), "text"))
    return deduplicate_by_id(retained_docs, docs_with_id.select("doc_id"), longest_row)


def _find_candidate_sets(
    distinct_sets: DataFrame, shared_counts: DataFrame, min_percent: int
) -> DataFrame:
    """Return sets that may have a match, with their shared-shingle summary and prefix ``anchors``.

    A set with a possible hash collision uses its own key as its signature. It is then never grouped
    with other sets, and its overlaps are computed from its shingles.
    """
    is_collision_safe = F.min("holders") >= _MAX_EXACT_DOC_FREQUENCY
    signature = F.when(is_collision_safe, F.max_by("signature", "ahead")).otherwise(
        F.col("set_key")
    )
    frequency_window = Window.partitionBy("set_key").orderBy(
        F.desc("holders"), F.desc("anchor")
    )
    running_aggs = {"ahead": F.sum("columns"), "signature": F.bit_xor("signature")}
    return (
        shared_counts.withColumns(
            {name: agg.over(frequency_window) for name, agg in running_aggs.items()}
        )
        .join(distinct_sets, "set_key")
        .filter(100 * F.col("ahead") >= min_percent * F.col("n_shingles"))
        .groupBy("set_key", "doc_id", "copies", "n_shingles")
        .agg(
            F.max("ahead").alias("n_shared"),
            signature.alias("signature"),
            F.collect_set("anchor").alias("anchors"),
        )
    )


def _group_equivalent_sets(candidates: DataFrame) -> DataFrame:
    """Return one representative per group of equivalent sets, with the group's total ``copies``."""
    representative = F.min_by(F.struct("doc_id", "set_key", "anchors"), "doc_id").alias(
        "first"
    )
    groups = candidates.groupBy(*_EQUIVALENCE_KEY_COLUMNS).agg(
        representative, F.sum("copies").alias("copies")
    )
    return groups.select(*_EQUIVALENCE_KEY_COLUMNS, "first.*", "copies")


def _assign_blocks(groups: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Return the rows in non-singleton blocks, with each such block's ``anchor`` and ``parts``."""
    memberships = groups.withColumn("anchor", F.explode("anchors")).drop("anchors")
    n_members = F.count("*")
    n_entries = F.sum("n_shingles")
    n_parts = F.ceil(
        F.greatest(n_members / blocking.tile_rows, n_entries / blocking.tile_entries)
    )
    blocks = (
        memberships.groupBy("anchor")
        .agg(n_members.alias("members"), n_parts.cast("int").alias("parts"))
        .filter("members > 1")
    )
    return (
        lookup(memberships, blocks, ["anchor"], "inner")
        .groupBy("doc_id", "set_key", "copies")
        .agg(F.collect_list(F.struct("anchor", "parts")).alias("blocks"))
    )


def _resolve_group_links(
    groups: DataFrame, tile_links: DataFrame, min_percent: int
) -> DataFrame:
    """Return groups with a match, with their ``component_id`` and external ``links`` per member.

    Equivalent sets overlap only in their shared shingles. If that overlap meets the threshold,
    ``linked_twins`` is the number of documents in the group.
    """
    degrees = tile_links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    matches_within_group = _meets_jaccard_threshold(
        F.col("n_shared"), 2 * F.col("n_shingles"), min_percent
    )
    return (
        groups.join(degrees, "doc_id", "left")
        .join(
            connected_components(tile_links, "doc_id", "root", "component_id"),
            "doc_id",
            "left",
        )
        .filter(matches_within_group | F.col("links").isNotNull())
        .select(
            *_EQUIVALENCE_KEY_COLUMNS,
            F.coalesce("component_id", "doc_id").alias("component_id"),
            "links",
            F.when(matches_within_group, F.col("copies")).alias("linked_twins"),
        )
    )


def _meets_jaccard_threshold(
    overlap: Counts, size_sum: Counts, min_percent: int
) -> Counts:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (100 + min_percent) * overlap >= min_percent * size_sum


def _multiply(
    texts: DataFrame, members: DataFrame, min_percent: int, width: int
) -> DataFrame:
    """Return ``doc_id`` and the tile-local ``root`` and ``links`` for each tile's matched rows."""
    earlier_blocks = F.filter(
        "blocks.anchor", lambda other_anchor: other_anchor < F.col("anchor")
    )
    tile_rows = (
        filter_by_ids(texts, members.select("doc_id"))
        .join(members, "doc_id")
        .withColumn("set", shingle_summary(F.col("text"), width, with_shingles=True))
        .filter("set.set_key = set_key")
        .select("*", F.inline("blocks"))
        .select(
            "doc_id",
            "copies",
            "set.shingles",
            "anchor",
            earlier_blocks.alias("earlier_blocks"),
            F.pmod("set_key", "parts").cast("int").alias("part"),
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other_part"),
        )
        .withColumn("left", F.least("part", "other_part"))
        .withColumn("right", F.greatest("part", "other_part"))
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, min_percent)

    tiles = tile_rows.groupBy("anchor", "left", "right")
    return tiles.applyInArrow(process_tile, "doc_id long, root long, links long")


def _link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    doc_ids, unique_indices = np.unique(tile["doc_id"].to_numpy(), return_index=True)
    tile = tile.take(unique_indices)
    left_part = tile["left"][0].as_py()
    right_part = tile["right"][0].as_py()
    is_left, is_right = (
        tile["part"].to_numpy() == part for part in (left_part, right_part)
    )
    sizes = (
        tile["shingles"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    )

    overlaps = count_overlaps(tile["shingles"], is_left, is_right)
    is_match = _meets_jaccard_threshold(
        overlaps, sizes[is_left, None] + sizes[is_right], min_percent
    )
    # Count a pair only in its first common block to avoid double counting.
    is_match &= count_overlaps(tile["earlier_blocks"], is_left, is_right) == 0
    left, right = np.nonzero(
        np.triu(is_match, 1) if left_part == right_part else is_match
    )
    left = np.flatnonzero(is_left)[left]
    right = np.flatnonzero(is_right)[right]

    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(doc_ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    result = pa.table(
        {
            "doc_id": doc_ids,
            "root": doc_ids[_find_component_roots(len(doc_ids), left, right)],
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges ``(left, right)``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
