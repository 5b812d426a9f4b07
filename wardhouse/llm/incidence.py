"""Shared-column counts and per-tile products for the sparse set-by-shingle incidence matrix.

To count the sets containing each shingle, the matrix is partitioned into column stripes. A column
is identified by its stripe and the low 32 bits of its hash. Shingles that collide on both only
appear more frequent than they are, which can add candidate pairs but never drop one.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.batches import (
    to_list_array,
    flatten_lists,
    concat_ranges,
    release_memory,
    find_run_starts,
    chunk_by_text_size,
)
from wardhouse.llm.shingles import (
    CHUNK_BYTES,
    fingerprint,
    combine_hashes,
    shingle_sets,
    shingle_summary,
)
from wardhouse.operators.skew import get_shuffle_partitions

STRIPE_ENTRIES = 2_500_000
_PANEL_COLUMNS = 1024
_MAX_HOT_COLUMNS = 200_000
_SAMPLED_DOC_FREQUENCY = 100
_INFINITE_COUNT = 1 << 62
_LOW_BITS_MASK = (1 << 32) - 1
_SHARED_COLUMNS_SCHEMA = (
    "set_key long, holders long, anchor long, columns long, signature long"
)


def count_shared_columns(
    documents_df: DataFrame,
    width: int,
    num_documents: int,
    num_entries: int,
    stripe_entries: int,
) -> DataFrame:
    """Count the ``columns`` each ``set_key`` shares with other sets, by ``holders`` and ``anchor``.

    ``holders`` is the number of sets containing a column and ``anchor`` is the minimum key among
    them. ``signature`` is the XOR of the column hashes. ``num_documents`` and ``num_entries`` are
    the total document and shingle counts.

    To avoid skew, a hot column that would fill a fifth of a stripe is salted across all stripes.
    It is then treated as more frequent than all other columns and is its own anchor.
    """
    stripes = max(
        get_shuffle_partitions(documents_df.sparkSession),
        math.ceil(num_entries / stripe_entries),
    )
    hot_columns = _find_hot_columns(
        documents_df, width, num_documents, max(2, stripe_entries // 5)
    )
    entries_df = documents_df.select("text").mapInArrow(
        partial(_partition_into_stripes, width, stripes, hot_columns),
        "stripe long, set_keys array<long>, lengths array<int>, columns array<int>",
    )

    def aggregate_stripe(stripe: pa.Table) -> pa.Table:
        return _aggregate_shared_columns(stripe, hot_columns)

    return (
        entries_df.groupBy("stripe")
        .applyInArrow(aggregate_stripe, _SHARED_COLUMNS_SCHEMA)
        .groupBy("set_key", "holders", "anchor")
        .agg(
            F.sum("columns").alias("columns"), F.bit_xor("signature").alias("signature")
        )
    )


def count_overlaps(
    sets: pa.ChunkedArray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Compute ``L @ R.T``, where ``L`` and ``R`` are the left and right incidence rows of ``sets``.

    Only columns shared by two different rows are multiplied, so a row's overlap with itself is not
    meaningful. Columns are numbered by first occurrence, which keeps the columns of related rows
    together, and each column panel is multiplied densely over only its nonzero rows.
    """
    encoded = pc.list_flatten(sets).combine_chunks().dictionary_encode()
    columns = encoded.indices.to_numpy()
    rows = np.repeat(np.arange(len(sets)), pc.list_value_length(sets))
    frequencies, left_frequencies, right_frequencies = (
        np.bincount(selected_columns, minlength=len(encoded.dictionary))
        for selected_columns in (
            columns,
            columns[is_left[rows]],
            columns[is_right[rows]],
        )
    )
    is_shared = (frequencies > 1) & (left_frequencies > 0) & (right_frequencies > 0)
    shared_indices = np.flatnonzero(is_shared[columns])
    shared_indices = shared_indices[columns[shared_indices].argsort()]
    rows, columns = (
        rows[shared_indices],
        (is_shared.cumsum() - 1)[columns[shared_indices]],
    )

    left_indices = is_left.cumsum() - 1
    right_indices = is_right.cumsum() - 1
    counts = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    for start, stop in pairwise(
        [*find_run_starts(columns // _PANEL_COLUMNS), len(columns)]
    ):
        nonzero_rows, panel_rows = np.unique(rows[start:stop], return_inverse=True)
        panel = np.zeros(
            (len(nonzero_rows), columns[stop - 1] - columns[start] + 1), np.float32
        )
        panel[panel_rows, columns[start:stop] - columns[start]] = 1
        left_mask = is_left[nonzero_rows]
        right_mask = is_right[nonzero_rows]
        output_indices = np.ix_(
            left_indices[nonzero_rows[left_mask]],
            right_indices[nonzero_rows[right_mask]],
        )
        counts[output_indices] += (panel[left_mask] @ panel[right_mask].T).astype(
            np.int64
        )
    return counts


def _find_hot_columns(
    documents_df: DataFrame, width: int, num_documents: int, min_frequency: int
) -> np.ndarray:
    """Estimate from a sample which columns occur in at least ``min_frequency`` documents.

    The result is only used to balance the stripes and does not affect which pairs the join finds.
    """
    if num_documents < min_frequency:
        return np.zeros(0, np.int64)
    sample_df = documents_df.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(min_frequency)) < _SAMPLED_DOC_FREQUENCY
    )
    hot_columns_df = (
        sample_df.select(
            shingle_summary(F.col("text"), width, with_shingles=True).alias("set")
        )
        .select(F.explode("set.shingles").alias("shingle"))
        .groupBy(F.col("shingle").bitwiseAND(_LOW_BITS_MASK).alias("column"))
        .count()
        .filter(F.col("count") >= min(min_frequency, _SAMPLED_DOC_FREQUENCY))
        .orderBy(F.desc("count"), "column")
        .limit(_MAX_HOT_COLUMNS)
    )
    return hot_columns_df.toArrow()["column"].to_numpy()


def _partition_into_stripes(
    width: int, stripes: int, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the matrix entries for each text chunk and stripe in compressed sparse row form."""
    for chunk in chunk_by_text_size(batches, CHUNK_BYTES):
        sets_by_key = {
            fingerprint(shingles)[0]: shingles
            for shingles in shingle_sets(chunk["text"], width)
        }
        hashes = np.concatenate(list(sets_by_key.values()))
        set_keys = np.repeat(
            list(sets_by_key), [len(shingles) for shingles in sets_by_key.values()]
        )
        salt = np.where(np.isin(hashes & _LOW_BITS_MASK, crowded), set_keys, 0)
        stripe_ids = (((hashes ^ salt) >> 32) % stripes).astype(
            np.min_scalar_type(stripes)
        )
        order = stripe_ids.argsort(kind="stable")
        stripe_ids = stripe_ids[order]
        set_keys = set_keys[order]
        row_starts = find_run_starts(stripe_ids, set_keys)
        stripe_starts = find_run_starts(stripe_ids[row_starts])
        row_offsets = np.append(stripe_starts, len(row_starts))
        entry_offsets = np.append(row_starts, len(hashes))
        yield pa.record_batch(
            {
                "stripe": stripe_ids[row_starts[stripe_starts]].astype(np.int64),
                "set_keys": to_list_array(set_keys[row_starts], row_offsets),
                "lengths": to_list_array(
                    np.diff(entry_offsets).astype(np.int32), row_offsets
                ),
                "columns": to_list_array(
                    hashes[order].astype(np.int32), entry_offsets[row_offsets]
                ),
            }
        )


def _extract_shared_entries(
    stripe: pa.Table, crowded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stripe's sorted set keys and shared-column entries as ``column << 32 | row``."""
    set_keys, lengths, columns = (
        flatten_lists(stripe[name])[0] for name in ("set_keys", "lengths", "columns")
    )
    # Deduplicate rows, since identical texts in different chunks emit the same row.
    set_keys, first_indices, rows = np.unique(
        set_keys, return_index=True, return_inverse=True
    )
    is_first = first_indices[rows] == np.arange(len(rows))
    entries = np.left_shift(columns[np.repeat(is_first, lengths)], 32, dtype=np.int64)
    entries |= np.repeat(rows[is_first].astype(np.int32), lengths[is_first])
    entries.sort()
    column_ids = (entries >> 32).astype(np.uint32)
    is_shared = np.isin(column_ids, crowded)
    is_repeated = column_ids[1:] == column_ids[:-1]
    is_shared[1:] |= is_repeated
    is_shared[:-1] |= is_repeated
    return set_keys, entries[is_shared]


def _aggregate_shared_columns(stripe: pa.Table, crowded: np.ndarray) -> pa.Table:
    set_keys, entries = _extract_shared_entries(stripe, crowded)
    release_memory()
    column_starts = find_run_starts(entries >> 32)
    column_sizes = np.diff(column_starts, append=len(entries))
    column_ids = (entries[column_starts] >> 32) & _LOW_BITS_MASK
    is_hot = np.isin(column_ids, crowded)
    frequencies = np.where(is_hot, _INFINITE_COUNT, column_sizes)
    anchors = np.where(
        is_hot, column_ids, set_keys[entries[column_starts] & _LOW_BITS_MASK]
    )
    signatures = combine_hashes([column_ids, anchors, frequencies])

    # Sort entries by row, then by column frequency and anchor.
    column_order = np.lexsort((anchors, frequencies))
    rows = (
        entries[concat_ranges(column_starts[column_order], column_sizes[column_order])]
        & _LOW_BITS_MASK
    )
    row_order = rows.argsort(kind="stable")
    rows = rows[row_order]
    column_indices = np.repeat(column_order, column_sizes[column_order])[row_order]
    group_starts = find_run_starts(
        rows, frequencies[column_indices], anchors[column_indices]
    )
    return pa.table(
        {
            "set_key": set_keys[rows[group_starts]],
            "holders": frequencies[column_indices[group_starts]],
            "anchor": anchors[column_indices[group_starts]],
            "columns": np.diff(group_starts, append=len(rows)),
            "signature": np.bitwise_xor.reduceat(
                signatures[column_indices], group_starts
            ),
        }
    )
