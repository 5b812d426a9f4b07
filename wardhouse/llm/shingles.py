"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    split_words,
    text_slices,
)

CHUNK_BYTES = 4 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SUMMARY_SCHEMA = "n_shingles long, set_key long, set_check long"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    has one shingle, and a text with no words has none.
    """
    for row_slice in text_slices(texts, CHUNK_BYTES):
        words = split_words(pc.ascii_lower(texts[row_slice]))
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            words.codes
        ]
        shingles = _window_hashes(hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                yield _window_hashes(hashes[start:end], max(1, end - start))
            else:
                doc_shingles = np.sort(shingles[start : end - width + 1])
                yield doc_shingles[find_run_starts(doc_shingles)]


def fingerprint(shingles: np.ndarray) -> np.ndarray:
    """Return a 128-bit hash of a shingle set as two signed 64-bit integers."""
    return np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), "<i8")


def shingle_summary(text: Column, width: int, with_shingles: bool = False) -> Column:
    """Return ``n_shingles``, fingerprint (``set_key``, ``set_check``) and optional ``shingles``."""

    @F.arrow_udf(_SUMMARY_SCHEMA + (", shingles array<long>" if with_shingles else ""))
    def summarize_udf(texts: pa.Array) -> pa.Array:
        summaries, shingle_arrays = [], []
        for shingles in shingle_sets(texts, width):
            summaries.append((len(shingles), *fingerprint(shingles)))
            if with_shingles:
                shingle_arrays.append(shingles)
        fields = dict(
            zip(("n_shingles", "set_key", "set_check"), np.array(summaries).T)
        )
        if with_shingles:
            fields["shingles"] = to_list_array(
                np.concatenate(shingle_arrays), lengths_to_offsets(fields["n_shingles"])
            )
        return pa.record_batch(fields).to_struct_array()

    # Mark the UDF nondeterministic to block filter pushdown, which would shingle every text twice.
    return summarize_udf.asNondeterministic()(text)


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine 64-bit integer columns into one hash per row. The result depends on column order."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for values in columns:
        hashes ^= values.view(np.uint64)
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive word hashes."""
    n_windows = max(0, len(word_hashes) - width + 1)
    return combine_hashes(
        [word_hashes[offset : offset + n_windows] for offset in range(width)]
    )
