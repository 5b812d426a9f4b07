"""Array helpers for the work that tasks do on Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """Some texts as words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space, so that costly work is done once per distinct word."""
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = lists.offsets.to_numpy()
    blanks = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, blanks),
        bounds - np.searchsorted(blanks, bounds),
    )


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive rows that hold at most ``max_bytes`` of text plus one whole text."""
    before = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, stop in pairwise([*find_run_starts(before // max_bytes), len(texts)]):
        yield slice(int(start), int(stop))
    release_memory()


def release_memory() -> None:
    """Hand freed memory back. Arrow and NumPy each keep their own, and a worker outlives a task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text`` column, which bounds a task's working memory."""
    for batch in batches:
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal values begins in any of the columns."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for values in columns:
        begins[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(begins)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` of every pair, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each segment of ``values`` along the first axis; 0 for an empty one."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled])
    return sums


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists, one after the other, and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The segments of ``values`` as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
