"""Vectorized forward-backward algorithm over subword segmentation lattices."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wardhouse.llm.batches import lengths_to_offsets, concat_ranges, segment_sums

# Longer words are scored in consecutive parts of this size to avoid underflow. With piece
# probabilities of at least 1e-9, a part's probability stays within the range of a double.
PART_BYTES = 32
_CELLS_PER_BLOCK = 1 << 16


class Arcs(NamedTuple):
    """Lattice arcs: bytes ``begin`` to ``end`` of the word parts in ``rows`` match ``pieces``."""

    begin: int
    end: int
    rows: np.ndarray
    pieces: np.ndarray


class PieceTrie:
    """A byte-level vocabulary trie. It includes all single bytes, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        single_bytes = (bytes([byte]) for byte in range(256))
        pieces = list(dict.fromkeys([*filter(None, pieces), *single_bytes]))
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = -1
            for byte in piece:
                node = children.setdefault((node + 1) * 256 + byte, len(children))
            terminal_nodes.append(node)
        self.size = len(pieces)
        self._children = pd.Index(list(children))
        # The extra last entry is a sentinel for node -1, which denotes a missing child.
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(self.size)

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log marginal likelihood under each column of ``probabilities``."""
        data, starts, lengths, word_offsets = _parts(words)
        part_log_probs = np.empty((len(starts), probabilities.shape[1]))
        for block in _block_slices(len(starts), probabilities.shape[1]):
            arcs = self._arcs(data, starts[block], lengths[block])
            part_log_probs[block] = np.log(
                _forward_pass(arcs, lengths[block], probabilities)[1]
            )
        return segment_sums(part_log_probs, word_offsets)

    def expected_counts(
        self, words: pa.Array, word_counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts, weighting segmentations by their posterior probability."""
        data, starts, lengths, word_offsets = _parts(words)
        weights = np.repeat(word_counts, np.diff(word_offsets))
        counts = np.zeros(self.size)
        for block in _block_slices(len(starts), 2):
            arcs = list(self._arcs(data, starts[block], lengths[block]))
            forward, likelihoods = _forward_pass(
                arcs, lengths[block], probabilities[:, None]
            )
            backward = np.zeros(forward.shape[:2])
            backward[lengths[block], np.arange(len(likelihoods))] = (
                weights[block] / likelihoods[:, 0]
            )
            for begin, end, rows, pieces in reversed(arcs):
                contribution = probabilities[pieces] * backward[end, rows]
                backward[begin, rows] += contribution
                np.add.at(counts, pieces, forward[begin, rows, 0] * contribution)
        return counts

    def _arcs(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[Arcs]:
        """Yield arcs in start order by traversing the trie from every position of every part."""
        for begin in range(lengths.max()):
            rows = np.flatnonzero(lengths > begin)
            nodes, end = np.full(len(rows), -1), begin
            while len(rows):
                nodes = self._children.get_indexer(
                    (nodes + 1) * 256 + data[starts[rows] + end]
                )
                pieces, end = self._piece_at[nodes], end + 1
                matched = np.flatnonzero(pieces >= 0)
                yield Arcs(begin, end, rows[matched], pieces[matched])
                active = np.flatnonzero((nodes >= 0) & (lengths[rows] > end))
                rows, nodes = rows[active], nodes[active]


def _forward_pass(
    arcs: Iterable[Arcs], lengths: np.ndarray, probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward probabilities of all prefixes and the total likelihood of each part."""
    forward = np.zeros((lengths.max() + 1, len(lengths), probabilities.shape[1]))
    forward[0] = 1
    for begin, end, rows, pieces in arcs:
        contribution = forward[begin].take(rows, axis=0) * probabilities.take(
            pieces, axis=0
        )
        forward[end, rows] = forward[end].take(rows, axis=0) + contribution
    return forward, forward[lengths, np.arange(len(lengths))]


def _parts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated word bytes, part starts and lengths, and each word's part offsets."""
    word_lengths = pc.binary_length(words).to_numpy()
    data = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
    part_counts = -(-word_lengths // PART_BYTES)
    relative_starts = (
        concat_ranges(np.zeros(len(word_lengths), int), part_counts) * PART_BYTES
    )
    starts = (
        np.repeat(lengths_to_offsets(word_lengths)[:-1], part_counts) + relative_starts
    )
    lengths = np.minimum(
        np.repeat(word_lengths, part_counts) - relative_starts, PART_BYTES
    )
    return data, starts, lengths, lengths_to_offsets(part_counts)


def _block_slices(n_parts: int, n_columns: int) -> Iterator[slice]:
    block_size = max(1, _CELLS_PER_BLOCK // n_columns)
    return (slice(start, start + block_size) for start in range(0, n_parts, block_size))
