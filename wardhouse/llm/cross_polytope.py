"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

A unit vector is rotated and assigned to the nearest signed axis. Three rounds of random sign flips
and fast Hadamard transforms approximate a random rotation. Each table concatenates enough hashes
to cover its number of buckets, and the last hash may use only a subset of the axes.
"""

from dataclasses import dataclass

import numpy as np

_ROUNDS = 3
_CELLS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH family with ``tables`` hash tables of ``2 ** bits`` buckets each.

    Vectors are hashed by their direction from ``centre``, whose dimension must be a power of two.
    """

    centre: np.ndarray
    tables: int
    bits: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return bucket ids indexed by ``[vector, table, probe]``.

        The vector's own bucket comes first, followed by the next highest-scoring buckets. Bucket
        ids are unique across tables.
        """
        num_probes = min(num_probes, 1 << self.bits)
        block_rows = max(
            1,
            _CELLS_PER_BLOCK
            // (self.tables * max(num_probes**2, 2 * len(self.centre))),
        )
        result = np.empty((len(vectors), self.tables, num_probes), np.int64)
        for start in range(0, len(vectors), block_rows):
            result[start : start + block_rows] = self._best_buckets(
                vectors[start : start + block_rows], num_probes
            )
        return result * self.tables + np.arange(self.tables)[:, None]

    def _best_buckets(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top buckets, scored by summing the projections onto their signed axes."""
        dim = len(self.centre)
        rng = np.random.default_rng(self.seed)
        unit_vectors = vectors[:, :dim] - self.centre
        unit_vectors /= np.maximum(
            np.linalg.norm(unit_vectors, axis=1, keepdims=True), np.finfo(float).tiny
        )
        shape = (len(vectors), self.tables, -1)
        scores = np.zeros((len(vectors), self.tables, 1), np.float32)
        buckets = np.zeros(scores.shape, np.int64)
        for bits_left in range(self.bits, 0, -dim.bit_length()):
            num_axes = min(dim, 1 << (bits_left - 1))
            signs = rng.choice(np.float32([-1, 1]), (_ROUNDS, dim, self.tables))
            rotated = pseudo_rotations(unit_vectors, signs)[..., :num_axes]
            projections, vertices = _top_k(
                np.concatenate([rotated, -rotated], axis=2), num_probes
            )
            candidate_buckets = (
                buckets[..., None] * 2 * num_axes + vertices[..., None, :]
            ).reshape(shape)
            candidate_scores = (scores[..., None] + projections[..., None, :]).reshape(
                shape
            )
            scores, top_indices = _top_k(candidate_scores, num_probes)
            buckets = np.take_along_axis(candidate_buckets, top_indices, axis=2)
        return buckets


def pseudo_rotations(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply the norm-preserving pseudo-random rotations given by ``signs[round, axis, rotation]``.

    The result is indexed by ``[vector, rotation, axis]``.
    """
    dim = vectors.shape[1]
    rotated = vectors.T.astype(np.float32)[:, None, :]
    for round_signs in signs:
        rotated = np.ascontiguousarray(rotated * (round_signs[..., None] * dim**-0.5))
        for level in range(dim.bit_length() - 1):
            pairs = rotated.reshape(1 << level, 2, -1)
            pairs[:, 0], pairs[:, 1] = (
                pairs[:, 0] + pairs[:, 1],
                pairs[:, 0] - pairs[:, 1],
            )
    return rotated.transpose(2, 1, 0)


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest values along the last axis, descending, and their indices."""
    if k == 1:
        indices = values.argmax(axis=2, keepdims=True)
    else:
        indices = np.argsort(-values, axis=2, kind="stable")[..., :k]
    return np.take_along_axis(values, indices, axis=2), indices
