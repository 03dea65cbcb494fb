"""Cross-polytope locality-sensitive hashing (LSH) with multiprobe (Andoni et al., 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SIGN_FLIPS = 3


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``n_tables`` tables of ``2 ** n_bits`` buckets for ``n_dims``-dimensional vectors.

    Each hash function rotates a vector and returns its nearest signed axis. A bucket ID
    concatenates enough hashes to fill ``n_bits``, with the last one restricted to fewer axes if
    needed. Hashes depend only on a vector's direction.
    """

    n_dims: int
    n_bits: int
    n_tables: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket ID of each vector in the given table."""
        bucket = np.zeros(len(vectors), np.int64)
        for scores in self._axis_closeness(vectors, table):
            bucket = bucket * scores.shape[1] + scores.argmax(axis=1)
        return bucket

    def probes(self, vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return the buckets most likely to hold each vector's neighbours, its own bucket first."""
        bucket = np.zeros((len(vectors), 1), np.int64)
        cost = np.zeros((len(vectors), 1))
        for scores in self._axis_closeness(vectors, table):
            axes = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
            score_gap = scores.max(axis=1)[:, None] - np.take_along_axis(
                scores, axes, 1
            )
            # Prune: the i-th best prefix with the j-th best axis cannot rank in the top i * j - 1.
            ranks = np.outer(np.arange(cost.shape[1]) + 1, np.arange(axes.shape[1]) + 1)
            prefix, axis = np.nonzero(ranks <= n_probes)
            cost = cost[:, prefix] + score_gap[:, axis]
            bucket = bucket[:, prefix] * scores.shape[1] + axes[:, axis]
            best = np.argsort(cost, axis=1, kind="stable")[:, :n_probes]
            cost = np.take_along_axis(cost, best, 1)
            bucket = np.take_along_axis(bucket, best, 1)
        return bucket

    def _axis_closeness(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the rotated unit vectors' projections onto the signed axes, per hash function."""
        padded_dims = 1 << (self.n_dims - 1).bit_length()
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((padded_dims, len(vectors)), np.float32)
        unit_vectors[: self.n_dims] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        rng = np.random.default_rng([self.seed, table])
        for bits_left in range(self.n_bits, 0, -padded_dims.bit_length()):
            rotated = unit_vectors
            for signs in rng.choice(np.float32([-1, 1]), (_SIGN_FLIPS, padded_dims, 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 2 ** (bits_left - 1)].T
            yield np.hstack([projections, -projections])


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-two length."""
    size = len(columns)
    for level in range(size.bit_length() - 1):
        upper, lower = columns.reshape(2**level, 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(size, -1) / size**0.5
