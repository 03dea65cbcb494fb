"""Text shingling, MinHash signatures and LSH banding for a given similarity threshold."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    sequence,
    substring,
    transform,
    xxhash64,
)

from palitan.llm import batches

SHINGLE_BYTES = 8

# b-bit MinHash: store only the low 16 bits of each minimum (Li and Koenig, 2010).
_SIGNATURE_DTYPE = np.dtype("<u2")
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters for near-duplicate detection.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text's shingle set holds the 64-bit
    hashes of its word n-grams of length ``shingle_words``; a shorter text forms a single shingle.
    Two sets match if their Jaccard similarity is at least ``threshold``. Banding and signature
    verification each have a false negative rate of at most ``miss_rate`` at the threshold, and a
    much lower rate for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 256
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self._band_miss_rate(1) > self.miss_rate:
            raise ValueError(
                f"{self.n_hashes} hashes cannot find a similarity of {self.threshold}"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss_rate``."""
        sizes = range(1, self.n_hashes + 1)
        return max(
            rows for rows in sizes if self._band_miss_rate(rows) <= self.miss_rate
        )

    @property
    def min_agreement(self) -> int:
        """The highest cutoff on matching signature positions that satisfies ``miss_rate``."""
        n, p = self.n_hashes, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= self.miss_rate for prob in cdf)

    def shingles(self, text: Column) -> Column:
        """Return each text's shingle set as a binary column of sorted hashes."""

        @arrow_udf("binary")
        def shingles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches.iter_text_slices(texts):
                yield pa.array(
                    [hashes.tobytes() for hashes in self._sets(batch)], pa.binary()
                )

        return shingles(text)

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit set ``fingerprint`` and ``signature``."""

        @arrow_udf("n_shingles bigint, fingerprint binary, signature binary")
        def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coeffs = np.random.default_rng(self.seed).integers(
                2**32, size=(2, self.n_hashes)
            )
            factors = (coeffs[0] | 1).astype(np.uint32)
            shifts = coeffs[1].astype(np.uint32)
            for sets in map(self._sets, batches.iter_text_slices(texts)):
                fields = {
                    "n_shingles": [len(hashes) for hashes in sets],
                    "fingerprint": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "signature": [
                        _compute_signature(hashes, factors, shifts) for hashes in sets
                    ],
                }
                yield pa.record_batch(fields).to_struct_array()

        return sketch(text)

    def buckets(self, signature: Column) -> Column:
        """Hash each band of a signature to an LSH bucket id."""
        size = self.band_rows * _SIGNATURE_DTYPE.itemsize
        starts = sequence(
            lit(1), lit(self.n_hashes // self.band_rows * size), lit(size)
        )
        return transform(starts, lambda i: xxhash64(i, substring(signature, i, size)))

    def _band_miss_rate(self, rows_per_band: int) -> float:
        return (1 - self.threshold**rows_per_band) ** (self.n_hashes // rows_per_band)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = batches.split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
        hashes = batches.hash_words(words.distinct)[words.index]
        padded = np.insert(hashes, np.repeat(words.offsets[1:], width - 1), 0)
        shingles = padded[: len(padded) - width + 1]
        for shift in range(1, width):
            shingles = batches.mix64(shingles) + padded[shift:][: len(shingles)]
        shingles = batches.mix64(shingles)

        n_words = np.diff(words.offsets)
        starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
        ends = starts + np.maximum(n_words - width + 1, n_words > 0)
        return [_sorted_unique(shingles[start:end]) for start, end in zip(starts, ends)]


def shingle_items(shingles: bytes) -> np.ndarray:
    """Deserialize a shingle set produced by :meth:`MinHash.shingles`."""
    return np.frombuffer(shingles, np.uint64)


def signature_items(signature: bytes) -> np.ndarray:
    """Encode a signature as (position, value) items, so set overlap counts matching positions."""
    minima = np.frombuffer(signature, _SIGNATURE_DTYPE)
    return np.arange(len(minima), dtype=np.uint64) << np.uint64(16) | minima


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _compute_signature(
    shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray
) -> bytes:
    """Compute a MinHash signature using the hashes ``factor * x + shift`` modulo 2**32."""
    keys = shingles.astype(np.uint32)[:, None]
    minima = np.full(len(factors), 2**32 - 1, np.uint32)
    for start in range(0, len(keys), _SHINGLES_PER_BATCH):
        hashed = keys[start : start + _SHINGLES_PER_BATCH] * factors
        hashed += shifts
        np.minimum(minima, hashed.min(axis=0), out=minima)
    return minima.astype(_SIGNATURE_DTYPE).tobytes()
