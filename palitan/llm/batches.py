"""Vectorized helpers for the Arrow text batches that Spark passes to a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working memory is a small multiple of this size, or of a single text if that is larger.
SLICE_BYTES = 4 * 2**20


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[index[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)), len(texts)
        )
        yield slice(start, end)
        start = end


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Iterate over the texts of all batches in slices of about ``SLICE_BYTES``."""
    return (texts[text_slice] for texts in batches for text_slice in iter_slices(texts))


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at the given byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def split_segments(
    offsets: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments every ``max_length`` elements; return part offsets and parent segment IDs."""
    n_parts = -(-np.diff(offsets) // max_length)
    segment_ids = np.repeat(np.arange(len(n_parts)), n_parts)
    part_indices = (
        np.arange(len(segment_ids)) - lengths_to_offsets(n_parts)[segment_ids]
    )
    return (
        np.append(offsets[segment_ids] + part_indices * max_length, offsets[-1]),
        segment_ids,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
