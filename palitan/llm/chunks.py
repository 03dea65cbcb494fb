"""Tokenize each distinct word once, which is many times faster than tokenizing each full text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from palitan.llm import batches

ID_BYTES = 4

_MAX_REMEMBERED_BYTES = 24 * 2**20
_CHUNKS_PER_CALL = 256
_PROBE_TEXT = "It's one,  two.\nThree, 4.5 été ...and more. "

_SPACE_BYTE = ord(" ")
_IS_LETTER = np.array([byte < 128 and chr(byte).isalpha() for byte in range(256)])
_MAY_START_CHUNK = np.isin(np.arange(256), list(b" ,."))


class ChunkedEncoder:
    """Splits texts at guaranteed token boundaries and encodes each distinct chunk once.

    A chunk starts at a space that follows non-whitespace, or at a comma or period that follows an
    ASCII letter. Pre-tokenizers that separate words from punctuation also split at these
    positions. ``encode_chunks`` pairs each chunk with its token IDs packed as little-endian int32.
    """

    def __init__(
        self, encode_chunks: Callable[[list[str]], Iterable[tuple[str, bytes]]]
    ) -> None:
        self._encode_chunks = encode_chunks
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets, treating null as empty."""
        data, text_offsets = batches.byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_chunk_starts(data)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = (
            batches.from_bytes(data, boundaries).view(pa.string()).dictionary_encode()
        )
        ids, id_offsets = batches.byte_view(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view("<i4"),
            id_offsets[np.searchsorted(boundaries, text_offsets)] // ID_BYTES,
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(distinct_chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        cache_misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(cache_misses)
        )

        texts = cache_misses.to_numpy(zero_copy_only=False).tolist()
        ids_by_text = dict(self._encode_chunks(texts))
        new_ids = pa.array([ids_by_text[text] for text in texts], self._ids.type)
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        """Reset the cache. Its two parallel arrays use a quarter of the memory of a dict."""
        self._chunks, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.large_binary()
        )


def build_hf_encoder(tokenizer_json: str) -> ChunkedEncoder:
    """Build an encoder backed by the ``tokenizers`` library from a JSON-serialized tokenizer."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Chunks are deduplicated, and the library never frees its cache, so it would only bloat workers.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [idx for text, idx in vocabulary.items() if suffix and text.endswith(suffix)]
    ] = True

    def encode_pretokenized(chunks: list[str]) -> list[bytes]:
        encoding = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        return _split_ids(
            np.array(encoding.ids, "<i4"),
            np.searchsorted(encoding.word_ids, range(len(chunks))),
        )

    def encode_concatenated(words: list[str]) -> list[bytes]:
        """Encode words as one string; twice as fast if each has exactly one end-of-word token."""
        (encoding,) = tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<i4")
        ends = np.flatnonzero(is_word_end[ids]) + 1
        return (
            _split_ids(ids, np.append(0, ends[:-1]))
            if len(ends) == len(words)
            else encode_pretokenized(words)
        )

    def encode_chunks(chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        words, other_chunks = [], []
        for chunk in chunks:
            is_word = suffix and chunk[0] == " " and chunk[1:].isalpha()
            (words if is_word else other_chunks).append(chunk)
        for group, encode in (
            (words, encode_concatenated),
            (other_chunks, encode_pretokenized),
        ):
            for start in range(0, len(group), _CHUNKS_PER_CALL):
                batch = group[start : start + _CHUNKS_PER_CALL]
                yield from zip(batch, encode(batch), strict=True)

    encoder = ChunkedEncoder(encode_chunks)
    chunked_ids, _ = encoder(pa.array([_PROBE_TEXT]))
    if (
        chunked_ids.tolist()
        != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError("the tokenizer's ids for a word depend on the text around it")
    return encoder


def _split_ids(ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
    parts = batches.from_bytes(ids, ID_BYTES * np.append(starts, len(ids)))
    return parts.to_numpy(zero_copy_only=False).tolist()


def _find_chunk_starts(data: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(_MAY_START_CHUNK[data[3:]]) + 3
    prev1 = data[candidates - 1]
    prev2 = data[candidates - 2]
    prev3 = data[candidates - 3]
    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    may_follow_space = (
        (prev1 <= _SPACE_BYTE) | (prev2 == 0xC2) | (prev3 >> 2 == 0xE0 >> 2)
    )
    return candidates[
        np.where(data[candidates] == _SPACE_BYTE, ~may_follow_space, _IS_LETTER[prev1])
    ]
