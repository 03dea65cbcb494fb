"""Byte-level BPE column functions that match the output of the ``tokenizers`` library."""

import json
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from palitan.llm import batches
from palitan.llm.backtracking import BacktrackingEncoder
from palitan.llm.chunks import ChunkedEncoder
from palitan.llm.frames import with_fields


class ByteBpe:
    """The vocabulary of a byte-level BPE ``tokenizer.json``.

    Special tokens are recognised where a text spells them, and none is added. Truncation and
    padding are not applied. A file with other settings that change the ids is refused.
    """

    def __init__(self, tokenizer_path: str) -> None:
        with open(tokenizer_path, encoding="utf-8") as file:
            self._source = file.read()
        spec = json.loads(self._source)
        _require_plain_byte_level(spec)
        self._token_bytes = _token_bytes(spec)

    def encode(self, text: Column) -> Column:
        """Encode each full text as token IDs. Null or empty text produces an empty array."""

        @arrow_udf("array<int>")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encode(texts)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to text, including special tokens. A null array gives an empty string.

        Null and unknown IDs are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return self._decode(id_lists)

        return decode(ids)

    def with_round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode ``text`` in one pass, adding ``ids`` and ``decoded`` columns.

        Rows are processed independently. Columns with either name are replaced; others are kept.
        """

        @arrow_udf("ids array<int>, decoded string")
        def round_trip(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encode(texts):
                yield pa.StructArray.from_arrays(
                    [ids, self._decode(ids)], ["ids", "decoded"]
                )

        return with_fields(docs, round_trip("text"), ["ids", "decoded"])

    def _encode(self, texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for text_slice in batches.iter_text_slices(texts):
            encoder = encoder or build_text_encoder(json.loads(self._source))
            ids, offsets = encoder(text_slice)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each ID list by looking up and concatenating its tokens' bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._token_bytes)))
        data, token_offsets = batches.byte_view(self._token_bytes.take(valid_ids))
        n_ids = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = batches.from_bytes(
            data, token_offsets[batches.lengths_to_offsets(n_ids)]
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def build_text_encoder(spec: dict) -> ChunkedEncoder:
    """Build an encoder from a parsed tokenizer file. It holds caches, so build one per task."""
    encode_word = BacktrackingEncoder(
        spec["model"]["vocab"], _parse_merges(spec)
    ).encode
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    pattern = (
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    split_on_special_tokens = re.compile(f"({pattern})").split

    def encode_chunk(chunk: str) -> bytes:
        ids = []
        for part in split_on_special_tokens(chunk):
            if part in special_tokens:
                ids.append(special_tokens[part])
            else:
                for word, _ in pre_tokenize(part):
                    ids += encode_word(word)
        return struct.pack(f"<{len(ids)}i", *ids)

    return ChunkedEncoder(lambda chunks: zip(chunks, map(encode_chunk, chunks)))


def _parse_merges(spec: dict) -> list[list[str]]:
    """Parse the merge pairs, which older files store as space-separated strings."""
    return [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]


def _token_bytes(spec: dict) -> pa.Array:
    """Return a binary array of token bytes, indexed by token ID."""
    # Printable Latin-1 bytes map to themselves; other bytes map to code points starting at 256.
    code_points = sorted(map(ord, ByteLevel.alphabet()))
    unprintable_bytes = sorted(set(range(256)).difference(code_points))
    to_latin1 = dict(zip(code_points[-len(unprintable_bytes) :], unprintable_bytes))
    vocabulary = spec["model"]["vocab"].items()
    tokens = {
        token: text.translate(to_latin1).encode("latin-1") for text, token in vocabulary
    }
    tokens |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return pa.array(
        [tokens.get(token, b"") for token in range(max(tokens) + 1)], pa.large_binary()
    )


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, model_options))
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not spec["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(re.search("[ ,.]", token["content"]) for token in added)
    )
    if not is_supported:
        raise ValueError("the tokenizer is not plain byte-level BPE")
