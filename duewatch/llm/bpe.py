"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary. Both need one scan and no shuffle."""

import json
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from duewatch.errors import InputRefused, SizeLimitError
from duewatch.llm.batches import list_offsets, apply_text_udf, raw_bytes
from duewatch.llm.pieces import PreTokenizer

MAX_FILE_BYTES = 64 << 20
_REMEMBERED_PIECES = 500_000
_REMEMBERED_CHARS = 40
_REMOVED = -1

Merges = dict[tuple[int, int], tuple[int, int]]


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges until none remain, lowest rank first, then leftmost. ``merges`` maps a pair to (rank, id).

    Symbols are stored in a doubly linked list and candidate merges in a heap. Stale heap entries are skipped
    when popped (lazy deletion), so ``n`` symbols take ``O(n log n)`` time.
    """
    heap = [
        (merges[pair], index)
        for index, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]
    heapify(heap)
    symbols = [*symbols, _REMOVED]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    while heap:
        merge, left = heappop(heap)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) != merge:
            continue
        predecessor = prev_index[left]
        successor = next_index[right]
        merged_id = merge[1]
        symbols[left], symbols[right] = merged_id, _REMOVED
        next_index[left], prev_index[successor] = successor, left
        if merge := merges.get((symbols[predecessor], merged_id)):
            heappush(heap, (merge, predecessor))
        if merge := merges.get((merged_id, symbols[successor])):
            heappush(heap, (merge, left))
    return [symbol for symbol in symbols if symbol != _REMOVED]


class _Encoder(dict):
    """Maps a pre-token to its packed token ids, with a bounded cache for short pre-tokens."""

    def __init__(self, vocabulary: dict):
        self.byte_ids = vocabulary["byte_ids"]
        self.merges = vocabulary["merges"]
        self.added = {
            text: array("i", [token_id]).tobytes()
            for text, token_id in vocabulary["added"].items()
        }
        added_token_pattern = "|".join(
            map(regex.escape, sorted(self.added, key=len, reverse=True))
        )
        self.split_at_added = regex.compile(f"({added_token_pattern or '(?!)'})").split
        self.pieces = PreTokenizer()

    def __missing__(self, pre_token: str) -> bytes:
        ids = array(
            "i",
            merge_symbols(
                [self.byte_ids[byte] for byte in pre_token.encode()], self.merges
            ),
        ).tobytes()
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(pre_token) <= _REMEMBERED_CHARS:
            self[pre_token] = ids
        return ids

    def _packed_ids(self, text: str) -> bytes:
        return b"".join(
            self.added.get(segment)
            or b"".join(map(self.__getitem__, self.pieces(segment)))
            for segment in self.split_at_added(text)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = raw_bytes(
            pa.array(map(self._packed_ids, texts.to_pylist()), pa.large_binary())
        )
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view(np.int32)
        )


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Decode id lists to text. ``tokens`` holds the bytes for each id, plus a final empty entry for unknown ids."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = raw_bytes(
        tokens.take(np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1))
    )
    bounds = pairwise(offsets[list_offsets(id_lists)])
    return pa.array(
        [data[start:end].tobytes().decode(errors="replace") for start, end in bounds],
        pa.string(),
    )


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, else the next code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(fallback_chars)
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config.get("model", {})
    pre_tok = config.get("pre_tokenizer") or {}
    unsupported = [
        model.get("type") != "BPE"
        or not set(_byte_alphabet()) <= model["vocab"].keys(),
        pre_tok.get("type") != "ByteLevel"
        or pre_tok.get("add_prefix_space")
        or not pre_tok.get("use_regex", True),
        config.get("normalizer"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config.get("added_tokens", [])
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise InputRefused(
            "Only plain byte-level BPE is supported: all 256 bytes, no normaliser, affixes or dropout"
        )


def _read_vocabulary(path: Path) -> dict:
    if path.stat().st_size > MAX_FILE_BYTES:
        raise SizeLimitError(
            f"A tokenizer file is broadcast, and so may have at most {MAX_FILE_BYTES} bytes"
        )
    config = json.loads(path.read_bytes())
    _validate_byte_level_bpe(config)
    ids = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    added_tokens = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
    tokens = {
        token_id: (
            text.encode()
            if text in added_tokens
            else text.translate(char_to_byte).encode("latin-1")
        )
        for text, token_id in (ids | added_tokens).items()
    }
    return {
        "byte_ids": [ids[char] for char in alphabet],
        "merges": {
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        },
        "added": added_tokens,
        "strings": pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        ),
    }


class BytePairCodec:
    """Column expressions for encoding and decoding that match the ``tokenizers`` library for the same JSON file.

    ``path`` is a file on the driver; a bare file name is resolved against the ``TOKENIZER_DIR`` directory. No special
    tokens, padding or truncation are applied, regardless of text or word length. Added tokens in the text, such as
    ``<|endoftext|>``, map to their own ids. Rows are processed independently, so duplicates get identical results.
    """

    def __init__(self, spark: SparkSession, path: str):
        resolved_path = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ.get("TOKENIZER_DIR", ""), path)
        )
        if not resolved_path.is_file():
            raise InputRefused(f"There is no tokenizer file {resolved_path}")
        self._vocabulary = spark.sparkContext.broadcast(_read_vocabulary(resolved_path))
        self._encoder: _Encoder | None = None

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        if self._encoder is None:
            self._encoder = _Encoder(self._vocabulary.value)
        return self._encoder.encode(texts)

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        return _decode(id_lists, self._vocabulary.value["strings"])

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. Null or empty text produces an empty array."""
        return apply_text_udf(self._encode, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

        @arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._decode, batches)

        return decode_udf(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of ``token_ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self._encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["token_ids", "decoded"]
            )

        return apply_text_udf(
            encode_and_decode, text, "token_ids array<int>, decoded string"
        )
