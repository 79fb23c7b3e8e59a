"""Vectorised word and bigram hashing for batches of texts, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duewatch.llm.batches import raw_bytes

_SPACE, _LETTER, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [
        _LETTER if code > 127 or chr(code).isalnum() else _MARK if code > 32 else _SPACE
        for code in range(256)
    ],
    np.uint8,
)
_HASH_BASE = 0x9E3779B97F4A7C15


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that all hash bits are equally well mixed."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """Lowercased words from a batch of texts: alphanumeric runs, plus punctuation runs if ``marks`` is set.

    All non-ASCII characters count as letters. ``starts`` and ``ends`` are offsets into ``data``, the concatenated
    bytes of all texts, and ``owners`` holds the index of the text containing each word.
    """

    def __init__(self, texts: pa.Array, marks: bool = False):
        self.data, offsets = raw_bytes(pc.utf8_lower(texts))
        byte_classes = _BYTE_CLASSES.take(self.data)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        run_classes = byte_classes[boundaries[:-1]]
        word_runs = np.flatnonzero(
            run_classes != _SPACE if marks else run_classes == _LETTER
        )
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.owners = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self.starts, offsets))
        )

        # Prefix sums of a polynomial rolling hash modulo 2**64, used to derive the hash of any byte range.
        self._sums = np.zeros(len(byte_classes) + 1, np.uint64)
        np.cumsum(
            self.data * _powers(_HASH_BASE, len(byte_classes)), out=self._sums[1:]
        )
        self._to_origin = _powers(pow(_HASH_BASE, -1, 1 << 64), len(byte_classes))[
            self.starts
        ]

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``stem_bytes`` bytes if given."""
        ends = (
            self.ends
            if stem_bytes is None
            else np.minimum(self.ends, self.starts + stem_bytes)
        )
        return _mix64((self._sums[ends] - self._sums[self.starts]) * self._to_origin)


def bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a hash for each pair of consecutive words."""
    return _mix64(hashes[:-1] * np.uint64(_HASH_BASE) + hashes[1:])


def append_bigrams(
    unigrams: np.ndarray, bigrams: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all unigrams followed by the bigrams that do not cross a group boundary, and the group id of each."""
    same_group = group_ids[1:] == group_ids[:-1]
    return np.concatenate([unigrams, bigrams[same_group]]), np.concatenate(
        [group_ids, group_ids[1:][same_group]]
    )
