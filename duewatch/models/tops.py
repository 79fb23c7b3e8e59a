"""Bit-parallel traversal of the top levels of a tree ensemble, at 64 rows per word.

Sets of rows are stored as bitsets. Each threshold has a bitset of the rows that exceed it, so one AND gives the rows
of a node's right child and one XOR gives those of its left. A row's branch decisions form one byte, its *path*.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from duewatch.functions.matrices import gather

TOP_LEVELS = 8
_MOST_WORDS = 128
_TABLE_WORDS = 1 << 20
_WORDS_PER_NODE = 512
_TREES_PER_BATCH = 32
_BIT_SWAP_MASKS = {4: 0x0F0F0F0F0F0F0F0F, 2: 0x3333333333333333, 1: 0x5555555555555555}


def _transpose_to_paths(decisions: np.ndarray) -> np.ndarray:
    """Convert (level, tree) bitsets to (tree, row) path bytes by transposing each 8-level by 8-row block of bits."""
    for shift, mask in _BIT_SWAP_MASKS.items():
        first, second = decisions.reshape(-1, 2, shift * decisions[0].size).swapaxes(
            0, 1
        )
        delta = ((first >> shift) ^ second) & mask
        second ^= delta
        first ^= delta << shift
    return (
        decisions.swapaxes(0, 1).copy().view(np.uint8).reshape(decisions.shape[1], -1)
    )


class TopLevelIndex:
    """An index of the splits in the top levels of each tree.

    ``feature`` and ``rank`` are (node, tree) matrices holding each split's feature and threshold rank.
    ``threshold_counts`` is the number of thresholds per feature.

    At depth ``d``, path ``p`` reaches node ``2**d - 1 + p``. Bit ``d`` is set if the row branches right at that depth.
    """

    def __init__(
        self, feature: np.ndarray, rank: np.ndarray, threshold_counts: Sequence[int]
    ):
        # Allocate bitsets only for thresholds in use, plus a trailing sentinel per feature that no row exceeds.
        ends = np.cumsum(np.add(threshold_counts, 1)) - 1
        self.starts = ends - threshold_counts
        threshold_indices = np.minimum(
            gather(self.starts, feature) + rank, gather(ends, feature)
        )
        is_used = np.zeros(ends[-1] + 1, bool)
        is_used[threshold_indices] = is_used[ends] = True
        self.slots = np.cumsum(is_used) - is_used
        self.tests, self.sets = (
            gather(self.slots, threshold_indices),
            int(self.slots[-1]) + 1,
        )
        self.rows_at_once = 64 * min(_MOST_WORDS, math.ceil(_TABLE_WORDS / self.sets))

    def _above(self, ranks: np.ndarray) -> np.ndarray:
        """Build a bitset of the rows that exceed each threshold.

        In a bitset of ``n`` bytes, row ``r`` is bit ``r // n`` of byte ``r % n``.
        """
        num_bytes = 8 * math.ceil(ranks.shape[1] / 64)
        bit_idx, byte_idx = np.divmod(np.arange(ranks.shape[1]), num_bytes)
        bitsets = np.zeros((self.sets, num_bytes), np.uint8)
        row_masks = (1 << bit_idx).astype(np.uint8)
        for start, feature_ranks in zip(self.starts, ranks, strict=True):
            np.add.at(
                bitsets.ravel(),
                gather(self.slots[start:], feature_ranks) * num_bytes + byte_idx,
                row_masks,
            )
        bitsets = bitsets.view(np.uint64)
        for feature_bitsets in np.split(bitsets, self.slots[self.starts[1:]]):
            np.bitwise_or.accumulate(feature_bitsets, out=feature_bitsets)
        return np.invert(bitsets, out=bitsets)

    @staticmethod
    def _descend(
        bitsets: np.ndarray, bitset_indices: np.ndarray, decisions: np.ndarray
    ) -> None:
        """Fill ``decisions`` in place with bitsets of the rows that branch right, indexed by (level, tree)."""
        node_bitsets = np.empty(
            (len(bitset_indices) + 1, *decisions.shape[1:]), np.uint64
        )
        node_bitsets[0] = np.iinfo(np.uint64).max
        for level in range(len(bitset_indices).bit_length()):
            width = 2**level
            left = node_bitsets[:width]
            right = node_bitsets[width : 2 * width]
            bitsets.take(
                bitset_indices[width - 1 : 2 * width - 1],
                axis=0,
                out=right,
                mode="wrap",
            )
            right &= left
            np.bitwise_or.reduce(right, out=decisions[level])
            if 2 * width < len(node_bitsets):
                left ^= right

    def paths(self, ranks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's row paths. ``ranks`` is a (feature, row) matrix covering at most ``rows_at_once`` rows."""
        bitsets = self._above(ranks)
        step = _WORDS_PER_NODE // bitsets.shape[1]
        for start in range(0, self.tests.shape[1], _TREES_PER_BATCH):
            bitset_indices = self.tests[:, start : start + _TREES_PER_BATCH]
            decisions = np.zeros(
                (TOP_LEVELS, bitset_indices.shape[1], bitsets.shape[1]), np.uint64
            )
            for tree in range(0, bitset_indices.shape[1], step):
                self._descend(
                    bitsets,
                    bitset_indices[:, tree : tree + step],
                    decisions[:, tree : tree + step],
                )
            yield from _transpose_to_paths(decisions)[:, : ranks.shape[1]]
