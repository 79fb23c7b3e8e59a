"""Compact tree representation for scoring, using 16 bytes per node.

The top levels are traversed for many rows at once using bitsets. Each deeper level takes two lookups per row.
"""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from duewatch.errors import SizeLimitError
from duewatch.functions.matrices import CHUNK_ROWS, gather
from duewatch.models.tops import TOP_LEVELS, TopLevelIndex

# About 500 MB of arrays.
MAX_SCORING_NODES = 32_000_000
_LEVELS_FOR_ALL_ROWS, _LEVELS_PER_CHECK = 12, 4


@dataclass(frozen=True)
class Routes:
    """A bit-packed tree ensemble that compares values by their rank among each feature's ``thresholds``.

    Each node is one integer in ``steps``. The low bits hold the feature's offset in the rank table, the bits from
    ``rank_shift`` hold the complement of the threshold's rank, and the bits from ``child_shift`` hold the left child
    index. Adding a rank above the threshold's carries into the child index, which selects the right child.
    A leaf is its own left child and never produces a carry.
    """

    thresholds: list[np.ndarray]
    steps: np.ndarray
    rank_shift: int
    child_shift: int
    value: np.ndarray
    roots: np.ndarray
    depths: np.ndarray
    divisor: int

    @classmethod
    def of(
        cls,
        width: int,
        feature: np.ndarray,
        threshold: np.ndarray,
        left: np.ndarray,
        **kwargs,
    ) -> "Routes":
        """Pack the node arrays. Every right child must directly follow its left sibling."""
        is_split = left != np.arange(len(left), dtype=left.dtype)
        thresholds = [
            np.unique(threshold[is_split & (feature == feature_idx)])
            for feature_idx in range(width)
        ]
        rank_shift = (width * CHUNK_ROWS).bit_length()
        rank_bits = max(map(len, thresholds)).bit_length()
        if rank_shift + rank_bits + len(left).bit_length() > 63:
            raise SizeLimitError(
                f"A model of {len(left)} nodes over {width} features has too many distinct thresholds"
            )
        packed_nodes = np.left_shift(left, rank_shift + rank_bits, dtype=np.int64)
        for feature_idx, feature_thresholds in enumerate(thresholds):
            nodes = np.flatnonzero(is_split & (feature == feature_idx))
            complement = (
                2**rank_bits - 1 - feature_thresholds.searchsorted(threshold[nodes])
            )
            packed_nodes[nodes] += (complement << rank_shift) + feature_idx * CHUNK_ROWS
        return cls(
            thresholds, packed_nodes, rank_shift, rank_shift + rank_bits, **kwargs
        )

    def _tops(self) -> tuple[TopLevelIndex, np.ndarray]:
        """Return an index of the top levels and a (tree, path) matrix of the node where each path ends."""
        levels = min(self.depths.max(initial=0), TOP_LEVELS)
        node = self.roots[None]
        packed_nodes = np.zeros((2**levels - 1, len(self.roots)), np.int64)
        for _ in range(levels):
            packed_level = packed_nodes[len(node) - 1 : 2 * len(node) - 1] = gather(
                self.steps, node
            )
            left = packed_level >> self.child_shift
            node = np.concatenate([left, left + (left != node)])
        feature = (packed_nodes & (2**self.rank_shift - 1)) // CHUNK_ROWS
        rank = (~packed_nodes & (2**self.child_shift - 1)) >> self.rank_shift
        return (
            TopLevelIndex(feature, rank, list(map(len, self.thresholds))),
            node.T.copy(),
        )

    def _down(
        self, ranks: np.ndarray, rows: np.ndarray, node: np.ndarray, levels: int
    ) -> np.ndarray:
        for _ in range(levels):
            node = gather(self.steps, node)
            rank_indices = node & (2**self.rank_shift - 1)
            rank_indices += rows
            node += gather(ranks, rank_indices)
            node >>= self.child_shift
        return node

    def _leaves(self, ranks: np.ndarray, node: np.ndarray, depth: int) -> np.ndarray:
        """Return each row's leaf, starting from its node below the top levels.

        In deep trees, rows that have reached a leaf are periodically dropped from the traversal.
        """
        rows = np.arange(len(node))
        leaves = node = self._down(
            ranks, rows, node, min(depth, _LEVELS_FOR_ALL_ROWS) - TOP_LEVELS
        )
        for _ in range(_LEVELS_FOR_ALL_ROWS, depth, _LEVELS_PER_CHECK):
            active_indices = np.flatnonzero(
                gather(self.steps, node) >> self.child_shift != node
            )
            rows = gather(rows, active_indices)
            leaves[rows] = node = self._down(
                ranks, rows, gather(node, active_indices), _LEVELS_PER_CHECK
            )
        return leaves

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Score each row. Trees are summed sequentially so a result does not depend on other rows in the batch."""
        total = np.zeros(len(rows))
        ranks = np.zeros((len(self.thresholds), CHUNK_ROWS), np.int64)
        top_index, end_nodes = self._tops()
        trees = list(
            zip(
                self.depths.tolist(),
                end_nodes,
                gather(self.value, end_nodes),
                strict=True,
            )
        )
        for start in range(0, len(rows), top_index.rows_at_once):
            batch, batch_total = (
                array[start : start + top_index.rows_at_once] for array in (rows, total)
            )
            for rank, thresholds, values in zip(
                ranks, self.thresholds, batch.T, strict=True
            ):
                rank[: len(values)] = np.where(
                    np.isnan(values), 0, thresholds.searchsorted(values)
                )
            shifted_ranks = ranks.ravel() << self.rank_shift
            for (depth, nodes, values), paths in zip(
                trees, top_index.paths(ranks[:, : len(batch)]), strict=True
            ):
                if depth > TOP_LEVELS:
                    batch_total += gather(
                        self.value,
                        self._leaves(shifted_ranks, gather(nodes, paths), depth),
                    )
                else:
                    batch_total += gather(values, paths)
        return total / self.divisor

    def broadcast(self) -> Broadcast:
        """Broadcast the fields as a dictionary, since this class may not be installed on executors."""
        if len(self.steps) > MAX_SCORING_NODES:
            raise SizeLimitError(
                f"A model of {len(self.steps)} nodes is too large to broadcast"
            )
        return SparkSession.active().sparkContext.broadcast(vars(self))
