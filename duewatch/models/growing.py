"""Level-wise tree growth on binned rows, shared by random forests and boosted models."""

from abc import ABC, abstractmethod
from typing import NamedTuple

import numpy as np

from duewatch.functions.matrices import gather
from duewatch.models.preprocessing import MAX_BINS

LEAF = MAX_BINS
MIN_GAIN = 1e-9


class Tree(NamedTuple):
    """Tree nodes in breadth-first order. Bins above a node's ``cut`` go right, and ``cut == LEAF`` marks a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    cover: np.ndarray


def bins_at(
    bins: np.ndarray, offsets: np.ndarray, rows: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Return each row's bin for its node's feature. ``offsets`` locates that feature in the flattened ``bins``."""
    flat_indices = gather(offsets, node)
    flat_indices += rows
    return gather(bins, flat_indices)


class TreeGrower(ABC):
    """Base class for growing a tree from summed row statistics. The last statistic is the node size."""

    @abstractmethod
    def best_splits(self, node_sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's best feature, cut (or ``LEAF``) and left-child sums. Ties go to the first split."""

    @abstractmethod
    def descend(
        self, feature: np.ndarray, cut: np.ndarray, children: np.ndarray, is_last: bool
    ) -> None:
        """Assign rows to the nodes of the next level, whose summed statistics are ``children``."""

    @abstractmethod
    def describe(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's value and cover from its summed statistics."""

    def grow(self, root_sums: np.ndarray, max_depth: int | None) -> Tree:
        """Grow a tree on the rows whose statistics sum to ``root_sums``."""
        sums = [root_sums[:, None]]
        features = []
        cuts = []
        while sums[-1].size and len(cuts) != max_depth:
            feature, cut, left = self.best_splits(sums[-1])
            sums.append(
                np.stack([left, sums[-1] - left], axis=-1)[:, cut != LEAF].reshape(
                    len(left), -1
                )
            )
            features.append(feature)
            cuts.append(cut)
            self.descend(
                feature, cut.astype(np.uint8), sums[-1], len(cuts) == max_depth
            )
        last_level = np.zeros(sums[-1].shape[1], np.int16)
        feature = np.concatenate([*features, last_level])
        cut = np.concatenate([*cuts, last_level + LEAF])
        return Tree(
            feature.astype(np.int16),
            cut.astype(np.int16),
            *self.describe(np.hstack(sums))
        )
