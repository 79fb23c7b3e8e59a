"""Leaf-based tree representation for efficiently scoring many variants of the same row."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from operator import and_

import numpy as np

from duewatch.functions.matrices import gather

_WORD_SIZES = (8, 16, 32, 64)
_SLOTS_PER_INDEX = 8_192
_CHUNK_WORDS = 32_768


def _iter_row_slices(rows: int, words_per_row: int) -> Iterator[slice]:
    step = max(1, _CHUNK_WORDS // max(1, words_per_row))
    return (slice(start, start + step) for start in range(0, rows, step))


class _LeafIndex:
    """Finds the leaves that rows reach by intersecting one bit set per feature.

    Each word of ``bits`` bits represents leaves of a single tree, so at most one of its bits remains set
    (Lucchese et al. 2015, "QuickScorer").
    """

    def __init__(
        self,
        bits: int,
        slots: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        value: np.ndarray,
    ):
        self.words = slots.max() // bits + 1
        self.word_type = np.dtype(f"<u{bits // 8}")
        self.value = np.zeros((self.words, bits + 1))
        self.value[slots // bits, slots % bits] = value
        self.word_starts = np.arange(self.words) * (bits + 1)
        self.thresholds, self.bit_sets = [], []
        for low, high in zip(lower.T, upper.T, strict=True):
            thresholds = np.unique(np.concatenate([low[low > -np.inf], high, [np.inf]]))
            in_bounds = np.zeros((len(thresholds), self.words * bits), bool)
            in_bounds[:, slots] = (thresholds[:, None] > low) & (
                thresholds[:, None] <= high
            )
            self.thresholds.append(thresholds)
            self.bit_sets.append(
                np.packbits(in_bounds, axis=1, bitorder="little").view(self.word_type)
            )

    def accepting(self, features: Sequence[int], values: np.ndarray) -> np.ndarray:
        """Return, for each row of ``values``, a bitmask of the leaves whose bounds on ``features`` contain it."""
        leaf_mask = np.full(
            (len(values), self.words), np.iinfo(self.word_type).max, self.word_type
        )
        for feature, column in zip(features, values.T, strict=True):
            leaf_mask &= self.bit_sets[feature].take(
                self.thresholds[feature].searchsorted(column), axis=0
            )
        return leaf_mask

    def total(self, leaf_mask: np.ndarray) -> np.ndarray:
        """Sum the values of the leaves in ``leaf_mask``. A word with no bits set maps to a trailing zero."""
        return gather(
            self.value, np.bitwise_count(leaf_mask - 1) + self.word_starts
        ).sum(axis=-1)

    def donated_totals(
        self, rows: np.ndarray, donors: np.ndarray, scale: float
    ) -> np.ndarray:
        """Return a features-by-rows matrix of leaf value sums, taking each feature in turn from ``donors``.

        Sums are fixed-point integers in units of ``scale``.
        """
        ranks, donor_ranks = (
            list(map(np.searchsorted, self.thresholds, matrix.T))
            for matrix in (rows, donors)
        )
        bit_sets = [np.ascontiguousarray(bit_set.T) for bit_set in self.bit_sets]
        is_split_feature = np.array(
            [(bit_set != bit_set[0]).any(axis=0) for bit_set in self.bit_sets]
        )
        first_masks = np.array([bit_set[0] for bit_set in self.bit_sets])
        total = np.zeros(len(rows), np.int64)
        deltas = np.zeros(rows.T.shape, np.int64)
        for word, scaled_values in enumerate(
            np.rint(self.value / scale).astype(np.int64)
        ):
            split_features = np.flatnonzero(is_split_feature[:, word])
            masks = [
                gather(bit_sets[feature][word], ranks[feature])
                for feature in split_features
            ]
            base_mask = np.full(
                len(rows),
                np.bitwise_and.reduce(first_masks[~is_split_feature[:, word], word]),
            )
            prefixes, suffixes = (
                list(accumulate(seq, and_, initial=base_mask))
                for seq in (masks, masks[:0:-1])
            )
            baseline = gather(scaled_values, np.bitwise_count(prefixes.pop() - 1))
            total += baseline
            for feature, prefix, suffix in zip(
                split_features, prefixes, suffixes[::-1], strict=False
            ):
                leaf_mask = (
                    gather(bit_sets[feature][word], donor_ranks[feature])
                    & prefix
                    & suffix
                )
                delta = deltas[feature]
                delta += gather(scaled_values, np.bitwise_count(leaf_mask - 1))
                delta -= baseline
        return deltas + total


@dataclass(frozen=True)
class Leaves:
    """The leaves of an ensemble, in tree order. A row reaches a leaf if ``lower < row <= upper`` for every feature.

    ``share`` is, per leaf and feature, the fraction of the training cover that the splits on that
    feature route towards the leaf. A prediction is the sum of the reached leaf values divided by ``divisor``.
    """

    tree: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    share: np.ndarray
    value: np.ndarray
    divisor: int

    @cached_property
    def _indexes(self) -> list[_LeafIndex]:
        _, first_leaf, leaf_counts = np.unique(
            self.tree, return_index=True, return_counts=True
        )
        bits = next(
            (size for size in _WORD_SIZES if size >= leaf_counts.max()), _WORD_SIZES[-1]
        )
        padded = -(-leaf_counts // bits) * bits
        slots = np.arange(len(self.tree)) + np.repeat(
            padded.cumsum() - padded - first_leaf, leaf_counts
        )
        shard_ids, slots = np.divmod(slots, _SLOTS_PER_INDEX)
        masks = [shard_ids == shard_id for shard_id in range(shard_ids.max() + 1)]
        return [
            _LeafIndex(
                bits, slots[mask], self.lower[mask], self.upper[mask], self.value[mask]
            )
            for mask in masks
        ]

    @property
    def base_value(self) -> float:
        """The cover-weighted mean prediction, i.e. the expected output when no features are known."""
        return float(self.value @ self.share.prod(axis=1)) / self.divisor

    def ranked(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode ``rows``, ``lower`` and ``upper`` as feature-major integer ranks for equivalent, faster comparisons."""
        ranks, lower, upper = [], [], []
        for values, low, high in zip(rows.T, self.lower.T, self.upper.T, strict=True):
            bounds = np.unique([low, high])
            ranks.append(np.maximum(bounds.searchsorted(values), 1))
            lower.append(bounds.searchsorted(low))
            upper.append(bounds.searchsorted(high))
        return tuple(
            np.array(seq, np.min_scalar_type(np.max(upper)))
            for seq in (ranks, lower, upper)
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict using the summation order of :meth:`predict_variants`, so the same leaves give identical results."""
        return self.predict_variants(rows, (), np.empty((1, 0)))[:, 0]

    def predict_variants(
        self, rows: np.ndarray, varied_features: Sequence[int], settings: np.ndarray
    ) -> np.ndarray:
        """Return a rows-by-settings matrix of predictions with ``varied_features`` set to each row of ``settings``."""
        fixed = [
            feature
            for feature in range(rows.shape[1])
            if feature not in varied_features
        ]
        totals = np.zeros((len(rows), len(settings)))
        for index in self._indexes:
            variant_masks = index.accepting(varied_features, settings)
            for chunk in _iter_row_slices(len(rows), variant_masks.size):
                totals[chunk] += index.total(
                    index.accepting(fixed, rows[chunk, fixed])[:, None] & variant_masks
                )
        return totals / self.divisor

    def predict_replacements(
        self, rows: np.ndarray, features: Sequence[int], values: np.ndarray
    ) -> np.ndarray:
        """Return predictions where column j has only feature ``features[j]`` replaced by ``values[:, j]``."""
        totals = np.zeros(values.shape)
        for index in self._indexes:
            for chunk in _iter_row_slices(len(rows), index.words):
                masks = [
                    index.accepting([feature], rows[chunk, feature, None])
                    for feature in range(rows.shape[1])
                ]
                base_mask = index.accepting([], rows[chunk, :0])
                prefixes, suffixes = (
                    list(accumulate(seq, and_, initial=base_mask))
                    for seq in (masks, masks[::-1])
                )
                for column, feature in enumerate(features):
                    leaf_mask = index.accepting([feature], values[chunk, column, None])
                    totals[chunk, column] += index.total(
                        leaf_mask & prefixes[feature] & suffixes[-feature - 2]
                    )
        return totals / self.divisor

    def predict_donations(self, rows: np.ndarray, donors: np.ndarray) -> np.ndarray:
        """Return predictions where column j has only feature j replaced by its value in ``donors``.

        Only the trees that split on a feature are re-evaluated. Values are summed as 64-bit fixed-point numbers,
        which is order-independent, so rows that reach the same leaves get identical predictions.
        """
        max_abs_sum = np.maximum.reduceat(
            np.abs(self.value), np.flatnonzero(np.diff(self.tree, prepend=-1))
        ).sum()
        scale = 2.0 ** (int(np.frexp(max_abs_sum)[1]) - 62)
        return (
            sum(index.donated_totals(rows, donors, scale) for index in self._indexes).T
            * scale
            / self.divisor
        )
