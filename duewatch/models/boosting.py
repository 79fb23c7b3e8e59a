"""Second-order gradient boosting with L2 leaf regularization and a minimum Hessian per leaf, which MLlib lacks.

Every split depends on derivatives computed from all earlier trees. On a full table that would take one scan per
level of every tree, 1,500 for 300 trees of depth 5, so each model is fitted by a single task on a bounded sample.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from duewatch.functions.matrices import iter_chunk_slices, gather
from duewatch.models.growing import LEAF, MIN_GAIN, TreeGrower, Tree, bins_at
from duewatch.models.preprocessing import MAX_BINS, TrainingSet
from duewatch.models.samples import Samples, TreeSettings
from duewatch.models.trees import TreeEnsemble


@dataclass(frozen=True, kw_only=True)
class BoostingSettings(TreeSettings):
    max_depth: int = 5
    learning_rate: float = 0.05
    row_sampling: float = 0.85
    feature_sampling: float = 0.85
    min_child_weight: float = 5.0
    leaf_penalty: float = 1.0


class _BoostedTree(TreeGrower):
    """Grows a tree from gradient and Hessian statistics, which are 0 for rows outside the tree's subsample.

    Both are packed into the complex ``derivatives`` so they are summed in one pass. ``ends`` holds each row's leaf.
    """

    def __init__(
        self,
        bins: np.ndarray,
        derivatives: np.ndarray,
        settings: BoostingSettings,
        features: np.ndarray,
    ):
        self.bins = bins
        self.derivatives = derivatives
        self.settings = settings
        self.features = features
        self.rows = np.arange(len(derivatives))
        self.node = np.zeros(len(derivatives), np.intp)
        self.ends = np.zeros(len(derivatives), np.int32)
        self.nodes_above = 0
        self.level = None
        self.parents = None

    def _histograms(self) -> np.ndarray:
        """Build this level's histograms by scanning the sibling estimated to be smaller and subtracting from the parent."""
        num_nodes = 1 if self.parents is None else len(self.parents)
        histograms = np.zeros((len(self.features), num_nodes * MAX_BINS), complex)
        sums = (
            histograms.view(float)
            .reshape(-1, num_nodes, MAX_BINS, 2)
            .transpose(3, 1, 0, 2)
        )
        columns = [
            (histogram, self.bins[feature])
            for histogram, feature in zip(histograms, self.features, strict=True)
        ]
        if self.parents is None:
            for chunk in iter_chunk_slices(len(self.rows)):
                for histogram, column in columns:
                    np.add.at(
                        histogram,
                        column[chunk].astype(np.intp),
                        self.derivatives[chunk],
                    )
            return sums
        sampled_sizes = np.bincount(self.node[::16], minlength=2 * num_nodes)
        smaller_siblings = 2 * np.arange(num_nodes) + sampled_sizes.reshape(
            -1, 2
        ).argmin(axis=1)
        scan_indexes = np.flatnonzero(
            gather(
                np.bincount(smaller_siblings, minlength=len(sampled_sizes)) > 0,
                self.node,
            )
        )
        for chunk in iter_chunk_slices(len(scan_indexes)):
            rows = gather(self.rows, scan_indexes[chunk])
            bin_offsets = (gather(self.node, scan_indexes[chunk]) >> 1) * MAX_BINS
            derivatives = gather(self.derivatives, rows)
            for histogram, column in columns:
                np.add.at(histogram, bin_offsets + gather(column, rows), derivatives)
        level_histograms = np.empty((2, len(sampled_sizes), *sums.shape[2:]))
        (
            level_histograms[:, smaller_siblings],
            level_histograms[:, smaller_siblings ^ 1],
        ) = (sums, self.level[:, self.parents] - sums)
        return level_histograms

    def _newton_step(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] / (sums[1] + (self.settings.leaf_penalty + np.finfo(float).tiny))

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        """Return each leaf's structure score. Split gain is the sum of the children's scores minus the parent's."""
        return sums[0] * self._newton_step(sums)

    def best_splits(self, node_sums: np.ndarray) -> tuple[np.ndarray, ...]:
        self.level = self._histograms()
        left_sums = self.level.cumsum(axis=-1).reshape(*node_sums.shape, -1)
        is_nonempty = self.level[-1].reshape(left_sums.shape[1:]) > MIN_GAIN
        min_child_hessian = np.minimum(
            left_sums[-1], node_sums[-1, :, None] - left_sums[-1]
        )
        candidates = np.flatnonzero(
            is_nonempty
            & (min_child_hessian >= max(self.settings.min_child_weight, MIN_GAIN))
        )
        candidate_sums = left_sums.reshape(len(left_sums), -1).take(candidates, axis=1)
        scores = np.full(is_nonempty.shape, -np.inf)
        scores.ravel()[candidates] = self._merit(candidate_sums) + self._merit(
            node_sums.take(candidates // left_sums.shape[-1], axis=1) - candidate_sums
        )
        nodes = np.arange(len(scores))
        best = scores.argmax(axis=1)
        has_gain = scores[nodes, best] - self._merit(node_sums) > MIN_GAIN
        return (
            self.features[best // MAX_BINS],
            np.where(has_gain, best % MAX_BINS, LEAF),
            left_sums[:, nodes, best],
        )

    def descend(
        self,
        feature: np.ndarray,
        split_bin: np.ndarray,
        children: np.ndarray,
        is_last: bool,
    ) -> None:
        is_split = split_bin != LEAF
        feature_offsets = feature * self.bins.shape[1]
        num_active = 0
        left_child, self.parents = 2 * np.cumsum(is_split) - 2, np.flatnonzero(is_split)
        for chunk in iter_chunk_slices(len(self.rows)):
            rows, node = self.rows[chunk], self.node[chunk]
            if len(self.parents) < len(is_split):
                is_active = gather(is_split, node)
                self.ends[rows[~is_active]] = self.nodes_above + node[~is_active]
                rows, node = rows[is_active], node[is_active]
            node = gather(left_child, node) + (
                bins_at(self.bins, feature_offsets, rows, node)
                > gather(split_bin, node)
            )
            if is_last:
                self.ends[rows] = self.nodes_above + len(is_split) + node
            else:
                (
                    self.rows[num_active : num_active + len(rows)],
                    self.node[num_active : num_active + len(rows)],
                ) = (rows, node)
                num_active += len(rows)
        self.rows, self.node, self.nodes_above = (
            self.rows[:num_active],
            self.node[:num_active],
            self.nodes_above + len(is_split),
        )

    def describe(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -self.settings.learning_rate * self._newton_step(sums), sums[1]


def sample_features_and_rows(
    settings: BoostingSettings, tree_index: int, features: int, rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled feature indexes and the boolean row mask for one tree."""
    rng = np.random.default_rng([settings.seed, tree_index])
    sampled_features = rng.permutation(features)[
        : max(1, int(features * settings.feature_sampling))
    ]
    return (
        np.sort(sampled_features),
        rng.random(rows, np.float32) < settings.row_sampling,
    )


def boost(
    bins: np.ndarray, outcomes: np.ndarray, settings: BoostingSettings
) -> Iterator[Tree]:
    """Lazily fit one tree per boosting round. Margins and derivatives are updated in place to limit memory use."""
    positive_weight = (len(outcomes) - outcomes.sum()) / max(outcomes.sum(), 1)
    margins = np.zeros(len(outcomes))
    derivatives = np.empty(len(outcomes), complex)

    def fit_tree(tree_index: int) -> Tree:
        features, is_sampled = sample_features_and_rows(
            settings, tree_index, *bins.shape
        )
        for chunk in iter_chunk_slices(len(outcomes)):
            probabilities = 1 / (1 + np.exp(-margins[chunk]))
            sample_weights = (
                np.where(outcomes[chunk], positive_weight, 1.0) * is_sampled[chunk]
            )
            derivatives.real[chunk] = sample_weights * (probabilities - outcomes[chunk])
            derivatives.imag[chunk] = (
                sample_weights * probabilities * (1 - probabilities)
            )
        grower = _BoostedTree(bins, derivatives, settings, features)
        tree = grower.grow(
            np.array([derivatives.real.sum(), derivatives.imag.sum()]),
            settings.max_depth,
        )
        for chunk in iter_chunk_slices(len(outcomes)):
            margins[chunk] += gather(tree.value, grower.ends[chunk])
        return tree

    return map(fit_tree, range(settings.trees))


def fit_boosted_trees(
    rows: DataFrame, requests: Sequence[tuple[TrainingSet, BoostingSettings]]
) -> list[TreeEnsemble]:
    """Fit log-loss models with balanced class weights on non-empty training sets.

    The tree outputs of a model sum to log-odds.
    """
    models = {
        model_index: (*request, 1) for model_index, request in enumerate(requests)
    }
    tasks = [
        (training_set, settings, partial(boost, settings=settings), [model_index])
        for model_index, (training_set, settings) in enumerate(requests)
    ]
    return list(Samples(rows, requests).ensembles(models, tasks).values())
