"""Class-balanced random forests, with the trees of all forests in a study distributed across the tasks of one job.

The studies fit up to 27 forests of 300 trees. MLlib fits them sequentially and shuffles one object per tree node,
which costs seconds per forest even on small datasets. Each tree's RNG is derived from the seed and the tree index,
so a forest does not depend on file layout, partitioning or the other forests in a study. Forests with the same sample
and seed have identical bootstraps, so a task draws each bootstrap once and reuses it for all of those forests.
"""

import math
from collections.abc import Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain

import numpy as np
from pyspark.sql import DataFrame

from duewatch.functions.matrices import iter_chunk_slices, gather
from duewatch.models.growing import LEAF, MIN_GAIN, TreeGrower, Tree, bins_at
from duewatch.models.node_rows import NodeRows, BinnedRecords
from duewatch.models.preprocessing import MAX_BINS, Inputs, TrainingSet
from duewatch.models.samples import Samples, Task, TreeSettings, sample_key
from duewatch.models.trees import MAX_BROADCAST_NODES, TreeEnsemble

_LEAST_TREES_PER_TASK, _TASKS_PER_CORE = 5, 3
_COUNT_BITS = 21
_CELLS_PER_BATCH = 65_536
_LARGE_NODE_ROWS = 2_000
# The probability that a bootstrap draws a row more often than this is below 1e-500.
_MAX_DRAWS = 255


@dataclass(frozen=True, kw_only=True)
class ForestSettings(TreeSettings):
    """Random forest hyperparameters.

    ``max_depth=None`` means unlimited depth. ``features_per_split=None`` uses the square root of the feature count,
    rounded down.
    """

    max_depth: int | None = 8
    min_leaf_rows: int = 20
    features_per_split: int | None = None

    def most_nodes(self, rows: int) -> int:
        """Return an upper bound on the node count of one tree trained on ``rows`` rows."""
        return 2 * min(
            math.ceil(min(rows, self.max_rows) / self.min_leaf_rows),
            2 ** (self.max_depth or 62),
        )


class _Sample:
    """Binned rows to bootstrap from. A drawn row's statistics are (negative draw count, positive draw count, 1).

    If their sums cannot overflow, all three are packed into one integer and aggregated in a single pass.
    """

    def __init__(self, bins: np.ndarray, outcomes: np.ndarray):
        self.bins = bins
        self.is_positive = outcomes > 0
        self.is_packed = len(outcomes) < 2**_COUNT_BITS
        self.records = (
            BinnedRecords(bins, self.pack(_MAX_DRAWS, _MAX_DRAWS, 1).item())
            if self.is_packed
            else None
        )

    def pack(
        self, negatives: np.ndarray, positives: np.ndarray, size: np.ndarray
    ) -> np.ndarray:
        if not self.is_packed:
            return np.array([negatives, positives, size])
        return np.array(
            [negatives + (positives << _COUNT_BITS) + (size << 2 * _COUNT_BITS)]
        )

    def unpack(self, counts: np.ndarray, num_stats: int = 3) -> np.ndarray:
        if not self.is_packed:
            return counts[:num_stats]
        return np.array([counts[0] >> i * _COUNT_BITS for i in range(num_stats)]) & (
            2**_COUNT_BITS - 1
        )


class _Bootstrap:
    """One tree's bootstrap sample and its row statistics."""

    def __init__(self, sample: _Sample, settings: ForestSettings, tree_id: int):
        draws, self.random = bootstrap(settings, tree_id, len(sample.is_positive))
        self.rows = np.flatnonzero(draws > 0)
        self.counts = np.empty((1 if sample.is_packed else 3, len(self.rows)), np.int64)
        for chunk in iter_chunk_slices(len(self.rows)):
            chunk_draws = gather(draws, self.rows[chunk])
            positives = chunk_draws * gather(sample.is_positive, self.rows[chunk])
            self.counts[:, chunk] = sample.pack(
                chunk_draws - positives, positives, np.ones_like(chunk_draws)
            )
        self.sums = sample.unpack(self.counts.sum(axis=1))
        self.class_weights = len(draws) / 2 / np.maximum(self.sums[:2, None], 1)
        self.root = (
            sample.records.root(self.rows, self.counts[0]) if sample.is_packed else None
        )


class _ForestTree(TreeGrower):
    """Grows a tree on the given ``columns`` of a bootstrap, leaving the bootstrap reusable for other trees.

    Only *open* nodes are searched for splits: those with both classes and enough rows for two leaves. While they are
    ``large``, each holds its own rows. After that, all are processed in a single pass: ``node`` maps each row to its
    open node, with one extra index for rows in closed nodes.
    """

    def __init__(
        self,
        sample: _Sample,
        resample: _Bootstrap,
        columns: Sequence[int],
        settings: ForestSettings,
    ):
        self.columns = np.array(columns)
        self.least_size = max(settings.min_leaf_rows, 1)
        self.tries = min(
            settings.features_per_split or math.isqrt(len(columns)), len(columns)
        )
        self._pack = sample.pack
        self._unpack = sample.unpack
        self.class_weights = resample.class_weights
        self.random = deepcopy(resample.random)
        self.open = np.arange(1)
        self.large = [resample.root] if resample.root else []
        if not self.large:
            self.bins = sample.bins
            self.rows = resample.rows
            self.counts = resample.counts
            self.node = np.zeros(len(self.rows), np.intp)

    def _merit(self, counts: np.ndarray) -> np.ndarray:
        """Return the negative weighted Gini impurity. Split gain is the children's total score minus the parent's."""
        negatives, positives = self._unpack(counts, 2) * self.class_weights
        return -negatives * positives / (negatives + positives)

    def _histograms(self, candidates: np.ndarray) -> np.ndarray:
        """Return each open node's counts by candidate feature and bin."""
        if self.large:
            node_features = zip(self.large, candidates.tolist(), strict=True)
            histograms = [
                sums
                for node, features in node_features
                for sums in node.histograms(features)
            ]
            return np.concatenate(histograms).reshape(1, len(candidates), -1)
        width = self.tries * MAX_BINS
        offsets = np.zeros((self.tries, len(candidates) + 1), np.intp)
        offsets[:, :-1] = candidates.T * self.bins.shape[1]
        sums = np.zeros((len(self.counts), offsets.shape[1] * width), np.int64)
        for chunk in iter_chunk_slices(len(self.rows)):
            rows, node = self.rows[chunk], self.node[chunk]
            first_cell = node * width
            for candidate_idx, candidate_offsets in enumerate(offsets):
                cells = bins_at(self.bins, candidate_offsets, rows, node).astype(
                    np.intp
                )
                cells += first_cell
                for total, counts in zip(sums, self.counts, strict=True):
                    np.add.at(total[candidate_idx * MAX_BINS :], cells, counts[chunk])
        return sums.reshape(len(sums), -1, width)[:, :-1]

    def _gaining_cuts(
        self, histograms: np.ndarray, node_sums: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the nodes with gain above ``MIN_GAIN``, their best non-empty cells and the left-child counts.

        Ties are broken in favour of the first cell.
        """
        flat = histograms.reshape(len(node_sums), -1)
        totals = node_sums.repeat(self.tries, axis=1)
        cells = np.flatnonzero(flat[-1] != 0)
        candidate = cells // MAX_BINS
        # Cumulative sums may overflow, but their differences within one candidate are still correct.
        right = totals.cumsum(axis=1).take(candidate, axis=1) - flat.take(
            cells, axis=1
        ).cumsum(axis=1)
        left = totals.take(candidate, axis=1) - right
        valid = np.flatnonzero(
            np.minimum(left[-1], right[-1]) >= self._pack(0, 0, self.least_size)[-1]
        )
        cells, left, right = (arr.take(valid, axis=-1) for arr in (cells, left, right))
        scores = self._merit(left) + self._merit(right)
        bounds = cells.searchsorted(
            np.arange(node_sums.shape[1] + 1) * histograms.shape[-1]
        )
        sizes = bounds[1:] - bounds[:-1]
        nodes = np.flatnonzero(sizes)
        max_scores = np.maximum.reduceat(scores, bounds[nodes])
        best = np.flatnonzero(scores == max_scores.repeat(sizes[nodes]))
        nodes = nodes[max_scores - self._merit(node_sums[:, nodes]) > MIN_GAIN]
        best = best[best.searchsorted(bounds[nodes])]
        return nodes, cells[best] % histograms.shape[-1], left[:, best]

    def best_splits(self, node_sums: np.ndarray) -> tuple[np.ndarray, ...]:
        num_nodes = node_sums.shape[1]
        feature = np.zeros(num_nodes, np.intp)
        cut = np.full(num_nodes, LEAF)
        left = np.zeros_like(node_sums)
        if not len(self.open):
            return feature, cut, left
        candidates = self.random.random((num_nodes, len(self.columns)))[
            self.open
        ].argsort(axis=1)[:, : self.tries]
        histograms = self._histograms(self.columns[candidates])
        totals = self._pack(*node_sums[:, self.open])
        step = math.ceil(_CELLS_PER_BATCH / histograms.shape[-1])
        for start in range(0, len(self.open), step):
            splits, cell, counts = self._gaining_cuts(
                *(arr[:, start : start + step] for arr in (histograms, totals))
            )
            node_ids = self.open[start + splits]
            feature[node_ids], cut[node_ids] = (
                candidates[start + splits, cell // MAX_BINS],
                cell % MAX_BINS,
            )
            left[:, node_ids] = self._unpack(counts)
        return feature, cut, left

    def descend(
        self, feature: np.ndarray, cut: np.ndarray, children: np.ndarray, is_last: bool
    ) -> None:
        if is_last or not children.size:
            return
        open_ids = np.flatnonzero(
            children[:2].all(axis=0) & (children[2] >= 2 * self.least_size)
        )
        split_rows = self._split_large if self.large else self._split_small
        split_rows(self.columns[feature], cut, children[2], open_ids)
        self.open = open_ids

    def _split_large(
        self,
        feature: np.ndarray,
        cut: np.ndarray,
        sizes: np.ndarray,
        open_ids: np.ndarray,
    ) -> None:
        splits = np.flatnonzero(cut != LEAF)
        nodes = [self.large[i] for i in self.open.searchsorted(splits)]
        split_args = feature[splits].tolist(), cut[splits].tolist(), sizes[::2].tolist()
        children = [*chain.from_iterable(map(NodeRows.split, nodes, *split_args))]
        self.large = [children[i] for i in open_ids]
        if sizes[open_ids].sum() < _LARGE_NODE_ROWS * len(open_ids):
            merged, self.large = NodeRows.joined(self.large), []
            self.bins = np.array([merged.column(column) for column in self.columns])
            self.columns, self.rows = np.arange(len(self.columns)), np.arange(
                merged.size
            )
            self.counts, self.node = merged.counts()[None], np.arange(
                len(open_ids)
            ).repeat(sizes[open_ids])

    def _split_small(
        self,
        feature: np.ndarray,
        cut: np.ndarray,
        sizes: np.ndarray,
        open_ids: np.ndarray,
    ) -> None:
        child_ids = np.full(len(sizes), len(open_ids))
        next_node = np.full((len(self.open) + 1, 2), len(open_ids))
        child_ids[open_ids] = np.arange(len(open_ids))
        offsets = np.append(feature[self.open], 0) * self.bins.shape[1]
        cut = np.append(cut[self.open], np.uint8(LEAF))
        next_node[cut != LEAF] = child_ids.reshape(-1, 2)
        for chunk in iter_chunk_slices(len(self.rows)):
            node = self.node[chunk]
            branch = (
                bins_at(self.bins, offsets, self.rows[chunk], node) > gather(cut, node)
            ).astype(np.intp)
            branch += node
            branch += node
            next_node.take(branch, out=node, mode="wrap")
        # Dropping the rows of closed nodes costs a pass, so defer it until they exceed a quarter of all rows.
        if 4 * sizes[open_ids].sum() < 3 * len(self.rows):
            active = np.flatnonzero(self.node < len(open_ids))
            self.rows, self.node, self.counts = (
                arr.take(active, -1) for arr in (self.rows, self.node, self.counts)
            )

    def describe(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        negatives, positives = sums[:2] * self.class_weights
        return positives / (negatives + positives), sums[2].astype(float)


def bootstrap(
    settings: ForestSettings, tree: int, rows: int
) -> tuple[np.ndarray, np.random.Generator]:
    """Return a tree's draw count for each row and the RNG for its remaining random choices."""
    rng = np.random.default_rng([settings.seed, tree])
    return np.bincount(rng.integers(rows, size=rows), minlength=rows), rng


def grow_forests(
    bins: np.ndarray,
    outcomes: np.ndarray,
    forests: Sequence[tuple[Sequence[int], ForestSettings]],
    trees: Sequence[int],
) -> Iterator[Tree]:
    """Grow one tree per forest for each index in ``trees``. The forests share a seed, but each has its own features."""
    sample = _Sample(bins, outcomes)

    def grow_on_bootstrap(tree_id: int) -> list[Tree]:
        resample = _Bootstrap(sample, forests[0][1], tree_id)
        return [
            _ForestTree(sample, resample, columns, settings).grow(
                resample.sums, settings.max_depth
            )
            for columns, settings in forests
        ]

    return chain.from_iterable(map(grow_on_bootstrap, trees))


def grow_trees(
    bins: np.ndarray,
    outcomes: np.ndarray,
    settings: ForestSettings,
    trees: Sequence[int],
) -> Iterator[Tree]:
    """Grow each tree on its own bootstrap, giving both classes the same total weight."""
    return grow_forests(bins, outcomes, [(range(len(bins)), settings)], trees)


def _iter_tree_batches(
    requests: Sequence[tuple[TrainingSet, ForestSettings]],
) -> Iterator[dict[int, list[int]]]:
    batch, batch_nodes = {}, 0
    for forest_id, (training, settings) in enumerate(requests):
        max_nodes = settings.most_nodes(training.row_count)
        for tree_id in range(settings.trees):
            if batch and batch_nodes + max_nodes > MAX_BROADCAST_NODES:
                yield batch
                batch, batch_nodes = {}, 0
            batch.setdefault(forest_id, []).append(tree_id)
            batch_nodes += max_nodes
    yield batch


def _plan_tasks(
    requests: Sequence[tuple[TrainingSet, ForestSettings]],
    batch: dict[int, list[int]],
    cores: int,
) -> Iterator[Task]:
    """Group forests with identical bootstraps into shared tasks, largest training sets first to balance the load."""
    groups = {}
    for forest_id in sorted(
        batch, key=lambda forest_id: -requests[forest_id][0].row_count
    ):
        training, settings = requests[forest_id]
        groups.setdefault(
            (sample_key(training, settings), settings.seed, *batch[forest_id]), []
        ).append(forest_id)
    for forest_ids in groups.values():
        members, trees = [requests[forest_id] for forest_id in forest_ids], batch[
            forest_ids[0]
        ]
        merged = reduce(
            TrainingSet.with_features_of, [training for training, _ in members]
        )
        forests = [
            (Inputs.of(training, merged.features).columns, settings)
            for training, settings in members
        ]
        trees_per_task = math.ceil(
            len(trees) * len(batch) / (len(forest_ids) * _TASKS_PER_CORE * cores)
        )
        for task_trees in batched(
            trees,
            max(trees_per_task, math.ceil(_LEAST_TREES_PER_TASK / len(forest_ids))),
        ):
            yield merged, members[0][1], partial(
                grow_forests, forests=forests, trees=task_trees
            ), forest_ids


def fit_forests(
    rows: DataFrame, requests: Sequence[tuple[TrainingSet, ForestSettings]]
) -> Iterator[dict[int, TreeEnsemble]]:
    """Fit forests on non-empty training sets, yielding their trees in batches small enough to broadcast.

    Each batch maps indices in ``requests`` to trees, and a forest's probability is the sum over its
    batches. There is only one batch unless many deep trees are trained on many rows.
    """
    samples = Samples(rows, requests)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    for batch in _iter_tree_batches(requests):
        models = {
            forest_id: (*requests[forest_id], requests[forest_id][1].trees)
            for forest_id in batch
        }
        yield samples.ensembles(models, list(_plan_tasks(requests, batch, cores)))
