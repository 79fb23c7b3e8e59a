"""Training data sampling and distributed fitting for tree models.

Medians and bin edges are computed from all training rows. Trees are fitted on a deterministic random sample of at
most ``max_rows`` rows, binned to one byte per value. Models with the same period, ``max_rows`` and ``bins`` share a
sample, regardless of their features and other settings. A study then runs as a single Spark job, in which each task
fits either a whole boosted model or a subset of the trees of each forest that shares a sample.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from duewatch.errors import InputRefused, SizeLimitError
from duewatch.functions.labels import item_at
from duewatch.functions.matrices import as_matrix, matrix_row
from duewatch.functions.probability import seeded_uniform
from duewatch.models.growing import LEAF, Tree
from duewatch.models.preprocessing import (
    MAX_BINS,
    Inputs,
    TrainingSet,
    all_features,
    explode_training_sets,
)
from duewatch.models.trees import TreeEnsemble

MAX_SAMPLE_BYTES = 500 << 20
_NODE_SCHEMA = (
    "feature array<short>, cut array<short>, value array<double>, cover array<double>"
)

GrowFunction = Callable[[np.ndarray, np.ndarray], Iterable[Tree]]


@dataclass(frozen=True, kw_only=True)
class TreeSettings:
    """Tree hyperparameters. ``max_rows`` caps the labelled rows used for fitting and ``bins`` the bins per feature."""

    trees: int = 300
    seed: int = 42
    max_rows: int = 1_000_000
    bins: int = MAX_BINS

    def __post_init__(self):
        if self.max_rows < 1 or not 2 <= self.bins <= MAX_BINS:
            raise InputRefused(
                f"Trees need at least one row, and from 2 to {MAX_BINS} bins"
            )


Task = tuple[TrainingSet, TreeSettings, GrowFunction, Sequence[int]]


def sample_key(training: TrainingSet, settings: TreeSettings) -> tuple:
    """Return the key that identifies a sample. Models with equal keys are fitted on the same rows and bins."""
    return training.period, settings.max_rows, settings.bins


def _draw_samples(
    rows: DataFrame, sets_by_key: dict[tuple, TrainingSet]
) -> Iterator[np.ndarray]:
    """Yield a (feature, row) matrix of bin indices for each sample, with the outcomes after the last feature.

    Row order is determined by ``row_id``.
    """
    sets = list(sets_by_key.values())
    features = all_features(sets_by_key.values())
    bin_specs = [
        (Inputs.of(ts, features), ts.thresholds(bins))
        for (_, _, bins), ts in sets_by_key.items()
    ]

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in np.unique(batch["group"]):
                group_batch, (inputs, thresholds) = (
                    batch.filter(batch["group"].to_numpy() == group),
                    bin_specs[group],
                )
                bins = map(
                    np.searchsorted,
                    thresholds,
                    inputs.pick(as_matrix(group_batch["values"])).T,
                )
                matrix = np.column_stack([*bins, group_batch["outcome"]]).astype(
                    np.uint8
                )
                encoded = pa.Array.from_buffers(
                    pa.binary(matrix.shape[1]),
                    len(matrix),
                    [None, pa.py_buffer(matrix)],
                )
                yield group_batch.select(["group", "draw"]).append_column(
                    "cells", encoded.cast(pa.binary())
                )

    # Oversample by a few standard deviations, then keep the rows with the smallest random draws.
    fractions = [
        (limit + 6 * limit**0.5 + 20) / ts.row_count
        for (_, limit, _), ts in sets_by_key.items()
    ]
    oversampled = (
        explode_training_sets(rows, sets)
        .select(
            "group",
            "outcome",
            seeded_uniform(0, "row_id").alias("draw"),
            matrix_row([], features).alias("values"),
        )
        .filter(isnotnull("outcome") & (col("draw") < item_at(fractions, "group")))
        .mapInArrow(bin_features, "`group` int, draw double, cells binary")
        .toArrow()
    )
    for group, (_, limit, _) in enumerate(sets_by_key):
        sample = oversampled.filter(oversampled["group"].to_numpy() == group).sort_by(
            "draw"
        )[:limit]
        flat_values = np.frombuffer(b"".join(sample["cells"].to_numpy()), np.uint8)
        yield np.ascontiguousarray(flat_values.reshape(len(sample), -1).T)


def _build_ensemble(
    trees: pa.Table, training: TrainingSet, bins: int, divisor: int
) -> TreeEnsemble:
    feature, cut, value, cover = (
        trees[name].combine_chunks().flatten().to_numpy() for name in Tree._fields
    )
    sizes = trees["cut"].combine_chunks().value_lengths().to_numpy()
    # A left child is preceded by one root per tree so far and two children for each split before its parent.
    splits = cut != LEAF
    left = np.where(
        splits,
        np.repeat(np.arange(len(sizes)), sizes) + 2 * np.cumsum(splits) - 1,
        np.arange(len(cut)),
    )
    return TreeEnsemble(
        width=len(training.features),
        roots=np.cumsum(sizes) - sizes,
        feature=feature,
        threshold=training.thresholds(bins)[feature, cut],
        children=np.column_stack([left, left + splits]),
        cover=cover,
        value=value,
        divisor=divisor,
    )


class Samples:
    """Broadcast samples for a collection of training sets, each of which must be non-empty."""

    def __init__(
        self, rows: DataFrame, requests: Sequence[tuple[TrainingSet, TreeSettings]]
    ):
        self.spark = rows.sparkSession
        self.sets: dict[tuple, TrainingSet] = {}
        for training, settings in requests:
            key = sample_key(training, settings)
            self.sets[key] = self.sets.get(key, training).with_features_of(training)
        size = sum(
            min(limit, ts.row_count) * len(ts.features)
            for (_, limit, _), ts in self.sets.items()
        )
        if size > MAX_SAMPLE_BYTES:
            raise SizeLimitError(
                f"The samples would take {size} bytes, and may take {MAX_SAMPLE_BYTES}; lower max_rows"
            )
        broadcasts = map(
            self.spark.sparkContext.broadcast, _draw_samples(rows, self.sets)
        )
        self.shared = dict(zip(self.sets, broadcasts, strict=True))

    def _grow(self, tasks: Sequence[Task]) -> pa.Table:
        task_args = []
        for training, settings, grow, model_ids in tasks:
            key = sample_key(training, settings)
            task_args.append(
                (
                    self.shared[key],
                    Inputs.of(training, self.sets[key].features).columns,
                    grow,
                    model_ids,
                )
            )

        def fit_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for task_id in (
                task_id for batch in batches for task_id in batch["id"].to_pylist()
            ):
                sample, columns, grow, model_ids = task_args[task_id]
                trees = list(
                    grow(sample.value[columns], sample.value[-1].astype(float))
                )
                ids = np.array(
                    [
                        np.resize(model_ids, len(trees)),
                        [task_id] * len(trees),
                        range(len(trees)),
                    ],
                    np.int32,
                )
                yield pa.record_batch(
                    [*ids, *zip(*trees, strict=True)],
                    ["model", "task", "tree", *Tree._fields],
                )

        tasks_df = self.spark.range(len(tasks), numPartitions=len(tasks))
        return tasks_df.mapInArrow(
            fit_trees, f"model int, task int, tree int, {_NODE_SCHEMA}"
        ).toArrow()

    def ensembles(
        self,
        models: Mapping[int, tuple[TrainingSet, TreeSettings, int]],
        tasks: Sequence[Task],
    ) -> dict[int, TreeEnsemble]:
        """Run the tasks and return one ensemble per model, whose summed leaf values are divided by the given divisor.

        Each task calls ``grow(bins, outcomes)``, where ``bins`` is the (feature, row) matrix for its training set.
        The resulting trees are assigned round-robin to the model IDs in the task's last element.
        """
        trees = self._grow(tasks)
        sort_keys = [("task", "ascending"), ("tree", "ascending")]
        model_ids = trees["model"].to_numpy()
        return {
            model_id: _build_ensemble(
                trees.filter(model_ids == model_id).sort_by(sort_keys),
                ts,
                settings.bins,
                divisor,
            )
            for model_id, (ts, settings, divisor) in models.items()
        }
