"""Tests for the memory and compute cost of growing random forest trees."""

from dataclasses import replace

import numpy as np
import pytest

from duewatch.functions.dates import Period
from duewatch.models import forest
from duewatch.models.forest import ForestSettings, grow_forests, grow_trees
from duewatch.models.node_rows import NodeRows
from duewatch.models.preprocessing import FeatureStats, TrainingSet
from tests.support import measure_peak_memory


@pytest.fixture(scope="module")
def sample() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    bins = rng.integers(255, size=(12, 100_000), dtype=np.uint8)
    return bins, (bins.mean(axis=0) > rng.normal(140, 20, bins.shape[1])).astype(float)


def test_deep_trees_search_only_nonempty_bins_of_splittable_nodes(sample):
    settings = ForestSettings(max_depth=None, min_leaf_rows=10, features_per_split=8)
    assert (
        measure_peak_memory(lambda: list(grow_trees(*sample, settings, [0]))) < 25 << 20
    )


def test_packed_count_overflow_fallback_grows_identical_trees(sample, monkeypatch):
    settings = ForestSettings(max_depth=None)
    (packed,) = grow_trees(*sample, settings, [0])
    monkeypatch.setattr(forest, "_COUNT_BITS", 8)
    (unpacked,) = grow_trees(*sample, settings, [0])
    assert len(packed.cut) > 1_000 and all(map(np.array_equal, packed, unpacked))


@pytest.mark.parametrize("width", [1, 4, 5, 12, 20])
@pytest.mark.parametrize("large_node_rows", [1, 2_000])
def test_batched_forests_match_individual_level_wise_growth(
    sample, width, large_node_rows, monkeypatch
):
    bins = np.vstack([sample[0], sample[0] // 40])[:width, :30_000].copy()
    outcomes = sample[1][:30_000]
    deep_settings = ForestSettings(max_depth=None, min_leaf_rows=200)
    forests = [
        (range(width), ForestSettings()),
        (range(width)[::-2], ForestSettings()),
        (range(width), deep_settings),
    ]
    monkeypatch.setattr(forest, "_LARGE_NODE_ROWS", large_node_rows)
    batched = list(grow_forests(bins, outcomes, forests, [0, 1]))
    monkeypatch.setattr(forest, "_COUNT_BITS", 8)
    expected = [
        next(grow_trees(bins[features], outcomes, settings, [tree]))
        for tree in (0, 1)
        for features, settings in forests
    ]
    assert all(
        all(map(np.array_equal, *pair)) for pair in zip(batched, expected, strict=True)
    )


def test_forests_on_same_sample_reuse_bootstraps_and_node_counts(sample, monkeypatch):
    calls = []
    row_counts = []
    original_bootstrap = forest.bootstrap
    original_counts = NodeRows.counts

    def spy_counts(node: NodeRows, row_slice: slice) -> np.ndarray:
        row_counts.append(len(node.records[row_slice]))
        return original_counts(node, row_slice)

    monkeypatch.setattr(
        forest,
        "bootstrap",
        lambda *args: calls.append(args) or original_bootstrap(*args),
    )
    monkeypatch.setattr(NodeRows, "counts", spy_counts)
    settings = ForestSettings(max_depth=3, features_per_split=12)
    trees = list(grow_forests(*sample, [(range(12), settings)] * 3, [0]))
    # Every row is counted at the root, and at most half of the rows on each of the two levels below it.
    assert (
        len(trees) == 3
        and len(calls) == 1
        and trees[0].cover[0] < sum(row_counts) <= 2 * trees[0].cover[0]
    )


def test_only_forests_with_same_sample_and_seed_share_tasks():
    training = TrainingSet(
        Period("train"), 900, 100, dict.fromkeys("abc", FeatureStats())
    )
    settings = ForestSettings(trees=40)
    other_requests = [
        (training, replace(settings, **override))
        for override in ({"seed": 1}, {"max_rows": 500})
    ]
    requests = [
        (training.using("ab"), settings),
        (training.using("ca"), settings),
        *other_requests,
    ]
    tasks = list(
        forest._plan_tasks(requests, dict.fromkeys(range(4), list(range(40))), cores=4)
    )
    assert {tuple(request_ids) for *_, request_ids in tasks} == {(0, 1), (2,), (3,)}
    for request_id in range(4):
        tree_batches = [
            grow.keywords["trees"]
            for *_, grow, request_ids in tasks
            if request_id in request_ids
        ]
        assert sum(tree_batches, ()) == tuple(range(40))
