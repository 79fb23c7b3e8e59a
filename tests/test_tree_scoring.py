"""Tests that set-based tree scoring matches a reference tree traversal."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from duewatch.models.routes import Routes
from duewatch.models.trees import TreeEnsemble
from duewatch.operators.joins import repartition_evenly


def random_trees(depths: list[int]) -> TreeEnsemble:
    """Build random unbalanced trees of the given depths over four features, never splitting on the first."""
    rng, nodes = np.random.default_rng(0), []

    def build_subtree(remaining_depth: int) -> int:
        node_id = len(nodes)
        nodes.append((0, np.inf, (node_id, node_id)))
        if remaining_depth:
            children = rng.permutation(
                [
                    build_subtree(remaining_depth - 1),
                    build_subtree((remaining_depth - 1) * (rng.random() < 0.6)),
                ]
            )
            nodes[node_id] = (rng.integers(1, 4), rng.integers(400) / 4, children)
        return node_id

    roots = np.array([build_subtree(depth) for depth in depths])
    feature, threshold, children = map(np.array, zip(*nodes, strict=True))
    return TreeEnsemble(
        4, roots, feature, threshold, children, *rng.random((2, len(nodes))), len(roots)
    )


def random_rows(count: int) -> np.ndarray:
    return np.random.default_rng(1).choice(
        [*np.arange(400) / 4, *[np.nan, np.inf, -np.inf] * 5], (count, 4)
    )


def predict_by_traversal(trees: TreeEnsemble, rows: np.ndarray) -> np.ndarray:
    total = np.zeros(len(rows))
    for root in trees.roots:
        node = np.full(len(rows), root)
        while (trees.children[node, 0] != node).any():
            goes_right = (
                rows[np.arange(len(rows)), trees.feature[node]] > trees.threshold[node]
            )
            node = trees.children[node, goes_right.astype(int)]
        total += trees.value[node]
    return total / trees.divisor


@pytest.mark.parametrize("depths", [[0], [1, 0, 3], [8] * 35, [2, 9, 0, 8, 12, 15]])
@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 8_300])
def test_predictions_match_tree_traversal(depths, count):
    trees = random_trees(depths)
    rows = random_rows(count)
    assert np.array_equal(trees.predict(rows), predict_by_traversal(trees, rows))


def test_trees_up_to_depth_eight_skip_per_row_traversal(monkeypatch):
    monkeypatch.setattr(
        Routes, "_down", lambda *_: pytest.fail("Rows were taken down one by one")
    )
    trees = random_trees([8, 5, 8])
    rows = random_rows(500)
    assert np.array_equal(trees.predict(rows), predict_by_traversal(trees, rows))


def test_repartition_evenly_rounds_partition_count_to_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    repartitioned_df = repartition_evenly(
        spark.range(3_000 * cores, numPartitions=cores + 1), "id", 2_000
    )
    partition_sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 2 * cores
        and sum(partition_sizes) == 3_000 * cores
        and max(partition_sizes) < 2_000
    )
    assert repartition_evenly(spark.range(0), "id", 2_000).isEmpty()
