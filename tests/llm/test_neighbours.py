import math
from functools import reduce
from operator import add

import numpy as np
import pytest

from duewatch.llm.neighbours import (
    ProductTile,
    Quantised,
    _top_k_in_block,
    _prune_candidates,
    nearest_neighbours,
)
from tests.llm.made_up import collect_sorted_rows, table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def vectors(count: int, dim: int = 12) -> np.ndarray:
    """Generate random vectors with widely varying norms.

    A third are copies of one vector, either exact or perturbed by less than the quantisation step.
    """
    rng = np.random.default_rng(count)
    embeddings = rng.normal(size=(count, dim)) * rng.choice(
        [1e-3, 0.5, 1.0], (count, 1)
    )
    embeddings[::3] = 2.0 + rng.choice(
        [0, 1e-7], (len(embeddings[::3]), 1)
    ) * rng.normal(size=embeddings[::3].shape)
    return embeddings


def brute_force_knn(embeddings: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = reduce(add, (embeddings * embeddings[query_id]).T)
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores.tolist())
            if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return neighbours


@pytest.mark.parametrize("width", [1, 64, 1_500])
def test_dot_product_bounds_are_valid_and_tight(width):
    embeddings = vectors(200, width)
    quantised = Quantised.of(np.arange(200), embeddings)
    lower, upper = ProductTile(quantised, quantised).bounds(*np.indices((200, 200)))
    assert quantised.codes.dtype == np.int8
    assert (
        (lower <= embeddings @ embeddings.T) & (embeddings @ embeddings.T <= upper)
    ).all()
    assert (upper - lower < 0.06 * np.outer(quantised.lengths, quantised.lengths)).all()


@pytest.mark.parametrize("width", [1, 64, 1_500])
@pytest.mark.parametrize("share_below", [0.05, 0.5, 0.99])
def test_pruning_keeps_all_pairs_at_or_above_threshold(width, share_below):
    embeddings = vectors(200, width)
    quantised = Quantised.of(np.arange(200), embeddings)
    dot_products = embeddings @ embeddings.T
    thresholds = np.quantile(dot_products, share_below, axis=1, method="lower")
    is_candidate = np.zeros(dot_products.shape, bool)
    is_candidate[ProductTile(quantised, quantised).survivors(thresholds)] = True
    assert is_candidate[dot_products >= thresholds[:, None]].all()


def test_pruning_leaves_few_false_positives():
    embeddings = np.random.default_rng(0).uniform(-1, 1, (1_000, 64))
    quantised = Quantised.of(np.arange(1_000), embeddings)
    rows, _ = ProductTile(quantised, quantised).survivors(
        np.quantile(embeddings @ embeddings.T, 0.98, axis=1)
    )
    assert len(rows) < 0.03 * 1_000**2


def test_prunes_excess_duplicates_and_breaks_ties_by_smallest_id():
    ids = np.arange(100)
    duplicates = np.ones((100, 4))
    block = _prune_candidates(Quantised.of(ids[::-1], duplicates), 3)
    top_k_ids = _top_k_in_block(Quantised.of(ids, duplicates), block, 3, True)[
        "ids"
    ].to_pylist()
    assert sorted(block.ids) == [0, 1, 2, 3]
    assert top_k_ids == [
        [vec_id for vec_id in range(4) if vec_id != query_id][:3] for query_id in ids
    ]


def test_multi_tile_block_matches_brute_force():
    embeddings = vectors(15_000)
    ids = np.arange(15_000)
    block = _prune_candidates(Quantised.of(ids[::-1], embeddings[::-1]), 20)
    top_k = _top_k_in_block(Quantised.of(ids[:30], embeddings[:30]), block, 20, True)
    actual = zip(
        top_k["ids"].flatten().to_pylist(),
        top_k["scores"].flatten().to_pylist(),
        strict=True,
    )
    assert list(actual) == [
        row[2:] for row in brute_force_knn(embeddings, range(30), 20)
    ]


def test_results_merged_across_blocks_match_brute_force(spark):
    embeddings = vectors(600)
    df = table(spark, enumerate(embeddings.tolist()), SCHEMA)
    actual = nearest_neighbours(df.filter("vec_id % 20 = 0"), df, block_values=200)
    assert sorted(collect_sorted_rows(actual)) == brute_force_knn(
        embeddings, range(0, 600, 20), 20
    )


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [9.0, 9.0]),
        (3, [2.0, -1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        table(spark, [*rows, (None, [5.0, 5.0]), *enumerate(invalid, 10)], SCHEMA)
    )
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -1.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, -1.0),
    ]
    assert collect_sorted_rows(nearest_neighbours(df, df)) == expected
    assert collect_sorted_rows(
        nearest_neighbours(df.filter("vec_id = 4"), df, skip_own=False)
    ) == [(4, 1, 4, 3.0)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = table(spark, [(1, [1.0])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert (
        nearest_neighbours(df, empty_df).isEmpty()
        and nearest_neighbours(empty_df, df).isEmpty()
    )
