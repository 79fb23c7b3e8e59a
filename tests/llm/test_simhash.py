import random

import numpy as np
import pytest

from duewatch.llm import jobs
from duewatch.llm.components import EDGE_SCHEMA, connected_components
from duewatch.llm.gray_index import GrayIndex, _sort_by_gray_rank, find_hamming_edges
from duewatch.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_frame


def make_clustered_hashes(count: int) -> list[int]:
    """Generate signed 64-bit hashes, most within a small Hamming distance of another.

    Includes a dense cluster of hashes that differ only in their low 16 bits.
    """
    rng, hashes = random.Random(count), [0, 2**64 - 1, 2**63]
    while len(hashes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        hashes += [
            rng.choice(hashes) ^ flip_mask,
            rng.choice([rng.getrandbits(64), rng.getrandbits(16)]),
        ]
    return sorted({h - (h >> 63 << 64) for h in hashes})


@pytest.mark.parametrize("distance", [0, 1, 3, 7])
def test_gray_index_search_matches_brute_force(distance):
    hashes = make_clustered_hashes(500)
    index = GrayIndex(np.array(hashes).view(np.uint64))
    actual = [
        pair
        for later, earlier in index.search(None, distance)
        for pair in zip(later, earlier, strict=True)
    ]
    assert sorted(actual) == brute_force.pairs_within_hamming_distance(
        dict(enumerate(hashes)), distance
    )


def test_masks_from_leaf_to_root_cover_each_bit_exactly_once():
    index = GrayIndex(np.array(make_clustered_hashes(100)).view(np.uint64))
    leaf_indices = np.arange(len(index.masks[0]))
    paths = np.array(
        [masks[leaf_indices // 4**level] for level, masks in enumerate(index.masks)]
    )
    assert (np.bitwise_count(paths).sum(axis=0) == 64).all() and (
        np.bitwise_or.reduce(paths) == 2**64 - 1
    ).all()


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    codes = [
        row.code
        for row in _sort_by_gray_rank(spark.range(256).toDF("code"), 1).collect()
    ]
    assert {(a ^ b).bit_count() for a, b in zip(codes, codes[1:], strict=False)} == {1}


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_clusters_split_across_blocks_stay_connected(spark, tiny_blocks, distance):
    hashes = make_clustered_hashes(400)
    edges = collect_sorted_rows(
        find_hamming_edges(table(spark, zip(hashes), "code long"), distance)
    )
    reference_edges = brute_force.pairs_within_hamming_distance(
        {h: h for h in hashes}, distance
    )
    assert brute_force.smallest_reachable(
        hashes, edges
    ) == brute_force.smallest_reachable(hashes, reference_edges)


def test_connected_components_on_chain_star_and_random_graphs(spark, tiny_blocks):
    rng = random.Random(2)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1_000, leaf) for leaf in range(500, 700)),
    ]
    edges += [rng.sample(range(100, 300), 2) for _ in range(120)]
    actual = connected_components(
        table(spark, [(max(edge), min(edge)) for edge in edges * 2], EDGE_SCHEMA)
    )
    expected = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(actual) == sorted(expected.items(), key=repr)


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(spark):
    long_text = make_text(5, 4_000)
    near_duplicates = [f"{long_text} {make_text(n, 6)}" for n in range(6)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "two\twords",
                "a a a a b",
                long_text,
                long_text.upper(),
                *near_duplicates,
                make_text(6, 60_000),
            ]
        )
    )
    hashes = {doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()}
    labels = brute_force.smallest_reachable(
        hashes, brute_force.pairs_within_hamming_distance(hashes, 3)
    )
    groups = near_duplicate_groups(
        table(spark, [*texts.items(), (0, None), (None, long_text), (None, "alone")])
    ).collect()
    expected = [(doc_id, hashes[doc_id], labels[doc_id]) for doc_id in [*texts, 0]]
    expected += [(None, hashes[12], 12), (None, brute_force.fingerprint("alone"), None)]
    assert sorted(
        [(row[0], row[1] % 2**64, row[2]) for row in groups], key=repr
    ) == sorted(expected, key=repr)
    assert len({hashes[doc_id] for doc_id in texts if labels[doc_id] == 12}) > 1


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (make_text(seed, 40) for seed in (1, 2, 3))
    rows = [
        (5, first),
        (5, first),
        (7, first),
        (None, first),
        (5, second),
        (None, third),
        (None, third),
        (9, None),
    ]
    documents = with_conflicting_columns(table(spark, [*rows, (10, " ")]))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected = [
        (5, first, "copy"),
        (5, second, "copy"),
        (9, None, "copy"),
        (None, third, "copy"),
    ]
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "copy") == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).isEmpty()


def test_simhash_groups_job_matches_brute_force(spark, small_data):
    documents = read_frame(small_data, "documents")
    hashes = dict(
        zip(documents.doc_id, map(brute_force.fingerprint, documents.text), strict=True)
    )
    labels = brute_force.smallest_reachable(
        hashes, brute_force.pairs_within_hamming_distance(hashes, 3)
    )
    expected = [
        (doc_id, f"{simhash:016x}", labels[doc_id])
        for doc_id, simhash in hashes.items()
    ]
    assert collect_sorted_rows(jobs.simhash_groups(spark, small_data)) == sorted(
        expected, key=repr
    )
