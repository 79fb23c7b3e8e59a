"""Hamming-distance self-join of 64-bit codes using a Gray-ordered tree index (Tang et al., 2015).

Adjacent codes in Gray order share most of their leading bits. Each node stores the bits common to all codes in its
subtree, excluding those already stored by an ancestor. A search accumulates the Hamming distance as it descends and
prunes a subtree as soon as the threshold is exceeded.

Codes within ``d`` bits of each other agree in one of ``d + 1`` bands, so each band has its own index, with codes
rotated to make that band the prefix. Matches are then close together in sort order, and Spark can split the sorted
codes into blocks of bounded size regardless of skew. Blocks are the top-level nodes: two are compared only if a run
of codes with the same prefix spans both, and their common bits are within the distance threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, shiftrightunsigned

from duewatch.errors import InputRefused
from duewatch.llm.batches import in_blocks
from duewatch.llm.components import EDGE_SCHEMA, spanning_edges
from duewatch.operators.ordering import get_max_block_rows
from duewatch.sources.storage import materialize

BITS = 64
FAN_OUT = 4
_MAX_FRONTIER = 1 << 16
_BLOCK_SCHEMA = (
    "band long, lead long, mask long, pattern long, first long, codes array<long>"
)


class GrayIndex:
    """Tree index over one block of unsigned codes sorted by Gray rank. Level 0 holds the codes."""

    def __init__(self, codes: np.ndarray):
        self.patterns = [codes]
        self.masks = [~np.zeros_like(codes)]
        and_bits = or_bits = codes
        while len(and_bits) > 1:
            children = np.arange(len(and_bits))
            and_bits = np.bitwise_and.reduceat(and_bits, children[::FAN_OUT])
            or_bits = np.bitwise_or.reduceat(or_bits, children[::FAN_OUT])
            common_mask = ~(and_bits ^ or_bits)
            self.masks[-1] &= ~common_mask[children // FAN_OUT]
            self.patterns.append(and_bits)
            self.masks.append(common_mask)

    def search(
        self, queries: np.ndarray | None, distance: int, lead_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of queries and codes within ``distance`` bits that agree on the first ``lead_bits`` bits.

        If ``queries`` is None, each code is matched against the preceding codes. Output batches have bounded size.
        """
        is_self_join = queries is None
        queries = self.patterns[0] if queries is None else queries
        suffix_mask = np.uint64((1 << (BITS - lead_bits)) - 1)
        query_ids = np.arange(len(queries))
        frontier = [
            (
                len(self.masks) - 1,
                query_ids,
                np.zeros_like(query_ids),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while frontier:
            level, query_idx, node_idx, distances = frontier.pop()
            diff_bits = (
                queries[query_idx] ^ self.patterns[level][node_idx]
            ) & self.masks[level][node_idx]
            distances = distances + np.bitwise_count(diff_bits)
            is_candidate = (distances <= distance) & (diff_bits <= suffix_mask)
            if is_self_join:
                is_candidate &= node_idx * FAN_OUT**level < query_idx
            if level == 0:
                yield query_idx[is_candidate], node_idx[is_candidate]
                continue
            candidates = np.flatnonzero(is_candidate)
            for start in range(0, len(candidates), _MAX_FRONTIER):
                parents = candidates[start : start + _MAX_FRONTIER]
                children = (
                    node_idx[parents, None] * FAN_OUT + np.arange(FAN_OUT)
                ).ravel()
                in_bounds = children < len(self.masks[level - 1])
                parents = np.repeat(parents, FAN_OUT)[in_bounds]
                frontier.append(
                    (
                        level - 1,
                        query_idx[parents],
                        children[in_bounds],
                        distances[parents],
                    )
                )


def _sort_by_gray_rank(codes: DataFrame, num_bands: int) -> DataFrame:
    rotation = f"band * {BITS // num_bands}"
    rotated = expr(
        f"shiftleft(code, {rotation}) | shiftrightunsigned(code, {BITS} - {rotation})"
    )
    banded = codes.withColumn("band", explode(lit(list(range(num_bands)))))
    ranked = banded.withColumns({"code": rotated, "rank": rotated})
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    # Gray order is cyclic, so sorting ranks as signed integers only moves the starting point by half a cycle.
    return (
        ranked.repartitionByRange("band", "rank")
        .sortWithinPartitions("band", "rank")
        .select("band", "code")
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], rows: int, lead_bits: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted codes into blocks. Each prefix run at a batch boundary gets its own block, with ``lead`` set."""
    for table in in_blocks(batches, rows):
        bands = table["band"].to_numpy().astype(np.int64)
        codes = table["code"].to_numpy()
        prefixes = codes >> (BITS - lead_bits)
        is_band_start = np.diff(bands, prepend=-1) != 0
        run_starts = np.flatnonzero(is_band_start | (prefixes != np.roll(prefixes, 1)))
        starts = np.unique(
            [*run_starts[:2], run_starts[-1], *np.flatnonzero(is_band_start)]
        )
        and_bits = np.bitwise_and.reduceat(codes, starts)
        or_bits = np.bitwise_or.reduceat(codes, starts)
        blocks = {
            "band": bands[starts],
            "lead": pa.array(
                prefixes[starts], mask=(starts != 0) & (starts != run_starts[-1])
            ),
            "mask": ~(and_bits ^ or_bits),
            "pattern": and_bits,
            "first": codes[starts],
            "codes": pa.ListArray.from_arrays(
                np.append(starts, len(codes)).astype(np.int32), codes
            ),
        }
        yield pa.record_batch(blocks)


def _candidate_block_pairs(blocks: DataFrame, distance: int) -> DataFrame:
    """Return ``codes`` and ``queries`` for block pairs in one prefix run whose common bits are within ``distance``."""
    left = blocks.filter("lead IS NOT NULL")
    right = left.toDF(
        *[
            name if name in ("band", "lead") else f"other_{name}"
            for name in left.columns
        ]
    )
    within_distance = (
        expr("bit_count((pattern ^ other_pattern) & mask & other_mask)") <= distance
    )
    return (
        left.drop("codes")
        .join(right.drop("other_codes"), ["band", "lead"])
        .filter((col("first") < col("other_first")) & within_distance)
        .join(left.select("band", "first", "codes"), ["band", "first"])
        .join(
            right.select("band", "other_first", "other_codes"), ["band", "other_first"]
        )
        .select("band", "codes", col("other_codes").alias("queries"))
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], distance: int, lead_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for band, code_block, query_block in zip(*batch.columns, strict=True):
            codes = code_block.values.to_numpy().view(np.uint64)
            index = GrayIndex(codes)
            if query_block.is_valid:
                queries = query_block.values.to_numpy().view(np.uint64)
                pairs = (
                    (query, len(queries) + code)
                    for query, code in index.search(queries, distance, lead_bits)
                )
                codes = np.concatenate([queries, codes])
            else:
                pairs = index.search(None, distance, lead_bits)
            rotation = band.as_py() * lead_bits
            yield spanning_edges(
                ((codes >> rotation) | (codes << (-rotation % BITS))).view(np.int64),
                pairs,
            )


def find_hamming_edges(codes: DataFrame, distance: int) -> DataFrame:
    """Return ``(high, low)`` edges that connect all codes within ``distance`` bits, directly or transitively.

    ``codes`` must have one column of distinct longs and is scanned twice. Every matching pair is found, but each
    search emits only a spanning forest of its pairs, so a dense cluster yields about one edge per code.
    """
    if not 0 <= distance < BITS:
        raise InputRefused(f"The bit distance must be from 0 to {BITS - 1}")
    lead_bits = BITS // (distance + 1)
    split_blocks = partial(
        _split_into_blocks, rows=get_max_block_rows(codes), lead_bits=lead_bits
    )
    blocks = materialize(
        _sort_by_gray_rank(codes.toDF("code"), distance + 1).mapInArrow(
            split_blocks, _BLOCK_SCHEMA
        )
    )
    searches = blocks.select("band", "codes").unionByName(
        _candidate_block_pairs(blocks, distance), allowMissingColumns=True
    )
    return searches.mapInArrow(
        partial(_search_blocks, distance=distance, lead_bits=lead_bits), EDGE_SCHEMA
    )
