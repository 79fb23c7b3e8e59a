"""Nearest-neighbour search by inner product, using a block matrix join on 8-bit quantised vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task processes one pair of blocks.
It multiplies their codes tile by tile to estimate every inner product within a known error bound. A pair is rescored
from the original vectors only if its upper bound reaches the query's k-th best lower bound. The per-block top-k
results are merged with heaps. The bounds are guaranteed, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from duewatch.errors import InputRefused
from duewatch.llm.batches import as_list_array
from duewatch.sources.storage import materialize

BLOCK_VALUES = 1 << 22
_TILE_QUERIES, _TILE_CANDIDATES = 128, 2_048
_RECOMPUTED_VALUES = 1 << 20
_MAX_QUANTISED_VALUE = 127
# Conservative bound on the floating-point error in a product or its bounds, relative to the two vector norms.
_ROUNDING_TOLERANCE = 1e-9


class Quantised(NamedTuple):
    """Vectors approximated as ``scales * codes``, with their norms (``lengths``) and residual norms (``errors``)."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Quantised":
        max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
        scaled = vectors / max_abs[:, None] * _MAX_QUANTISED_VALUE
        scales = max_abs / _MAX_QUANTISED_VALUE
        codes = np.rint(scaled).astype(np.int8)
        norms, errors = (
            scales * np.linalg.norm(matrix, axis=1)
            for matrix in (scaled, scaled - codes)
        )
        return cls(
            ids, vectors, codes, scales, norms, errors + _ROUNDING_TOLERANCE * norms
        )

    def take(self, rows: slice | np.ndarray) -> "Quantised":
        return Quantised(*(field[rows] for field in self))

    def tiles(self, rows: int) -> Iterator["Quantised"]:
        return (
            self.take(slice(start, start + rows))
            for start in range(0, len(self.ids), rows)
        )


class ProductTile:
    """Inner products of quantised codes, with one row per query and one column per candidate."""

    def __init__(self, queries: Quantised, candidates: Quantised):
        self.queries = queries
        self.candidates = candidates
        # BLAS has no integer matrix multiplication, so use a float type that represents the integer sums exactly.
        exact_dtype = (
            np.float32
            if queries.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24
            else np.float64
        )
        self.products = (
            queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
        )

    def _error(
        self, rows: np.ndarray | slice, errors: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        return (self.queries.lengths + self.queries.errors)[
            rows
        ] * errors + self.queries.errors[rows] * norms

    def bounds(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper Cauchy-Schwarz bounds on the inner products of the given pairs."""
        estimate = (
            self.products[rows, columns]
            * self.candidates.scales[columns]
            * self.queries.scales[rows]
        )
        error = self._error(
            rows, self.candidates.errors[columns], self.candidates.lengths[columns]
        )
        return estimate - error, estimate + error

    def assured(self, count: int) -> np.ndarray:
        """Return a lower bound on each query's ``count``-th largest inner product."""
        relative_scales = (
            self.candidates.scales / self.candidates.scales.max()
        ).astype(self.products.dtype)
        top_columns = np.argpartition(self.products * relative_scales, -count)[
            :, -count:
        ]
        return self.bounds(np.arange(len(top_columns))[:, None], top_columns)[0].min(
            axis=1
        )

    def survivors(self, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of pairs whose upper bound is at least the query's threshold.

        First derive a minimum code product from the candidates' worst-case error and scale. When their scales are
        similar, this prunes nearly every pair with a single comparison.
        """
        scales = self.candidates.scales
        max_errors = self._error(
            slice(None), self.candidates.errors.max(), self.candidates.lengths.max()
        )
        scaled_thresholds = (thresholds - max_errors) / self.queries.scales
        min_products = np.floor(
            np.minimum(
                scaled_thresholds / scales.min(), scaled_thresholds / scales.max()
            )
        )
        min_products = np.where(
            np.isfinite(min_products), min_products, -np.inf
        ).astype(self.products.dtype)
        rows, columns = np.divmod(
            np.flatnonzero(self.products >= min_products[:, None]), len(scales)
        )
        below_threshold = self.bounds(rows, columns)[1] < thresholds[rows]
        return rows[~below_threshold], columns[~below_threshold]


def _positions_within_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _exact_products(
    queries: Quantised, candidates: Quantised, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products in float64, summing in component order so that identical vectors always tie."""
    products = np.empty(len(rows))
    chunk_size = max(1, _RECOMPUTED_VALUES // queries.vectors.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        terms = np.multiply(
            queries.vectors[rows[chunk]],
            candidates.vectors[columns[chunk]],
            dtype=np.float64,
        )
        products[chunk] = terms.cumsum(axis=1)[:, -1]
    return products


def _top_k_in_block(
    queries: Quantised, block: Quantised, k: int, skip_own: bool
) -> pa.RecordBatch:
    rows, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    thresholds = np.full(len(queries.ids), -np.inf)
    tiles = list(block.tiles(_TILE_CANDIDATES))
    for tile in tiles:
        products = ProductTile(queries, tile)
        if len(tile.ids) > k and np.isneginf(thresholds).any():
            # Use k + 1 because the candidates may include the query itself.
            thresholds = np.fmax(thresholds, products.assured(k + 1))
        new_rows, columns = products.survivors(thresholds)
        if skip_own:
            not_self_match = queries.ids[new_rows] != tile.ids[columns]
            new_rows = new_rows[not_self_match]
            columns = columns[not_self_match]
        scores = np.append(scores, _exact_products(queries, tile, new_rows, columns))
        rows, ids = np.append(rows, new_rows), np.append(ids, tile.ids[columns])
        if len(rows) < 2 * k * len(queries.ids) and tile is not tiles[-1]:
            continue

        order = np.lexsort((ids, -scores, rows))
        ranks = _positions_within_group(rows[order])
        kth_best = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[rows[kth_best]] = scores[kth_best]
        rows, ids, scores = rows[top_k], ids[top_k], scores[top_k]
    list_arrays = [
        as_list_array(values, rows, len(queries.ids)) for values in (scores, ids)
    ]
    return pa.record_batch([queries.ids, *list_arrays], ["query_id", "scores", "ids"])


def _quantise_table(table: pa.Table) -> Quantised:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return Quantised.of(table["id"].to_numpy(), values.reshape(table.num_rows, -1))


def _prune_candidates(block: Quantised, k: int) -> Quantised:
    """Keep at most ``k + 1`` copies of each vector and sort by descending scale.

    Ties are broken by the smaller id, so further duplicates can never reach the top k.
    """
    vector_bytes = block.vectors.view(f"V{block.vectors[0].nbytes}").ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((block.ids, group_ids))
    order = order[_positions_within_group(group_ids[order]) <= k]
    return block.take(order[np.argsort(-block.scales[order])])


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge per-block results into each query's top ``k`` using a heap. Each query's rows must be contiguous."""

    def iter_ranked_rows() -> Iterator[tuple]:
        block_results = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for query_id, query_results in groupby(block_results, itemgetter(0)):
            heap: list[tuple[float, int]] = []
            for _, scores, ids in query_results:
                for score, candidate_id in zip(scores, ids, strict=True):
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                        heap, (score, -candidate_id)
                    )
            for rank, (score, negated_id) in enumerate(sorted(heap, reverse=True), 1):
                yield query_id, rank, -negated_id, score

    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "id": pa.int64(),
            "score": pa.float64(),
        }
    )
    for rows in batched(iter_ranked_rows(), 50_000):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema)


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    is_float = df.select(vector_column).dtypes[0][1] == "array<float>"
    vector = (
        col(vector_column) if is_float else col(vector_column).cast("array<double>")
    )
    rows = df.select(col(id_column).cast("long").alias("id"), vector.alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return materialize(valid_rows.groupBy("id").agg(F.min("vector").alias("vector")))


def _block_counts(
    queries: DataFrame, candidates: DataFrame, block_values: int
) -> tuple[int, int]:
    """Return the number of query blocks and candidate blocks.

    Blocks are the same size on both sides to minimise shuffle volume, and small enough to use every core.
    """
    sizes = [
        df.agg(F.sum(size("vector"))).first()[0] or 1 for df in (queries, candidates)
    ]
    target_tasks = 2 * queries.sparkSession.sparkContext.defaultParallelism
    block_size = min(block_values, math.sqrt(math.prod(sizes) / target_tasks))
    return math.ceil(sizes[0] / block_size), math.ceil(sizes[1] / block_size)


def _group_by_block_pair(
    vectors: DataFrame,
    block_column: str,
    n_blocks: int,
    other_block_column: str,
    n_other_blocks: int,
):
    block_id = pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    other_block_ids = explode(sequence(lit(0), lit(n_other_blocks - 1)))
    replicated = vectors.select(
        "*",
        size("vector").alias("width"),
        block_id.alias(block_column),
        other_block_ids.alias(other_block_column),
    )
    return replicated.groupBy("query_block", "candidate_block", "width")


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product per ``query_id``, with a one-based ``rank``, id and ``score``.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them. ``skip_own``
    excludes the candidate with the query's id. Each block holds about ``block_values`` vector components.

    Rows are ignored if the id is null or the vector is null, all zeros, empty or contains null or non-finite values.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Only vectors of the same dimension
    are compared. Other columns are not read.
    """
    if k < 1:
        raise InputRefused("Ask for at least one neighbour")

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and candidate_table.num_rows):
            return pa.table({})
        block = _prune_candidates(_quantise_table(candidate_table), k)
        tiles = _quantise_table(query_table).tiles(_TILE_QUERIES)
        return pa.Table.from_batches(
            [_top_k_in_block(tile, block, k, skip_own) for tile in tiles]
        )

    queries, candidates = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, candidates)
    )
    n_query_blocks, n_candidate_blocks = _block_counts(
        queries, candidates, block_values
    )
    return (
        _group_by_block_pair(
            queries,
            "query_block",
            n_query_blocks,
            "candidate_block",
            n_candidate_blocks,
        )
        .cogroup(
            _group_by_block_pair(
                candidates,
                "candidate_block",
                n_candidate_blocks,
                "query_block",
                n_query_blocks,
            )
        )
        .applyInArrow(
            search_block_pair, "query_id long, scores array<double>, ids array<long>"
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            partial(_merge_top_k, k=k), "query_id long, rank int, id long, score double"
        )
        .toDF("query_id", "rank", id_column, "score")
    )
