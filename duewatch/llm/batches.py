"""Helpers for processing a partition's texts with NumPy in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from duewatch.llm.columns import or_empty

SLICE_BYTES = 1 << 18


def _sanitize_utf8(text: Column | str) -> Column:
    return make_valid_utf8(or_empty(text))


def _iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts starting within ``SLICE_BYTES`` of each other, to keep arrays in the CPU cache."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing nulls as empty strings and invalid UTF-8 as U+FFFD."""

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_text_slices(batch))

    # Mark as nondeterministic so that filter pushdown does not duplicate the UDF and evaluate it twice.
    return text_udf.asNondeterministic()(_sanitize_utf8(text))


def map_texts(
    df: DataFrame,
    text_column: str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's texts, sanitized and sliced as in :func:`apply_text_udf`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(
            texts for batch in batches for texts in _iter_text_slices(batch.column(0))
        )

    return df.select(_sanitize_utf8(text_column).alias("text")).mapInArrow(
        process_partition, schema
    )


def aggregate_counts(
    df: DataFrame,
    text_column: str,
    func: Callable[[pa.Array], np.ndarray],
    n_slots: int,
) -> np.ndarray:
    """Count each slot index returned by ``func`` across all texts, pre-aggregating per partition before the shuffle."""

    def count_partition(slices: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for texts in slices:
            np.add.at(counts, func(texts), 1)
        nonzero_slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero_slots, "count": counts[nonzero_slots]})

    partial_counts_df = map_texts(
        df, text_column, count_partition, "slot long, count long"
    )
    slot_counts = (
        partial_counts_df.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(n_slots, np.int64)
    totals[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
    return totals


def in_blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``rows`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while buffer.num_rows >= rows:
            yield buffer[:rows]
            buffer = buffer[rows:]
    if buffer is not None and buffer.num_rows:
        yield buffer


def as_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, rows: int
) -> pa.ListArray:
    """Group values into ``rows`` lists, one per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(rows + 1)).astype(np.int32), values
    )


def list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``list_array.flatten()``, plus the end offset. Null lists count as empty."""
    return np.concatenate(
        [[0], np.cumsum(pc.list_value_length(list_array).fill_null(0).to_numpy())]
    )


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
