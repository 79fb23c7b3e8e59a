"""Conversions between array columns and NumPy matrices, for helpers that run on executors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr, posexplode_outer

from duewatch.functions.values import quoted

CHUNK_ROWS = 12_000


def matrix_row(expressions: Sequence[str], features: Sequence[str] = ()) -> Column:
    """Build an array of doubles for :func:`as_matrix`: the SQL expressions, then the features with nulls as NaN."""
    elements = [f"double({sql})" for sql in expressions]
    elements += [
        f"coalesce(double({quoted(name)}), double('NaN'))" for name in features
    ]
    return expr(f"array({', '.join(elements)})")


def posexplode_udf_result(
    udf_result: Column | str, index_alias: str, item_alias: str
) -> Column:
    """Explode an array returned by a UDF into one row per element. The array must not be empty.

    With plain ``posexplode``, the optimizer adds a non-empty filter that would evaluate the UDF twice.
    """
    return posexplode_outer(udf_result).alias(index_alias, item_alias)


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists without nulls to a matrix."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_struct(**columns: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.take(indices)`` for indices known to be valid. Skipping the bounds check halves the run time."""
    return values.take(indices, mode="wrap")


def iter_chunk_slices(rows: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``rows`` rows, small enough to keep intermediate arrays in the CPU cache."""
    return (slice(start, start + CHUNK_ROWS) for start in range(0, rows, CHUNK_ROWS))
