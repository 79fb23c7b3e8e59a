"""Skew-tolerant running totals and row numbers over groups of any size.

``Window.partitionBy(group).orderBy(value)`` sends a whole group to one task, so it is used only
if the input is small or a count confirms that every group is. Otherwise rows are range-partitioned
on group *and* sort key, which spreads a large group over multiple tasks, and are split into blocks
of bounded size. Each block is processed locally, then joined to a table of per-block aggregates.

A large input is read more than once, so it should be cheap to compute or be passed through
:func:`materialize_if_large` first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from duewatch.sources.storage import estimate_size_bytes, materialize

BLOCK_ROWS_CONFIG_KEY = "spark.duewatch.blockRows"
DEFAULT_BLOCK_ROWS = 500_000
_BYTES_PER_ROW = 32

GROUP = "_group"
BLOCK = "_block"
POSITION = "_position"


def get_max_block_rows(frame: DataFrame) -> int:
    """Return the maximum number of rows per window partition or in-memory batch."""
    return int(
        frame.sparkSession.conf.get(BLOCK_ROWS_CONFIG_KEY, str(DEFAULT_BLOCK_ROWS))
    )


def _is_small(frame: DataFrame) -> bool:
    """Estimate from source file sizes whether the whole DataFrame fits in one block."""
    return estimate_size_bytes(frame) <= get_max_block_rows(frame) * _BYTES_PER_ROW


def materialize_if_large(frame: DataFrame) -> DataFrame:
    return frame if _is_small(frame) else materialize(frame)


def groups_fit_in_block(frame: DataFrame, by: Sequence[str]) -> bool:
    return (
        _is_small(frame)
        or frame.groupBy(*by)
        .count()
        .filter(f"count > {get_max_block_rows(frame)}")
        .isEmpty()
    )


def group_key(by: Sequence[str]) -> Column:
    """Combine the grouping columns into a null-safe join key, or return a constant if there are none."""
    return struct(*by) if by else lit(0)


def sort_into_blocks(
    frame: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Sort globally and add ``_group``, ``_position`` and ``_block``.

    Positions and block IDs increase with the sort order, and positions are consecutive within a block.
    The result is materialized because range boundaries are sampled and must be the same on every read.
    """
    sorted_df = frame.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    indexed_df = materialize(
        sorted_df.withColumn(POSITION, monotonically_increasing_id())
    )
    return indexed_df.withColumns(
        {
            GROUP: group_key(by),
            BLOCK: expr(f"{POSITION} DIV {get_max_block_rows(frame)}"),
        }
    )


def _window_totals(
    by: Sequence[str], order: Sequence[Column | str], amounts: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*order)
    window_specs = {
        "through": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{name}_{suffix}": F.sum(name).over(spec)
        for name in amounts
        for suffix, spec in window_specs.items()
    }


def running_totals(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add each group's inclusive cumulative sum as ``<amount>_through`` and its total as ``<amount>_total``.

    ``order`` must be unique within each group, as it is after grouping by the sort key.
    """
    if groups_fit_in_block(frame, by):
        return frame.withColumns(_window_totals(by, order, amounts))

    blocks = sort_into_blocks(frame, by, order)
    offsets = (
        blocks.groupBy(GROUP, BLOCK)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .withColumns(_window_totals([GROUP], [BLOCK], amounts))
        .withColumns(
            {f"{name}_through": col(f"{name}_through") - col(name) for name in amounts}
        )
        .drop(*amounts)
    )
    window = Window.partitionBy(GROUP, BLOCK).orderBy(POSITION)
    return (
        blocks.join(offsets, [GROUP, BLOCK])
        .withColumns(
            {
                f"{name}_through": col(f"{name}_through") + F.sum(name).over(window)
                for name in amounts
            }
        )
        .drop(GROUP, BLOCK, POSITION)
    )


def with_row_numbers(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    number: str = "row_number",
    size: str = "group_rows",
) -> DataFrame:
    """Add a 1-based row number and the group size. ``order`` must be unique within each group."""
    if groups_fit_in_block(frame, by):
        window = Window.partitionBy(*by)
        row_number = F.row_number().over(window.orderBy(*order)).cast("long")
        return frame.withColumns({number: row_number, size: count("*").over(window)})
    return with_blockwise_row_numbers(frame, by, order, number, size)


def with_blockwise_row_numbers(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    number: str,
    size: str,
) -> DataFrame:
    """Like :func:`with_row_numbers`, but skip the size check for groups that are expected to be very large."""
    blocks = sort_into_blocks(frame, by, order)
    block_stats = (
        blocks.groupBy(GROUP, BLOCK)
        .agg(count("*").alias("_rows"), F.max(POSITION).alias("_last"))
        .withColumns(_window_totals([GROUP], [BLOCK], ["_rows"]))
    )
    row_number = col("_rows_through") - (col("_last") - col(POSITION))
    return blocks.join(block_stats, [GROUP, BLOCK]).select(
        *frame.columns, row_number.alias(number), col("_rows_total").alias(size)
    )


def with_previous(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` within each group. ``value`` must be non-null and ``order`` unique."""
    if groups_fit_in_block(frame, by):
        # Spark sizes sort partitions by compressed bytes, which yields too few partitions for narrow rows.
        num_partitions = math.ceil(frame.count() / get_max_block_rows(frame))
        partitioned_df = frame.repartition(
            max(num_partitions, frame.sparkSession.sparkContext.defaultParallelism), *by
        )
        return partitioned_df.withColumn(
            "previous", lag(value).over(Window.partitionBy(*by).orderBy(*order))
        )

    blocks = sort_into_blocks(frame, by, order)
    block_lag = lag(max_by(value, POSITION)).over(
        Window.partitionBy(GROUP).orderBy(BLOCK)
    )
    row_lag = lag(value).over(Window.partitionBy(GROUP, BLOCK).orderBy(POSITION))
    joined_df = blocks.join(
        blocks.groupBy(GROUP, BLOCK).agg(block_lag.alias("_carried")), [GROUP, BLOCK]
    )
    return joined_df.select(
        *frame.columns, coalesce(row_lag, "_carried").alias("previous")
    )
