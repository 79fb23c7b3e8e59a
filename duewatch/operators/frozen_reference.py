"""Exact drift statistics against a precomputed reference that is sorted only once.

The reference's bin edges and cumulative counts are stored, the latter in blocks. Each incoming value is looked up
once, in a single block, and stored with its reference counts. This is sufficient for PSI and the Kolmogorov-Smirnov
statistic, since the largest difference between two empirical CDFs occurs at, or just below, a value of either sample.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from duewatch.operators import drift
from duewatch.operators.distribution import cumulative_distribution, mean
from duewatch.operators.ordering import get_max_block_rows
from duewatch.sources.storage import materialize

_BLOCK_KEYS = ["feature", "block"]


def build_reference(counts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a per-feature summary and blocks of cumulative counts from materialized ``(feature, value, count)`` rows."""
    side_counts_df = counts_df.selectExpr(
        "feature", "value", "count AS reference", "0L AS current"
    )
    summary_df = drift.compare_distributions(side_counts_df, ["feature"]).select(
        "feature",
        "edges",
        "cuts",
        "reference_values",
        "reference_missing",
        "reference_mean",
        "reference_bins",
    )
    block_window = Window.partitionBy("feature").orderBy("block")
    blocks_df = (
        cumulative_distribution(
            counts_df.filter("value IS NOT NULL"), ["feature"], ["count"]
        )
        .groupBy(
            "feature",
            expr(
                f"(count_through - count) DIV {get_max_block_rows(counts_df)} AS block"
            ),
        )
        .agg(
            expr("min(count_through - count) AS before"),
            expr("sort_array(collect_list(struct(value, count_through))) AS steps"),
        )
        .select(
            *_BLOCK_KEYS,
            expr("if(block > 0, steps[0].value, NULL) AS low"),
            lead(expr("steps[0].value")).over(block_window).alias("high"),
            expr("steps.value AS values"),
            expr("array_prepend(steps.count_through, before) AS totals"),
        )
    )
    return summary_df, blocks_df


def _lookup_cumulative_counts(arrivals: pa.Table, block: pa.Table) -> pa.Table:
    reference_values = np.zeros(0)
    cumulative_counts = np.zeros(1, np.int64)
    if block.num_rows:
        reference_values, cumulative_counts = (
            block[name][0].values.to_numpy() for name in ("values", "totals")
        )
    for name, side in (("below", "left"), ("through", "right")):
        arrivals = arrivals.append_column(
            name,
            [
                cumulative_counts[
                    reference_values.searchsorted(arrivals["value"].to_numpy(), side)
                ]
            ],
        )
    return arrivals


def with_reference_counts(counts_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add cumulative reference counts to each ``(feature, value)``: ``below`` (< value) and ``through`` (<= value)."""
    ranges_df = blocks_df.selectExpr("feature AS of", "block", "low", "high")
    join_condition = "feature = of AND value IS NOT NULL AND coalesce(value >= low, true) AND coalesce(value < high, true)"
    incoming_df = materialize(
        counts_df.join(materialize(ranges_df), expr(join_condition), "left").select(
            *counts_df.columns, "block"
        )
    )
    matched_blocks_df = blocks_df.select(*_BLOCK_KEYS, "values", "totals").join(
        incoming_df.select(*_BLOCK_KEYS).distinct(), _BLOCK_KEYS, "semi"
    )
    schema = f"{incoming_df.schema.toDDL()}, below long, through long"
    return (
        incoming_df.groupBy(*_BLOCK_KEYS)
        .cogroup(matched_blocks_df.groupBy(*_BLOCK_KEYS))
        .applyInArrow(_lookup_cumulative_counts, schema)
        .drop("block")
    )


def assess_drift(
    counts_df: DataFrame,
    summary_df: DataFrame,
    batch_col: str,
    thresholds: drift.DriftThresholds,
) -> DataFrame:
    """Compute the monitoring columns of :func:`drift.assess_drift` per batch and feature.

    ``counts_df`` is the output of :func:`with_reference_counts`.
    """
    cdf_diffs = [
        f"abs(try_divide({current_sql}, current_total) - try_divide({reference_sql}, reference_values))"
        for current_sql, reference_sql in (
            ("current_through", "through"),
            ("current_through - `current`", "below"),
        )
    ]
    comparison_df = (
        cumulative_distribution(
            counts_df.withColumnRenamed("count", "current"),
            [batch_col, "feature"],
            ["current"],
        )
        .join(summary_df, "feature", "left")
        .fillna(0, ["reference_values", "reference_missing"])
        .withColumn("bin", drift.bin_index())
        .groupBy(batch_col, *summary_df.columns)
        .agg(
            F.sum("current").alias("current_values"),
            F.sum("current_missing").alias("current_missing"),
            mean("current").alias("current_mean"),
            expr(f"max(greatest({', '.join(cdf_diffs)})) AS ks_statistic"),
            drift.bin_counts("current", drift.BINS).alias("current_bins"),
        )
    )
    return drift.with_drift_severity(
        drift.with_missing_rates(comparison_df), thresholds
    )
