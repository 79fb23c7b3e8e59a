"""Ranking, baseline comparison and reshaping for summary tables of folds, features or models."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    rank,
    row_number,
    stddev_samp,
    when,
)

from duewatch.functions.statistics import correlation
from duewatch.functions.values import as_column

_STATISTICS = {"mean": avg, "min": F.min, "max": F.max, "std": stddev_samp}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fold_statistics(*names: str) -> list[Column]:
    """Build unweighted aggregates named ``<statistic>_<column>``, such as ``mean_brier`` or ``std_roc_auc``."""
    parts = [name.split("_", 1) for name in names]
    return [
        _STATISTICS[statistic](column).alias(f"{statistic}_{column}")
        for statistic, column in parts
    ]


def rank_within(
    value: Column | str, by: Sequence[str], ties: str = "average"
) -> Column:
    """Rank each group in descending order. Ties share their 'average' or 'min' rank, and nulls are unranked."""
    value = as_column(value)
    window = Window.partitionBy(*by).orderBy(value.desc_nulls_last())
    min_rank = rank().over(window)
    max_rank = count("*").over(window)
    return when(
        value.isNotNull(), {"average": (min_rank + max_rank) / 2, "min": min_rank}[ties]
    )


def row_number_within(by: Sequence[str], *order: Column) -> Column:
    """Return the 1-based row number within each group. Filter on 1 to select each group's entire top row."""
    return row_number().over(Window.partitionBy(*by).orderBy(*order))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Return the first ``k`` rows by ``order``. Each task keeps only its local top ``k``."""
    return df.orderBy(*order).limit(k)


def with_baseline_deltas(
    summary: DataFrame,
    is_baseline: Column,
    deltas: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each ``{name: metric}`` in ``deltas``, add the metric minus its value in the group's baseline row."""
    window = Window.partitionBy(*by)
    return summary.withColumns(
        {
            name: col(metric) - F.max(when(is_baseline, col(metric))).over(window)
            for name, metric in deltas.items()
        }
    )


def with_series_spearman(
    df: DataFrame, x: str, y: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the Spearman correlation of ``x`` and ``y`` within each group.

    The result is null if there are fewer than three complete pairs or either series is constant.
    """
    window = Window.partitionBy(*by)
    is_complete = col(x).isNotNull() & col(y).isNotNull()
    mean_rank = (count_if(is_complete).over(window) + 1) / 2
    ranked_df = df.withColumns(
        {
            "_x": rank_within(when(is_complete, col(x)), by) - mean_rank,
            "_y": rank_within(when(is_complete, col(y)), by) - mean_rank,
        }
    )
    moments = [
        F.sum(col(a) * col(b)).over(window)
        for a, b in (("_x", "_y"), ("_x", "_x"), ("_y", "_y"))
    ]
    spearman = when(count("_x").over(window) >= 3, correlation(*moments))
    return ranked_df.withColumn(output_col, spearman).drop("_x", "_y")


def pivot_to_matrix(
    df: DataFrame,
    rows: Sequence[str],
    column: str,
    names: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Pivot ``value_col`` into one column per name. Passing ``names`` avoids a scan for distinct pivot values."""
    return df.groupBy(*rows).pivot(column, list(names)).agg(F.max(value_col))
