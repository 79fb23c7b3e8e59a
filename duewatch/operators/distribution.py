"""Exact order statistics from value counts.

A *distribution* has one row per group and distinct value, with its count and running count. Ties are
aggregated before the shuffle, so a skewed value takes only one row, and no task buffers all of a
group's values, as ``percentile`` and ``median`` would. Quantiles, ranks, drift and ranking metrics are
all plain aggregates over such a table.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from duewatch.functions.values import number_sql, quoted
from duewatch.operators.ordering import running_totals, materialize_if_large


def exact_fraction(fraction: float | Fraction) -> Fraction:
    """Convert to an exact ratio (0.1 becomes 1/10), so positions can be computed with integer arithmetic."""
    return Fraction(str(fraction))


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(*id_cols, feature, value)`` rows, so that all features share one shuffle."""
    numeric_df = df.selectExpr(
        *map(quoted, id_cols),
        *[f"{number_sql(name)} AS {quoted(name)}" for name in features],
    )
    return numeric_df.unpivot(list(id_cols), None, "feature", "value")


def cumulative_distribution(
    counts_df: DataFrame, by: Sequence[str], weights: Sequence[str] = ("rows",)
) -> DataFrame:
    """Build a distribution from ``(*by, value, *weights)`` rows with distinct values.

    The null count moves to ``<weight>_missing``, so ``<weight>``, ``<weight>_through`` and
    ``<weight>_total`` cover only non-null values, while all-null groups still keep a row.
    """
    columns = {
        f"{weight}_missing": expr(f"if(value IS NULL, `{weight}`, 0)")
        for weight in weights
    }
    columns |= {weight: expr(f"if(value IS NULL, 0, `{weight}`)") for weight in weights}
    return running_totals(counts_df.withColumns(columns), by, ["value"], weights)


def value_counts(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``rows`` per group and distinct ``value``, including null."""
    return materialize_if_large(
        values.groupBy(*by, "value").agg(F.count("*").alias("rows"))
    )


def distribution(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the distribution of the ``value`` column per group, weighted by ``rows``."""
    return cumulative_distribution(value_counts(values, by), by)


def _order_statistics(
    fractions: Sequence[float | Fraction], weight: str, result_sql: str
) -> str:
    """Build a SQL aggregate that applies ``result_sql`` to the values bracketing position (n - 1)q for each fraction q.

    ``result_sql`` can reference them as ``at.lower`` and ``at.upper``, and the fractional offset between
    them as ``at.part / at.whole``. Only the few rows adjacent to a target position are collected.
    """
    ratios = [exact_fraction(q).as_integer_ratio() for q in fractions]
    scale = math.lcm(*(denominator for _, denominator in ratios))
    count = f"`{weight}`"
    cum_count = f"`{weight}_through`"
    last_pos = f"(`{weight}_total` - 1)"
    # Scale the target positions to integers. A row is a candidate if it or a neighbour reaches a target.
    start, end = (
        f"({pos}) * {scale} DIV greatest({last_pos}, 1)"
        for pos in (f"{cum_count} - {count} - 1", cum_count)
    )
    targets = ", ".join(
        f"{numerator * scale // denominator}L" for numerator, denominator in ratios
    )
    spans_target = f"{end} > {start} AND arrays_overlap(sequence({start} + 1, {end}), array({targets}))"
    is_candidate = f"{count} > 0 AND ({cum_count} = {count} OR {spans_target})"
    candidates = (
        f"collect_list(if({is_candidate}, struct({cum_count} AS through, value), NULL))"
    )

    def value_at(position: str) -> str:
        return (
            f"array_min(filter({candidates}, each -> each.through > {position}).value)"
        )

    scaled = f"max({last_pos}) * q[0]"
    neighbours = (
        f"struct({value_at(f'{scaled} DIV q[1]')} AS lower, {value_at(f'({scaled} + q[1] - 1) DIV q[1]')} AS upper,"
        f" {scaled} % q[1] AS part, q[1] AS whole)"
    )
    ratios_sql = ", ".join(
        f"array({numerator}, {denominator})" for numerator, denominator in ratios
    )
    return f"transform(transform(array({ratios_sql}), q -> {neighbours}), at -> {result_sql})"


def quantile_list(
    fractions: Sequence[float | Fraction], weight: str = "rows"
) -> Column:
    """Aggregate a distribution into quantiles, linearly interpolated at the exact positions (n - 1)q."""
    interpolated = "at.lower + (at.upper - at.lower) * at.part / at.whole"
    result_sql = f"if(at.lower = at.upper, at.lower, nanvl({interpolated}, at.lower))"
    return expr(_order_statistics(fractions, weight, result_sql))


def observed_quantiles(
    fractions: Sequence[float | Fraction], weight: str = "rows"
) -> Column:
    """Aggregate a distribution into the values nearest the positions (n - 1)q. Ties resolve to the lower value."""
    return expr(
        _order_statistics(
            fractions, weight, "if(2 * at.part > at.whole, at.upper, at.lower)"
        )
    )


def array_to_columns(array_col: str, names: Iterable[str]) -> list[Column]:
    """Expand an array column into one named column per element."""
    return [
        expr(f"{array_col}[{index}] AS {quoted(name)}")
        for index, name in enumerate(names)
    ]


def median(weight: str = "rows") -> Column:
    """Aggregate a distribution into its median, averaging the two middle values for an even count."""
    lower, upper = (
        f"min(if(`{weight}` > 0 AND 2 * `{weight}_through` {operator} `{weight}_total`, value, NULL))"
        for operator in (">=", ">")
    )
    return expr(
        f"if({lower} = {upper}, {lower}, nanvl({lower} + ({upper} - {lower}) / 2, {lower}))"
    )


def mean(weight: str = "rows") -> Column:
    """Aggregate a distribution into its weighted mean."""
    return expr(
        f"try_divide(sum(if(`{weight}` > 0, value * `{weight}`, NULL)), sum(`{weight}`))"
    )


def centred_rank(weight: str = "rows") -> Column:
    """Return a value's average rank minus the mean rank. Half-integers are exact in doubles, so ties cancel exactly."""
    return expr(f"(2 * `{weight}_through` - `{weight}` - `{weight}_total`) / 2")


def quantiles(
    df: DataFrame,
    features: Sequence[str],
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and feature, with a column per named quantile (null if all values are missing)."""
    keys = [*by, "feature"]
    distribution_df = distribution(unpivot_features(df, features, by), keys)
    quantiles_df = distribution_df.groupBy(*keys).agg(
        quantile_list(list(fractions.values())).alias("points")
    )
    return quantiles_df.select(*keys, *array_to_columns("points", fractions))


def medians(df: DataFrame, features: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return one row per group, with a ``<feature>_median`` column for each feature."""
    keys = [*by, "feature"]
    long_df = (
        distribution(unpivot_features(df, features, by), keys)
        .groupBy(*keys)
        .agg(median().alias("median"))
    )
    columns = [
        F.max(when(col("feature") == name, col("median"))).alias(f"{name}_median")
        for name in features
    ]
    return long_df.groupBy(*by).agg(*columns)


def landmarks(num_buckets: Mapping[str, int]) -> Column:
    """Aggregate a distribution into ascending ``[value, rows, rows_through]`` equi-depth boundaries for each weight."""

    def bucket_sql(weight: str, cum_weight: str) -> str:
        return f"({cum_weight}) * {num_buckets[weight]} DIV greatest({weight}_total, 1)"

    is_boundary = [
        f"{bucket_sql(name, f'{name}_through')} > {bucket_sql(name, f'{name}_through - {name}')}"
        for name in num_buckets
    ]
    return expr(
        f"sort_array(collect_list(if({' OR '.join(is_boundary)}, array(value, rows, rows_through), NULL)))"
    )
