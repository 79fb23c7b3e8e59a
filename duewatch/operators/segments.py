"""Quantile bands, histograms and example rows for segment-level score analysis."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    sequence,
    try_element_at,
    when,
)

from duewatch.operators.distribution import (
    cumulative_distribution,
    distribution,
    unpivot_features,
    quantile_list,
)
from duewatch.operators.ordering import materialize_if_large
from duewatch.sources.storage import materialize

DISTANCE_TOLERANCE = 1e-12


def assign_quantile_bands(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    keep_cols: Sequence[str],
    num_bands: int = 4,
) -> DataFrame:
    """Assign each non-missing value a 1-based ``band``, with its ``feature``, ``lower_edge`` and ``upper_edge``.

    Edges are the group's distinct quantiles. Bands are right-inclusive, and the first also includes its
    lower edge, so ties are never split across bands as they would be with ``ntile``.
    """
    keys = [*by, "feature"]
    long_df = unpivot_features(df, columns, [*by, *keep_cols]).filter(
        col("value").isNotNull()
    )
    quantiles = quantile_list(
        [Fraction(step, num_bands) for step in range(num_bands + 1)]
    )
    edges = (
        distribution(long_df, keys)
        .groupBy(*keys)
        .agg(array_distinct(quantiles).alias("edges"))
    )
    band_index_sql = " + ".join(
        f"if(value > get(edges, {index}), 1, 0)" for index in range(1, num_bands)
    )
    bounds = (
        "edges[band - 1] AS lower_edge",
        "coalesce(get(edges, band), edges[0]) AS upper_edge",
    )
    return (
        long_df.join(materialize(edges), keys)
        .withColumn("band", expr(f"1 + {band_index_sql}"))
        .selectExpr(*keys, *keep_cols, "band", *bounds)
    )


def histogram(
    df: DataFrame, value_col: str, by: Sequence[str], bins: int, upper: float = 1.0
) -> DataFrame:
    """Compute each group's density over equal-width bins from 0 to ``upper``, including empty bins."""
    in_range_df = df.filter(col(value_col).between(0, upper))
    bin_index = least(floor(bins * col(value_col) / upper), lit(bins - 1)).cast("int")
    groups = (
        in_range_df.groupBy(*by, bin_index.alias("bin"))
        .count()
        .groupBy(*by)
        .agg(
            expr("map_from_entries(collect_list(struct(bin, count))) AS counts"),
            F.sum("count").alias("total"),
        )
    )
    row_count = coalesce(try_element_at("counts", col("bin")), lit(0))
    return groups.withColumn("bin", explode(sequence(lit(0), lit(bins - 1)))).select(
        *by,
        "bin",
        (col("bin") * upper / bins).alias("lower_edge"),
        ((col("bin") + 1) * upper / bins).alias("upper_edge"),
        row_count.alias("row_count"),
        (row_count * bins / col("total") / upper).alias("density"),
    )


def select_example_cases(
    scored_df: DataFrame,
    row_id: str,
    by: Sequence[str],
    percentiles: Mapping[str, float],
    threshold: float,
) -> DataFrame:
    """Select, per group, the row nearest each named ``score`` percentile and on each side of ``threshold``.

    Adds ``case_name`` and ``target_score``; the boundary cases are 'just_below' and 'just_above'. Ties
    are broken by the lowest ID, so the search is deduplicated to the lowest ID per distinct score.
    ``by`` must not be empty.
    """
    by = list(by)
    scores = materialize(
        scored_df.dropna(subset=["score"])
        .groupBy(*by, col("score").alias("value"))
        .agg(count("*").alias("rows"), F.min(row_id).alias(row_id))
    )
    names = lit([*percentiles, "just_below", "just_above"])
    targets = map_from_arrays(
        names, concat(quantile_list(list(percentiles.values())), lit([threshold] * 2))
    )
    cases = materialize(
        cumulative_distribution(scores, by).groupBy(*by).agg(targets.alias("targets"))
    )

    excluded_case = when(col("value") < threshold, "just_above").otherwise("just_below")
    case_keys = [*by, "case_name", "target_score"]
    distances = (
        scores.join(
            cases.select(*by, explode("targets").alias("case_name", "target_score")), by
        )
        .filter(col("case_name") != excluded_case)
        .withColumn("distance", F.abs(col("value") - col("target_score")))
    )
    min_distances = materialize_if_large(
        distances.groupBy(*case_keys).agg(F.min("distance").alias("least"))
    )
    selected_ids = (
        distances.join(min_distances, case_keys)
        .filter(col("distance") <= col("least") + DISTANCE_TOLERANCE)
        .groupBy(*case_keys)
        .agg(F.min(row_id).alias(row_id))
    )
    return scored_df.join(materialize(selected_ids), [*by, row_id])
