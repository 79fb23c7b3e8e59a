"""Mutual information, in nats, between features and a binary outcome, computed without sampling.

Both estimators take ``feature_stats_df``: one row per group and feature with its ``median``, used to
impute missing values, and its ``largest`` absolute value.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    get,
    greatest,
    lead,
    least,
    lit,
    log10,
    rint,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from duewatch.functions.probability import seeded_hash
from duewatch.functions.statistics import digamma
from duewatch.operators.distribution import unpivot_features
from duewatch.operators.ordering import BLOCK, sort_into_blocks, materialize_if_large
from duewatch.operators.summaries import union_by_name
from duewatch.sources.storage import materialize

NEIGHBOURS = 3
_SIGNIFICANT_DIGITS = 15
_NOISE_BITS = 50

_SUMMARY_SCHEMA = "series long, _block long, outcome int, x double, noise double, near long, points long"


def discrete_mutual_information(
    counts_df: DataFrame, feature_stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute contingency-table mutual information from outcome counts, treating each distinct value as a category."""
    keys = [*by, "feature"]
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"), F.sum("positives").alias("all_positives")
    )
    categories_df = (
        counts_df.join(feature_stats_df, keys)
        .groupBy(*keys, col("median").alias("fill_value"), coalesce("value", "median"))
        .agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    )

    def build_term_sql(cell_count: str, class_size: str) -> str:
        return f"if({cell_count} > 0, ({cell_count}) * ln(double({cell_count}) * row_count / (double(rows) * ({class_size}))), 0)"

    terms_sql = f"{build_term_sql('positives', 'all_positives')} + {build_term_sql('rows - positives', 'row_count - all_positives')}"
    return (
        categories_df.join(materialize_if_large(totals_df), keys)
        .groupBy(*keys, "row_count", "fill_value")
        .agg(
            expr(f"greatest(0D, sum(({terms_sql}) / row_count)) AS mutual_information")
        )
    )


def _summarise_block(key: tuple, block: pa.Table) -> pa.Table:
    """Return neighbour counts for a sorted block's interior points, along with its boundary points.

    Points are encoded as complex numbers, x + i * noise, which NumPy sorts by x first. An interior point
    has ``NEIGHBOURS`` same-class points on each side: ``points`` counts those with ``near`` points
    inside their radius. The outermost points of each class are returned with their coordinates, with
    ``points`` 1 if they still need a neighbour count and 0 if they only serve as neighbours of such points.
    """
    points = block["x"].to_numpy() + 1j * block["noise"].to_numpy()
    sort_indices = np.argsort(points, kind="stable")
    points = points[sort_indices]
    outcomes = block["outcome"].to_numpy()[sort_indices]
    k, tables = NEIGHBOURS, []
    for outcome in np.unique(outcomes):
        class_points = points[outcomes == outcome]
        edge_offset = np.minimum(
            np.arange(len(class_points)), np.arange(len(class_points))[::-1]
        )
        interior, is_boundary = np.flatnonzero(edge_offset >= k), edge_offset < 2 * k
        spans = [
            (
                class_points[interior] - class_points[interior - left],
                class_points[interior + k - left] - class_points[interior],
            )
            for left in range(k + 1)
        ]
        radius = np.minimum.reduce([np.maximum(*span) for span in spans])
        neighbour_counts = points.searchsorted(
            class_points[interior] + radius
        ) - points.searchsorted(class_points[interior] - radius, "right")
        neighbour_counts, frequencies = np.unique(neighbour_counts, return_counts=True)
        interior_columns = {"near": neighbour_counts, "points": frequencies}
        boundary_columns = {
            "x": class_points.real[is_boundary],
            "noise": class_points.imag[is_boundary],
            "points": (edge_offset[is_boundary] < k).astype(np.int64),
        }
        for columns in (interior_columns, boundary_columns):
            key_values = zip(
                ("series", BLOCK, "outcome"),
                (*key, pa.scalar(outcome, pa.int32())),
                strict=True,
            )
            tables.append(
                pa.table(
                    {
                        name: pa.repeat(value, len(columns["points"]))
                        for name, value in key_values
                    }
                    | columns
                )
            )
    return pa.concat_tables(tables, promote_options="default")


def _point_struct(x: Column, noise: Column) -> Column:
    return struct(x.alias("x"), noise.alias("noise"))


def _count_boundary_neighbours(
    blocks_df: DataFrame, boundary_df: DataFrame
) -> DataFrame:
    """Compute the neighbour count ``near`` for the few points per block whose neighbourhood may span other blocks."""
    x, noise = col("x"), col("noise")
    class_window = Window.partitionBy("series", "outcome")
    ordered_window = class_window.orderBy("x", "noise")

    def get_distance(offset: int) -> Column:
        sign = 1 if offset >= 0 else -1
        other_x, other_noise = (
            lead(coordinate, offset).over(ordered_window) for coordinate in (x, noise)
        )
        return _point_struct(
            coalesce(sign * (other_x - x), lit(float("inf"))),
            sign * (other_noise - noise),
        )

    def get_kth_nearest_distance(k: int) -> Column:
        return least(
            *[greatest(f"gap{-left}", f"gap{k - left}") for left in range(k + 1)]
        )

    distance_exprs = {
        f"gap{offset}": get_distance(offset)
        for offset in range(-NEIGHBOURS, NEIGHBOURS + 1)
    }
    k = least(count("*").over(class_window) - 1, lit(NEIGHBOURS)).cast("int")
    radius = get(
        array(*map(get_kth_nearest_distance, range(1, NEIGHBOURS + 1))), col("k") - 1
    )
    endpoints = [
        _point_struct(x + side * col("radius.x"), noise + side * col("radius.noise"))
        for side in (-1, 1)
    ]
    neighbourhoods_df = (
        boundary_df.withColumns(distance_exprs | {"k": k})
        .filter("points = 1 AND k > 0")
        .withColumn("radius", radius)
        .select(
            "series", "outcome", endpoints[0].alias("low"), endpoints[1].alias("high")
        )
    )

    # Every block starts with a boundary point, so an endpoint belongs to the block of the preceding boundary point.
    markers_df = union_by_name(
        [
            boundary_df.select("series", _point_struct(x, noise).alias("at"), BLOCK),
            neighbourhoods_df.withColumn("at", explode(array("low", "high"))),
        ]
    )
    series_window = Window.partitionBy("series")
    containing_block = coalesce(
        F.max(BLOCK).over(series_window.orderBy("at")), F.min(BLOCK).over(series_window)
    )
    ranked_df = markers_df.withColumn(BLOCK, containing_block).withColumn(
        "ordinal", dense_rank().over(series_window.orderBy(BLOCK))
    )
    neighbourhood_keys = ["series", "outcome", "low", "high"]
    overlapping_blocks_df = (
        ranked_df.filter("low IS NOT NULL")
        .groupBy(*neighbourhood_keys)
        .agg(explode(sequence(F.min("ordinal"), F.max("ordinal"))).alias("ordinal"))
        .join(
            ranked_df.select("series", "ordinal", BLOCK).distinct(),
            ["series", "ordinal"],
        )
    )
    within_radius_sql = "(x > low.x OR x = low.x AND noise > low.noise) AND (x < high.x OR x = high.x AND noise < high.noise)"
    return (
        blocks_df.drop("outcome")
        .join(materialize(overlapping_blocks_df), ["series", BLOCK])
        .filter(within_radius_sql)
        .groupBy(*neighbourhood_keys)
        .agg(count("*").alias("near"), lit(1).alias("points"))
    )


def continuous_mutual_information(
    df: DataFrame,
    features: Sequence[str],
    outcome_col: str,
    row_id_col: str,
    feature_stats_df: DataFrame,
    by: Sequence[str],
    seed: int,
) -> DataFrame:
    """Estimate mutual information per group and feature with the nearest-neighbour method of Ross (2014).

    Each series of values is sorted across the cluster and split into blocks. Neighbours are counted
    within each block, except for up to 12 boundary points per block, which are handled by a join.

    Values are rescaled to 15-digit integers and ties are broken by a seeded second coordinate, which
    acts as infinitesimal noise. Distances are then exact, however many rows share a value.
    """
    keys = [*by, "feature"]
    scale_exponent = _SIGNIFICANT_DIGITS - coalesce(ceil(log10("largest")), lit(0))
    scales_df = feature_stats_df.select(
        *keys,
        xxhash64(*keys).alias("series"),
        "median",
        F.pow(10.0, scale_exponent).alias("scale"),
    )
    points_df = (
        unpivot_features(df, features, [*by, row_id_col, outcome_col])
        .join(scales_df, keys)
        .select(
            "series",
            col(outcome_col).cast("int").alias("outcome"),
            (rint(coalesce("value", "median", lit(0.0)) * col("scale")) + 0.0).alias(
                "x"
            ),
            shiftrightunsigned(
                seeded_hash(seed, "feature", row_id_col), 64 - _NOISE_BITS
            )
            .cast("double")
            .alias("noise"),
        )
    )
    blocks_df = sort_into_blocks(points_df, ["series"], ["x", "noise"]).select(
        *points_df.columns, BLOCK
    )
    summaries_df = materialize(
        blocks_df.groupBy("series", BLOCK).applyInArrow(
            _summarise_block, _SUMMARY_SCHEMA
        )
    )
    boundary_df = summaries_df.filter("near IS NULL")

    neighbour_counts_df = union_by_name(
        [
            summaries_df.filter("near IS NOT NULL"),
            _count_boundary_neighbours(blocks_df, boundary_df),
        ]
    )
    class_stats_df = (
        neighbour_counts_df.groupBy("series", "outcome")
        .agg(
            F.sum("points").alias("size"),
            F.sum(col("points") * digamma("near")).alias("crowding"),
        )
        .withColumn("k", least(col("size") - 1, lit(NEIGHBOURS)))
    )
    class_contribution = col("size") * (digamma("k") - digamma("size")) - col(
        "crowding"
    )
    estimates_df = (
        class_stats_df.groupBy("series")
        .agg(
            F.sum("size").alias("kept"),
            F.sum(class_contribution).alias("surplus"),
            count("*").alias("classes"),
        )
        .filter("classes > 1")
        .select(
            "series", (digamma("kept") + col("surplus") / col("kept")).alias("estimate")
        )
    )
    mutual_information = greatest(
        when(col("median").isNotNull(), col("estimate")), lit(0.0)
    )
    return (
        summaries_df.groupBy("series")
        .agg(F.sum("points").alias("row_count"))
        .join(scales_df, "series")
        .join(estimates_df, "series", "left")
        .select(*keys, "row_count", mutual_information.alias("mutual_information"))
    )
