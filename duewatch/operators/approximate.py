"""Low-cost approximate metrics with documented error bounds. They shuffle sketches and bins, not distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from duewatch.operators.distribution import unpivot_features
from duewatch.operators.drift import BINS, bin_counts, psi_of_bins
from duewatch.operators.metrics import (
    roc_auc,
    score_curve,
    top_capture,
    top_row_count_sql,
)
from duewatch.sources.storage import materialize

# The rank error of an approximate quantile is at most rows / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_500
# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# Grid points are spaced 0.4% of the reference rows apart, which bounds the KS statistic error by 0.005.
DRIFT_GRID_SIZE = 250
SCORE_BUCKETS = 4_096
ROC_AUC_ERROR, CAPTURE_ERROR = 0.002, 0.01


def sketch_profile(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Profile each group and feature: exact counts, min and max, plus approximate percentiles and distinct counts."""
    # Adding 0.0 normalizes -0.0 to 0.0, so both produce the same hash.
    value_hash = when(col("value").isNotNull(), xxhash64(col("value") + 0.0))
    profile_df = (
        unpivot_features(df, features, by)
        .groupBy(*by, "feature")
        .agg(
            count("value").alias("value_count"),
            count_if(col("value").isNull()).alias("missing_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile_approx(
                "value", [p / 100 for p in percentiles], SKETCH_ACCURACY
            ).alias("points"),
            hll_sketch_estimate(hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS)).alias(
                "distinct_values"
            ),
        )
    )
    percentile_cols = [
        col("points")[index].alias(f"p{p:02d}") for index, p in enumerate(percentiles)
    ]
    return profile_df.select(
        *profile_df.columns[:-2], *percentile_cols, "distinct_values"
    )


def _bucket_totals(
    values_df: DataFrame, grids_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``rows``, the running count ``through``, ``total`` and decile ``bin`` per non-empty bucket (``cell``).

    Bucket 2i holds the values between grid points i - 1 and i, and bucket 2i + 1 those equal to point i.
    Buckets are assigned by binary search. ``grids_df`` has one row of bounded size per feature.
    """
    df = values_df.join(broadcast(grids_df), "feature", "left").withColumn(
        "below", lit(0)
    )
    for power in reversed(range(DRIFT_GRID_SIZE.bit_length())):
        step = 2**power
        df = df.withColumn(
            "below",
            expr(f"below + if(get(grid, below + {step - 1}) < value, {step}, 0)"),
        )
    bucket = expr("2 * below + if(get(grid, below) = value, 1, 0) AS cell")
    window = Window.partitionBy(*by, "feature")
    return (
        df.groupBy(*by, "feature", bucket)
        .agg(count("value").alias("rows"))
        .withColumns(
            {
                "through": F.sum("rows").over(window.orderBy("cell")),
                "total": F.sum("rows").over(window),
            }
        )
        .join(broadcast(grids_df.select("feature", "cut_cells")), "feature", "left")
        .withColumn("bin", expr("size(filter(cut_cells, cut -> cell >= cut))"))
    )


def sketch_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    batch_col: str,
) -> DataFrame:
    """Return approximate reference ``deciles``, their exact ``psi`` and KS within 0.005, per batch and feature.

    Both datasets are counted exactly on a grid of approximate reference quantiles. Each grid point has its
    own bucket, so heavy ties add no error. A group has at most ``2 * DRIFT_GRID_SIZE`` buckets.
    """
    reference_values_df = unpivot_features(reference_df, features)
    fractions_sql = ", ".join(
        f"{step / DRIFT_GRID_SIZE!r}D" for step in range(1, DRIFT_GRID_SIZE)
    )
    grids_df = materialize(
        reference_values_df.groupBy("feature")
        .agg(
            expr(
                f"percentile_approx(value + 0D, array({fractions_sql}), {SKETCH_ACCURACY}) AS points"
            )
        )
        .selectExpr(
            "feature",
            "array_distinct(points) AS grid",
            f"filter(points, (point, index) -> (index + 1) % {DRIFT_GRID_SIZE // BINS} = 0) AS deciles",
        )
        .withColumn(
            "cut_cells",
            expr(
                "transform(array_distinct(deciles), cut -> 2 * array_position(grid, cut) - 1)"
            ),
        )
    )

    def build_count_aggs(prefix: str) -> list[Column]:
        bins = F.slice(bin_counts("rows", BINS), 1, F.max(array_size("cut_cells")) + 1)
        return [F.sum("rows").alias(f"{prefix}_values"), bins.alias(f"{prefix}_bins")]

    cdf_points = "collect_list(struct(cell, try_divide(through, total) AS share))"
    cdf_below = (
        "coalesce(array_max(filter(shares, each -> each.cell < upper).share), 0D)"
    )
    baseline_df = (
        _bucket_totals(reference_values_df, grids_df, [])
        .groupBy("feature")
        .agg(*build_count_aggs("reference"), expr(f"{cdf_points} AS shares"))
        .withColumn(
            "share_below",
            expr(
                f"transform(sequence(0, {2 * DRIFT_GRID_SIZE}), upper -> {cdf_below})"
            ),
        )
    )
    baseline_df = materialize(
        baseline_df.drop("shares").join(
            grids_df.select("feature", "deciles"), "feature"
        )
    )

    # The current CDF is constant between non-empty buckets, so the maximum gap occurs at the edge of one.
    max_cdf_gap = expr(
        "max(greatest(abs(try_divide(through - rows, total) - share_below[cell]),"
        " abs(try_divide(through, total) - share_below[cell + 1]))) AS widest_gap"
    )
    return (
        _bucket_totals(
            unpivot_features(current_df, features, [batch_col]), grids_df, [batch_col]
        )
        .join(
            broadcast(baseline_df.select("feature", "share_below")), "feature", "left"
        )
        .groupBy(batch_col, "feature")
        .agg(*build_count_aggs("current"), max_cdf_gap)
        .join(broadcast(baseline_df), "feature", "left")
        .fillna(0, ["reference_values"])
        .select(
            batch_col,
            "feature",
            "reference_values",
            "current_values",
            "deciles",
            psi_of_bins().alias("psi"),
            when(col("reference_values") > 0, col("widest_gap")).alias("ks_statistic"),
        )
    )


def binned_ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC within ``ROC_AUC_ERROR`` and top-20% capture within ``CAPTURE_ERROR`` per group.

    Labelled scores are counted in fixed-width buckets and treated as tied within each. The same counts
    give each metric's worst-case error, and only groups that exceed the tolerance are recomputed
    exactly. Group keys must not be null.
    """
    by = list(by)
    window = Window.partitionBy(*by)
    bucket = expr(f"floor(least(greatest(score, 0), 1) * {SCORE_BUCKETS}) AS cell")
    buckets_df = scored_df.groupBy(*by, bucket).agg(
        expr("count_if(outcome = 1) AS positives"),
        expr("count_if(outcome = 0) AS negatives"),
        expr("min(score) < max(score) AS is_mixed"),
    )
    for name in ("positives", "negatives"):
        running_total = F.sum(name).over(window.orderBy(desc("cell")))
        buckets_df = buckets_df.withColumns(
            {
                f"{name}_through": running_total,
                f"{name}_total": F.sum(name).over(window),
            }
        )

    rows_past_cutoff = f"positives_through + negatives_through - {top_row_count_sql(0.2, 'positives_total + negatives_total')}"
    spans_cutoff = f"{rows_past_cutoff} BETWEEN 1 AND positives + negatives - 1"
    is_accurate = expr(
        f"sum(if(is_mixed, positives / 2 * negatives, 0)) <= {ROC_AUC_ERROR}D * sum(positives) * sum(negatives)"
        f" AND sum(if(is_mixed AND {spans_cutoff}, least(positives, negatives), 0)) <= {CAPTURE_ERROR}D * sum(positives)"
    )
    metrics = [
        expr("sum(positives + negatives) AS row_count"),
        expr("sum(positives) AS delinquent_rows"),
        roc_auc().alias("roc_auc"),
        top_capture().alias("top20_capture"),
    ]
    approx_df = materialize(
        buckets_df.groupBy(*by).agg(*metrics, is_accurate.alias("is_accurate"))
    )
    accurate_df = approx_df.filter("is_accurate").drop("is_accurate")
    recompute_df = approx_df.filter("NOT is_accurate")
    if recompute_df.isEmpty():
        return accurate_df
    exact_df = (
        score_curve(scored_df.join(recompute_df, by, "left_semi"), by)
        .groupBy(*by)
        .agg(*metrics)
    )
    return accurate_df.unionByName(exact_df)
