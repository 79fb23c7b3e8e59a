"""Exact drift statistics between a reference and a current population.

The statistics are computed from materialized *side counts*: ``(*by, value, reference, current)`` with
one row per distinct value, including null. Counts are additive, so a frozen reference is counted once
and the counts of a stream can be updated incrementally with each batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from duewatch.functions.labels import concat_names, severity, max_severity
from duewatch.functions.statistics import kolmogorov_tail
from duewatch.operators.distribution import (
    cumulative_distribution,
    unpivot_features,
    mean,
    array_to_columns,
    quantile_list,
)
from duewatch.operators.ordering import materialize_if_large
from duewatch.operators.summaries import union_by_name
from duewatch.sources.storage import materialize
from duewatch.sources.tables import require_columns

SIDES = ("reference", "current")
BINS = 10
EMPTY_BIN_FLOOR = 1e-6
MISSING_CATEGORY = "<missing>"

_QUANTILE_NAMES = ("min", "median", "max")


@dataclass(frozen=True)
class DriftThresholds:
    """Alert thresholds for the population stability index (PSI) and the missing-rate change in percentage points."""

    psi_watch: float
    psi_escalate: float
    missingness_watch_pp: float
    missingness_escalate_pp: float

    def severity(self, psi: Column, missingness_pp: Column) -> Column:
        return severity(
            escalate=(psi >= self.psi_escalate)
            | (missingness_pp >= self.missingness_escalate_pp),
            watch=(psi >= self.psi_watch)
            | (missingness_pp >= self.missingness_watch_pp),
        )


def side_counts(
    df: DataFrame, features: Sequence[str], is_reference: Column
) -> DataFrame:
    """Count reference and current rows per ``feature`` and value. ``df`` must contain only these two populations."""
    flagged_df = require_columns(df, features).withColumn("_is_reference", is_reference)
    return materialize(
        unpivot_features(flagged_df, features, ["_is_reference"])
        .groupBy("feature", "value")
        .agg(
            count_if("_is_reference").alias("reference"),
            count_if(~col("_is_reference")).alias("current"),
        )
    )


def side_counts_by_batch(
    reference_df: DataFrame, current_df: DataFrame, key_col: str, batch_col: str
) -> DataFrame:
    """Build side counts per key and batch, pairing every batch with the same reference.

    ``reference_df`` has ``(key_col, value, count)`` and ``current_df`` has ``(key_col, batch_col, value, count)``.
    """
    batches_df = current_df.groupBy(key_col).agg(
        collect_set(batch_col).alias("_batches")
    )
    replicated_df = (
        reference_df.join(materialize_if_large(batches_df), key_col)
        .withColumn(batch_col, explode("_batches"))
        .drop("_batches")
    )
    side_dfs = [
        replicated_df.withColumnRenamed("count", "reference"),
        current_df.withColumnRenamed("count", "current"),
    ]
    total_exprs = [coalesce(F.sum(side), lit(0)).alias(side) for side in SIDES]
    return materialize(
        union_by_name(side_dfs).groupBy(key_col, batch_col, "value").agg(*total_exprs)
    )


def _describe(
    side: str, extra_quantiles: Sequence[float | Fraction] = ()
) -> list[Column]:
    return [
        F.expr(f"sum(`{side}`) AS {side}_values"),
        F.expr(f"sum({side}_missing) AS {side}_missing"),
        mean(side).alias(f"{side}_mean"),
        quantile_list([0, 0.5, 1, *extra_quantiles], side).alias(f"{side}_points"),
    ]


def bin_counts(side: str, num_bins: int) -> Column:
    """Aggregate one side's row counts per ``bin`` into an array, including empty bins."""
    return F.expr(
        f"array({', '.join(f'sum(if(bin = {index}, `{side}`, 0))' for index in range(num_bins))})"
    )


def bin_index(num_bins: int = BINS) -> Column:
    """Return the bin index: the number of ``cuts`` at or below ``value``, or null if ``value`` is null."""
    index_sql = " + ".join(
        f"if(value >= get(cuts, {index}), 1, 0)" for index in range(num_bins - 1)
    )
    return F.expr(f"if(value IS NOT NULL, {index_sql}, NULL)")


def compare_distributions(
    counts_df: DataFrame, by: Sequence[str], num_bins: int = BINS
) -> DataFrame:
    """Return one row per group with summary statistics for both sides and their differences.

    Each side has ``_rows``, ``_values``, ``_missing``, ``_missing_rate``, ``_mean``, ``_min``,
    ``_max``, ``_median`` and ``_bins``. Bins are left-closed and split at the reference's distinct
    quantiles (``edges``) excluding the first and last, or at its only value if it is constant. Each row also
    has ``reference_iqr``, ``ks_statistic``, ``missingness_change_pp`` and ``out_of_range_rows``.
    """
    by = list(by)
    cdf_diff_sql = "try_divide(reference_through, reference_total) - try_divide(current_through, current_total)"
    stats_df = (
        cumulative_distribution(counts_df, by, SIDES)
        .groupBy(*by)
        .agg(
            *_describe(
                "reference",
                [
                    0.25,
                    0.75,
                    *(Fraction(step, num_bins) for step in range(num_bins + 1)),
                ],
            ),
            *_describe("current"),
            F.expr(f"max(abs({cdf_diff_sql})) AS ks_statistic"),
        )
    )
    quantile_exprs = [
        *[
            expr
            for side in SIDES
            for expr in array_to_columns(
                f"{side}_points", (f"{side}_{name}" for name in _QUANTILE_NAMES)
            )
        ],
        F.expr("reference_points[4] - reference_points[3] AS reference_iqr"),
        F.expr(
            f"array_distinct(array_compact(slice(reference_points, 6, {num_bins + 1}))) AS edges"
        ),
    ]
    cut_points = F.expr("if(size(edges) <= 1, edges, slice(edges, 2, size(edges) - 2))")
    summary_df = (
        materialize(stats_df)
        .select("*", *quantile_exprs)
        .withColumn("cuts", cut_points)
    )

    binned_df = (
        counts_df.join(
            summary_df.select(*by, "cuts", "reference_min", "reference_max"), by
        )
        .withColumn("bin", bin_index(num_bins))
        .groupBy(*by)
        .agg(
            *[bin_counts(side, num_bins).alias(f"{side}_bins") for side in SIDES],
            F.expr(
                "sum(int(value NOT BETWEEN reference_min AND reference_max) * `current`) AS out_of_range_rows"
            ),
        )
    )
    return with_missing_rates(summary_df.join(binned_df, by))


def with_missing_rates(comparison_df: DataFrame) -> DataFrame:
    """Add each side's row count and missing rate, add the missing-rate change, and drop unused bins."""
    side_exprs = {}
    for side in SIDES:
        side_exprs[f"{side}_bins"] = F.expr(f"slice({side}_bins, 1, size(cuts) + 1)")
        side_exprs[f"{side}_rows"] = F.expr(f"{side}_values + {side}_missing")
        side_exprs[f"{side}_missing_rate"] = F.expr(
            f"try_divide({side}_missing, {side}_values + {side}_missing)"
        )
    # Divide only once so rounding cannot push a change of exactly 2 or 5 percentage points below its threshold.
    numerator_sql = "abs(double(current_missing) * reference_rows - double(reference_missing) * current_rows)"
    change_pp = F.expr(
        f"try_divide(100 * {numerator_sql}, double(reference_rows) * current_rows)"
    )
    return comparison_df.withColumns(side_exprs).withColumn(
        "missingness_change_pp", change_pp
    )


def _divergence(reference_shares_sql: str, current_shares_sql: str) -> Column:
    terms_sql = f"zip_with({reference_shares_sql}, {current_shares_sql}, (r, c) -> (c - r) * ln(c / r))"
    return F.expr(f"aggregate({terms_sql}, 0D, (total, term) -> total + term)")


def _floored_shares(counts_sql: str, total_sql: str) -> str:
    return f"transform({counts_sql}, n -> greatest(try_divide(n, {total_sql}), {EMPTY_BIN_FLOOR}))"


def _both_have_values() -> Column:
    return F.expr("reference_values > 0 AND current_values > 0")


def psi_of_bins() -> Column:
    """Compute PSI from ``reference_bins`` and ``current_bins``, clipping counts to a minimum before normalising."""

    def build_shares_sql(side: str) -> str:
        clipped_sql = (
            f"transform({side}_bins, n -> greatest(double(n), {EMPTY_BIN_FLOOR}))"
        )
        return f"transform({clipped_sql}, n -> n / aggregate({clipped_sql}, 0D, (total, n) -> total + n))"

    return when(_both_have_values(), _divergence(*map(build_shares_sql, SIDES)))


def psi() -> Column:
    """Compute the monitoring PSI from :func:`compare_distributions` output.

    Returns null if the reference has no interior bin edge.
    """
    return when(size("edges") > 2, psi_of_bins())


def psi_clipped_shares() -> Column:
    """Compute PSI from :func:`compare_distributions` output, clipping shares to a minimum without renormalising.

    Returns 0 if the reference has no interior bin edge.
    """
    psi_expr = _divergence(
        *[_floored_shares(f"{side}_bins", f"{side}_values") for side in SIDES]
    )
    return when(_both_have_values(), when(size("edges") > 2, psi_expr).otherwise(0.0))


def psi_with_missing_bin() -> Column:
    """Compute PSI over all rows from :func:`compare_distributions` output, with a separate bin for missing values."""
    shares = [
        _floored_shares(f"array_append({side}_bins, {side}_missing)", f"{side}_rows")
        for side in SIDES
    ]
    return when(F.expr("reference_rows > 0 AND current_rows > 0"), _divergence(*shares))


def ks_pvalue() -> Column:
    """Compute the asymptotic two-sided p-value of ``ks_statistic`` from :func:`compare_distributions` output."""
    effective_size_sql = "try_divide(double(reference_values) * current_values, reference_values + current_values)"
    return kolmogorov_tail(F.expr(f"ks_statistic * sqrt({effective_size_sql})"))


def robust_shift() -> Column:
    """Compute the median shift in units of the reference IQR from :func:`compare_distributions` output."""
    return F.expr("try_divide(current_median - reference_median, reference_iqr)")


def out_of_range_rate() -> Column:
    """Compute the share of all current rows strictly outside the reference range.

    Expects :func:`compare_distributions` output.
    """
    return try_divide("out_of_range_rows", "current_rows")


def with_drift_severity(
    comparison_df: DataFrame, thresholds: DriftThresholds
) -> DataFrame:
    """Add the monitoring ``psi`` and ``severity`` columns."""
    severity_level = thresholds.severity(col("psi"), col("missingness_change_pp"))
    return comparison_df.withColumn("psi", psi()).withColumn("severity", severity_level)


def assess_drift(
    counts_df: DataFrame, by: Sequence[str], thresholds: DriftThresholds
) -> DataFrame:
    return with_drift_severity(compare_distributions(counts_df, by), thresholds)


def monitoring_status(
    drift_df: DataFrame,
    features: Sequence[str],
    score_name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate :func:`assess_drift` rows for the features and the score into one status per group."""
    feature = col("feature")

    def get_score_metric(name: str) -> Column:
        return F.max(when(feature == score_name, col(name)))

    def list_features_with_severity(level: str) -> Column:
        return concat_names(when(col("severity") == level, feature), features)

    return drift_df.groupBy(*by).agg(
        *[
            coalesce(get_score_metric(f"{side}_rows"), lit(0)).alias(f"{side}_rows")
            for side in SIDES
        ],
        coalesce(max_severity("severity"), lit("ok")).alias("overall_status"),
        list_features_with_severity("escalate").alias("features_escalate"),
        list_features_with_severity("watch").alias("features_watch"),
        F.max(when(feature != score_name, col("psi"))).alias("max_feature_psi"),
        get_score_metric("current_mean").alias("mean_score"),
        get_score_metric("psi").alias("score_psi"),
        get_score_metric("ks_statistic").alias("score_ks"),
        get_score_metric("severity").alias("score_severity"),
    )


def equal_width_psi(
    counts_df: DataFrame, by: Sequence[str], num_bins: int = BINS
) -> DataFrame:
    """Compute PSI over equal-width bins spanning both sides' combined range, as a cross-check on quantile binning."""
    by = list(by)
    bounds_df = counts_df.groupBy(*by).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    return (
        counts_df.join(materialize_if_large(bounds_df), by)
        .filter("value IS NOT NULL AND high > low")
        .withColumn(
            "bin",
            F.expr(
                f"least({num_bins - 1}, floor({num_bins} * (value - low) / (high - low)))"
            ),
        )
        .groupBy(*by)
        .agg(
            *[bin_counts(side, num_bins).alias(f"{side}_bins") for side in SIDES],
            *[F.sum(side).alias(f"{side}_values") for side in SIDES],
        )
        .select(*by, psi_of_bins().alias("equal_width_psi"))
    )


def compare_category_shares(
    df: DataFrame, category_col: str, is_reference: Column
) -> DataFrame:
    """Return each category's row count and share per side, and the signed change in percentage points."""
    category = coalesce(col(category_col).cast("string"), lit(MISSING_CATEGORY)).alias(
        "category"
    )
    counts_df = materialize(
        df.groupBy(category).agg(
            count_if(is_reference).alias("reference_rows"),
            count_if(~is_reference).alias("current_rows"),
        )
    )
    totals = counts_df.agg(
        *[F.sum(f"{side}_rows").alias(side) for side in SIDES]
    ).first()
    share_exprs = {
        f"{side}_share": try_divide(f"{side}_rows", lit(totals[side] or 0))
        for side in SIDES
    }
    change_pp = (col("current_share") - col("reference_share")) * 100
    return counts_df.withColumns(share_exprs).withColumn("share_change_pp", change_pp)
