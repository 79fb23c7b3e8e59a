"""Exact ranking, calibration and classification metrics for any number of groups at once.

Input rows have a ``score`` and an ``outcome`` of 0 or 1; rows missing either are ignored. All
metrics are aggregates over one *score curve*: outcome counts per distinct score, accumulated
in descending score order. Rows with tied scores are therefore always treated as one group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from duewatch.functions.values import number, ratio_or_zero
from duewatch.operators.distribution import exact_fraction
from duewatch.operators.ordering import running_totals, materialize_if_large

CORE_METRICS = ("roc_auc", "average_precision", "brier", "ece", "top20_capture")
LOWER_IS_BETTER = ("brier", "ece")
CONFUSION = ("tp", "fp", "fn", "tn")

Metric = Callable[[Column, Column], Column]


def select_labelled(df: DataFrame, score_col: str, outcome_col: str) -> DataFrame:
    """Add the standard ``score`` and ``outcome`` columns and drop rows where either is null."""
    scored_df = df.withColumns(
        {"score": number(score_col), "outcome": col(outcome_col)}
    )
    return scored_df.filter("score IS NOT NULL AND outcome IS NOT NULL")


def count_outcomes_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score."""
    counts_df = scored_df.groupBy(*by, "score").agg(
        expr(
            "count_if(outcome = 1 AND NOT isnan(score) AND score IS NOT NULL) AS positives"
        ),
        expr(
            "count_if(outcome = 0 AND NOT isnan(score) AND score IS NOT NULL) AS negatives"
        ),
    )
    return counts_df.filter("positives + negatives > 0")


def score_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    counts_df = materialize_if_large(count_outcomes_by_score(scored_df, by))
    return running_totals(counts_df, by, [desc("score")], ["positives", "negatives"])


def roc_auc() -> Column:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties counting half.

    Returns null if only one class is present.
    """
    concordant_pairs_sql = "sum(negatives * (positives_through - positives / 2))"
    return expr(
        f"try_divide({concordant_pairs_sql}, double(sum(positives)) * sum(negatives))"
    )


def average_precision() -> Column:
    """Compute precision weighted by each increase in recall, without interpolation.

    Returns null if only one class is present.
    """
    weighted_precision_sql = (
        "sum(positives * (positives_through / (positives_through + negatives_through)))"
    )
    return expr(
        f"if(sum(negatives) > 0, try_divide({weighted_precision_sql}, sum(positives)), NULL)"
    )


def top_row_count_sql(fraction: float, rows: str) -> str:
    """Build SQL for the size of the top ``fraction`` of ``rows``, rounded up without floating-point error."""
    numerator, denominator = exact_fraction(fraction).as_integer_ratio()
    return f"((({rows}) * {numerator} + {denominator - 1}) DIV {denominator})"


def top_capture(fraction: float = 0.2) -> Column:
    """Compute the share of all positives in the top-scoring ``fraction`` of rows; ties at the cutoff count pro rata."""
    tied_rows_sql = "(positives + negatives)"
    cumulative_rows_sql = "(positives_through + negatives_through)"
    remaining_rows_sql = f"{top_row_count_sql(fraction, 'positives_total + negatives_total')} - ({cumulative_rows_sql} - {tied_rows_sql})"
    captured_sql = f"sum(positives * (greatest(0, least({tied_rows_sql}, {remaining_rows_sql})) / {tied_rows_sql}))"
    return expr(f"try_divide({captured_sql}, sum(positives))")


def brier() -> Column:
    squared_error_sql = (
        "sum(positives * (1 - score) * (1 - score) + negatives * score * score)"
    )
    return expr(f"try_divide({squared_error_sql}, sum(positives + negatives))")


def constant_brier(prediction: Column, observed_rate: Column) -> Column:
    """Compute the Brier score of predicting the same probability for every row."""
    return observed_rate * (1 - prediction) ** 2 + (1 - observed_rate) * prediction**2


def calibration_bin_sql(num_bins: int = 10) -> str:
    """Build SQL for a score's left-closed bin. Edges are ``i * (1 / num_bins)`` as doubles; the last bin includes 1."""
    when_clauses = " ".join(
        f"WHEN score < {(index + 1) * (1 / num_bins)!r}D THEN {index}"
        for index in range(num_bins - 1)
    )
    return f"CASE {when_clauses} ELSE {num_bins - 1} END"


def calibration_error(num_bins: int = 10) -> Column:
    """Compute the expected calibration error (ECE) over equal-width bins.

    This is the row-weighted mean absolute difference between outcome rate and mean score.
    """
    residual_sql = "positives - score * (positives + negatives)"
    edges = [index * (1 / num_bins) for index in range(num_bins)]
    bin_conditions = [
        f"score >= {low!r}D AND score < {high!r}D"
        for low, high in zip(edges, edges[1:])
    ]
    bin_errors = [
        f"abs(sum(if({condition}, {residual_sql}, 0)))"
        for condition in (*bin_conditions, f"score >= {edges[-1]!r}D")
    ]
    return expr(f"try_divide({' + '.join(bin_errors)}, sum(positives + negatives))")


def probability_metrics() -> list[Column]:
    """Return the aggregate metrics that need only score counts and no sorting."""
    row_count_sql = "sum(positives + negatives)"
    score_sum_sql = "sum(score * (positives + negatives))"
    return [
        expr(f"coalesce({row_count_sql}, 0) AS row_count"),
        expr("coalesce(sum(positives), 0) AS delinquent_rows"),
        expr(f"try_divide(sum(positives), {row_count_sql}) AS observed_rate"),
        expr(f"try_divide({score_sum_sql}, {row_count_sql}) AS mean_score"),
        expr(f"try_divide({score_sum_sql} - sum(positives), {row_count_sql}) AS gap"),
        brier().alias("brier"),
        calibration_error().alias("ece"),
    ]


def confusion_counts(threshold: Column | float) -> list[Column]:
    """Aggregate score counts into ``tp``, ``fp``, ``fn`` and ``tn``, flagging scores at or above ``threshold``."""
    is_flagged = col("score") >= threshold
    cells = zip(
        CONFUSION,
        (is_flagged, is_flagged, ~is_flagged, ~is_flagged),
        ("positives", "negatives") * 2,
        strict=True,
    )
    return [
        coalesce(F.sum(when(condition, col(count_col))), lit(0)).alias(name)
        for name, condition, count_col in cells
    ]


def with_rates(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy, flagged rate, precision, recall and F1 to confusion counts. Division by zero returns 0."""
    tp, fp, fn, tn = map(col, CONFUSION)
    return confusion_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "flagged_rate": ratio_or_zero(tp + fp, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def evaluate(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float | None = None
) -> DataFrame:
    """Return one row per group with :func:`probability_metrics` and ``CORE_METRICS``.

    If ``threshold`` is given, also include the confusion counts and their rates.
    """
    ranking_metrics = [
        roc_auc().alias("roc_auc"),
        average_precision().alias("average_precision"),
        top_capture().alias("top20_capture"),
    ]
    grouped_curve = score_curve(scored_df, by).groupBy(*by)
    if threshold is None:
        return grouped_curve.agg(*probability_metrics(), *ranking_metrics)
    return with_rates(
        grouped_curve.agg(
            *probability_metrics(), *ranking_metrics, *confusion_counts(threshold)
        )
    )


def majority_baseline(metrics_df: DataFrame) -> DataFrame:
    """Compute baseline metrics for an always-negative classifier from an :func:`evaluate` result."""
    counts_df = metrics_df.selectExpr(
        "row_count",
        "delinquent_rows",
        "0L AS tp",
        "0L AS fp",
        "delinquent_rows AS fn",
        "row_count - delinquent_rows AS tn",
        "0.5D AS roc_auc",
        "observed_rate AS average_precision",
    )
    return with_rates(counts_df)


def operating_points(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return confusion counts using each distinct score as the ``threshold``."""
    return score_curve(scored_df, by).selectExpr(
        *by,
        "score AS threshold",
        "positives_through AS tp",
        "negatives_through AS fp",
        "positives_total - positives_through AS fn",
        "negatives_total - negatives_through AS tn",
    )


def choose_threshold(
    scored_df: DataFrame, by: Sequence[str], min_precision: float, min_recall: float
) -> DataFrame:
    """Select each group's highest-F1 threshold that meets both targets, falling back to the highest F1 overall."""
    meets_targets = (col("precision") >= min_precision) & (col("recall") >= min_recall)
    ranking_key = struct(
        meets_targets.alias("on_target"),
        "f1",
        when(meets_targets, 0.0).otherwise(col("recall")).alias("fallback_recall"),
        "precision",
        "threshold",
        "recall",
    )
    best_df = (
        with_rates(operating_points(scored_df, by))
        .groupBy(*by)
        .agg(F.max(ranking_key).alias("best"))
    )
    status = when(col("best.on_target"), "precision_recall_target_met").otherwise(
        "fallback_max_f1"
    )
    return best_df.filter("best IS NOT NULL").select(
        *by,
        "best.threshold",
        status.alias("rule_status"),
        "best.precision",
        "best.recall",
        "best.f1",
    )


def threshold_grid(scored_df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute confusion counts and rates at each threshold in a single scan. ``step`` is the threshold's index."""

    def build_point_sql(threshold: float) -> str:
        flagged_sql = f"score >= {float(threshold)!r}D"
        return (
            f"named_struct('threshold', {float(threshold)!r}D,"
            f" 'tp', count_if({flagged_sql} AND outcome = 1), 'fp', count_if({flagged_sql} AND outcome = 0))"
        )

    totals_df = scored_df.withColumn("score", number("score")).selectExpr(
        "count_if(outcome = 1 AND score IS NOT NULL) AS positives",
        "count_if(outcome = 0 AND score IS NOT NULL) AS negatives",
        f"array({', '.join(map(build_point_sql, thresholds))}) AS points",
    )
    points_df = totals_df.select(
        "positives", "negatives", posexplode("points").alias("step", "point")
    )
    return with_rates(
        points_df.selectExpr(
            "step",
            "point.*",
            "positives - point.tp AS fn",
            "negatives - point.fp AS tn",
        )
    )


def reliability_bins(
    scored_df: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare mean score with outcome rate in each non-empty bin of :func:`calibration_error`."""
    return (
        scored_df.groupBy(*by, expr(calibration_bin_sql(num_bins)).alias("bin"))
        .agg(
            count("*").alias("row_count"),
            avg("score").alias("mean_score"),
            avg("outcome").alias("observed_rate"),
        )
        .withColumn("gap", col("mean_score") - col("observed_rate"))
    )


def grouped_metrics(
    df: DataFrame,
    partition_cols: Sequence[str],
    group_col: str,
    outcome: Column,
    score: Column,
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """Evaluate caller-supplied ``(outcome, score) -> aggregate`` metrics per group.

    Also returns each group's ``row_count`` and its ``share`` of the rows with the same ``partition_cols`` values.
    """
    agg_exprs = [metric(outcome, score).alias(name) for name, metric in metrics.items()]
    metrics_df = df.groupBy(*partition_cols, group_col).agg(
        count("*").alias("row_count"), *agg_exprs
    )
    share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy(*partition_cols)
    )
    return metrics_df.select(
        *partition_cols, group_col, "row_count", share.alias("share"), *metrics
    )
