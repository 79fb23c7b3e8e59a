"""Evaluation of logged model scores: metrics, curves, thresholds, segments and recalibration."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    try_divide,
    when,
)

from duewatch import portfolio as p
from duewatch.errors import InputRefused
from duewatch.functions.dates import Period, week_start
from duewatch.functions.labels import item_at
from duewatch.models import calibration
from duewatch.operators import metrics, segments
from duewatch.operators.approximate import binned_ranking_metrics
from duewatch.operators.metrics import CONFUSION, CORE_METRICS, Metric
from duewatch.operators.splits import explode_periods, in_any_period, tag_periods
from duewatch.operators.summaries import fold_statistics, union_by_name
from duewatch.plans.inputs import (
    load_deployed_package,
    load_labelled_scores,
    model_ready,
    score_log,
)
from duewatch.plans.populations import borrower_group
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize, removes_stages

MODEL_KEYS = ["model_name"]
RATES = ("precision", "recall", "f1")
CASE_PERCENTILES = {"low_risk": 0.1, "typical_risk": 0.5, "high_risk": 0.9}
THRESHOLD_PERCENTS = range(5, 41)
ERROR_TOLERANCE = 1e-9


def _load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        score_log(spark, data_dir)
        .filter(p.HOLDOUT.contains(p.DATE))
        .dropna(subset=["score"])
    )


def labelled_performance(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[Period] = (p.DEVELOPMENT, p.HOLDOUT),
    reliable: Period = p.LABELLED,
) -> DataFrame:
    """Compute ranking, calibration and classification metrics per model and period.

    Rejects any period that extends outside ``reliable``, because metrics on unreliable labels are misleading.
    """
    if unreliable_periods := [
        period.name for period in periods if not period.lies_within(reliable)
    ]:
        raise InputRefused(
            f"Labels are not declared reliable for: {', '.join(unreliable_periods)}"
        )
    scores = tag_periods(load_labelled_scores(spark, data_dir), p.DATE, periods)
    results = metrics.evaluate(scores, [*MODEL_KEYS, "period"], p.OPERATING_THRESHOLD)
    return results.select(
        *MODEL_KEYS,
        "period",
        "row_count",
        "observed_rate",
        "mean_score",
        *CORE_METRICS,
        *RATES,
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed delinquency rates by score bin for each model and period."""
    scores = tag_periods(
        load_labelled_scores(spark, data_dir), p.DATE, (p.DEVELOPMENT, p.HOLDOUT)
    )
    return metrics.reliability_bins(scores, [*MODEL_KEYS, "period"])


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every operating point on each model's ROC and precision-recall curves."""
    scores = load_labelled_scores(spark, data_dir).filter(p.LABELLED.contains(p.DATE))
    return metrics.with_rates(metrics.operating_points(scores, MODEL_KEYS)).selectExpr(
        *MODEL_KEYS,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(fp, fp + tn) AS false_positive_rate",
        "precision",
        "f1",
    )


def threshold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's threshold on the development folds only, then compute its holdout confusion matrix."""
    scores = load_labelled_scores(spark, data_dir)
    development = scores.filter(in_any_period(p.DATE, p.DEVELOPMENT_FOLDS))
    thresholds = materialize(
        metrics.choose_threshold(
            development, MODEL_KEYS, p.TARGET_PRECISION, p.TARGET_RECALL
        )
    )
    renames = {name: f"holdout_{name}" for name in CONFUSION}
    confusion = (
        scores.filter(p.HOLDOUT.contains(p.DATE))
        .selectExpr(
            *MODEL_KEYS, "score", "outcome AS positives", "1 - outcome AS negatives"
        )
        .join(thresholds, MODEL_KEYS)
        .groupBy(*MODEL_KEYS)
        .agg(*metrics.confusion_counts(col("threshold")))
    )
    return (
        thresholds.join(confusion, MODEL_KEYS, "left")
        .fillna(0, list(renames))
        .withColumnsRenamed(renames)
    )


@removes_stages
def threshold_tradeoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = p.OPERATING_THRESHOLD,
    package_path: str | None = None,
) -> DataFrame:
    """Compute the deployed model's flag volume, precision and recall per cutoff, marking the one nearest ``threshold``."""
    holdout = model_ready(spark, data_dir).filter(p.HOLDOUT.contains(p.DATE))
    scored = (
        load_deployed_package(spark, data_dir, package_path)
        .score(holdout)
        .withColumnRenamed(p.TARGET, "outcome")
    )
    threshold_pct = item_at(THRESHOLD_PERCENTS, "step")
    nearest_pct = min(
        THRESHOLD_PERCENTS, key=lambda candidate: abs(candidate / 100 - threshold)
    )
    grid = metrics.threshold_grid(
        scored, [candidate / 100 for candidate in THRESHOLD_PERCENTS]
    ).select(
        threshold_pct.alias("threshold_pct"),
        (col("tp") + col("fp")).alias("flagged_rows"),
        "flagged_rate",
        *RATES,
        (threshold_pct == nearest_pct).alias("nearest_operating"),
    )
    return Output(spark, output_dir).table("threshold_tradeoff", grid)


def review_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's low-, typical- and high-risk cases, plus two borderline cases, for manual review."""
    scores = _load_holdout_scores(spark, data_dir)
    cases = segments.select_example_cases(
        scores, "score_id", MODEL_KEYS, CASE_PERCENTILES, p.OPERATING_THRESHOLD
    )
    direction = when(col("score") < p.OPERATING_THRESHOLD, "increase").otherwise(
        "decrease"
    )
    return cases.select(
        *MODEL_KEYS,
        "case_name",
        "target_score",
        "score_id",
        "score",
        p.TARGET,
        direction.alias("search_direction"),
    )


@removes_stages
def segment_robustness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each model by quartile of tenure and top-up activity to identify underperforming segments."""
    scores = load_labelled_scores(spark, data_dir).filter(p.HOLDOUT.contains(p.DATE))
    bands = segments.assign_quantile_bands(
        scores, ("aon", "cnt_ma_rech90"), MODEL_KEYS, ("score", "outcome")
    )
    overall = scores.selectExpr(
        *MODEL_KEYS, "score", "outcome", "'overall' AS feature", "0 AS band"
    )
    keys = [*MODEL_KEYS, "segment_by", "band", "lower_edge", "upper_edge"]
    results = metrics.evaluate(
        union_by_name([bands, overall]).withColumnRenamed("feature", "segment_by"), keys
    )
    band_auc = when(col("band") > 0, col("roc_auc"))
    model_window = Window.partitionBy(*MODEL_KEYS)
    auc_spread = (
        F.max(band_auc).over(model_window) - F.min(band_auc).over(model_window)
    ).alias("auc_spread")

    output = Output(spark, output_dir)
    columns = (
        *keys,
        "row_count",
        "observed_rate",
        "mean_score",
        *CORE_METRICS,
        auc_spread,
    )
    table = output.table("segment_robustness", results.select(*columns))
    output.report(
        "segment_robustness",
        models=table.filter("band = 0").select(*MODEL_KEYS, "roc_auc", "auc_spread"),
    )
    return table


def _share(condition: Column, population_filter: Column) -> Column:
    return try_divide(
        count_if(condition & population_filter), count_if(population_filter)
    )


SEGMENT_METRICS: dict[str, Metric] = {
    "flagged_rate": lambda y, score: _share(
        score >= p.OPERATING_THRESHOLD, score.isNotNull()
    ),
    "trusted_rows": lambda y, score: count(y),
    "false_positive_rate": lambda y, score: _share(
        score >= p.OPERATING_THRESHOLD, y == 0
    ),
    "false_negative_rate": lambda y, score: _share(
        score < p.OPERATING_THRESHOLD, y == 1
    ),
    "precision": lambda y, score: avg(when(score >= p.OPERATING_THRESHOLD, y)),
    "brier": lambda y, score: avg((score - y) * (score - y)),
}


def segment_error_trend(
    spark: SparkSession, data_dir: str, more_metrics: Mapping[str, Metric] | None = None
) -> DataFrame:
    """Compare weekly flag and error rates between first-time and returning borrowers.

    ``more_metrics`` maps additional column names to ``(outcome, score) -> aggregate`` functions. The
    outcome passed to them is null where the label is unreliable.
    """
    group_columns = {
        "week_start": week_start(p.DATE),
        "borrower_group": borrower_group(),
    }
    scores = (
        score_log(spark, data_dir).dropna(subset=["score"]).withColumns(group_columns)
    )
    reliable_label = when(p.LABELLED.contains(p.DATE), col(p.TARGET))
    all_metrics = {**SEGMENT_METRICS, **(more_metrics or {})}
    return metrics.grouped_metrics(
        scores,
        [*MODEL_KEYS, "week_start"],
        "borrower_group",
        reliable_label,
        col("score"),
        all_metrics,
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate weekly ROC AUC to within 0.002 and top-20% capture to within 0.01, without sorting the scores."""
    scores = load_labelled_scores(spark, data_dir).filter(p.LABELLED.contains(p.DATE))
    return binned_ranking_metrics(
        scores.withColumn("week_start", week_start(p.DATE)), [*MODEL_KEYS, "week_start"]
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute a score density histogram per model and period for plotting."""
    scores = tag_periods(
        score_log(spark, data_dir), p.DATE, (p.DEVELOPMENT, p.HOLDOUT, p.LATE)
    )
    return segments.histogram(scores, "score", [*MODEL_KEYS, "period"], bins)


def _recalibrate_holdout(
    spark: SparkSession, data_dir: str, fit: Callable, apply: Callable
) -> DataFrame:
    calibrators = fit(
        load_labelled_scores(spark, data_dir).filter(p.CALIBRATION.contains(p.DATE)),
        MODEL_KEYS,
    )
    return apply(
        _load_holdout_scores(spark, data_dir).select("score_id", *MODEL_KEYS, "score"),
        calibrators,
        MODEL_KEYS,
        "calibrated_score",
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each model's holdout scores using isotonic regression fitted on its calibration week."""
    return _recalibrate_holdout(
        spark, data_dir, calibration.fit_isotonic, calibration.apply_isotonic
    )


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each model's holdout scores using Platt scaling fitted on its calibration week."""
    return _recalibrate_holdout(
        spark, data_dir, calibration.fit_platt, calibration.apply_platt
    )


def recalibration_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest Platt recalibration on the logged scores to compare lookback window lengths."""
    max_window_days = max(p.CALIBRATION_WINDOW_DAYS)
    periods = [
        Period(fold.name, fold.days_before(max_window_days, "window").start, fold.end)
        for fold in p.FORWARD_FOLDS
    ]
    lead_days = datediff(
        item_at([fold.start for fold in p.FORWARD_FOLDS], "fold"), p.DATE
    )
    scores = explode_periods(
        load_labelled_scores(spark, data_dir), p.DATE, periods, "fold"
    ).withColumn("lead_days", lead_days)
    fold_window = Window.partitionBy(*MODEL_KEYS, "fold")
    has_lowest_brier = (
        col("platt_brier") <= F.min("platt_brier").over(fold_window) + ERROR_TOLERANCE
    )
    return (
        calibration.compare_platt_windows(
            scores, [*MODEL_KEYS, "fold"], p.CALIBRATION_WINDOW_DAYS
        )
        .filter("eval_rows > 0")
        .withColumn("contender", when(has_lowest_brier, col("window_days")))
        .withColumn("winner", F.min("contender").over(fold_window))
        .groupBy(*MODEL_KEYS, "window_days")
        .agg(
            expr("int(count(*)) AS comparisons"),
            *fold_statistics(
                "mean_rate_mismatch", "mean_raw_brier", "mean_platt_brier"
            ),
            expr(
                "count_if(platt_brier < raw_brier) / count(*) AS brier_improved_share"
            ),
            expr("int(count_if(window_days = winner)) AS folds_won"),
        )
    )
