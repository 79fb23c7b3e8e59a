"""Monitor feature drift, score drift and model performance against a reference population."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from duewatch import portfolio as p
from duewatch.concurrency import run_concurrently
from duewatch.functions.labels import SEVERITIES, lookup, severity, max_severity
from duewatch.functions.probability import clip_probability
from duewatch.functions.values import null_as_false
from duewatch.operators import drift
from duewatch.operators.approximate import sketch_drift
from duewatch.operators.distribution import quantiles
from duewatch.operators.metrics import CORE_METRICS, LOWER_IS_BETTER, evaluate
from duewatch.operators.small import collect_bounded, global_window
from duewatch.operators.splits import find_cutoff_date, tag_periods
from duewatch.operators.summaries import top_k
from duewatch.plans.evaluation import MODEL_KEYS, RATES
from duewatch.plans.inputs import (
    load_deployed_package,
    load_distinct_new_loans,
    load_labelled_scores,
    model_ready,
    read_input_table,
    score_log,
    load_valid_loans,
    with_parsed_date,
)
from duewatch.plans.preparation import new_run_id
from duewatch.plans.screening import SCREENED_FRACTION, collect_feature_names
from duewatch.sources.packages import open_package, package_digest
from duewatch.sources.policy import load_monitoring_policy
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize, removes_stages
from duewatch.sources.tables import load, require_columns, table_path

SCORE = "score"
MONITORED_FIELDS = (*p.SCORING_FEATURES, SCORE)
MATERIAL_SHARE = 0.01
DRIFT_COLUMNS = (
    "feature",
    "psi",
    "ks_statistic",
    "reference_missing_rate",
    "current_missing_rate",
    "missingness_change_pp",
    "reference_mean",
    "current_mean",
    "severity",
)


def _load_monitored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ready(spark, data_dir).filter(p.LABELLED.contains(p.DATE))


def _count_development_and_holdout(
    loans: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    return drift.side_counts(loans, columns, p.DEVELOPMENT.contains(p.DATE))


def _alias_drift_statistics(
    reference_prefix: str, current_prefix: str, *statistics: str
) -> list[Column]:
    """Alias the reference and current columns of each drift statistic with the given prefixes."""
    prefixes = dict(zip(drift.SIDES, (reference_prefix, current_prefix), strict=True))
    return [
        col(f"{side}_{stat}").alias(f"{prefix}_{stat}")
        for stat in statistics
        for side, prefix in prefixes.items()
    ]


def feature_drift(
    spark: SparkSession, data_dir: str, policy_path: str | None = None
) -> DataFrame:
    """Measure each scoring feature's drift from development to holdout and assign a severity."""
    counts = _count_development_and_holdout(
        _load_monitored_loans(spark, data_dir), p.SCORING_FEATURES
    )
    return drift.assess_drift(
        counts, ["feature"], load_monitoring_policy(spark, policy_path).drift
    ).select(*DRIFT_COLUMNS)


def prediction_drift(
    spark: SparkSession, data_dir: str, policy_path: str | None = None
) -> DataFrame:
    """Measure each model's score drift since development and assign a severity. Labels are not required."""
    scores = score_log(spark, data_dir).withColumnRenamed(SCORE, "value")
    reference = (
        scores.filter(p.DEVELOPMENT.contains(p.DATE))
        .groupBy(*MODEL_KEYS, "value")
        .count()
    )
    current = (
        tag_periods(scores, p.DATE, (p.HOLDOUT, p.LATE))
        .groupBy(*MODEL_KEYS, "period", "value")
        .count()
    )
    counts = drift.side_counts_by_batch(reference, current, *MODEL_KEYS, "period")
    return drift.assess_drift(
        counts,
        [*MODEL_KEYS, "period"],
        load_monitoring_policy(spark, policy_path).drift,
    ).select(
        *MODEL_KEYS,
        "period",
        *_alias_drift_statistics(*drift.SIDES, "rows"),
        "psi",
        "ks_statistic",
        "missingness_change_pp",
        *_alias_drift_statistics(*drift.SIDES, "mean", "median"),
        "severity",
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service area's share of loans between development and holdout."""
    loans = with_parsed_date(load(spark, data_dir, "loans_raw", (p.AREA, p.DATE)))
    return drift.compare_category_shares(
        loans.filter(p.LABELLED.contains(p.DATE)),
        p.AREA,
        p.DEVELOPMENT.contains(p.DATE),
    )


def _run_monitoring(
    output: Output,
    populations: list[DataFrame],
    package_path: str,
    policy_path: str | None,
    labels_reliable: bool,
) -> DataFrame:
    spark = output.spark
    metrics = (*CORE_METRICS, *RATES)
    package = open_package(spark, package_path, p.DEPLOYED_VERSION)
    thresholds = load_monitoring_policy(spark, policy_path).drift
    monitored_columns = (*package.features, SCORE)
    label_columns = [p.TARGET] if labels_reliable else []
    reference = package.score(populations[0]).select(
        *monitored_columns, lit(True).alias("is_reference")
    )
    comparison = materialize(
        package.score(require_columns(populations[1], label_columns)).select(
            *monitored_columns, *label_columns
        )
    )

    def measure_drift() -> DataFrame:
        combined = reference.union(comparison.select(*monitored_columns, lit(False)))
        return materialize(
            drift.assess_drift(
                drift.side_counts(combined, monitored_columns, col("is_reference")),
                ["feature"],
                thresholds,
            )
        )

    def measure_performance() -> dict:
        if not labels_reliable:
            return dict.fromkeys(metrics)
        labelled = comparison.withColumnRenamed(p.TARGET, "outcome")
        return (
            evaluate(labelled, threshold=p.OPERATING_THRESHOLD)
            .select(*metrics)
            .first()
            .asDict()
        )

    drift_results, performance = run_concurrently(
        spark, measure_drift, measure_performance
    )
    status = drift.monitoring_status(drift_results, package.features, SCORE).select(
        lit(package.artifact_version).alias("artifact_version"),
        "reference_rows",
        col("current_rows").alias("comparison_rows"),
        *(
            "overall_status",
            "features_escalate",
            "features_watch",
            "score_psi",
            "score_ks",
            "score_severity",
        ),
        *[lit(value).cast("double").alias(name) for name, value in performance.items()],
    )
    feature_results = drift_results.filter(col("feature") != SCORE).select(
        *DRIFT_COLUMNS
    )
    latest_status, _ = output.tables(
        monitoring_status=status, feature_drift=feature_results
    )

    run_metadata = {"run_id": new_run_id(), "run_timestamp_utc": datetime.now(UTC)}
    history_entry = latest_status.withColumns(
        {name: lit(value) for name, value in run_metadata.items()}
    )
    history_entry.write.mode("append").parquet(output.path("monitoring_history"))
    drift_status = latest_status.drop(*performance).first().asDict()
    severities = [
        row.severity for row in collect_bounded(feature_results.select("severity"))
    ]
    output.report(
        "monitoring_status",
        **run_metadata,
        package_sha256=package_digest(spark, package_path),
        limits=thresholds,
        drift=drift_status,
        features_by_severity={level: severities.count(level) for level in SEVERITIES},
        performance=performance,
    )
    return latest_status


@removes_stages
def monitor_populations(
    spark: SparkSession,
    reference_path: str,
    comparison_path: str,
    package_path: str,
    output_dir: str | None = None,
    policy_path: str | None = None,
    labels_reliable: bool = True,
) -> DataFrame:
    """Run the ``monitoring_run`` checks on any two stored populations (Parquet or CSV) with any saved package."""
    populations = [
        read_input_table(spark, path) for path in (reference_path, comparison_path)
    ]
    return _run_monitoring(
        Output(spark, output_dir),
        populations,
        package_path,
        policy_path,
        labels_reliable,
    )


@removes_stages
def monitoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy_path: str | None = None,
    labels_reliable: bool = True,
) -> DataFrame:
    """Summarise the deployed model's feature drift, score drift and performance in one status row.

    The row is appended to ``monitoring_history``. Performance metrics are null unless ``labels_reliable``
    is true. They never affect the overall status, which must be available before outcomes arrive.
    """
    loans = model_ready(spark, data_dir)
    package_path = table_path(data_dir, "model_packages")
    populations = [
        loans.filter(period.contains(p.DATE)) for period in (p.DEVELOPMENT, p.HOLDOUT)
    ]
    return _run_monitoring(
        Output(spark, output_dir),
        populations,
        package_path,
        policy_path,
        labels_reliable,
    )


@removes_stages
def second_opinion_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy_path: str | None = None,
    package_path: str | None = None,
) -> DataFrame:
    """Compare decile and equal-width PSI to identify drift alerts that depend on the binning strategy."""
    scored = load_deployed_package(spark, data_dir, package_path).score(
        _load_monitored_loans(spark, data_dir)
    )
    counts = _count_development_and_holdout(scored, MONITORED_FIELDS)
    threshold = load_monitoring_policy(spark, policy_path).drift.psi_watch
    decile_alert, equal_width_alert = (
        null_as_false(col(name) >= threshold)
        for name in ("decile_psi", "equal_width_psi")
    )
    agreement = (
        when(decile_alert & equal_width_alert, "both")
        .when(decile_alert, "decile_only")
        .when(equal_width_alert, "equal_width_only")
        .otherwise("neither")
    )
    drift_results = (
        drift.compare_distributions(counts, ["feature"])
        .select("feature", drift.psi().alias("decile_psi"))
        .join(drift.equal_width_psi(counts, ["feature"]), "feature", "left")
        .withColumnRenamed("feature", "column_name")
        .withColumn("agreement", agreement)
        .withColumn(
            "dataset_drift",
            2 * count_if(equal_width_alert).over(global_window())
            >= len(MONITORED_FIELDS),
        )
    )
    output = Output(spark, output_dir)
    table = output.table("second_opinion_drift", drift_results)
    output.report("second_opinion_drift", threshold=threshold, columns=table)
    return table


@removes_stages
def temporal_representativeness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = SCREENED_FRACTION,
) -> DataFrame:
    """Compare the latest loans with the earliest ``fraction`` to check that they form a representative holdout."""
    loans = model_ready(spark, data_dir, p.PREDICTORS)
    cutoff_date = find_cutoff_date(loans, p.DATE, fraction)
    cutoff = lit(cutoff_date).cast("date")
    counts = drift.side_counts(loans, (*p.PREDICTORS, p.TARGET), col(p.DATE) <= cutoff)
    comparison = drift.compare_distributions(counts, ["feature"]).select(
        "feature",
        cutoff.alias("cutoff_date"),
        *_alias_drift_statistics("earlier", "later", "missing_rate", "mean", "median"),
        "ks_statistic",
        drift.ks_pvalue().alias("ks_pvalue"),
        drift.psi_clipped_shares().alias("psi"),
    )
    output = Output(spark, output_dir)
    table = output.table("temporal_representativeness", comparison)
    output.report(
        "temporal_representativeness",
        fraction=fraction,
        cutoff_date=cutoff_date,
        highest_psi=top_k(table, 10, desc("psi"), asc("feature")).select(
            "feature", "psi", "ks_statistic"
        ),
        target_and_history=table.filter(
            col("feature").isin(p.TARGET, *p.HISTORY_PREDICTORS)
        ),
    )
    return table


@removes_stages
def late_feature_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy_path: str | None = None,
) -> DataFrame:
    """Check feature quality and drift to assess whether late-period loans with unreliable labels can be scored."""
    thresholds = load_monitoring_policy(spark, policy_path).drift
    counts = drift.side_counts(
        load_valid_loans(spark, data_dir),
        p.SCORING_FEATURES,
        p.LABELLED.contains(p.DATE),
    )
    metrics = {
        "out_of_range_rate": drift.out_of_range_rate(),
        "robust_shift": drift.robust_shift(),
        "psi": drift.psi_with_missing_bin(),
    }
    psi_band = (
        when(col("psi") < thresholds.psi_watch, "low")
        .when(col("psi") < thresholds.psi_escalate, "moderate")
        .when(col("psi") >= thresholds.psi_escalate, "high")
    )
    largest_shift = greatest(col("missingness_change_pp") / 100, "out_of_range_rate")
    quality = (
        drift.compare_distributions(counts, ["feature"])
        .withColumns(metrics)
        .select(
            "feature",
            *_alias_drift_statistics("labelled", "late", "missing_rate"),
            *[
                col(f"reference_{stat}").alias(f"labelled_{stat}")
                for stat in ("min", "max", "median")
            ],
            *[
                col(f"current_{stat}").alias(f"late_{stat}")
                for stat in ("min", "max", "median")
            ],
            *metrics,
            psi_band.alias("psi_band"),
            null_as_false(largest_shift >= MATERIAL_SHARE).alias("material_shift"),
        )
    )
    output = Output(spark, output_dir)
    table = output.table("late_feature_quality", quality)
    output.report(
        "late_feature_quality",
        high_psi=collect_feature_names(table, "psi_band = 'high'"),
        moderate_psi=collect_feature_names(table, "psi_band = 'moderate'"),
        material_shift=collect_feature_names(table, "material_shift"),
    )
    return table


def score_distribution(
    spark: SparkSession, data_dir: str, package_path: str | None = None
) -> DataFrame:
    """Summarise the deployed model's score distribution for the holdout and late populations."""
    loans = tag_periods(
        load_valid_loans(spark, data_dir), p.DATE, (p.HOLDOUT, p.LATE), "population"
    )
    scored = load_deployed_package(spark, data_dir, package_path).score(loans)
    scores = materialize(
        scored.select("population", clip_probability(SCORE).alias(SCORE))
    )
    moments = scores.groupBy("population").agg(
        count("*").alias("row_count"),
        avg(SCORE).alias("mean_score"),
        stddev_pop(SCORE).alias("std_score"),
    )
    percentiles = {f"p{percent:02d}": percent / 100 for percent in (5, 25, 50, 75, 95)}
    return moments.join(
        quantiles(scores, [SCORE], percentiles, ["population"]).drop("feature"),
        "population",
    )


def performance_alerts(
    spark: SparkSession, data_dir: str, policy_path: str | None = None
) -> DataFrame:
    """Flag models whose degradation in ranking metrics, recall or Brier score reaches a policy threshold."""
    thresholds = load_monitoring_policy(spark, policy_path).worsening
    periods = [
        p.DEVELOPMENT.renamed("reference_value"),
        p.HOLDOUT.renamed("current_value"),
    ]
    scores = tag_periods(load_labelled_scores(spark, data_dir), p.DATE, periods)
    pivot_exprs = [
        F.max(when(col("period") == period.name, col("value"))).alias(period.name)
        for period in periods
    ]
    reference, current = (col(period.name) for period in periods)
    degradation = when(
        col("metric").isin(*LOWER_IS_BETTER), current - reference
    ).otherwise(reference - current)
    should_watch, should_escalate = (
        F.round("worsening", 12)
        >= lookup(
            "metric", {metric: pair[level] for metric, pair in thresholds.items()}
        )
        for level in (0, 1)
    )
    return (
        evaluate(scores, [*MODEL_KEYS, "period"], p.OPERATING_THRESHOLD)
        .withColumn("recall", try_divide("tp", "delinquent_rows"))
        .unpivot([*MODEL_KEYS, "period"], list(thresholds), "metric", "value")
        .groupBy(*MODEL_KEYS, "metric")
        .agg(*pivot_exprs, count("*").alias("periods"))
        .filter("periods = 2")
        .drop("periods")
        .withColumn("worsening", degradation)
        .withColumn("severity", severity(should_escalate, should_watch))
        .withColumn(
            "model_status",
            max_severity("severity").over(Window.partitionBy(*MODEL_KEYS)),
        )
    )


def approx_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily drift of new loans against the development period, using sketches to avoid a sort."""
    reference = model_ready(spark, data_dir).filter(p.DEVELOPMENT.contains(p.DATE))
    current = load_distinct_new_loans(spark, data_dir, (p.DATE, *p.SCORING_FEATURES))
    return sketch_drift(reference, current, p.SCORING_FEATURES, p.DATE)
