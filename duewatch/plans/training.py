"""Training, packaging and retraining jobs for the portfolio's models."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, xxhash64

from duewatch import portfolio as p
from duewatch.concurrency import run_concurrently
from duewatch.functions.labels import item_at
from duewatch.models.package import ModelPackage
from duewatch.models.preprocessing import training_sets
from duewatch.models.trials import Settings, Study, Trial, train_package
from duewatch.operators.joins import repartition_if_small
from duewatch.operators.metrics import evaluate
from duewatch.operators.small import collect_bounded, table_from_records
from duewatch.operators.splits import Split, tag_periods
from duewatch.plans import settings
from duewatch.plans.inputs import (
    load_cleaned_loans,
    select_training_columns,
    read_input_table,
    training_rows,
    with_quarantine_reason,
    select_quarantined_loans,
    select_valid_loans,
)
from duewatch.plans.populations import build_retraining_rows
from duewatch.plans.preparation import build_model_ready
from duewatch.sources.packages import load_package, new_version, save_package
from duewatch.sources.policy import RetrainingPolicy, load_retraining_policy
from duewatch.sources.reports import Output
from duewatch.sources.run_log import log_run, now_millis
from duewatch.sources.storage import materialize, removes_stages
from duewatch.sources.tables import table_path

PROBABILITY_COLUMNS = ("raw_probability", "calibrated_probability")
CANDIDATE_METRICS = ("roc_auc", "average_precision", "brier", "top20_capture")
COMPARED_METRICS = p.without(CANDIDATE_METRICS, "average_precision")
_CANDIDATE_COLUMNS = """
    status string, new_rows long, train_rows long, calibration_rows long, validation_rows long,
    calibration_start date, roc_auc double, average_precision double, brier double, top20_capture double
"""


@removes_stages
def training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and standardise features and add class weights, using development-period statistics only."""
    rows = tag_periods(
        training_rows(spark, data_dir), "day", (p.DEVELOPMENT, p.HOLDOUT)
    )
    in_development = p.DEVELOPMENT.contains("day")
    (training_set,) = training_sets(rows, [p.DEVELOPMENT], p.SCORING_FEATURES)
    scaling_params = {
        name: {
            "fill_value": stats.fill_value,
            "mean": stats.mean,
            "deviation": stats.deviation,
        }
        for name, stats in training_set.facts.items()
    }
    Output(spark, output_dir).report(
        "scaling", period=training_set.period, features=scaling_params
    )
    return rows.withColumns(training_set.standardised()).select(
        "row_id",
        "period",
        *p.SCORING_FEATURES,
        col("outcome").alias(p.TARGET),
        when(in_development, item_at(training_set.balanced_weights, "outcome")).alias(
            "class_weight"
        ),
    )


def _fit_and_score_holdout(
    spark: SparkSession, data_dir: str, model: Settings
) -> DataFrame:
    trial = Trial("holdout", model, p.SCORING_FEATURES, Split.expanding(p.HOLDOUT))
    scores_df = Study(training_rows(spark, data_dir), [trial]).raw_scores
    return scores_df.selectExpr(
        "row_id", f"outcome AS {p.TARGET}", "score AS probability"
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression baseline on all development loans and score the holdout."""
    return _fit_and_score_holdout(spark, data_dir, settings.LOGISTIC)


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on up to ``MAX_FITTED_ROWS`` development loans and score the holdout."""
    return _fit_and_score_holdout(spark, data_dir, settings.BOOSTED)


def publish_selected_model(
    output: Output, rows: DataFrame, version: str | None = None
) -> tuple[ModelPackage, str]:
    """Train and save the selected model, by default as a new version. Return the reloaded package and its path."""
    version = version or new_version("forest")
    train_df, calibration_df = (
        rows.filter(period.contains("day")) for period in (p.TRAINING, p.CALIBRATION)
    )
    package, metadata = train_package(
        train_df, calibration_df, p.SCORING_FEATURES, settings.FOREST, version
    )
    package_dir = output.path(f"packages/{version}")
    save_package(
        output.spark,
        package,
        package_dir,
        target=p.TARGET,
        periods=[p.TRAINING, p.CALIBRATION],
        **metadata,
    )
    return load_package(output.spark, package_dir), package_dir


@removes_stages
def train_package_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Train and calibrate the selected forest, save it under ``packages/<version>`` and score the holdout."""
    rows = training_rows(spark, data_dir)
    package, _ = publish_selected_model(Output(spark, output_dir), rows, version)
    scored_df = package.score(
        repartition_if_small(rows.filter(p.HOLDOUT.contains("day"))),
        *PROBABILITY_COLUMNS,
    )
    return scored_df.select(
        "row_id", col("outcome").alias(p.TARGET), *PROBABILITY_COLUMNS
    )


@removes_stages
def raw_to_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Clean the raw extract, train and save a model, and score the loans dated after its calibration period."""
    loans_df = materialize(with_quarantine_reason(load_cleaned_loans(spark, data_dir)))
    output = Output(spark, output_dir)
    rows = select_training_columns(select_valid_loans(loans_df), p.SOURCE_ROW)
    (package, _), _ = run_concurrently(
        spark,
        lambda: publish_selected_model(output, rows, version),
        lambda: output.tables(
            model_ready=build_model_ready(loans_df),
            quarantine=select_quarantined_loans(loans_df),
        ),
    )
    scores_df = package.score(
        tag_periods(rows, "day", (p.HOLDOUT, p.LATE)), *PROBABILITY_COLUMNS
    ).select(
        col("row_id").alias(p.SOURCE_ROW),
        col("day").alias(p.DATE),
        "period",
        when(p.LABELLED.contains("day"), col("outcome")).alias(p.TARGET),
        *PROBABILITY_COLUMNS,
    )
    return output.table("scores", scores_df)


def _compare_with_deployed(scored_df: DataFrame, deployed: ModelPackage) -> dict:
    """Evaluate the deployed model on loans scored by a candidate, and count the flags that would change."""
    rescored_df = deployed.score(
        scored_df.withColumn("by_candidate", col("score") >= p.OPERATING_THRESHOLD)
    )
    flags_df = materialize(rescored_df.select("outcome", "score", "by_candidate"))
    candidate_flagged = col("by_candidate")
    deployed_flagged = col("score") >= p.OPERATING_THRESHOLD
    counts_df = flags_df.agg(
        count_if(deployed_flagged).alias("deployed_flagged"),
        count_if(candidate_flagged).alias("candidate_flagged"),
        count_if(candidate_flagged & ~deployed_flagged).alias("newly_flagged"),
        count_if(deployed_flagged & ~candidate_flagged).alias("newly_cleared"),
    )
    metrics = evaluate(flags_df).first()
    return {
        f"deployed_{name}": metrics[name] for name in COMPARED_METRICS
    } | counts_df.first().asDict()


def _train_and_validate_candidate(
    output: Output,
    rows: DataFrame,
    policy: RetrainingPolicy,
    deployed: ModelPackage | None,
) -> dict:
    """Train, save, validate and log a candidate model. Return its metrics, gate results and path."""
    start_ms = now_millis()
    version = new_version("candidate")
    train_df, calibration_df, validation_df = (
        select_training_columns(
            rows.filter(col("role") == role), xxhash64("origin", "record_id")
        )
        for role in ("train", "calibration", "validation")
    )
    forest_settings = replace(settings.FOREST, seed=policy.seed)
    package, metadata = train_package(
        train_df, calibration_df, p.SCORING_FEATURES, forest_settings, version
    )
    package_dir = output.path(f"candidates/{version}")
    digest = save_package(
        output.spark, package, package_dir, target=p.TARGET, **metadata
    )

    scored_df = package.score(repartition_if_small(validation_df))
    scored_df = materialize(scored_df) if deployed else scored_df
    comparison = (
        {"comparison": _compare_with_deployed(scored_df, deployed)} if deployed else {}
    )
    metrics = evaluate(scored_df).select(*CANDIDATE_METRICS).first()
    log_path = output.path("experiment_runs.parquet")
    parameters = asdict(forest_settings) | asdict(policy)
    log_run(
        output.spark,
        log_path,
        "retraining",
        start_ms,
        version,
        parameters,
        metrics.asDict(),
    )
    gates = {
        "roc_auc": (metrics.roc_auc or 0) >= policy.minimum_roc_auc,
        "top20_capture": (metrics.top20_capture or 0) >= policy.minimum_top20_capture,
        "brier": metrics.brier <= policy.maximum_brier,
    }
    status = "passed_gates" if all(gates.values()) else "failed_gates"
    return {
        "status": status,
        **metrics.asDict(),
        "gates": gates,
        "candidate": package_dir,
        "sha256": digest,
        **comparison,
    }


def run_gated_retraining(
    output: Output,
    base: DataFrame,
    new: DataFrame,
    policy: RetrainingPolicy,
    deployed: ModelPackage | None = None,
) -> dict:
    """Split the loans by date, train a candidate if there is enough data, and write and return the gate report."""
    rows = build_retraining_rows(
        base, new, policy.validation_fraction, p.SCORING_FEATURES
    )
    split_stats_df = rows.groupBy("role").agg(
        count("*").alias("rows"),
        count_if(col("origin") == "new").alias("new"),
        F.min(p.DATE).alias("start"),
    )
    split_stats = {row.role: row for row in collect_bounded(split_stats_df)}

    result = {
        "status": "refused",
        "new_rows": sum(stats.new for stats in split_stats.values()),
    }
    if result["new_rows"] >= policy.minimum_new_rows and len(split_stats) == 3:
        result |= {f"{role}_rows": stats.rows for role, stats in split_stats.items()}
        result |= {
            "calibration_start": split_stats["calibration"].start,
            **_train_and_validate_candidate(output, rows, policy, deployed),
        }
    output.report(
        "retraining_gates",
        **result,
        policy=policy,
        promoted=False,
        requires_human_approval=True,
    )
    return result


@removes_stages
def retrain(
    spark: SparkSession,
    base_path: str,
    new_path: str,
    output_dir: str | None = None,
    policy_path: str | None = None,
) -> DataFrame:
    """Train a candidate on historical and newly labelled loans (Parquet or CSV) and validate on the most recent.

    Each candidate is saved in its own directory, whether or not it passes the quality gates. Candidates are
    never promoted automatically: the gate report only shows whether one is eligible for manual approval.
    """
    base_df = read_input_table(spark, base_path)
    new_df = read_input_table(spark, new_path)
    result = run_gated_retraining(
        Output(spark, output_dir),
        base_df,
        new_df,
        load_retraining_policy(spark, policy_path),
    )
    return table_from_records(spark, [result], _CANDIDATE_COLUMNS)


def governed_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy_path: str | None = None,
) -> DataFrame:
    """Retrain with the new loans and check the policy's quality gates, leaving the deployed model unchanged."""
    base_path, new_path = (
        table_path(data_dir, name) for name in ("loan_features", "new_loans")
    )
    return retrain(spark, base_path, new_path, output_dir, policy_path)
