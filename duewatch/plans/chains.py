"""End-to-end pipelines in which each stage reads the persisted output of the previous stage."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duewatch import portfolio as p
from duewatch.concurrency import run_concurrently
from duewatch.errors import GateFailed
from duewatch.functions.dates import Period
from duewatch.models.trials import Study, train_package
from duewatch.operators import metrics
from duewatch.operators.joins import repartition_if_small
from duewatch.operators.metrics import CONFUSION, CORE_METRICS
from duewatch.operators.small import collect_bounded, table_from_records
from duewatch.plans import model_studies, settings
from duewatch.plans.etl import prepare_loans
from duewatch.plans.explanation import reason_codes
from duewatch.plans.inputs import select_training_columns, model_ready, read_input_table
from duewatch.plans.monitoring import monitor_populations
from duewatch.plans.outcomes import merge_reports, with_action
from duewatch.plans.populations import (
    FROZEN_POPULATIONS,
    describe_periods,
    monitoring_populations,
)
from duewatch.plans.training import (
    COMPARED_METRICS,
    publish_selected_model,
    run_gated_retraining,
)
from duewatch.sources.packages import (
    load_package,
    new_version,
    open_package,
    save_package,
)
from duewatch.sources.policy import load_retraining_policy
from duewatch.sources.reports import Output
from duewatch.sources.run_log import log_run, now_millis
from duewatch.sources.storage import materialize, removes_stages
from duewatch.sources.tables import require_columns, table_path

_FINAL_PERIODS = {
    "train_rows": p.TRAINING,
    "calibration_rows": p.CALIBRATION,
    "holdout_rows": p.HOLDOUT,
}
_MONITORED_COLUMNS = """
    feature string, status string, fill_value double, psi double, severity string, first_reason_rows long,
    flagged_rows long, train_rows long, calibration_rows long, holdout_rows long, score_psi double,
    score_severity string, overall_status string, roc_auc double, brier double
"""
_CANDIDATE_COLUMNS = """
    status string, new_rows long, filled_rows long, corrected_rows long, train_rows long, calibration_rows long,
    validation_rows long, deployed_roc_auc double, deployed_brier double, deployed_top20_capture double,
    deployed_flagged long, candidate_roc_auc double, candidate_brier double, candidate_top20_capture double,
    candidate_flagged long, newly_flagged long, newly_cleared long
"""
_PACKAGED_COLUMNS = """
    model string, config_id string, development_roc_auc double, method string, threshold double, rule_status string,
    train_rows long, calibration_rows long, holdout_rows long, delinquent_rows long, roc_auc double,
    average_precision double, brier double, ece double, top20_capture double, tp long, fp long, fn long, tn long
"""


def _count_classes_by_period(
    loans: DataFrame, periods: Sequence[Period]
) -> dict[Period, tuple[int, int]]:
    """Return the ``(repaid, delinquent)`` loan counts for each period."""
    period_stats = collect_bounded(
        describe_periods(loans, list(enumerate(periods)), "number int")
    )
    return {
        periods[row.number]: (row.row_count - row.delinquent_rows, row.delinquent_rows)
        for row in period_stats
    }


def _build_gate_failure(spark: SparkSession, gate: str) -> GateFailed:
    rows = [{"feature": name, "status": "blocked"} for name in p.SCORING_FEATURES]
    return GateFailed(gate, table_from_records(spark, rows, _MONITORED_COLUMNS))


@removes_stages
def prepare_train_monitor(
    spark: SparkSession,
    raw_path: str,
    output_dir: str | None = None,
    policy_path: str | None = None,
    minimum_rows: int = p.MINIMUM_ROWS,
) -> DataFrame:
    """Train a model package from a raw CSV or Parquet extract, then compute its monitoring status and reason codes.

    Returns one row per scoring feature. Raises :class:`GateFailed` if a quality gate fails, if the training
    or calibration period is missing a target class, or if the holdout is empty.
    """
    output = Output(spark, output_dir)
    model_ready_path = output.path("model_ready")
    try:
        prepare_loans(
            spark,
            raw_path,
            output.path("interim"),
            model_ready_path,
            output.folder,
            minimum_rows,
        )
    except GateFailed as error:
        raise _build_gate_failure(spark, error.gate) from error
    loans = model_ready(spark, model_ready_path)
    class_counts = _count_classes_by_period(loans, list(_FINAL_PERIODS.values()))
    if not (
        all(class_counts[p.TRAINING])
        and all(class_counts[p.CALIBRATION])
        and any(class_counts[p.HOLDOUT])
    ):
        raise _build_gate_failure(spark, "training_periods")

    package, package_path = publish_selected_model(
        output, select_training_columns(loans)
    )
    monitoring_populations(spark, model_ready_path, output.folder, enforce=True)
    population_paths = [output.path(period.name) for period in FROZEN_POPULATIONS]
    status, reasons = run_concurrently(
        spark,
        lambda: monitor_populations(
            spark, *population_paths, package_path, output.folder, policy_path
        )
        .first()
        .asDict(),
        lambda: reason_codes(spark, model_ready_path, output.folder, package_path),
    )
    top_reason_counts = dict(
        collect_bounded(
            reasons.filter("importance_rank = 1").groupBy("feature").count()
        )
    )
    summary = status | {
        name: sum(class_counts[period]) for name, period in _FINAL_PERIODS.items()
    }
    summary |= {"status": "completed", "flagged_rows": sum(top_reason_counts.values())}
    drift = spark.read.parquet(output.path("feature_drift")).select(
        "feature", "psi", "severity"
    )
    rows = [
        summary
        | row.asDict()
        | {
            "fill_value": package.fill_values[row[0]],
            "first_reason_rows": top_reason_counts.get(row[0], 0),
        }
        for row in collect_bounded(drift)
    ]
    return table_from_records(spark, rows, _MONITORED_COLUMNS)


def raw_to_monitoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Prepare the raw loans, train on them, and monitor and explain the new model.

    A quality gate failure is reported in the returned rows, or raised if ``enforce`` is set.
    """
    try:
        return prepare_train_monitor(
            spark, table_path(data_dir, "loans_raw"), output_dir
        )
    except GateFailed as error:
        if enforce:
            raise
        return error.report


@removes_stages
def retrain_on_outcomes(
    spark: SparkSession,
    base_path: str,
    new_path: str,
    reports_path: str,
    package_path: str,
    output_dir: str | None = None,
    policy_path: str | None = None,
) -> DataFrame:
    """Merge outcome reports into new loans, retrain, and compare the candidate with the deployed model.

    Both models score the same validation loans, which are excluded from fitting. The status depends only on the
    candidate's metrics, and no model is promoted. Reports persist in ``output_dir``, so they may arrive before their loans.
    """
    output = Output(spark, output_dir)
    deployed = open_package(spark, package_path, p.DEPLOYED_VERSION)
    policy = load_retraining_policy(spark, policy_path)
    base_loans = model_ready(spark, base_path, (p.ROW_ID, *p.SCORING_FEATURES))
    columns = list(
        dict.fromkeys(
            (p.LOAN_ID, p.DATE, p.TARGET, *p.SCORING_FEATURES, *deployed.features)
        )
    )
    new_loans = materialize(
        require_columns(read_input_table(spark, new_path), columns)
        .select(*columns)
        .distinct()
    )
    outcomes = with_action(
        merge_reports(output, new_loans, read_input_table(spark, reports_path))
    )
    merged = output.table(
        "merged_loans", new_loans.drop(p.DATE, p.TARGET).join(outcomes, p.LOAN_ID)
    )

    action_counts = merged.selectExpr(
        *[
            f"count_if(action = '{action}') AS {action}_rows"
            for action in ("filled", "corrected")
        ]
    )
    result = action_counts.first().asDict() | run_gated_retraining(
        output, base_loans, merged, policy, deployed
    )
    candidate_metrics = {
        f"candidate_{name}": result.get(name) for name in COMPARED_METRICS
    }
    return table_from_records(
        spark,
        [result | candidate_metrics | result.get("comparison", {})],
        _CANDIDATE_COLUMNS,
    )


def outcomes_to_candidate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy_path: str | None = None,
) -> DataFrame:
    """Retrain on matured outcome reports to produce a candidate model for approval."""
    tables = ("loan_features", "new_loans", "outcome_updates", "model_packages")
    return retrain_on_outcomes(
        spark, *(table_path(data_dir, name) for name in tables), output_dir, policy_path
    )


def _package_best_model(output: Output, study: Study, choice: dict) -> dict:
    """Select a threshold for the chosen config and calibration method, save a package, and evaluate it on the holdout."""
    start_millis = now_millis()
    model = settings.TUNING_GRID[choice["config_id"]]
    method = choice["method"]
    trial_indices = [
        index
        for index, trial in enumerate(study.trials)
        if trial.variant == choice["config_id"]
    ]
    pooled_scores = study.scores([method], clipped=True).filter(
        col("trial").isin(trial_indices)
    )
    rule = metrics.choose_threshold(
        pooled_scores, [], p.TARGET_PRECISION, p.TARGET_RECALL
    ).select("threshold", "rule_status")
    choice = choice | rule.first().asDict()

    train, calibration, holdout = (
        study.rows.filter(period.contains("day")) for period in _FINAL_PERIODS.values()
    )
    version = new_version(choice["model"])
    package, metadata = train_package(
        train, calibration, p.SCORING_FEATURES, model, version, method
    )
    package_path = output.path(f"packages/{version}")
    periods = [p.TRAINING, p.CALIBRATION]
    save_package(
        output.spark,
        package,
        package_path,
        target=p.TARGET,
        periods=periods,
        choices=choice,
        **metadata,
    )
    del package

    scored = load_package(output.spark, package_path).score(
        repartition_if_small(holdout)
    )
    holdout_metrics = (
        metrics.evaluate(scored, threshold=choice["threshold"])
        .select(*CORE_METRICS, *CONFUSION)
        .first()
        .asDict()
    )
    parameters = choice | metadata["parameters"] | {"fold": p.HOLDOUT.name}
    return (
        choice
        | holdout_metrics
        | {
            "package": package_path,
            "run": (start_millis, version, parameters, holdout_metrics),
        }
    )


@removes_stages
def studies_to_packages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Package a random forest and a boosted model, each with its best hyperparameters, calibration and threshold.

    Each is saved under a new version and evaluated on the holdout, which is excluded from model selection. The final
    choice is manual. If any split of a fold is missing a target class, training is skipped and only counts are returned.
    """
    output = Output(spark, output_dir)
    loans = model_ready(spark, data_dir, (p.ROW_ID, *p.SCORING_FEATURES))
    folds = model_studies.calibrated(p.DEVELOPMENT_FOLDS)
    fold_periods = [
        period
        for split in (*model_studies.expanding(p.DEVELOPMENT_FOLDS), *folds)
        for period in split.roles
    ]
    class_counts = _count_classes_by_period(
        loans, [*_FINAL_PERIODS.values(), *fold_periods]
    )
    row_counts = {
        name: sum(class_counts[period]) for name, period in _FINAL_PERIODS.items()
    }
    row_counts["delinquent_rows"] = class_counts[p.HOLDOUT][1]
    if not all(map(all, class_counts.values())):
        return table_from_records(
            spark,
            [row_counts | {"model": name} for name in settings.TREE_MODELS],
            _PACKAGED_COLUMNS,
        )

    tuned = model_studies.model_tuning(spark, data_dir, output.folder).filter("is_best")
    best_configs = collect_bounded(
        tuned.selectExpr("model", "config_id", "mean_roc_auc AS development_roc_auc")
    )
    models = {
        row.config_id: settings.TUNING_GRID[row.config_id] for row in best_configs
    }
    study = model_studies.scoring_study(select_training_columns(loans), models, folds)
    calibration_results = model_studies.compare_calibration(
        output, "calibration_comparison", study
    )
    best_methods = dict(
        collect_bounded(calibration_results.filter("is_best").select("model", "method"))
    )

    choices = [
        row.asDict() | {"method": best_methods[row.model]} for row in best_configs
    ]
    results = run_concurrently(
        spark,
        *[partial(_package_best_model, output, study, choice) for choice in choices],
    )
    for result in results:
        log_run(
            spark,
            output.path("experiment_runs.parquet"),
            "packaging",
            *result.pop("run"),
        )
    output.report(
        "packaged_models",
        models=results,
        **row_counts,
        promoted=False,
        requires_human_approval=True,
    )
    return table_from_records(
        spark, [row_counts | result for result in results], _PACKAGED_COLUMNS
    )
