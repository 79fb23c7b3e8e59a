"""Jobs for privacy audit events, experiment runs and external drift reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
)

from duewatch import portfolio as p
from duewatch.concurrency import run_concurrently
from duewatch.functions.values import null_as_false
from duewatch.operators.joins import repartition_if_small, with_group_count
from duewatch.operators.ordering import with_row_numbers, materialize_if_large
from duewatch.operators.summaries import fold_statistics
from duewatch.plans.etl import RUN_EVENT, STAGES
from duewatch.sources import audit_log, run_log
from duewatch.sources.drift_reports import parse_column_drift_entries
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize, removes_stages, require_replaceable
from duewatch.sources.tables import load, write_csv

HEADLINE_PARAMS = (
    "config_id",
    "fold",
    "learning_rate",
    "max_depth",
    "min_samples_leaf",
    "model",
)
HEADLINE_METRICS = (
    "average_precision",
    "brier",
    "ece_10bin",
    "roc_auc",
    "top20_capture",
)


@removes_stages
def audit_log_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming events to the audit log, rejecting those whose details are malformed or contain PII keys."""
    events = load(
        spark, data_dir, "audit_events", (*audit_log.EVENT_COLUMNS, "details")
    )
    screened = materialize(
        audit_log.screen_events(repartition_if_small(events), p.IDENTIFIER_KEYS)
    )
    audit_log.append_screened(screened, Output(spark, output_dir).path("audit_log"))
    return screened.select(*audit_log.EVENT_COLUMNS, "outcome", "forbidden_keys")


def audit_run_review(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Summarize preparation runs, flagging unfinished runs, missing stages and steps without a passed quality gate.

    Reads the audit log at ``log_path`` if given, otherwise the ``audit_events`` table. Events are deduplicated, and
    those the log would reject contribute only to ``rejected_events``.
    """
    events = (
        audit_log.read_log(spark, log_path)
        if log_path
        else load(spark, data_dir, "audit_events")
    )
    screened = audit_log.screen_events(events.distinct(), p.IDENTIFIER_KEYS)
    is_logged = col("outcome") == "appended"
    stage = col("stage")
    status = col("status")
    is_terminal = (
        is_logged
        & (col("event_type") == RUN_EVENT)
        & status.isin("completed", "failed")
    )

    def min_timestamp(condition: Column) -> Column:
        return F.min(when(is_logged & condition, col("timestamp_utc")))

    def lacks_prior_gate_pass(is_gated_event: Column, gate: str) -> Column:
        return min_timestamp(is_gated_event).isNotNull() & ~null_as_false(
            min_timestamp((stage == gate) & (status == "passed"))
            <= min_timestamp(is_gated_event)
        )

    expected_stages = list(STAGES.values())
    logged_stages = collect_set(when(is_logged & stage.isin(expected_stages), stage))
    final_status = F.max(when(is_terminal, struct("timestamp_utc", "status")))["status"]
    built_without_validation = lacks_prior_gate_pass(
        stage == "model_dataset", "interim_validation"
    )
    return screened.groupBy("run_id").agg(
        count_if(is_logged).alias("logged_events"),
        count_if(~is_logged).alias("rejected_events"),
        min_timestamp(is_logged).alias("first_event_at"),
        F.max(when(is_logged, col("timestamp_utc"))).alias("last_event_at"),
        coalesce(final_status, lit("unfinished")).alias("outcome"),
        array_join(array_except(lit(expected_stages), logged_stages), ",").alias(
            "missing_stages"
        ),
        (
            built_without_validation
            | lacks_prior_gate_pass(
                is_terminal & (status == "completed"), "processed_validation"
            )
        ).alias("gate_unproven"),
    )


@removes_stages
def experiment_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every run with all its parameters and metrics as CSV, and return the summary columns."""
    runs = load(spark, data_dir, "experiment_runs")
    output = Output(spark, output_dir)
    wide_path, counts_path = (
        require_replaceable(spark, output.path(name))
        for name in ("runs_wide", "runs_per_experiment")
    )
    run_concurrently(
        spark,
        lambda: write_csv(
            runs.select(
                *run_log.build_wide_columns(*run_log.collect_logged_names(runs))
            ),
            wide_path,
            "overwrite",
        ),
        lambda: runs.groupBy("experiment")
        .agg(count("*").alias("runs"))
        .write.json(counts_path, "overwrite"),
    )
    summary = runs.select(
        *run_log.build_wide_columns(HEADLINE_PARAMS, HEADLINE_METRICS)
    )
    return with_group_count(summary, "experiment", "run_id", "experiment_run_count")


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank configurations within each experiment and model, using the latest finished run per fold."""
    group_keys = ["experiment", "model"]
    params = ["model", "config_id", "fold"]
    metrics = [
        run_log.get_metric(name).alias(name)
        for name in ("roc_auc", "top20_capture", "brier")
    ]
    config_stats = (
        load(spark, data_dir, "experiment_runs")
        .filter(col("status") == "FINISHED")
        .withColumns({name: run_log.param(name) for name in params})
        .dropna(subset=params)
        .groupBy("experiment", *params)
        .agg(F.max(struct("start_time", "run_id", *metrics)).alias("latest"))
        .select(*group_keys, "config_id", "latest.*")
        .groupBy(*group_keys, "config_id")
        .agg(
            count("*").cast("int").alias("folds"),
            *fold_statistics(
                "mean_roc_auc",
                "min_roc_auc",
                "std_roc_auc",
                "mean_top20_capture",
                "mean_brier",
            ),
        )
    )
    sort_order = [
        F.round("mean_roc_auc", 12).desc_nulls_last(),
        F.round("mean_top20_capture", 12).desc_nulls_last(),
        F.round("mean_brier", 12).asc_nulls_last(),
        "config_id",
    ]
    ranked = with_row_numbers(
        materialize_if_large(config_stats), group_keys, sort_order
    )
    best_auc = ranked.filter("row_number = 1").select(
        *group_keys, col("mean_roc_auc").alias("best_roc_auc")
    )
    return ranked.join(materialize_if_large(best_auc), group_keys).selectExpr(
        *config_stats.columns,
        "int(row_number) AS config_rank",
        "mean_roc_auc - best_roc_auc AS roc_auc_vs_best",
    )


def drift_report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten an external tool's nested drift reports into one row per monitored column."""
    return parse_column_drift_entries(
        repartition_if_small(
            load(spark, data_dir, "drift_reports", ("report_id", "created_at", "body"))
        )
    )
