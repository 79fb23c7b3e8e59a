"""End-to-end loan ETL with two blocking data quality gates."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from duewatch import portfolio as p
from duewatch.concurrency import run_concurrently
from duewatch.errors import GateFailed
from duewatch.operators.small import table_from_rows
from duewatch.operators.validation import ValidationResult
from duewatch.plans.inputs import (
    CLEANING,
    read_extract,
    select_source_columns,
    with_quarantine_reason,
    select_quarantined_loans,
)
from duewatch.plans.populations import write_representation
from duewatch.plans.preparation import (
    build_model_ready,
    new_run_id,
    write_cleaning_reports,
)
from duewatch.plans.quality import (
    check_interim,
    check_model_ready,
    check_raw,
    write_validation_report,
)
from duewatch.sources.audit_log import AuditTrail
from duewatch.sources.reports import Output
from duewatch.sources.storage import (
    materialize,
    removes_stages,
    require_disjoint_paths,
    write_parquet,
)
from duewatch.sources.tables import table_path

# Maps each stage's job name to its audit log name, in execution order.
STAGES = {
    "raw_validation": "raw_validation",
    "clean_interim": "cleaning",
    "interim_validation": "interim_validation",
    "model_dataset": "model_dataset",
    "processed_validation": "processed_validation",
    "representation_check": "representation",
}
RUN_EVENT = "etl_run"
_STAGE_SCHEMA = "stage_no int, stage string, status string, rows_in long, rows_out long, failed_rules int"


@dataclass
class _StageTracker:
    """Tracks the result of each stage and records it in the audit trail."""

    output: Output
    trail: AuditTrail
    outcomes: dict[str, tuple] = field(default_factory=dict)

    def finish(
        self,
        stage: str,
        rows_in: int,
        rows_out: int,
        status: str = "completed",
        failed_rules: int | None = None,
    ) -> None:
        self.outcomes[stage] = (status, rows_in, rows_out, failed_rules)
        counts = {
            "rows_in": rows_in,
            "rows_out": rows_out,
            "failed_rules": failed_rules,
        }
        self.trail.record("stage_finished", STAGES[stage], status, **counts)

    def check(
        self, stage: str, result: ValidationResult, blocking: bool = True
    ) -> None:
        write_validation_report(self.output, stage, result)
        status = (
            "passed"
            if result.success
            else "failed" if blocking else "diagnostic_findings"
        )
        self.finish(
            stage, result.row_count, result.row_count, status, result.failed_rules
        )
        if status == "failed":
            raise GateFailed(stage, self.table())

    def table(self) -> DataFrame:
        skipped = ("skipped", None, None, None)
        rows = [
            (stage_no, stage, *self.outcomes.get(stage, skipped))
            for stage_no, stage in enumerate(STAGES, 1)
        ]
        return table_from_rows(self.output.spark, rows, _STAGE_SCHEMA)


def _run_stages(
    tracker: _StageTracker,
    extract: DataFrame,
    interim_path: str,
    model_ready_path: str,
    minimum_rows: int,
) -> None:
    output = tracker.output
    raw_validation = check_raw(extract, minimum_rows)
    tracker.check("raw_validation", raw_validation, blocking=False)

    raw = select_source_columns(extract)
    # Duplicates share the same validity, so valid and quarantined rows are cleaned separately and each written once.
    loans = with_quarantine_reason(raw)
    interim, quarantine = run_concurrently(
        output.spark,
        lambda: write_parquet(
            CLEANING.clean(loans.filter("reason IS NULL").select(*raw.columns)),
            interim_path,
        ),
        lambda: output.table(
            "quarantine", CLEANING.clean(select_quarantined_loans(loans))
        ),
    )
    interim_validation, _ = run_concurrently(
        output.spark,
        lambda: check_interim(interim, minimum_rows),
        lambda: write_cleaning_reports(
            output, raw, interim.union(quarantine.drop("reason")), tracker.trail.run_id
        ),
    )
    tracker.finish(
        "clean_interim", raw_validation.row_count, interim_validation.row_count
    )
    tracker.check("interim_validation", interim_validation)

    model_ready = materialize(build_model_ready(with_quarantine_reason(interim)))
    processed_validation = check_model_ready(model_ready, minimum_rows)
    tracker.finish(
        "model_dataset", interim_validation.row_count, processed_validation.row_count
    )
    tracker.check("processed_validation", processed_validation)

    write_representation(output, write_parquet(model_ready, model_ready_path))
    tracker.finish(
        "representation_check",
        processed_validation.row_count,
        processed_validation.row_count,
    )


@removes_stages
def prepare_loans(
    spark: SparkSession,
    raw_path: str,
    interim_path: str,
    model_ready_path: str,
    output_dir: str | None = None,
    minimum_rows: int = p.MINIMUM_ROWS,
) -> DataFrame:
    """Validate, clean and publish a raw Parquet or CSV extract, returning one row per stage.

    Raises :class:`GateFailed` if a quality gate fails. The model-ready table is then left unchanged,
    since it is only written after both gates pass. Reports, quarantined rows and the audit log are written to
    ``output_dir``. All tables are overwritten except the append-only log, so an interrupted run is safe to retry.
    """
    require_disjoint_paths(spark, [raw_path], [interim_path, model_ready_path])
    output = Output(spark, output_dir)
    audit_trail = AuditTrail(
        spark, output.path("audit_log"), new_run_id(), p.IDENTIFIER_KEYS
    )
    tracker = _StageTracker(output, audit_trail)
    audit_trail.record(
        RUN_EVENT,
        "etl",
        "started",
        raw=raw_path,
        interim=interim_path,
        model_ready=model_ready_path,
    )
    try:
        _run_stages(
            tracker,
            read_extract(spark, raw_path),
            interim_path,
            model_ready_path,
            minimum_rows,
        )
    except Exception as error:
        # Log only the exception type, because the message may contain source data.
        audit_trail.record(RUN_EVENT, "etl", "failed", error_type=type(error).__name__)
        raise
    audit_trail.record(RUN_EVENT, "etl", "completed")
    return tracker.table()


def gated_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Build and publish the model-ready table from the raw loans, returning the status of each stage.

    A quality gate failure is reported in the returned rows, or raised if ``enforce`` is set.
    """
    output = Output(spark, output_dir)
    paths = (
        table_path(data_dir, "loans_raw"),
        output.path("interim"),
        output.path("model_ready"),
    )
    try:
        return prepare_loans(spark, *paths, output.folder)
    except GateFailed as error:
        if enforce:
            raise
        return error.report
