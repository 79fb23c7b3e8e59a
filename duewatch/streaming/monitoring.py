"""Streaming jobs that monitor the deployed model's drift and performance as loans and outcomes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from duewatch import portfolio as p
from duewatch.functions.dates import has_matured
from duewatch.models.package import ModelPackage
from duewatch.operators import drift, frozen_reference, metrics
from duewatch.operators.distribution import unpivot_features
from duewatch.operators.ordering import materialize_if_large
from duewatch.plans.inputs import load_deployed_package, model_ready
from duewatch.plans.monitoring import DRIFT_COLUMNS, MONITORED_FIELDS, SCORE
from duewatch.plans.outcomes import encode_report_precedence, decode_report_precedence
from duewatch.sources.batch_table import BatchTable, write_batch_to_tables
from duewatch.sources.policy import load_monitoring_policy
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize, temporary_stages
from duewatch.streaming.runner import read_table_stream, deduplicate_stream, run

WEEK_COLUMN = "batch_week"
_FEATURES_SCHEMA = ", ".join(f"{name} double" for name in p.SCORING_FEATURES)
LOANS_SCHEMA = (
    f"{p.LOAN_ID} long, {WEEK_COLUMN} date, {p.DATE} date, {_FEATURES_SCHEMA}"
)
REPORTS_SCHEMA = f"{p.LOAN_ID} long, reported_at timestamp, {p.TARGET} int"


def _value_counts(
    package: ModelPackage, loans_df: DataFrame, by: list[str]
) -> DataFrame:
    return (
        unpivot_features(package.score(loans_df), MONITORED_FIELDS, by)
        .groupBy(*by, "feature", "value")
        .count()
    )


def stream_batch_monitoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy_path: str | None = None,
    follow: bool = False,
    package_path: str | None = None,
) -> DataFrame:
    """Maintain one drift status per delivery week, updating it as more loans for that week arrive.

    The reference distribution is aggregated and sorted once, on the first run. New loans are stored as value
    counts with their cumulative reference counts, so updates are exact and read only the affected weeks.
    """
    output = Output(spark, output_dir)
    package = load_deployed_package(spark, data_dir, package_path)
    thresholds = load_monitoring_policy(spark, policy_path).drift
    summary_table, blocks_table = (
        BatchTable(spark, output.path(f"reference_{name}"))
        for name in ("summary", "blocks")
    )
    count_keys = [WEEK_COLUMN, "feature", "value", "below", "through"]
    counts_table = BatchTable(
        spark,
        output.path("weekly_counts"),
        count_keys,
        amount="count",
        clustered_by=WEEK_COLUMN,
    )
    feature_drift_table = BatchTable(
        spark, output.path("weekly_feature_drift"), [WEEK_COLUMN, "feature"]
    )
    status_table = BatchTable(
        spark, output.path("weekly_status_revisions"), [WEEK_COLUMN]
    )
    if not (summary_table.batch_ids() and blocks_table.batch_ids()):
        development_df = model_ready(spark, data_dir).filter(
            p.DEVELOPMENT.contains(p.DATE)
        )
        with temporary_stages(spark):
            reference_dfs = frozen_reference.build_reference(
                materialize(_value_counts(package, development_df, []))
            )
            write_batch_to_tables(
                0, dict(zip((summary_table, blocks_table), reference_dfs, strict=True))
            )

    def update_weekly_drift(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = frozen_reference.with_reference_counts(
            _value_counts(package, batch_df, [WEEK_COLUMN]), blocks_table.read()
        )
        weekly_df = counts_table.read(
            matching=counts_table.write(batch_id, counts_df).select(WEEK_COLUMN)
        )
        drift_df = materialize(
            frozen_reference.assess_drift(
                materialize_if_large(weekly_df),
                summary_table.read(),
                WEEK_COLUMN,
                thresholds,
            )
        )
        feature_drift_df = drift_df.filter(col("feature") != SCORE).select(
            WEEK_COLUMN, *DRIFT_COLUMNS
        )
        status_df = drift.monitoring_status(
            drift_df, p.SCORING_FEATURES, SCORE, [WEEK_COLUMN]
        ).drop("reference_rows")
        status_df = status_df.withColumnRenamed("current_rows", "row_count")
        write_batch_to_tables(
            batch_id, {feature_drift_table: feature_drift_df, status_table: status_df}
        )
        output.table("weekly_history", status_table.read())

    loans_df = deduplicate_stream(
        read_table_stream(spark, data_dir, "new_loans", LOANS_SCHEMA), p.LOAN_ID
    )
    run(loans_df, update_weekly_drift, output, "batch_monitoring", follow)
    return status_table.read()


def _daily_sums(loans_df: DataFrame, sign: int) -> DataFrame:
    """Aggregate additive metrics by loan date; ``sign=-1`` retracts them. Decimal sums keep retractions exact."""
    return (
        loans_df.selectExpr(
            "*",
            f"{sign} * outcome AS positives",
            f"{sign} * (1 - outcome) AS negatives",
        )
        .groupBy(p.DATE)
        .agg(
            (sign * count("*")).alias("loans"),
            (sign * count("outcome")).alias("matured_loans"),
            *metrics.confusion_counts(p.OPERATING_THRESHOLD),
            expr(
                f"sum(cast({sign} * pow(score - outcome, 2) AS decimal(38, 20))) AS squared_error"
            ),
        )
    )


def _with_brier(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumn(
        "brier", expr("try_divide(double(squared_error), matured_loans)")
    ).drop("squared_error")


def stream_matured_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
    package_path: str | None = None,
) -> DataFrame:
    """Update the confusion counts and Brier score for each loan date as outcomes mature or are corrected.

    Loans and reports are unioned and aggregated by loan ID, so they can arrive in either order. State holds only the
    latest report: if it predates maturity, so do all the others. A stream-stream join would have to retain every
    report indefinitely. Daily sums are updated by adding the changed loans' new values and retracting their old ones.
    """
    output = Output(spark, output_dir)
    outcomes_table = BatchTable(
        spark, output.path("scored_outcomes"), [p.DATE, p.LOAN_ID], clustered_by=p.DATE
    )
    daily_table = BatchTable(
        spark, output.path("daily_performance_revisions"), [p.DATE], clustered_by=p.DATE
    )

    def update_daily_performance(batch_df: DataFrame, batch_id: int) -> None:
        known_loans_df = batch_df.dropna(subset=[p.DATE]).withColumns(
            decode_report_precedence(col("report"))
        )
        outcome = when(
            has_matured("reported_at", p.DATE, p.REPAYMENT_DAYS), col(p.TARGET)
        )
        changed_df = outcomes_table.write(
            batch_id,
            known_loans_df.select(p.DATE, p.LOAN_ID, SCORE, outcome.alias("outcome")),
        )
        sums_df = _daily_sums(changed_df, 1)
        if batch_id:
            previous_outcomes_df = outcomes_table.read(
                before=batch_id, matching=changed_df.select(p.DATE, p.LOAN_ID)
            )
            previous_sums_df = daily_table.read(
                before=batch_id, matching=changed_df.select(p.DATE)
            )
            combined_df = sums_df.union(
                _daily_sums(previous_outcomes_df, -1)
            ).unionByName(previous_sums_df)
            sums_df = combined_df.groupBy(p.DATE).agg(
                *[F.sum(name).alias(name) for name in sums_df.columns[1:]]
            )
        daily_table.write(batch_id, sums_df)
        output.table("daily_performance", _with_brier(daily_table.read()))

    loans_df = load_deployed_package(spark, data_dir, package_path).score(
        read_table_stream(spark, data_dir, "new_loans", LOANS_SCHEMA)
    )
    reports_df = read_table_stream(
        spark, data_dir, "outcome_updates", REPORTS_SCHEMA
    ).dropna()
    loan_state_df = (
        loans_df.select(p.LOAN_ID, p.DATE, SCORE)
        .unionByName(
            reports_df.select(p.LOAN_ID, encode_report_precedence().alias("report")),
            allowMissingColumns=True,
        )
        .groupBy(p.LOAN_ID)
        .agg(*[F.max(name).alias(name) for name in (p.DATE, SCORE, "report")])
    )
    run(loan_state_df, update_daily_performance, output, "matured_performance", follow)
    return _with_brier(daily_table.read())
