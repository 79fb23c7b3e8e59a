"""Upsert late-arriving repayment outcomes, rejecting premature reports and applying corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    lit,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)

from duewatch import portfolio as p
from duewatch.functions.dates import has_matured
from duewatch.operators.cleaning import rejection_reason
from duewatch.plans.inputs import load_distinct_new_loans
from duewatch.sources.batch_table import BatchTable
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize, removes_stages
from duewatch.sources.tables import load, require_columns

REPORT_COLUMNS = (p.LOAN_ID, "reported_at", p.TARGET)


def encode_report_precedence() -> Column:
    """Encode a report as a sortable integer: the latest ranks highest, with ties going to outcome 1 over 0."""
    return unix_micros("reported_at") * 2 + col(p.TARGET)


def decode_report_precedence(precedence: Column) -> dict[str, Column]:
    """Decode the timestamp and outcome from an :func:`encode_report_precedence` value."""
    return {
        "reported_at": timestamp_micros(shiftright(precedence, 1)),
        p.TARGET: precedence.bitwiseAND(1).cast("int"),
    }


def merge_reports(output: Output, loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert a batch of reports and deduplicated loans into the outcomes table, and return that table.

    Only loans that are new or whose highest-precedence report changes are written. Taking the
    maximum precedence makes the merge idempotent and independent of batch order. Unmatched
    reports are retried with every batch until their loan arrives.
    """
    outcomes_table = BatchTable(output.spark, output.path("loan_outcomes"), [p.LOAN_ID])
    quarantine_table = BatchTable(
        output.spark, output.path("reports_set_aside"), REPORT_COLUMNS
    )
    batch_id = max(outcomes_table.batch_ids(), default=-1) + 1
    target = loans.select(
        p.LOAN_ID,
        p.DATE,
        p.TARGET,
        lit(None).cast("timestamp").alias("reported_at"),
        col(p.TARGET).alias("original"),
        lit(True).alias("is_new"),
    )
    if batch_id:
        existing = outcomes_table.read()
        target = target.join(existing, p.LOAN_ID, "left_anti").unionByName(
            existing.withColumn("is_new", lit(False))
        )
    target = materialize(target)

    reason = rejection_reason(
        {
            "unmatched": col(p.DATE).isNotNull(),
            "empty": col(p.TARGET).isNotNull(),
            "premature": has_matured("reported_at", p.DATE, p.REPAYMENT_DAYS),
        }
    )
    candidates = require_columns(reports, REPORT_COLUMNS).select(
        *REPORT_COLUMNS, lit(False).alias("has_waited")
    )
    if batch_id:
        unmatched = quarantine_table.read(before=batch_id).filter(
            "reason = 'unmatched'"
        )
        candidates = candidates.union(unmatched.select(*REPORT_COLUMNS, lit(True)))
    deduplicated = candidates.groupBy(*REPORT_COLUMNS).agg(
        bool_or("has_waited").alias("has_waited")
    )
    joined = deduplicated.join(target.select(p.LOAN_ID, p.DATE), p.LOAN_ID, "left")
    validated = materialize(
        joined.select(*deduplicated.columns, reason.alias("reason"))
    )
    quarantine_updates = validated.filter(
        "if(has_waited, reason IS DISTINCT FROM 'unmatched', reason IS NOT NULL)"
    )
    quarantine_table.write(
        batch_id,
        quarantine_updates.drop("has_waited").fillna("applied_later", ["reason"]),
    )

    latest_reports = (
        validated.filter("reason IS NULL")
        .groupBy(p.LOAN_ID)
        .agg(F.max(encode_report_precedence()).alias("offered"))
    )
    merged = target.join(latest_reports, p.LOAN_ID, "left").withColumn(
        "winner", greatest("offered", encode_report_precedence())
    )
    upserts = (
        merged.filter(
            col("is_new") | ~col("winner").eqNullSafe(encode_report_precedence())
        )
        .withColumns(decode_report_precedence(col("winner")))
        .select(
            p.LOAN_ID,
            p.DATE,
            coalesce(p.TARGET, "original").alias(p.TARGET),
            "reported_at",
            "original",
        )
    )
    outcomes_table.write(batch_id, upserts)
    return outcomes_table.read()


def with_action(merged: DataFrame) -> DataFrame:
    """Add each loan's merge ``action`` to the output of :func:`merge_reports` and drop its ``original`` outcome."""
    action = (
        when(col("reported_at").isNull(), "untouched")
        .when(col("original").isNull(), "filled")
        .when(col("original") == col(p.TARGET), "confirmed")
        .otherwise("corrected")
    )
    return merged.withColumn("action", action).drop("original")


@removes_stages
def outcome_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge matured outcome reports into the stored loans and return each loan with its merge action.

    Use the same ``output_dir`` for every batch.
    """
    loans = load_distinct_new_loans(spark, data_dir, (p.DATE, p.TARGET))
    return with_action(
        merge_reports(
            Output(spark, output_dir), loans, load(spark, data_dir, "outcome_updates")
        )
    )
