"""Data preparation jobs, from CSV ingestion to the model-ready table."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from duewatch import portfolio as p
from duewatch.concurrency import run_concurrently
from duewatch.operators.history import with_prior_rows
from duewatch.operators.small import collect_bounded, unpivot_items, table_from_rows
from duewatch.plans.inputs import (
    CLEANING,
    DELIVERY_TYPES,
    load_cleaned_loans,
    load_delivery_lines,
    load_raw_loans,
    with_quarantine_reason,
    select_quarantined_loans,
    select_valid_loans,
)
from duewatch.sources import deliveries
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize, removes_stages


def new_run_id() -> str:
    return uuid.uuid4().hex


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status != 'ok'").selectExpr(
        "file_name", "line_no", "status AS reason", "line"
    )


@removes_stages
def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Parse delivered CSV lines into typed columns with lineage, and record malformed lines in a separate table.

    Reads the files in ``landing_dir`` if given, otherwise the file contents in the ``loan_files`` table.
    """
    output = Output(spark, output_dir)
    lines = load_delivery_lines(spark, data_dir, landing_dir)
    parsed = output.table(
        "delivered_loans", deliveries.parse_lines(lines, DELIVERY_TYPES)
    )
    output.table("rejected_lines", rejected_lines(parsed))
    return parsed.drop("line")


def write_cleaning_audit(
    output: Output, raw: DataFrame, cleaned: DataFrame, run_id: str
) -> DataFrame:
    run_metadata = {"run_id": lit(run_id), "run_timestamp_utc": lit(datetime.now(UTC))}
    return output.table(
        "cleaning_audit", CLEANING.audit(raw, cleaned).withColumns(run_metadata)
    ).drop(*run_metadata)


def write_items_report(
    output: Output, name: str, items: DataFrame, **context: str
) -> DataFrame:
    """Write ``(item, value)`` rows as a JSON report in which 'a:b' is nested as ``b`` under ``a``."""
    rows, nested = collect_bounded(items), {}
    for item, value in rows:
        section, _, key = item.rpartition(":")
        (nested.setdefault(section, {}) if section else nested)[key] = value
    output.report(name, **context, **nested)
    return table_from_rows(output.spark, rows, items.schema)


def write_cleaning_reports(
    output: Output, raw: DataFrame, cleaned: DataFrame, run_id: str
) -> None:
    run_concurrently(
        output.spark,
        lambda: write_cleaning_audit(output, raw, cleaned, run_id),
        lambda: write_items_report(
            output, "cleaning_summary", CLEANING.summary(raw, cleaned), run_id=run_id
        ),
    )


@removes_stages
def clean_interim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set invalid values to null, drop exact duplicates, and write the result with its audit and summary."""
    raw = load_raw_loans(spark, data_dir)
    output = Output(spark, output_dir)
    interim = output.table("interim", CLEANING.clean(raw))
    write_cleaning_reports(output, raw, interim, new_run_id())
    return interim


@removes_stages
def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace each nulled value and dropped duplicate to its source row, omitting customer identifiers."""
    raw = load_raw_loans(spark, data_dir)
    return write_cleaning_audit(
        Output(spark, output_dir), raw, CLEANING.clean(raw), new_run_id()
    )


@removes_stages
def cleaning_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the changes made by each cleaning rule and the row counts before and after cleaning."""
    raw = load_raw_loans(spark, data_dir)
    return write_items_report(
        Output(spark, output_dir),
        "cleaning_summary",
        CLEANING.summary(raw, CLEANING.clean(raw)),
    )


def build_model_ready(loans: DataFrame) -> DataFrame:
    """Select valid loans with reliable labels, add history features, and drop the customer and label columns.

    Expects the output of ``with_quarantine_reason``. ``row_id`` is a hash of the source row number, so it identifies
    a loan without linking loans of the same customer.
    """
    loans = select_valid_loans(loans).filter(p.LABELLED.contains(p.DATE))
    return (
        with_prior_rows(loans, p.CUSTOMER, p.DATE, p.SOURCE_ROW)
        .withColumns(
            {
                p.PRIOR_LOANS: col("prior_rows"),
                p.IS_REPEAT: (col("prior_rows") > 0).cast("int"),
            }
        )
        .select(xxhash64(p.SOURCE_ROW).alias(p.ROW_ID), *p.MODEL_READY_COLUMNS)
    )


@removes_stages
def model_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table, with history features based only on each customer's loans from earlier dates."""
    loans = materialize(with_quarantine_reason(load_cleaned_loans(spark, data_dir)))
    table, _ = Output(spark, output_dir).tables(
        model_ready=build_model_ready(loans), quarantine=select_quarantined_loans(loans)
    )
    return table.drop(p.ROW_ID)


@removes_stages
def dataset_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile cleaned and model-ready row counts, and report the target distribution and null counts."""
    required_columns = (
        p.SOURCE_ROW,
        p.CUSTOMER,
        p.LABEL,
        p.AREA,
        *p.SOURCE_PREDICTORS,
        "day",
        "reason",
    )
    loans = materialize(
        with_quarantine_reason(load_cleaned_loans(spark, data_dir)).select(
            *required_columns
        )
    )
    is_usable = isnull("reason")
    late_label = when(is_usable & p.LATE.contains("day"), col(p.LABEL))
    grouped_loans = loans.groupBy(
        p.AREA, is_usable.alias("is_usable"), late_label.alias("late_label")
    )
    input_metrics = {
        "input_rows": expr("coalesce(sum(count), 0)"),
        "unusable_rows": expr("coalesce(sum(count) FILTER (WHERE NOT is_usable), 0)"),
        "post_cutoff_rows": expr(
            "coalesce(sum(count) FILTER (WHERE late_label IS NOT NULL), 0)"
        ),
        "post_cutoff_label_values": count_distinct("late_label"),
        "pcircle_values": count_distinct(p.AREA),
    }
    output_metrics = {
        "output_rows": count("*"),
        "delinquent_count": count_if(col(p.TARGET) == 1),
        "delinquent_rate": avg(p.TARGET),
        "repeat_customer_count": count_if(col(p.IS_REPEAT) == 1),
        **{f"missing:{name}": count_if(isnull(name)) for name in p.PREDICTORS},
    }
    items = unpivot_items(grouped_loans.count(), input_metrics, "amount", "double")
    items = items.union(
        unpivot_items(build_model_ready(loans), output_metrics, "amount", "double")
    )
    return write_items_report(Output(spark, output_dir), "dataset_summary", items)
