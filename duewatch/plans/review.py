"""End-to-end pipeline that ingests delivered files and flags loans for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from duewatch import portfolio as p
from duewatch.operators.cleaning import rejection_reason
from duewatch.plans.explanation import explain_flagged_loans
from duewatch.plans.inputs import (
    CLEANING,
    DELIVERY_TYPES,
    load_delivery_lines,
    load_deployed_package,
)
from duewatch.plans.preparation import rejected_lines
from duewatch.sources import deliveries
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize, removes_stages

LINEAGE_COLUMNS = ["file_name", "line_no"]


def _write_delivery_report(output: Output, lines: DataFrame, scored_count: int) -> None:
    counts = lines.selectExpr(
        "count(*) AS data_lines",
        "count_if(status != 'ok') AS rejected_lines",
        "count(reason) AS quarantined_lines",
    ).first()
    duplicate_count = (
        counts.data_lines
        - counts.rejected_lines
        - counts.quarantined_lines
        - scored_count
    )
    output.report(
        "delivery_summary",
        **counts.asDict(),
        duplicate_lines=duplicate_count,
        scored_lines=scored_count,
    )


@removes_stages
def deliveries_to_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    package_path: str | None = None,
) -> DataFrame:
    """Clean and score the loans in delivered CSV files, adding the top five reason codes to each flagged loan.

    A loan requires a customer ID and a parseable date but no label, since scoring precedes the outcome. Rows are
    deduplicated after cleaning, keeping the first by file name and line number. Results identify loans by these two
    columns, never by customer. Reads the files in ``landing_dir`` if given, otherwise the ``loan_files`` table.
    """
    output = Output(spark, output_dir)
    package = load_deployed_package(spark, data_dir, package_path)
    quarantine_reason = rejection_reason(
        {
            "missing_customer": isnotnull(p.CUSTOMER),
            "unreadable_date": isnotnull(p.DATE),
        }
    )
    parsed = deliveries.parse_lines(
        load_delivery_lines(spark, data_dir, landing_dir), DELIVERY_TYPES
    )
    lines = materialize(
        parsed.withColumn("reason", when(col("status") == "ok", quarantine_reason))
    )
    well_formed = lines.filter("status = 'ok'")
    lineage = lines.select(p.SOURCE_ROW, *LINEAGE_COLUMNS)
    quarantined = well_formed.filter("reason IS NOT NULL")

    cleaned = CLEANING.clean(
        well_formed.filter("reason IS NULL").select(p.SOURCE_ROW, *p.SOURCE_COLUMNS)
    )
    inputs = cleaned.select(p.SOURCE_ROW, p.DATE, *package.features)
    scored = materialize(package.score(inputs.join(lineage, p.SOURCE_ROW)))
    retained_row_ids = scored.select(p.SOURCE_ROW).union(
        quarantined.select(p.SOURCE_ROW)
    )
    contributions, *_ = output.tables(
        reason_codes=explain_flagged_loans(package, scored, LINEAGE_COLUMNS),
        rejected_lines=rejected_lines(lines),
        quarantined_loans=quarantined.select(
            *LINEAGE_COLUMNS, *p.SOURCE_COLUMNS, "reason"
        ),
        cleaning_audit=CLEANING.audit(well_formed, retained_row_ids).join(
            lineage, p.SOURCE_ROW
        ),
    )
    ranked_features = sort_array(collect_list(struct("importance_rank", "feature")))[
        "feature"
    ]
    reasons = contributions.groupBy(*LINEAGE_COLUMNS).agg(
        array_join(ranked_features, ",").alias("reasons")
    )
    loans = scored.join(reasons, LINEAGE_COLUMNS, "left").select(
        *LINEAGE_COLUMNS,
        p.DATE,
        sum(isnull(name).cast("int") for name in package.features).alias(
            "missing_features"
        ),
        "raw_score",
        col("score").alias("calibrated_score"),
        (col("score") >= p.OPERATING_THRESHOLD).alias("flagged"),
        "reasons",
        lit(package.artifact_version).alias("artifact_version"),
    )
    table = output.table("scored_loans", loans)
    _write_delivery_report(output, lines, table.count())
    return table
