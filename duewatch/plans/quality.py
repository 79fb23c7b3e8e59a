"""Data quality suites for the raw, cleaned and model-ready loans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from duewatch import portfolio as p
from duewatch.errors import GateFailed
from duewatch.functions.dates import parse_date
from duewatch.operators import validation as rule
from duewatch.operators.gaps import count_level_crossings, find_widest_gaps
from duewatch.operators.small import collect_records, table_from_records
from duewatch.operators.validation import ValidationResult, Rule, validate
from duewatch.plans.inputs import load_cleaned_loans, load_raw_loans, with_parsed_date
from duewatch.sources.reports import Output
from duewatch.sources.storage import removes_stages
from duewatch.sources.tables import load

NON_NEGATIVE_COLUMNS = (*p.DURATIONS, *p.COUNTS, *p.AMOUNTS)
_GAP_COLUMNS = """
    field string, value_count long, gap_low double, gap_high double, above_count long, step_count long, jump_count long
"""


def _check_source_table(
    loans: DataFrame, minimum_rows: int, count_rules: list[Rule]
) -> ValidationResult:
    rules = [
        rule.columns_match(p.without(loans.columns, p.SOURCE_ROW), p.SOURCE_COLUMNS),
        rule.row_count(minimum_rows),
        *map(rule.not_null, (p.CUSTOMER, p.DATE, p.LABEL)),
        rule.in_set(p.LABEL, (0, 1)),
        *map(rule.non_negative, NON_NEGATIVE_COLUMNS),
        *count_rules,
    ]
    parsed_loans = (
        loans.withColumn(p.DATE, parse_date(p.DATE))
        if p.DATE in loans.columns
        else loans
    )
    return validate(parsed_loans, rules)


def check_raw(raw: DataFrame, minimum_rows: int = p.MINIMUM_ROWS) -> ValidationResult:
    """Run diagnostic checks on raw loans, expecting count columns to hold non-null integers."""
    return _check_source_table(
        raw, minimum_rows, [*map(rule.not_null, p.COUNTS), *map(rule.integer, p.COUNTS)]
    )


def check_interim(
    cleaned: DataFrame, minimum_rows: int = p.MINIMUM_ROWS
) -> ValidationResult:
    """Run the first quality gate: counts may be null after cleaning, but must otherwise be whole numbers."""
    return _check_source_table(
        cleaned, minimum_rows, [rule.is_integral(name) for name in p.COUNTS]
    )


def check_model_ready(
    loans: DataFrame, minimum_rows: int = p.MINIMUM_ROWS
) -> ValidationResult:
    """Run the second quality gate: no customer ID, no dates past the label cutoff, and consistent history features."""
    rules = [
        rule.columns_match(p.without(loans.columns, p.ROW_ID), p.MODEL_READY_COLUMNS),
        rule.row_count(minimum_rows),
        rule.columns_absent(loans.columns, (p.CUSTOMER, p.LABEL)),
        *map(rule.not_null, (p.DATE, p.TARGET, *p.HISTORY_PREDICTORS)),
        rule.is_integral(p.PRIOR_LOANS, required=True),
        rule.flag_matches_count(p.IS_REPEAT, p.PRIOR_LOANS),
        rule.between(p.DATE, upper=p.LABELLED.end, name="max_date"),
        *[rule.in_set(name, (0, 1)) for name in (p.TARGET, p.IS_REPEAT)],
        *[
            rule.non_negative(name)
            for name in p.PREDICTORS
            if name in (*NON_NEGATIVE_COLUMNS, p.PRIOR_LOANS)
        ],
    ]
    return validate(loans, rules)


def write_validation_report(
    output: Output, suite: str, result: ValidationResult, enforce: bool = False
) -> DataFrame:
    """Write a suite's JSON report, then raise ``GateFailed`` if ``enforce`` is set and any rule failed."""
    output.report(
        suite,
        success=result.success,
        row_count=result.row_count,
        failed_rules=result.failed_rules,
        rules=result.report,
    )
    if enforce and not result.success:
        raise GateFailed(suite, result.report)
    return result.report


def raw_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report per-rule validation results for the raw extract. Failed rules never block the pipeline."""
    return write_validation_report(
        Output(spark, output_dir),
        "raw_validation",
        check_raw(load(spark, data_dir, "loans_raw")),
    )


def interim_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Validate cleaned loans before feature engineering, raising on failure if ``enforce`` is set."""
    result = check_interim(load_cleaned_loans(spark, data_dir))
    return write_validation_report(
        Output(spark, output_dir), "interim_validation", result, enforce
    )


def processed_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Validate the model-ready table before training, raising on failure if ``enforce`` is set."""
    result = check_model_ready(load(spark, data_dir, "loan_features"))
    return write_validation_report(
        Output(spark, output_dir), "processed_validation", result, enforce
    )


def _violation_struct(
    is_violation: Column, field: str, rule_name: str, expected: Column
) -> Column:
    return when(
        is_violation,
        struct(
            lit(field).alias("field"),
            lit(rule_name).alias("rule"),
            col(field).cast("double").alias("observed"),
            expected.cast("double").alias("expected"),
        ),
    )


def _check_window_order(measure: str) -> Column:
    value_90d = col(f"{measure}90")
    return _violation_struct(
        col(f"{measure}30") > value_90d, f"{measure}30", "window_order", value_90d
    )


def _check_max_loan(days: int) -> Column:
    """Check the maximum loan amount against the count and total, which determine it as only two loan sizes exist."""
    count, total, max_amount = (
        col(f"{name}_loans{days}").cast("double") for name in ("cnt", "amnt", "maxamnt")
    )
    expected = (
        when((count == 0) & (total == 0), 0)
        .when((count > 0) & (total == p.SMALL_LOAN * count), p.SMALL_LOAN)
        .when(
            (count > 0) & total.between(p.SMALL_LOAN * count, p.LARGE_LOAN * count),
            p.LARGE_LOAN,
        )
    )
    all_non_null = count.isNotNull() & total.isNotNull() & max_amount.isNotNull()
    return _violation_struct(
        all_non_null & ~max_amount.eqNullSafe(expected),
        f"maxamnt_loans{days}",
        "max_loan",
        expected,
    )


def window_consistency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report cleaned loans with inconsistent lookback window aggregates.

    Values are not corrected, because the data does not indicate which of the conflicting values is wrong.
    """
    checks = array(
        *map(_check_window_order, p.WINDOWED_MEASURES),
        _check_max_loan(30),
        _check_max_loan(90),
    )
    violations = (
        load_cleaned_loans(spark, data_dir)
        .select(p.SOURCE_ROW, inline(checks))
        .dropna(subset=["field"])
    )
    return Output(spark, output_dir).table("window_consistency", violations)


@removes_stages
def contamination_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the widest gap in each measure's values and count crossings of it, to help choose cleaning thresholds.

    Valid values rarely cross the gap between a customer's consecutive loans, while a corrupted value causes two
    crossings. Uses all raw rows, ignoring missing and infinite values. A constant measure has no gap.
    """
    raw = load_raw_loans(spark, data_dir)
    field_stats = {
        name: {"field": name, "value_count": 0, "step_count": 0, "gap_high": None}
        for name in p.MEASURES
    }
    for gap in collect_records(find_widest_gaps(raw, p.MEASURES)):
        field_stats[gap["field"]] |= gap
    thresholds = {name: stats["gap_high"] or 0.0 for name, stats in field_stats.items()}
    histories = with_parsed_date(raw).dropna(subset=[p.CUSTOMER, p.DATE])
    for crossings in collect_records(
        count_level_crossings(histories, thresholds, p.CUSTOMER, [p.DATE, p.SOURCE_ROW])
    ):
        field_stats[crossings["field"]] |= crossings
    for stats in field_stats.values():
        stats["jump_count"] = (
            None if stats["gap_high"] is None else stats.get("jump_count", 0)
        )
    return Output(spark, output_dir).table(
        "contamination_scan",
        table_from_records(spark, field_stats.values(), _GAP_COLUMNS),
    )
