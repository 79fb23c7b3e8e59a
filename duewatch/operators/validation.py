"""Data quality rules. All rules in a suite are evaluated in a single scan."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duewatch.functions.values import INTEGER_TOLERANCE, number, quoted
from duewatch.operators.small import table_from_rows

WHOLE_TABLE = "*"
REPORT_SCHEMA = (
    "rule string, field string, checked long, violations long, success boolean"
)


@dataclass(frozen=True)
class Rule:
    """A named check; ``checked`` and ``violations`` are SQL aggregates over the table."""

    name: str
    field: str
    checked: str
    violations: str


@dataclass(frozen=True)
class ValidationResult:
    """The result of a validation suite: one report row per rule, and the number of failed rules."""

    report: DataFrame
    row_count: int
    failed_rules: int

    @property
    def success(self) -> bool:
        return self.failed_rules == 0


def _sql_literal(value: float | date | str) -> str:
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def table_rule(name: str, is_violation: bool | str) -> Rule:
    return Rule(name, WHOLE_TABLE, "count(*)", f"if({is_violation}, 1L, 0L)")


def row_rule(name: str, field: str, is_violation: str) -> Rule:
    """Create a rule that checks every row."""
    return Rule(name, field, "count(*)", f"count_if({is_violation})")


def value_rule(name: str, field: str, is_violation: str) -> Rule:
    """Create a rule that skips missing values."""
    return Rule(name, field, f"count({quoted(field)})", f"count_if({is_violation})")


def columns_match(actual: Sequence[str], expected: Sequence[str]) -> Rule:
    return table_rule("columns", list(actual) != list(expected))


def columns_absent(actual: Sequence[str], forbidden: Iterable[str]) -> Rule:
    return table_rule("forbidden_columns", any(name in actual for name in forbidden))


def row_count(minimum: int, maximum: int | None = None) -> Rule:
    max_clause = "" if maximum is None else f" OR count(*) > {maximum}"
    return table_rule("row_count", f"count(*) < {minimum}{max_clause}")


def not_null(field: str) -> Rule:
    return row_rule("not_null", field, f"{quoted(field)} IS NULL")


def in_set(field: str, allowed: Iterable[float | str]) -> Rule:
    return value_rule(
        "in_set",
        field,
        f"{quoted(field)} NOT IN ({', '.join(map(_sql_literal, allowed))})",
    )


def between(
    field: str,
    lower: float | date | None = None,
    upper: float | date | None = None,
    name: str = "between",
) -> Rule:
    """Require values to lie within inclusive bounds; ``None`` leaves that side unbounded."""
    bounds = (("<", lower), (">", upper))
    out_of_range = [
        f"{quoted(field)} {op} {_sql_literal(bound)}"
        for op, bound in bounds
        if bound is not None
    ]
    return value_rule(name, field, " OR ".join(out_of_range) or "false")


def non_negative(field: str) -> Rule:
    return between(field, lower=0, name="non_negative")


def integer(field: str) -> Rule:
    """Require every value to be a non-null, exact integer."""
    return row_rule("integer", field, f"NOT ({quoted(field)} % 1 <=> 0)")


def is_integral(field: str, required: bool = False) -> Rule:
    """Require values to be within ``INTEGER_TOLERANCE`` of their floor. If ``required``, missing values also fail."""
    remainder = f"{quoted(field)} % 1"
    has_fraction = (
        f"if({remainder} < 0, {remainder} + 1, {remainder}) > {INTEGER_TOLERANCE}"
    )
    if required:
        return row_rule("integral", field, f"coalesce({has_fraction}, true)")
    return value_rule("integral", field, has_fraction)


def flag_matches_count(flag_col: str, count_col: str) -> Rule:
    """Require ``flag_col`` to be 1 where ``count_col`` is positive and 0 otherwise. Missing values are violations."""
    return row_rule(
        "consistent",
        flag_col,
        f"coalesce({quoted(flag_col)} != int({quoted(count_col)} > 0), true)",
    )


def validate(df: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Evaluate all rules, treating NaN values and missing columns as null."""
    float_cols = {
        name: number(name) for name, dtype in df.dtypes if dtype in ("double", "float")
    }
    missing_cols = {rule.field for rule in rules} - {WHOLE_TABLE, *df.columns}
    normalized_df = df.withColumns(
        float_cols | {name: lit(None) for name in missing_cols}
    )
    counts_sql = ", ".join(
        f"array({rule.checked}, {rule.violations})" for rule in rules
    )
    num_rows, results = normalized_df.selectExpr(
        "count(*)", f"array({counts_sql})"
    ).first()

    report = [
        (rule.name, rule.field, checked, violations, violations == 0)
        for rule, (checked, violations) in zip(rules, results, strict=True)
    ]
    num_failed = sum(violations > 0 for _, violations in results)
    return ValidationResult(
        table_from_rows(df.sparkSession, report, REPORT_SCHEMA), num_rows, num_failed
    )
