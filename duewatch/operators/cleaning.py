"""Rule-based cleaning with a cell-level audit trail, and quarantine of invalid rows."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    rint,
    struct,
    when,
)

from duewatch.functions.values import null_as_false, is_fractional, number
from duewatch.operators.small import unpivot_items


@dataclass(frozen=True)
class CellRule:
    """A validation rule that sets values in ``fields`` to null when ``is_invalid`` is true."""

    name: str
    fields: tuple[str, ...]
    is_invalid: Callable[[Column], Column]


def negative_durations(fields: tuple[str, ...]) -> CellRule:
    return CellRule("negative_duration", fields, lambda value: value < 0)


def contaminated_values(fields: tuple[str, ...], threshold: float) -> CellRule:
    return CellRule(
        "separated_contamination_regime", fields, lambda value: value >= threshold
    )


def fractional_counts(fields: tuple[str, ...]) -> CellRule:
    return CellRule("fractional_count", fields, is_fractional)


def drop_exact_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on all columns except ``id_col``, keeping the row with the lowest ID.

    Partial aggregation collapses duplicates before the shuffle, however many there are.
    """
    dedup_cols = [name for name in df.columns if name != id_col]
    return df.groupBy(*dedup_cols).agg(F.min(id_col).alias(id_col)).select(*df.columns)


@dataclass(frozen=True)
class Cleaning:
    """Set invalid cells to null, then drop exact duplicates. No values are imputed or inferred.

    ``measures`` are the numeric columns, in which NaN is treated as null. ``whole_numbers`` is the
    subset cast to integers after the rules are applied.
    """

    row_id: str
    measures: tuple[str, ...]
    rules: tuple[CellRule, ...]
    whole_numbers: tuple[str, ...] = ()

    def _checks(self) -> Iterator[tuple[str, str, Column]]:
        for rule in self.rules:
            for field in rule.fields:
                yield field, rule.name, rule.is_invalid(number(field))

    def blank_cells(self, raw_df: DataFrame) -> DataFrame:
        columns = {name: number(name) for name in self.measures}
        for field, _, is_invalid in self._checks():
            columns[field] = when(~is_invalid, columns[field])
        for field in self.whole_numbers:
            columns[field] = rint(columns[field]).try_cast("long")
        return raw_df.withColumns(columns)

    def blanked_cell_count(self) -> Column:
        """Count the cells in a raw row that the rules set to null."""
        return sum(
            null_as_false(is_invalid).cast("long")
            for _, _, is_invalid in self._checks()
        )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        return drop_exact_duplicates(self.blank_cells(raw_df), self.row_id)

    def audit(self, raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
        """Return one audit row per nulled cell (including those in dropped rows) and one per dropped duplicate."""
        violations = [
            when(
                is_invalid,
                struct(
                    lit(field).alias("field"),
                    number(field).alias("original_value"),
                    lit(rule).alias("rule_triggered"),
                    lit("set_to_missing").alias("treatment_applied"),
                ),
            )
            for field, rule, is_invalid in self._checks()
        ]
        violations_df = raw_df.select(self.row_id, inline(array(*violations))).filter(
            col("field").isNotNull()
        )
        duplicates_df = raw_df.join(
            cleaned_df.select(self.row_id), self.row_id, "left_anti"
        ).select(
            self.row_id,
            lit("__row__").alias("field"),
            lit("exact_duplicate").alias("rule_triggered"),
            lit("remove_duplicate_copy").alias("treatment_applied"),
        )
        return violations_df.unionByName(duplicates_df, allowMissingColumns=True)

    def summary(self, raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
        """Return ``(item, total)`` counts: violations per ``field:rule`` (even if zero) and input/output/removed rows."""
        checks = {
            f"{field}:{rule}": is_invalid for field, rule, is_invalid in self._checks()
        }
        totals_df = raw_df.agg(
            count("*").alias("input_rows"),
            *[count_if(is_invalid).alias(item) for item, is_invalid in checks.items()],
        ).withColumn("output_rows", lit(cleaned_df.count()))
        items = {
            **{item: col(item) for item in checks},
            "changed_cells": sum(col(item) for item in checks),
            "exact_duplicate:removed": col("input_rows") - col("output_rows"),
            "input_rows": col("input_rows"),
            "output_rows": col("output_rows"),
        }
        return unpivot_items(totals_df, items, "total", "long")


def rejection_reason(checks: Mapping[str, Column]) -> Column:
    """Return a row's quarantine reason: the key of the first failed check, or null if all pass."""
    return coalesce(
        *[when(~null_as_false(is_valid), reason) for reason, is_valid in checks.items()]
    )
