"""Detect gaps in a measure's distribution that indicate a separate cluster of invalid values."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, explode, expr, lit, struct

from duewatch.functions.values import double_sql, quoted
from duewatch.operators.distribution import unpivot_features, value_counts
from duewatch.operators.joins import salted_join
from duewatch.operators.ordering import with_previous
from duewatch.sources.storage import materialize

_IS_FINITE_SQL = "abs({0}) < double('inf')"
_MASK_BITS = 63


def find_widest_gaps(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find the widest gap between adjacent finite values of each ``field``.

    Returns the gap's bounds, the number of finite values and the number above the gap. Ties resolve to the lowest
    gap. Fields without finite values are omitted. With a single distinct value, only ``value_count`` is not null.
    """
    values_df = (
        unpivot_features(df, fields)
        .filter(_IS_FINITE_SQL.format("value"))
        .withColumnRenamed("feature", "field")
    )
    counts_df = materialize(value_counts(values_df, ["field"]))
    gap_sql = "if(previous IS NULL, NULL, struct(previous - value, previous AS gap_low, value AS gap_high))"
    gaps_df = (
        with_previous(counts_df, ["field"], ["value"], "value")
        .groupBy("field")
        .agg(expr(f"min({gap_sql}) AS gap"))
    )
    return (
        counts_df.join(materialize(gaps_df), "field")
        .groupBy("field", "gap.gap_low", "gap.gap_high")
        .agg(
            expr("sum(rows) AS value_count"),
            expr("sum(rows * int(value >= gap.gap_high)) AS above_count"),
        )
    )


def _build_side_masks(thresholds: Mapping[str, float]) -> dict[str, str]:
    """Build SQL for the bitmasks ``below_<n>`` and ``above_<n>``.

    A field's bit is set if its value is finite and on that side of its threshold. Equality counts as above.
    """
    masks = {}
    for mask_index, fields in enumerate(batched(thresholds, _MASK_BITS)):
        values_sql = ", ".join(f"double({quoted(field)})" for field in reversed(fields))
        thresholds_sql = ", ".join(
            double_sql(thresholds[field]) for field in reversed(fields)
        )
        for side, operator in (("below", "<"), ("above", ">=")):
            bits_sql = f"zip_with(array({values_sql}), array({thresholds_sql}), (x, y) -> {_IS_FINITE_SQL.format('x')} AND x {operator} y)"
            masks[f"{side}_{mask_index}"] = (
                f"aggregate({bits_sql}, 0L, (mask, is_set) -> 2 * mask + if(is_set, 1, 0))"
            )
    return masks


def count_level_crossings(
    df: DataFrame,
    thresholds: Mapping[str, float],
    entity_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Count transitions between each entity's consecutive finite values, and threshold crossings, per ``field``.

    ``order_cols`` must uniquely identify a row. Rows and entities are encoded as two bits per field, and only
    histories with values on both sides of a threshold are sorted.
    """
    masks = _build_side_masks(thresholds)
    field_index = explode(lit(list(range(len(thresholds))))).alias("pos")
    row_masks_df = materialize(
        df.selectExpr(
            entity_col,
            *order_cols,
            *[f"{sql} AS {name}" for name, sql in masks.items()],
        )
    )
    entity_masks_df = materialize(
        row_masks_df.groupBy(entity_col).agg(
            *[bit_or(name).alias(f"ever_{name}") for name in masks]
        )
    )
    mask_indices = range(len(masks) // 2)

    def build_bit_test_sql(mask_template: str) -> str:
        when_clauses = " ".join(
            f"WHEN {mask_index} THEN {mask_template.format(mask_index)}"
            for mask_index in mask_indices
        )
        return f"getbit(CASE pos DIV {_MASK_BITS} {when_clauses} END, pos % {_MASK_BITS}) = 1"

    # An entity with n values has n - 1 transitions, so subtract one per entity.
    signed_df = row_masks_df.selectExpr(*masks, "1 AS sign").union(
        entity_masks_df.drop(entity_col).withColumn("sign", lit(-1))
    )
    transitions_df = (
        signed_df.groupBy(*masks)
        .agg(F.sum("sign").alias("steps"))
        .select("*", field_index)
        .groupBy("pos")
        .agg(
            expr(
                f"sum(if({build_bit_test_sql('below_{0} | above_{0}')}, steps, 0)) AS step_count"
            )
        )
    )
    both_sides_template = "(ever_below_{0} & ever_above_{0})"
    crossing_entities_df = entity_masks_df.filter(
        " OR ".join(
            f"{both_sides_template.format(mask_index)} != 0"
            for mask_index in mask_indices
        )
    )
    sides_df = materialize(
        salted_join(row_masks_df, crossing_entities_df, entity_col, struct(*order_cols))
        .select("*", field_index)
        .filter(build_bit_test_sql(both_sides_template + " & (below_{0} | above_{0})"))
        .selectExpr(
            entity_col, *order_cols, "pos", f"{build_bit_test_sql('above_{0}')} AS side"
        )
    )
    crossings_df = with_previous(
        sides_df, [entity_col, "pos"], order_cols, "side"
    ).filter("side != previous")
    counts_df = transitions_df.join(
        crossings_df.groupBy("pos").agg(count("*").alias("jump_count")), "pos", "left"
    ).fillna(0)
    return counts_df.select(
        lit(list(thresholds))[col("pos")].alias("field"), "step_count", "jump_count"
    )
