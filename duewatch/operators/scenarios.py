"""Prevalence scenarios: shift all probabilities by a constant log-odds offset, preserving their ranking."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from duewatch.functions.probability import clip_probability, logit, sigmoid
from duewatch.functions.values import as_column

MAX_SHIFT = 12.0
SHIFT_TOLERANCE = 1e-10
_PROBES_PER_SCAN = 32


def shift_log_odds(probability: Column | str, shift: Column) -> Column:
    """Add ``shift`` to a probability's log-odds and clip the result. A zero shift only applies clipping."""
    shifted = sigmoid(logit(probability) + shift)
    return clip_probability(when(shift == 0, as_column(probability)).otherwise(shifted))


def solve_log_odds_shifts(
    counts: DataFrame, targets: Sequence[float | None]
) -> list[float | None]:
    """Solve for the log-odds offset that yields each target mean probability, given ``(value, rows)`` counts.

    The mean increases monotonically with the offset, so each scan narrows every target's bracket to one
    of ``_PROBES_PER_SCAN`` subintervals. Once the mean is linear over a bracket to within the tolerance,
    the offset is interpolated. An unreachable target is clamped to the nearest bound. The result is
    ``None`` for a ``None`` target or an empty input.
    """
    brackets = {
        target: (-MAX_SHIFT, MAX_SHIFT) for target in targets if target is not None
    }
    log_odds_df = counts.select(logit("value").alias("log_odds"), "rows")
    shifts = {}
    while brackets:
        probes = {
            target: [
                low + (high - low) * step / _PROBES_PER_SCAN
                for step in range(_PROBES_PER_SCAN + 1)
            ]
            for target, (low, high) in brackets.items()
        }
        offsets_sql = ", ".join(
            f"{offset!r}D" for offset in set().union(*probes.values())
        )
        probes_df = log_odds_df.withColumn(
            "shift", expr(f"explode(array({offsets_sql}))")
        )
        mean = F.sum(sigmoid(col("log_odds") + col("shift")) * col("rows")) / F.sum(
            "rows"
        )
        means = dict(probes_df.groupBy("shift").agg(mean).collect())
        if not means:
            break
        brackets = {}
        for target, points in probes.items():
            num_below = sum(means[point] < target for point in points)
            if num_below in (0, len(points)):
                shifts[target] = points[-1] if num_below else points[0]
                continue
            low, high = points[num_below - 1], points[num_below]
            if high - low > math.sqrt(8 * SHIFT_TOLERANCE):
                brackets[target] = (low, high)
            else:
                shifts[target] = low + (high - low) * (target - means[low]) / (
                    means[high] - means[low]
                )
    return [shifts.get(target) for target in targets]
