"""Chronological splits that prevent temporal leakage, and reproducible sampling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from duewatch.errors import InputRefused
from duewatch.functions.dates import Period, period_name
from duewatch.functions.probability import seeded_uniform
from duewatch.operators.distribution import exact_fraction
from duewatch.operators.ordering import with_row_numbers
from duewatch.operators.small import collect_bounded


@dataclass(frozen=True)
class Split:
    """The periods on which a model is trained, optionally calibrated, and then evaluated."""

    name: str
    train: Period
    calibrate: Period | None
    evaluate: Period

    @classmethod
    def expanding(cls, fold: Period) -> "Split":
        """Create an expanding-window split that trains on all data before the fold."""
        return cls(
            fold.name, fold.everything_before("train"), None, fold.renamed("evaluate")
        )

    @classmethod
    def calibrated(cls, fold: Period, days: int) -> "Split":
        """Create a split that calibrates on the ``days`` before the fold and trains on all earlier data."""
        calibrate = fold.days_before(days, "calibrate")
        return cls(
            fold.name,
            calibrate.everything_before("train"),
            calibrate,
            fold.renamed("evaluate"),
        )

    @property
    def after_training(self) -> Period:
        """The scoring period, covering calibration (if any) and evaluation."""
        return Period(
            self.name, (self.calibrate or self.evaluate).start, self.evaluate.end
        )

    @property
    def roles(self) -> tuple[Period, ...]:
        return tuple(
            period for period in (self.train, self.calibrate, self.evaluate) if period
        )


def in_any_period(date_col: str, periods: Sequence[Period]) -> Column:
    """Build a date filter for ``periods`` that supports predicate pushdown and partition pruning."""
    return reduce(or_, [period.contains(date_col) for period in periods])


def tag_periods(
    df: DataFrame, date_col: str, periods: Sequence[Period], output_col: str = "period"
) -> DataFrame:
    """Filter to the given disjoint periods and label each row with its period name."""
    return df.filter(in_any_period(date_col, periods)).withColumn(
        output_col, period_name(date_col, periods)
    )


def explode_periods(
    df: DataFrame, date_col: str, periods: Sequence[Period], index_col: str = "part"
) -> DataFrame:
    """Emit each row once per period that contains it, with that period's index in ``index_col``."""
    indices = [
        when(period.contains(date_col), index) for index, period in enumerate(periods)
    ]
    exploded_df = df.filter(in_any_period(date_col, periods)).withColumn(
        index_col, explode(array(*indices))
    )
    return exploded_df.filter(col(index_col).isNotNull())


def _collect_daily_counts(df: DataFrame, date_col: str) -> list[tuple[date, int]]:
    return sorted(
        map(
            tuple,
            collect_bounded(
                df.filter(col(date_col).isNotNull()).groupBy(date_col).count()
            ),
        )
    )


def _locate_row(
    daily_counts: Sequence[tuple[date, int]], position: int
) -> tuple[date | None, int]:
    """Map a 1-based row position in date order to its date and its position within that date."""
    for day, count in daily_counts:
        if position <= count:
            return day, position
        position -= count
    return None, 0


def find_cutoff_date(df: DataFrame, date_col: str, fraction: float) -> date | None:
    """Return the date by which ``fraction`` of the rows have occurred, using daily counts to avoid a full sort."""
    if not 0.5 <= fraction < 1:
        raise InputRefused(
            f"The earlier fraction must be at least 0.5 and below 1, not {fraction}"
        )
    counts = _collect_daily_counts(df, date_col)
    total = sum(count for _, count in counts)
    return _locate_row(counts, max(1, math.floor(total * exact_fraction(fraction))))[0]


def assign_retraining_roles(
    base_df: DataFrame,
    new_df: DataFrame,
    date_col: str,
    row_id: str,
    validation_fraction: float,
    calibration_dates: int,
) -> DataFrame:
    """Union the base and new rows, adding ``origin`` and ``role``.

    The latest ``validation_fraction`` of the new rows, by date and ID, form the validation set. Of the
    remaining rows, those on the last ``calibration_dates`` distinct dates form the calibration set, and
    earlier rows form the training set. Only rows on the cutoff date need to be sorted.
    """
    new_counts = _collect_daily_counts(new_df, date_col)
    num_update_rows = math.floor(
        sum(count for _, count in new_counts)
        * (1 - exact_fraction(validation_fraction))
    )
    fit_dates = {day for day, _ in _collect_daily_counts(base_df, date_col)}

    is_validation = col("origin") == "new"
    if num_update_rows:
        cutoff, position = _locate_row(new_counts, num_update_rows)
        numbered_df = with_row_numbers(
            new_df.filter(col(date_col) == cutoff).select(row_id), [], [row_id]
        )
        last_id = numbered_df.filter(col("row_number") == position).first()[row_id]
        is_validation &= (col(date_col) > cutoff) | (
            (col(date_col) == cutoff) & (col(row_id) > last_id)
        )
        fit_dates |= {day for day, _ in new_counts if day <= cutoff}

    is_calibration = col(date_col).isin(sorted(fit_dates)[-calibration_dates:])
    combined_df = base_df.withColumn("origin", lit("base")).unionByName(
        new_df.withColumn("origin", lit("new"))
    )
    return combined_df.withColumn(
        "role",
        when(is_validation, "validation")
        .when(is_calibration, "calibration")
        .otherwise("train"),
    )


def seeded_sample(df: DataFrame, row_id: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``min(size, row count)`` rows uniformly without replacement, independent of file layout.

    Selects the rows with the smallest seeded random draws. Only draws below a threshold are sorted, so
    the final merge processes about ``size`` rows in total rather than ``size`` per partition. The
    threshold is doubled until enough rows qualify.
    """
    if size < 0:
        raise InputRefused(f"A sample cannot have {size} rows")
    draw = seeded_uniform(seed, row_id)
    threshold = (size + 4 * math.sqrt(size) + 1) / max(df.count(), 1)
    while threshold < 1 and df.filter(draw < threshold).count() < size:
        threshold *= 2
    return df.filter(draw < threshold).orderBy(draw, row_id).limit(size)
