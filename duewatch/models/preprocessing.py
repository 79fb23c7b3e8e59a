"""Preprocessing statistics computed before model fitting: imputation values, scaling, bin edges and class weights.

Training rows have a unique ``row_id``, a ``day``, an ``outcome`` of 0 or 1 and the feature columns.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit

from duewatch.functions.dates import Period
from duewatch.functions.values import double_sql, filled_sql
from duewatch.operators.distribution import (
    cumulative_distribution,
    landmarks,
    unpivot_features,
    median,
    value_counts,
)
from duewatch.operators.small import collect_bounded
from duewatch.operators.splits import explode_periods

MAX_BINS = 255


@dataclass(frozen=True)
class FeatureStats:
    """A feature's exact median, plus its mean and population standard deviation after median imputation.

    ``landmarks`` summarises the distribution as (value, count, cumulative count) rows. It holds every value of a
    low-cardinality feature, and otherwise quantiles taken over both rows and distinct values.
    """

    fill_value: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0
    landmarks: np.ndarray = field(default_factory=lambda: np.zeros((0, 3)))

    def _ranges(self, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the upper bounds and row counts of the non-empty intervals at and between ``landmarks``.

        ``rows`` is the total row count, including imputed values.
        """
        values, counts, cum_counts = self.landmarks.T
        edges = np.concatenate(
            [np.nextafter(values, -np.inf), values, [self.fill_value]]
        )
        sizes = np.concatenate(
            [
                np.diff(cum_counts, prepend=0) - counts,
                counts,
                [rows - cum_counts.max(initial=0)],
            ]
        )
        edges, edge_indices = np.unique(edges[sizes > 0], return_inverse=True)
        return edges, np.bincount(edge_indices, sizes[sizes > 0])

    def split_points(self, rows: int, bins: int) -> np.ndarray:
        """Return the upper edge of every bin except the last.

        Each distinct value gets its own bin if there are enough bins. Otherwise, values frequent enough to fill two
        bins get a dedicated bin, and the rest are split across the remaining bins by equal frequency.
        """
        edges, sizes = self._ranges(rows)
        if len(edges) <= bins:
            return edges[:-1]
        is_frequent = sizes >= 2 * rows / bins
        is_frequent_edge = (is_frequent | np.roll(is_frequent, -1))[:-1]
        cum_counts = np.cumsum(sizes * ~is_frequent)
        is_quantile_edge = (
            np.diff(
                cum_counts * (bins - is_frequent_edge.sum()) // cum_counts[-1],
                prepend=0,
            )[:-1]
            > 0
        )
        return edges[:-1][is_frequent_edge | is_quantile_edge]


@dataclass(frozen=True)
class TrainingSet:
    """Class counts and feature statistics for one training period."""

    period: Period
    negatives: int
    positives: int
    facts: dict[str, FeatureStats]

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.facts)

    @property
    def fill_values(self) -> dict[str, float]:
        return {name: stats.fill_value for name, stats in self.facts.items()}

    @property
    def row_count(self) -> int:
        return self.negatives + self.positives

    @property
    def smaller_class(self) -> int:
        return min(self.negatives, self.positives)

    @property
    def balanced_weights(self) -> tuple[float, float]:
        """Class weights for outcomes 0 and 1 that give each class half of the total weight."""
        return tuple(
            self.row_count / (2 * max(count, 1))
            for count in (self.negatives, self.positives)
        )

    def thresholds(self, bins: int) -> np.ndarray:
        """Return a (feature, bin) matrix of upper bin edges, padded with infinity from the last bin onwards."""
        bin_edges = np.full((len(self.facts), MAX_BINS + 1), np.inf)
        for row, stats in zip(bin_edges, self.facts.values(), strict=True):
            points = stats.split_points(self.row_count, bins)
            row[: len(points)] = points
        return bin_edges

    def using(self, features: Sequence[str]) -> "TrainingSet":
        return replace(self, facts={name: self.facts[name] for name in features})

    def with_features_of(self, other: "TrainingSet") -> "TrainingSet":
        return replace(self, facts=self.facts | other.facts)

    def standardised(self) -> dict[str, Column]:
        """Return imputed, standardised feature columns. Features that were constant in training evaluate to 0."""

        def standardise(name: str, stats: FeatureStats) -> str:
            centred = f"{filled_sql(name, stats.fill_value)} - {double_sql(stats.mean)}"
            return (
                f"({centred}) / {double_sql(stats.deviation)}"
                if stats.deviation
                else "0D"
            )

        return {
            name: expr(standardise(name, stats)) for name, stats in self.facts.items()
        }


def all_features(sets: Iterable[TrainingSet]) -> list[str]:
    return list(dict.fromkeys(name for training in sets for name in training.features))


@dataclass(frozen=True)
class Inputs:
    """Selects and imputes one model's ``columns`` from a feature matrix shared by several models, on executors."""

    columns: list[int]
    fill_values: np.ndarray

    @classmethod
    def of(cls, training: TrainingSet, available: Sequence[str]) -> "Inputs":
        return cls(
            [available.index(name) for name in training.features],
            np.array([*training.fill_values.values()]),
        )

    def pick(self, matrix: np.ndarray) -> np.ndarray:
        values = matrix.take(self.columns, axis=1)
        return np.where(np.isnan(values), self.fill_values, values)


def explode_training_sets(rows: DataFrame, sets: Sequence[TrainingSet]) -> DataFrame:
    """Emit each row once per training set that contains it, with the set's index in ``group``."""
    return explode_periods(rows, "day", [training.period for training in sets], "group")


def _compute_feature_stats(summary: Row) -> FeatureStats:
    """Compute post-imputation statistics by pooling the observed values with those imputed at the median."""
    if summary.distinct_values <= 1:
        constant = summary.median or 0.0
        return FeatureStats(constant, constant)
    row_count = summary.present + summary.missing
    offset = summary.median - summary.mean
    sum_of_squares = (
        summary.squares + offset**2 * summary.present * summary.missing / row_count
    )
    mean = summary.mean + offset * summary.missing / row_count
    return FeatureStats(
        summary.median,
        mean,
        math.sqrt(sum_of_squares / row_count),
        np.array(summary.landmarks),
    )


def training_sets(
    rows: DataFrame, periods: Sequence[Period], features: Sequence[str]
) -> list[TrainingSet]:
    """Compute training statistics for each period in a single scan. Periods may overlap."""
    keys = ["group", "feature"]
    unpivoted_df = unpivot_features(
        explode_periods(rows, "day", periods, "group"),
        [*features, "outcome"],
        ["group"],
    )
    counts_df = value_counts(unpivoted_df, keys).withColumns(
        {"mass": expr("value * rows"), "kinds": lit(1)}
    )
    summary_df = (
        cumulative_distribution(counts_df, keys, ["rows", "mass", "kinds"])
        .groupBy(*keys)
        .agg(
            median().alias("median"),
            landmarks({"rows": 4 * MAX_BINS, "kinds": MAX_BINS}).alias("landmarks"),
            expr("count(value) AS distinct_values"),
            expr("sum(rows) AS present"),
            expr("sum(rows_missing) AS missing"),
            expr("try_divide(sum(mass), sum(rows)) AS mean"),
            expr(
                "sum(rows * pow(value - try_divide(mass_total, rows_total), 2)) AS squares"
            ),
            expr("sum(if(value = 1, rows, 0)) AS ones"),
        )
    )
    summaries = {(row.group, row.feature): row for row in collect_bounded(summary_df)}

    def build_training_set(group: int, period: Period) -> TrainingSet:
        if (outcomes := summaries.get((group, "outcome"))) is None:
            return TrainingSet(period, 0, 0, dict.fromkeys(features, FeatureStats()))
        stats = {
            name: _compute_feature_stats(summaries[group, name]) for name in features
        }
        return TrainingSet(
            period, outcomes.present - outcomes.ones, outcomes.ones, stats
        )

    return [build_training_set(group, period) for group, period in enumerate(periods)]
