"""What-if analysis for model packages: feature sensitivities and counterfactuals over whole DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    least,
    lit,
)

from duewatch.functions.labels import item_at, lookup
from duewatch.functions.matrices import as_list_array, as_struct, posexplode_udf_result
from duewatch.functions.values import filled, number
from duewatch.models.package import ModelPackage
from duewatch.models.trees import TreeEnsemble
from duewatch.operators.distribution import (
    cumulative_distribution,
    unpivot_features,
    observed_quantiles,
    quantile_list,
)
from duewatch.operators.ordering import materialize_if_large
from duewatch.operators.small import collect_bounded

MIN_SCALE = 1e-9


@dataclass(frozen=True)
class Perturbation:
    """Add ``delta`` to a feature and clip the result to ``[lowest, highest]``."""

    feature: str
    delta: float
    lowest: float
    highest: float


def _score_replacements(
    package: ModelPackage, replacements: Sequence[tuple[str, Column]]
) -> Column:
    """Return a struct of calibrated scores: the baseline (``before``) and one per single replacement (``after``)."""
    calibrate = package.score_of_prediction
    num_features = len(package.features)
    feature_indices = [package.features.index(feature) for feature, _ in replacements]

    def score_batch(trees: TreeEnsemble, matrix: np.ndarray) -> pa.Array:
        rows = matrix[:, :num_features]
        values = matrix[:, num_features:]
        new_scores = calibrate(
            trees.leaves.predict_replacements(rows, feature_indices, values)
        )
        return as_struct(
            before=calibrate(trees.leaves.predict(rows)),
            after=as_list_array(new_scores),
        )

    inputs = concat(package.inputs(), array(*[value for _, value in replacements]))
    return package.trees.function("before double, after array<double>", score_batch)(
        inputs
    )


def score_changes(
    df: DataFrame, package: ModelPackage, perturbations: Sequence[Perturbation]
) -> DataFrame:
    """Return ``(move, change)`` per row and perturbation: the perturbed calibrated score minus the baseline."""
    imputed = filled(package.fill_values)
    replacements = [
        (
            p.feature,
            least(
                greatest(imputed[p.feature] + p.delta, lit(p.lowest)), lit(p.highest)
            ),
        )
        for p in perturbations
    ]
    scored_df = df.select(_score_replacements(package, replacements).alias("scores"))
    exploded_df = scored_df.select(
        "scores.before", posexplode_udf_result("scores.after", "move", "after")
    )
    return exploded_df.select("move", (col("after") - col("before")).alias("change"))


def fill_value_effects(df: DataFrame, package: ModelPackage, id_col: str) -> DataFrame:
    """Return the calibrated score per row and non-missing feature, with that feature set to its fill value."""
    replacements = [
        (name, lit(fill_value)) for name, fill_value in package.fill_values.items()
    ]
    originals = array(*map(number, package.features)).alias("originals")
    scored_df = df.select(
        id_col, originals, _score_replacements(package, replacements).alias("scores")
    )
    exploded_df = scored_df.select(
        id_col,
        "originals",
        "scores.before",
        posexplode_udf_result("scores.after", "index", "after"),
    )
    return exploded_df.select(
        id_col,
        item_at(package.features, "index").alias("feature"),
        get("originals", col("index")).alias("original_value"),
        item_at(package.fill_values.values(), "index").alias("reference_value"),
        col("before").alias("baseline_risk"),
        col("after").alias("reference_risk"),
        (col("before") - col("after")).alias("risk_change"),
    ).filter(col("original_value").isNotNull())


class CounterfactualSearch:
    """Finds the smallest realistic change that moves a row's calibrated score across a threshold.

    Candidate values are quantiles observed in ``train_df``, and distances are scaled by each
    feature's interquartile range. All rows share one grid, which is searched exhaustively within
    the task that holds the row, so the hundreds of variants of a row are never shuffled.
    """

    def __init__(
        self,
        package: ModelPackage,
        train_df: DataFrame,
        threshold: float,
        fractions: Sequence[float | Fraction],
    ):
        """``fractions`` are the quantile levels to precompute as candidate values."""
        self.package, self.threshold = package, threshold
        counts = (
            unpivot_features(train_df, package.features)
            .groupBy(
                "feature",
                coalesce("value", lookup("feature", package.fill_values)).alias(
                    "value"
                ),
            )
            .agg(count("value").alias("observed"), count("*").alias("filled"))
        )
        grouped = cumulative_distribution(
            materialize_if_large(counts), ["feature"], ["observed", "filled"]
        ).groupBy("feature")
        quantiles_df = grouped.agg(
            observed_quantiles(fractions, "observed"),
            quantile_list([0.25, 0.75], "filled"),
        )
        self._quantiles = {name: {} for name in package.features}
        self._scales = np.full(len(package.features), MIN_SCALE)
        for name, values, (first_quartile, third_quartile) in collect_bounded(
            quantiles_df
        ):
            self._quantiles[name] = dict(zip(fractions, values, strict=True))
            self._scales[package.features.index(name)] = max(
                third_quartile - first_quartile, MIN_SCALE
            )

    def grid(self, feature: str, fractions: Sequence[float | Fraction]) -> list[float]:
        """Return a feature's distinct candidate values in ascending order."""
        return sorted({self._quantiles[feature].get(q) for q in fractions} - {None})

    def nearest(
        self,
        features: Sequence[str],
        fractions: Sequence[float | Fraction],
        at_once: int,
        tolerance: float = 0.0,
    ) -> Column:
        """Return a struct describing the nearest counterfactual that changes ``at_once`` of the ``features``.

        It has ``original_score`` and ``found``, and if found the ``changed`` indices into the package's
        features, their ``values``, the ``new_score`` and the ``distance``. Distances within ``tolerance``
        are tied. Ties are broken by the score nearest the threshold, then earlier features and lower values.
        """
        grids = {name: self.grid(name, fractions) for name in features}
        groups = [
            (
                [self.package.features.index(name) for name in names],
                np.reshape(
                    list(product(*(grids[name] for name in names))), (-1, at_once)
                ),
            )
            for names in combinations(features, at_once)
        ]
        calibrate = self.package.score_of_prediction
        threshold = self.threshold
        scales = self._scales

        def search_batch(trees: TreeEnsemble, rows: np.ndarray) -> pa.Array:
            baseline = calibrate(trees.leaves.predict(rows))
            # Candidate 0 is a no-op sentinel. It never crosses the threshold and is the fallback if no other does.
            changed = np.vstack(
                [
                    np.zeros(at_once, int),
                    *(np.tile(idx, (len(grid), 1)) for idx, grid in groups),
                ]
            )
            values = np.vstack([np.zeros(at_once), *(grid for _, grid in groups)])
            variant_scores = [
                calibrate(trees.leaves.predict_variants(rows, *group))
                for group in groups
            ]
            scores = np.column_stack([baseline, *variant_scores])
            distance = sum(
                np.abs(vals - rows[:, idx]) / scales[idx]
                for idx, vals in zip(changed.T, values.T, strict=True)
            )

            crosses = (scores >= threshold) != (baseline >= threshold)[:, None]
            min_distance = distance.min(
                axis=1, keepdims=True, initial=np.inf, where=crosses
            )
            margin = np.where(
                crosses & (distance <= min_distance + tolerance),
                np.abs(scores - threshold),
                np.inf,
            )
            best_idx = margin.argmin(axis=1)
            return as_struct(
                original_score=baseline,
                found=best_idx > 0,
                changed=as_list_array(changed[best_idx].astype(np.int32)),
                values=as_list_array(values[best_idx]),
                new_score=scores[np.arange(len(rows)), best_idx],
                distance=distance[np.arange(len(rows)), best_idx],
            )

        result_schema = (
            "original_score double, found boolean, changed array<int>, `values` array<double>,"
            " new_score double, distance double"
        )
        return self.package.trees.function(result_schema, search_batch)(
            self.package.inputs()
        )
