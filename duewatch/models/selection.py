"""Feature selection with class-balanced logistic regression, sharing data scans across folds."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    greatest,
    lit,
    signum,
)

from duewatch.functions.dates import Period
from duewatch.functions.matrices import as_list_array, as_matrix, matrix_row
from duewatch.functions.probability import seeded_hash
from duewatch.models.logistic import Design, LogisticProblem
from duewatch.models.preprocessing import Inputs, explode_training_sets, training_sets
from duewatch.operators.ordering import with_row_numbers
from duewatch.operators.ranking import compute_variant_ranking_metrics
from duewatch.operators.small import collect_bounded, table_from_rows
from duewatch.operators.summaries import fold_statistics

# Inverse regularisation strengths to search: eight log-spaced values from 0.001 to 10.
C_GRID = tuple(10 ** (-3 + 4 * step / 7) for step in range(8))
CV_SPLITS = 3
SELECTION_THRESHOLD = 1e-10
TIE_TOLERANCE = 1e-6

_L1_SCHEMA = """
    fold string, feature string, row_count long, chosen_c double, intercept double, coefficient double,
    selected boolean
"""


class FoldSelection:
    """Feature selection over training folds, each imputed and standardised independently.

    Pass a ``seed`` to assign each fold's rows to stratified cross-validation splits, which :meth:`sparse` requires.
    """

    def __init__(
        self,
        rows: DataFrame,
        folds: Sequence[Period],
        features: Sequence[str],
        seed: int | None = None,
    ):
        self.spark = rows.sparkSession
        self.names = [fold.name for fold in folds]
        self.features = list(features)
        self.sets = training_sets(rows, folds, features)
        self.rows = explode_training_sets(rows, self.sets).select(
            "group", "row_id", "outcome", *features
        )
        if seed is not None:
            numbered_df = with_row_numbers(
                self.rows, ["group", "outcome"], [seeded_hash(seed, "row_id"), "row_id"]
            )
            self.rows = numbered_df.withColumn("part", col("row_number") % CV_SPLITS)

    def _groups(self, min_class_size: int) -> list[int]:
        return [
            group
            for group, training in enumerate(self.sets)
            if training.smaller_class >= min_class_size
        ]

    def _held_out_auc(
        self, fits: Mapping[tuple, np.ndarray]
    ) -> dict[tuple[int, float], float]:
        """Return the mean ROC AUC per group and C, scoring each split with the model that held it out."""
        coefficients = np.zeros(
            (len(self.sets) * CV_SPLITS, len(self.features), len(C_GRID))
        )
        for (group, c, split), weights in fits.items():
            if split is not None:
                stddevs = [
                    stats.deviation or np.inf
                    for stats in self.sets[group].facts.values()
                ]
                coefficients[group * CV_SPLITS + split, :, C_GRID.index(c)] = (
                    weights[1:] / stddevs
                )
        inputs = [Inputs.of(training, self.features) for training in self.sets]

        # Centring and the intercept shift all scores in a split equally, so they do not affect its ranking.
        # Terms are summed in a fixed order so that identical rows get exactly the same score.
        def score(model_ids: pa.Array, values: pa.Array) -> pa.Array:
            model_ids = model_ids.to_numpy()
            matrix = as_matrix(values)
            scores = np.empty((len(values), len(C_GRID)))
            for model_id in np.unique(model_ids):
                columns = (
                    inputs[model_id // CV_SPLITS]
                    .pick(matrix[model_ids == model_id])
                    .T.copy()
                )
                scores[model_ids == model_id] = sum(
                    map(np.outer, coefficients[model_id], columns)
                ).T
            return as_list_array(scores)

        model_id = col("group") * CV_SPLITS + col("part")
        scores = arrow_udf(score, "array<double>")(
            model_id, matrix_row([], self.features)
        )
        auc_df = compute_variant_ranking_metrics(
            self.rows.withColumn("scores", scores), ["group", "part"], "row_id"
        )
        mean_auc_df = auc_df.groupBy("group", "variant").agg(
            F.round(avg("roc_auc"), 12)
        )
        return {
            (group, C_GRID[variant]): auc
            for group, variant, auc in collect_bounded(mean_auc_df)
        }

    def sparse(self) -> DataFrame:
        """Return the L1-regularised coefficient per fold and feature, at the C with the best cross-validated ROC AUC.

        Ties are broken in favour of the smaller C. Folds with fewer than three rows of either class are skipped.
        """
        groups = self._groups(CV_SPLITS)
        columns = tuple(range(len(self.features)))
        keys = [
            (group, c, split)
            for group in groups
            for c in C_GRID
            for split in (*range(CV_SPLITS), None)
        ]
        problems = [
            LogisticProblem(
                group,
                columns,
                l1=1 / c,
                class_weights=self.sets[group].balanced_weights,
                held_out=split,
            )
            for group, c, split in keys
        ]
        with Design.of(self.rows, self.sets) as design:
            fits = dict(zip(keys, design.solve(problems), strict=True))
        cv_auc = self._held_out_auc(fits)

        records = []
        for group in groups:
            best_c = C_GRID[int(np.argmax([cv_auc[group, c] for c in C_GRID]))]
            intercept, *coefficients = fits[group, best_c, None].tolist()
            fold_fields = (self.sets[group].row_count, best_c, intercept)
            for feature, coef in zip(self.features, coefficients, strict=True):
                records.append(
                    (
                        self.names[group],
                        feature,
                        *fold_fields,
                        coef,
                        abs(coef) > SELECTION_THRESHOLD,
                    )
                )
        return table_from_rows(self.spark, records, _L1_SCHEMA)

    def eliminate(self) -> DataFrame:
        """Run recursive feature elimination on each fold until half of the features remain.

        Each round refits and drops the feature with the smallest absolute ridge coefficient. Selected features have
        ``elimination_rank`` 1 and the last feature dropped has rank 2. Folds missing either class are skipped.
        """
        groups = self._groups(1)
        num_features = len(self.features)
        remaining = {group: list(range(num_features)) for group in groups}
        weights = {group: np.zeros(num_features + 1) for group in groups}
        ranks = {
            (group, column): 1 for group in groups for column in range(num_features)
        }
        with Design.of(self.rows, self.sets) as design:
            for rank in range(num_features - math.ceil(num_features / 2) + 1, 1, -1):
                problems = [
                    LogisticProblem(
                        group,
                        tuple(columns),
                        l2=1.0,
                        class_weights=self.sets[group].balanced_weights,
                    )
                    for group, columns in remaining.items()
                ]
                for group, fit in zip(
                    groups, design.solve(problems, list(weights.values())), strict=True
                ):
                    magnitudes = np.abs(fit[1:])
                    drop_idx = int(
                        np.argmax(magnitudes <= magnitudes.min() + TIE_TOLERANCE)
                    )
                    ranks[group, remaining[group].pop(drop_idx)] = rank
                    weights[group] = np.delete(fit, drop_idx + 1)
        records = [
            (self.names[group], self.features[column], rank == 1, rank)
            for (group, column), rank in ranks.items()
        ]
        schema = "fold string, feature string, selected boolean, elimination_rank int"
        return table_from_rows(self.spark, records, schema)

    def both(self) -> DataFrame:
        """Join :meth:`sparse` and :meth:`eliminate` results, with their flags as ``l1_selected`` and ``survived``."""
        l1_df = self.sparse().withColumnRenamed("selected", "l1_selected")
        return l1_df.join(
            self.eliminate().withColumnRenamed("selected", "survived"),
            ["fold", "feature"],
        )


def selection_summary(per_fold_df: DataFrame) -> DataFrame:
    """Summarise each feature's selection stability from :meth:`FoldSelection.both`, weighting folds equally."""
    sign_fractions = [
        avg((signum("coefficient") == sign).cast("double")) for sign in (-1, 0, 1)
    ]
    return (
        per_fold_df.withColumn("abs_coefficient", F.abs("coefficient"))
        .groupBy("feature")
        .agg(
            count("fold").cast("int").alias("folds"),
            avg(col("l1_selected").cast("double")).alias("l1_frequency"),
            *fold_statistics("mean_abs_coefficient", "std_abs_coefficient"),
            greatest(*sign_fractions).alias("sign_consistency"),
            avg(col("survived").cast("double")).alias("elimination_frequency"),
            *fold_statistics("mean_elimination_rank", "std_elimination_rank"),
            coalesce(bool_and(col("l1_selected") & col("survived")), lit(False)).alias(
                "always_selected"
            ),
        )
    )
