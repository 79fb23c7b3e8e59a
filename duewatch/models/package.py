"""A frozen, calibrated tree model for scoring DataFrames and JSON requests."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    lit,
    size,
    when,
)

from duewatch.functions.json_text import (
    as_number,
    prefix_strings,
    extract_fields,
    object_keys,
)
from duewatch.functions.matrices import as_struct
from duewatch.functions.probability import PROBABILITY_MARGIN
from duewatch.functions.values import filled_array
from duewatch.models.routes import Routes
from duewatch.models.trees import TreeEnsemble, make_model_udf
from duewatch.sources.tables import require_columns

RAW_PROBABILITY = "raw_delinquency_probability"
CALIBRATED_PROBABILITY = "calibrated_delinquency_probability"
MAX_PACKAGE_NODES = 1_000_000


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _platt(raw: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    clipped = raw.clip(PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)
    return _sigmoid(slope * np.log(clipped / (1 - clipped)) + intercept)


@dataclass(frozen=True)
class ModelPackage:
    """Model artifact holding the feature order, imputation values, trees and calibration parameters.

    The trees output a probability, or log-odds if ``sums_log_odds`` is set. Calibration uses Platt scaling if
    ``platt`` holds a ``(slope, intercept)``, and otherwise interpolates the increasing ``(raw, calibrated)`` knots.
    """

    artifact_version: str
    model_name: str
    fill_values: dict[str, float]
    trees: TreeEnsemble
    knots: Sequence[tuple[float, float]] = ((0.0, 0.0), (1.0, 1.0))
    platt: tuple[float, float] | None = None
    sums_log_odds: bool = False

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.fill_values)

    @property
    def calibrator(self) -> Callable[[np.ndarray], np.ndarray]:
        """Function mapping raw scores to calibrated scores. Interpolation is clamped outside the knot range."""
        if self.platt:
            return partial(_platt, slope=self.platt[0], intercept=self.platt[1])
        raw, calibrated = np.array(self.knots).T
        return partial(np.interp, xp=raw, fp=calibrated)

    @property
    def score_of_prediction(self) -> Callable[[np.ndarray], np.ndarray]:
        """Function mapping the ensemble output (probability or log-odds) to calibrated scores."""
        calibrate = self.calibrator
        return (
            (lambda log_odds: calibrate(_sigmoid(log_odds)))
            if self.sums_log_odds
            else calibrate
        )

    def inputs(self) -> Column:
        """Return an array column of the features in package order, with missing values imputed."""
        return filled_array(self.fill_values)

    def scores(self, inputs: Column | None = None) -> Column:
        """Return a struct of ``raw`` and ``calibrated`` scores for ``inputs``, which defaults to the row's features."""
        calibrate = self.calibrator
        sums_log_odds = self.sums_log_odds

        def score_batch(trees: Routes, rows: np.ndarray) -> pa.Array:
            raw = (
                _sigmoid(trees.predict(rows)) if sums_log_odds else trees.predict(rows)
            )
            return as_struct(raw=raw, calibrated=calibrate(raw))

        score_udf = make_model_udf(
            self.trees.routes, "raw double, calibrated double", score_batch
        )
        return score_udf(self.inputs() if inputs is None else inputs)

    def score(
        self, df: DataFrame, raw: str = "raw_score", calibrated: str = "score"
    ) -> DataFrame:
        """Add raw and calibrated score columns. Raise an error if feature columns are missing or duplicated."""
        scored_df = require_columns(df, self.features).withColumn(
            "_scores", self.scores()
        )
        score_cols = {raw: col("_scores.raw"), calibrated: col("_scores.calibrated")}
        return scored_df.withColumns(score_cols).drop("_scores")

    def predictions(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return ``keep_cols``, both probabilities and the model name and version. No decision threshold is applied."""
        return self.score(df, RAW_PROBABILITY, CALIBRATED_PROBABILITY).select(
            *keep_cols,
            RAW_PROBABILITY,
            CALIBRATED_PROBABILITY,
            lit(self.model_name).alias("model_name"),
            lit(self.artifact_version).alias("artifact_version"),
        )

    def answer_requests(
        self, requests_df: DataFrame, body_col: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return :meth:`predictions` for JSON request bodies, with a ``status`` and null outputs for invalid requests.

        A body must be a single object whose keys exactly match the features and whose values are numbers or null.
        """
        parsed_df = requests_df.select(
            *keep_cols,
            object_keys(col(body_col)).alias("_keys"),
            extract_fields(prefix_strings(col(body_col)), *self.features).alias(
                "_members"
            ),
        )
        expected_keys = lit(list(self.features))
        fields = {name: col("_members")[name] for name in self.features}
        non_numeric_flags = [
            field.isNotNull() & as_number(field).isNull() for field in fields.values()
        ]
        status = (
            when(col("_keys").isNull(), "malformed")
            .when(size(array_except(expected_keys, "_keys")) > 0, "missing_key")
            .when(size(array_except("_keys", expected_keys)) > 0, "extra_key")
            .when(array_contains(array(*non_numeric_flags), True), "bad_value")
            .otherwise("scored")
        )
        values = [as_number(field).alias(name) for name, field in fields.items()]
        df = self.predictions(
            parsed_df.select(*keep_cols, status.alias("status"), *values),
            [*keep_cols, "status"],
        )
        output_cols = df.columns[len(keep_cols) + 1 :]
        return df.withColumns(
            {name: when(col("status") == "scored", col(name)) for name in output_cols}
        )
