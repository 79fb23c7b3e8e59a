"""Out-of-time validation: fit multiple models on chronological splits and score them on later rows.

Input rows have a unique ``row_id``, a ``day``, an ``outcome`` of 0 or 1 and the features. The trial
index is a grouping column, so calibration and metrics run once for a whole study.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, lit, struct, when

from duewatch.concurrency import run_concurrently
from duewatch.errors import InputRefused, SizeLimitError
from duewatch.functions.dates import Period
from duewatch.functions.labels import item_at
from duewatch.functions.matrices import as_matrix, matrix_row
from duewatch.functions.probability import clip_probability, sigmoid
from duewatch.functions.values import clip
from duewatch.models.boosting import BoostingSettings, fit_boosted_trees
from duewatch.models.calibration import (
    apply_isotonic,
    apply_platt,
    fit_isotonic,
    fit_platt,
)
from duewatch.models.forest import ForestSettings, fit_forests
from duewatch.models.logistic import LogisticSettings, fit_logistic_models
from duewatch.models.package import MAX_PACKAGE_NODES, ModelPackage
from duewatch.models.preprocessing import (
    Inputs,
    TrainingSet,
    all_features,
    training_sets,
)
from duewatch.models.routes import MAX_SCORING_NODES, Routes
from duewatch.models.trees import TreeEnsemble
from duewatch.operators.joins import repartition_evenly, repartition_if_small
from duewatch.operators.metrics import CORE_METRICS, evaluate
from duewatch.operators.small import collect_bounded, table_from_rows
from duewatch.operators.splits import Split, explode_periods, in_any_period
from duewatch.operators.summaries import union_by_name
from duewatch.sources.storage import materialize

Settings = ForestSettings | BoostingSettings | LogisticSettings

UNCALIBRATED = "uncalibrated"
PLATT = "platt"
ISOTONIC = "isotonic"

_FAMILIES = {
    ForestSettings: "forest",
    BoostingSettings: "boosted",
    LogisticSettings: "logistic",
}
_ROW_COLUMNS = ("row_id", "day", "outcome")
_BATCHES_AT_ONCE, _SCORED_PER_TASK = 5, 250_000
_CALIBRATORS = {
    PLATT: (fit_platt, apply_platt),
    ISOTONIC: (fit_isotonic, apply_isotonic),
}
_TRIAL_METADATA_SCHEMA = """
    trial int, variant string, model string, fold string, feature_count int, settings map<string, string>,
    train_rows long, train_rate double, calibration_rows long, calibration_rate double,
    eval_rows long, observed_rate double
"""


@dataclass(frozen=True)
class Trial:
    """Configuration for one model fit. ``variant`` labels the model family, setting or feature set being compared."""

    variant: str
    settings: Settings
    features: tuple[str, ...]
    split: Split


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge Arrow batches: each trial scores only a subset of rows, and larger batches cost less per row."""
    for batch_group in batched(batches, _BATCHES_AT_ONCE):
        yield from pa.Table.from_batches(batch_group).combine_chunks().to_batches()


class Study:
    """A set of trials on the same dataset. Rows dated in or after a fold never leak into that fold's fit."""

    def __init__(self, rows: DataFrame, trials: Sequence[Trial]):
        self.rows = rows
        self.trials = list(trials)

    @cached_property
    def facts(self) -> DataFrame:
        """One metadata row per trial: its configuration, and the row count and outcome rate of each split period."""
        periods = list(
            dict.fromkeys(
                period for trial in self.trials for period in trial.split.roles
            )
        )
        outcomes = [when(period.contains("day"), col("outcome")) for period in periods]
        totals = self.rows.agg(
            *[struct(count(outcome), avg(outcome)) for outcome in outcomes]
        ).first()
        period_stats = {None: (None, None), **dict(zip(periods, totals, strict=True))}
        records = [
            (
                trial_id,
                trial.variant,
                _FAMILIES[type(trial.settings)],
                trial.split.name,
                len(trial.features),
                [(name, str(value)) for name, value in asdict(trial.settings).items()],
                *period_stats[trial.split.train],
                *period_stats[trial.split.calibrate],
                *period_stats[trial.split.evaluate],
            )
            for trial_id, trial in enumerate(self.trials)
        ]
        return table_from_rows(self.rows.sparkSession, records, _TRIAL_METADATA_SCHEMA)

    @cached_property
    def training(self) -> list[TrainingSet]:
        """Each trial's training set. Trials that share a training period share its statistics."""
        periods = list(dict.fromkeys(trial.split.train for trial in self.trials))
        features = list(
            dict.fromkeys(name for trial in self.trials for name in trial.features)
        )
        train_sets = training_sets(self.rows, periods, features)
        return [
            train_sets[periods.index(trial.split.train)].using(trial.features)
            for trial in self.trials
        ]

    def _requests(self, trial_ids: Sequence[int]) -> list[tuple[TrainingSet, Settings]]:
        return [
            (self.training[trial_id], self.trials[trial_id].settings)
            for trial_id in trial_ids
        ]

    def _later(self, trial_id: int) -> Period:
        return self.trials[trial_id].split.after_training

    def _tree_outputs(self, models: Mapping[int, TreeEnsemble]) -> DataFrame:
        """Score each trial's post-training rows with its ensemble. Each row is sent to Python once for all trials."""
        features = all_features([self.training[trial_id] for trial_id in models])
        broadcast_models = {
            trial_id: (
                Inputs.of(self.training[trial_id], features),
                trees.routes.broadcast(),
            )
            for trial_id, trees in models.items()
        }

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches):
                values = as_matrix(batch["values"])
                trial_masks = as_matrix(batch["wanted"]).T > 0
                for (trial_id, (inputs, trees)), mask in zip(
                    broadcast_models.items(), trial_masks, strict=True
                ):
                    if mask.any():
                        scores = Routes(**trees.value).predict(
                            inputs.pick(values[mask])
                        )
                        scored = (
                            batch.select(_ROW_COLUMNS)
                            .filter(mask)
                            .append_column("score", pa.array(scores))
                        )
                        yield scored.append_column(
                            "trial",
                            pa.repeat(pa.scalar(trial_id, pa.int32()), len(scored)),
                        )

        periods = [self._later(trial_id) for trial_id in models]
        trial_flags = array(*[period.contains("day") for period in periods]).cast(
            "array<tinyint>"
        )
        df = self.rows.filter(in_any_period("day", periods)).select(
            *_ROW_COLUMNS, *features
        )
        df = repartition_evenly(df, "row_id", _SCORED_PER_TASK)
        schema = f"{df.select(*_ROW_COLUMNS).schema.toDDL()}, score double, trial int"
        input_df = df.select(
            *_ROW_COLUMNS,
            matrix_row([], features).alias("values"),
            trial_flags.alias("wanted"),
        )
        return materialize(input_df.mapInArrow(score_partition, schema))

    def _forest_scores(self, trial_ids: Sequence[int]) -> DataFrame:
        tree_batches = fit_forests(self.rows, self._requests(trial_ids))
        dfs = [
            self._tree_outputs({trial_ids[i]: trees for i, trees in batch.items()})
            for batch in tree_batches
        ]
        if len(dfs) == 1:
            return dfs[0]
        # Decimal sums are exact, so identical rows get identical scores regardless of summation order.
        total = F.sum(col("score").cast("decimal(20, 18)")).cast("double")
        return materialize(
            union_by_name(dfs)
            .groupBy("trial", *_ROW_COLUMNS)
            .agg(clip(total, 0.0, 1.0).alias("score"))
        )

    def _boosted_scores(self, trial_ids: Sequence[int]) -> DataFrame:
        trees = fit_boosted_trees(self.rows, self._requests(trial_ids))
        return self._tree_outputs(dict(zip(trial_ids, trees, strict=True))).withColumn(
            "score", sigmoid(col("score"))
        )

    def _logistic_scores(self, trial_ids: Sequence[int]) -> DataFrame:
        probabilities = fit_logistic_models(self.rows, self._requests(trial_ids))
        return union_by_name(
            self.rows.filter(self._later(trial_id).contains("day")).select(
                *_ROW_COLUMNS, probability.alias("score"), lit(trial_id).alias("trial")
            )
            for trial_id, probability in zip(trial_ids, probabilities, strict=True)
        )

    def _no_scores(self, trial_ids: Sequence[int]) -> DataFrame:
        df = explode_periods(
            self.rows, "day", [self._later(trial_id) for trial_id in trial_ids]
        )
        return df.select(
            *_ROW_COLUMNS,
            lit(None).cast("double").alias("score"),
            item_at(trial_ids, "part").alias("trial"),
        )

    @cached_property
    def raw_scores(self) -> DataFrame:
        """``(trial, role, row_id, day, outcome, score)`` for all calibration and evaluation rows.

        The score is null if the training set is empty, or has only one class for a logistic model.
        """
        scorers = {
            "forest": self._forest_scores,
            "boosted": self._boosted_scores,
            "logistic": self._logistic_scores,
        }
        trials_by_scorer = {}
        for trial_id, (trial, training) in enumerate(
            zip(self.trials, self.training, strict=True)
        ):
            family = _FAMILIES[type(trial.settings)]
            can_fit = (
                training.smaller_class if family == "logistic" else training.row_count
            )
            trials_by_scorer.setdefault(
                scorers[family] if can_fit else self._no_scores, []
            ).append(trial_id)
        dfs = run_concurrently(
            self.rows.sparkSession, *[partial(*job) for job in trials_by_scorer.items()]
        )
        eval_start = item_at(
            [trial.split.evaluate.start for trial in self.trials], "trial"
        )
        role = when(col("day") < eval_start, "calibrate").otherwise("evaluate")
        return union_by_name(dfs).withColumn("role", role)

    def scores(
        self, methods: Sequence[str] = (UNCALIBRATED,), clipped: bool = False
    ) -> DataFrame:
        """Return ``(trial, row_id, outcome, method, score)`` for evaluation rows, reusing one fit per trial.

        ``clipped`` clips probabilities away from 0 and 1, before and after calibration.
        """
        score_expr = clip_probability if clipped else col
        raw_df = self.raw_scores.withColumn("score", score_expr("score"))
        calibration_df = raw_df.filter(col("role") == "calibrate")
        scored_df = raw_df.filter(col("role") == "evaluate").withColumn(
            UNCALIBRATED, col("score")
        )
        for method in methods:
            if method != UNCALIBRATED:
                fit, apply = _CALIBRATORS[method]
                scored_df = apply(
                    scored_df, fit(calibration_df, ["trial"]), ["trial"], method
                )
        columns = [score_expr(method).alias(method) for method in methods]
        return scored_df.unpivot(
            ["trial", "row_id", "outcome"], columns, "method", "score"
        )

    def results(
        self, methods: Sequence[str] = (UNCALIBRATED,), clipped: bool = False
    ) -> DataFrame:
        """Return :attr:`facts` and metrics per trial and method. Metrics are null if no rows were scored."""
        keys = ["trial", "method"]
        scores, metadata = run_concurrently(
            self.rows.sparkSession,
            lambda: self.scores(methods, clipped),
            lambda: self.facts,
        )
        metrics_df = evaluate(scores, keys).select(
            *keys, "mean_score", "gap", *CORE_METRICS
        )
        trial_methods_df = metadata.withColumn("method", explode(lit(list(methods))))
        return trial_methods_df.join(metrics_df, keys, "left").drop("trial")


def _calibrate_package(
    package: ModelPackage, df: DataFrame, method: str
) -> ModelPackage:
    if method == UNCALIBRATED:
        return package
    fitted = collect_bounded(
        _CALIBRATORS[method][0](package.score(repartition_if_small(df)), []),
        MAX_PACKAGE_NODES,
    )
    if method == ISOTONIC:
        return replace(package, knots=sorted(map(tuple, fitted)))
    if not fitted:
        raise InputRefused(
            "Platt calibration needs both outcomes in the calibration period"
        )
    return replace(package, platt=(fitted[0].slope, fitted[0].intercept))


def train_package(
    train_df: DataFrame,
    calibration_df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings | BoostingSettings,
    version: str,
    method: str = ISOTONIC,
) -> tuple[ModelPackage, dict]:
    """Fit imputation medians and trees on ``train_df``, then calibrate with ``method`` on ``calibration_df``.

    Returns the package and its manifest metadata.
    """
    build_training_sets = partial(training_sets, train_df, [Period("train")], features)
    (training,), calibration_count = run_concurrently(
        train_df.sparkSession, build_training_sets, calibration_df.count
    )
    if not (training.row_count and calibration_count):
        raise InputRefused("Both the training and the calibration period need rows")
    family = _FAMILIES[type(settings)]
    if family == "boosted":
        (trees,) = fit_boosted_trees(train_df, [(training, settings)])
    elif settings.trees * settings.most_nodes(training.row_count) > MAX_SCORING_NODES:
        raise SizeLimitError(
            f"A forest of more than {MAX_SCORING_NODES} nodes cannot be packaged"
        )
    else:
        trees = TreeEnsemble.joined(
            batch[0] for batch in fit_forests(train_df, [(training, settings)])
        )
    name = f"{family}_{method}_{len(features)}"
    package = ModelPackage(
        version, name, training.fill_values, trees, sums_log_odds=family == "boosted"
    )
    metadata = {
        "training_rows": training.row_count,
        "fitted_rows": min(training.row_count, settings.max_rows),
        "calibration_rows": calibration_count,
        "parameters": asdict(settings),
        "calibration_method": method,
    }
    return _calibrate_package(package, calibration_df, method), metadata
