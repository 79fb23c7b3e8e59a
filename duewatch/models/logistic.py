"""Penalised logistic regression for many small models at once.

Selection and calibration studies need up to hundreds of fits, each precise enough to rank nearly
equal coefficients. MLlib would scan the data about fifty times per fit. With a few dozen features,
one scan can instead aggregate the gradient and Hessian of *every* model, and Newton's method converges
for all of them in about ten scans. Rows are standardised once and cached in their input partitions; only
the aggregates are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duewatch.functions.matrices import as_matrix, matrix_row
from duewatch.functions.probability import sigmoid
from duewatch.models.preprocessing import (
    Inputs,
    TrainingSet,
    all_features,
    explode_training_sets,
)

MAX_SCANS = 200
# Newton's method converges quadratically, so a step this small leaves an error of about 1e-10.
STEP_TOLERANCE = 1e-5
_DAMPING = 1e-12
_ROWS_PER_RECORD = 4
_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class LogisticSettings:
    l2_penalty: float = 1.0


@dataclass(frozen=True)
class LogisticProblem:
    """Minimise weighted log loss + ``l1`` * sum(|b|) + ``l2`` * sum(b^2) / 2 over one group's rows.

    The intercept is not penalised. ``columns`` selects the features. Rows whose ``part`` equals ``held_out``
    are excluded, which lets cross-validation folds share the same rows.
    """

    group: int
    columns: tuple[int, ...]
    l1: float = 0.0
    l2: float = 0.0
    class_weights: tuple[float, float] = (1.0, 1.0)
    held_out: int | None = None


def _derivatives(
    problems: Sequence[LogisticProblem], points: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute one block's unpenalised loss, gradient and flattened Hessian for problems with the same columns.

    Each row of the block is an outcome followed by the standardised features.
    """
    outcome = block[:, 0].copy()
    design = block.T[[0, *(column + 1 for column in problems[0].columns)]]
    design[0] = 1
    weight = np.array([problem.class_weights for problem in problems]).take(
        outcome.astype(np.intp), axis=1
    )
    margin = points @ design
    min_odds = np.exp(-np.abs(margin))
    log_partition = np.maximum(margin, 0) + np.log1p(min_odds)
    curvatures = weight * min_odds / (1 + min_odds) ** 2
    loss = np.vecdot(weight, log_partition - outcome * margin)
    rows = np.ascontiguousarray(design.T)
    gradient = (weight * (np.exp(margin - log_partition) - outcome)) @ rows
    return np.column_stack(
        [
            loss,
            gradient,
            [((design * curvature) @ rows).ravel() for curvature in curvatures],
        ]
    )


def _iter_batch_parts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.Array]]:
    """Yield ``(group, part, values)`` for each distinct group and part in a batch."""
    groups = batch["group"].to_numpy()
    folds = batch["part"].to_numpy()
    for group in np.unique(groups).tolist():
        for fold in np.unique(folds[groups == group]).tolist():
            yield group, fold, batch["values"].filter(
                (groups == group) & (folds == fold)
            )


def _serialize_block(block: np.ndarray) -> pa.Array:
    """Pack a few rows into each binary value, since Spark copies binary in bulk but converts arrays per element."""
    offsets = (
        np.append(np.arange(0, len(block), _ROWS_PER_RECORD), len(block))
        * block[0].nbytes
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(block.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _deserialize_block(records: pa.Array, width: int) -> np.ndarray:
    _, offsets, data = records.cast(pa.binary()).buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [records.offset, records.offset + len(records)]
    ]
    return np.frombuffer(data[start:end], float).reshape(-1, width)


def _feature_sign_search(
    hessian: np.ndarray, linear: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise b'Hb / 2 + linear'b + sum(l1 * |b|) by feature-sign search (Lee et al. 2007)."""
    point = start.copy()
    signs = np.sign(start) * (l1 > 0)
    for _ in range(20 * len(point)):
        active = (signs != 0) | (l1 == 0)
        target = np.zeros_like(point)
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], -(linear + l1 * signs)[active]
        )
        sign_flips = np.flatnonzero(target * signs < 0)
        if len(sign_flips):
            step_sizes = point[sign_flips] / (point[sign_flips] - target[sign_flips])
            point += step_sizes.min() * (target - point)
            point[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        point = target
        gradient = hessian @ target + linear
        kkt_violation = np.where(active, 0.0, np.abs(gradient) - l1 * (1 + 1e-9))
        if kkt_violation.max() <= 0:
            break
        signs[kkt_violation.argmax()] = -np.sign(gradient[kkt_violation.argmax()])
    return point


class _NewtonSolver:
    """Damped Newton solver for one problem. The next scan must evaluate the derivatives at ``point``."""

    def __init__(self, problem: LogisticProblem, start: np.ndarray | None):
        penalised = np.arange(len(problem.columns) + 1) > 0
        self.l1 = problem.l1 * penalised
        self.l2 = problem.l2 * penalised
        self.point = np.zeros(len(penalised)) if start is None else start
        self.best_point = self.point
        self.best_objective = np.inf
        self.finished = False

    def advance(self, sums: np.ndarray) -> None:
        point, size = self.point, len(self.point)
        objective = sums[0] + self.l1 @ np.abs(point) + self.l2 @ point**2 / 2
        if objective > self.best_objective * (1 + 1e-12):
            self.point = (point + self.best_point) / 2
            return
        stalled = objective > self.best_objective * (1 - 1e-14)
        self.best_point, self.best_objective = point, objective
        hessian = sums[size + 1 :].reshape(size, size) + np.diag(self.l2)
        hessian += np.eye(size) * _DAMPING * hessian.trace()
        gradient = sums[1 : size + 1] + self.l2 * point
        self.point = _feature_sign_search(
            hessian, gradient - hessian @ point, self.l1, point
        )
        self.finished = stalled or np.abs(self.point - point).max() < STEP_TOLERANCE


@dataclass(frozen=True)
class Design:
    """Cached design matrix. Each row is imputed and standardised using the training set indexed by its ``group``."""

    rows: DataFrame
    sets: Sequence[TrainingSet]

    @classmethod
    @contextmanager
    def of(cls, rows: DataFrame, sets: Sequence[TrainingSet]) -> Iterator["Design"]:
        """Build the design matrix and cache it for the duration of the context.

        ``rows`` must contain ``group``, ``outcome``, the features and, for cross-validation, the fold in ``part``.
        """
        inputs = [Inputs.of(training, all_features(sets)) for training in sets]
        means = [[stats.mean for stats in training.facts.values()] for training in sets]
        stddevs = [
            [stats.deviation or np.inf for stats in training.facts.values()]
            for training in sets
        ]

        def standardise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group, fold, raw_values in chain.from_iterable(
                map(_iter_batch_parts, batches)
            ):
                matrix = as_matrix(raw_values)
                values = (inputs[group].pick(matrix[:, 1:]) - means[group]) / stddevs[
                    group
                ]
                records = _serialize_block(np.column_stack([matrix[:, 0], values]))
                keys = [np.full(len(records), key, np.int32) for key in (group, fold)]
                yield pa.record_batch([*keys, records], ["group", "part", "values"])

        fold = col("part") if "part" in rows.columns else lit(-1)
        raw_df = rows.select(
            "group",
            fold.alias("part"),
            matrix_row(["outcome"], all_features(sets)).alias("values"),
        )
        cached_df = raw_df.mapInArrow(
            standardise, "`group` int, part int, values binary"
        ).persist()
        try:
            yield cls(cached_df, sets)
        finally:
            cached_df.unpersist()

    def _scan(
        self, points: dict[int, tuple[LogisticProblem, np.ndarray]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return each problem's ID and its :func:`_derivatives` at the given point, summed over all rows."""
        widths = [len(training.features) + 1 for training in self.sets]

        def sum_derivatives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for group, fold, records in chain.from_iterable(
                map(_iter_batch_parts, batches)
            ):
                rows, by_columns = _deserialize_block(records, widths[group]), {}
                for problem_id, (problem, point) in points.items():
                    if problem.group == group and problem.held_out != fold:
                        by_columns.setdefault(problem.columns, []).append(
                            (problem_id, problem, point)
                        )
                blocks = np.array_split(rows, math.ceil(len(rows) / _ROWS_PER_BATCH))
                for problem_ids, problems, weights in (
                    zip(*entries, strict=True) for entries in by_columns.values()
                ):
                    totals = sum(
                        _derivatives(problems, np.array(weights), block)
                        for block in blocks
                    )
                    for problem_id, total in zip(problem_ids, totals, strict=True):
                        sums[problem_id] = sums.get(problem_id, 0) + total
            for problem_id, total in sums.items():
                yield pa.record_batch(
                    {"cell": (problem_id << 32) + np.arange(len(total)), "part": total}
                )

        partial_sums_df = self.rows.mapInArrow(
            sum_derivatives, "cell long, part double"
        )
        totals = (
            partial_sums_df.groupBy("cell")
            .agg(F.sum("part").alias("total"))
            .toArrow()
            .sort_by("cell")
        )
        problem_ids, offsets = np.unique(
            totals["cell"].to_numpy() >> 32, return_index=True
        )
        return zip(
            problem_ids.tolist(),
            np.split(totals["total"].to_numpy(), offsets[1:]),
            strict=True,
        )

    def solve(
        self,
        problems: Sequence[LogisticProblem],
        starts: Sequence[np.ndarray] | None = None,
    ) -> list[np.ndarray]:
        """Return each problem's fitted intercept followed by its coefficients. Each needs rows of both classes."""
        solvers = [
            _NewtonSolver(*pair)
            for pair in zip(problems, starts or [None] * len(problems), strict=True)
        ]
        for _ in range(MAX_SCANS):
            points = {
                i: (problems[i], solver.point)
                for i, solver in enumerate(solvers)
                if not solver.finished
            }
            if not points:
                return [solver.point for solver in solvers]
            for problem_id, sums in self._scan(points):
                if not np.isfinite(sums).all():
                    raise ArithmeticError(
                        "Logistic regression needs finite feature values"
                    )
                solvers[problem_id].advance(sums)
        raise ArithmeticError(
            f"Logistic regression did not converge in {MAX_SCANS} scans"
        )


def log_odds(training: TrainingSet, weights: np.ndarray) -> Column:
    """Build a log-odds column from the intercept and coefficients returned by :meth:`Design.solve`."""
    intercept, *coefficients = weights.tolist()
    terms = zip(training.standardised().values(), coefficients, strict=True)
    return sum((value * coefficient for value, coefficient in terms), lit(intercept))


def fit_logistic_models(
    rows: DataFrame, requests: Sequence[tuple[TrainingSet, LogisticSettings]]
) -> list[Column]:
    """Fit class-balanced models on training sets that have both classes, and return their probability columns."""
    sets = [training for training, _ in requests]
    problems = [
        LogisticProblem(
            group,
            tuple(range(len(training.features))),
            l2=settings.l2_penalty,
            class_weights=training.balanced_weights,
        )
        for group, (training, settings) in enumerate(requests)
    ]
    with Design.of(explode_training_sets(rows, sets), sets) as design:
        return [
            sigmoid(log_odds(*fit))
            for fit in zip(sets, design.solve(problems), strict=True)
        ]
