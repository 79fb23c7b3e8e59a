"""Isotonic and Platt calibration, fitted for many groups of ``(score, outcome)`` rows at once."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    rand,
    sequence,
    struct,
    when,
)

from duewatch.functions.matrices import iter_chunk_slices
from duewatch.functions.probability import clip_probability, logit, sigmoid
from duewatch.functions.values import clip
from duewatch.models.logistic import STEP_TOLERANCE, MAX_SCANS
from duewatch.operators.metrics import probability_metrics, count_outcomes_by_score
from duewatch.operators.ordering import (
    BLOCK,
    GROUP,
    group_key,
    groups_fit_in_block,
    sort_into_blocks,
    materialize_if_large,
)
from duewatch.operators.ranking import group_score_spans, count_span_outcomes
from duewatch.sources.storage import materialize

_POOL_COLUMNS = ("low", "high", "positives", "rows")
_SCORE_BUCKETS = 256


def _pool_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent score ranges of one group until their outcome rates are strictly increasing."""
    columns = [pools[name].to_numpy() for name in _POOL_COLUMNS]
    order, stack = columns[0].argsort(), []
    # Convert in chunks: a whole block would take several times as much memory as Python objects.
    chunks = (
        zip(*(column[order[chunk]].tolist() for column in columns))
        for chunk in iter_chunk_slices(len(order))
    )
    for low, high, positives, row_count in chain.from_iterable(chunks):
        while stack and stack[-1][2] * row_count >= positives * stack[-1][3]:
            low, _, previous_positives, previous_row_count = stack.pop()
            positives = positives + previous_positives
            row_count = row_count + previous_row_count
        stack.append((low, high, positives, row_count))
    keys = {name: pools[name][: len(stack)] for name in pools.column_names}
    return pa.table(
        keys | dict(zip(_POOL_COLUMNS, zip(*stack), strict=True)), pools.schema
    )


def _pool_span(runs: pa.Table) -> pa.Table:
    """Merge a span's adjacent pools with non-increasing outcome rates, repeating while a pass removes over 10%."""
    scores, positives, negatives = count_span_outcomes(runs)
    low, high, row_counts, previous_num_pools = (
        scores,
        scores,
        positives + negatives,
        np.inf,
    )
    while 1 < len(row_counts) < 0.9 * previous_num_pools:
        starts = np.flatnonzero(np.diff(positives / row_counts, prepend=-1) > 0)
        previous_num_pools = len(row_counts)
        low = low[starts]
        high = np.maximum.reduceat(high, starts)
        positives, row_counts = np.add.reduceat(positives, starts), np.add.reduceat(
            row_counts, starts
        )
    keys = {
        name: pa.repeat(runs[name][0], len(row_counts))
        for name in runs.column_names[: runs.column_names.index(BLOCK)]
    }
    return pa.table(
        keys | dict(zip(_POOL_COLUMNS, (low, high, positives, row_counts), strict=True))
    )


def _initial_pools(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build one pool per distinct score.

    For large groups, scores are shuffled as packed arrays and merged immediately, avoiding a row per score.
    """
    pools = count_outcomes_by_score(scored, by).selectExpr(
        *by,
        "score AS low",
        "score AS high",
        "positives",
        "positives + negatives AS rows",
    )
    if groups_fit_in_block(scored, by):
        return materialize_if_large(pools)
    # Adding zero normalizes -0.0 to 0.0, matching groupBy.
    scores = expr("array(coalesce(score + 0D, double('NaN'))) AS scores")
    labelled_scores = scored.filter("outcome IN (0, 1)").select(
        *by, lit(0).alias(BLOCK), "outcome", scores
    )
    schema = pools.withColumns(
        {bound: col(bound).cast("double") for bound in ("low", "high")}
    ).schema.toNullable()
    return materialize(
        group_score_spans(labelled_scores, [*by, BLOCK], rand(0)).applyInArrow(
            _pool_span, schema
        )
    )


def fit_isotonic(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing least-squares regression per group and return its knots ``(*by, raw, calibrated)``.

    Pooling adjacent violators gives the same result in any merge order, so it runs on bounded blocks of
    sorted scores, then on blocks of the resulting pools, until each group's pools fit in a single block
    or no more pools merge. A large ``scored`` is also scanned for group counts and for sampling.
    """
    pools = _initial_pools(scored, by)

    def pool_within_blocks(ranges: DataFrame, block: Column) -> DataFrame:
        blocks = ranges.select(*by, *_POOL_COLUMNS, block.alias(BLOCK))
        return (
            blocks.groupBy(*by, BLOCK)
            .applyInArrow(_pool_violators, blocks.schema)
            .drop(BLOCK)
        )

    while not groups_fit_in_block(pools, by):
        previous_pools = pools
        pools = materialize(
            pool_within_blocks(sort_into_blocks(pools, by, ["low"]), col(BLOCK))
        )
        if pools.count() == previous_pools.count():
            break
    return materialize(
        pool_within_blocks(pools, lit(0)).select(
            *by,
            explode(array_distinct(array("low", "high"))).alias("raw"),
            (col("positives") / col("rows")).alias("calibrated"),
        )
    )


def _score_bucket(score: str) -> Column:
    return floor(clip(score, 0.0, 1.0) * _SCORE_BUCKETS)


def apply_isotonic(
    scored: DataFrame, knots: DataFrame, by: Sequence[str], name: str
) -> DataFrame:
    """Add the calibrated score as ``name``: linear between knots, constant outside, null for groups with no knots.

    Each segment between knots is exploded into every score bucket it overlaps, which turns the range
    lookup into an equi-join with few candidates per row.
    """
    knot_window = Window.partitionBy(*by).orderBy("raw")
    infinity = lit(float("inf"))

    def build_segment(*coordinates: Column) -> Column:
        return struct(
            *[
                coordinate.alias(field)
                for coordinate, field in zip(
                    coordinates, ("_x0", "_x1", "_y0", "_y1"), strict=True
                )
            ]
        )

    raw = col("raw")
    calibrated = col("calibrated")
    next_raw = lead(raw).over(knot_window)
    next_calibrated = lead(calibrated).over(knot_window)
    next_segment = build_segment(
        raw,
        coalesce(next_raw, infinity),
        calibrated,
        coalesce(next_calibrated, calibrated),
    )
    lower_tail = when(
        lag(raw).over(knot_window).isNull(),
        build_segment(-infinity, raw, calibrated, calibrated),
    )
    segments = (
        knots.select(
            group_key(by).alias(GROUP),
            array(lower_tail, next_segment).alias("_segments"),
        )
        .select(GROUP, inline("_segments"))
        .withColumn(
            "_cell", explode(sequence(_score_bucket("_x0"), _score_bucket("_x1")))
        )
    )

    keys_match = (group_key(by) == col(GROUP)) & (
        _score_bucket("score") == col("_cell")
    )
    interpolated = expr(
        "if(_y0 = _y1, _y0, least(_y1, _y0 + (_y1 - _y0) * (score - _x0) / (_x1 - _x0)))"
    )
    joined = scored.join(
        segments, keys_match & expr("score >= _x0 AND score < _x1"), "left"
    )
    return joined.select(*scored.columns, interpolated.alias(name))


def _platt_step(counts: DataFrame, models: DataFrame) -> DataFrame:
    """Take one Newton step per group, or backtrack by half of the previous step if it increased the loss."""
    margin = "(slope * x + intercept)"
    probability = f"(1 / (1 + exp(-{margin})))"
    log_partition = f"(greatest({margin}, 0) + log1p(exp(-abs({margin}))))"
    residual = f"(rows * {probability} - positives)"
    curvature = f"(rows * ({probability} * (1 - {probability}) + 1e-14))"
    aggregations = {
        "loss": f"sum(rows * {log_partition} - positives * {margin}) + slope * slope / 2",
        "g0": f"sum({residual})",
        "g1": f"sum({residual} * x) + slope",
        "h00": f"sum({curvature})",
        "h01": f"sum({curvature} * x)",
        "h11": f"sum({curvature} * x * x) + 1",
    }
    loss_increased = "loss > least_loss * (1 + 1e-12)"
    updates = {"least_loss": least("loss", "least_loss")}
    for name, numerator in (
        ("intercept", "h01 * g1 - h11 * g0"),
        ("slope", "h01 * g0 - h00 * g1"),
    ):
        step = f"if({loss_increased}, {name}_step / 2, ({numerator}) / (h00 * h11 - h01 * h01))"
        updates |= {
            f"{name}_step": expr(step),
            name: expr(f"{name} + if({loss_increased}, -1, 1) * {step}"),
        }
    aggregated = (
        counts.join(models, GROUP)
        .groupBy(*models.columns)
        .agg(*[expr(f"{sql} AS {alias}") for alias, sql in aggregations.items()])
    )
    return materialize(aggregated.withColumns(updates).drop(*aggregations))


def fit_platt(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit each group's ``slope`` and ``intercept`` by L2-regularized logistic regression on the score's log-odds.

    Also returns ``calibration_rows`` and ``calibration_rate``. Groups missing a class are omitted. The coefficients
    stay in a DataFrame and each step aggregates counts per distinct score, so this scales to many or very large groups.
    """
    columns = (
        group_key(by).alias(GROUP),
        logit("score").alias("x"),
        expr("positives + negatives AS rows"),
    )
    counts = materialize(
        count_outcomes_by_score(scored, by).select(*columns, "positives")
    )
    initial_state = {
        "slope": lit(0.0),
        "intercept": logit("calibration_rate"),
        "least_loss": lit(float("inf")),
    }
    models = materialize(
        counts.groupBy(GROUP)
        .agg(
            expr("sum(rows) AS calibration_rows"),
            expr("sum(positives) / sum(rows) AS calibration_rate"),
        )
        .filter("calibration_rate > 0 AND calibration_rate < 1")
        .withColumns(
            initial_state | dict.fromkeys(("slope_step", "intercept_step"), lit(0.0))
        )
    )
    for _ in range(MAX_SCANS):
        models = _platt_step(counts, models)
        if models.filter(
            greatest(F.abs("slope_step"), F.abs("intercept_step")) >= STEP_TOLERANCE
        ).isEmpty():
            keys = [col(GROUP)[key].alias(key) for key in by]
            return models.select(
                *keys, "calibration_rows", "calibration_rate", "intercept", "slope"
            )
    raise ArithmeticError(f"Platt calibration did not converge in {MAX_SCANS} scans")


def platt_score(score: Column | str = "score") -> Column:
    """Apply Platt scaling to a score using the row's ``slope`` and ``intercept`` columns."""
    return sigmoid(col("slope") * logit(score) + col("intercept"))


def apply_platt(
    scored: DataFrame, maps: DataFrame, by: Sequence[str], name: str
) -> DataFrame:
    """Add the score calibrated by the group's :func:`fit_platt` model as ``name``; null for groups with no model."""
    coefficients = maps.select(group_key(by).alias(GROUP), "slope", "intercept")
    joined = scored.join(coefficients, group_key(by) == col(GROUP), "left")
    return joined.select(*scored.columns, platt_score().alias(name))


def compare_platt_windows(
    scored: DataFrame, by: Sequence[str], window_days: Sequence[int]
) -> DataFrame:
    """Compare a fold's calibration metrics before and after Platt scaling, per group and ``window_days``.

    ``lead_days`` is the number of days by which a row precedes its fold; it is 0 or less for rows in the fold.
    Metric columns are named ``raw_`` or ``platt_`` followed by ``brier``, ``ece`` or ``abs_gap``. Windows
    missing a class are omitted, and an empty fold gives null metrics.
    """
    keys = [*by, "window_days"]
    windows = scored.withColumn("window_days", explode(lit(list(window_days))))
    models = fit_platt(windows.filter("lead_days BETWEEN 1 AND window_days"), keys)
    score_versions = [
        clip_probability("score").alias("raw"),
        platt_score().alias("platt"),
    ]
    metrics = (
        count_outcomes_by_score(scored.filter("lead_days <= 0"), by)
        .join(models, list(by))
        .unpivot([*keys, "positives", "negatives"], score_versions, "version", "score")
        .groupBy(*keys, "version")
        .agg(*probability_metrics())
        .withColumn("abs_gap", F.abs("gap"))
        .groupBy(*keys, col("row_count").alias("eval_rows"), "observed_rate")
        .pivot("version", ["raw", "platt"])
        .agg(*[F.max(name).alias(name) for name in ("brier", "ece", "abs_gap")])
    )
    rate_mismatch = F.abs(col("observed_rate") - col("calibration_rate"))
    return (
        models.join(metrics, keys, "left")
        .fillna(0, ["eval_rows"])
        .withColumn("rate_mismatch", rate_mismatch)
    )
