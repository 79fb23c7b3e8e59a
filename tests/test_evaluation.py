"""Test evaluation metrics and recalibration of logged scores."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pytest import approx

from duewatch import portfolio as p
from duewatch.errors import InputRefused
from duewatch.operators import metrics
from duewatch.operators.approximate import binned_ranking_metrics
from duewatch.plans import evaluation
from tests import brute_force
from tests.support import as_pandas, filter_by_period, read_frame


@pytest.fixture(scope="module")
def log(portfolio) -> pd.DataFrame:
    return (
        read_frame(portfolio, "score_log")
        .set_index("score_id")
        .dropna(subset=["score"])
    )


@pytest.fixture(scope="module")
def labelled(log) -> pd.DataFrame:
    return log.dropna(subset=[p.TARGET])


def make_scored_df(spark, outcomes, scores):
    return spark.createDataFrame(pa.table({"outcome": outcomes, "score": scores}))


def test_metrics_for_perfect_ranking(spark):
    result = metrics.evaluate(
        make_scored_df(spark, [0, 0, 1, 1], [0.1, 0.2, 0.7, 0.8]), threshold=0.5
    ).first()
    assert (
        result.precision,
        result.recall,
        result.roc_auc,
        result.brier,
        result.ece,
    ) == approx((1, 1, 1, 0.045, 0.2))


def test_top_capture_and_uninterpolated_average_precision(spark):
    curve = metrics.score_curve(
        make_scored_df(spark, [1, 0, 1, 0, 1], [0.9, 0.8, 0.7, 0.2, 0.1]), []
    )
    result = curve.agg(
        metrics.top_capture(0.4), metrics.roc_auc(), metrics.average_precision()
    ).first()
    assert tuple(result) == approx((1 / 3, 0.5, 34 / 45))


def test_metrics_handle_ties_boundary_scores_and_single_class(
    spark, portfolio, labelled, tiny_blocks
):
    result = as_pandas(
        evaluation.labelled_performance(spark, portfolio), "period", "model_name"
    )
    for period in (p.DEVELOPMENT, p.HOLDOUT):
        for model, rows in filter_by_period(labelled, period).groupby("model_name"):
            expected = brute_force.core_metrics(rows[p.TARGET], rows.score)
            assert result.loc[(period.name, model), list(expected)].to_dict() == approx(
                expected, nan_ok=True
            )


def test_rejects_periods_with_unreliable_labels(spark, portfolio):
    with pytest.raises(InputRefused, match="late"):
        evaluation.labelled_performance(spark, portfolio, [p.HOLDOUT, p.LATE])


def test_threshold_falls_back_to_max_f1_when_target_is_unreachable(spark):
    df = make_scored_df(spark, [0, 0, 1, 0, 1], [0.9, 0.8, 0.7, 0.2, 0.1])
    result = metrics.choose_threshold(df, [], 0.9, 0.5).first()
    assert tuple(result) == (0.1, "fallback_max_f1", 0.4, 1.0, approx(4 / 7))


def test_supports_custom_group_metrics(spark, small_data):
    custom_metrics = {"highest": lambda outcome, score: F.max(score)}
    result = (
        as_pandas(evaluation.segment_error_trend(spark, small_data, custom_metrics))
        .groupby("model_name")
        .highest.max()
    )
    assert result.equals(
        read_frame(small_data, "score_log").groupby("model_name").score.max()
    )


def test_approx_ranking_metrics_are_within_error_bounds(spark, portfolio, labelled):
    result = as_pandas(
        evaluation.approx_ranking_metrics(spark, portfolio), "model_name", "week_start"
    )
    rows = filter_by_period(labelled, p.LABELLED)
    by_model_week = rows.groupby(
        ["model_name", rows.pdate.map(lambda day: day - timedelta(day.weekday()))]
    )
    assert len(result) == len(by_model_week)
    for key, group in by_model_week:
        row, outcomes = result.loc[key], group[p.TARGET]
        assert (row.row_count, row.delinquent_rows) == (len(group), outcomes.sum())
        assert row.roc_auc == approx(
            brute_force.roc_auc(outcomes, group.score), abs=0.002, nan_ok=True
        )
        assert row.top20_capture == approx(
            brute_force.top_capture(outcomes, group.score), abs=0.01, nan_ok=True
        )


def test_binned_metrics_rank_scores_concentrated_in_one_bin(spark):
    df = make_scored_df(
        spark, [0] * 80 + [1] * 20, 0.5 + np.arange(100) * 1e-9
    ).withColumn("model", lit("crowded"))
    result = binned_ranking_metrics(df, ["model"]).first()
    assert (result.roc_auc, result.top20_capture) == (1, 1)


def assert_recalibrated(
    actual: pd.DataFrame, log: pd.DataFrame, models: tuple[str, ...], reference_fn
) -> None:
    assert actual.index.equals(filter_by_period(log, p.HOLDOUT).index)
    for model in models:
        calibration = (
            filter_by_period(log, p.CALIBRATION)
            .query("model_name == @model")
            .dropna(subset=[p.TARGET])
        )
        rows = actual[actual.model_name == model]
        assert rows.calibrated_score.to_numpy() == approx(
            reference_fn(calibration.score, calibration[p.TARGET], rows.score)
        )


@pytest.mark.parametrize("in_blocks", [False, True])
def test_isotonic_calibration_matches_brute_force(
    spark, portfolio, log, request, in_blocks
):
    if in_blocks:
        request.getfixturevalue("tiny_blocks")
    result = as_pandas(evaluation.isotonic_calibration(spark, portfolio), "score_id")
    assert_recalibrated(
        result, log, ("smooth", "coarse", "untested"), brute_force.isotonic
    )


def test_platt_calibration_requires_both_classes(spark, portfolio, log):
    result = as_pandas(evaluation.platt_calibration(spark, portfolio), "score_id")
    assert_recalibrated(result, log, ("smooth", "coarse"), brute_force.platt)
    assert result[result.model_name == "untested"].calibrated_score.isna().all()


def test_recalibration_window_summary_matches_brute_force_across_folds(
    spark, portfolio, labelled
):
    comparisons = []
    for model, rows in labelled.groupby("model_name"):
        for fold in p.FORWARD_FOLDS:
            for days in p.CALIBRATION_WINDOW_DAYS:
                window, validation = filter_by_period(
                    rows, fold.days_before(days, "window")
                ), filter_by_period(rows, fold)
                if window[p.TARGET].nunique() == 2:
                    recalibrated = brute_force.platt(
                        window.score, window[p.TARGET], validation.score
                    )
                    score_variants = validation.score.clip(1e-6, 1 - 1e-6), recalibrated
                    rate_mismatch = abs(
                        validation[p.TARGET].mean() - window[p.TARGET].mean()
                    )
                    brier_scores = [
                        brute_force.brier(validation[p.TARGET], scores)
                        for scores in score_variants
                    ]
                    comparisons.append(
                        (model, days, fold.name, rate_mismatch, *brier_scores)
                    )
    table = pd.DataFrame(
        comparisons,
        columns=["model", "days", "fold", "rate_mismatch", "raw_brier", "platt_brier"],
    )
    table["won"] = table.platt_brier == table.groupby(
        ["model", "fold"]
    ).platt_brier.transform("min")
    expected = table.groupby(["model", "days"])

    result = as_pandas(
        evaluation.recalibration_window_summary(spark, portfolio),
        "model_name",
        "window_days",
    )
    assert result.folds_won.to_dict() == expected.won.sum().to_dict()
    for name in ("rate_mismatch", "raw_brier", "platt_brier"):
        assert result[f"mean_{name}"].to_dict() == approx(
            expected[name].mean().to_dict()
        )
