"""Tests for the model and feature studies, run with production settings and evaluated on held-out loans."""

import numpy as np
import pandas as pd
from pytest import approx

from duewatch import portfolio as p
from duewatch.functions.dates import Period
from duewatch.models.forest import ForestSettings
from duewatch.models.trials import ISOTONIC, PLATT, UNCALIBRATED, Study, Trial
from duewatch.operators.splits import Split
from duewatch.plans import records
from duewatch.plans.inputs import training_rows
from tests import brute_force
from tests.support import as_pandas, filter_by_period, report

FOLDS = {
    fold.name: fold for fold in (*p.CALENDAR_FOLDS, *p.DEVELOPMENT_FOLDS, p.HOLDOUT)
}


def baseline_auc(loans: pd.DataFrame, *folds: Period) -> float:
    """Return the mean ROC AUC of the baseline a model must beat: ranking loans by fewest top-ups."""
    loans_by_fold = [filter_by_period(loans, fold) for fold in folds]
    return np.mean(
        [
            brute_force.roc_auc(
                fold_loans[p.TARGET], -fold_loans.cnt_ma_rech90.fillna(5)
            )
            for fold_loans in loans_by_fold
        ]
    )


def assert_valid_folds(
    results: pd.DataFrame, loans: pd.DataFrame, calibration_days: int = 0
) -> None:
    for row in results.reset_index().itertuples():
        fold = FOLDS[row.fold]
        calibration_count = len(
            filter_by_period(loans, fold.days_before(calibration_days, "calibrate"))
        )
        assert (
            row.train_rows
            == len(filter_by_period(loans, fold.everything_before("train")))
            - calibration_count
        )
        assert (row.eval_rows, row.observed_rate) == approx(
            tuple(filter_by_period(loans, fold)[p.TARGET].agg(["count", "mean"]))
        )
        assert row.roc_auc > baseline_auc(loans, fold)


def test_study_metrics_match_brute_force_for_each_calibration_method(spark, portfolio):
    splits = [Split.calibrated(fold, 7) for fold in p.DEVELOPMENT_FOLDS[1:]]
    trials = [
        Trial("small", ForestSettings(trees=10, max_depth=3), p.SCORING_FEATURES, split)
        for split in splits
    ]
    study = Study(training_rows(spark, portfolio), trials)
    results = as_pandas(
        study.results((UNCALIBRATED, PLATT, ISOTONIC)), "fold", "method"
    )
    for trial_index, scores in as_pandas(study.raw_scores).groupby("trial"):
        calibration_set, eval_set = (
            scores[scores.role == role] for role in ("calibrate", "evaluate")
        )
        assert (
            calibration_set.day.nunique() == 7
            and calibration_set.day.max()
            < splits[trial_index].evaluate.start
            == eval_set.day.min()
        )
        probabilities_by_method = {
            UNCALIBRATED: eval_set.score,
            PLATT: brute_force.platt(
                calibration_set.score, calibration_set.outcome, eval_set.score
            ),
            ISOTONIC: brute_force.isotonic(
                calibration_set.score, calibration_set.outcome, eval_set.score
            ),
        }
        for method, probabilities in probabilities_by_method.items():
            expected = brute_force.core_metrics(eval_set.outcome, probabilities)
            assert results.loc[
                (splits[trial_index].name, method), list(expected)
            ].to_dict() == approx(expected)


def assert_best_method_is_marked(results: pd.DataFrame) -> None:
    means = results.groupby(["model", "method"]).mean()
    assert set(means.index[means.is_best == 1]) == set(
        means.groupby("model").brier.idxmin()
    )
    auc_by_method = results.roc_auc.unstack("method")
    assert auc_by_method[PLATT].to_numpy() == approx(
        auc_by_method[UNCALIBRATED].to_numpy()
    )
