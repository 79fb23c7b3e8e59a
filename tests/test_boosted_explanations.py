"""Test explanations of a boosted package, whose trees are additive in log-odds, by rescoring modified loans."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from duewatch import portfolio as p
from duewatch.models.boosting import BoostingSettings
from duewatch.models.trials import PLATT, train_package
from duewatch.plans import explanation
from duewatch.plans.inputs import training_rows
from duewatch.sources.packages import load_package, save_package
from tests.support import as_pandas, filter_by_period

FEATURES = list(p.SCORING_FEATURES)


@pytest.fixture(scope="module")
def saved(spark, portfolio, tmp_path_factory) -> str:
    df = training_rows(spark, portfolio)
    package_path = str(tmp_path_factory.mktemp("boosted"))
    splits = (
        df.where(period.contains("day")) for period in (p.TRAINING, p.CALIBRATION)
    )
    package, _ = train_package(
        *splits, FEATURES, BoostingSettings(trees=30, max_depth=3), "1", PLATT
    )
    save_package(spark, package, package_path)
    return package_path


@pytest.fixture(scope="module")
def holdout(loans) -> pd.DataFrame:
    return filter_by_period(loans, p.HOLDOUT)[FEATURES].astype(float)


def score_with_saved_package(
    spark, package_path: str, rows: pd.DataFrame
) -> pd.DataFrame:
    return as_pandas(
        load_package(spark, package_path).score(
            spark.createDataFrame(rows.reset_index())
        ),
        "row_id",
    )


def test_shap_values_sum_to_raw_score_log_odds(spark, portfolio, saved, holdout):
    by_loan = as_pandas(
        explanation.shap_values(spark, portfolio, saved), "row_id", "feature"
    ).groupby("row_id")
    raw_scores = score_with_saved_package(spark, saved, holdout).raw_score.to_numpy()
    assert by_loan.raw_score.max().to_numpy() == approx(raw_scores)
    assert (by_loan.base_value.max() + by_loan.shap_value.sum()).to_numpy() == approx(
        np.log(raw_scores / (1 - raw_scores))
    )


def test_median_sensitivity_matches_rescored_loans(spark, portfolio, saved, holdout):
    result = as_pandas(
        explanation.median_sensitivity(spark, portfolio, saved), "feature", "row_id"
    )
    top_feature = result.risk_change.abs().groupby("feature").mean().idxmax()
    effects = result.loc[top_feature]
    rows = holdout.loc[effects.index]
    before, after = (
        score_with_saved_package(spark, saved, pdf).score.to_numpy()
        for pdf in (rows, rows.assign(**{top_feature: np.nan}))
    )
    assert effects.baseline_risk.to_numpy() == approx(
        before
    ) and effects.reference_risk.to_numpy() == approx(after)


def test_counterfactuals_flip_the_prediction(spark, portfolio, saved, holdout):
    result = as_pandas(
        explanation.counterfactual_single(spark, portfolio, package_path=saved),
        "row_id",
    ).query("found")
    modified = holdout.loc[result.index].copy()
    for change in result.itertuples():
        modified.loc[change.Index, change.feature] = change.to_value
    before, after = (
        score_with_saved_package(spark, saved, rows).score
        for rows in (holdout.loc[result.index], modified)
    )
    assert len(result) and result.new_score.to_numpy() == approx(after.to_numpy())
    assert ((before >= p.OPERATING_THRESHOLD) != (after >= p.OPERATING_THRESHOLD)).all()
