"""Tests for explanations and what-if analyses against a brute-force reference model."""

import math
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from duewatch import portfolio as p
from duewatch.plans import explanation, scenarios
from duewatch.plans.inputs import load_valid_loans
from tests import brute_force, made_up
from tests.support import (
    as_pandas,
    assert_same_rows,
    create_data_dir,
    filter_by_period,
    read_frame,
    read_table,
    read_output,
)

FEATURES = list(p.SCORING_FEATURES)


@pytest.fixture(scope="module")
def few(tmp_path_factory) -> str:
    loans = made_up.make_loan_features(300, seed=5)
    packages = made_up.make_package_table(made_up.package(loans))
    return create_data_dir(
        tmp_path_factory.mktemp("few"), loan_features=loans, model_packages=packages
    )


@pytest.fixture(scope="module")
def package(few) -> brute_force.ReferencePackage:
    return brute_force.ReferencePackage(
        read_table(few, "model_packages").to_pylist()[0]
    )


@pytest.fixture(scope="module")
def cases(few) -> pd.DataFrame:
    return read_frame(few, "loan_features").set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def holdout(cases, package) -> dict[int, dict]:
    rows = filter_by_period(cases, p.HOLDOUT)
    return dict(zip(rows.index, package.filled(rows), strict=True))


@pytest.fixture(scope="module")
def contributions(holdout, package) -> pd.DataFrame:
    return pd.DataFrame(
        {row_id: package.shapley(row) for row_id, row in holdout.items()}
    ).T


def test_shap_values_match_subset_enumeration(
    spark, few, package, holdout, contributions
):
    actual = as_pandas(explanation.shap_values(spark, few), "row_id", "feature")
    assert actual.shap_value.unstack()[FEATURES].to_numpy() == approx(
        contributions.to_numpy(), abs=1e-12
    )
    assert actual.feature_value.unstack().to_dict("index") == holdout
    assert actual.base_value.to_numpy() == approx(package.worth({}, ()))
    assert actual.raw_score.groupby("row_id").max().tolist() == approx(
        list(map(package.raw, holdout.values()))
    )


def test_global_importance_averages_over_all_loans(spark, few, cases, contributions):
    actual = as_pandas(
        explanation.shap_global_importance(spark, few), "period", "feature"
    )
    assert (
        actual.loc["development"].row_count
        == len(filter_by_period(cases, p.DEVELOPMENT))
    ).all()
    expected = contributions.abs().mean().sort_values(ascending=False, kind="stable")
    ranked = actual.loc["holdout"].sort_values("importance_rank")
    assert ranked.index.tolist() == expected.index.tolist()
    assert ranked.mean_abs_shap.tolist() == approx(expected.tolist())
    assert ranked.mean_shap.to_dict() == approx(contributions.mean().to_dict())


def test_reason_codes_are_top_contributions_of_flagged_loans(
    spark, few, package, holdout, contributions
):
    actual = as_pandas(
        explanation.reason_codes(spark, few), "row_id", "importance_rank"
    )
    flagged = [
        row_id
        for row_id, row in holdout.items()
        if package.calibrated(row) >= p.OPERATING_THRESHOLD
    ]
    assert 0 < len(flagged) < len(holdout) and len(actual) == 5 * len(flagged)
    for row_id in flagged:
        expected = contributions.loc[row_id].sort_values(
            key=abs, ascending=False, kind="stable"
        )[:5]
        assert actual.loc[row_id].feature.tolist() == expected.index.tolist()
        assert actual.loc[row_id].direction.tolist() == [
            "increases" if x > 0 else "decreases" for x in expected
        ]


def test_case_explanations_cover_typical_and_borderline_loans(
    spark, few, package, holdout, contributions
):
    actual = as_pandas(
        explanation.case_explanations(spark, few), "case_name", "feature"
    )
    scores = pd.Series(
        {row_id: package.calibrated(row) for row_id, row in holdout.items()}
    )
    case_row_ids = actual.groupby("case_name").row_id.max()
    assert (
        len(actual) == 5 * 12
        and actual.feature_title["low_risk", "aon"] == "Days on the network"
    )
    assert scores[case_row_ids["just_above"]] == approx(
        scores[scores >= p.OPERATING_THRESHOLD].min()
    )
    assert scores[case_row_ids["just_below"]] == approx(
        scores[scores < p.OPERATING_THRESHOLD].max()
    )
    for case, row_id in case_row_ids.items():
        assert actual.loc[case].shap_value.to_dict() == approx(
            contributions.loc[row_id].to_dict(), abs=1e-12
        )


def find_nearest_counterfactual(
    package, train: pd.DataFrame, row: dict, features, quantiles, num_changes: int
) -> tuple | None:
    """Return the nearest counterfactual's distance, new score, features and values, or None if there is none."""
    imputed = pd.DataFrame(package.filled(train))
    scales = (imputed.quantile(0.75) - imputed.quantile(0.25)).clip(lower=1e-9)
    grids = {}
    for name in features:
        values = np.sort(train[name].dropna())
        positions = [
            math.ceil((len(values) - 1) * Fraction(str(q)) - Fraction(1, 2))
            for q in quantiles
        ]
        grids[name] = sorted(set(values[positions]))
    was_flagged = package.calibrated(row) >= p.OPERATING_THRESHOLD
    counterfactuals = []
    for names in combinations(features, num_changes):
        for values in product(*map(grids.get, names)):
            change = dict(zip(names, values, strict=True))
            score = package.calibrated(row | change)
            if (score >= p.OPERATING_THRESHOLD) != was_flagged:
                distance = sum(
                    abs(change[name] - row[name]) / scales[name] for name in names
                )
                counterfactuals.append((distance, score, names, values))
    counterfactuals.sort(
        key=lambda x: (round(x[0], 9), round(abs(x[1] - p.OPERATING_THRESHOLD), 12))
    )
    return counterfactuals[0] if counterfactuals else None


def test_counterfactuals_match_exhaustive_search(spark, few, package, cases, holdout):
    singles = as_pandas(explanation.counterfactual_single(spark, few), "row_id")
    pairs = as_pandas(explanation.counterfactual_pair(spark, few), "row_id")
    train = filter_by_period(cases, p.TRAINING)
    assert (
        singles.found.any()
        and pairs.found.any()
        and pairs.index.equals(singles.index[~singles.found])
    )
    for row_id, row in holdout.items():
        actual = singles.loc[row_id]
        assert actual.original_score == approx(package.calibrated(row))
        if best := find_nearest_counterfactual(
            package, train, row, FEATURES, explanation.SINGLE_FEATURE_GRID, 1
        ):
            assert (actual.distance, actual.new_score) == approx(best[:2])
            assert ((actual.feature,), (actual.to_value,), actual.from_value) == (
                *best[2:],
                row[actual.feature],
            )
            continue
        actual = pairs.loc[row_id]
        if best := find_nearest_counterfactual(
            package,
            train,
            row,
            p.INFLUENTIAL_FEATURES,
            explanation.FEATURE_PAIR_GRID,
            2,
        ):
            assert (actual.distance, actual.new_score) == approx(best[:2])
            assert (
                (actual.feature_1, actual.feature_2),
                (actual.to_value_1, actual.to_value_2),
            ) == best[2:]
        else:
            assert (
                not actual.found
                and actual.drop(["original_score", "found"]).isna().all()
            )


@pytest.fixture(scope="module")
def late_scores(spark, portfolio) -> tuple[pd.DataFrame, pd.Series]:
    package = brute_force.ReferencePackage(
        read_table(portfolio, "model_packages").to_pylist()[0]
    )
    valid_loans = as_pandas(load_valid_loans(spark, portfolio), p.SOURCE_ROW)
    late = filter_by_period(valid_loans, p.LATE)
    return valid_loans, pd.Series(
        map(package.calibrated, package.filled(late)), late.index
    ).clip(1e-6, 1 - 1e-6)


def test_scenarios_match_target_rates(spark, portfolio, late_scores):
    actual, (valid_loans, scores) = (
        as_pandas(scenarios.scenario_summary(spark, portfolio), "scenario"),
        late_scores,
    )
    targets = {
        "model_consistent": scores.mean(),
        "historical_prevalence_aligned": filter_by_period(valid_loans, p.LABELLED)[
            p.TARGET
        ].mean(),
        "holdout_stress_aligned": filter_by_period(valid_loans, p.HOLDOUT)[
            p.TARGET
        ].mean(),
    }
    assert (
        actual.target_mean.to_dict() == approx(targets)
        and actual.log_odds_shift["model_consistent"] == 0
    )
    for row in actual.itertuples():
        shifted = brute_force.sigmoid(brute_force.logit(scores) + row.log_odds_shift)
        assert row.row_count == len(scores) and shifted.mean() == approx(
            row.target_mean, abs=1e-10
        )
        assert (row.p05, row.p50, row.p95) == approx(
            np.quantile(shifted.clip(1e-6, 1 - 1e-6), [0.05, 0.5, 0.95])
        )


def test_scenario_labels_are_unbiased_and_deterministic(
    spark, portfolio, late_scores, tmp_path
):
    labels_df, (_, scores) = (
        scenarios.scenario_labels(spark, portfolio, str(tmp_path)),
        late_scores,
    )
    actual = as_pandas(labels_df, "scenario", p.SOURCE_ROW)
    assert len(actual) == 3 * len(scores) and actual.is_synthetic.all()
    assert actual.loc["model_consistent"].synthetic_probability.to_numpy() == approx(
        scores.to_numpy()
    )
    for _, band in actual.groupby(["scenario", actual.synthetic_probability > 0.2]):
        probs = band.synthetic_probability
        assert (
            abs(band.synthetic_delinquent_5d.sum() - probs.sum())
            < 4 * np.sqrt(probs @ (1 - probs)) + 1
        )
    assert not {p.CUSTOMER, p.LABEL, p.TARGET} & set(
        read_output(tmp_path, "synthetic/scenario_labels")
    )

    raw = read_table(portfolio, "loans_raw")
    reversed_inputs = {
        "loans_raw": raw[::-1],
        "model_packages": read_table(portfolio, "model_packages"),
    }
    assert_same_rows(
        scenarios.scenario_labels(
            spark, create_data_dir(tmp_path / "backwards", **reversed_inputs)
        ),
        labels_df,
    )
