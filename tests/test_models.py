"""Tests for the forest, boosted and logistic models and the jobs that fit, package and retrain them."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, greatest, when
from pytest import approx

from duewatch import portfolio as p
from duewatch.errors import InputRefused
from duewatch.functions.probability import seeded_uniform
from duewatch.models import forest
from duewatch.models.boosting import (
    BoostingSettings,
    fit_boosted_trees,
    sample_features_and_rows,
)
from duewatch.models.forest import ForestSettings, bootstrap, fit_forests
from duewatch.models.logistic import LogisticSettings
from duewatch.models.preprocessing import TrainingSet, training_sets
from duewatch.models.samples import Samples
from duewatch.models.trees import TreeEnsemble
from duewatch.models.trials import PLATT, Study, Trial, train_package
from duewatch.operators.splits import Split
from duewatch.plans import training
from duewatch.plans.inputs import training_rows
from duewatch.sources import packages
from duewatch.sources.packages import load_package, save_package
from tests import brute_force, made_up
from tests.support import (
    as_pandas,
    assert_same_rows,
    create_data_dir,
    filter_by_period,
    read_frame,
    read_table,
    report,
    read_output,
)

FEATURES = list(p.SCORING_FEATURES)
SMALL_MODELS = {
    "forest": ForestSettings(trees=12, max_depth=None, min_leaf_rows=30),
    "boosted": BoostingSettings(trees=20, max_depth=3),
    "logistic": LogisticSettings(),
}


@pytest.fixture(scope="module")
def rows(spark, portfolio):
    return training_rows(spark, portfolio)


@pytest.fixture(scope="module")
def development(rows) -> TrainingSet:
    return training_sets(rows, [p.DEVELOPMENT], FEATURES)[0]


def make_small_study(rows) -> Study:
    split = Split.expanding(p.HOLDOUT)
    return Study(
        rows,
        [
            Trial(name, model, p.SCORING_FEATURES, split)
            for name, model in SMALL_MODELS.items()
        ],
    )


@pytest.fixture(scope="module")
def small_scores(rows) -> pa.Table:
    return make_small_study(rows).raw_scores.toArrow()


def assert_beats_baseline(
    outcomes: pd.Series, scores: pd.Series, top_ups: pd.Series
) -> None:
    assert scores.between(0, 1).all()
    assert brute_force.roc_auc(outcomes, scores) > brute_force.roc_auc(
        outcomes, -top_ups.fillna(top_ups.median())
    )


def iter_node_rows(
    trees: TreeEnsemble, values: np.ndarray, node: int, mask: np.ndarray
):
    """Yield each node in the subtree rooted at ``node`` with a mask of the rows that reach it."""
    yield node, mask
    left, right = trees.children[node]
    if left != node:
        goes_right = values[:, trees.feature[node]] > trees.threshold[node]
        yield from iter_node_rows(trees, values, left, mask & ~goes_right)
        yield from iter_node_rows(trees, values, right, mask & goes_right)


@pytest.fixture(scope="module")
def coarse(rows) -> tuple:
    """Discretize the features so that every distinct value is a candidate split threshold.

    Returns the DataFrame, its training set, and the feature and outcome arrays in sample order.
    """
    rounded_df = rows.withColumns({name: F.round(8 * asinh(name)) for name in FEATURES})
    (training_set,) = training_sets(rounded_df, [p.DEVELOPMENT], FEATURES)
    train = as_pandas(
        rounded_df.where(p.DEVELOPMENT.contains("day")).orderBy(
            seeded_uniform(0, "row_id")
        )
    )
    values = train[FEATURES].fillna(train[FEATURES].median()).to_numpy()
    return rounded_df, training_set, values, train.outcome.to_numpy()


def candidate_split_sums(values: np.ndarray, statistics: np.ndarray) -> np.ndarray:
    """Sum the statistics left and right of each distinct value of each column, with shape (2, statistics, splits)."""
    left = statistics @ np.hstack(
        [column[:, None] <= np.unique(column) for column in values.T]
    )
    return np.array([left, statistics.sum(axis=1, keepdims=True) - left])


def test_training_statistics_match_pandas(rows, loans):
    features = [*FEATURES, made_up.CONSTANT, made_up.NEVER_FILLED]
    actual, empty = training_sets(rows, [p.TRAINING, p.LATE], features)
    train = filter_by_period(loans, p.TRAINING)
    assert (actual.positives, actual.row_count, empty.row_count) == (
        train[p.TARGET].sum(),
        len(train),
        0,
    )
    for name in FEATURES:
        imputed = train[name].fillna(train[name].median())
        stats = actual.facts[name]
        assert stats.fill_value == approx(train[name].median())
        assert (stats.mean, stats.deviation) == approx(
            (imputed.mean(), imputed.std(ddof=0))
        )
    assert (
        actual.facts[made_up.CONSTANT].deviation
        == actual.facts[made_up.NEVER_FILLED].deviation
        == 0
    )


def test_forest_splits_minimize_impurity_on_bootstrap_sample(coarse):
    rounded_df, training_set, values, outcomes = coarse
    settings = ForestSettings(
        trees=3, max_depth=4, min_leaf_rows=40, features_per_split=len(FEATURES)
    )
    trees = next(fit_forests(rounded_df, [(training_set, settings)]))[0]
    for tree_index, root in enumerate(trees.roots):
        sample_counts, _ = bootstrap(settings, tree_index, len(values))
        assert sample_counts.sum() == len(values) and (
            sample_counts == 0
        ).mean() == approx(1 / np.e, abs=0.03)
        class_counts = np.array(
            [sample_counts * (1 - outcomes), sample_counts * outcomes]
        )
        statistics = np.vstack(
            [class_counts / class_counts.sum(axis=1, keepdims=True), sample_counts > 0]
        )
        node_masks = dict(iter_node_rows(trees, values, root, sample_counts > 0))
        assert len(node_masks) > 15
        for node, mask in node_masks.items():
            negatives, positives, size = statistics @ mask
            assert trees.cover[node] == size >= 40 and trees.value[node] == approx(
                positives / (negatives + positives)
            )
            if trees.children[node, 0] != node:
                chosen = np.array(
                    [statistics @ node_masks[child] for child in trees.children[node]]
                )[..., None]
                split_sums = candidate_split_sums(values[mask], statistics[:, mask])
                eligible = split_sums[..., (split_sums[:, 2] >= 40).all(axis=0)]
                impurities = [
                    (s[:, 0] * s[:, 1] / (s[:, 0] + s[:, 1])).sum(axis=0).min()
                    for s in (chosen, eligible)
                ]
                assert impurities[0] == approx(impurities[1])


def test_boosted_splits_maximize_gain_given_previous_trees(coarse):
    (rounded_df, training_set, values, outcomes), settings = coarse, BoostingSettings(
        trees=40
    )
    (trees,) = fit_boosted_trees(rounded_df, [(training_set, settings)])
    weights = np.where(outcomes, (1 - outcomes).sum() / outcomes.sum(), 1)
    margin = np.zeros(len(values))

    def score_splits(split_sums: np.ndarray) -> np.ndarray:
        return (split_sums[:, 0] ** 2 / (split_sums[:, 1] + settings.leaf_penalty)).sum(
            axis=0
        )

    for tree_index, root in enumerate(trees.roots):
        (features, is_sampled), probs = sample_features_and_rows(
            settings, tree_index, *values.T.shape
        ), brute_force.sigmoid(margin)
        assert len(features) == 10 and is_sampled.mean() == approx(0.85, abs=0.03)
        derivatives = (
            weights * is_sampled * np.array([probs - outcomes, probs * (1 - probs)])
        )
        node_masks, depths = dict(
            iter_node_rows(trees, values, root, np.ones(len(values), bool))
        ), {root: 0}
        for node, mask in node_masks.items():
            split_sums = candidate_split_sums(
                values[mask][:, features], derivatives[:, mask]
            )
            node_sums = derivatives @ mask
            best = score_splits(
                split_sums[
                    ..., (split_sums[:, 1] >= settings.min_child_weight).all(axis=0)
                ]
            ).max(initial=0)
            if trees.children[node, 0] == node:
                assert node_sums[1] >= settings.min_child_weight
                assert (
                    depths[node] == settings.max_depth
                    or best <= score_splits(node_sums[None]) + 1e-6
                )
                assert trees.value[node] == approx(
                    -settings.learning_rate * node_sums[0] / (node_sums[1] + 1)
                )
                margin[mask] += trees.value[node]
            else:
                depths |= dict.fromkeys(trees.children[node], depths[node] + 1)
                assert score_splits(
                    np.array(
                        [
                            derivatives @ node_masks[child]
                            for child in trees.children[node]
                        ]
                    )
                ) == approx(best)
    assert trees.predict(values) == approx(margin)


def test_forest_isolates_rare_high_risk_value(rows):
    is_rare = (col("row_id") % 100 == 0).cast("int")
    modified_df = rows.withColumns(
        {"aon": 1.0 - is_rare, "outcome": greatest("outcome", is_rare)}
    )
    settings = ForestSettings(trees=30, min_leaf_rows=5)
    trees = next(
        fit_forests(
            modified_df,
            [(training_sets(modified_df, [p.DEVELOPMENT], ["aon"])[0], settings)],
        )
    )[0]
    assert trees.predict(np.array([[0.0], [1.0]])) == approx([1.0, 0.5], abs=0.03)


def test_duplicate_bins_of_frequent_value_are_reallocated(spark):
    value = "CASE WHEN id < 1000 THEN id - 500.5 WHEN id < 9000 THEN 0 END AS x"
    rows = spark.range(10_000).selectExpr(
        "DATE '2016-06-01' AS day", "0 AS outcome", value
    )
    (training_set,) = training_sets(rows, [p.DEVELOPMENT], ["x"])
    imputed = np.append(np.arange(1_000) - 500.5, np.zeros(9_000))
    for bins in (20, 255):
        sizes = np.sort(
            np.bincount(training_set.thresholds(bins)[0].searchsorted(imputed))
        )
        assert (
            0.9 * bins <= len(sizes) <= bins
            and sizes[-1] == 9_000
            and sizes[-2] <= 2 * 1_000 / bins
        )


def test_models_are_independent_of_partitioning_and_batching(
    rows, small_scores, monkeypatch
):
    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 700)
    assert_same_rows(make_small_study(rows.repartition(5)).raw_scores, small_scores)


def test_holdout_rows_do_not_leak_into_training(rows, small_scores):
    in_holdout = p.HOLDOUT.contains("day")
    is_control = col("row_id") % 2 == 0
    perturbed_cols = {
        name: when(in_holdout & ~is_control, -1.0).otherwise(col(name))
        for name in FEATURES
    }
    perturbed_cols["outcome"] = when(in_holdout, 0).otherwise(col("outcome"))
    actual = (
        make_small_study(rows.withColumns(perturbed_cols))
        .raw_scores.where(is_control)
        .drop("outcome")
    )
    expected = (
        rows.sparkSession.createDataFrame(small_scores)
        .where(is_control)
        .drop("outcome")
    )
    assert_same_rows(actual, expected)


def test_trees_fit_on_shared_bounded_sample_and_score_all_rows(
    rows, loans, development
):
    settings = ForestSettings(trees=20, max_depth=None, min_leaf_rows=10, max_rows=500)
    requests = [
        (development.using(FEATURES[:5]), settings),
        (development, BoostingSettings(max_rows=500)),
    ]
    (sample,), (repartitioned_sample,) = (
        Samples(df, requests).shared.values() for df in (rows, rows.repartition(3))
    )
    assert (
        sample.value.shape == (13, 500)
        and (sample.value == repartitioned_sample.value).all()
    )
    assert settings.most_nodes(10**12) == 100

    study = Study(
        rows,
        [Trial("bounded", settings, p.SCORING_FEATURES, Split.expanding(p.HOLDOUT))],
    )
    scores = as_pandas(study.raw_scores, "row_id")
    assert_beats_baseline(
        scores.outcome, scores.score, filter_by_period(loans, p.HOLDOUT).cnt_ma_rech90
    )


def test_study_handles_single_class_and_empty_training_sets(rows):
    repaid_only_df = rows.where(p.HOLDOUT.contains("day") | (col("outcome") == 0))
    scores = (
        as_pandas(make_small_study(repaid_only_df).raw_scores).groupby("trial").score
    )
    assert scores.max()[0] == 0 and scores.max()[1] < 0.5 and scores.count()[2] == 0
    untrained = as_pandas(
        make_small_study(rows.where(p.HOLDOUT.contains("day"))).results()
    )
    assert (
        len(untrained) == 3
        and untrained.roc_auc.isna().all()
        and (untrained.train_rows == 0).all()
    )


def test_fit_logistic_matches_l2_regularized_reference(spark, portfolio, loans):
    train = filter_by_period(loans, p.DEVELOPMENT)
    holdout = filter_by_period(loans, p.HOLDOUT)
    outcomes = train[p.TARGET].to_numpy()
    values = brute_force.standardised(train[FEATURES], train[FEATURES])
    coefficients = brute_force.fit_l2_logistic(
        values, outcomes, brute_force.balanced_weights(outcomes)
    )
    holdout_values = brute_force.standardised(train[FEATURES], holdout[FEATURES])
    expected = brute_force.sigmoid(holdout_values @ coefficients[1:] + coefficients[0])
    assert as_pandas(
        training.fit_logistic(spark, portfolio), "row_id"
    ).probability.to_numpy() == approx(expected)


def test_fit_boosted_beats_baseline_on_holdout(spark, portfolio, loans):
    scores = as_pandas(training.fit_boosted(spark, portfolio), "row_id")
    holdout = filter_by_period(loans, p.HOLDOUT)
    assert scores[p.TARGET].equals(holdout[p.TARGET])
    assert_beats_baseline(scores[p.TARGET], scores.probability, holdout.cnt_ma_rech90)


def test_saved_package_reproduces_scores_and_detects_tampering(
    spark, portfolio, loans, tmp_path
):
    scores = as_pandas(
        training.train_package_model(spark, portfolio, str(tmp_path), "2.0.0"), "row_id"
    )
    train, calibration, holdout = (
        filter_by_period(loans, period)
        for period in (p.TRAINING, p.CALIBRATION, p.HOLDOUT)
    )
    assert_beats_baseline(
        scores[p.TARGET], scores.calibrated_probability, holdout.cnt_ma_rech90
    )
    baseline = np.full(len(holdout), train[p.TARGET].mean())
    brier_scores = [
        brute_force.brier(scores[p.TARGET], probs)
        for probs in (scores.calibrated_probability, baseline)
    ]
    assert brier_scores[0] < brier_scores[1]

    package_dir = tmp_path / "packages" / "2.0.0"
    package = brute_force.ReferencePackage(
        read_table(package_dir, "model").to_pylist()[0]
    )
    assert len(package.trees) == 300 and package.fill_values == approx(
        train[FEATURES].median().to_dict()
    )
    holdout_raw, calibration_raw = (
        [package.raw(row) for row in package.filled(df)]
        for df in (holdout, calibration)
    )
    assert scores.raw_probability.to_numpy() == approx(holdout_raw)
    calibrated = brute_force.isotonic(
        calibration_raw, calibration[p.TARGET], holdout_raw
    )
    assert scores.calibrated_probability.to_numpy() == approx(calibrated)
    manifest = report(package_dir, "manifest")
    assert (manifest["training_rows"], manifest["calibration_rows"]) == (
        len(train),
        len(calibration),
    )

    tampered_dir = tmp_path / "changed"
    tampered_dir.mkdir()
    (tampered_dir / "model.parquet").write_bytes(
        (package_dir / "model.parquet").read_bytes() + b"0"
    )
    (tampered_dir / "manifest.json").write_text(json.dumps(manifest))
    with pytest.raises(InputRefused, match="SHA-256"):
        load_package(spark, str(tampered_dir))


def test_save_package_preserves_scores_and_existing_packages(
    spark, rows, tmp_path, monkeypatch
):
    train, calibration = (
        rows.where(period.contains("day")) for period in (p.TRAINING, p.CALIBRATION)
    )
    package, _ = train_package(
        train, calibration, FEATURES, SMALL_MODELS["boosted"], "1", PLATT
    )
    v1_dir = str(tmp_path / "1")
    v2_dir = str(tmp_path / "2")
    v2_package = replace(package, artifact_version="2")
    assert save_package(spark, package, v1_dir) == save_package(spark, package, v1_dir)
    with pytest.raises(InputRefused, match="another package"):
        save_package(spark, v2_package, v1_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(packages, "publish", lambda *_: 1 / 0)
        save_package(spark, v2_package, v2_dir)
    assert packages.package_digest(spark, v2_dir) is None

    scores = as_pandas(load_package(spark, v1_dir).score(calibration), "row_id")
    assert scores.equals(as_pandas(package.score(calibration), "row_id"))
    assert scores.score.to_numpy() == approx(
        brute_force.platt(scores.raw_score, scores.outcome, scores.raw_score)
    )


def test_training_raises_without_calibration_data(spark, portfolio, tmp_path):
    loans = read_table(portfolio, "loan_features")
    train_only = loans.filter(
        pa.array([day <= p.TRAINING.end for day in loans[p.DATE].to_pylist()])
    )
    with pytest.raises(InputRefused, match="calibration"):
        training.train_package_model(
            spark, create_data_dir(tmp_path, loan_features=train_only)
        )


def test_raw_to_scores_covers_all_valid_holdout_and_late_loans(
    spark, portfolio, tmp_path
):
    scores = as_pandas(
        training.raw_to_scores(spark, portfolio, str(tmp_path)), p.SOURCE_ROW
    )
    raw = read_frame(portfolio, "loans_raw").set_index(p.SOURCE_ROW)
    assert set(read_output(tmp_path, "quarantine")[p.SOURCE_ROW]) == {8, 9, 10}
    assert (
        len(scores)
        + len(filter_by_period(read_output(tmp_path, "model_ready"), p.DEVELOPMENT))
        == len(raw) - 3
    )
    holdout = scores[scores.period == "holdout"]
    late = scores[scores.period == "late"]
    assert (
        len(late)
        and late[p.TARGET].isna().all()
        and p.CUSTOMER not in read_output(tmp_path, "scores")
    )
    assert (holdout[p.TARGET] == 1 - raw[p.LABEL][holdout.index]).all()
    assert_beats_baseline(
        holdout[p.TARGET],
        holdout.calibrated_probability,
        raw.cnt_ma_rech90[holdout.index],
    )


def test_failing_candidate_is_saved_for_review_and_not_promoted(
    spark, portfolio, loans, tmp_path
):
    policy = made_up.write_retraining_policy(tmp_path, 1_350)
    result = training.governed_retraining(
        spark, portfolio, str(tmp_path), policy
    ).first()
    new_loans = (
        read_frame(portfolio, "new_loans")
        .dropna(subset=[p.TARGET])
        .drop_duplicates(p.LOAN_ID)
    )
    validation = new_loans.sort_values([p.DATE, p.LOAN_ID]).iloc[
        len(new_loans) * 7 // 10 :
    ]
    assert (result.status, result.new_rows, result.validation_rows) == (
        "failed_gates",
        1_350,
        len(validation),
    )
    assert result.train_rows + result.calibration_rows == len(
        filter_by_period(loans, p.DEVELOPMENT)
    ) + len(new_loans) - len(validation)

    gates = report(tmp_path, "retraining_gates")
    assert gates["gates"] == {"roc_auc": True, "top20_capture": True, "brier": False}
    assert gates["requires_human_approval"] and not gates["promoted"]
    candidate = brute_force.ReferencePackage(
        read_table(gates["candidate"], "model").to_pylist()[0]
    )
    scores = [candidate.calibrated(row) for row in candidate.filled(validation)]
    expected = brute_force.core_metrics(validation[p.TARGET], scores)
    for name in training.CANDIDATE_METRICS:
        assert result[name] == approx(expected[name])


def test_retraining_rejects_batch_below_minimum_size(spark, portfolio, tmp_path):
    policy = made_up.write_retraining_policy(tmp_path, 1_351)
    result = training.governed_retraining(
        spark, portfolio, str(tmp_path), policy
    ).first()
    assert tuple(result) == ("refused", 1_350, *[None] * 8)
    assert not (tmp_path / "candidates").exists()
