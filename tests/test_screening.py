"""Tests for filter-based feature screening and model-based feature selection."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit
from pytest import approx

from duewatch import portfolio as p
from duewatch.errors import InputRefused
from duewatch.models.selection import C_GRID, FoldSelection
from duewatch.operators import screening as operators
from duewatch.operators.information import continuous_mutual_information
from duewatch.plans import screening
from duewatch.plans.inputs import training_rows
from tests import brute_force, made_up
from tests.support import (
    as_pandas,
    assert_same_rows,
    run_sql_definition,
    create_data_dir,
    filter_by_period,
    read_table,
    read_output,
)

PREDICTORS = list(p.PREDICTORS)


def abs_spearman(rows: pd.DataFrame) -> dict[str, float]:
    return {
        name: abs(rows[[name, p.TARGET]].dropna().rank().corr().iloc[0, 1])
        for name in sorted(PREDICTORS)
    }


@pytest.mark.parametrize("in_blocks", [False, True])
def test_knn_mutual_information_matches_brute_force(spark, request, in_blocks):
    if in_blocks:
        request.getfixturevalue("tiny_blocks")
    rng = np.random.default_rng(0)
    class_sizes = {
        "mixed": (150, 60),
        "sparse": (200, 5),
        "pair": (40, 2),
        "loner": (30, 1),
        "one_class": (20, 0),
    }
    records = [
        (name, outcome)
        for name, sizes in class_sizes.items()
        for outcome in (0, 1)
        for _ in range(sizes[outcome])
    ]
    rows = (
        pd.DataFrame(records, columns=["part", "outcome"])
        .rename_axis("id")
        .reset_index()
    )
    rows["x"] = rng.normal(2.0 * rows.outcome, 1)
    df = spark.createDataFrame(pa.Table.from_pandas(rows))
    profile_df = operators.profile_feature_ranks(
        operators.count_outcomes_by_value(df, ["x"], "outcome", ["part"]), ["part"]
    )
    actual = as_pandas(
        continuous_mutual_information(
            df, ["x"], "outcome", "id", profile_df, ["part"], seed=1
        ),
        "part",
    )
    for name, group in rows.groupby("part"):
        expected = brute_force.knn_mutual_information(
            group.x.to_numpy(), group.outcome.to_numpy()
        )
        assert (actual.row_count[name], actual.mutual_information[name]) == approx(
            (len(group), expected), abs=1e-9
        )


def test_mutual_information_jitters_tied_and_imputed_values(spark, portfolio, loans):
    actual = as_pandas(
        screening.mutual_info_continuous(spark, portfolio), "fold", "feature"
    ).mutual_information
    rng = np.random.default_rng(0)
    for fold in p.CALENDAR_FOLDS:
        rows = filter_by_period(loans, fold)
        assert actual[fold.name, made_up.NEVER_FILLED] == 0
        for feature in ("daily_decr30", "last_rech_date_ma", "rental90"):
            values = rows[feature].fillna(
                rows[feature].median()
            ).to_numpy() + rng.normal(0, 1e-7, len(rows))
            expected = brute_force.knn_mutual_information(
                values, rows[p.TARGET].to_numpy()
            )
            assert actual[fold.name, feature] == approx(
                expected, abs=0.002 + 2.5 / np.sqrt(len(rows))
            )


def test_information_ranking_puts_informative_features_first(spark, portfolio, loans):
    actual = as_pandas(screening.information_ranking(spark, portfolio), "feature")
    train_rows = loans[loans.pdate <= sorted(loans.pdate)[len(loans) * 4 // 5 - 1]]
    assert (
        set(actual.mi_rank.nsmallest(3).index) == set(made_up.INFORMATIVE_FEATURES)
        and (actual.row_count == len(train_rows)).all()
    )
    assert actual.abs_spearman.to_dict() == approx(
        abs_spearman(train_rows), nan_ok=True
    )


def test_filter_stability_aggregates_across_folds(spark, portfolio, loans, tmp_path):
    actual = as_pandas(
        screening.fold_filter_stability(spark, portfolio, str(tmp_path)), "feature"
    )
    correlations = pd.DataFrame(
        [abs_spearman(filter_by_period(loans, fold)) for fold in p.CALENDAR_FOLDS]
    )
    ranks = correlations.rank(axis=1, ascending=False)
    assert actual.std_abs_spearman.to_numpy() == approx(
        correlations.std().to_numpy(), nan_ok=True
    )
    assert actual.mean_spearman_rank.to_numpy() == approx(
        ranks.mean().to_numpy(), nan_ok=True
    )
    mi_matrix = (
        read_output(tmp_path, "information_matrix").set_index("feature").sort_index()
    )
    assert actual.mean_mi_rank.to_numpy() == approx(
        mi_matrix.rank(ascending=False).mean(axis=1).to_numpy()
    )
    assert len(read_output(tmp_path, "filter_stability_without_history")) == 18


def test_rank_correlations_match_sql_when_rare_values_are_not_broadcast(
    spark, portfolio, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(operators, "FREQUENT_VALUES", 2_000)
    assert_same_rows(
        screening.feature_redundancy(spark, portfolio),
        run_sql_definition("feature_redundancy", portfolio),
    )


def test_approximate_profile_is_within_error_bounds(spark, portfolio, loans):
    actual = as_pandas(
        screening.approx_feature_profile(spark, portfolio), "fold", "feature"
    )
    for fold in p.CALENDAR_FOLDS:
        for feature, column in filter_by_period(loans, fold)[PREDICTORS].items():
            row = actual.loc[fold.name, feature]
            values = np.sort(column.dropna())
            assert (row.value_count, row.missing_count) == (
                len(values),
                column.isna().sum(),
            )
            assert row.distinct_values == approx(column.nunique(), rel=0.05, abs=2)
            for percentile in (1, 25, 50, 75, 99) if len(values) else ():
                ranks = np.flatnonzero(values == row[f"p{percentile:02d}"]) + 1
                assert (
                    np.abs(ranks - percentile / 100 * len(values)).min()
                    <= 0.001 * len(values) + 1
                )


def test_leakage_review_flags_target_leakage_duplicates_and_protected_terms(
    spark, portfolio, tmp_path
):
    table = read_table(portfolio, "loan_features")
    table = table.append_column("leak", table[p.TARGET]).append_column(
        "data_usage", table["aon"]
    )
    data_dir = create_data_dir(tmp_path, loan_features=table)
    actual = as_pandas(
        screening.leakage_review(
            spark, data_dir, features=("aon", "leak", "data_usage")
        ),
        "feature",
    )
    assert actual.near_deterministic.tolist() == [False, False, True] and set(
        actual.status
    ) == {"review_required"}
    assert actual.duplicate_of.tolist() == [
        "data_usage",
        "aon",
        "",
    ] and actual.name_hits.tolist() == ["", "age", ""]
    whole_word_matches = operators.find_protected_terms(
        lit("data_usage_by_sex"), p.PROTECTED_TERMS, whole_words=True
    )
    assert spark.range(1).select(whole_word_matches).first()[0] == ["sex"]
    with pytest.raises(InputRefused, match=p.TARGET):
        screening.leakage_review(spark, data_dir, features=("aon", p.TARGET))


def build_fold_training_data(
    loans: pd.DataFrame, fold
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = filter_by_period(loans, fold)
    outcomes = rows[p.TARGET].to_numpy()
    features = brute_force.standardised(rows[PREDICTORS], rows[PREDICTORS])
    return features, outcomes, brute_force.balanced_weights(outcomes)


def select_best_c(
    features: np.ndarray,
    outcomes: np.ndarray,
    weights: np.ndarray,
    fold_ids: np.ndarray,
) -> float:
    def compute_validation_auc(c: float, is_validation: np.ndarray) -> float:
        coefficients = brute_force.fit_l1_logistic(
            features[~is_validation],
            outcomes[~is_validation],
            weights[~is_validation],
            1 / c,
        )
        return brute_force.roc_auc(
            outcomes[is_validation], features[is_validation] @ coefficients[1:]
        )

    return max(
        C_GRID,
        key=lambda c: round(
            sum(compute_validation_auc(c, fold_ids == fold_id) for fold_id in range(3)),
            10,
        ),
    )


def test_cross_validation_folds_are_stratified(spark, portfolio):
    df = FoldSelection(
        training_rows(spark, portfolio),
        p.CALENDAR_FOLDS,
        made_up.INFORMATIVE_FEATURES,
        seed=1,
    ).rows
    fold_sizes = as_pandas(df.groupBy("group", "outcome", "part").count()).groupby(
        ["group", "outcome"]
    )["count"]
    assert (fold_sizes.size() == 3).all() and (
        fold_sizes.max() - fold_sizes.min() <= 1
    ).all()
