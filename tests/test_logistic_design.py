"""Tests for the cached design matrix that logistic regression scans on each iteration."""

from pytest import approx

from duewatch import portfolio as p
from duewatch.models.logistic import Design, LogisticProblem
from duewatch.models.preprocessing import explode_training_sets, training_sets
from duewatch.plans.inputs import training_rows
from tests import brute_force
from tests.support import filter_by_period


def test_design_packs_rows_and_excludes_held_out_fold(spark, portfolio, loans):
    df = training_rows(spark, portfolio)
    features = list(p.SCORING_FEATURES[:3])
    train = filter_by_period(loans, p.TRAINING)
    train_sets = training_sets(df, [p.TRAINING], features)
    with Design.of(
        explode_training_sets(df, train_sets).selectExpr(
            "*", "pmod(row_id, 3) AS part"
        ),
        train_sets,
    ) as design:
        assert design.rows.count() < len(train) / 2
        fits = design.solve(
            [LogisticProblem(0, (0, 2), l2=1.0, held_out=fold) for fold in (1, None)]
        )
    values = brute_force.standardised(train[features], train[features])[:, [0, 2]]
    outcomes = train[p.TARGET].to_numpy()
    for fold, fit in zip((1, None), fits, strict=True):
        weights = (train.index.to_numpy() % 3 != fold).astype(float)
        assert fit == approx(brute_force.fit_l2_logistic(values, outcomes, weights))
