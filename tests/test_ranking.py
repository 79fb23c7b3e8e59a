"""Tests for ranking metrics across score variants and the permutation importance built on them."""

import numpy as np
import pyarrow as pa
from pytest import approx
from duewatch.operators.metrics import evaluate
from duewatch.operators.ranking import compute_variant_ranking_metrics
from duewatch.plans.inputs import load_deployed_package
from tests.support import assert_same_rows


def test_variant_ranking_metrics_match_evaluate_across_score_ranges(spark, tiny_blocks):
    rng, size = np.random.default_rng(0), 400
    groups = rng.choice(np.array(["mixed", "repaid", None]), size)
    outcomes = np.where(groups == "repaid", 0, rng.integers(2, size=size))
    scores_with_nans = np.where(
        rng.random(size) < 0.3, np.nan, rng.normal(size=size).round()
    )
    scores = np.column_stack(
        [
            rng.normal(outcomes),
            rng.integers(5, size=size),
            np.ones(size),
            scores_with_nans,
        ]
    )
    table = pa.table(
        {
            "id": np.arange(size),
            "kind": groups,
            "outcome": outcomes,
            "scores": scores.tolist(),
        }
    )
    df = spark.createDataFrame(table).repartition(3)
    exploded_df = df.selectExpr(
        "kind", "outcome", "posexplode(scores) AS (variant, score)"
    )
    compared_columns = ("kind", "variant", "roc_auc", "average_precision")
    assert_same_rows(
        compute_variant_ranking_metrics(df, ["kind"], "id").selectExpr(
            *compared_columns, "positives + negatives AS row_count"
        ),
        evaluate(exploded_df, ["kind", "variant"]).select(
            *compared_columns, "row_count"
        ),
    )


def test_permuted_feature_scores_match_scoring_modified_rows(spark, portfolio, loans):
    package = load_deployed_package(spark, portfolio)
    rows = loans[list(package.features)].fillna(package.fill_values).to_numpy()
    actual = package.trees.leaves.predict_donations(rows, rows[::-1])
    for feature_index, scores in enumerate(actual.T):
        permuted_rows = np.where(
            np.arange(rows.shape[1]) == feature_index, rows[::-1], rows
        )
        assert scores == approx(package.trees.predict(permuted_rows), abs=1e-14)
        assert (
            scores
            == package.trees.leaves.predict_donations(permuted_rows, permuted_rows)[
                :, 0
            ]
        ).all()
