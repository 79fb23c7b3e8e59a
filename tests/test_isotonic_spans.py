"""Tests for isotonic calibration of groups whose scores span multiple blocks."""

import pytest

from duewatch.models import calibration
from duewatch.models.calibration import fit_isotonic
from duewatch.operators import ordering
from duewatch.sources.storage import materialize

ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def scored(spark):
    """Generate scores with many ties, signed zeros, nulls, NaNs, invalid outcomes, a null key and an unscored group."""
    uniform_sql = "pmod(xxhash64(id, {}), 1000000) / 1e6"
    score = (
        "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 51 = 0 THEN double('NaN') WHEN id % 52 = 0 THEN -0D"
        f" WHEN id % 53 = 0 THEN 0D WHEN id % 7 = 0 THEN 0.25D ELSE {uniform_sql.format(1)} END AS score"
    )
    is_positive = f"int({uniform_sql.format(2)} < {uniform_sql.format(1)})"
    outcome = (
        f"CASE id % 97 WHEN 0 THEN NULL WHEN 1 THEN 2 ELSE {is_positive} END AS outcome"
    )
    model = "CASE WHEN id % 100 = 0 THEN 'blank' WHEN id = 5 THEN 'single' WHEN id % 3 = 0 THEN 'large' END AS model"
    return materialize(
        spark.range(ROW_COUNT, numPartitions=3).selectExpr(model, score, outcome)
    )


@pytest.mark.parametrize("by", [[], ["model"]])
def test_multi_block_fit_matches_single_block_without_materializing_all_scores(
    spark, scored, by, monkeypatch
):
    expected = fit_isotonic(scored, by)
    row_counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (calibration, ordering):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    spark.conf.set(ordering.BLOCK_ROWS_CONFIG_KEY, "1000")
    try:
        actual = fit_isotonic(scored, by)
    finally:
        spark.conf.unset(ordering.BLOCK_ROWS_CONFIG_KEY)
    assert actual.schema == expected.schema
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))
    assert max(row_counts) < ROW_COUNT / 10
