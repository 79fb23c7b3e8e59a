"""Tests for packaging forests that are too large for a single broadcast or Parquet row."""

import pyarrow.parquet as pq

from duewatch import portfolio as p
from duewatch.models import forest, trees, trials
from duewatch.models.forest import ForestSettings
from duewatch.plans.inputs import training_rows
from duewatch.sources import packages, storage
from tests.support import as_pandas


def test_chunked_package_round_trip_preserves_trees_and_scores(
    spark, portfolio, tmp_path, monkeypatch
):
    df = training_rows(spark, portfolio)
    settings = ForestSettings(trees=9, max_depth=None, min_leaf_rows=2)
    train, calibration = (
        df.where(period.contains("day")) for period in (p.TRAINING, p.CALIBRATION)
    )
    unchunked, _ = trials.train_package(
        train, calibration, p.SCORING_FEATURES, settings, "1"
    )
    expected = as_pandas(unchunked.score(df), "row_id")
    inputs = expected[list(unchunked.features)].fillna(unchunked.fill_values).to_numpy()
    assert (
        abs(unchunked.trees.leaves.predict(inputs) - expected.raw_score).max() < 1e-14
    )

    for module in (forest, trees):
        monkeypatch.setattr(module, "MAX_BROADCAST_NODES", 1_000)
    for module in (trials, packages):
        monkeypatch.setattr(module, "MAX_PACKAGE_NODES", 1_000)
    chunked, _ = trials.train_package(
        train, calibration, p.SCORING_FEATURES, settings, "1"
    )
    monkeypatch.setattr(storage, "_BYTES_PER_CALL", 1_000)
    packages.save_package(spark, chunked, str(tmp_path))
    reloaded = packages.open_package(spark, str(tmp_path), "1")
    assert (
        pq.read_metadata(tmp_path / packages.MODEL_FILE).num_rows > 1
        and len(reloaded.trees.roots) == 9
    )
    assert as_pandas(reloaded.score(df), "row_id").equals(expected)
