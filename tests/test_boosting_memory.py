"""Test peak memory usage of the task that fits a boosted model."""

import numpy as np

from duewatch.models.boosting import BoostingSettings, boost
from tests.support import measure_peak_memory


def test_boosting_uses_little_memory_beyond_margins_and_derivatives():
    rng, row_count = np.random.default_rng(0), 400_000
    bins = rng.integers(255, size=(12, row_count), dtype=np.uint8)
    outcomes = (bins.mean(axis=0) > rng.normal(140, 20, row_count)).astype(float)
    assert (
        measure_peak_memory(
            lambda: list(boost(bins, outcomes, BoostingSettings(trees=2, max_depth=4)))
        )
        < 64 * row_count
    )
