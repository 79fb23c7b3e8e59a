"""Test peak memory usage of the task that pools adjacent violators in a block of scores."""

import numpy as np
import pyarrow as pa

from duewatch.models.calibration import _pool_violators
from tests.support import measure_peak_memory


def test_pooling_peak_memory_is_below_input_size():
    scores, draws = np.random.default_rng(0).random((2, 200_000))
    positives = (draws < scores).astype(int)
    block = pa.table(
        {
            "low": scores,
            "high": scores,
            "positives": positives,
            "rows": np.ones_like(positives),
        }
    )
    pools = _pool_violators(block).to_pandas()
    assert (
        pools.rows.sum() == len(block)
        and (np.diff(pools.positives / pools.rows) > 0).all()
    )
    assert measure_peak_memory(lambda: _pool_violators(block)) < block.nbytes
