"""Tests for counting transitions and level crossings across many columns."""

import numpy as np
import pyarrow as pa

from duewatch.operators import gaps
from duewatch.sources.storage import materialize


def test_counts_level_crossings_with_bounded_intermediate_row_size(spark, monkeypatch):
    values = np.random.default_rng(0).choice([0.0, 1.0, 2.0, np.nan, np.inf], (70, 60))
    levels = {f"x{i}": 1.0 + i % 2 for i in range(len(values))}
    keys = {"customer": np.arange(60) // 6, "step": np.arange(60)}
    input_df = spark.createDataFrame(
        pa.table(keys | dict(zip(levels, values, strict=True)))
    )
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(gaps, "materialize", spy_materialize)
    actual = {
        field: counts
        for field, *counts in gaps.count_level_crossings(
            input_df, levels, "customer", ["step"]
        ).collect()
    }
    for (field, level), column in zip(levels.items(), values, strict=True):
        is_crossing = np.concatenate(
            [
                np.diff(series[np.isfinite(series)] >= level)
                for series in column.reshape(-1, 6)
            ]
        )
        assert actual[field] == [len(is_crossing), is_crossing.sum()]
    assert all(
        table.nbytes <= 64 * len(table)
        for table in (df.toArrow() for df in materialized_dfs)
    )
