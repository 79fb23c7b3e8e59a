"""Tests for running totals, row numbers and quantiles in single-window and multi-block layouts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc
from pytest import approx

from duewatch.errors import InputRefused, SizeLimitError
from duewatch.operators import joins, summaries
from duewatch.operators.distribution import quantiles
from duewatch.operators.ordering import with_row_numbers, running_totals
from duewatch.operators.small import collect_bounded
from tests.support import as_pandas

CELL_VALUES = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([-0.0, 0.0, 1.0]),
    st.floats(-1e9, 1e9),
)


@pytest.fixture(params=["one_window", "many_blocks"])
def layout(request) -> None:
    if request.param == "many_blocks":
        request.getfixturevalue("tiny_blocks")


@pytest.fixture(scope="module")
def amounts() -> pa.Table:
    """Build a skewed table with one hot group key and one null group key."""
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "warm", "rare", None], 400, p=[0.7, 0.2, 0.01, 0.09])
    return pa.table(
        {"kind": groups, "id": rng.permutation(400), "amount": rng.integers(0, 9, 400)}
    )


@pytest.mark.parametrize("by", [["kind"], []])
def test_running_totals(spark, amounts, layout, by):
    actual = as_pandas(
        running_totals(spark.createDataFrame(amounts), by, [desc("id")], ["amount"]),
        "id",
    )
    sorted_pdf = amounts.to_pandas().sort_values("id", ascending=False).set_index("id")
    groups = sorted_pdf.groupby(by or np.zeros(len(sorted_pdf)), dropna=False).amount
    assert actual.amount_through.equals(groups.cumsum().sort_index())
    assert actual.amount_total.equals(groups.transform("sum").sort_index())


def test_row_numbers(spark, amounts, layout):
    actual = as_pandas(
        with_row_numbers(spark.createDataFrame(amounts), ["kind"], ["amount", "id"]),
        "id",
    )
    groups = (
        amounts.to_pandas()
        .sort_values(["amount", "id"])
        .set_index("id")
        .groupby("kind", dropna=False)
        .amount
    )
    assert actual.row_number.equals(groups.cumcount().sort_index() + 1)
    assert actual.group_rows.equals(groups.transform("size").sort_index())


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    columns=st.lists(
        st.lists(CELL_VALUES, min_size=1, max_size=60), min_size=8, max_size=8
    )
)
def test_quantiles_interpolate_like_numpy(spark, layout, columns):
    rows = [(group, value) for group, column in enumerate(columns) for value in column]
    table = pa.table(
        {
            "part": [group for group, _ in rows],
            "x": pa.array([value for _, value in rows], pa.float64()),
        }
    )
    probabilities = {"low": 0, "tenth": 0.1, "median": 0.5, "high": 1}
    actual = as_pandas(
        quantiles(spark.createDataFrame(table), ["x"], probabilities, ["part"]), "part"
    )
    expected = (
        table.to_pandas()
        .groupby("part")
        .x.quantile(list(probabilities.values()))
        .unstack()
    )
    assert actual[list(probabilities)].to_numpy() == approx(
        expected.to_numpy(), rel=1e-9, abs=1e-6, nan_ok=True
    )


def test_ranks_handle_ties_and_skip_nulls(spark):
    pdf = pd.DataFrame(
        {
            "id": range(6),
            "x": [3.0, 1.0, 3.0, None, 2.0, 0.0],
            "y": [1.0, 2.0, 2.0, 5.0, None, 9.0],
        }
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    ranks = {
        method: summaries.rank_within("x", [], method) for method in ("average", "min")
    }
    actual = as_pandas(
        summaries.with_series_spearman(df.withColumns(ranks), "x", "y", "spearman"),
        "id",
    )
    for method in ranks:
        assert actual[method].to_numpy() == approx(
            pdf.x.rank(method=method, ascending=False).to_numpy(), nan_ok=True
        )
    assert actual.spearman.to_numpy() == approx(pdf.dropna().rank().corr().x.y)


def test_lookup_join_rejects_duplicate_keys(spark):
    with pytest.raises(InputRefused):
        joins.lookup_join(spark.range(3), spark.range(3).union(spark.range(1)), ["id"])


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), limit=5)) == 5
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(6), limit=5)
