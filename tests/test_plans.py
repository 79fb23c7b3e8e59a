"""Tests for query plan properties that determine job performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from duewatch import portfolio as p
from duewatch.operators.history import with_prior_rows
from duewatch.operators.ordering import running_totals
from duewatch.plans import evaluation, explanation
from duewatch.plans.inputs import load_deployed_package, model_ready, load_valid_loans
from duewatch.sources.reports import Output


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operator_names(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scoring_runs_in_single_pass_without_shuffle(spark, portfolio, plan_of):
    scored_df = load_deployed_package(spark, portfolio).score(
        model_ready(spark, portfolio)
    )
    operators = operator_names(plan_of(scored_df.select("raw_score", "score")))
    assert operators.count("ArrowEvalPython") == 1 and "Exchange" not in operators


def test_scan_uses_date_filter_pushdown_and_column_pruning(spark, portfolio, plan_of):
    plan = plan_of(evaluation.roc_pr_curves(spark, portfolio))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(pdate", plan)
    assert "score_id" not in re.search(r"ReadSchema: .*", plan)[0]


def test_date_filter_runs_before_deduplication_shuffle(spark, portfolio, plan_of):
    operators = operator_names(
        plan_of(load_valid_loans(spark, portfolio).filter(p.HOLDOUT.contains(p.DATE)))
    )
    assert "Filter" not in operators[operators.index("Exchange") :]


def test_contributions_are_computed_once(spark, portfolio, plan_of, monkeypatch):
    monkeypatch.setattr(Output, "table", lambda self, name, df: df)
    for job in (
        explanation.shap_global_importance,
        explanation.reason_codes,
        explanation.median_sensitivity,
    ):
        assert (
            operator_names(plan_of(job(spark, portfolio))).count("ArrowEvalPython") == 1
        )


def test_large_group_is_split_across_window_partitions(spark, plan_of, tiny_blocks):
    counts_df = spark.range(500).selectExpr(
        "'hot' AS kind", "id AS value", "1L AS rows"
    )
    plan = plan_of(running_totals(counts_df, ["kind"], ["value"], ["rows"]))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)


def test_history_join_spreads_skewed_key_across_partitions(spark, tiny_blocks):
    loans_df = spark.range(3_000).selectExpr(
        "id", "'dealer' AS customer", "DATE '2016-06-01' AS day"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = with_prior_rows(loans_df, "customer", "day", "id")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 3_000 / 4
