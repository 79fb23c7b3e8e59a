"""Test drift statistics, monitoring status and the monitoring policy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pytest import approx

from duewatch import portfolio as p
from duewatch.errors import InputRefused
from duewatch.operators import drift
from duewatch.plans import monitoring
from duewatch.sources.policy import load_monitoring_policy
from tests import brute_force
from tests.support import (
    as_pandas,
    assert_same_rows,
    run_sql_definition,
    create_data_dir,
    filter_by_period,
    read_frame,
    read_table,
    report,
    read_output,
)

CASES = {
    "same": ([1, 2, 3, 4, 5] * 20, [1, 2, 3, 4, 5] * 20),
    "shifted": (range(100), range(100, 200)),
    "constant": ([7] * 100, [7] * 50 + [6] * 50),
    "vanished": (range(100), [None] * 50 + [np.nan] * 50),
    "new": ([None] * 100, range(100)),
    "gaps": (range(100), [*range(98), None, None]),
}


@pytest.fixture(scope="module")
def assessed(spark):
    columns = {
        name: pa.array([*samples[0], *samples[1]], pa.float64())
        for name, samples in CASES.items()
    }
    rows = spark.createDataFrame(
        pa.table(columns | {"is_reference": [True] * 100 + [False] * 100})
    )
    counts = drift.side_counts(rows, list(CASES), col("is_reference"))
    extra_metrics = {
        "clipped": drift.psi_clipped_shares(),
        "with_missing": drift.psi_with_missing_bin(),
    }
    extra_metrics |= {
        "shift": drift.robust_shift(),
        "outside": drift.out_of_range_rate(),
        "p_value": drift.ks_pvalue(),
    }
    rows = (
        drift.assess_drift(counts, ["feature"], load_monitoring_policy(spark).drift)
        .withColumns(extra_metrics)
        .collect()
    )
    return {row.feature: row for row in rows}


def test_equal_populations_do_not_drift(assessed):
    same = assessed["same"]
    assert (same.psi, same.ks_statistic, same.p_value, same.severity) == (0, 0, 1, "ok")


def test_disjoint_populations_escalate(assessed):
    shifted = assessed["shifted"]
    assert (shifted.psi, shifted.clipped, shifted.shift) == approx(
        (16.578611, 12.433856, 100 / 49.5)
    )
    assert (
        shifted.ks_statistic,
        shifted.outside,
        shifted.p_value,
        shifted.severity,
    ) == (1, 1, 0, "escalate")


def test_psi_variants_differ_on_constant_reference(assessed):
    constant = assessed["constant"]
    assert (constant.psi, constant.clipped, constant.shift, constant.severity) == (
        None,
        0,
        None,
        "ok",
    )
    assert constant.with_missing == approx(
        (0.5 - 1e-6) * np.log(0.5 / 1e-6) - 0.5 * np.log(0.5)
    )


def test_missingness_change_alone_raises_severity(assessed):
    for name in ("vanished", "new"):
        assert (
            assessed[name].psi,
            assessed[name].ks_statistic,
            assessed[name].severity,
        ) == (None, None, "escalate")
    assert (assessed["gaps"].missingness_change_pp, assessed["gaps"].severity) == (
        2,
        "watch",
    )


def test_category_shares_include_categories_from_either_population(spark):
    df = spark.createDataFrame(
        pa.table({"area": [*"aabbc", None], "is_reference": [True] * 3 + [False] * 3})
    )
    changes = as_pandas(
        drift.compare_category_shares(df, "area", col("is_reference")), "category"
    ).share_change_pp
    assert changes.to_dict() == approx(
        {"a": -200 / 3, "b": 0, "c": 100 / 3, "<missing>": 100 / 3}
    )


@pytest.mark.parametrize(
    "name", ["feature_drift", "temporal_representativeness", "prediction_drift"]
)
def test_drift_matches_sql_definition_when_groups_span_many_blocks(
    spark, portfolio, tiny_blocks, name
):
    assert_same_rows(
        getattr(monitoring, name)(spark, portfolio), run_sql_definition(name, portfolio)
    )


def test_rejects_input_missing_a_monitored_feature(spark, portfolio, tmp_path):
    data_dir = create_data_dir(
        tmp_path, loan_features=read_table(portfolio, "loan_features").drop("aon")
    )
    with pytest.raises(InputRefused, match="aon"):
        monitoring.feature_drift(spark, data_dir)


def test_monitoring_appends_history_and_applies_policy(spark, portfolio, tmp_path):
    drift_thresholds = "psi_watch = 0\npsi_escalate = 9\nmissingness_watch_pp = 50\nmissingness_escalate_pp = 90\n"
    key_templates = ("roc_auc_decline_{}", "recall_decline_{}_pp", "brier_increase_{}")
    performance_thresholds = "".join(
        f"{key.format(level)} = 1\n"
        for key in key_templates
        for level in ("watch", "escalate")
    )
    (tmp_path / "policy.toml").write_text(
        f"[drift]\n{drift_thresholds}[performance]\n{performance_thresholds}"
    )

    first = monitoring.monitoring_run(spark, portfolio, str(tmp_path)).first()
    second = monitoring.monitoring_run(
        spark, portfolio, str(tmp_path), str(tmp_path / "policy.toml"), False
    ).first()
    assert (
        first.roc_auc is not None
        and second.roc_auc is None
        and second.score_psi == first.score_psi
    )
    assert (second.overall_status, second.features_watch) == (
        "watch",
        ",".join(p.SCORING_FEATURES),
    )
    assert (
        read_output(tmp_path, "monitoring_history").run_id.nunique() == 2
        and len(read_output(tmp_path, "feature_drift")) == 12
    )
    assert report(tmp_path, "monitoring_status")["drift"]["overall_status"] == "watch"


def test_rejects_incomplete_policy(spark, tmp_path):
    (tmp_path / "policy.json").write_text('{"drift": {}}')
    with pytest.raises(InputRefused, match="performance"):
        load_monitoring_policy(spark, str(tmp_path / "policy.json"))


def test_approx_daily_drift_is_within_error_bounds(spark, portfolio, loans):
    result = as_pandas(
        monitoring.approx_daily_drift(spark, portfolio), "feature", "pdate"
    )
    by_day = (
        read_frame(portfolio, "new_loans").drop_duplicates(p.LOAN_ID).groupby(p.DATE)
    )
    assert len(result) == 12 * len(by_day)
    for feature in ("cnt_ma_rech30", "daily_decr30", "rental30"):
        reference = np.sort(filter_by_period(loans, p.DEVELOPMENT)[feature].dropna())
        for day, rows in list(by_day)[::4]:
            row = result.loc[feature, day]
            current = rows[feature].dropna().to_numpy()
            assert (row.reference_values, row.current_values) == (
                len(reference),
                len(current),
            )
            assert row.ks_statistic == approx(
                brute_force.ks_statistic(reference, current), abs=0.01
            )
            assert row.psi == approx(
                brute_force.psi(reference, current, np.unique(row.deciles))
            )
            expected_ranks = np.arange(1, 10) * len(reference) / 10
            tolerance = 0.001 * len(reference) + 1
            assert (
                reference.searchsorted(row.deciles) + 1 <= expected_ranks + tolerance
            ).all()
            assert (
                reference.searchsorted(row.deciles, "right")
                >= expected_ranks - tolerance
            ).all()
