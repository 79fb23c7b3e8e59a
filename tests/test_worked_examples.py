"""Test jobs against hand-computed values on small synthetic datasets with ties, missing values and empty groups."""

import json
from datetime import UTC, date, datetime
from math import inf, log, nan, sqrt

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc
from pytest import approx

from duewatch import portfolio as p
from duewatch.errors import GateFailed
from duewatch.operators import validation
from duewatch.operators.summaries import top_k
from duewatch.plans import (
    evaluation,
    explanation,
    monitoring,
    patterns,
    populations,
    preparation,
    quality,
    records,
    scoring,
    screening,
)
from tests import made_up
from tests.support import create_data_dir, report

EARLY = made_up.FIRST_DAY
HELD_OUT = p.HOLDOUT.start
TOP_UPS_FILTER = "feature = 'cnt_ma_rech90'"


def june(day: int) -> date:
    return date(2016, 6, day)


def july(day: int) -> date:
    return date(2016, 7, day)


def assert_rows(df: DataFrame, columns: str, *expected: tuple) -> None:
    """Assert that the selected columns, once sorted, match the expected rows (relative tolerance 1e-4 for floats)."""
    actual = [
        tuple(row)
        for row in df.select(columns.split()).orderBy(columns.split()).collect()
    ]
    assert actual == [
        tuple(approx(cell, 1e-4) if isinstance(cell, float) else cell for cell in row)
        for row in expected
    ]


def raw(
    *loans: tuple, columns: tuple[str, ...] = (p.CUSTOMER, p.DATE, p.LABEL)
) -> pa.Table:
    return made_up.make_raw_loans_with_overrides(
        *(dict(zip(columns, loan, strict=False)) for loan in loans)
    )


@pytest.fixture(scope="module")
def logged(tmp_path_factory) -> str:
    """Create a data directory with a score log.

    Model a has tied scores, a NaN score and a null label. Model b has a single class and no development rows.
    """
    rows = [
        ("a", 0.9, 1, 1, 0),
        ("a", 0.5, 1, 1, 1),
        ("a", 0.5, 0, 1, 0),
        ("a", 0.1, 0, 9, 0),
        ("a", nan, 1, 1, 0),
    ]
    rows += [("a", 0.7, None, 1, 1), ("b", 0.35, 0, None, 0)]
    rows += [("c", score, int(score > 0.5), 1, 0) for score in (0.9, 0.7, 0.1, 0.1)]
    dated_rows = [(HELD_OUT, *row) for row in rows]
    dated_rows += [
        (EARLY, model, score, int(score > 0.5), 1, 0)
        for model in "ac"
        for score in (0.9, 0.1)
    ]
    table = pa.table(
        list(zip(*dated_rows, strict=True)),
        [p.DATE, "model_name", "score", p.TARGET, "aon", p.IS_REPEAT],
    )
    table = table.append_column("cnt_ma_rech90", pa.nulls(len(table), pa.int64()))
    return create_data_dir(tmp_path_factory.mktemp("logged"), score_log=table)


@pytest.fixture(scope="module")
def stumped(tmp_path_factory) -> str:
    """Create a data directory with a decision stump model, four training loans and five holdout loans.

    The model scores the holdout loans 0.4, 0.4, 0.4, 0.1 and 0.1.
    """
    loans = made_up.make_loan_features_with_overrides(
        pdate=[EARLY] * 4 + [HELD_OUT] * 5,
        cnt_ma_rech90=[0, 0, 20, 20, 1, 5, None, 6, 9],
        delinquent_5d=[1, 1, 0, 0, 1, 0, 1, 1, 0],
        rental30=[1] * 4 + [None] * 5,
    )
    packages = made_up.make_package_table(made_up.make_stump_package())
    return create_data_dir(
        tmp_path_factory.mktemp("stumped"), loan_features=loans, model_packages=packages
    )


def test_representation_check(spark, tmp_path):
    loans = made_up.make_loan_features_with_overrides(
        pdate=[june(1)] * 4 + [july(1)] * 2,
        is_repeat_customer=[0, 0, 1, 1, 0, None],
        delinquent_5d=[1, 0, 1, 1, 0, 1],
    )
    assert_rows(
        populations.representation_check(
            spark, create_data_dir(tmp_path, loan_features=loans)
        ),
        "period borrower_group row_count share delinquency_rate rate_difference",
        ("2016-06", "first_time", 2, 0.5, 0.5, 0.5),
        ("2016-06", "returning", 2, 0.5, 1.0, 0.5),
        ("2016-07", "first_time", 1, 0.5, 0.0, None),
        ("2016-07", "unknown", 1, 0.5, 1.0, None),
        ("all", "first_time", 3, 1 / 2, 1 / 3, 2 / 3),
        ("all", "returning", 2, 1 / 3, 1.0, 2 / 3),
        ("all", "unknown", 1, 1 / 6, 1.0, 2 / 3),
    )


def test_calendar_folds_use_inclusive_bounds_and_report_empty_folds(spark, tmp_path):
    days = [june(13), june(13), june(14), july(23), july(24), None]
    loans = made_up.make_loan_features_with_overrides(
        pdate=days,
        delinquent_5d=[1, 0, 1, 0, 1, 1],
        is_repeat_customer=[1, 0, 0, 1, 1, 1],
    )
    assert_rows(
        populations.fold_plan(
            spark, create_data_dir(tmp_path, loan_features=loans)
        ).filter("scheme = 'calendar'"),
        "fold row_count start_date delinquency_rate repeat_share has_both_classes",
        ("july_early", 0, None, None, None, False),
        ("july_late", 1, july(23), 0.0, 1.0, False),
        ("june_early", 2, june(13), 0.5, 0.5, True),
        ("june_late", 1, june(14), 1.0, 0.0, False),
    )


def test_split_validation_counts_seen_customers_and_raises_on_failure(spark, tmp_path):
    loans = [
        ("a", "01-06-2016", 0),
        ("a", "01-06-2016", 1),
        ("a", "14-07-2016", 0),
        (None, "15-07-2016", 1),
    ]
    valid_dir = create_data_dir(
        tmp_path / "sound", loans_raw=raw(*loans, *[("b", "23-07-2016", 1)] * 2)
    )
    columns = "population row_count delinquent_rows seen_rows unseen_share check_passed"
    result_df = populations.split_validation(spark, valid_dir, enforce=True)
    assert_rows(
        result_df,
        columns,
        ("development", 2, 1, 2, 0.0, True),
        ("holdout", 2, 1, 1, 0.5, True),
    )

    invalid_dir = create_data_dir(
        tmp_path / "unsound", loans_raw=raw(*loans[2:], ("a", "24-07-2016", 0))
    )
    with pytest.raises(GateFailed) as exc_info:
        populations.split_validation(spark, invalid_dir, str(tmp_path), enforce=True)
    assert_rows(
        exc_info.value.report,
        columns,
        ("holdout", 1, 1, 0, 1.0, False),
        ("late", 1, 1, 0, 1.0, False),
    )
    assert report(tmp_path, "split_summary")["success"] is False


def test_dataset_summary(spark, tmp_path):
    loans = [
        ("a", "01-06-2016", 0, -1),
        *[("a", "02-06-2016", 1, 5)] * 2,
        ("b", "02-06-2016", 1, nan),
    ]
    loans += [("b", "24-07-2016", 1, 5), ("b", "never", 1, 5)]
    data_dir = create_data_dir(
        tmp_path, loans_raw=raw(*loans, columns=(p.CUSTOMER, p.DATE, p.LABEL, "aon"))
    )
    metrics = {
        name: value
        for name, value in preparation.dataset_summary(spark, data_dir).collect()
        if value
    }
    expected_counts = {
        "input_rows": 5,
        "unusable_rows": 1,
        "post_cutoff_rows": 1,
        "post_cutoff_label_values": 1,
        "output_rows": 3,
    }
    expected_stats = {
        "pcircle_values": 1,
        "delinquent_count": 1,
        "delinquent_rate": 1 / 3,
        "repeat_customer_count": 1,
    }
    assert metrics == expected_counts | expected_stats | {"missing:aon": 2}


def test_grouping_usability_accepts_custom_columns(spark, tmp_path):
    loans = raw(
        *[(aon, None) for aon in (0.0, -0.0, 2.0, nan)], columns=("aon", "rental30")
    )
    assert_rows(
        populations.grouping_usability(
            spark,
            create_data_dir(tmp_path, loans_raw=loans),
            ("aon", "rental30", p.AREA),
        ),
        "column_name distinct_values smallest_group_rows largest_group_share usable",
        ("aon", 2, 1, 2 / 3, True),
        ("pcircle", 1, 4, 1.0, False),
        ("rental30", 0, None, None, False),
    )


def test_flag_matches_count_and_is_integral_rules(spark):
    df = spark.createDataFrame(
        pa.table({"flag": [0, 1, 1, 0, None, 1, 1], "n": [0, 2, 0, 3, 0, nan, 0.5]})
    )
    rules = [
        validation.flag_matches_count("flag", "n"),
        validation.is_integral("n", required=True),
    ]
    assert [row[2:] for row in validation.validate(df, rules).report.collect()] == [
        (7, 4, False),
        (7, 2, False),
    ]
    assert validation.validate(df.limit(0), rules).success


def test_window_consistency(spark, tmp_path):
    valid_amounts = {
        f"{name}_loans{days}": 6 for name in ("amnt", "maxamnt") for days in (30, 90)
    }
    overrides = [
        {},
        {"cnt_ma_rech30": 2},
        {"cnt_ma_rech90": None},
        {"maxamnt_loans30": 12},
        {"amnt_loans90": 13},
    ]
    data_dir = create_data_dir(
        tmp_path,
        loans_raw=made_up.make_raw_loans_with_overrides(
            *(valid_amounts | override for override in overrides)
        ),
    )
    assert_rows(
        quality.window_consistency(spark, data_dir),
        "source_row field rule observed expected",
        (2, "cnt_ma_rech30", "window_order", 2.0, 1.0),
        (4, "maxamnt_loans30", "max_loan", 12.0, 6.0),
        (5, "maxamnt_loans90", "max_loan", 6.0, None),
    )


def test_contamination_scan_tracks_customer_history_across_blocks(
    spark, tmp_path, tiny_blocks
):
    # The dealer's values alternate between low and high (0, 101, 2, 103, ..., 139), so every step crosses the gap.
    loans = [
        ("dealer", "02-06-2016", step + 100 * (step % 2), None) for step in range(40)
    ]
    loans += [
        ("a", "03-06-2016", 1, None),
        ("a", "01-06-2016", 2, None),
        ("a", "02-06-2016", inf, None),
    ]
    loans += [(None, "01-06-2016", 202, None), ("a", "never", 202, None)]
    data_dir = create_data_dir(
        tmp_path, loans_raw=raw(*loans, columns=(p.CUSTOMER, p.DATE, "aon", "rental30"))
    )
    assert_rows(
        quality.contamination_scan(spark, data_dir).filter(
            "field IN ('aon', 'rental30', 'rental90')"
        ),
        "field value_count gap_low gap_high above_count step_count jump_count",
        (
            "aon",
            44,
            38.0,
            101.0,
            22,
            40,
            39,
        ),  # The gaps 38-101 and 139-202 tie; the lower one is selected.
        ("rental30", 0, None, None, None, 0, None),
        ("rental90", 45, None, None, None, 41, None),
    )


def test_calendar_patterns(spark, tmp_path):
    loans = made_up.make_loan_features_with_overrides(
        pdate=[*map(june, (1, 1, 1, 2, 2, 8)), *map(july, (1, 2, 2, 8, 9))],
        daily_decr30=[1, 1, 10, 2, nan, None, 4, 6, 8, 5, 3],
        delinquent_5d=[1, 0, 0, 1, 1, 0, 1, 1, 0, 0, 0],
    )
    data_dir = create_data_dir(tmp_path, loan_features=loans)
    assert_rows(
        patterns.daily_patterns(spark, data_dir).filter(
            "month = '2016-06' OR day_of_month = 2"
        ),
        "days_since_start records delinquency_rate daily_decr30_mean daily_decr30_median",
        *[
            (0, 3, 1 / 3, 4.0, 1.0),
            (1, 2, 1.0, 2.0, 2.0),
            (7, 1, 0.0, None, None),
            (31, 2, 0.5, 7.0, 7.0),
        ],
    )
    assert_rows(
        patterns.month_position_patterns(spark, data_dir),
        "month month_position records delinquency_rate daily_decr30_median",
        *[
            ("2016-06", "days_01_07", 5, 0.6, 1.5),
            ("2016-06", "days_08_15", 1, 0.0, None),
        ],
        *[
            ("2016-07", "days_01_07", 3, 2 / 3, 6.0),
            ("2016-07", "days_08_15", 2, 0.0, 4.0),
        ],
    )
    assert_rows(
        patterns.paired_day_of_month(spark, data_dir).filter(
            "metric IN ('daily_decr30_median', 'delinquency_rate')"
        ),
        "metric day_of_month difference spearman",
        *[
            ("daily_decr30_median", day, change, None)
            for day, change in ((1, 3.0), (2, 5.0), (8, None))
        ],
        *[
            ("delinquency_rate", day, change, 0.5)
            for day, change in ((1, 2 / 3), (2, -0.5), (8, 0.0))
        ],
    )


def test_observation_window(spark, tmp_path):
    loans = [
        ("a", "01-06-2016", 0),
        ("a", "01-06-2016", 1),
        (None, "02-06-2016", 1),
        ("c", "24-07-2016", 1),
    ]
    loans += [
        (customer, day, 1) for customer in "ab" for day in ("03-06-2016", "06-06-2016")
    ]
    assert_rows(
        patterns.observation_window(
            spark, create_data_dir(tmp_path, loans_raw=raw(*loans))
        ),
        "days_since_start unique_customers new_share history_days_mean history_days_median new_share_trend",
        *[
            (0, 1, 1.0, 0.0, 0.0, -1.0),
            (2, 2, 0.5, 1.0, 1.0, -1.0),
            (5, 2, 0.0, 4.0, 4.0, -1.0),
        ],
    )


def test_filter_screening_and_feature_redundancy(spark, tmp_path):
    loans = made_up.make_loan_features_with_overrides(
        aon=[1, 2, 2, 3, None],
        daily_decr30=[10, 20, 20, 90, 5],
        daily_decr90=[2, 1, 3, 4, 0],
        rental90=[None] * 5,
        delinquent_5d=[0, 0, 1, 1, 1],
    )
    data_dir = create_data_dir(tmp_path, loan_features=loans)
    assert_rows(
        screening.filter_screening(spark, data_dir).filter(
            "feature IN ('aon', 'rental30', 'rental90')"
        ),
        "feature missing_rate distinct_values variance dominant_share is_constant is_near_constant pearson",
        ("aon", 0.2, 3, 2 / 3, 0.5, False, False, 1 / sqrt(2)),
        ("rental30", 0.0, 1, 0.0, 1.0, True, True, None),
        ("rental90", 1.0, 0, 0.0, None, True, False, None),
    )
    assert_rows(
        screening.feature_redundancy(spark, data_dir).filter(
            "feature_1 = 'aon' AND feature_2 RLIKE 'daily|rental'"
        ),
        "feature_2 pair_rows spearman redundant",
        *[
            ("daily_decr30", 4, 1.0, True),
            ("daily_decr90", 4, 3 / sqrt(4.5 * 5), False),
        ],
        *[("rental30", 4, None, False), ("rental90", 0, None, False)],
    )


def test_discrete_mutual_information(spark, tmp_path):
    counts = {
        "cnt_ma_rech30": [0, 0, 1, 1],
        "cnt_ma_rech90": [0, None, None, 1],
        "cnt_da_rech30": [None] * 4,
    }
    data_dir = create_data_dir(
        tmp_path,
        loan_features=made_up.make_loan_features_with_overrides(
            **counts, delinquent_5d=[0, 0, 1, 1]
        ),
    )
    assert_rows(
        screening.mutual_info_discrete(spark, data_dir).filter("feature LIKE 'cnt%'"),
        "feature fill_value mutual_information",
        *[("cnt_da_rech30", None, 0.0), ("cnt_da_rech90", 1.0, 0.0)],
        *[("cnt_ma_rech30", 0.5, log(2)), ("cnt_ma_rech90", 0.5, log(2) / 2)],
    )


def test_top_k_breaks_ties_and_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        pa.table({"name": list("dcba"), "value": [1, 5, 5, None]})
    )
    order = desc("value"), asc("name")
    assert [
        "".join(row.name for row in top_k(df, k, *order).collect()) for k in (0, 1, 9)
    ] == ["", "b", "bcda"]


def test_roc_pr_curves_reliability_and_score_histogram(spark, logged):
    assert_rows(
        evaluation.roc_pr_curves(spark, logged).filter("model_name < 'c'"),
        "model_name threshold tp fp recall false_positive_rate precision f1",
        ("a", 0.1, 3, 3, 1.0, 1.0, 0.5, 2 / 3),
        ("a", 0.5, 3, 1, 1.0, 1 / 3, 0.75, 6 / 7),
        ("a", 0.9, 2, 0, 2 / 3, 0.0, 1.0, 0.8),
        ("b", 0.35, 0, 1, None, 1.0, 0.0, 0.0),
    )
    holdout_filter = "model_name < 'c' AND period = 'holdout'"
    assert_rows(
        evaluation.reliability_table(spark, logged).filter(holdout_filter),
        "model_name bin row_count observed_rate gap",
        *[
            ("a", 1, 1, 0.0, 0.1),
            ("a", 5, 2, 0.5, 0.0),
            ("a", 9, 1, 1.0, -0.1),
            ("b", 3, 1, 0.0, 0.35),
        ],
    )
    assert_rows(
        evaluation.score_histogram(spark, logged, bins=2).filter(holdout_filter),
        "model_name lower_edge row_count density",
        *[
            ("a", 0.0, 1, 0.4),
            ("a", 0.5, 4, 1.6),
            ("b", 0.0, 1, 2.0),
            ("b", 0.5, 0, 0.0),
        ],
    )


def test_segment_robustness_and_error_trend(spark, logged):
    assert_rows(
        evaluation.segment_robustness(spark, logged).filter("model_name < 'c'"),
        "model_name segment_by band lower_edge upper_edge row_count roc_auc brier",
        ("a", "aon", 1, 1.0, 3.0, 3, 0.75, 0.17),
        ("a", "aon", 2, 3.0, 9.0, 1, None, 0.01),
        ("a", "overall", 0, None, None, 4, 0.875, 0.13),
        ("b", "overall", 0, None, None, 1, None, 0.1225),
    )
    assert_rows(
        evaluation.segment_error_trend(spark, logged).filter(
            "model_name = 'a' AND week_start = '2016-07-11'"
        ),
        "borrower_group share flagged_rate trusted_rows false_positive_rate false_negative_rate precision brier",
        ("first_time", 0.6, 2 / 3, 3, 0.5, 0.0, 0.5, 0.09),
        ("returning", 0.4, 1.0, 1, None, 0.0, 1.0, 0.25),
    )


def test_performance_alerts_use_inclusive_thresholds_and_require_both_periods(
    spark, logged
):
    assert_rows(
        monitoring.performance_alerts(spark, logged),
        "model_name metric worsening severity model_status",
        ("a", "brier", 0.12, "escalate", "escalate"),
        ("a", "recall", 0.0, "ok", "escalate"),
        ("a", "roc_auc", 0.125, "escalate", "escalate"),
        ("c", "brier", 0.02, "watch", "watch"),
        ("c", "recall", 0.0, "ok", "watch"),
        ("c", "roc_auc", 0.0, "ok", "watch"),
    )


def test_prediction_drift(spark, logged):
    psi = (
        2 * (0.2 - 0.5) * log(0.2 / 0.5) + 0.4 * log(0.4 / 5e-7) + 0.2 * log(0.2 / 5e-7)
    )
    assert_rows(
        monitoring.prediction_drift(spark, logged).filter("model_name < 'c'"),
        "model_name reference_rows current_rows psi ks_statistic missingness_change_pp current_mean severity",
        ("a", 2, 6, psi, 0.3, 100 / 6, 0.54, "escalate"),
        ("b", 0, 1, None, None, None, 0.35, "ok"),
    )


def test_threshold_tradeoff(spark, stumped, tmp_path):
    columns = (
        "threshold_pct flagged_rows flagged_rate precision recall f1 nearest_operating"
    )
    assert_rows(
        evaluation.threshold_tradeoff(spark, stumped).filter(
            "threshold_pct IN (10, 11) OR nearest_operating"
        ),
        columns,
        (10, 5, 1.0, 0.6, 1.0, 0.75, False),
        (11, 3, 0.6, 2 / 3, 2 / 3, 2 / 3, False),
        (18, 3, 0.6, 2 / 3, 2 / 3, 2 / 3, True),
    )
    packages = made_up.make_package_table(made_up.make_stump_package())
    no_holdout_dir = create_data_dir(
        tmp_path,
        loan_features=made_up.make_loan_features_with_overrides(aon=[1]),
        model_packages=packages,
    )
    midpoint_df = evaluation.threshold_tradeoff(
        spark, no_holdout_dir, threshold=0.125
    ).filter("nearest_operating")
    assert_rows(midpoint_df, columns, (12, 0, 0.0, 0.0, 0.0, 0.0, True))


def test_median_and_perturbation_sensitivity(spark, stumped):
    assert_rows(
        explanation.median_sensitivity(spark, stumped).filter(
            f"{TOP_UPS_FILTER} OR feature = 'rental30'"
        ),
        "original_value reference_value baseline_risk risk_change",
        *[
            (1.0, 3.0, 0.4, 0.0),
            (5.0, 3.0, 0.4, 0.0),
            (6.0, 3.0, 0.1, -0.3),
            (9.0, 3.0, 0.1, -0.3),
        ],
    )
    assert_rows(
        explanation.perturbation_sensitivity(spark, stumped).filter(TOP_UPS_FILTER),
        "direction delta row_count mean_change median_change p95_abs_change max_abs_change share_ge_10pp",
        ("decrease", -2.0, 5, 0.06, 0.0, 0.24, 0.3, 0.2),
        ("increase", 2.0, 5, -0.06, 0.0, 0.24, 0.3, 0.2),
    )


def test_second_opinion_drift_and_temporal_representativeness(spark, stumped):
    features = ["aon", "cnt_ma_rech90", "rental30"]
    psi = (
        (0.25 - 0.5) * log(0.5)
        + 3 * 0.25 * log(0.25 / 2.5e-7)
        + 0.5 * log(0.5 / 2.5e-7)
    )
    assert_rows(
        monitoring.second_opinion_drift(spark, stumped).filter(
            col("column_name").isin(features)
        ),
        "column_name equal_width_psi agreement dataset_drift",
        *[
            ("aon", None, "neither", False),
            ("cnt_ma_rech90", psi, "both", False),
            ("rental30", None, "neither", False),
        ],
    )
    assert_rows(
        monitoring.temporal_representativeness(spark, stumped, fraction=0.5).filter(
            col("feature").isin(features)
        ),
        "feature cutoff_date later_missing_rate earlier_median later_median later_mean ks_statistic",
        ("aon", EARLY, 0.0, 1.0, 1.0, 1.0, 0.0),
        ("cnt_ma_rech90", EARLY, 0.2, 10.0, 5.5, 5.25, 0.5),
        ("rental30", EARLY, 1.0, 1.0, None, None, None),
    )


def test_late_feature_quality_and_score_distribution(spark, tmp_path):
    loans = [
        (customer, "14-07-2016", count, 1)
        for customer, count in zip("abcd", (2, 4, 4, 8), strict=True)
    ]
    loans += [("a", "24-07-2016", count, None) for count in (8, 10, None)]
    table = raw(*loans, columns=(p.CUSTOMER, p.DATE, "cnt_ma_rech90", "rental30"))
    data_dir = create_data_dir(
        tmp_path,
        loans_raw=table,
        model_packages=made_up.make_package_table(made_up.make_stump_package()),
    )
    assert_rows(
        monitoring.late_feature_quality(spark, data_dir).filter(
            f"{TOP_UPS_FILTER} OR feature IN ('aon', 'rental30')"
        ),
        "feature late_missing_rate late_median out_of_range_rate robust_shift psi_band material_shift",
        ("aon", 0.0, 1.0, 0.0, None, "low", False),
        ("cnt_ma_rech90", 1 / 3, 9.0, 1 / 3, (9 - 4) / 1.5, "high", True),
        ("rental30", 1.0, None, 0.0, None, "high", True),
    )
    assert_rows(
        monitoring.score_distribution(spark, data_dir),
        "population row_count mean_score std_score p05 p25 p50 p75",
        ("holdout", 4, 0.325, 0.3 * sqrt(3) / 4, 0.145, 0.325, 0.4, 0.4),
        ("late", 3, 0.2, 0.1 * sqrt(2), 0.1, 0.1, 0.1, 0.25),
    )


def test_risk_priority_list_and_champion_challenger(spark, tmp_path):
    loans = made_up.make_loan_features_with_overrides(
        cnt_ma_rech90=[9, 1, None, 2, 9, 9, 9], delinquent_5d=[0, 1, 1, 0, None, 0, 1]
    )
    loans = loans.rename_columns({p.ROW_ID: p.LOAN_ID}).append_column(
        "batch_week", [[july(18)] * 6 + [july(25)]]
    )
    packages = made_up.make_package_table(
        made_up.make_stump_package(), made_up.make_stump_package("2.0.0", threshold=2)
    )
    data_dir = create_data_dir(
        tmp_path,
        new_loans=pa.concat_tables([loans, loans[1:2]]),
        model_packages=packages,
    )
    assert_rows(
        scoring.risk_priority_list(spark, data_dir),
        "loan_id priority_rank batch_rows flagged",
        *[(1, 1, 6, True), (2, 2, 6, True), (6, 1, 1, False)],
    )
    assert_rows(
        scoring.champion_challenger(spark, data_dir),
        "artifact_version row_count roc_auc roc_auc_change newly_flagged newly_cleared",
        *[("1.0.0", 6, 2 / 3, 0.0, 0, 0), ("2.0.0", 6, 1 / 2, -1 / 6, 0, 1)],
    )


def test_drift_report_extract(spark, tmp_path):
    def make_metric(value: object, **config: object) -> dict:
        return {
            "config": {"type": "ValueDrift", "column": "aon"} | config,
            "value": value,
        }

    metrics = [
        make_metric(0.1),
        make_metric(0.3, type="Other"),
        make_metric("0.3"),
        make_metric(0.3, column=None),
        make_metric(0.2, threshold=0.25),
    ]
    bodies = [
        json.dumps({"metrics": metrics}),
        json.dumps({"metrics": metrics})[:-1],
        '{"metrics": []}',
        None,
    ]
    reports = pa.table(
        {
            "report_id": range(4),
            "created_at": [datetime(2016, 8, 1, tzinfo=UTC)] * 4,
            "body": bodies,
        }
    )
    assert_rows(
        records.drift_report_extract(
            spark, create_data_dir(tmp_path, drift_reports=reports)
        ),
        "report_id entry_no column_name psi threshold drifted",
        *[(0, 1, "aon", 0.1, 0.1, True), (0, 5, "aon", 0.2, 0.25, False)],
    )


def test_audit_run_review(spark, tmp_path):
    events = [
        *[("gated", 1, "stage", "interim_validation", "passed", None)] * 2,
        ("gated", 1, "stage", "model_dataset", "completed", "{}"),
        ("refused", 1, "stage", "cleaning", "completed", '{"msisdn": "made up"}'),
        ("tied", 1, "etl_run", "etl", "completed", None),
        ("tied", 1, "etl_run", "etl", "failed", None),
        ("tied", 2, "stage", "processed_validation", "passed", None),
    ]
    timestamped_events = [
        (run_id, datetime(2016, 8, day, tzinfo=UTC), *rest)
        for run_id, day, *rest in events
    ]
    columns = ["run_id", "timestamp_utc", "event_type", "stage", "status", "details"]
    data_dir = create_data_dir(
        tmp_path,
        audit_events=pa.table(list(zip(*timestamped_events, strict=True)), columns),
    )
    early_stages = "raw_validation,cleaning,interim_validation,model_dataset"
    assert_rows(
        records.audit_run_review(spark, data_dir),
        "run_id logged_events rejected_events outcome gate_unproven missing_stages",
        (
            "gated",
            2,
            0,
            "unfinished",
            False,
            "raw_validation,cleaning,processed_validation,representation",
        ),
        (
            "refused",
            0,
            1,
            "unfinished",
            False,
            f"{early_stages},processed_validation,representation",
        ),
        ("tied", 3, 0, "failed", True, f"{early_stages},representation"),
    )
