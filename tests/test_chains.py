"""Test end-to-end workflows that chain only the library's own outputs. All loans and files are synthetic."""

from datetime import UTC, datetime

import pandas as pd
import pyarrow.compute as pc
import pytest
from pytest import approx

from duewatch import portfolio as p
from duewatch.errors import GateFailed, InputRefused
from duewatch.plans import chains, records, review
from duewatch.sources.storage import glob_paths, get_shared_dir
from tests import brute_force, made_up
from tests.made_up import HEADER, make_csv_line
from tests.support import (
    as_pandas,
    create_data_dir,
    filter_by_period,
    read_frame,
    read_table,
    report,
    read_output,
)


def load_reference_package(package_dir) -> brute_force.ReferencePackage:
    return brute_force.ReferencePackage(read_table(package_dir, "model").to_pylist()[0])


def test_pipeline_produces_monitoring_and_reason_codes_from_raw_csv(
    spark, portfolio, tmp_path
):
    read_frame(portfolio, "loans_raw")[list(p.SOURCE_COLUMNS)].to_csv(
        tmp_path / "extract.csv", index=False
    )
    output = tmp_path / "out"
    staging_glob = f"{get_shared_dir(spark)}/stage-*"
    staged_before = glob_paths(spark, staging_glob)
    result = as_pandas(
        chains.prepare_train_monitor(
            spark, str(tmp_path / "extract.csv"), str(output), minimum_rows=100
        )
    )
    assert glob_paths(spark, staging_glob) == staged_before

    loans = read_output(output, "model_ready")
    run = result.iloc[0]
    train, calibration, holdout = (
        filter_by_period(loans, period)
        for period in (p.TRAINING, p.CALIBRATION, p.HOLDOUT)
    )
    assert loans.row_id.is_unique and not {p.CUSTOMER, p.SOURCE_ROW} & set(loans)
    assert (run.train_rows, run.calibration_rows, run.holdout_rows) == (
        len(train),
        len(calibration),
        len(holdout),
    )
    assert result.fill_value.tolist() == approx(train[result.feature].median().tolist())

    (package_dir,) = (output / "packages").iterdir()
    package = load_reference_package(package_dir)
    scores = pd.Series(
        [package.calibrated(row) for row in package.filled(holdout)], holdout.row_id
    )
    assert (run.status, run.roc_auc) == (
        "completed",
        approx(brute_force.roc_auc(holdout[p.TARGET], scores)),
    )
    flagged_ids = set(scores.index[scores >= p.OPERATING_THRESHOLD])
    assert set(read_output(output, "reason_codes").row_id) == flagged_ids
    assert result.first_reason_rows.sum() == run.flagged_rows == len(flagged_ids)
    status = report(output, "monitoring_status")
    assert status["package_sha256"] == report(package_dir, "manifest")["sha256"]
    assert status["features_by_severity"]["ok"] == (result.severity == "ok").sum()
    audit = records.audit_run_review(spark, "", str(output / "audit_log")).first()
    assert (audit.outcome, audit.missing_stages, audit.gate_unproven) == (
        "completed",
        "",
        False,
    )


def test_failed_quality_gate_or_missing_class_blocks_pipeline(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path / "in", loans_raw=made_up.make_raw_loans_with_overrides({})
    )
    blocked = chains.raw_to_monitoring(spark, data_dir).collect()
    assert sorted(blocked) == [
        (name, "blocked", *[None] * 13) for name in sorted(p.SCORING_FEATURES)
    ]
    with pytest.raises(GateFailed, match="training_periods"):
        chains.prepare_train_monitor(
            spark,
            f"{data_dir}/loans_raw.parquet",
            str(tmp_path / "out"),
            minimum_rows=1,
        )
    assert not (tmp_path / "out" / "packages").exists()


def test_deliveries_are_deduplicated_for_review_and_line_counts_reconcile(
    spark, tmp_path
):
    high_risk = make_csv_line(label="", aon=-1)
    low_risk = make_csv_line(cnt_ma_rech90=9)
    files = {
        "day=1/loans.csv": [high_risk, make_csv_line(msisdn=""), "1,2,3"],
        "day=2/loans.csv": [
            make_csv_line(label="", aon=600_000),
            low_risk,
            low_risk,
            make_csv_line(pdate="never"),
        ],
    }
    for name, lines in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True)
        (tmp_path / "landing" / name).write_text("\n".join([HEADER, *lines]))
    data_dir = create_data_dir(
        tmp_path / "in",
        model_packages=made_up.make_package_table(made_up.make_stump_package()),
    )
    result = review.deliveries_to_review(
        spark, data_dir, str(tmp_path / "out"), str(tmp_path / "landing")
    )
    assert sorted(result.collect()) == [
        (
            "day=1/loans.csv",
            1,
            made_up.FIRST_DAY,
            1,
            0.4,
            0.4,
            True,
            ",".join(p.SCORING_FEATURES[:5]),
            "1.0.0",
        ),
        ("day=2/loans.csv", 2, made_up.FIRST_DAY, 0, 0.1, 0.1, False, None, "1.0.0"),
    ]
    expected_counts = {
        "scored_lines": 2,
        "duplicate_lines": 2,
        "quarantined_lines": 2,
        "rejected_lines": 1,
    }
    assert report(tmp_path / "out", "delivery_summary") == {
        "data_lines": 7,
        **expected_counts,
    }
    audit = read_output(tmp_path / "out", "cleaning_audit")
    assert audit.treatment_applied.value_counts().to_dict() == {
        "set_to_missing": 2,
        "remove_duplicate_copy": 2,
    }


def test_retraining_on_csv_outcomes_compares_candidate_with_deployed_model(
    spark, portfolio, tmp_path
):
    new_loans = read_frame(portfolio, "new_loans")
    matured_at = datetime(2016, 9, 1, tzinfo=UTC)
    updates = {1_499: 1, 1_498: 0, 0: 1 - int(new_loans[p.TARGET][0])}
    reports = [
        (loan_id, matured_at, outcome) for loan_id, outcome in updates.items()
    ] + [(1_497, matured_at.replace(month=7), 1)]
    tables = {
        "base": read_frame(portfolio, "loan_features"),
        "new": new_loans.astype({p.TARGET: "Int32"}),
        "reports": pd.DataFrame(reports, columns=[p.LOAN_ID, "reported_at", p.TARGET]),
    }
    for name, table in tables.items():
        table.to_csv(tmp_path / f"{name}.csv", index=False)
    paths = [
        *(str(tmp_path / f"{name}.csv") for name in tables),
        f"{portfolio}/model_packages.parquet",
    ]
    policy_path = made_up.write_retraining_policy(tmp_path, minimum_rows=100)
    result = chains.retrain_on_outcomes(
        spark, *paths, str(tmp_path / "out"), policy_path
    ).first()
    assert (result.new_rows, result.filled_rows, result.corrected_rows) == (1_352, 2, 1)

    merged = new_loans.drop_duplicates(p.LOAN_ID).set_index(p.LOAN_ID)
    merged.loc[list(updates), p.TARGET] = list(updates.values())
    validation = (
        merged.dropna(subset=[p.TARGET])
        .sort_values([p.DATE, p.LOAN_ID])
        .iloc[1_352 * 7 // 10 :]
    )
    packages = {
        "candidate": load_reference_package(
            report(tmp_path / "out", "retraining_gates")["candidate"]
        ),
        "deployed": brute_force.ReferencePackage(
            read_table(portfolio, "model_packages").to_pylist()[0]
        ),
    }
    flags = {}
    for name, package in packages.items():
        scores = pd.Series(
            [package.calibrated(row) for row in package.filled(validation)]
        )
        flags[name] = scores >= p.OPERATING_THRESHOLD
        assert result[f"{name}_roc_auc"] == approx(
            brute_force.roc_auc(validation[p.TARGET], scores)
        )
        assert result[f"{name}_flagged"] == flags[name].sum()
    assert result.newly_flagged == (flags["candidate"] & ~flags["deployed"]).sum()
    with pytest.raises(InputRefused, match="reported_at"):
        chains.retrain_on_outcomes(spark, *paths[:2], paths[1], paths[3])


def test_studies_return_only_row_counts_when_a_split_lacks_a_class(
    spark, portfolio, loans, tmp_path
):
    predicate = (pc.field(p.DATE) < p.HOLDOUT.start) | (pc.field(p.TARGET) == 0)
    data_dir = create_data_dir(
        tmp_path, loan_features=read_table(portfolio, "loan_features").filter(predicate)
    )
    result = as_pandas(chains.studies_to_packages(spark, data_dir), "model").dropna(
        axis=1
    )
    assert list(result) == [
        "train_rows",
        "calibration_rows",
        "holdout_rows",
        "delinquent_rows",
    ]
    assert (
        result.train_rows.tolist() == [len(filter_by_period(loans, p.TRAINING))] * 2
        and not result.delinquent_rows.any()
    )
