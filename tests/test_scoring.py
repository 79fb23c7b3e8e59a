"""Tests for batch and request scoring and the related records. All requests and identifiers are synthetic."""

import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pytest import approx

from duewatch import cli
from duewatch import portfolio as p
from duewatch.concurrency import run_concurrently
from duewatch.errors import InputRefused
from duewatch.models.package import CALIBRATED_PROBABILITY, RAW_PROBABILITY
from duewatch.plans import outcomes, records, scoring
from duewatch.sources.audit_log import AuditTrail, read_log
from duewatch.sources.batch_table import BatchTable
from duewatch.sources.storage import (
    glob_paths,
    materialize,
    removes_stages,
    get_shared_dir,
    temporary_stages,
)
from duewatch.sources.tables import read_csv
from tests import brute_force
from tests.support import (
    as_pandas,
    assert_same_rows,
    create_data_dir,
    read_frame,
    read_table,
    read_output,
)

NOON = datetime(2016, 8, 1, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def package(portfolio) -> brute_force.ReferencePackage:
    return brute_force.ReferencePackage(
        read_table(portfolio, "model_packages").to_pylist()[0]
    )


def test_batch_scoring_scores_all_rows_and_overwrites_on_rerun(
    spark, portfolio, package, tmp_path
):
    scoring.batch_scoring(spark, portfolio, str(tmp_path))
    actual = as_pandas(
        scoring.batch_scoring(spark, portfolio, str(tmp_path), keep_inputs=True)
    )
    assert (
        len(actual)
        == len(read_output(tmp_path, "scores"))
        == len(read_frame(portfolio, "new_loans"))
    )
    assert actual[RAW_PROBABILITY].tolist() == approx(
        list(map(package.raw, package.filled(actual)))
    )
    assert actual[CALIBRATED_PROBABILITY].tolist() == approx(
        list(map(package.calibrated, package.filled(actual)))
    )


def test_csv_input_requires_each_feature_exactly_once(
    spark, portfolio, package, tmp_path
):
    def score_csv(*columns: str):
        path = tmp_path / f"{len(columns)}.csv"
        path.write_text(
            ",".join(columns)
            + "\n"
            + ",".join("2" if name == "aon" else "" for name in columns)
            + "\n"
        )
        return scoring.score_table(
            spark,
            str(path),
            f"{portfolio}/model_packages.parquet",
            str(tmp_path / "scores"),
        )

    expected_features = package.fill_values | {"aon": 2}
    probabilities = approx(package.raw(expected_features)), approx(
        package.calibrated(expected_features)
    )
    assert tuple(score_csv(*p.SCORING_FEATURES).first()) == (
        *probabilities,
        "made_up",
        "1.0.0",
    )
    for columns in (p.SCORING_FEATURES[1:], (*p.SCORING_FEATURES, "aon")):
        with pytest.raises(InputRefused):
            score_csv(*columns)


def test_does_not_overwrite_directory_with_unrelated_files(spark, portfolio, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    input_paths = [
        f"{portfolio}/{name}.parquet" for name in ("new_loans", "model_packages")
    ]
    with pytest.raises(InputRefused, match="in use"):
        scoring.score_table(spark, *input_paths, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_requests_are_scored_or_rejected_with_first_validation_error(
    spark, portfolio, package, tmp_path
):
    valid_payload = dict.fromkeys(p.SCORING_FEATURES, 1.0)
    status_by_body = {
        json.dumps(valid_payload, indent=1): "scored",
        json.dumps(dict.fromkeys(valid_payload)): "scored",
        json.dumps(valid_payload | {"aon": "1"})[:-1] + ', "aon": 1}': "scored",
        json.dumps(valid_payload)[:-1]: "malformed",
        json.dumps([valid_payload]): "malformed",
        None: "malformed",
        json.dumps({name.upper(): 1 for name in valid_payload}): "missing_key",
        json.dumps(valid_payload | {"other": 1, "aon": "1"}): "extra_key",
        json.dumps(valid_payload | {"aon": "1"}): "bad_value",
        json.dumps(valid_payload | {"aon": True}): "bad_value",
    }
    requests = pa.table(
        {"request_id": range(len(status_by_body)), "body": list(status_by_body)}
    )
    duplicated_requests = pa.concat_tables([requests] * 2)
    packages = read_table(portfolio, "model_packages")
    data_dir = create_data_dir(
        tmp_path / "in", score_requests=duplicated_requests, model_packages=packages
    )
    actual = as_pandas(
        scoring.request_scoring(spark, data_dir, str(tmp_path)), "request_id"
    )
    assert actual.status.tolist() == list(status_by_body.values()) and actual[3:].drop(
        columns="status"
    ).isna().all(axis=None)
    assert actual[RAW_PROBABILITY][:3].tolist() == approx(
        list(map(package.raw, (valid_payload, package.fill_values, valid_payload)))
    )
    assert (
        len(read_output(tmp_path, "scored_requests")),
        len(read_output(tmp_path, "refused_requests")),
    ) == (3, 7)


def test_audit_log_is_append_only_and_rejects_identifier_keys(spark, tmp_path):
    valid_details = ['{"column": "msisdn", "nested": {"msisdn": 1}}', None]
    details = [*valid_details, '{"msisdn": "555", "customer_id": null}', '{"a": "555"']
    metadata = dict.fromkeys(("run_id", "event_type", "status"), ["made_up"] * 4) | {
        "stage": list("abcd")
    }
    events = pa.table(metadata | {"timestamp_utc": [NOON] * 4, "details": details})
    data_dir = create_data_dir(tmp_path / "in", audit_events=events)
    for _ in range(2):
        result_df = records.audit_log_append(spark, data_dir, str(tmp_path))
    actual = result_df.orderBy("stage").select("outcome", "forbidden_keys").collect()
    assert actual == [("appended", None)] * 2 + [
        ("refused", "customer_id,msisdn"),
        ("malformed", None),
    ]

    log_path = str(tmp_path / "audit_log")
    with pytest.raises(InputRefused):
        AuditTrail(spark, log_path, "run", p.IDENTIFIER_KEYS).record(
            "event", "stage", "status", msisdn="555"
        )
    logged_events = as_pandas(read_log(spark, log_path))
    assert len(logged_events) == 4 and (logged_events.timestamp_utc == NOON).all()
    assert sorted(map(len, map(json.loads, logged_events.details))) == [0, 0, 2, 2]


def test_outcome_merge_is_idempotent_and_order_independent(spark, tmp_path):
    original_labels = pa.array([None, 0, 1, 1], pa.int32())
    loans = pa.table(
        {
            p.LOAN_ID: [1, 2, 3, 4],
            p.DATE: [date(2016, 7, 27)] * 4,
            p.TARGET: original_labels,
        }
    )
    matured_at = NOON.replace(hour=0)
    updates = [
        (1, NOON, 0),
        (2, NOON, 1),
        (3, matured_at, 1),
        (9, NOON, 1),
        (1, matured_at, 1),
        (2, NOON, 0),
    ]
    updates += [(3, NOON, None), (4, datetime(2016, 7, 31, 23, 59, 59, tzinfo=UTC), 0)]
    schema = pa.schema(
        {
            p.LOAN_ID: pa.int64(),
            "reported_at": pa.timestamp("us", "UTC"),
            p.TARGET: pa.int32(),
        }
    )
    table = pa.table(list(zip(*updates, strict=True)), schema=schema)
    first_dir, second_dir, combined_dir = (
        create_data_dir(tmp_path / str(index), new_loans=loans, outcome_updates=batch)
        for index, batch in enumerate((table[:4], table[4:], table))
    )
    for batch_dir in (first_dir, second_dir, first_dir):
        merged_df = outcomes.outcome_merge(spark, batch_dir, str(tmp_path / "merged"))
    assert_same_rows(merged_df, outcomes.outcome_merge(spark, combined_dir))
    actual = as_pandas(merged_df, p.LOAN_ID)
    assert actual.action.tolist() == ["filled", "corrected", "confirmed", "untouched"]
    assert actual[p.TARGET].tolist() == [0, 1, 1, 1]
    assert set(read_output(tmp_path / "merged", "reports_set_aside").reason) == {
        "unmatched",
        "empty",
        "premature",
    }


def test_unmatched_outcome_update_is_applied_when_loan_arrives(spark, tmp_path):
    loans = pa.table(
        {
            p.LOAN_ID: [1, 2],
            p.DATE: [date(2016, 7, 27)] * 2,
            p.TARGET: pa.nulls(2, pa.int32()),
        }
    )
    updates = pa.table(
        {
            p.LOAN_ID: [2, 3],
            "reported_at": [NOON] * 2,
            p.TARGET: pa.array([1, 1], pa.int32()),
        }
    )
    for name, batch in (
        ("first", (loans[:1], updates)),
        ("second", (loans[1:], updates[:0])),
    ):
        data_dir = create_data_dir(
            tmp_path / name, new_loans=batch[0], outcome_updates=batch[1]
        )
        merged_df = outcomes.outcome_merge(spark, data_dir, str(tmp_path))
    assert sorted(merged_df.select(p.LOAN_ID, p.TARGET, "action").collect()) == [
        (1, None, "untouched"),
        (2, 1, "filled"),
    ]
    quarantined_df = BatchTable(
        spark, str(tmp_path / "reports_set_aside"), outcomes.REPORT_COLUMNS
    ).read()
    assert sorted(quarantined_df.select(p.LOAN_ID, "reason").collect()) == [
        (2, "applied_later"),
        (3, "unmatched"),
    ]


def test_job_removes_staging_dirs_not_used_by_its_result(spark):
    staging_glob = f"{get_shared_dir(spark)}/stage-*"
    initial_paths = glob_paths(spark, staging_glob)
    with temporary_stages(spark):
        result_df = removes_stages(
            lambda session: materialize(materialize(session.range(3)))
        )(spark)
        assert (
            len(glob_paths(spark, staging_glob)) == len(initial_paths) + 1
            and result_df.count() == 3
        )
    assert glob_paths(spark, staging_glob) == initial_paths


def test_temporary_stages_removes_only_dirs_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    shared_glob = f"{get_shared_dir(spark)}/*"
    initial_paths = set(glob_paths(spark, shared_glob))
    with temporary_stages(spark):
        run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        created_paths = set(glob_paths(spark, shared_glob)) - initial_paths
    assert len(created_paths) == 2 and not created_paths & set(
        glob_paths(spark, shared_glob)
    )
    assert outer_df.count() == 3


def test_experiment_export_pivots_params_and_metrics_to_columns(spark, tmp_path):
    metadata = dict.fromkeys(("experiment", "run_name", "status"), ["made_up"] * 2)
    times = {"start_time": [0, 1_500], "end_time": [1_000, None]}
    params = [
        [{"name": "note", "val": 'a "quoted", text'}, {"name": "Note", "val": "other"}],
        None,
    ]
    metrics = [[{"name": "brier", "val": float("nan")}], [{"name": "lift", "val": 2.5}]]
    runs = pa.table(
        {"run_id": ["a", "b"], "params": params, "metrics": metrics} | metadata | times
    )
    records.experiment_export(
        spark, create_data_dir(tmp_path / "in", experiment_runs=runs), str(tmp_path)
    )
    first_run, second_run = (
        read_csv(spark, str(tmp_path / "runs_wide")).orderBy("run_id").collect()
    )
    assert first_run[6:] == ("other", 'a "quoted", text', None, None) and second_run[
        6:
    ] == (None, None, None, "2.5")
    assert (second_run.start_time, second_run.end_time) == (
        "1970-01-01T00:00:01.500Z",
        None,
    )
    assert spark.read.json(str(tmp_path / "runs_per_experiment")).first() == (
        "made_up",
        2,
    )


def test_cli_saves_results_and_returns_failure_exit_codes(spark, portfolio, tmp_path):
    assert (
        cli.main(
            [
                "seeded_sample",
                portfolio,
                "--size",
                "7",
                "--save",
                str(tmp_path / "sample"),
            ]
        )
        == 0
    )
    assert len(read_output(tmp_path, "sample")) == 7
    assert cli.main(["processed_validation", portfolio]) == cli.EXIT_GATE_FAILED
    assert cli.main(["processed_validation", portfolio, "--no-enforce"]) == 0
    assert (
        cli.main(["filter_screening", portfolio, "--fraction", "0.2"])
        == cli.EXIT_INPUT_REFUSED
    )
