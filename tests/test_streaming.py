"""Tests that streaming jobs match batch results with split, duplicate or out-of-order input and after restarts."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from duewatch import portfolio as p
from duewatch.cli import discover_jobs
from duewatch.operators import distribution, frozen_reference
from duewatch.operators.drift import DriftThresholds
from duewatch.sources.batch_table import BatchTable
from tests import brute_force, made_up
from tests.support import (
    as_pandas,
    assert_same_rows,
    run_sql_definition,
    create_data_dir,
    append_table_file,
    filter_by_period,
    read_table,
    read_output,
)

# Job name -> (streaming source tables, whether rows may be redelivered, static tables).
STREAMS = {
    "stream_file_ingest": (["loan_files"], False, []),
    "stream_customer_history": (["loans_raw"], False, []),
    "stream_request_scoring": (["score_requests"], True, ["model_packages"]),
    "stream_batch_monitoring": (
        ["new_loans"],
        True,
        ["model_packages", "loan_features"],
    ),
    "stream_matured_performance": (
        ["new_loans", "outcome_updates"],
        True,
        ["model_packages"],
    ),
}


def shuffled_halves(table: pa.Table, overlapping: bool) -> tuple[pa.Table, pa.Table]:
    shuffled = table.take(np.random.default_rng(0).permutation(len(table)))
    midpoint = len(table) // 2
    return shuffled[:midpoint], shuffled[midpoint // 2 if overlapping else midpoint :]


def crash_after_first_write(monkeypatch) -> None:
    original_write = BatchTable.write

    def write_and_crash(*args) -> None:
        original_write(*args)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(BatchTable, "write", write_and_crash)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_after_crash(spark, small_data, tmp_path, monkeypatch, name):
    streaming_tables, overlapping, static_tables = STREAMS[name]
    job = discover_jobs()[name]
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    halves = {
        table: shuffled_halves(read_table(small_data, table), overlapping)
        for table in streaming_tables
    }
    for table in static_tables:
        append_table_file(data_dir, table, read_table(small_data, table))
    for table, (rows, _) in halves.items():
        append_table_file(data_dir, table, rows)
    job(spark, str(data_dir), output_dir)

    for table, (_, rows) in halves.items():
        append_table_file(data_dir, table, rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after_first_write(patch)
        job(spark, str(data_dir), output_dir)
    assert_same_rows(
        job(spark, str(data_dir), output_dir), run_sql_definition(name, small_data)
    )


def test_landing_directory_is_ingested_incrementally(spark, small_data, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for files in shuffled_halves(
        read_table(small_data, "loan_files"), overlapping=False
    ):
        for file in files.to_pylist():
            (landing_dir / file["file_name"]).write_bytes(file["content"].encode())
        ledger_df = discover_jobs()["stream_file_ingest"](
            spark, small_data, str(tmp_path), str(landing_dir)
        )
    assert_same_rows(ledger_df, run_sql_definition("stream_file_ingest", small_data))
    assert (
        len(read_output(tmp_path, "accepted_loans"))
        == as_pandas(ledger_df).accepted_rows.sum()
    )


def test_ingest_ledger_records_empty_uppercase_and_same_name_files(spark, tmp_path):
    content = f"{made_up.HEADER}\n{made_up.make_csv_line()}\n"
    for files in (
        {"1/a.csv": content, "2/a.csv": content, "B.CSV": content, "void.csv": ""},
        {"1/later void.csv": ""},
    ):
        for name, text in files.items():
            (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "landing" / name).write_text(text)
        ledger_df = discover_jobs()["stream_file_ingest"](
            spark, "", str(tmp_path / "out"), str(tmp_path / "landing")
        )
    assert sorted(
        ledger_df.select("file_name", "header_ok", "accepted_rows").collect()
    ) == [
        ("1/a.csv", True, 1),
        ("1/later void.csv", False, 0),
        ("2/a.csv", True, 1),
        ("B.CSV", True, 1),
        ("void.csv", False, 0),
    ]


def test_micro_batch_does_not_sort_reference_or_read_unaffected_weeks(
    spark, portfolio, tmp_path, monkeypatch
):
    loans = read_table(portfolio, "new_loans")[10:-10]
    static_tables = {
        name: read_table(portfolio, name)
        for name in ("loan_features", "model_packages")
    }
    data_dir = create_data_dir(tmp_path / "in", new_loans=loans[1:], **static_tables)
    discover_jobs()["stream_batch_monitoring"](spark, data_dir, str(tmp_path))

    original_running_totals = distribution.running_totals
    sorted_weeks = []

    def spy_running_totals(counts_df, *args):
        sorted_weeks.append(
            {
                row.batch_week
                for row in counts_df.select("batch_week").distinct().collect()
            }
        )
        return original_running_totals(counts_df, *args)

    monkeypatch.setattr(distribution, "running_totals", spy_running_totals)
    append_table_file(data_dir, "new_loans", loans[:1])
    status_df = discover_jobs()["stream_batch_monitoring"](
        spark, data_dir, str(tmp_path)
    )
    assert sorted_weeks == [{loans["batch_week"][0].as_py()}]

    package = brute_force.ReferencePackage(
        static_tables["model_packages"].to_pylist()[0]
    )
    development_loans = filter_by_period(
        static_tables["loan_features"].to_pandas(), p.DEVELOPMENT
    )
    actual = as_pandas(status_df, "batch_week")
    for week, week_loans in loans.to_pandas().groupby("batch_week"):
        reference_scores, scores = (
            np.array([*map(package.calibrated, package.filled(rows))])
            for rows in (development_loans, week_loans)
        )
        bin_edges = np.unique(np.quantile(reference_scores, np.arange(11) / 10))[1:-1]
        expected = (
            len(week_loans),
            brute_force.psi(reference_scores, scores, bin_edges),
            brute_force.ks_statistic(reference_scores, scores),
        )
        assert tuple(
            actual.loc[week, ["row_count", "score_psi", "score_ks"]]
        ) == pytest.approx(expected)


def test_multi_block_frozen_reference_gives_exact_ks_statistic(spark, tiny_blocks):
    rng = np.random.default_rng(0)
    reference_values = rng.normal(size=400).round(1)
    current_values = np.append(rng.normal(0.3, 2, 150).round(2), [-np.inf, np.inf])

    def count_values(values: np.ndarray, feature: str):
        table = pa.table(
            {"feature": [feature] * (len(values) + 1), "value": [*values, None]}
        )
        return spark.createDataFrame(table).groupBy("feature", "value").count()

    summary, blocks = frozen_reference.build_reference(
        count_values(reference_values, "x")
    )
    current_counts_df = (
        count_values(current_values, "x")
        .union(count_values(current_values, "unknown"))
        .selectExpr("*", "1 AS week")
    )
    thresholds = DriftThresholds(0.1, 0.25, 2, 5)
    actual = as_pandas(
        frozen_reference.assess_drift(
            frozen_reference.with_reference_counts(current_counts_df, blocks),
            summary,
            "week",
            thresholds,
        )
    )
    ks_statistics = actual.set_index("feature").ks_statistic
    assert ks_statistics["x"] == pytest.approx(
        brute_force.ks_statistic(reference_values, current_values)
    )
    assert np.isnan(ks_statistics["unknown"])


def test_key_lookup_uses_predicate_pushdown(spark, tmp_path, capsys):
    table = BatchTable(spark, str(tmp_path), ["id"], clustered_by="bucket")
    for batch_id in range(2):
        table.write(
            batch_id,
            spark.range(100).selectExpr(
                "id", "id % 10 AS bucket", f"{batch_id} AS version"
            ),
        )
    matched_df = table.read(
        matching=spark.range(13, 15).selectExpr("id", "id % 10 AS bucket")
    )
    assert sorted(matched_df.collect()) == [(13, 3, 1), (14, 4, 1)]
    matched_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*In\(bucket, \[[34],[34]\]", capsys.readouterr().out
    )


def test_summed_amounts_are_consistent_across_snapshots(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ["id"], snapshot_every=2, amount="count")
    for batch_id in (0, 1, 2, 2, 3):
        table.write(
            batch_id,
            spark.range(batch_id, batch_id + 2).selectExpr("id", "1L AS count"),
        )
    assert as_pandas(table.read(), "id")["count"].tolist() == [1, 2, 2, 2, 1]


def test_upserts_are_consistent_across_snapshots(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ["id"], snapshot_every=2)
    for batch_id in range(4):
        table.write(
            batch_id,
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS version"
            ),
        )
    assert as_pandas(table.read(), "id").version.tolist() == [0, 1, 2, 3, 3]
    assert as_pandas(table.read(before=2), "id").version.tolist() == [0, 1, 1]
