"""Tests for the ETL from CSV files and raw loans to the model-ready table. All invalid records are synthetic."""

import gzip
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from duewatch import portfolio as p
from duewatch.errors import GateFailed, InputRefused
from duewatch.operators import validation
from duewatch.plans import etl, populations, preparation, quality
from duewatch.sources.audit_log import read_log
from tests import made_up
from tests.made_up import HEADER, make_csv_line
from tests.support import (
    as_pandas,
    assert_same_rows,
    create_data_dir,
    read_table,
    report,
    read_output,
)


def test_cleaning_nulls_invalid_values_before_deduplicating(spark, tmp_path):
    duplicates_after_nulling = [
        {p.CUSTOMER: "222", "aon": value} for value in (6e5, 7e5)
    ]
    raw = made_up.make_raw_loans_with_overrides(
        {"aon": -5, "cnt_da_rech30": 1.5}, *duplicates_after_nulling
    )
    cleaned = as_pandas(
        preparation.clean_interim(
            spark, create_data_dir(tmp_path / "in", loans_raw=raw), str(tmp_path)
        )
    )
    assert sorted(cleaned[p.SOURCE_ROW]) == [1, 2] and cleaned.aon.isna().all()
    audit = read_output(tmp_path, "cleaning_audit")
    summary = report(tmp_path, "cleaning_summary")
    assert sorted(zip(audit[p.SOURCE_ROW], audit.rule_triggered, strict=True)) == [
        (1, "fractional_count"),
        (1, "negative_duration"),
        (2, "separated_contamination_regime"),
        (3, "exact_duplicate"),
        (3, "separated_contamination_regime"),
    ]
    assert p.CUSTOMER not in audit and set(audit.run_id) == {summary["run_id"]}
    assert (
        summary["changed_cells"],
        summary["exact_duplicate"]["removed"],
        summary["output_rows"],
    ) == (4, 1, 2)


def test_prior_loan_count_includes_only_earlier_dates(spark, tmp_path):
    loans = [
        ("01-06-2016", 1),
        ("1/6/2016", 0),
        ("2016-06-05", 1),
        ("24-07-2016", 1),
        ("02-06-2016", 2),
    ]
    raw = made_up.make_raw_loans_with_overrides(
        *[
            {p.DATE: day, p.LABEL: label, "aon": index}
            for index, (day, label) in enumerate(loans)
        ]
    )
    data_dir = create_data_dir(tmp_path / "in", loans_raw=raw)
    actual = as_pandas(preparation.model_dataset(spark, data_dir, str(tmp_path)), "aon")
    assert actual[[p.PRIOR_LOANS, p.IS_REPEAT, p.TARGET]].to_numpy().tolist() == [
        [0, 0, 0],
        [0, 0, 1],
        [2, 1, 0],
    ]
    assert read_output(tmp_path, "quarantine").reason.tolist() == ["invalid_label"]


def test_rejects_extract_missing_required_column(spark, tmp_path):
    with pytest.raises(InputRefused, match="rental90"):
        preparation.model_dataset(
            spark,
            create_data_dir(
                tmp_path,
                loans_raw=made_up.make_raw_loans_with_overrides({}).drop("rental90"),
            ),
        )


def test_missing_model_ready_table_does_not_fall_back_to_another_table(spark, tmp_path):
    pq.write_table(made_up.new_loans(20), tmp_path / "new_loans.parquet")
    with pytest.raises(InputRefused, match="loan_features"):
        populations.monitoring_populations(spark, str(tmp_path))


def test_csv_ingest_from_directory_matches_ingest_from_table(spark, tmp_path):
    valid_lines = "\n".join(make_csv_line(aon=index) for index in range(300))
    contents = {
        "a b+c.csv": f"\ufeff{HEADER}\r\n{make_csv_line(msisdn='"7,""x"""')}\r\n\r\n{make_csv_line(aon='many')}",
        "header_only.csv": f"{HEADER}\n",
        "long.csv": f"{HEADER}\n{valid_lines}\n1,2,3\n{make_csv_line()},extra\n",
        "wrong.csv": f"{HEADER.upper()}\n{make_csv_line()}\n",
        "zipped.csv.gz": f"{HEADER}\n{make_csv_line(pdate='30-02-2016')}\n",
    }
    (tmp_path / "landing").mkdir()
    for name, text in contents.items():
        encoded = gzip.compress(text.encode()) if name.endswith("gz") else text.encode()
        (tmp_path / "landing" / name).write_bytes(encoded)
    files = pa.table({"file_name": list(contents), "content": list(contents.values())})
    data_dir = create_data_dir(tmp_path / "in", loan_files=files)

    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        landing_df = preparation.csv_ingest(
            spark, data_dir, str(tmp_path), str(tmp_path / "landing")
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(landing_df, preparation.csv_ingest(spark, data_dir))
    lines = as_pandas(landing_df, p.SOURCE_ROW)
    assert lines.index.tolist() == list(range(1, 307)) and lines.aon[
        2:302
    ].tolist() == list(range(300))
    assert (lines.msisdn[1], lines.pdate[1], lines.pdate[306]) == (
        '7,"x"',
        date(2016, 6, 1),
        None,
    )
    assert sorted(read_output(tmp_path, "rejected_lines").reason) == [
        "bad_header",
        "bad_width",
        "bad_width",
    ]


def test_csv_ingest_distinguishes_same_file_name_across_subdirectories(spark, tmp_path):
    names = ["day=1/loans.csv", "day=2/loans.csv", "more 100%/B.CSV"]
    for index, name in enumerate(names):
        (tmp_path / "a b" / name).parent.mkdir(parents=True)
        (tmp_path / "a b" / name).write_text(
            "\n".join([HEADER, *(make_csv_line(aon=3 * index + n) for n in (1, 2, 3))])
        )
    lines = as_pandas(
        preparation.csv_ingest(spark, "", landing_dir=str(tmp_path / "a b")),
        p.SOURCE_ROW,
    )
    assert lines.index.tolist() == lines.aon.tolist() == list(range(1, 10))
    assert list(zip(lines.file_name, lines.line_no, strict=True)) == [
        (name, n) for name in names for n in (1, 2, 3)
    ]


def test_rules_treat_nan_and_absent_columns_as_missing(spark):
    df = spark.createDataFrame(
        pa.table({"x": [1.0, -1.5, float("nan"), None], "flag": [1, 1, 0, 2]})
    )
    rules = [
        validation.not_null("x"),
        validation.non_negative("x"),
        validation.integer("x"),
        validation.is_integral("x"),
    ]
    rules += [
        validation.in_set("flag", (0, 1)),
        validation.not_null("absent"),
        validation.row_count(4, maximum=4),
    ]
    result = validation.validate(df, rules)
    assert [row[2:4] for row in result.report.collect()] == [
        (4, 2),
        (2, 1),
        (4, 3),
        (2, 1),
        (4, 1),
        (4, 4),
        (4, 0),
    ]
    assert result.failed_rules == 6


def test_enforced_quality_gate_raises_after_writing_report(spark, portfolio, tmp_path):
    with pytest.raises(GateFailed) as exc_info:
        quality.processed_validation(spark, portfolio, str(tmp_path), enforce=True)
    assert [
        row.rule for row in exc_info.value.report.where("NOT success").collect()
    ] == ["row_count"]
    assert report(tmp_path, "processed_validation")["success"] is False


def test_failed_quality_gate_does_not_overwrite_published_table(
    spark, portfolio, tmp_path
):
    paths = [str(tmp_path / name) for name in ("interim", "model_ready", "evidence")]
    stages = as_pandas(
        etl.prepare_loans(
            spark, f"{portfolio}/loans_raw.parquet", *paths, minimum_rows=100
        ),
        "stage_no",
    )
    assert stages.status.tolist() == [
        "diagnostic_findings",
        "completed",
        "passed",
        "completed",
        "passed",
        "completed",
    ]
    assert stages.rows_out[2] == 2_997 and stages.rows_out[6] == len(
        read_output(tmp_path, "model_ready")
    )

    (tmp_path / "bad.csv").write_text(f"{HEADER}\n{make_csv_line(cnt_ma_rech30=-1)}\n")
    with pytest.raises(GateFailed) as exc_info:
        etl.prepare_loans(spark, str(tmp_path / "bad.csv"), *paths, minimum_rows=1)
    assert as_pandas(exc_info.value.report, "stage_no").status.tolist()[2:] == [
        "failed",
        *["skipped"] * 3,
    ]
    assert (
        len(read_output(tmp_path, "model_ready")) == stages.rows_out[6]
        and len(read_output(tmp_path, "interim")) == 1
    )

    events = as_pandas(read_log(spark, f"{paths[2]}/audit_log"))
    assert events.event_type.value_counts().to_dict() == {
        "stage_finished": 9,
        "etl_run": 4,
    }
    assert sorted(events.status[events.event_type == "etl_run"]) == [
        "completed",
        "failed",
        "started",
        "started",
    ]
    assert not events.details.str.contains("customer-").any()


def test_rejects_output_path_overlapping_raw_input(spark, portfolio, tmp_path):
    with pytest.raises(InputRefused, match="overlaps"):
        etl.prepare_loans(
            spark, f"{portfolio}/loans_raw.parquet", portfolio, str(tmp_path)
        )


def test_populations_are_published_only_if_they_cover_all_rows(
    spark, portfolio, tmp_path
):
    table = read_table(portfolio, "loan_features")
    late_period_row = table.slice(0, 1).set_column(1, p.DATE, pa.array([p.LATE.start]))
    data_dir = create_data_dir(
        tmp_path / "in", loan_features=pa.concat_tables([table, late_period_row])
    )
    with pytest.raises(GateFailed):
        populations.monitoring_populations(spark, data_dir, str(tmp_path), enforce=True)
    assert not (tmp_path / "final_holdout").exists()
    populations.monitoring_populations(spark, portfolio, str(tmp_path), enforce=True)
    assert list(read_output(tmp_path, "final_holdout")) == [
        p.DATE,
        *p.SCORING_FEATURES,
        p.TARGET,
    ]


def test_seeded_sample_has_exact_size_and_ignores_row_order(
    spark, portfolio, loans, tmp_path
):
    sample_df = populations.seeded_sample(spark, portfolio, size=1_000)
    actual = as_pandas(sample_df, "row_id")
    assert len(actual) == 1_000 and actual.equals(loans.loc[actual.index, list(actual)])
    assert (actual.index < loans.index[1_500]).mean() == approx(0.5, abs=0.05)
    reversed_data_dir = create_data_dir(
        tmp_path, loan_features=read_table(portfolio, "loan_features")[::-1]
    )
    assert_same_rows(
        populations.seeded_sample(spark, reversed_data_dir, size=1_000), sample_df
    )
    assert set(
        as_pandas(populations.seeded_sample(spark, portfolio, 1_000, seed=1)).row_id
    ) != set(actual.index)
    assert populations.seeded_sample(spark, portfolio, size=5_000).count() == len(loans)
