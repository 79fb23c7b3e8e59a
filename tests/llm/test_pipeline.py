import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from duewatch import cli
from duewatch.llm import jobs
from duewatch.llm.definitions import load_sql
from duewatch.sources.storage import materialize
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_data_dir, read_table, read_output

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our newsletter today and never again miss any of our offers."


@pytest.mark.parametrize(
    ("name", "source"),
    [("line_dedup", "documents"), ("embedding_neighbours", "embeddings")],
)
def test_jobs_match_reference_sql(spark, data, name, source):
    with duckdb.connect() as connection:
        connection.register(source, read_table(data, source))
        assert_same_rows(
            getattr(jobs, name)(spark, data),
            connection.sql(load_sql(name)).to_arrow_table(),
        )


def test_each_stage_processes_previous_stage_output(spark):
    bodies = {doc_id: make_text(doc_id, 60) for doc_id in range(40)} | {
        40: make_text(40, 50_000)
    }
    rows = [
        (n, f"{body}\n{FOOTER}", None, ["a", "b", None][n % 3], None)
        for n, body in bodies.items()
    ]
    rows += [rows[0], (50, bodies[1].upper(), "en", "a", 0)]
    rows += [(51, FOOTER, "en", "a", 0), (None, bodies[2], "en", "b", 0)]
    rejected = [
        (100 + n, text, "en", "a", 0)
        for n, text in enumerate([*EDGE_CASE_TEXTS, make_text(99, 30) * 4])
    ]
    outputs = [with_conflicting_columns(table(spark, rows + rejected, SCHEMA))]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "")))
    raw, filtered, cleaned, deduplicated, mixed, tokenized = outputs

    assert all(output.dtypes == raw.dtypes for output in outputs[:-1])
    assert Counter(row.doc_id for row in filtered.collect()) == Counter(
        row[0] for row in rows
    )
    assert cleaned.count() == len(rows)
    texts = bodies | {51: ""}
    expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "n_chars") == sorted(
        expected, key=repr
    )
    copy_counts = Counter(collect_sorted_rows(mixed))
    assert (
        set(copy_counts) <= set(collect_sorted_rows(deduplicated))
        and max(copy_counts.values()) == 3
    )
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in mixed.collect()
    ]
    assert collect_sorted_rows(tokenized, "doc_id", "decoded_sha256") == sorted(
        digests, key=repr
    )
    assert tokenized.filter("size(token_ids) != n_tokens").isEmpty()
    assert set(
        collect_sorted_rows(tokenized, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == {tuple(CONFLICTING_COLUMNS)}


def test_downstream_stages_handle_null_and_empty_text(spark):
    documents = table(
        spark, [(1, None, None, None, None), (2, "", None, None, None)], SCHEMA
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.remove_boilerplate(spark, documents, ""), "text", "n_chars"
        )
        == [("", 0)] * 2
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.tokenize(spark, documents, ""), "n_tokens", "token_ids"
        )
        == [(0, [])] * 2
    )


def test_pipeline_handles_empty_input(spark, small_data, tmp_path):
    empty = pa.Table.from_pylist([], read_table(small_data, "documents").schema)
    result = corpus_pipeline.run(spark, create_data_dir(tmp_path, documents=empty))
    assert result.isEmpty() and {"doc_id", "source", "token_ids"} <= set(result.columns)


def test_corpus_jobs_run_from_cli(spark, tmp_path):
    # Synthetic repository and conversation data.
    files = pa.table(
        {
            "doc_id": [1, 2],
            "path": ["LICENSE", "a.py"],
            "text": ["Released under the MIT License.", ""],
        }
    )
    turns = pa.table(
        {
            "conv_id": [1, 1],
            "turn": [0, 1],
            "role": ["ann", "bob"],
            "text": ["Tea?", "> Tea?\nYes."],
        }
    )
    data_dir = create_data_dir(tmp_path / "in", files=files, conversations=turns)
    for job in ("file_licenses", "quoted_conversations"):
        assert cli.main([job, data_dir, "--save", str(tmp_path / job)], [jobs]) == 0
    assert read_output(tmp_path, "file_licenses").license.tolist() == ["MIT", "MIT"]
    assert read_output(tmp_path, "quoted_conversations").chat.tolist() == [
        "<|ann|>\nTea?\n<|bob|>\nYes."
    ]
