import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from duewatch.errors import InputRefused
from duewatch.llm import jobs
from duewatch.llm.columns import word_count
from duewatch.llm.mixing import Mixture, mix_sources, plan_mix
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import read_frame

SCHEMA = "doc_id long, text string, source string"


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    counts = {"Z": 3, "a": 400, "b": 150, "é": 30, "～": 80, "😀": 60, None: 40}
    rows = [
        ("w " * rng.choice([7, 7, 7, rng.randint(1, 90)]), name)
        for name in counts
        for _ in range(counts[name])
    ]
    rows += [(text, "b") for text in EDGE_CASE_TEXTS] + [
        (None, "hollow"),
        ("", "hollow"),
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return [*rows_with_ids, rows_with_ids[10], rows_with_ids[10], (None, "no id", "a")]


def build_mix_plan(documents, mixture: Mixture):
    return plan_mix(documents, mixture, word_count("text"), jobs.document_hash())


def assert_meets_targets(
    rows: list, weights: dict | None = None, budget: float = 1.0
) -> None:
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sources
    }
    targets = brute_force.capped_mixture_targets(
        sizes, weights or dict(zip(sources, cycle([5, 2, 1]))), budget
    )
    for source in sources:
        group = [row for row in rows if row.source == source]
        expected_copies = targets[source] / sizes[source] if sizes[source] else 0
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in group
        )
        assert all(
            abs(row.copies - expected_copies) < 1 and row.copies <= 3 for row in group
        )
        assert (
            abs(sum(row.copies for row in group) - expected_copies * len(group)) < 1.001
        )
        assert abs(
            sum(row.copies * row.size for row in group) - targets[source]
        ) <= max(row.size for row in group)


def test_targets_are_redistributed_and_met_regardless_of_partitioning(spark):
    rows = build_mix_plan(table(spark, make_corpus(), SCHEMA), jobs.MIXTURE).collect()
    assert Counter(tuple(row)[:3] for row in rows) == Counter(make_corpus())
    assert all(row.size == len(words_of(row.text)) for row in rows)
    assert_meets_targets(rows)

    shuffled = with_conflicting_columns(
        table(spark, make_corpus()[::-1], SCHEMA).repartition(5)
    )
    mixed = mix_sources(
        shuffled, jobs.MIXTURE, word_count("text"), jobs.document_hash()
    )
    assert mixed.columns == shuffled.columns
    expected = [
        (*tuple(row)[:3], "size", "copies") for row in rows for _ in range(row.copies)
    ]
    assert collect_sorted_rows(
        mixed, "doc_id", "text", "source", "size", "copies"
    ) == sorted(expected, key=repr)


def test_named_weights_exclude_unlisted_sources_and_large_budget_hits_copy_cap(spark):
    weights = {"a": 1.0, None: 0.5}
    rows = build_mix_plan(
        table(spark, [*make_corpus(), (-1, "w " * 300_000, "a")], SCHEMA),
        Mixture(weights, budget=4.0),
    ).collect()
    assert_meets_targets(rows, Counter(weights), budget=4.0)
    assert {(row.source in weights, row.copies) for row in rows} == {
        (True, 3),
        (False, 0),
    }


def test_targets_are_met_when_sources_and_sizes_span_multiple_blocks(
    spark, tiny_blocks
):
    rows = [(n, "w " * (1 + n % 83), f"s{n % 45 if n % 3 else 1}") for n in range(600)]
    assert_meets_targets(
        build_mix_plan(table(spark, rows, SCHEMA), jobs.MIXTURE).collect()
    )


def test_per_source_offset_samples_single_document_sources_without_bias(spark):
    documents = spark.range(2_000).select(col("id").cast("string").alias("source"))
    samples = [
        {
            row.source
            for row in mix_sources(
                documents, Mixture([1], 0.25, seed=seed), lit(1), lit(0)
            ).collect()
        }
        for seed in (1, 2)
    ]
    assert (
        all(440 < len(sources) < 560 for sources in samples)
        and len(samples[0] & samples[1]) < 170
    )


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert build_mix_plan(table(spark, [], SCHEMA), jobs.MIXTURE).isEmpty()
    for weights in ([], [1, -1]):
        with pytest.raises(InputRefused):
            Mixture(weights)


def test_source_mix_job_covers_every_document(spark, data):
    rows = jobs.source_mix(spark, data).collect()
    documents = read_frame(data, "documents")
    assert {row.doc_id: row.size for row in rows} == dict(
        zip(documents.doc_id, documents.text.map(words_of).map(len))
    )
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_meets_targets(rows)
