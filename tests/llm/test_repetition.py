import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from duewatch.llm import jobs
from duewatch.llm.repetition import (
    RepetitionLimits,
    drop_repetitive,
    evaluate_repetition,
)
from duewatch.llm.suffixes import maximal_repeats, suffix_array
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    make_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import as_pandas, read_frame


def make_distinct_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i:04d}" for i in range(count))


def expected_base_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_repeat_words = len(brute_force.words_in_repeated_windows(words))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 6))
def test_suffix_array_and_maximal_repeats_match_brute_force(symbols, min_len):
    terminated = [*symbols, 0]
    assert list(suffix_array(np.array(terminated))[0]) == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    actual = maximal_repeats(np.array(terminated), min_len)
    expected = brute_force.maximal_repeats(symbols, min_len)
    repeats = [
        tuple(symbols[start : start + size])
        for start, size in zip(actual.starts, actual.lengths, strict=True)
    ]
    assert sorted(repeats) == sorted(expected)
    covered = {
        start + i
        for repeat, starts in expected.items()
        for start in starts
        for i in range(len(repeat))
    }
    assert set(np.flatnonzero(actual.covered)) == covered


def test_counts_are_per_document_for_edge_cases_and_adjacent_duplicates(spark):
    texts = [*EDGE_CASE_TEXTS, make_text(1, 40), make_text(1, 40), make_text(2, 30) * 3]
    result = evaluate_repetition(table(spark, enumerate(texts)))
    expected = [
        (doc_id, *expected_base_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result, "doc_id", *BASE_COLUMNS) == sorted(
        expected, key=repr
    )


def test_spans_are_the_union_of_all_occurrences(spark):
    row = evaluate_repetition(
        table(spark, [(1, "x a b c d e f y a b c d e z a b c d e f")])
    ).first()
    assert (
        row.n_repeats,
        row.longest_repeat,
        row.n_repeat_words,
        row.repeat_chars,
    ) == (2, 6, 17, 17)
    assert [tuple(span) for span in row.repeat_spans] == [(1, 7), (8, 13), (14, 20)]


def test_repetition_limits_are_inclusive(spark):
    def make_repeated_text(phrase: str, n_filler_words: int) -> str:
        return f"{phrase} {make_distinct_words(n_filler_words)} {phrase}"

    cases = {
        make_distinct_words(10): (False, True),
        make_distinct_words(9): (True, False),
        make_repeated_text(make_distinct_words(5, "r"), 40): (False, True),
        make_repeated_text(make_distinct_words(5, "r"), 39): (True, False),
        make_repeated_text(make_distinct_words(100, "r"), 2_000): (False, True),
        make_repeated_text(make_distinct_words(101, "r"), 2_000): (False, False),
        make_repeated_text(make_distinct_words(5, "longer"), 60): (False, True),
        make_repeated_text(make_distinct_words(5, "longer"), 59): (False, False),
    }
    result = evaluate_repetition(table(spark, enumerate(cases))).collect()
    assert {row.text: (row.base_failed, row.kept) for row in result} == cases


def test_long_texts_are_not_truncated(spark):
    texts = ["la " * 300_000, f"a b c d e {make_distinct_words(300_000)} a b c d e"]
    result = evaluate_repetition(table(spark, enumerate(texts)))
    assert collect_sorted_rows(
        result, "doc_id", "n_repeat_words", "longest_repeat"
    ) == [(0, 300_000, 299_999), (1, 10, 5)]


def test_filter_preserves_valid_rows_regardless_of_ids_and_extra_columns(spark):
    text = make_text(3, 50)
    documents = with_conflicting_columns(
        table(spark, [(1, text), (1, text), (None, text), (2, None), (3, text * 2)])
    )
    filtered = drop_repetitive(documents)
    assert filtered.columns == documents.columns
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        documents.where(documents.text == text)
    )
    assert sorted(row.kept for row in evaluate_repetition(documents).collect()) == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert drop_repetitive(documents, RepetitionLimits(min_words=51)).isEmpty()
    assert evaluate_repetition(table(spark, [])).isEmpty()


def test_repetition_rules_job_matches_brute_force(spark, data):
    texts = read_frame(data, "documents").set_index("doc_id").sort_index().text
    result = as_pandas(jobs.repetition_rules(spark, data), "doc_id")
    assert list(result[BASE_COLUMNS].itertuples(index=False, name=None)) == [
        expected_base_counts(text) for text in texts
    ]
    assert not (result.kept & result.base_failed).any()
