import random

from duewatch.llm.lines import drop_boilerplate_lines
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    make_text,
    table,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_edge_case_rows_match_brute_force(spark, tiny_blocks):
    rng = random.Random(0)
    line_pool = [
        "Menu",
        " MENU\r",
        "\x0bmenu\t",
        "",
        " ",
        "Été",
        "ÉTÉ",
        "été",
        " ",
        *(make_text(n, 4) for n in range(90)),
    ]
    rows = [
        (n, "\n".join(["Everywhere", *rng.choices(line_pool, k=5)])) for n in range(60)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        rows[0],
        rows[0],
        (0, "other\nmenu"),
        (None, "menu\nrare"),
        (None, "rare"),
    ]
    cleaned = drop_boilerplate_lines(
        with_conflicting_columns(table(spark, rows)), min_documents=3
    )
    assert collect_sorted_rows(
        cleaned, *RESULT_COLUMNS
    ) == brute_force.remove_shared_lines(rows, 3)
    assert set(collect_sorted_rows(cleaned, "row", "document", "lost", "`a.b`")) == {
        ("row", "document", "lost", "a.b")
    }


def test_threshold_counts_distinct_documents_not_occurrences(spark):
    rows = [
        (1, "twice\ntwice\ntwice\nthrice\nab"),
        *[(2, "twice\nThrice\nab")] * 2,
        (3, "ab\nthrice"),
    ]
    cleaned = drop_boilerplate_lines(table(spark, rows), min_documents=3, min_chars=3)
    expected = [
        (1, "twice\ntwice\ntwice\nab"),
        (2, "twice\nab"),
        (2, "twice\nab"),
        (3, "ab"),
    ]
    assert collect_sorted_rows(cleaned, "doc_id", "text") == expected


def test_drops_many_lines_from_long_document(spark):
    rows = [(1, "\n".join(f"shared\nown {n}" for n in range(100_000))), (2, "shared")]
    assert collect_sorted_rows(
        drop_boilerplate_lines(table(spark, rows), 2), *RESULT_COLUMNS
    ) == brute_force.remove_shared_lines(rows, 2)


def test_empty_input_returns_no_rows(spark):
    cleaned = drop_boilerplate_lines(table(spark, []))
    assert (cleaned.columns, cleaned.count()) == (list(RESULT_COLUMNS), 0)
