import random

import pytest
from pyspark.sql.functions import col, when

from duewatch.llm.quotations import as_conversations, link_quotations
from duewatch.llm.threads import MAX_COLLECTED_EDGES, reading_order
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    make_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
# Synthetic mailing list messages.
EMAILS = [
    (
        1,
        10,
        "ann",
        "The build fails on Tuesdays. Does anybody know why?\n\nSteps:\n- clean the cache\n- run it twice",
    ),
    (
        1,
        20,
        "bob",
        "Ann wrote:\n\n> THE BUILD fails\n> on   Tuesdays.\n\nIt is the weekly backup.",
    ),
    (1, 30, "cy", "Once is enough.\r\n\r\n>- run it twice\r\n"),
    (
        1,
        40,
        "ann",
        "> > The build fails on Tuesdays. Does anybody know why?\n> It is the weekly backup.\nCan it move?",
    ),
    (1, 50, "dee", ">> Once is enough.\n> This mail never reached the list.\nAgreed."),
    (
        1,
        60,
        "eve",
        "> Agreed. But nearly all of this passage comes from somewhere else.\nA new matter: 2 > 1.",
    ),
    (2, 70, "fay", "> It is the weekly backup.\nWrong list."),
]


def test_builds_threads_in_reading_order_and_strips_quoted_text(spark):
    linked = link_quotations(table(spark, EMAILS[::-1], SCHEMA))
    assert collect_sorted_rows(
        linked, "turn", "thread.sent", "replies_to.sent", "depth", "position", "text"
    ) == [
        (10, 10, None, 0, 0, EMAILS[0][3]),
        (20, 10, 10, 1, 1, "It is the weekly backup."),
        (30, 10, 10, 1, 3, "Once is enough."),
        (40, 10, 20, 2, 2, "Can it move?"),
        (50, 10, 30, 2, 4, "Agreed."),
        (60, 60, None, 0, 0, "A new matter: 2 > 1."),
        (70, 70, None, 0, 0, "Wrong list."),
    ]
    parts = {
        (row.thread.sent, row.part): row
        for row in as_conversations(linked, part_messages=3).collect()
    }
    order = {
        key: [message.sent for message in row.messages] for key, row in parts.items()
    }
    assert order == {
        (10, 0): [10, 20, 40],
        (10, 1): [30, 50],
        (60, 0): [60],
        (70, 0): [70],
    }
    assert parts[10, 1].chat == "<|cy|>\nOnce is enough.\n<|dee|>\nAgreed."


def test_long_shared_signature_does_not_link_reply_to_wrong_parent(spark):
    # Two synthetic threads: one with the signature in its own paragraph, one with it directly below the body.
    signature = "This mail is meant for its recipients only. Please do not print it."
    rows = []
    for conv_id, separator in enumerate(["\n\n", "\n"]):
        first, second = (
            f"{body}{separator}{signature}" for body in ("Lunch?", "Dinner?")
        )
        reply = "Gladly.\n> " + second.replace("\n", "\n> ")
        rows += [
            (conv_id, 1, "ann", first),
            (conv_id, 2, "ann", second),
            (conv_id, 3, "bob", reply),
        ]
    replies = link_quotations(table(spark, rows, SCHEMA)).filter(
        "replies_to IS NOT NULL"
    )
    assert collect_sorted_rows(replies, "conv_id", "turn", "replies_to.sent") == [
        (0, 3, 2),
        (1, 3, 2),
    ]


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = make_text(1, 60_000, line_words=3)
    reply = (None, 2, None, "> Hello there.\nHi.")
    rows = [
        (None, 1, None, "Hello there."),
        reply,
        reply,
        (None, None, "a", "> Hello there.\nNo time."),
    ]
    rows += [(None, 1, "b", "> Hello there.\nSame time."), (3, 1, "a", long_text)]
    rows += [
        (3, 2, "b", "> " + long_text.replace("\n", "\n>\n> ") + "\nToo long."),
        (3, 3, "c", ">" * 5_000 + " deep"),
    ]
    rows += [(4, turn, "a", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    linked = link_quotations(with_conflicting_columns(table(spark, rows, SCHEMA)))
    actual = linked.collect()
    assert len(actual) == len(rows) and {row.key for row in actual} == {"key"}
    replies = sorted(
        (row.text, row.replies_to.sent, row.position)
        for row in actual
        if row.replies_to
    )
    assert replies == [("Hi.", 1, 1), ("Hi.", 1, 1), ("Too long.", 1, 1)]
    text_by_turn = {row.turn: row.text for row in actual if row.conv_id == 4}
    assert text_by_turn == {
        turn: (text or "").replace("\r\n", "\n")
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert ("<|unknown|>\nHello there.\n<|unknown|>\nHi.",) in collect_sorted_rows(
        as_conversations(linked), "chat"
    )


def test_empty_input_returns_no_conversations(spark):
    assert as_conversations(link_quotations(table(spark, [], SCHEMA))).isEmpty()


def test_links_thread_above_collect_limit_alongside_small_thread(spark):
    turns = range(1, MAX_COLLECTED_EDGES + 2)
    rows = [
        (None, 0, "ann", "Who is coming?"),
        *((None, turn, "guest", "> Who is coming?\nI am.") for turn in turns),
    ]
    linked = link_quotations(table(spark, rows + EMAILS[:2], SCHEMA))
    expected = {
        (None, 0, 0, 0),
        *((None, turn, 1, turn) for turn in turns),
        (1, 10, 0, 0),
        (1, 20, 1, 1),
    }
    assert collect_sorted_rows(
        linked, "conv_id", "turn", "depth", "position"
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("max_gathered", [0, 60, 1_000])
def test_reading_order_matches_preorder_traversal_for_deep_and_wide_trees(
    spark, tiny_blocks, max_gathered
):
    rng = random.Random(3)
    parents = {n: n - 1 for n in range(1, 25)} | {n: 100 for n in range(101, 160)}
    parents |= {n: rng.randrange(200, n) for n in range(201, 260)}

    def walk_preorder(message: int, depth: int):
        yield message, depth
        for reply in sorted(reply for reply in parents if parents[reply] == message):
            yield from walk_preorder(reply, depth + 1)

    expected = [
        (message, parents[message], root, depth, position)
        for root in (0, 100, 200)
        for position, (message, depth) in enumerate(walk_preorder(root, 0))
        if position
    ]
    edges = table(spark, parents.items(), "message long, parent long")
    actual = reading_order(edges, when(col("message") > 200, "random"), max_gathered)
    assert collect_sorted_rows(actual) == sorted(expected, key=repr)
