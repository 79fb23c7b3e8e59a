"""Conversations rebuilt from messages that quote each other, as in mail and forums. It uses built-in functions only.

A line's quote level is the number of ``>`` before it, and a passage is a paragraph of one level. Passages are matched
by hashes of their sentences without case and white space, so a quotation may be shortened and wrapped anew. Every
sentence has one original, its earliest use, and is joined to it in salted parts: neither a stock phrase nor a
much-quoted message makes pairs or burdens one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    get,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from duewatch.llm.columns import (
    ROW,
    evaluate_once,
    or_empty,
    pack_rows,
    unpack_rows,
    hash128,
)
from duewatch.llm.threads import reading_order
from duewatch.operators.joins import SALT_COLUMN, salt_bucket, aggregate_with_salts
from duewatch.sources.storage import materialize, materialize_with_cleanup

_QUOTE_PREFIX = r"^[ \t>]*>"
_SENTENCE_END = r"(?<=[.!?])\s"
_ATTRIBUTION_LINE = r"(?i)\b(wrote|writes|schrieb|a écrit|escribió) ?:\s*$"


@dataclass(frozen=True)
class MessageColumns:
    """Messages quote only others of their ``scope``, such as a topic or a mailing list, that were ``sent`` earlier."""

    scope: str = "conv_id"
    sent: str = "turn"
    role: str = "role"
    text: str = "text"

    def key(self) -> Column:
        """Names a message, and sorts those of a scope by time."""
        digest = xxhash64(self.role, isnull(self.role), self.text).alias("digest")
        return struct(
            col(self.scope).alias("scope"), col(self.sent).alias("sent"), digest
        )


def _parse_lines(text: Column) -> Column:
    def parse(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX, 0), lit(">"))
        content = regexp_replace(line, _QUOTE_PREFIX, "")
        blank = ~line.rlike(r"[^\s>]")
        return struct(level.alias("level"), content.alias("text"), blank.alias("blank"))

    return transform(
        split(replace(or_empty(text), lit("\r\n"), lit("\n")), "\n"), parse
    )


def _split_passages(lines: Column) -> Column:
    def edges(step: int) -> Column:
        def is_edge(index: Column) -> Column:
            line = lines[index]
            beside = get(lines, index + step)
            return ~line["blank"] & (
                beside.isNull() | beside["blank"] | (beside["level"] != line["level"])
            )

        return F.filter(sequence(lit(0), size(lines) - 1), is_edge)

    def passage(first: Column, last: Column) -> Column:
        text = array_join(
            transform(sequence(first, last), lambda index: lines[index]["text"]), "\n"
        )
        return struct(lines[first]["level"].alias("level"), text.alias("text"))

    return zip_with(edges(-1), edges(1), passage)


def _strip_quotations(lines: Column) -> Column:
    """The unquoted lines, without one that merely introduces a quotation and without the gaps that these leave."""

    def is_own(line: Column, index: Column) -> Column:
        following = get(lines, index + 1)
        second = get(lines, index + 2)
        before_quote = (following["level"] > 0) | (
            following["blank"] & (second["level"] > 0)
        )
        return (line["level"] == 0) & ~(
            before_quote.eqNullSafe(True) & line["text"].rlike(_ATTRIBUTION_LINE)
        )

    text = array_join(F.filter(lines, is_own)["text"], "\n")
    closed_up = btrim(regexp_replace(text, r"\n{3,}", "\n\n"), lit("\n"))
    return when(array_max(lines["level"]) > 0, closed_up).otherwise(text)


def _hash_sentences(messages: DataFrame, columns: MessageColumns) -> DataFrame:
    """The ``sentence`` hashes of each ``passage``, with their ``chars`` and those of the whole passage."""

    def normalised(ends: str) -> Column:
        squeezed = transform(
            split(lower("col.text"), ends),
            lambda part: regexp_replace(part, r"\s+", ""),
        )
        return array_distinct(array_remove(squeezed, ""))

    def hashed(sentence: Column) -> Column:
        in_scope = concat_ws(" ", col("message.scope").cast("string"), sentence)
        return struct(
            hash128(in_scope).alias("sentence"), length(sentence).alias("chars")
        )

    passages = evaluate_once(_parse_lines(col(columns.text)), _split_passages)
    # A reply may quote one line of a list whose lines end without a full stop, so originals offer their lines too.
    is_list = (col("col.level") == 0) & col("col.text").rlike(r"[^.!?]\n")
    whole = normalised(_SENTENCE_END)
    sentences = when(
        is_list, array_union(whole, normalised(rf"{_SENTENCE_END}|\n"))
    ).otherwise(whole)
    total = aggregate("sentences.chars", lit(0), lambda so_far, chars: so_far + chars)
    return (
        messages.select(columns.key().alias("message"), passages.alias("passages"))
        .select("message", posexplode_outer("passages"))
        .select(
            "message",
            "pos",
            "col.level",
            transform(sentences, hashed).alias("sentences"),
        )
        .select(
            "message",
            struct("pos", "level", total.alias("chars")).alias("passage"),
            "sentences",
        )
        .select("message", "passage", inline_outer("sentences"))
        .filter("sentence IS NOT NULL")
    )


def _find_parents(
    messages: DataFrame, columns: MessageColumns, min_share: float
) -> DataFrame:
    sentences = materialize(
        _hash_sentences(messages.filter(isnotnull(columns.sent)), columns)
    )
    # Only quotations have a salt, so an original goes only where it is asked for.
    salted = sentences.withColumn(
        SALT_COLUMN, when(col("passage.level") > 0, salt_bucket("message"))
    )
    originals = aggregate_with_salts(
        salted,
        "sentence",
        expr("min(message) FILTER (WHERE passage.level = 0) AS parent"),
    )
    evidence = struct(-col("passage.level"), "parent")
    return (
        salted.filter("passage.level > 0")
        .join(originals, ["sentence", SALT_COLUMN])
        .filter("parent.sent < message.sent")
        .distinct()
        .drop("sentence", SALT_COLUMN)
        .repartition("message")
        .groupBy("message", "passage")
        .agg(F.sum("chars").alias("matched"), F.max("parent").alias("parent"))
        .filter(col("matched") >= min_share * col("passage.chars"))
        .groupBy("message")
        .agg(F.max(evidence)["parent"].alias("parent"))
    )


def link_quotations(
    messages: DataFrame,
    columns: MessageColumns = MessageColumns(),
    min_share: float = 0.5,
) -> DataFrame:
    """Strip each message of its quotations, and place it in the thread that they reveal.

    A passage is traced if earlier messages wrote ``min_share`` or more of its characters. A message replies to the
    latest source of its least nested traced passages, since a greeting or signature in them goes back further.
    ``replies_to`` and ``thread`` are the keys of that message and of the one that began the thread. ``depth``
    counts the replies in between. ``position``, from 0, puts a message after the one it answers, and puts its own
    replies before the next answer to the same message.

    A message with no known source begins a thread, and one whose time is null stays alone. Null is a scope like
    any other, and a null text is empty. Messages of the same time cannot quote each other and are ordered by a
    hash. Rows equal in all four columns are one message, and each of them gets its results.
    """
    links = materialize_with_cleanup(
        messages.sparkSession, lambda: _find_parents(messages, columns, min_share)
    )
    places = reading_order(links, col("message.scope"))
    stripped = col(ROW).withField(
        columns.text,
        evaluate_once(_parse_lines(col(ROW)[columns.text]), _strip_quotations),
    )
    return unpack_rows(
        pack_rows(messages, message=columns.key())
        .withColumn(ROW, stripped)
        .join(places, "message", "left"),
        thread=coalesce("root", "message"),
        replies_to=col("parent"),
        **{name: coalesce(name, lit(0)) for name in ("depth", "position")},
    )


def as_conversations(
    linked: DataFrame,
    columns: MessageColumns = MessageColumns(),
    part_messages: int = 64,
) -> DataFrame:
    """One row per ``thread`` of :func:`link_quotations`, with its ``messages`` in order and written out as a ``chat``.

    A thread of more than ``part_messages`` continues in further rows, numbered by ``part``, so that no row grows
    without bound. Repeated rows appear once, and the chat calls a null role ``unknown``.
    """
    message = struct(
        *(
            "position",
            "depth",
            col(columns.sent).alias("sent"),
            col("replies_to.sent").alias("answers"),
        ),
        *(
            col(columns.role).cast("string").alias("role"),
            col(columns.text).alias("text"),
        ),
    )

    def written(turn: Column) -> Column:
        return concat(
            lit("<|"), coalesce(turn["role"], lit("unknown")), lit("|>\n"), turn["text"]
        )

    return (
        linked.select(
            "thread",
            expr(f"position DIV {part_messages:d}").alias("part"),
            message.alias("message"),
        )
        .groupBy("thread", "part")
        .agg(sort_array(collect_set("message")).alias("messages"))
        .withColumn("chat", array_join(transform("messages", written), "\n"))
        .select(
            col("thread.scope").alias(columns.scope),
            "thread",
            "part",
            "messages",
            "chat",
        )
    )
