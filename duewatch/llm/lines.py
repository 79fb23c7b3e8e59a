"""Removal of boilerplate: lines that many documents share. It uses built-in functions only.

Counting and matching move a hash and a position per line. The texts cross the network once, to meet the positions
that they lose.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from duewatch.llm.columns import (
    ROW,
    WHITE_SPACE,
    ascii_lower,
    document_key,
    evaluate_once,
    split_lines,
    pack_rows,
    unpack_rows,
    hash128,
)
from duewatch.operators.joins import SALT_COLUMN, salt_bucket, aggregate_with_salts
from duewatch.sources.storage import materialize


def _hash_lines(
    documents: DataFrame, min_chars: int, id_column: str, text_column: str
) -> DataFrame:
    def hashed(stripped: Column) -> Column:
        return when(length(stripped) >= min_chars, hash128(ascii_lower(stripped)))

    keys = transform(
        split_lines(text_column),
        lambda line: evaluate_once(btrim(line, lit(WHITE_SPACE)), hashed),
    )
    listed = documents.select(
        document_key(id_column, text_column).alias("document"), keys.alias("keys")
    )
    # The inner explode would first filter on the size of ``keys``, and so compute them twice.
    return listed.select(
        "document", posexplode_outer("keys").alias("position", "key")
    ).filter("key IS NOT NULL")


def _find_boilerplate_positions(lines: DataFrame, min_documents: int) -> DataFrame:
    """The positions that each document loses. A line that is everywhere is counted and matched in salted parts."""
    salted = lines.withColumn(SALT_COLUMN, salt_bucket("document.id"))
    uses = salted.select("key", "document.id", SALT_COLUMN).distinct()
    shared = aggregate_with_salts(uses, "key", count("*").alias("documents")).filter(
        col("documents") >= min_documents
    )
    return (
        salted.join(shared, ["key", SALT_COLUMN], "semi")
        .groupBy("document")
        .agg(collect_set("position").alias("lost"))
    )


def _rebuild_text(lines: Column, lost: Column) -> Column:
    positions = array_except(sequence(lit(0), size(lines) - 1), lost)
    text = array_join(transform(positions, lambda position: lines[position]), "\n")
    return struct(text.alias("text"), size(lines).cast("long").alias("lines"))


def drop_boilerplate_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_counts: bool = True,
) -> DataFrame:
    """Remove from every text the lines whose key is in ``min_documents`` documents or more.

    A line's key is the line without ASCII white space at its ends and with A to Z in lower case. Lines whose key
    is shorter than ``min_chars`` always stay. What stays keeps its spelling and order. ``with_counts`` adds
    ``n_lines`` and ``n_dropped``: the lines there were, and those removed.

    Every row comes back, with an empty text if it lost all its lines. A null text is one empty line and comes back
    empty. Documents are counted by id: rows with the same id count once, and so do all rows without one, but each
    is rebuilt from its own text. Time grows in proportion to a text's length.
    """
    lines = materialize(_hash_lines(documents, min_chars, id_column, text_column))
    lost = coalesce("lost", array().cast("array<int>"))
    rebuilt = (
        pack_rows(documents, document=document_key(id_column, text_column))
        .join(_find_boilerplate_positions(lines, min_documents), "document", "left")
        .withColumn(
            "rest",
            evaluate_once(
                split_lines(col(ROW)[text_column]), lambda own: _rebuild_text(own, lost)
            ),
        )
    )
    counts = (
        {"n_lines": col("rest.lines"), "n_dropped": size(lost).cast("long")}
        if with_counts
        else {}
    )
    return unpack_rows(rebuilt, **{text_column: col("rest.text")}, **counts)
