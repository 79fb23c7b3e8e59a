"""Column expressions for words and lines, and helpers that isolate temporary columns from input columns."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    regexp_count,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
ROW = "row"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    return regexp_count(or_empty(text), lit(WORD)).cast("long")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text produces one empty line."""
    return split(or_empty(text), "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def hash128(text: Column) -> Column:
    """Return a 128-bit hash of the text. A 64-bit hash would collide across the lines of a large corpus."""
    return unhex(md5(text))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that identifies a document even if its id is null or shared with another text.

    The digest is nullable to match the stored schema. Otherwise a join would cast the key and lose its partitioning.
    """
    digest = when(isnotnull(text_column), xxhash64(text_column))
    return struct(col(id_column).alias("id"), digest.alias("digest"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, preventing the optimizer from inlining ``value`` into a per-element lambda."""
    return transform(array(value), lambda element: func(element))[0]


def pack_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``temp_columns`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias(ROW),
        *[column.alias(name) for name, column in temp_columns.items()]
    )


def unpack_rows(df: DataFrame, *names: str, **result_columns: Column) -> DataFrame:
    """Undo :func:`pack_rows` and add the named temporary columns and ``result_columns``, overwriting by name."""
    input_columns = {name: col(ROW)[name] for name in df.schema[ROW].dataType.names}
    added_columns = {name: col(name) for name in names} | result_columns
    merged = {
        name.lower(): column.alias(name)
        for name, column in [*input_columns.items(), *added_columns.items()]
    }
    return df.select(*merged.values())
