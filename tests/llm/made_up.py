"""Synthetic texts and tables for the tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duewatch.operators.small import table_from_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ẞ K",
    "no break here\u0085or\x1fhere either",
    "😀 😀 😀 😀 😀 😀 😀 😀 😀 😀 😀 😀",
    "nul\x00inside #*$%&|<> marks\r\nsame\nsame\n same\n\n\n",
]
# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row key size count document position salt _salt measures kept copies copy tokens n_lines lost a.b".split()


def make_text(seed: int, num_words: int, line_words: int = 12) -> str:
    rng = random.Random(seed)
    syllables = "ta ri mo ke lu sa ne po di va".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words]) + "."
        for start in range(0, num_words, line_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return table_from_rows(spark, rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order that depends only on their values."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )
