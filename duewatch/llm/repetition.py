"""Quality filters that reject repetitive documents in a single scan with no shuffle."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, regexp_count, size

from duewatch.errors import InputRefused
from duewatch.llm.batches import as_list_array, apply_text_udf
from duewatch.llm.columns import (
    WORD,
    evaluate_once,
    split_lines,
    or_empty,
    pack_rows,
    unpack_rows,
)
from duewatch.llm.suffixes import maximal_repeats

SYMBOL = r"[#*$%&|<>]"
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_repeats",
    "n_repeat_words",
    "repeat_chars",
    "longest_repeat",
)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "repeat_spans array<struct<start: long, end: long>>",
    ]
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filter. Lengths are in words, and all limits are inclusive."""

    shortest_repeat: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_char_percent: int = 25
    max_repeat: int = 100

    def base_failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_word_percent * n_words
        )

    def keeps(self, metrics: Column) -> Column:
        within_char_limit = (
            100 * metrics["repeat_chars"]
            <= self.max_char_percent * metrics["word_chars"]
        )
        return (
            ~self.base_failed(metrics)
            & within_char_limit
            & (metrics["longest_repeat"] <= self.max_repeat)
        )


def _measure_repetition(texts: pa.Array, shortest: int) -> pa.StructArray:
    """Compute repetition metrics for a batch of texts using one shared suffix array.

    Each text has its own symbol range and end sentinel, so repeats never match across texts.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    char_counts = pc.utf8_length(token_lists.flatten()).to_numpy()
    is_word = char_counts > 0
    word_ids = token_lists.flatten().dictionary_encode().indices.to_numpy()[is_word]
    n_words = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_word], minlength=len(texts)
    )

    text_ends = np.cumsum(n_words)
    text_indices = np.repeat(np.arange(len(texts)), n_words + 1)
    text_starts = text_ends - n_words + np.arange(len(texts))
    char_counts = np.insert(char_counts[is_word].astype(np.int64), text_ends, 0)
    repeats = maximal_repeats(
        (text_indices << 32) + np.insert(word_ids + 1, text_ends, 0), shortest
    )

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[repeats.starts], repeats.lengths)
    span_starts, span_ends = (
        np.flatnonzero(np.diff(repeats.covered, prepend=False)).reshape(-1, 2).T
    )
    base_offsets = text_starts[text_indices[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - base_offsets, span_ends - base_offsets], ["start", "end"]
    )
    metrics = {
        "n_words": n_words,
        "word_chars": np.add.reduceat(char_counts, text_starts),
        "n_repeats": np.bincount(text_indices[repeats.starts], minlength=len(texts)),
        "n_repeat_words": np.add.reduceat(repeats.covered, text_starts, dtype=np.int64),
        "repeat_chars": np.add.reduceat(char_counts * repeats.covered, text_starts),
        "longest_repeat": longest_repeat,
        "repeat_spans": as_list_array(spans, text_indices[span_starts], len(texts)),
    }
    return pa.record_batch(metrics).to_struct_array()


def _repetition_metrics(text_column: str, limits: RepetitionLimits) -> Column:
    if limits.shortest_repeat < 1:
        raise InputRefused("A repeat is at least one word long")
    return apply_text_udf(
        partial(_measure_repetition, shortest=limits.shortest_repeat),
        text_column,
        _METRICS_SCHEMA,
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(split_lines(text), lambda line: line.rlike(WORD))
    return evaluate_once(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")


def evaluate_repetition(
    documents: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_column: str = "text",
) -> DataFrame:
    """Add metrics for exact, case-sensitive repetition within each text, and flag whether it meets the limits.

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_repeats`` and ``longest_repeat``: the number of distinct maximal repeats, and the word count of the longest.
    - ``repeat_spans``: the union of all repeat occurrences, including the first, as half-open ranges of word indices.
      ``n_repeat_words`` and ``repeat_chars`` count the words and characters they cover.
    - ``n_symbols`` and ``n_dup_lines``: counts of markup characters and duplicate lines with words. No limit applies.
    - ``base_failed``: too few words, or too many of them in repeats. ``kept``: all limits are met.

    Rows are evaluated independently, so duplicates get identical results and other columns are unrestricted. Null or
    empty text has zero for every count and is rejected. Memory scales with the longest text, about 200 bytes per word.
    """
    metrics, text = col("measures"), col("text")
    return unpack_rows(
        pack_rows(
            documents,
            text=or_empty(text_column),
            measures=_repetition_metrics(text_column, limits),
        ),
        **{name: metrics[name] for name in (*_COUNT_COLUMNS, "repeat_spans")},
        n_symbols=regexp_count(text, lit(SYMBOL)).cast("long"),
        n_dup_lines=_count_duplicate_lines(text),
        base_failed=limits.base_failed(metrics),
        kept=limits.keeps(metrics),
    )


def drop_repetitive(
    documents: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`evaluate_repetition` marks as ``kept``, with only their original columns."""
    return unpack_rows(
        pack_rows(documents, measures=_repetition_metrics(text_column, limits)).filter(
            limits.keeps(col("measures"))
        )
    )
