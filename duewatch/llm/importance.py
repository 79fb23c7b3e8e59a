"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora each get a bag-of-n-grams model over hashed unigrams and bigrams, including punctuation.
A document's weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking
the top ``k`` samples ``k`` documents without replacement, in proportion to their weights.

Fitting shuffles one row per bucket per task, and sampling one narrow row per document. No text is shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from duewatch.errors import InputRefused
from duewatch.llm.batches import apply_text_udf, aggregate_counts
from duewatch.llm.terms import Words, bigram_hashes, append_bigrams
from duewatch.operators.ordering import with_blockwise_row_numbers
from duewatch.sources.storage import materialize

MAX_BUCKETS = 1 << 22


def hashed_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram."""
    words = Words(texts, marks=True)
    hashes = words.hashes()
    terms, text_indices = append_bigrams(hashes, bigram_hashes(hashes), words.owners)
    return ((terms >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64), text_indices


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of the target corpus to the raw corpus."""

    log_ratios: np.ndarray

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight of a text, or 0 if it is null or empty."""

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            buckets, text_indices = hashed_ngrams(texts, len(self.log_ratios))
            return pa.array(
                np.bincount(text_indices, self.log_ratios[buckets], len(texts)),
                pa.float64(),
            )

        return apply_text_udf(compute_log_weights, text, "double")


def fit_importance(
    target: DataFrame,
    raw: DataFrame,
    num_buckets: int = 10_000,
    text_column: str = "text",
) -> ImportanceModel:
    """Fit an importance model from the n-gram counts of both corpora, including duplicate rows.

    The raw model uses add-one smoothing. The target model adds the same total pseudocount, distributed as in the raw
    model, so a small target stays close to the raw model and an empty one gives every document the same weight.
    """
    if not 0 < num_buckets <= MAX_BUCKETS:
        raise InputRefused(f"A model has from 1 to {MAX_BUCKETS} buckets")
    target_counts, raw_counts = (
        aggregate_counts(
            corpus,
            text_column,
            lambda texts: hashed_ngrams(texts, num_buckets)[0],
            num_buckets,
        )
        for corpus in (target, raw)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    return ImportanceModel(
        np.log(
            (target_counts / raw_probs + num_buckets)
            / (target_counts.sum() + num_buckets)
        )
    )


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    keep: int | float,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``log_weight``, Gumbel-perturbed ``sample_key``, 1-based ``rank`` and ``kept`` flag.

    ``keep`` is a row count or, if a float, a fraction of the rows, rounded up. The noise is a hash of seed, id and
    text, so results are deterministic. Rows are ranked by descending key, with ties broken by id, nulls last.
    Duplicate rows therefore get consecutive ranks, and the cutoff may fall between them. Other columns are not read.
    """
    if keep < 0 or (isinstance(keep, float) and keep > 1):
        raise InputRefused("Keep a number of rows, or a share from 0 to 1")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), id_column, text_column), 12) + 0.5
    ) / 2**52
    scored = documents.select(
        id_column, model.log_weight(text_column), -log(-log(uniform))
    )
    keyed = scored.toDF("id", "log_weight", "noise").selectExpr(
        "id", "log_weight", "log_weight + noise AS sample_key"
    )
    ranked = with_blockwise_row_numbers(
        materialize(keyed), [], [desc("sample_key"), asc_nulls_last("id")], "rank", "n"
    )
    cutoff = (
        ceil(col("n") * lit(keep).cast("decimal(13, 12)"))
        if isinstance(keep, float)
        else lit(keep)
    )
    is_sampled = col("rank") <= cutoff
    return ranked.select(
        col("id").alias(id_column),
        "log_weight",
        "sample_key",
        "rank",
        is_sampled.alias("kept"),
    )
