"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts, with no negative examples.

Unlabelled text is a mixture of toxic and clean text with a known class prior. The loss on clean text is thus the loss
on unlabelled text minus the prior times the loss on toxic text. A flexible model overfits by driving this estimate
below zero, which non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017) corrects whenever it happens.

Features indicate which discriminative words and stems a text contains. Identical feature vectors are counted before
the shuffle and assigned to shards of bounded size. Each task fits a linear classifier to a shard, and the weights are
averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
)

from duewatch.errors import InputRefused
from duewatch.llm.batches import (
    as_list_array,
    map_texts,
    apply_text_udf,
    aggregate_counts,
)
from duewatch.llm.terms import Words
from duewatch.sources.storage import materialize

STEM_BYTES = 4
_BIAS = -1
_FILTER_SLOTS = 1 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. All rows of both inputs are used; the limits bound model size and per-task work.

    A term is selected if the toxic rate of texts containing it closes at least ``min_lift`` of the gap between the
    prior and 1, with a G statistic of at least ``min_evidence``. The model keeps the top ``max_terms`` by G statistic.
    """

    max_terms: int = 20_000
    min_lift: float = 0.5
    min_evidence: float = 9.0
    shard_rows: int = 10_000
    steps: int = 400
    learning_rate: float = 0.1
    penalty: float = 1e-6


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word and stem. Stems generalize to unseen inflected forms."""
    words = Words(texts)
    return np.concatenate([words.hashes(), ~words.hashes(STEM_BYTES)]).view(
        np.int64
    ), np.tile(words.owners, 2)


def _distinct_pairs(
    text_indexes: np.ndarray, term_indexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((text_indexes << 32) | term_indexes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.int32)


def _match_vocabulary(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term index) pairs for the ``vocabulary`` terms found in ``texts``."""
    terms, text_indexes = _extract_terms(texts)
    term_indexes = vocabulary.get_indexer(terms)
    return _distinct_pairs(
        text_indexes[term_indexes >= 0], term_indexes[term_indexes >= 0]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    terms: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score each text independently from 0 to 1. Null, empty and out-of-vocabulary texts use only the bias."""

        def score_batch(texts: pa.Array) -> pa.Array:
            text_indexes, term_indexes = _match_vocabulary(texts, self.terms)
            return pa.array(
                _sigmoid(
                    self.bias
                    + np.bincount(text_indexes, self.weights[term_indexes], len(texts))
                )
            )

        return apply_text_udf(score_batch, text, "double")


class SparseExamples(NamedTuple):
    """A sparse binary matrix with ones at ``(rows, slots)``, and each row's fraction of toxic and unlabelled texts."""

    rows: np.ndarray
    slots: np.ndarray
    toxic: np.ndarray
    unlabelled: np.ndarray


def risk_gradients(
    margins: np.ndarray, examples: SparseExamples, prior: float
) -> np.ndarray:
    """Return the gradient of the PU risk under sigmoid loss with respect to each margin.

    If the estimated clean-class risk is negative, return the negated gradient of that term instead.
    """
    scores = _sigmoid(margins)
    clean_weights = examples.unlabelled - prior * examples.toxic
    return (
        scores
        * (1 - scores)
        * (
            -clean_weights
            if clean_weights @ scores < 0
            else clean_weights - prior * examples.toxic
        )
    )


def fit_shard(
    examples: SparseExamples, num_terms: int, prior: float, settings: TrainingSettings
) -> np.ndarray:
    """Fit with full-batch Adam and return the non-negative term weights, followed by the bias."""
    weights, first_moment, second_moment = np.zeros((3, num_terms + 1))
    for step in range(1, settings.steps + 1):
        margins = weights[_BIAS] + np.bincount(
            examples.rows, weights[examples.slots], len(examples.toxic)
        )
        margin_gradients = risk_gradients(margins, examples, prior)
        gradient = np.append(
            np.bincount(examples.slots, margin_gradients[examples.rows], num_terms),
            margin_gradients.sum(),
        )
        gradient += settings.penalty * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            settings.learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights[:_BIAS] = weights[:_BIAS].clip(min=0)
    return weights


def _document_frequencies(
    texts: DataFrame, hash_filter: np.ndarray, output_column: str
) -> DataFrame:
    """Count the texts containing each ``term`` that passes ``hash_filter``."""

    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for terms, text_indexes in map(_extract_terms, batches):
            is_candidate = hash_filter[terms & (_FILTER_SLOTS - 1)]
            term_indexes, distinct_terms = pd.factorize(terms[is_candidate])
            yield pa.record_batch(
                {
                    "term": distinct_terms,
                    "texts": np.bincount(
                        _distinct_pairs(text_indexes[is_candidate], term_indexes)[1]
                    ),
                }
            )

    return (
        map_texts(texts, "text", count_terms, "term long, texts long")
        .groupBy("term")
        .agg(F.sum("texts").alias(output_column))
    )


def _select_discriminative_terms(
    toxic: DataFrame,
    unlabelled: DataFrame,
    size_ratio: float,
    prior: float,
    settings: TrainingSettings,
) -> pd.Index:
    """Select the terms that are significantly more frequent in toxic texts.

    ``size_ratio`` is the number of toxic texts per unlabelled text. A term must occur in at least two toxic texts to
    qualify, so a hash filter drops most other terms before the shuffle.
    """
    hash_filter = (
        aggregate_counts(
            toxic,
            "text",
            lambda texts: _extract_terms(texts)[0] & (_FILTER_SLOTS - 1),
            _FILTER_SLOTS,
        )
        > 1
    )
    observed = col("in_toxic")
    expected = greatest(col("in_unlabelled") * size_ratio, prior * observed)
    g_statistic = 2 * (observed * log(observed / expected) - observed + expected)
    meets_min_lift = prior * observed / expected >= prior + settings.min_lift * (
        1 - prior
    )
    discriminative_terms = (
        _document_frequencies(toxic, hash_filter, "in_toxic")
        .join(
            _document_frequencies(unlabelled, hash_filter, "in_unlabelled"),
            "term",
            "left",
        )
        .where((observed > 1) & meets_min_lift & (g_statistic >= settings.min_evidence))
    )
    return pd.Index(
        discriminative_terms.orderBy(g_statistic.desc(), "term")
        .limit(settings.max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _assign_shards(
    texts: DataFrame,
    vocabulary: pd.Index,
    count_column: str,
    num_shards: int,
    replication_factor: int,
) -> DataFrame:
    """Distribute distinct feature vectors across shards, with the per-shard count in ``count_column``.

    Every text is represented in at least ``replication_factor`` shards.
    """

    def vectorize(batch: pa.Array) -> pa.ListArray:
        text_indexes, term_indexes = _match_vocabulary(batch, vocabulary)
        return as_list_array(term_indexes, text_indexes, len(batch))

    counts = (
        texts.select(apply_text_udf(vectorize, "text", "array<int>").alias("slots"))
        .groupBy("slots")
        .count()
    )
    num_replicas = least(col("count") * replication_factor, lit(num_shards))
    replicas = counts.select(
        "slots",
        (col("count") / num_replicas).alias(count_column),
        explode(sequence(lit(1), num_replicas)),
    )
    return replicas.select(
        "slots",
        count_column,
        pmod(F.hash("slots") + col("col"), lit(num_shards)).alias("shard"),
    )


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: TrainingSettings = TrainingSettings(),
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on confirmed ``toxic`` texts and ``unlabelled`` texts, of which a fraction ``prior`` is toxic.

    Only the text column is read. Nulls are treated as empty, and duplicate rows each count. If either input is
    empty, the prior is 0 or 1, or no term is discriminative, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise InputRefused("The prior is a share from 0 to 1")
    toxic, unlabelled = (
        df.select(col(text_column).alias("text")) for df in (toxic, unlabelled)
    )
    toxic = materialize(toxic)
    row_counts = [toxic.count(), unlabelled.count()]
    vocabulary = pd.Index([], np.int64)
    if all(row_counts) and 0 < prior < 1:
        vocabulary = _select_discriminative_terms(
            toxic, unlabelled, row_counts[0] / row_counts[1], prior, settings
        )
    if vocabulary.empty:
        with np.errstate(divide="ignore"):
            return ToxicityModel(
                vocabulary, np.zeros(0), float(np.log(prior) - np.log1p(-prior))
            )

    def fit(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in ("order", "toxic")])
        counts_by_label = [
            shard[label].fill_null(0).to_numpy() for label in ("toxic", "unlabelled")
        ]
        if not all(counts.any() for counts in counts_by_label):
            return pa.table({})
        vectors = shard["slots"].combine_chunks()
        coordinates = (
            pc.list_parent_indices(vectors).to_numpy(),
            vectors.flatten().to_numpy(),
        )
        weights = fit_shard(
            SparseExamples(
                *coordinates, *(counts / counts.sum() for counts in counts_by_label)
            ),
            len(vocabulary),
            prior,
            settings,
        )
        return pa.table({"slot": np.arange(len(weights)), "weight": weights})

    num_shards = math.ceil(max(row_counts) / settings.shard_rows)
    replication_factors = [
        max(1, num_shards * settings.shard_rows // row_count)
        for row_count in row_counts
    ]
    examples = _assign_shards(
        toxic, vocabulary, "toxic", num_shards, replication_factors[0]
    ).unionByName(
        _assign_shards(
            unlabelled, vocabulary, "unlabelled", num_shards, replication_factors[1]
        ),
        allowMissingColumns=True,
    )
    keyed_examples = examples.withColumn("order", xxhash64("slots"))
    shard_weights = keyed_examples.groupBy("shard").applyInArrow(
        fit, "slot long, weight double"
    )
    # Average as decimals so the result does not depend on the order in which shards are aggregated.
    mean_weight = (
        avg(col("weight").cast("decimal(18, 9)")).cast("double").alias("weight")
    )
    weights = (
        shard_weights.groupBy("slot")
        .agg(mean_weight)
        .toArrow()
        .sort_by("slot")["weight"]
        .to_numpy()
    )
    return ToxicityModel(vocabulary, weights[:_BIAS], float(weights[_BIAS]))
