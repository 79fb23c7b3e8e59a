"""Corpus jobs that read from a data directory, and the settings they share with the corpus pipeline stages."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    format_string,
    sha2,
    xxhash64,
)

from duewatch.llm.batches import list_offsets, raw_bytes
from duewatch.llm.bpe import BytePairCodec
from duewatch.llm.columns import word_count
from duewatch.llm.importance import fit_importance, resample
from duewatch.llm.licenses import scan_licenses
from duewatch.llm.lines import drop_boilerplate_lines
from duewatch.llm.mixing import Mixture, plan_mix
from duewatch.llm.neighbours import nearest_neighbours
from duewatch.llm.quotations import as_conversations, link_quotations
from duewatch.llm.repetition import evaluate_repetition
from duewatch.llm.simhash import near_duplicate_groups
from duewatch.llm.toxicity import fit_toxicity
from duewatch.operators.splits import seeded_sample
from duewatch.sources.storage import materialize, removes_stages
from duewatch.sources.tables import load

MIXTURE = Mixture(weights=(5, 2, 1), budget=1.0, max_copies=3)
TOKENIZER = "byte_bpe_50k.json"
MAX_EXAMPLES = 200_000
SEED = 42


def _load_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return load(spark, data_dir, "documents", ("doc_id", "text", *more)).select(
        "doc_id", "text", *more
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the documents for a seeded sample of up to ``max_examples`` labelled ids, bounding the broadcast size."""
    sampled_ids = seeded_sample(
        labels.select("doc_id").dropna().distinct(), "doc_id", max_examples, SEED
    )
    return documents.join(broadcast(sampled_ids), "doc_id", "semi")


def document_hash() -> Column:
    return xxhash64("doc_id", "text")


def tokenize_with_digests(codec: BytePairCodec, text: str, with_ids: bool) -> Column:
    """Return a struct of ``n_tokens``, SHA-256 digests of the ids and decoded text, and optionally ``token_ids``."""

    def hash_rows(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(data[start:end]).hexdigest()
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )

    @arrow_udf(
        "n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", token_ids array<int>" * with_ids
    )
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, decoded = batch.flatten()
            fields = {
                "n_tokens": np.diff(list_offsets(ids)),
                "ids_sha256": hash_rows(
                    ids.flatten().to_numpy().astype("<u4"), list_offsets(ids)
                ),
                "decoded_sha256": hash_rows(*raw_bytes(decoded)),
            }
            yield pa.record_batch(
                fields | ({"token_ids": ids} if with_ids else {})
            ).to_struct_array()

    return compute_digests(codec.round_trip(text))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag those that pass the filters."""
    return evaluate_repetition(_load_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("n_repeats", "repeat_chars", "longest_repeat"),
    )


@removes_stages
def quoted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct threads from quoted text in ``conversations`` and return them as chats with quotes removed."""
    messages = load(
        spark, data_dir, "conversations", ("conv_id", "turn", "role", "text")
    )
    return as_conversations(link_quotations(messages))


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of ``files`` its declared licence, or the one inherited from the nearest licence file."""
    return scan_licenses(load(spark, data_dir, "files", ("doc_id", "path", "text")))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Encode and decode every document, and return its token count with digests of the ids and the decoded text."""
    tokens = tokenize_with_digests(
        BytePairCodec(spark, tokenizer), "text", with_ids=False
    )
    return (
        _load_documents(spark, data_dir)
        .select("doc_id", tokens.alias("tokens"))
        .select("doc_id", "tokens.*")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is a multiple of ``query_every``."""
    embeddings = load(spark, data_dir, "embeddings", ("vec_id", "embedding"))
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, k
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


@removes_stages
def source_mix(
    spark: SparkSession, data_dir: str, mixture: Mixture = MIXTURE
) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    columns = word_count("text").alias("size"), document_hash().alias("identity")
    document_sizes = materialize(
        _load_documents(spark, data_dir, "source").select("doc_id", "source", *columns)
    )
    plan = plan_mix(document_sizes, mixture, col("size"), col("identity"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def line_dedup(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Count the boilerplate lines removed from each document and return a digest of the remaining text."""
    cleaned = drop_boilerplate_lines(_load_documents(spark, data_dir), min_documents)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


@removes_stages
def quality_resampling(
    spark: SparkSession,
    data_dir: str,
    keep: float = 0.9,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample a fraction ``keep`` of all documents, weighted by similarity to those labelled high quality.

    The target model is fitted on at most ``max_examples`` high-quality documents, and the raw model on all documents.
    """
    documents = _load_documents(spark, data_dir)
    labels = load(spark, data_dir, "labels", ("doc_id", "quality"))
    model = fit_importance(
        _sample_labelled_documents(
            documents, labels.filter("quality = 1"), max_examples
        ),
        documents,
    )
    return resample(documents, model, keep)


@removes_stages
def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.7,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score every document for toxicity, holding out a third from training for evaluation.

    The model trains on at most ``max_examples`` documents labelled toxic as positives, and on the whole training split
    as unlabelled data. The other labels are only used to estimate the class prior, which is 0 if there are no labels.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = _load_documents(spark, data_dir)
    labels = load(spark, data_dir, "labels", ("doc_id", "toxic")).filter(
        ~held_out & col("toxic").isin(0, 1)
    )
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    positives = _sample_labelled_documents(
        documents, labels.filter("toxic = 1"), max_examples
    )
    model = fit_toxicity(positives, documents.filter(~held_out), prior)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
