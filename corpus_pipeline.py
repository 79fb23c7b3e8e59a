"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, regardless of name, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from duewatch.llm.bpe import BytePairCodec
from duewatch.llm.columns import pack_rows, unpack_rows, word_count
from duewatch.llm.jobs import MIXTURE, TOKENIZER, tokenize_with_digests, document_hash
from duewatch.llm.lines import drop_boilerplate_lines
from duewatch.llm.mixing import mix_sources
from duewatch.llm.repetition import drop_repetitive
from duewatch.llm.simhash import SimHash, drop_near_duplicates
from duewatch.sources.storage import removes_stages, materialize_with_cleanup
from duewatch.sources.tables import load


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null and empty ones) or too repetitive."""
    return drop_repetitive(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and recompute ``n_chars``. Rows are kept even if left empty."""
    clean_df = drop_boilerplate_lines(docs, min_documents=10, with_counts=False)
    return (
        clean_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else clean_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id per group. Empty texts form one group."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source, including null, meets its word count target."""
    return mix_sources(docs, MIXTURE, word_count("text"), document_hash())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count, and digests of the ids and the decoded text."""
    tokens = tokenize_with_digests(
        BytePairCodec(spark, TOKENIZER), "text", with_ids=True
    )
    fields = ("n_tokens", "ids_sha256", "decoded_sha256", "token_ids")
    return unpack_rows(
        pack_rows(docs, tokens=tokens), **{name: col("tokens")[name] for name in fields}
    ).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix),
    ("bpe_tokens", tokenize),
]


@removes_stages
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents", ("doc_id", "text", "source"))
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
