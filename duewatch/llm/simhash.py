"""Near-duplicate document detection using SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the search, and results are
joined back to the documents with salted joins, so large duplicate groups do not cause task skew.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from duewatch.errors import InputRefused
from duewatch.llm.batches import apply_text_udf
from duewatch.llm.columns import document_key, pack_rows, unpack_rows
from duewatch.llm.components import connected_components
from duewatch.llm.gray_index import BITS, find_hamming_edges
from duewatch.operators.joins import (
    SALT_COLUMN,
    salt_bucket,
    salted_join,
    aggregate_with_salts,
)
from duewatch.sources.storage import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Documents are near duplicates if their fingerprints differ in at most ``max_distance`` bits."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42

    def __post_init__(self):
        if self.shingle_words < 1:
            raise InputRefused("A shingle is at least one word long")

    def _of_text(self, text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(self.shingle_words, len(words)))),
            strict=False
        )
        hashes = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(self.seed))
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        return int.from_bytes(
            np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2), signed=True
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint as a long: the strict bitwise majority of the XXH64 hashes of the text's shingles.

        Duplicate shingles are counted. Words are split on ASCII whitespace, and only A to Z are lowercased. A text
        shorter than a shingle forms a single shingle. Null text or text without words has fingerprint 0.
        """

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._of_text(text) for text in texts.cast(pa.binary()).to_pylist()],
                pa.int64(),
            )

        return apply_text_udf(fingerprint_batch, text, "long")


def _assign_components(
    documents: DataFrame, simhash: SimHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and the ``root`` fingerprint of its connected component."""
    key = document_key(id_column, text_column)
    fingerprint = simhash.fingerprint(text_column)
    rows = materialize(
        documents.select(key.alias("document"), fingerprint.alias("fingerprint"))
    )
    edges = find_hamming_edges(
        rows.select("fingerprint").distinct(), simhash.max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = salted_join(rows, roots, "fingerprint", "document", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_groups(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its near-duplicate component.

    Texts without words form one group. Duplicate rows are preserved, and rows that share only an id are grouped
    by their respective texts. A row with a null id still connects other rows; ``component_id`` is null only if
    every id in the group is null. Other columns are not read.
    """
    rows = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _assign_components(documents, simhash, id_column, text_column),
    )
    salted = rows.withColumn(SALT_COLUMN, salt_bucket("document"))
    component_ids = aggregate_with_salts(
        salted, "root", F.min("document.id").alias("component_id")
    )
    labelled = salted.join(component_ids, ["root", SALT_COLUMN])
    return labelled.select(
        col("document.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row from each group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then arbitrarily among
    rows with the same id and text.
    """

    def select_representatives() -> DataFrame:
        min_key = F.min(struct(isnull("document.id"), "document"))["document"].alias(
            "document"
        )
        return (
            _assign_components(documents, simhash, id_column, text_column)
            .groupBy("root")
            .agg(min_key)
            .select("document")
        )

    rows = pack_rows(documents, document=document_key(id_column, text_column))
    representatives = rows.join(
        materialize_with_cleanup(documents.sparkSession, select_representatives),
        "document",
        "semi",
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return unpack_rows(
        representatives.withColumn("copy", row_number).filter("copy = 1")
    )
