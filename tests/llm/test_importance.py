import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duewatch.llm import jobs
from duewatch.llm.importance import (
    MAX_BUCKETS,
    ImportanceModel,
    fit_importance,
    hashed_ngrams,
    resample,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import as_pandas, read_frame


def ngrams(text: str | None) -> list:
    words = re.findall(r"\w+|[^\w\s]+", (text or "").lower())
    return [*words, *zip(words, words[1:], strict=False)]


def test_log_weights_match_ngram_log_likelihood_ratio(spark):
    target = ["The cat sat.", "the CAT, the dog", "Über allem", None]
    raw = [
        *target,
        "buy now!!! buy now!!!",
        "buy now!!! buy now!!!",
        "the $$$ cat",
        "über",
        "",
    ]
    model = fit_importance(
        table(spark, enumerate(target)), table(spark, enumerate(raw)), MAX_BUCKETS
    )
    target_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in ngrams(text))
        for texts in (target, raw)
    )

    def log_ratio(ngram) -> float:
        p_raw = (raw_counts[ngram] + 1) / (raw_counts.total() + MAX_BUCKETS)
        return math.log(
            (target_counts[ngram] + MAX_BUCKETS * p_raw)
            / (target_counts.total() + MAX_BUCKETS)
            / p_raw
        )

    for text, log_weight in (
        table(spark, enumerate(raw)).select("text", model.log_weight("text")).collect()
    ):
        assert log_weight == pytest.approx(sum(map(log_ratio, ngrams(text))))


def test_samples_documents_in_proportion_to_weight(spark):
    log_ratios = np.zeros(1_000)
    log_ratios[hashed_ngrams(pa.array(["heavy"]), 1_000)[0]] = math.log(3)
    documents = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'heavy', 'light') AS text"
    )
    sampled = [
        row.doc_id
        for row in resample(documents, ImportanceModel(log_ratios), 1_000)
        .where("kept")
        .collect()
    ]
    assert (
        len(sampled) == 1_000 and 700 < sum(doc_id % 2 == 0 for doc_id in sampled) < 790
    )


def test_edge_case_rows_are_ranked_exactly_regardless_of_partitioning(
    spark, tiny_blocks
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_text(0, 200_000),
                *(make_text(n, 9) for n in range(86)),
            ]
        ),
        (4, "one"),
        (4, "one"),
    ]
    documents = with_conflicting_columns(table(spark, [*rows, (None, None)]))
    model = fit_importance(documents.where("doc_id > 50"), documents)
    ranked = resample(documents, model, 0.07).orderBy("rank").collect()
    assert [row.rank for row in ranked] == list(range(1, 101))
    assert [row.kept for row in ranked] == [True] * 7 + [False] * 93
    assert [row.sample_key for row in ranked] == sorted(
        (row.sample_key for row in ranked), reverse=True
    )
    assert (
        resample(documents.repartition(3), model, 7).orderBy("rank").collect() == ranked
    )


def test_empty_target_gives_uniform_weights_and_empty_input_returns_no_rows(spark):
    df = table(spark, [(1, "a b"), (2, "c")])
    empty_df = table(spark, [])
    assert collect_sorted_rows(
        df.select(F.abs(fit_importance(empty_df, df).log_weight("text")))
    ) == [(0.0,), (0.0,)]
    assert resample(empty_df, fit_importance(empty_df, empty_df), 0.5).isEmpty()


def test_quality_resampling_job_generalises_to_unlabelled_documents(spark, data):
    result = as_pandas(jobs.quality_resampling(spark, data, max_examples=170), "doc_id")
    keep_rate = result.kept.groupby(
        read_frame(data, "labels").set_index("doc_id").quality
    ).mean()
    assert result.kept.mean() == 0.9 and keep_rate[1] > 0.97 and keep_rate[0] < 0.5
