import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from duewatch.llm import jobs
from duewatch.llm.toxicity import (
    SparseExamples,
    TrainingSettings,
    fit_shard,
    fit_toxicity,
    risk_gradients,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import as_pandas, create_data_dir, read_frame, read_table

# Synthetic placeholders for insults.
INSULTS = ["grumpkin", "snarfhead", "blorgish", "zwonker", "fribble"]


def make_toxic_text(seed: int) -> str:
    return f"{make_text(seed, 30)} {' '.join(random.Random(seed).sample(INSULTS, 2))} {make_text(-seed, 10)}"


def estimate_class_risks(
    margins: np.ndarray, examples: SparseExamples, prior: float
) -> tuple[float, float]:
    """Return the risk on the toxic class and the estimated risk on the clean class."""
    probabilities = 1 / (1 + np.exp(-margins))
    return (
        prior * examples.toxic @ (1 - probabilities),
        examples.unlabelled @ probabilities - prior * examples.toxic @ probabilities,
    )


@pytest.mark.parametrize(
    ("margins", "overfitted"),
    [([0.5, -0.2, 0.1, -1.0], False), ([4.0, 3.0, -4.0, -5.0], True)],
)
def test_gradients_match_finite_differences_and_reverse_when_clean_risk_is_negative(
    margins, overfitted
):
    margins, examples = np.array(margins), SparseExamples(
        None, None, np.array([0.5, 0.5, 0, 0]), np.array([0, 0, 0.3, 0.7])
    )

    def objective(x: np.ndarray) -> float:
        toxic_risk, clean_risk = estimate_class_risks(x, examples, 0.3)
        return -clean_risk if overfitted else toxic_risk + clean_risk

    assert (estimate_class_risks(margins, examples, 0.3)[1] < 0) == overfitted
    numeric_gradients = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert risk_gradients(margins, examples, 0.3) == pytest.approx(
        numeric_gradients, abs=1e-8
    )


def test_clean_risk_stays_near_zero_when_model_can_overfit():
    is_toxic = np.arange(100) < 20
    examples = SparseExamples(
        np.arange(100), np.arange(100), is_toxic / 20, ~is_toxic / 80
    )
    weights = fit_shard(examples, 100, 0.3, TrainingSettings())
    assert estimate_class_risks(weights[:-1] + weights[-1], examples, 0.3)[1] > -0.05


def test_classifies_unseen_texts_without_negative_labels(spark):
    unlabelled = [
        make_toxic_text(n) if n % 5 == 0 else make_text(n, 40) for n in range(1_000)
    ] + EDGE_CASE_TEXTS
    positives = [make_toxic_text(n) for n in range(2_000, 2_060)] + [
        make_toxic_text(2_000),
        None,
    ]
    training_dfs = [
        with_conflicting_columns(table(spark, [(None, text) for text in texts]))
        for texts in (positives, unlabelled)
    ]
    model = fit_toxicity(*training_dfs, 0.2, TrainingSettings(shard_rows=300))

    toxic = [
        *(make_toxic_text(n) for n in range(3_000, 3_050)),
        f"{make_text(1, 200_000)} {make_toxic_text(1)}",
    ]
    clean = [
        *(make_text(n, 40) for n in range(4_000, 4_050)),
        *EDGE_CASE_TEXTS,
        make_text(1, 200_000),
    ]
    inflected = "ZWONKERS, Fribbles!"
    scores = dict(
        table(spark, enumerate([*toxic, *clean, inflected]))
        .select("text", model.score("text"))
        .collect()
    )
    assert 0.5 < scores[inflected] < min(scores[text] for text in toxic)
    assert all(0.7 <= scores[text] <= 1 for text in toxic) and all(
        0 <= scores[text] < 0.3 for text in clean
    )
    repartitioned_model = fit_toxicity(
        *(df.repartition(3) for df in training_dfs),
        0.2,
        TrainingSettings(shard_rows=300),
    )
    assert (repartitioned_model.weights == model.weights).all()


@pytest.mark.parametrize(
    ("toxic", "unlabelled", "prior"),
    [(0, 9, 0.2), (9, 0, 0.2), (9, 9, 0.0), (1, 9, 0.2)],
)
def test_scores_equal_prior_when_training_data_is_uninformative(
    spark, toxic, unlabelled, prior
):
    model = fit_toxicity(
        *(
            table(spark, [(n, "same") for n in range(size)])
            for size in (toxic, unlabelled)
        ),
        prior,
    )
    scores = (
        table(spark, [(1, "same"), (2, None)]).select(model.score("text")).collect()
    )
    assert [row[0] for row in scores] == pytest.approx([prior, prior])
    assert table(spark, []).select(model.score("text")).isEmpty()


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data, tmp_path
):
    scores = as_pandas(jobs.toxicity_scores(spark, data), "doc_id")
    labels = read_frame(data, "labels")
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.index
    ]
    holdout = labels.join(scores, "doc_id").query("held_out")
    flag_rates = holdout.groupby("toxic").predicted.mean()
    assert flag_rates[0] <= 0.02 and flag_rates[1] >= 0.5

    labels.loc[holdout.index, "toxic"] = 1 - holdout.toxic
    flipped_dir = create_data_dir(
        tmp_path,
        documents=read_table(data, "documents"),
        labels=pa.Table.from_pandas(labels),
    )
    assert as_pandas(jobs.toxicity_scores(spark, flipped_dir), "doc_id").equals(scores)


def test_sample_is_bounded_labelled_and_independent_of_partitioning(spark):
    documents = table(spark, [(n, "text") for n in range(500)])
    labelled = table(
        spark, zip([None, *range(0, 500, 2), *range(0, 100, 2)]), "doc_id long"
    )
    sample = collect_sorted_rows(
        jobs._sample_labelled_documents(documents, labelled, 30), "doc_id"
    )
    assert len(set(sample)) == len(sample) == 30 and all(
        doc_id % 2 == 0 for (doc_id,) in sample
    )
    assert (
        collect_sorted_rows(
            jobs._sample_labelled_documents(documents, labelled.repartition(7), 30),
            "doc_id",
        )
        == sample
    )
    assert jobs._sample_labelled_documents(documents, labelled, 1_000).count() == 250
