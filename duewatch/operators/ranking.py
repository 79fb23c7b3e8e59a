"""Exact ranking metrics for rows with multiple scores, one per model variant.

A score curve has one row per variant and distinct score, so 100 variants can produce 100 times the input rows.
To avoid this, scores are shuffled as binary-encoded sorted runs. Each variant's scores are range-partitioned into
*spans* of about one block of rows, and a single shuffle groups the runs by span. Span boundaries are estimated
from a sample and do not affect the results.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from duewatch.functions.matrices import as_matrix
from duewatch.functions.probability import seeded_uniform
from duewatch.operators.ordering import get_max_block_rows

_SAMPLES_PER_SPAN = 64
_BUFFER_BYTES = 16 << 20
_RUN_SCHEMA = "variant int, span int, positives binary, negatives binary, positives_above long, negatives_above long"
_SPAN_SCHEMA = (
    "variant int, positives long, negatives long, wins double, precisions double"
)


def _groups(
    rows: pa.Table, by: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Yield each group's key, outcomes and score matrix of shape ``(variants, rows)``."""
    indexed = rows.select(by).append_column("_row", pa.array(np.arange(len(rows))))
    groups = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
    values = rows.select(["outcome", "scores"]).combine_chunks()
    for key, row_indices in zip(
        groups.select(by).to_pylist(), groups["_row_list"], strict=True
    ):
        group = values.take(row_indices.values)
        yield tuple(key.values()), group["outcome"].to_numpy(), as_matrix(
            group["scores"].combine_chunks()
        ).T


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_runs(
    scores: np.ndarray, cuts: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return each span's encoded run (distinct scores, then their counts) and the number of scores above it."""
    values, counts = np.unique(scores[~np.isnan(scores)], return_counts=True)
    ends = values.searchsorted(cuts, "right")
    spans = zip(
        np.split(values, ends), np.split(counts.astype(np.uint32), ends), strict=True
    )
    cum_counts = np.append(0, counts.cumsum())
    return [vals.tobytes() + freqs.tobytes() for vals, freqs in spans], np.append(
        cum_counts[-1] - cum_counts[ends], 0
    )


def _merge_runs(runs: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge encoded runs into ascending scores and their reverse cumulative counts, with a trailing 0."""
    parts = [
        (np.frombuffer(run, float, len(run) // 12), run[len(run) // 12 * 8 :])
        for run in runs
    ]
    values = np.concatenate([run_values for run_values, _ in parts])
    counts = np.frombuffer(b"".join(count_bytes for _, count_bytes in parts), np.uint32)
    order = values.argsort()
    return values[order], np.append(counts[order[::-1]].cumsum(dtype=np.int64)[::-1], 0)


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], by: list[str], cuts: dict
) -> Iterator[pa.RecordBatch]:
    for rows in _buffer_batches(batches):
        for key, outcomes, variants in _groups(rows, by):
            records, class_scores = [], [
                variants[:, outcomes == outcome] for outcome in (1, 0)
            ]
            for variant, bounds in enumerate(
                cuts.get(key, np.empty((len(variants), 0)))
            ):
                runs, num_above = zip(
                    *(_encode_runs(scores[variant], bounds) for scores in class_scores),
                    strict=True,
                )
                records += [
                    (variant, span, *fields)
                    for span, fields in enumerate(zip(*runs, *num_above, strict=True))
                ]
            types = [
                *rows.select(by).schema.types,
                *[pa.int32()] * 2,
                *[pa.binary()] * 2,
                *[pa.int64()] * 2,
            ]
            columns = map(
                pa.array, zip(*(key + record for record in records), strict=True), types
            )
            yield pa.record_batch(list(columns), [*by, *_RUN_SCHEMA.split()[::2]])


def count_span_outcomes(runs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a span's distinct scores in ascending order, with positive and negative counts per score."""
    class_runs = [
        _merge_runs(runs[name].to_pylist()) for name in ("positives", "negatives")
    ]
    scores = np.union1d(*(values for values, _ in class_runs))
    return scores, *(
        -np.diff(cum_counts[values.searchsorted(scores)], append=0)
        for values, cum_counts in class_runs
    )


def _compute_span_sums(runs: pa.Table) -> pa.Table:
    """Compute one span's contribution to the ROC AUC and average precision numerators."""
    (pos_scores, pos_cum_counts), (neg_scores, neg_cum_counts) = (
        _merge_runs(runs[name].to_pylist()) for name in ("positives", "negatives")
    )
    pos_above, neg_above = (
        runs[f"{name}_above"].to_numpy().sum() for name in ("positives", "negatives")
    )
    counts = -np.diff(pos_cum_counts).astype(float)
    neg_ge, neg_gt = (
        neg_cum_counts[neg_scores.searchsorted(pos_scores, side)]
        for side in ("left", "right")
    )
    true_positives = pos_above + pos_cum_counts[pos_scores.searchsorted(pos_scores)]
    sums = {
        "positives": pos_cum_counts[0],
        "negatives": neg_cum_counts[0],
        "wins": counts @ (neg_cum_counts[0] - (neg_ge + neg_gt) / 2)
        + float(pos_above) * neg_cum_counts[0],
        "precisions": counts @ (true_positives / (true_positives + neg_above + neg_ge)),
    }
    keys = {
        name: runs[name][:1]
        for name in runs.column_names[: runs.column_names.index("span")]
    }
    return pa.table(keys | {name: [total] for name, total in sums.items()})


def group_score_spans(df: DataFrame, by: Sequence[str], draw: Column) -> GroupedData:
    """Encode ``scores`` as sorted runs, grouped by ``by``, ``variant`` and ``span``.

    ``draw`` must be uniform in [0, 1). It selects the sample used to estimate span boundaries.
    """
    by, step = list(by), min(_SAMPLES_PER_SPAN, get_max_block_rows(df))
    columns = [*by, "outcome", "scores"]
    key_ddl = df.select(*by).schema.toNullable().toDDL()
    sample = df.filter(draw < step / get_max_block_rows(df)).select(*columns).toArrow()
    cuts = {
        key: np.sort(variants)[:, step::step].copy()
        for key, _, variants in _groups(sample, by)
    }
    runs = df.select(*columns).mapInArrow(
        partial(_build_sorted_runs, by=by, cuts=cuts), f"{key_ddl}, {_RUN_SCHEMA}"
    )
    return runs.groupBy(*by, "variant", "span")


def compute_variant_ranking_metrics(
    df: DataFrame, by: Sequence[str], row_id: str
) -> DataFrame:
    """Compute class counts, ``roc_auc`` and ``average_precision`` per group and ``variant`` (index into ``scores``).

    Each row needs an ``outcome`` and a ``scores`` array of doubles whose length is constant within a group.
    Missing scores are ignored, and both metrics are null if only one class is present. ``df`` is scanned
    a second time to draw a small sample by ``row_id``.
    """
    key_ddl = df.select(*by).schema.toNullable().toDDL()
    spans = group_score_spans(df, by, seeded_uniform(0, row_id)).applyInArrow(
        _compute_span_sums, f"{key_ddl}, {_SPAN_SCHEMA}"
    )
    totals = spans.groupBy(*by, "variant").agg(
        *[F.sum(name).alias(name) for name in spans.columns[len(by) + 1 :]]
    )
    return totals.filter("positives + negatives > 0").select(
        *by,
        "variant",
        "positives",
        "negatives",
        expr("try_divide(wins, double(positives) * negatives) AS roc_auc"),
        expr(
            "if(negatives > 0, try_divide(precisions, positives), NULL) AS average_precision"
        ),
    )
