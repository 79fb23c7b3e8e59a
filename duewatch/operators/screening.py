"""Model-free feature screening: profiles, association with a binary outcome, and redundancy."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    sequence,
    split,
    struct,
    try_divide,
    when,
)

from duewatch.functions.labels import item_at
from duewatch.functions.matrices import as_matrix, matrix_row
from duewatch.functions.statistics import correlation
from duewatch.functions.values import null_as_false, number
from duewatch.operators.distribution import (
    cumulative_distribution,
    centred_rank,
    unpivot_features,
    median,
)
from duewatch.operators.ordering import running_totals, materialize_if_large
from duewatch.sources.storage import materialize

NEAR_CONSTANT_SHARE = 0.995
FREQUENT_VALUES = 250_000

_CACHE_BATCH_ROWS = 256
_MOMENTS = ("products", "first_squares", "second_squares")


def count_outcomes_by_value(
    df: DataFrame, features: Sequence[str], outcome: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return materialized ``rows`` and ``positives`` counts per group, feature and value, including nulls."""
    long_df = unpivot_features(df, features, [*by, outcome])
    counts = long_df.groupBy(*by, "feature", "value").agg(
        count("*").alias("rows"), F.sum(outcome).alias("positives")
    )
    return materialize(counts)


def _outcome_correlation(centred: Column) -> Column:
    """Build an aggregate over outcome counts that correlates a centred function of the value with the outcome."""
    rows, positives = (
        when(col("value").isNotNull(), col(name)) for name in ("rows", "positives")
    )
    positive_rate = try_divide(F.sum(positives), F.sum(rows))
    cross_moment = F.sum(centred * positives) - positive_rate * F.sum(centred * rows)
    sum_squares = when(count("value") > 1, F.sum(centred * centred * rows))
    return correlation(
        cross_moment, sum_squares, F.sum(positives) * (1 - positive_rate)
    )


def profile_features(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute missingness, cardinality, variance and ``pearson`` per group and feature.

    ``counts`` is the output of :func:`count_outcomes_by_value`.
    """
    keys = [*by, "feature"]
    non_null_rows = when(col("value").isNotNull(), col("rows"))
    means = counts.groupBy(*keys).agg(
        (F.sum(col("value") * non_null_rows) / F.sum(non_null_rows)).alias("mean")
    )
    centred = col("value") - col("mean")
    missing_count = F.sum("rows") - coalesce(F.sum(non_null_rows), lit(0))
    variance = try_divide(
        F.sum(centred * centred * non_null_rows), F.sum(non_null_rows) - 1
    )
    dominant_share = F.max(non_null_rows) / F.sum(non_null_rows)
    return (
        counts.join(materialize_if_large(means), keys)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            missing_count.alias("missing_count"),
            (missing_count / F.sum("rows")).alias("missing_rate"),
            count("value").alias("distinct_values"),
            when(count("value") > 1, variance).otherwise(0.0).alias("variance"),
            dominant_share.alias("dominant_share"),
            (count("value") <= 1).alias("is_constant"),
            null_as_false(dominant_share >= NEAR_CONSTANT_SHARE).alias(
                "is_near_constant"
            ),
            _outcome_correlation(centred).alias("pearson"),
        )
    )


def profile_feature_ranks(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``spearman``, ``missing_rate``, ``median`` and the ``largest`` absolute value per group and feature.

    ``counts`` is the output of :func:`count_outcomes_by_value`.
    """
    keys = [*by, "feature"]
    return (
        cumulative_distribution(counts, keys)
        .groupBy(*keys)
        .agg(
            _outcome_correlation(centred_rank()).alias("spearman"),
            expr("sum(rows_missing) / sum(rows + rows_missing) AS missing_rate"),
            median().alias("median"),
            F.max(F.abs("value")).alias("largest"),
        )
    )


def flag_identical_pairs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``(feature_1, feature_2, identical)`` for every feature pair, using null-safe equality.

    For each feature, bitmasks record which of the subsequent features differ from it in any row.
    """
    numeric_df = df.select(
        *[number(name).alias(f"_{index}") for index, name in enumerate(features)]
    )
    masks = []
    for first in range(len(features) - 1):
        for start in range(first + 1, len(features), 63):
            others = range(start, min(start + 63, len(features)))
            bits = " | ".join(
                f"if(_{first} <=> _{other}, 0L, {1 << (other - start)}L)"
                for other in others
            )
            masks.append(
                f"struct({first} AS first, {start} AS start, {others[-1]} AS stop, bit_or({bits}) AS differs)"
            )
    pairs = (
        numeric_df.selectExpr(f"array({', '.join(masks)}) AS masks")
        .selectExpr("inline(masks)")
        .withColumn("second", explode(sequence("start", "stop")))
    )
    return pairs.select(
        item_at(features, "first").alias("feature_1"),
        item_at(features, "second").alias("feature_2"),
        expr("coalesce(bit_get(differs, second - start) = 0, true) AS identical"),
    )


def _rank_moments(
    batch: pa.RecordBatch, rank_lookup: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return three feature-by-feature matrices computed over pairwise-complete rows.

    They hold row counts, sums of rank products, and sums of the first feature's squared ranks.
    ``rank_lookup`` contains each feature's sorted frequent values and their ranks. Ranks of all
    other values are read from the ``rare`` column.
    """
    values = as_matrix(batch["row"])
    ranks = np.zeros((len(values), len(rank_lookup), len(rank_lookup)))
    for column, (frequent_values, frequent_ranks) in enumerate(rank_lookup):
        if len(frequent_values):
            ranks[:, column] = frequent_ranks.take(
                frequent_values.searchsorted(values[:, column]), axis=0, mode="clip"
            )
    if "rare" in batch.column_names and len(rare := batch["rare"].flatten()):
        row_indices = np.arange(len(values)).repeat(
            batch["rare"].value_lengths().fill_null(0).to_numpy()
        )
        ranks[row_indices, rare.field("column").to_numpy()] = as_matrix(
            rare.field("ranks")
        )

    valid_mask = 1.0 - np.isnan(values)
    ranks *= valid_mask[:, :, None] * valid_mask[:, None]
    products = np.einsum("nab,nba->ab", ranks, ranks)
    squares = np.einsum("nab,nab->ab", ranks, ranks)
    return np.array([valid_mask.T @ valid_mask, products, squares])


def _pair_moments(
    batches: Iterator[pa.RecordBatch], rank_lookup: list
) -> Iterator[pa.RecordBatch]:
    """Sum :func:`_rank_moments` over a partition and emit one row per feature pair."""
    chunks = (
        batch.slice(start, _CACHE_BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _CACHE_BATCH_ROWS)
    )
    width = len(rank_lookup)
    rows, products, squares = sum(
        (_rank_moments(chunk, rank_lookup) for chunk in chunks),
        np.zeros((3, width, width)),
    )
    first, second = np.array(np.triu_indices(width, 1), np.int32)
    sums = [
        matrix[first, second]
        for matrix in (rows.astype(np.int64), products, squares, squares.T)
    ]
    yield pa.record_batch(
        [first, second, *sums], ["first", "second", "pair_rows", *_MOMENTS]
    )


def _compute_pairwise_ranks(long_df: DataFrame, width: int) -> DataFrame:
    """Compute centred ``ranks`` per ``column`` and ``value``, over the rows where each other column is non-null.

    The relative frequencies sum to 1, so fewer than ``FREQUENT_VALUES`` values are flagged ``is_frequent``.
    """
    pair_cols = [f"with_{index}" for index in range(width)]
    pair_counts = [
        expr(f"count(row[{index}]) AS {name}") for index, name in enumerate(pair_cols)
    ]
    counts = materialize(
        long_df.groupBy("column", "value").agg(count("*").alias("rows"), *pair_counts)
    )
    return materialize(
        running_totals(counts, ["column"], ["value"], ["rows", *pair_cols]).select(
            "column",
            "value",
            expr(f"rows / rows_total / {width} > 1 / {FREQUENT_VALUES} AS is_frequent"),
            array(*map(centred_rank, pair_cols)).alias("ranks"),
        )
    )


def _with_rare_ranks(
    rows: DataFrame, long_df: DataFrame, ranks: DataFrame, row_id: str
) -> DataFrame:
    """Add ``rare``, the ranks of each row's infrequent values. Hot keys are excluded from the shuffle."""
    join_keys = ["column", "value"]
    # Force a sort-merge join: the optimizer ignores rows added by explode and would broadcast long_df.
    rare_ranks = ranks.filter("NOT is_frequent").hint("merge")
    ranks_by_row = (
        long_df.join(
            broadcast(ranks.filter("is_frequent").select(*join_keys)),
            join_keys,
            "left_anti",
        )
        .join(rare_ranks, join_keys)
        .repartition(row_id)
        .groupBy(row_id)
        .agg(collect_list(struct("column", "ranks")).alias("rare"))
    )
    return rows.join(ranks_by_row.hint("merge"), row_id, "left")


def spearman_pairs(df: DataFrame, features: Sequence[str], row_id: str) -> DataFrame:
    """Compute ``pair_rows`` and ``spearman`` for every feature pair, re-ranking on pairwise-complete rows.

    Sorting once per pair would shuffle every row once per pair. Instead, each feature value is counted
    once per non-null feature in the same row, so a single sort of the distinct values yields its rank
    for every pair. At most ``FREQUENT_VALUES`` values have their ranks broadcast. If there are more,
    only the frequent values are broadcast and the rare ones are joined.
    """
    width = len(features)
    numeric_df = df.select(row_id, array(*map(number, features)).alias("row"))
    long_df = numeric_df.select("*", posexplode("row").alias("column", "value")).filter(
        "value IS NOT NULL"
    )
    ranks = _compute_pairwise_ranks(long_df, width)
    rows = df.select(row_id, matrix_row([], features).alias("row"))
    if ranks.count() > FREQUENT_VALUES:
        rows = _with_rare_ranks(rows, long_df, ranks, row_id)
        ranks = ranks.filter("is_frequent")

    rank_table = ranks.toArrow().sort_by("value")
    by_column = [
        rank_table.filter(pc.field("column") == column) for column in range(width)
    ]
    rank_lookup = df.sparkSession.sparkContext.broadcast(
        [
            (
                tbl["value"].to_numpy(),
                pc.list_flatten(tbl["ranks"]).to_numpy().reshape(-1, width),
            )
            for tbl in by_column
        ]
    )
    moments = rows.mapInArrow(
        lambda batches: _pair_moments(batches, rank_lookup.value),
        "first int, second int, pair_rows long, "
        + ", ".join(f"{name} double" for name in _MOMENTS),
    )
    return moments.groupBy(
        item_at(features, "first").alias("feature_1"),
        item_at(features, "second").alias("feature_2"),
    ).agg(
        F.sum("pair_rows").alias("pair_rows"),
        correlation(*map(F.sum, _MOMENTS)).alias("spearman"),
    )


def find_protected_terms(
    name: Column | str, terms: Sequence[str], whole_words: bool = False
) -> Column:
    """Return the sorted terms found in a feature name. Without ``whole_words``, 'usage' matches 'age'."""
    lower_name = lower(name)
    words = split(lower_name, "[^a-z]+")
    return F.filter(
        lit(sorted(terms)),
        lambda term: (
            array_contains(words, term) if whole_words else lower_name.contains(term)
        ),
    )
