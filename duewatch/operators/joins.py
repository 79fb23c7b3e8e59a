"""Join and partitioning helpers that handle data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, xxhash64

from duewatch.errors import InputRefused

NUM_SALTS = 256
SALT_COLUMN = "_salt"


def salt_bucket(*row_id_cols: Column | str) -> Column:
    """Assign each row to one of ``NUM_SALTS`` deterministic salt buckets."""
    return pmod(xxhash64(*row_id_cols), lit(NUM_SALTS))


def aggregate_with_salts(
    salted_df: DataFrame, key_col: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by key and replicate the result for each of its salts, so it can be joined back on key and salt."""
    totals_df = salted_df.groupBy(key_col).agg(
        *agg_exprs, collect_set(SALT_COLUMN).alias(SALT_COLUMN)
    )
    return totals_df.withColumn(SALT_COLUMN, explode(SALT_COLUMN))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    row_id_col: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table of any size with one row per key, salting to spread hot keys in ``df`` over many tasks.

    Rows of ``lookup_df`` are replicated only for the salts that occur with their key. ``df`` is read twice.
    """
    salted_df = df.withColumn(SALT_COLUMN, salt_bucket(row_id_col))
    salted_lookup_df = (
        salted_df.select(join_key, SALT_COLUMN).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def with_group_count(
    df: DataFrame, key_col: str, row_id_col: str, output_col: str
) -> DataFrame:
    """Add the number of rows that share the row's non-null key.

    Counts are computed and joined back per key and salt, so a hot key is spread over many tasks.
    """
    salted_df = df.withColumn(SALT_COLUMN, salt_bucket(row_id_col))
    partial_counts_df = salted_df.groupBy(key_col, SALT_COLUMN).count()
    totals_df = partial_counts_df.select(
        key_col,
        SALT_COLUMN,
        F.sum("count").over(Window.partitionBy(key_col)).alias(output_col),
    )
    return salted_df.join(totals_df, [key_col, SALT_COLUMN], "left").select(
        *[df[column] for column in df.columns], output_col
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join to a lookup table, raising if it has duplicate join keys, which would silently multiply rows."""
    if not lookup_df.groupBy(*join_keys).count().filter(col("count") > 1).isEmpty():
        raise InputRefused(f"Lookup table repeats its keys: {', '.join(join_keys)}")
    return df.join(lookup_df, list(join_keys), "left")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to one partition per core, before work that costs far more per row than a shuffle.

    An input that already has more partitions than cores is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)


def repartition_evenly(
    df: DataFrame, row_id_col: str, max_rows_per_task: int
) -> DataFrame:
    """Hash-partition rows evenly, with roughly ``max_rows_per_task`` per partition at most.

    The partition count is a multiple of the core count. With slightly more partitions than cores, an expensive
    stage would run in two waves, and most cores would be idle during the second.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        num_cores * max(math.ceil(df.count() / (num_cores * max_rows_per_task)), 1),
        row_id_col,
    )
