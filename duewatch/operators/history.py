"""Point-in-time entity history, using only data available before each row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    lit,
    unix_date,
    when,
)

from duewatch.operators.joins import SALT_COLUMN, salt_bucket


def with_daily_history(
    counts_df: DataFrame, entity_col: str, date_col: str, rows: str = "count"
) -> DataFrame:
    """Add ``prior_rows``, ``first_seen`` and ``history_days`` to counts per entity and day.

    ``prior_rows`` covers strictly earlier days, so same-day rows are excluded. Because the input
    is pre-aggregated, window size depends on the number of days, even for a hot key.
    """
    entity_window = Window.partitionBy(entity_col).orderBy(unix_date(date_col))
    prior_days_window = entity_window.rangeBetween(Window.unboundedPreceding, -1)
    return counts_df.withColumns(
        {
            "prior_rows": coalesce(F.sum(rows).over(prior_days_window), lit(0)),
            "first_seen": F.min(date_col).over(entity_window),
        }
    ).withColumn("history_days", datediff(date_col, "first_seen"))


def with_prior_rows(
    df: DataFrame, entity_col: str, date_col: str, row_id_col: str
) -> DataFrame:
    """Add ``prior_rows`` to every row. The entity and date columns must not be null.

    Rows are counted and joined per entity, day and salt to avoid skew: a dealer with a large share
    of all rows is spread over many tasks.
    """
    join_keys = [entity_col, date_col, SALT_COLUMN]
    salted_df = df.withColumn(SALT_COLUMN, salt_bucket(row_id_col))
    history_df = with_daily_history(
        salted_df.groupBy(*join_keys).count(), entity_col, date_col
    )
    return salted_df.join(
        history_df.select(*join_keys, "prior_rows"), join_keys
    ).select(*df.columns, "prior_rows")


def summarise_population_overlap(
    df: DataFrame,
    population_col: str,
    baseline: str,
    entity_col: str,
    date_col: str,
    outcome_col: str,
) -> DataFrame:
    """Summarise each population's date range, row and outcome counts, and rows whose entity occurs in ``baseline``."""
    entity_stats_df = df.groupBy(entity_col, population_col).agg(
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("end_date"),
        count("*").alias("rows"),
        F.sum(outcome_col).alias("positives"),
    )
    in_baseline = bool_or(col(population_col) == baseline).over(
        Window.partitionBy(entity_col)
    )
    return (
        entity_stats_df.withColumn(
            "seen_rows", when(in_baseline, col("rows")).otherwise(0)
        )
        .groupBy(population_col)
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("rows").alias("row_count"),
            F.sum("positives").alias("delinquent_rows"),
            (F.sum("positives") / F.sum("rows")).alias("delinquency_rate"),
            F.sum("seen_rows").alias("seen_rows"),
            ((F.sum("rows") - F.sum("seen_rows")) / F.sum("rows")).alias(
                "unseen_share"
            ),
        )
    )
