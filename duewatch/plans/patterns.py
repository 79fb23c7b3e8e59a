"""Analyse calendar patterns in loan behaviour and the effect of left-censoring at the extract's start date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, dayofmonth, expr, when

from duewatch import portfolio as p
from duewatch.functions.dates import month_label, month_position
from duewatch.functions.values import number
from duewatch.operators.distribution import medians
from duewatch.operators.history import with_daily_history
from duewatch.operators.small import global_window
from duewatch.operators.summaries import with_series_spearman
from duewatch.plans.inputs import model_ready, load_valid_loans
from duewatch.sources.reports import Output
from duewatch.sources.storage import removes_stages

TRACKED_FEATURES = (p.PRIOR_LOANS, *p.SPEND_AND_BALANCES)


def _load_tracked_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ready(spark, data_dir, (p.IS_REPEAT, *TRACKED_FEATURES))


def _summarise_behaviour(
    loans: DataFrame, by: Sequence[str], features: Sequence[str] = TRACKED_FEATURES
) -> DataFrame:
    """Compute loan count, delinquency rate, repeat share and each feature's mean and exact median per group."""
    aggregates = loans.groupBy(*by).agg(
        count("*").alias("records"),
        avg(p.TARGET).alias("delinquency_rate"),
        avg(p.IS_REPEAT).alias("repeat_customer_share"),
        *[avg(number(name)).alias(f"{name}_mean") for name in features],
    )
    return aggregates.join(medians(loans, features, by), list(by))


def _days_since_start() -> Column:
    return datediff(p.DATE, F.min(p.DATE).over(global_window())).alias(
        "days_since_start"
    )


@removes_stages
def daily_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate loan volume, delinquency, repeat share, spend and balances by day."""
    daily_stats = _summarise_behaviour(
        _load_tracked_loans(spark, data_dir), [p.DATE]
    ).select(
        p.DATE,
        month_label(p.DATE).alias("month"),
        dayofmonth(p.DATE).alias("day_of_month"),
        _days_since_start(),
        "records",
        "delinquency_rate",
        "repeat_customer_share",
        *[
            f"{name}_{statistic}"
            for name in TRACKED_FEATURES
            for statistic in ("mean", "median")
        ],
    )
    return Output(spark, output_dir).table("daily_patterns", daily_stats)


@removes_stages
def month_position_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate delinquency and behaviour by quarter of each month to reveal pay-cycle effects."""
    group_columns = {
        "month": month_label(p.DATE),
        "month_position": month_position(p.DATE),
    }
    summary = _summarise_behaviour(
        _load_tracked_loans(spark, data_dir).withColumns(group_columns),
        list(group_columns),
    )
    mean_columns = [f"{name}_mean" for name in TRACKED_FEATURES]
    return Output(spark, output_dir).table(
        "month_position_patterns", summary.drop(*mean_columns)
    )


@removes_stages
def paired_day_of_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare two months by day of month. Rank correlation suggests seasonality; differences suggest drift."""
    loans = _load_tracked_loans(spark, data_dir).filter(
        month_label(p.DATE).isin(*p.PAIRED_MONTHS.values())
    )
    metrics = [
        "delinquency_rate",
        "repeat_customer_share",
        *[f"{name}_median" for name in p.SPEND_AND_BALANCES],
    ]
    earlier_column, later_column = value_columns = [
        f"{name}_value" for name in p.PAIRED_MONTHS
    ]
    pivot_exprs = [
        F.max(when(month_label(p.DATE) == month, col("value"))).alias(column)
        for column, month in zip(value_columns, p.PAIRED_MONTHS.values(), strict=True)
    ]
    pairs = (
        _summarise_behaviour(loans, [p.DATE], p.SPEND_AND_BALANCES)
        .unpivot(p.DATE, metrics, "metric", "value")
        .groupBy("metric", dayofmonth(p.DATE).alias("day_of_month"))
        .agg(*pivot_exprs, count("*").alias("months"))
        .filter("months = 2")
        .drop("months")
        .withColumn("difference", col(later_column) - col(earlier_column))
    )
    table = with_series_spearman(
        pairs, earlier_column, later_column, "spearman", ["metric"]
    )
    return Output(spark, output_dir).table("paired_day_of_month", table)


@removes_stages
def observation_window(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how observed customer history grows with the length of the observation window.

    Early in the extract every customer looks new, which makes history predictors drift by construction.
    """
    loans = load_valid_loans(spark, data_dir).filter(p.LABELLED.contains(p.DATE))
    customer_days = with_daily_history(
        loans.groupBy(p.CUSTOMER, p.DATE).count(), p.CUSTOMER, p.DATE
    )
    # History lengths are whole days bounded by the date range, so the built-in percentile buffers few distinct values.
    daily_stats = customer_days.groupBy(p.DATE).agg(
        expr("sum(count) AS records"),
        expr("count(*) AS unique_customers"),
        expr("sum(if(history_days = 0, count, 0)) / sum(count) AS new_share"),
        expr("sum(history_days * count) / sum(count) AS history_days_mean"),
        expr("percentile(history_days, 0.5, count) AS history_days_median"),
    )
    daily_stats = daily_stats.select(
        p.DATE, _days_since_start(), *daily_stats.columns[1:]
    )
    trends = {"new_share_trend": "new_share", "history_trend": "history_days_mean"}
    for trend_column, metric_column in trends.items():
        daily_stats = with_series_spearman(
            daily_stats, "days_since_start", metric_column, trend_column
        )

    output = Output(spark, output_dir)
    table = output.table("observation_window", daily_stats)
    summary = table.agg(
        F.min(p.DATE).alias("start_date"),
        F.max(p.DATE).alias("end_date"),
        F.sum("records").alias("records"),
        *[F.max(name).alias(name) for name in trends],
    )
    output.report("observation_window", **summary.first().asDict())
    return table
