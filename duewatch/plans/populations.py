"""Build and validate loan populations, folds and samples."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, expr, lit, when

from duewatch import portfolio as p
from duewatch.errors import GateFailed
from duewatch.functions.dates import month_label
from duewatch.functions.values import number
from duewatch.operators import splits
from duewatch.operators.history import summarise_population_overlap
from duewatch.operators.metrics import grouped_metrics
from duewatch.operators.small import collect_bounded, table_from_rows
from duewatch.operators.splits import Split, tag_periods
from duewatch.plans.inputs import model_ready, load_valid_loans
from duewatch.sources.policy import load_retraining_policy
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize, removes_stages
from duewatch.sources.tables import load, require_columns

FROZEN_POPULATIONS = (
    p.DEVELOPMENT.renamed("development_reference"),
    p.HOLDOUT.renamed("final_holdout"),
)


def borrower_group() -> Column:
    is_repeat = col(p.IS_REPEAT)
    return (
        when(is_repeat == 1, "returning")
        .when(is_repeat.isNull(), "unknown")
        .otherwise("first_time")
    )


def write_representation(output: Output, loans: DataFrame) -> DataFrame:
    tagged = require_columns(loans, (p.DATE, p.TARGET, p.IS_REPEAT)).select(
        p.TARGET,
        borrower_group().alias("borrower_group"),
        explode(array(lit("all"), month_label(p.DATE))).alias("period"),
    )
    metrics = {"delinquency_rate": lambda outcome, _: avg(outcome)}
    group_stats = grouped_metrics(
        tagged, ["period"], "borrower_group", col(p.TARGET), lit(None), metrics
    )
    returning_rate, first_time_rate = (
        F.max(when(col("borrower_group") == name, col("delinquency_rate"))).over(
            Window.partitionBy("period")
        )
        for name in ("returning", "first_time")
    )
    table = output.table(
        "representation",
        group_stats.withColumn("rate_difference", returning_rate - first_time_rate),
    )
    output.report(
        "representation",
        grouped_by=p.IS_REPEAT,
        overall=table.filter("period = 'all'").drop("period"),
    )
    return table


@removes_stages
def representation_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare first-time and returning borrowers by loan share and delinquency rate, overall and per month."""
    return write_representation(
        Output(spark, output_dir), load(spark, data_dir, "loan_features")
    )


def grouping_usability(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = p.without(p.SOURCE_COLUMNS, p.CUSTOMER),
) -> DataFrame:
    """Profile source column cardinality. Group comparisons need at least two distinct non-null values."""
    # Adding 0.0 normalises -0.0 to 0.0.
    casts = [
        (number(name) + 0.0 if name in p.MEASURES else col(name)).cast("string")
        for name in columns
    ]
    string_df = (
        load(spark, data_dir, "loans_raw", columns).select(*casts).toDF(*columns)
    )
    unpivoted = string_df.unpivot([], None, "column_name", "value")
    non_null_count = when(col("value").isNotNull(), col("count"))
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            count("value").alias("distinct_values"),
            F.min(non_null_count).alias("smallest_group_rows"),
            (F.max(non_null_count) / F.sum(non_null_count)).alias(
                "largest_group_share"
            ),
            (count("value") > 1).alias("usable"),
        )
    )


@removes_stages
def split_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Validate the three chronological populations and report their customer overlap with development.

    The holdout must span its configured date range and all late-period loans must be labelled as repaid.
    If ``enforce`` is true, a failed check raises ``GateFailed``.
    """
    loans = tag_periods(
        load_valid_loans(spark, data_dir),
        p.DATE,
        (p.DEVELOPMENT, p.HOLDOUT, p.LATE),
        "population",
    )
    population = col("population")
    spans_holdout = (col("start_date") == p.HOLDOUT.start) & (
        col("end_date") == p.HOLDOUT.end
    )
    check_passed = (
        when(population == p.HOLDOUT.name, spans_holdout)
        .when(population == p.LATE.name, col("delinquent_rows") == 0)
        .otherwise(True)
    )
    summary = summarise_population_overlap(
        loans, "population", p.DEVELOPMENT.name, p.CUSTOMER, p.DATE, p.TARGET
    )
    output = Output(spark, output_dir)
    table = output.table(
        "split_summary", summary.withColumn("check_passed", check_passed)
    )
    success = table.filter("NOT check_passed").isEmpty()
    output.report("split_summary", success=success, populations=table)
    if enforce and not success:
        raise GateFailed("split_validation", table)
    return table


def describe_periods(
    loans: DataFrame, period_specs: list[tuple], labels: str
) -> DataFrame:
    """Return one summary row per ``(*labels, period)`` tuple, including empty periods.

    Loans are pre-aggregated by day, so only daily totals are duplicated across overlapping periods.
    """
    daily_totals = loans.groupBy(p.DATE).agg(
        count("*").alias("rows"),
        F.sum(p.TARGET).alias("positives"),
        F.sum(p.IS_REPEAT if p.IS_REPEAT in loans.columns else lit(None)).alias(
            "repeats"
        ),
    )
    period_totals = (
        splits.explode_periods(
            daily_totals, p.DATE, [spec[-1] for spec in period_specs]
        )
        .groupBy("part")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("positives").alias("delinquent_rows"),
            F.min(p.DATE).alias("start_date"),
            F.max(p.DATE).alias("end_date"),
            (F.sum("positives") / F.sum("rows")).alias("delinquency_rate"),
            (F.sum("repeats") / F.sum("rows")).alias("repeat_share"),
        )
    )
    rows = [(index, *spec[:-1]) for index, spec in enumerate(period_specs)]
    period_labels = table_from_rows(loans.sparkSession, rows, f"part int, {labels}")
    return (
        period_labels.join(period_totals, "part", "left")
        .drop("part")
        .fillna(0, ["row_count", "delinquent_rows"])
    )


def fold_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every fold used by the studies, to check in advance that each split contains both classes."""
    period_specs = [
        ("calendar", fold.name, "evaluate", fold) for fold in p.CALENDAR_FOLDS
    ]
    for fold in p.DEVELOPMENT_FOLDS:
        schemes = {
            "expanding": Split.expanding(fold),
            "calibrated": Split.calibrated(fold, p.CALIBRATION_DAYS),
        }
        period_specs += [
            (scheme, fold.name, role.name, role)
            for scheme, split in schemes.items()
            for role in split.roles
        ]
    loans = model_ready(spark, data_dir, [p.IS_REPEAT])
    plan = describe_periods(
        loans, period_specs, "scheme string, fold string, role string"
    )
    return plan.withColumn(
        "has_both_classes", expr("delinquent_rows > 0 AND delinquent_rows < row_count")
    )


@removes_stages
def monitoring_populations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Publish snapshots of the reference and comparison populations, unless any loan falls outside both."""
    loans = model_ready(spark, data_dir).select(p.DATE, *p.SCORING_FEATURES, p.TARGET)
    period_specs = [
        (period.name, period)
        for period in (*FROZEN_POPULATIONS, p.LATE.renamed("outside"))
    ]
    period_stats = describe_periods(loans, period_specs, "population string").drop(
        "delinquency_rate", "repeat_share"
    )
    rows = collect_bounded(period_stats)
    should_publish = not any(
        row.row_count for row in rows if row.population == "outside"
    )
    summary = table_from_rows(spark, rows, period_stats.schema).withColumn(
        "published", lit(should_publish)
    )

    output = Output(spark, output_dir)
    output.report(
        "monitoring_populations", published=should_publish, populations=summary
    )
    if should_publish:
        output.tables(
            **{
                period.name: loans.filter(period.contains(p.DATE))
                for period in FROZEN_POPULATIONS
            }
        )
    elif enforce:
        raise GateFailed("monitoring_populations", summary)
    return summary


def build_retraining_rows(
    base: DataFrame,
    new: DataFrame,
    validation_fraction: float,
    features: tuple[str, ...] = (),
) -> DataFrame:
    """Combine development loans and deduplicated labelled new loans, adding ``origin``, ``record_id`` and ``role``."""

    def select_record_columns(loans: DataFrame, id_column: str) -> DataFrame:
        columns = (id_column, p.DATE, p.TARGET, *features)
        return (
            require_columns(loans, columns)
            .select(*columns)
            .withColumnRenamed(id_column, "record_id")
        )

    historical_loans = select_record_columns(base, p.ROW_ID).filter(
        p.DEVELOPMENT.contains(p.DATE)
    )
    new_loans = materialize(
        select_record_columns(new, p.LOAN_ID)
        .filter(col(p.TARGET).isNotNull())
        .distinct()
    )
    return splits.assign_retraining_roles(
        historical_loans,
        new_loans,
        p.DATE,
        "record_id",
        validation_fraction,
        p.CALIBRATION_DAYS,
    )


def retraining_split(
    spark: SparkSession, data_dir: str, policy_path: str | None = None
) -> DataFrame:
    """Assign historical and new loans to the training, calibration and validation sets for retraining."""
    fraction = load_retraining_policy(spark, policy_path).validation_fraction
    assignments = build_retraining_rows(
        load(spark, data_dir, "loan_features"),
        load(spark, data_dir, "new_loans"),
        fraction,
    )
    return assignments.select("origin", "record_id", p.DATE, p.TARGET, "role")


def seeded_sample(
    spark: SparkSession, data_dir: str, size: int = 2_000, seed: int = p.SEED
) -> DataFrame:
    """Return a random sample of exactly ``size`` loans, deterministic for a given ``seed``."""
    loans = model_ready(spark, data_dir, [p.ROW_ID]).select(p.ROW_ID, p.DATE, p.TARGET)
    return splits.seeded_sample(loans, p.ROW_ID, size, seed)
