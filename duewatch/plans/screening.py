"""Feature screening for predictive power, redundancy and stability over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    stddev_samp,
    when,
)

from duewatch import portfolio as p
from duewatch.errors import InputRefused
from duewatch.functions.labels import concat_names
from duewatch.functions.values import null_as_false
from duewatch.operators import approximate, screening
from duewatch.operators.information import (
    continuous_mutual_information,
    discrete_mutual_information,
)
from duewatch.operators.small import collect_bounded, global_window
from duewatch.operators.splits import find_cutoff_date, tag_periods
from duewatch.operators.summaries import (
    fold_statistics,
    rank_within,
    pivot_to_matrix,
    top_k,
    union_by_name,
)
from duewatch.plans.inputs import model_ready
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize, removes_stages

NEAR_DETERMINISTIC_THRESHOLD = 0.95
REDUNDANCY_THRESHOLD = 0.90
SCREENED_FRACTION = 0.8


def collect_feature_names(table: DataFrame, condition: str) -> list[str]:
    """Collect the sorted feature names from the rows of a per-feature table that match ``condition``."""
    return sorted(
        row.feature
        for row in collect_bounded(table.filter(condition).select("feature"))
    )


def _load_calendar_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_periods(
        model_ready(spark, data_dir, p.PREDICTORS), p.DATE, p.CALENDAR_FOLDS, "fold"
    )


def _load_loans_through_cutoff(
    spark: SparkSession, data_dir: str, fraction: float
) -> DataFrame:
    """Load loans on or before the date that covers ``fraction`` of all loans, adding that date as ``cutoff_date``."""
    loans = model_ready(spark, data_dir, p.PREDICTORS)
    cutoff = lit(find_cutoff_date(loans, p.DATE, fraction)).cast("date")
    return loans.filter(col(p.DATE) <= cutoff).withColumn("cutoff_date", cutoff)


@removes_stages
def leakage_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: tuple[str, ...] = p.SCORING_FEATURES,
) -> DataFrame:
    """Flag near-perfect target correlations, duplicate features and names that suggest a protected attribute."""
    if forbidden_features := sorted(
        {p.CUSTOMER, p.LABEL, p.DATE, p.TARGET}.intersection(features)
    ):
        raise InputRefused(
            f"Not allowed as predictors: {', '.join(forbidden_features)}"
        )
    loans = model_ready(spark, data_dir, features)
    if forbidden_columns := sorted({p.CUSTOMER, p.LABEL}.intersection(loans.columns)):
        raise InputRefused(
            f"A model-ready table must not hold: {', '.join(forbidden_columns)}"
        )

    profile = screening.profile_features(
        screening.count_outcomes_by_value(loans, features, p.TARGET)
    )
    duplicates = (
        screening.flag_identical_pairs(loans, features)
        .filter("identical")
        .selectExpr(
            "stack(2, feature_1, feature_2, feature_2, feature_1) AS (feature, other)"
        )
        .groupBy("feature")
        .agg(concat_names(col("other"), sorted(features), ";").alias("duplicate_of"))
    )
    review = profile.join(duplicates, "feature", "left").select(
        "feature",
        "missing_count",
        "missing_rate",
        "distinct_values",
        "pearson",
        null_as_false(F.abs("pearson") >= NEAR_DETERMINISTIC_THRESHOLD).alias(
            "near_deterministic"
        ),
        coalesce("duplicate_of", lit("")).alias("duplicate_of"),
        array_join(
            screening.find_protected_terms("feature", p.PROTECTED_TERMS), ";"
        ).alias("name_hits"),
    )
    is_flagged = "near_deterministic OR duplicate_of != '' OR name_hits != ''"
    status = when(
        bool_or(expr(is_flagged)).over(global_window()), "review_required"
    ).otherwise("pass")

    output = Output(spark, output_dir)
    table = output.table("leakage_review", review.withColumn("status", status))
    flagged = collect_feature_names(table, is_flagged)
    dtypes = dict(loans.select(*features).dtypes)
    output.report(
        "leakage_review",
        status="review_required" if flagged else "pass",
        features=dtypes,
        flagged=flagged,
    )
    return table


@removes_stages
def filter_screening(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = SCREENED_FRACTION,
) -> DataFrame:
    """Profile each predictor and correlate it with delinquency, holding out the most recent loans."""
    by = ["cutoff_date"]
    counts = screening.count_outcomes_by_value(
        _load_loans_through_cutoff(spark, data_dir, fraction),
        p.PREDICTORS,
        p.TARGET,
        by,
    )
    rank_correlations = screening.profile_feature_ranks(counts, by).select(
        "feature", "spearman"
    )
    output = Output(spark, output_dir)
    table = output.table(
        "filter_screening",
        screening.profile_features(counts, by).join(rank_correlations, "feature"),
    )
    output.report(
        "filter_screening",
        fraction=fraction,
        constant=collect_feature_names(table, "is_constant"),
        near_constant=collect_feature_names(table, "is_near_constant"),
        strongest=top_k(table, 10, F.abs("spearman").desc(), asc("feature")).select(
            "feature", "pearson", "spearman"
        ),
    )
    return table


@removes_stages
def feature_redundancy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = SCREENED_FRACTION,
) -> DataFrame:
    """Find redundant predictors using pairwise Spearman correlation on loans through the cutoff date."""
    loans = _load_loans_through_cutoff(spark, data_dir, fraction)
    pair_keys = ["feature_1", "feature_2"]
    pairs = (
        screening.flag_identical_pairs(loans, p.PREDICTORS)
        .join(
            screening.spearman_pairs(loans, p.PREDICTORS, p.ROW_ID), pair_keys, "left"
        )
        .fillna(0, ["pair_rows"])
        .select(
            *pair_keys,
            "pair_rows",
            "spearman",
            null_as_false(F.abs("spearman") >= REDUNDANCY_THRESHOLD).alias("redundant"),
            "identical",
        )
    )
    output = Output(spark, output_dir)
    table = output.table("feature_pairs", pairs)
    output.table(
        "redundant_pairs",
        table.filter("redundant").orderBy(F.abs("spearman").desc(), *pair_keys),
    )
    return table


def _compute_counts_and_fills(
    loans: DataFrame, features: tuple[str, ...], by: list[str]
) -> tuple[DataFrame, DataFrame]:
    counts = screening.count_outcomes_by_value(loans, features, p.TARGET, by)
    return counts, materialize(screening.profile_feature_ranks(counts, by))


def mutual_info_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information between each discrete predictor and delinquency, per calendar fold."""
    counts, fill_values = _compute_counts_and_fills(
        _load_calendar_folds(spark, data_dir), p.DISCRETE_PREDICTORS, ["fold"]
    )
    return discrete_mutual_information(counts, fill_values, ["fold"])


def mutual_info_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mutual information between each continuous predictor and delinquency, per calendar fold."""
    loans = _load_calendar_folds(spark, data_dir)
    _, fill_values = _compute_counts_and_fills(loans, p.CONTINUOUS_PREDICTORS, ["fold"])
    return continuous_mutual_information(
        loans,
        p.CONTINUOUS_PREDICTORS,
        p.TARGET,
        p.ROW_ID,
        fill_values,
        ["fold"],
        p.SEED,
    )


def _rank_predictors(loans: DataFrame, by: list[str]) -> DataFrame:
    """Rank predictors per group by absolute Spearman correlation and mutual information, and report missing rates."""
    join_keys = [*by, "feature"]
    counts, feature_stats = _compute_counts_and_fills(loans, p.PREDICTORS, by)
    mi_estimates = [
        discrete_mutual_information(
            counts.filter(col("feature").isin(*p.DISCRETE_PREDICTORS)),
            feature_stats,
            by,
        ),
        continuous_mutual_information(
            loans,
            p.CONTINUOUS_PREDICTORS,
            p.TARGET,
            p.ROW_ID,
            feature_stats,
            by,
            p.SEED,
        ),
    ]
    metrics = (
        union_by_name(mi_estimates)
        .join(feature_stats, join_keys)
        .selectExpr(
            *join_keys,
            "row_count",
            "missing_rate",
            "abs(spearman) AS abs_spearman",
            "mutual_information AS mi",
        )
    )
    return metrics.withColumns(
        {
            "spearman_rank": rank_within("abs_spearman", by),
            "mi_rank": rank_within("mi", by),
        }
    )


def information_ranking(
    spark: SparkSession, data_dir: str, fraction: float = SCREENED_FRACTION
) -> DataFrame:
    """Rank predictors by mutual information and Spearman correlation on all loans through the cutoff date."""
    return _rank_predictors(
        _load_loans_through_cutoff(spark, data_dir, fraction), ["cutoff_date"]
    )


@removes_stages
def fold_filter_stability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank predictors within each calendar fold and summarize rank stability across folds."""
    output = Output(spark, output_dir)
    fold_ranks = output.table(
        "fold_filters",
        _rank_predictors(_load_calendar_folds(spark, data_dir), ["fold"]),
    )
    summary = fold_ranks.groupBy("feature").agg(
        count("*").cast("int").alias("folds_observed"),
        *fold_statistics("mean_missing_rate", "max_missing_rate"),
        *fold_statistics("mean_abs_spearman", "std_abs_spearman", "mean_spearman_rank"),
        *fold_statistics(
            "mean_mi", "std_mi", "min_mi", "max_mi", "mean_mi_rank", "std_mi_rank"
        ),
        (stddev_samp("mi_rank") / avg("mi_rank")).alias("mi_rank_cv"),
    )
    table = output.table("filter_stability", summary)
    output.table(
        "filter_stability_without_history",
        table.filter(~col("feature").isin(*p.HISTORY_PREDICTORS)),
    )
    fold_names = [fold.name for fold in p.CALENDAR_FOLDS]
    output.table(
        "information_matrix",
        pivot_to_matrix(fold_ranks, ["feature"], "fold", fold_names, "mi"),
    )
    return table


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's range and approximate percentiles and cardinality per calendar fold in one scan."""
    return approximate.sketch_profile(
        _load_calendar_folds(spark, data_dir),
        p.PREDICTORS,
        (1, 25, 50, 75, 99),
        ["fold"],
    )
