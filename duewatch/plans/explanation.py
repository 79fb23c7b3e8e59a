"""Feature attribution, sensitivity and counterfactual jobs for the deployed model. None of them use sampling.

Pass ``package_path`` to explain a newly saved package instead. The base value and SHAP values sum to the raw score
for a random forest, and to its log-odds for boosted trees.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, desc, expr, get, lit, when

from duewatch import portfolio as p
from duewatch.errors import InputRefused
from duewatch.functions.labels import display_name, item_at
from duewatch.functions.matrices import posexplode_udf_result
from duewatch.functions.probability import sigmoid
from duewatch.functions.values import filled
from duewatch.models import permutation, shapley, what_if
from duewatch.models.package import ModelPackage
from duewatch.operators.distribution import quantiles
from duewatch.operators.joins import repartition_if_small
from duewatch.operators.segments import select_example_cases
from duewatch.operators.small import collect_bounded, table_from_rows
from duewatch.operators.splits import tag_periods
from duewatch.operators.summaries import row_number_within
from duewatch.plans.evaluation import CASE_PERCENTILES
from duewatch.plans.inputs import load_deployed_package, training_rows
from duewatch.plans.selection import SHUFFLES
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize, removes_stages

NUM_REASONS = 5
PERTURBATION_IQR_FRACTION = 0.1
# Training quantiles used as counterfactual candidates: 41 for a single feature, and 7 per feature for a pair.
SINGLE_FEATURE_GRID = tuple(
    Fraction("0.01") + Fraction("0.0245") * step for step in range(41)
)
FEATURE_PAIR_GRID = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95)
PAIR_DISTANCE_TOLERANCE = 1e-9


def _filter_holdout(rows: DataFrame) -> DataFrame:
    return rows.filter(p.HOLDOUT.contains("day"))


def _compute_contributions(
    package: ModelPackage, loans: DataFrame, keep_columns: list[str]
) -> DataFrame:
    return shapley.contributions(
        repartition_if_small(loans),
        package.trees,
        package.inputs(),
        package.features,
        keep_columns,
    )


def shap_values(
    spark: SparkSession, data_dir: str, package_path: str | None = None
) -> DataFrame:
    """Decompose each holdout loan's raw score into the base value and an exact SHAP value per feature."""
    package = load_deployed_package(spark, data_dir, package_path)
    contributions = _compute_contributions(
        package, _filter_holdout(training_rows(spark, data_dir)), ["row_id"]
    ).drop("feature_index")
    return (
        contributions.withColumn("raw_score", sigmoid(col("raw_score")))
        if package.sums_log_odds
        else contributions
    )


@removes_stages
def shap_global_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_path: str | None = None,
) -> DataFrame:
    """Rank features by mean absolute SHAP value, separately for the development and holdout periods."""
    loans = tag_periods(
        training_rows(spark, data_dir), "day", (p.DEVELOPMENT, p.HOLDOUT)
    )
    package = load_deployed_package(spark, data_dir, package_path)
    means = shapley.mean_contributions(
        _compute_contributions(package, loans, ["period"]), ["period"]
    )
    ranked = means.withColumn(
        "importance_rank",
        row_number_within(["period"], desc("mean_abs_shap"), asc("feature_index")),
    )
    return Output(spark, output_dir).table(
        "shap_importance", ranked.drop("feature_index")
    )


def _select_top_reasons(
    package: ModelPackage, scored: DataFrame, keep_columns: list[str], count: int
) -> DataFrame:
    """Return each loan's top ``count`` features by absolute SHAP value, ranked within the row to avoid a shuffle."""
    explained = scored.select(
        *keep_columns,
        "raw_score",
        "score",
        package.inputs().alias("inputs"),
        shapley.explanation(package.trees, package.inputs())["contributions"].alias(
            "contributions"
        ),
    )
    sorted_contributions = expr(
        "sort_array(transform(contributions, (shap, index) -> struct(-abs(shap), index, shap)))"
    )
    shap = col("reason.shap")
    return explained.select(
        "*",
        posexplode_udf_result(
            F.slice(sorted_contributions, 1, count), "position", "reason"
        ),
    ).select(
        *keep_columns,
        (col("position") + 1).alias("importance_rank"),
        item_at(package.features, "reason.index").alias("feature"),
        get("inputs", col("reason.index")).alias("feature_value"),
        shap.alias("shap_value"),
        when(shap > 0, "increases")
        .when(shap < 0, "decreases")
        .otherwise("neutral")
        .alias("direction"),
        lit(package.trees.leaves.base_value).alias("base_value"),
        "raw_score",
        col("score").alias("calibrated_score"),
    )


def explain_flagged_loans(
    package: ModelPackage, scored: DataFrame, keep_columns: list[str]
) -> DataFrame:
    """Return the top reason codes for loans at or above the operating threshold. ``scored`` should be materialized."""
    return _select_top_reasons(
        package,
        repartition_if_small(scored.filter(col("score") >= p.OPERATING_THRESHOLD)),
        keep_columns,
        NUM_REASONS,
    )


@removes_stages
def reason_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_path: str | None = None,
) -> DataFrame:
    """Return the top five features by absolute SHAP value for each flagged holdout loan."""
    package = load_deployed_package(spark, data_dir, package_path)
    scored = materialize(package.score(_filter_holdout(training_rows(spark, data_dir))))
    return Output(spark, output_dir).table(
        "reason_codes", explain_flagged_loans(package, scored, ["row_id"])
    )


@removes_stages
def case_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_path: str | None = None,
) -> DataFrame:
    """Return all SHAP values, with feature display names, for low-, typical- and high-risk cases and two borderline cases."""
    package = load_deployed_package(spark, data_dir, package_path)
    scored = materialize(
        package.score(tag_periods(training_rows(spark, data_dir), "day", [p.HOLDOUT]))
    )
    cases = select_example_cases(
        scored, "row_id", ["period"], CASE_PERCENTILES, p.OPERATING_THRESHOLD
    )
    reasons = _select_top_reasons(
        package, cases, ["case_name", "row_id"], len(package.features)
    )
    explanations = reasons.withColumn(
        "feature_title", display_name("feature", p.FEATURE_TITLES)
    )
    return Output(spark, output_dir).table("case_explanations", explanations)


def permutation_importance(
    spark: SparkSession, data_dir: str, package_path: str | None = None
) -> DataFrame:
    """Permute each feature across the holdout and measure the drop in the deployed model's ROC AUC."""
    package = load_deployed_package(spark, data_dir, package_path)
    pairs = permutation.pair_with_donors(
        _filter_holdout(training_rows(spark, data_dir)),
        package.features,
        SHUFFLES,
        p.SEED,
    )
    auc_losses = permutation.auc_losses(
        permutation.shuffled_scores(pairs, package.trees, package.fill_values)
    )
    return auc_losses.select(
        item_at(package.features, "feature_index").alias("feature"),
        "baseline.row_count",
        col("baseline.roc_auc").alias("baseline_roc_auc"),
        "importance_mean",
        "importance_std",
    )


def _describe_changes(changes: DataFrame) -> DataFrame:
    changes = materialize(changes).withColumn("size", F.abs("change"))
    stats = changes.groupBy("move").agg(
        F.count("*").alias("row_count"),
        avg("change").alias("mean_change"),
        F.max("size").alias("max_abs_change"),
        *[
            avg((col("size") >= points / 100).cast("double")).alias(
                f"share_ge_{points}pp"
            )
            for points in (5, 10)
        ],
    )
    percentiles = (
        quantiles(changes, ["change", "size"], {"median": 0.5, "p95": 0.95}, ["move"])
        .groupBy("move")
        .agg(
            expr("max(median) FILTER (WHERE feature = 'change') AS median_change"),
            expr("max(median) FILTER (WHERE feature = 'size') AS median_abs_change"),
            expr("max(p95) FILTER (WHERE feature = 'size') AS p95_abs_change"),
        )
    )
    return stats.join(percentiles, "move").select(
        *stats.columns[:3], *percentiles.columns[1:], *stats.columns[3:]
    )


@removes_stages
def perturbation_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_path: str | None = None,
) -> DataFrame:
    """Perturb each influential feature by 10% of its IQR to measure score sensitivity to small input errors."""
    package = load_deployed_package(spark, data_dir, package_path)
    loans = training_rows(spark, data_dir)
    training = loans.filter(p.TRAINING.contains("day")).withColumns(
        filled(package.fill_values)
    )
    feature_ranges = collect_bounded(
        quantiles(
            training,
            p.INFLUENTIAL_FEATURES,
            {"low": 0, "q1": 0.25, "q3": 0.75, "high": 1},
        )
    )
    if not feature_ranges:
        raise InputRefused(
            "The size of a nudge is learned from the training period, which has no loans"
        )
    perturbations = {
        (row.feature, direction): what_if.Perturbation(
            row.feature,
            sign * PERTURBATION_IQR_FRACTION * (row.q3 - row.q1),
            row.low,
            row.high,
        )
        for row in feature_ranges
        for direction, sign in (("increase", 1), ("decrease", -1))
    }
    lookup_rows = [
        (index, *key, perturbation.delta)
        for index, (key, perturbation) in enumerate(perturbations.items())
    ]
    table = (
        table_from_rows(
            spark,
            lookup_rows,
            "move int, feature string, direction string, delta double",
        )
        .join(
            _describe_changes(
                what_if.score_changes(
                    _filter_holdout(loans), package, list(perturbations.values())
                )
            ),
            "move",
            "left",
        )
        .fillna(0, ["row_count"])
    )
    return Output(spark, output_dir).table(
        "perturbation_sensitivity", table.drop("move")
    )


def median_sensitivity(
    spark: SparkSession, data_dir: str, package_path: str | None = None
) -> DataFrame:
    """Compute each holdout loan's score change when one feature at a time is replaced with its training median."""
    holdout = _filter_holdout(training_rows(spark, data_dir))
    return what_if.fill_value_effects(
        holdout, load_deployed_package(spark, data_dir, package_path), "row_id"
    )


def _search_single_feature_changes(
    spark: SparkSession, data_dir: str, package_path: str | None
) -> tuple[what_if.CounterfactualSearch, DataFrame]:
    """Return the search object and the holdout loans with their nearest single-feature counterfactual in ``best``."""
    package = load_deployed_package(spark, data_dir, package_path)
    loans = training_rows(spark, data_dir)
    training = loans.filter(p.TRAINING.contains("day"))
    search = what_if.CounterfactualSearch(
        package,
        training,
        p.OPERATING_THRESHOLD,
        (*SINGLE_FEATURE_GRID, *FEATURE_PAIR_GRID),
    )
    best = search.nearest(package.features, SINGLE_FEATURE_GRID, at_once=1)
    return search, repartition_if_small(_filter_holdout(loans)).withColumn("best", best)


def _select_counterfactuals(
    search_results: DataFrame, **change_columns: Column
) -> DataFrame:
    details = {
        **change_columns,
        "new_score": col("best.new_score"),
        "distance": col("best.distance"),
    }
    detail_columns = [
        when(col("best.found"), value).alias(name) for name, value in details.items()
    ]
    return search_results.select(
        "row_id", "best.original_score", "best.found", *detail_columns
    )


@removes_stages
def counterfactual_single(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_path: str | None = None,
) -> DataFrame:
    """Find the smallest single-feature change that flips each holdout loan's predicted class."""
    search, loans = _search_single_feature_changes(spark, data_dir, package_path)
    feature_index = col("best.changed")[0]
    table = _select_counterfactuals(
        loans,
        feature=item_at(search.package.features, feature_index),
        from_value=get(search.package.inputs(), feature_index),
        to_value=col("best.values")[0],
    )
    return Output(spark, output_dir).table("counterfactual_single", table)


@removes_stages
def counterfactual_pair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_path: str | None = None,
) -> DataFrame:
    """Find the nearest counterfactual over two influential features for loans with no single-feature counterfactual."""
    search, loans = _search_single_feature_changes(spark, data_dir, package_path)
    best = search.nearest(
        p.INFLUENTIAL_FEATURES,
        FEATURE_PAIR_GRID,
        at_once=2,
        tolerance=PAIR_DISTANCE_TOLERANCE,
    )
    change_columns = {}
    for index in range(2):
        change_columns[f"feature_{index + 1}"] = item_at(
            search.package.features, col("best.changed")[index]
        )
        change_columns[f"to_value_{index + 1}"] = col("best.values")[index]
    unresolved_loans = materialize(
        loans.select("row_id", *search.package.features, "best.found")
    ).filter("NOT found")
    table = _select_counterfactuals(
        unresolved_loans.withColumn("best", best), **change_columns
    )
    return Output(spark, output_dir).table("counterfactual_pair", table)
