"""Scoring of loans and requests with stored model packages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc

from duewatch import portfolio as p
from duewatch.functions.values import parse_number
from duewatch.operators.joins import repartition_if_small
from duewatch.operators.metrics import CORE_METRICS, evaluate, top_row_count_sql
from duewatch.operators.ordering import with_row_numbers, materialize_if_large
from duewatch.operators.small import table_from_rows
from duewatch.operators.summaries import with_baseline_deltas
from duewatch.plans.inputs import (
    load_deployed_package,
    load_distinct_new_loans,
    is_csv_location,
)
from duewatch.sources.packages import (
    open_package,
    list_package_versions,
    select_package,
)
from duewatch.sources.reports import Output
from duewatch.sources.storage import (
    materialize,
    removes_stages,
    require_disjoint_paths,
    write_parquet,
)
from duewatch.sources.tables import load, read_csv, require_columns, table_path


def score_table(
    spark: SparkSession,
    input_path: str,
    package_path: str,
    output_path: str,
    version: str = p.DEPLOYED_VERSION,
    keep_inputs: bool = False,
) -> DataFrame:
    """Score a Parquet or CSV table with a saved package, or with one version from a table of packages.

    The output includes ``loan_id`` if present, or all input columns if ``keep_inputs`` is set.
    """
    require_disjoint_paths(spark, [input_path, package_path], [output_path])
    package = open_package(spark, package_path, version)
    if is_csv_location(spark, input_path):
        raw = require_columns(read_csv(spark, input_path), package.features)
        loans = raw.withColumns(
            {name: parse_number(col(name)) for name in package.features}
        )
    else:
        loans = spark.read.parquet(input_path)
    passthrough_columns = [
        name for name in loans.columns if keep_inputs or name == p.LOAN_ID
    ]
    return write_parquet(package.predictions(loans, passthrough_columns), output_path)


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_inputs: bool = False,
) -> DataFrame:
    """Score all new loans with the deployed model, returning raw and calibrated probabilities."""
    input_paths = (
        table_path(data_dir, name) for name in ("new_loans", "model_packages")
    )
    return score_table(
        spark,
        *input_paths,
        Output(spark, output_dir).path("scores"),
        keep_inputs=keep_inputs,
    )


@removes_stages
def request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_path: str | None = None,
) -> DataFrame:
    """Score JSON requests and return deduplicated responses, each with scores or a rejection reason."""
    requests = repartition_if_small(
        load(spark, data_dir, "score_requests", ("request_id", "body"))
    )
    package = load_deployed_package(spark, data_dir, package_path)
    output = Output(spark, output_dir)
    responses = materialize(
        package.answer_requests(requests, "body", ["request_id"]).distinct()
    )
    output.tables(
        scored_requests=responses.filter("status = 'scored'"),
        refused_requests=responses.filter("status != 'scored'").select(
            "request_id", "status"
        ),
    )
    return responses


def risk_priority_list(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.2,
    package_path: str | None = None,
) -> DataFrame:
    """Rank each week's new loans by risk and return the top ``fraction`` for follow-up."""
    loans = load(spark, data_dir, "new_loans", (p.LOAN_ID, "batch_week"))
    package = load_deployed_package(spark, data_dir, package_path)
    score_columns = ("raw_score", "calibrated_score")
    scored = (
        package.score(loans, *score_columns)
        .select(p.LOAN_ID, "batch_week", *score_columns)
        .distinct()
    )
    sort_order = [desc("calibrated_score"), desc("raw_score"), p.LOAN_ID]
    return (
        with_row_numbers(
            materialize_if_large(scored),
            ["batch_week"],
            sort_order,
            "priority_rank",
            "batch_rows",
        )
        .filter(f"priority_rank <= {top_row_count_sql(fraction, 'batch_rows')}")
        .select(p.LOAN_ID, "batch_week", "priority_rank", "batch_rows", *score_columns)
        .withColumn("flagged", col("calibrated_score") >= p.OPERATING_THRESHOLD)
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all stored packages on the same labelled new loans, counting flag changes from the deployed model."""
    package_table = load(spark, data_dir, "model_packages")
    version_key = "artifact_version"
    versions = dict.fromkeys(
        [p.DEPLOYED_VERSION, *list_package_versions(package_table)]
    )
    packages = [select_package(package_table, version) for version in versions]
    features = sorted({name for package in packages for name in package.features})
    loans = load_distinct_new_loans(spark, data_dir, (p.TARGET, *features)).dropna(
        subset=[p.TARGET]
    )
    score_columns = [
        package.scores()["calibrated"].alias(f"score_{index}")
        for index, package in enumerate(packages)
    ]
    version_columns = [
        col(f"score_{index}").alias(version) for index, version in enumerate(versions)
    ]
    scored = (
        materialize(loans.select(col(p.TARGET).alias("outcome"), *score_columns))
        .withColumn("was_flagged", col("score_0") >= p.OPERATING_THRESHOLD)
        .unpivot(["outcome", "was_flagged"], version_columns, version_key, "score")
    )

    is_flagged = col("score") >= p.OPERATING_THRESHOLD
    was_flagged = col("was_flagged")
    flag_changes = scored.groupBy(version_key).agg(
        count_if(is_flagged & ~was_flagged).alias("newly_flagged"),
        count_if(was_flagged & ~is_flagged).alias("newly_cleared"),
    )
    feature_counts = [
        (package.artifact_version, len(package.features)) for package in packages
    ]
    metrics = evaluate(scored, [version_key]).select(
        version_key, "row_count", *CORE_METRICS
    )
    results = table_from_rows(
        spark, feature_counts, f"{version_key} string, feature_count int"
    ).join(metrics, version_key, "left")
    return (
        with_baseline_deltas(
            results,
            col(version_key) == p.DEPLOYED_VERSION,
            {f"{name}_change": name for name in CORE_METRICS},
        )
        .join(flag_changes, version_key, "left")
        .fillna(0, ["row_count", "newly_flagged", "newly_cleared"])
    )
