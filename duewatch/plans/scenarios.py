"""Scenario analysis for late-period loans, whose recorded labels are unreliable.

The loans and their scores are real. The outcomes are randomly sampled, so they are for planning only and must not
be used to evaluate model performance.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from duewatch import portfolio as p
from duewatch.functions.probability import clip_probability, seeded_uniform
from duewatch.operators.distribution import (
    cumulative_distribution,
    mean,
    array_to_columns,
    quantile_list,
)
from duewatch.operators.scenarios import shift_log_odds, solve_log_odds_shifts
from duewatch.operators.small import table_from_rows
from duewatch.plans.inputs import load_deployed_package, load_valid_loans
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize, removes_stages

Scenario = tuple[str, float | None, float | None]
_SCENARIO_SCHEMA = (
    "struct<scenario: string, target_mean: double, log_odds_shift: double>"
)


def _prepare_late_scenarios(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[Scenario]]:
    """Return scored late-period loans, row counts per score, and (name, target mean, log-odds shift) scenarios."""
    loans = materialize(
        load_valid_loans(spark, data_dir).select(
            p.SOURCE_ROW, p.DATE, p.TARGET, *p.SCORING_FEATURES
        )
    )
    scored = load_deployed_package(spark, data_dir).score(
        loans.filter(p.LATE.contains(p.DATE)).drop(p.TARGET)
    )
    score_counts = materialize(
        scored.groupBy(clip_probability("score").alias("value")).agg(
            count("*").alias("rows")
        )
    )

    reference_periods = {
        "historical_prevalence_aligned": p.LABELLED,
        "holdout_stress_aligned": p.HOLDOUT,
    }
    rates = loans.agg(
        *[
            avg(when(period.contains(p.DATE), col(p.TARGET)))
            for period in reference_periods.values()
        ]
    ).first()
    baseline = ("model_consistent", score_counts.agg(mean()).first()[0], 0.0)
    return (
        scored,
        score_counts,
        [
            baseline,
            *zip(
                reference_periods,
                rates,
                solve_log_odds_shifts(score_counts, rates),
                strict=True,
            ),
        ],
    )


def _explode_scenarios(scenarios: list[Scenario]) -> Column:
    return inline(
        array(
            *[
                struct(*map(lit, scenario)).cast(_SCENARIO_SCHEMA)
                for scenario in scenarios
            ]
        )
    )


@removes_stages
def scenario_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize late-period risk scores, both as predicted and shifted to match historical delinquency rates."""
    _, score_counts, scenarios = _prepare_late_scenarios(spark, data_dir)
    shifted_counts = (
        score_counts.select("*", _explode_scenarios(scenarios))
        .groupBy(
            "scenario", shift_log_odds("value", col("log_odds_shift")).alias("value")
        )
        .agg(F.sum("rows").alias("rows"))
    )
    scenario_stats = (
        cumulative_distribution(shifted_counts, ["scenario"])
        .groupBy("scenario")
        .agg(
            expr("sum(rows + rows_missing) AS row_count"),
            mean().alias("mean_probability"),
            quantile_list([0.05, 0.5, 0.95]).alias("points"),
        )
        .select(
            "scenario",
            "row_count",
            "mean_probability",
            *array_to_columns("points", ["p05", "p50", "p95"])
        )
    )
    summary = (
        table_from_rows(spark, scenarios, _SCENARIO_SCHEMA)
        .join(scenario_stats, "scenario", "left")
        .fillna(0, ["row_count"])
        .select(
            "scenario",
            "row_count",
            "target_mean",
            "log_odds_shift",
            *scenario_stats.columns[2:]
        )
    )
    return Output(spark, output_dir).table("scenario_summary", summary)


@removes_stages
def scenario_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = p.SEED,
) -> DataFrame:
    """Sample a reproducible label for each late-period loan under each scenario, and mark it as synthetic."""
    scored, _, scenarios = _prepare_late_scenarios(spark, data_dir)
    probability = shift_log_odds("score", col("log_odds_shift"))
    synthetic_columns = {
        "synthetic_probability": probability,
        "synthetic_delinquent_5d": (
            seeded_uniform(seed, "scenario", p.SOURCE_ROW) < probability
        ).cast("int"),
        "is_synthetic": lit(True),
    }
    labelled = scored.select("*", _explode_scenarios(scenarios)).withColumns(
        {**synthetic_columns, "seed": lit(seed)}
    )
    output = Output(spark, output_dir)
    table = output.table("synthetic/scenario_labels", labelled)
    realised_rates = table.groupBy("scenario", "target_mean").agg(
        avg("synthetic_delinquent_5d").alias("realised_rate")
    )
    output.report(
        "synthetic/scenario_labels",
        seed=seed,
        is_synthetic=True,
        scenarios=realised_rates,
    )
    return table.select("scenario", p.SOURCE_ROW, p.DATE, *synthetic_columns)
