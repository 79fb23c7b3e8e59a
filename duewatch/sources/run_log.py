"""Experiment run log: one row per run, with parameters and metrics stored as arrays of name-value structs."""

import time
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    lit,
    map_entries,
    md5,
    nanvl,
    timestamp_millis,
    transform_keys,
)

from duewatch.functions.labels import lookup
from duewatch.operators.small import collect_bounded, table_from_rows

MAX_EXPORTED_COLUMNS = 10_000
# Maps this library's parameter and metric names to those used by experiment trackers and the export.
LOGGED_NAME_ALIASES = {"min_leaf_rows": "min_samples_leaf", "ece": "ece_10bin"}


def now_millis() -> int:
    return time.time_ns() // 1_000_000


def _get_entry_value(array_column: str, name: str) -> Column:
    position = array_position(col(f"{array_column}.name"), name)
    return get(col(f"{array_column}.val"), position.cast("int") - 1)


def param(name: str) -> Column:
    """Return a run's parameter value, or null if it is missing."""
    return _get_entry_value("params", name)


def get_metric(name: str) -> Column:
    """Return a run's metric value, or null if it is missing or NaN."""
    return nanvl(_get_entry_value("metrics", name), lit(None))


def collect_logged_names(runs_df: DataFrame) -> tuple[list[str], list[str]]:
    """Collect the sorted, distinct parameter and metric names. Each becomes a column, so the count is bounded."""
    names_by_kind = create_map(
        lit("params"), col("params.name"), lit("metrics"), col("metrics.name")
    )
    names_df = (
        runs_df.select(explode(names_by_kind))
        .select("key", explode("value").alias("name"))
        .dropna()
        .distinct()
    )
    logged_names = sorted(map(tuple, collect_bounded(names_df, MAX_EXPORTED_COLUMNS)))
    return tuple(
        [name for key, name in logged_names if key == kind]
        for kind in ("params", "metrics")
    )


def build_wide_columns(params: Sequence[str], metrics: Sequence[str]) -> list[Column]:
    """Build the wide-format columns: run metadata, UTC timestamps, ``param__<name>`` and ``metric__<name>``.

    Column names are case-insensitive in file formats, so names that collide by case get a numeric suffix.
    """
    value_columns = [(f"param__{name}", param(name)) for name in params]
    value_columns += [(f"metric__{name}", get_metric(name)) for name in metrics]
    columns = [col(name) for name in ("run_id", "experiment", "run_name", "status")]
    columns += [
        timestamp_millis(name).alias(name) for name in ("start_time", "end_time")
    ]
    seen = Counter()
    for alias, column in value_columns:
        seen[alias.lower()] += 1
        columns.append(
            column.alias(
                alias if seen[alias.lower()] == 1 else f"{alias}#{seen[alias.lower()]}"
            )
        )
    return columns


def log_runs(
    results_df: DataFrame,
    log_path: str,
    experiment: str,
    start_ms: int,
    params: Sequence[str],
    metrics: Sequence[str],
) -> None:
    """Append one finished run per result row, using the schema that the export and leaderboard expect.

    The ``params`` columns form the run name and are logged along with the row's ``settings`` map.
    """

    def build_entries(columns: Sequence[str], data_type: str) -> Column:
        structs = [
            f"struct('{LOGGED_NAME_ALIASES.get(name, name)}' AS name, {data_type}(`{name}`) AS val)"
            for name in columns
        ]
        return expr(
            f"filter(array({', '.join(structs)}), entry -> entry.val IS NOT NULL)"
        )

    run_name = concat_ws("_", *params)
    aliased_settings = transform_keys(
        "settings", lambda name, _: coalesce(lookup(name, LOGGED_NAME_ALIASES), name)
    )
    setting_entries = map_entries(aliased_settings).cast(
        "array<struct<name: string, val: string>>"
    )
    runs_df = results_df.select(
        md5(concat(lit(uuid.uuid4().hex), run_name)).alias("run_id"),
        lit(experiment).alias("experiment"),
        run_name.alias("run_name"),
        lit("FINISHED").alias("status"),
        lit(start_ms).cast("long").alias("start_time"),
        lit(now_millis()).cast("long").alias("end_time"),
        concat(build_entries(params, "string"), setting_entries).alias("params"),
        build_entries(metrics, "double").alias("metrics"),
    )
    runs_df.write.mode("append").parquet(log_path)


def log_run(
    spark: SparkSession,
    log_path: str,
    experiment: str,
    start_ms: int,
    version: str,
    params: Mapping,
    metrics: Mapping,
) -> None:
    """Append a single run for the given model package version."""
    row = (
        version,
        [(name, str(value)) for name, value in params.items()],
        *metrics.values(),
    )
    schema = ", ".join(
        [
            "version string",
            "settings map<string, string>",
            *(f"{name} double" for name in metrics),
        ]
    )
    log_runs(
        table_from_rows(spark, [row], schema),
        log_path,
        experiment,
        start_ms,
        ["version"],
        list(metrics),
    )
