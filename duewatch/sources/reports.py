"""Job output storage: Parquet tables and nested JSON reports in a single directory."""

import dataclasses
import json
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from duewatch.concurrency import run_concurrently
from duewatch.operators.small import collect_records
from duewatch.sources.storage import (
    read_text,
    new_scratch_path,
    write_parquet,
    write_text,
)


def _json_default(value: Any) -> Any:
    if isinstance(value, DataFrame):
        return collect_records(value)
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if dataclasses.is_dataclass(value):
        return dataclasses.asdict(value)
    raise TypeError(f"{type(value).__name__} has no JSON form")


def write_report(spark: SparkSession, path: str, content: dict) -> None:
    """Write a JSON report. Summary DataFrames in ``content`` are collected into lists of objects."""
    write_text(spark, path, json.dumps(content, indent=2, default=_json_default) + "\n")


def read_report(spark: SparkSession, path: str) -> dict:
    return json.loads(read_text(spark, path))


class Output:
    """A job's output directory. Rerunning with the same directory overwrites its tables and reports."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        return write_parquet(df, self.path(name))

    def tables(self, **dfs: DataFrame) -> list[DataFrame]:
        """Write multiple independent tables concurrently."""
        return run_concurrently(
            self.spark, *[partial(self.table, *entry) for entry in dfs.items()]
        )

    def report(self, name: str, /, **content: Any) -> None:
        write_report(self.spark, self.path(f"{name}.json"), content)
