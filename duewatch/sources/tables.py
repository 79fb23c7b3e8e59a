"""I/O for row-level tables stored as Parquet or as CSV with a header."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from duewatch.errors import InputRefused

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise if a required column is missing or duplicated."""
    column_counts, required = Counter(df.columns), list(required)
    if missing := [name for name in required if not column_counts[name]]:
        raise InputRefused(f"Missing required columns: {', '.join(missing)}")
    if duplicates := [name for name in required if column_counts[name] > 1]:
        raise InputRefused(f"Repeated columns: {', '.join(duplicates)}")
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Load a Parquet table from ``data_dir`` and validate that it has the required columns."""
    return require_columns(spark.read.parquet(table_path(data_dir, name)), required)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns, preserving the names in the header.

    Spark would otherwise rename duplicate columns, hiding them from :func:`require_columns`.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    header = reader.csv(path, header=False).first()
    if header is None:
        raise InputRefused(f"{path} has no header line")
    column_names = [name or f"unnamed_{index}" for index, name in enumerate(header)]
    df = reader.csv(path, header=True)
    if df.columns == column_names:
        return reader.csv(path, schema=df.schema, header=True, enforceSchema=False)
    return df.toDF(*column_names)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a DataFrame as a directory of CSV files with headers."""
    df.write.mode(mode).options(**CSV_OPTIONS, timeZone="UTC").csv(path, header=True)
