"""Helpers for small tables that scale with the number of features, folds or models rather than loans."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql.functions import create_map, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duewatch.errors import SizeLimitError

MAX_SUMMARY_ROWS = 100_000


def collect_bounded(df: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect all rows to the driver, raising ``SizeLimitError`` if there are more than ``limit``."""
    # Without the shuffle, ``take`` would scan increasingly large batches of partitions in sequential jobs.
    rows = (df if df.isLocal() else df.repartition(1)).take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(
            f"Expected a summary of at most {limit} rows with columns {df.columns}"
        )
    return rows


def collect_records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in collect_bounded(df)]


def table_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow embeds the data in the plan and launches no tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table_from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Like :func:`table_from_rows`, for mappings. Keys not in the schema are ignored and missing keys become null."""
    struct = StructType.fromDDL(schema)
    return table_from_rows(
        spark,
        [[record.get(name) for name in struct.names] for record in records],
        struct,
    )


def global_window() -> WindowSpec:
    """Return an unpartitioned window for summary tables. It runs in one task, so never use it on row-level data."""
    return Window.partitionBy()


def unpivot_items(
    df: DataFrame, items: Mapping[str, Column], value_col: str, data_type: str
) -> DataFrame:
    """Unpivot aggregates, or the columns of a single-row DataFrame, into ``(item, <value_col>)`` rows."""
    entries = [
        expr
        for name, item in items.items()
        for expr in (lit(name), item.cast(data_type))
    ]
    return df.select(explode(create_map(*entries)).alias("item", value_col))
