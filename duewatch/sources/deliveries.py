"""Line-based ingestion of delivered CSV files that preserves each row's lineage (file and position).

Spark's CSV reader does not track row positions and fails the whole read on one invalid header. This module
first converts a delivery to *lines*, ``(file_name, chunk, position, line)``, either from files or from a
table of file contents. A chunk is a size-limited split of a file, so a single large file is still processed
in parallel. Positions are consecutive within a chunk.
"""

import re
from collections.abc import Mapping
from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    expr,
    first,
    from_csv,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    split,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from duewatch.functions.dates import parse_date
from duewatch.functions.values import parse_integer, parse_number
from duewatch.operators.joins import repartition_if_small
from duewatch.operators.ordering import running_totals
from duewatch.operators.small import table_from_rows
from duewatch.sources.storage import absolute_path, is_file, materialize
from duewatch.sources.tables import CSV_OPTIONS

BYTE_ORDER_MARK = "\ufeff"
LINES_PER_CHUNK = 100_000
CSV_ENDINGS = (".csv", ".csv.gz", ".csv.bz2")
_CSV_FILES = {
    "pathGlobFilter": "*.[cC][sS][vV]{,.gz,.bz2}",
    "recursiveFileLookup": True,
}

_PARSERS = {
    "string": lambda text: text,
    "int": parse_integer,
    "double": parse_number,
    "date": parse_date,
}


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a string column as 'string', 'int', 'double' or 'date'. Invalid values become null."""
    return _PARSERS[data_type](text)


def _relative_path(spark: SparkSession, base_path: str, uri_col: str) -> Column:
    """Return each file's path relative to ``base_path``, or to its containing directory if it is a file or glob."""
    parts = absolute_path(spark, base_path).rstrip("/").split("/")
    depth = len(
        list(takewhile(lambda part: not re.search(r"[*?\[{]", part), parts))
    ) - is_file(spark, base_path)
    relative_path = regexp_replace(
        uri_col, rf"\A[^/]*(//[^/]*)?/([^/]*/){{{depth - 1}}}", ""
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name")


def read_folder(
    spark: SparkSession,
    folder: str,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Recursively read a directory's CSV files as ``(file_name, chunk, line)`` rows, in batch or streaming mode."""
    return (
        (reader or spark.read)
        .text(folder, lineSep="\n", **_CSV_FILES)
        .select(
            _relative_path(spark, folder, "_metadata.file_path"),
            col("_metadata.file_block_start").alias("chunk"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each empty CSV file in a directory. Spark lists these files but never reads them."""
    files_df = spark.read.format("binaryFile").load(folder, **_CSV_FILES)
    listed_df = table_from_rows(spark, zip(files_df.inputFiles()), "address string")
    non_empty_df = files_df.select(_relative_path(spark, folder, "_metadata.file_path"))
    return listed_df.select(_relative_path(spark, folder, "address")).subtract(
        non_empty_df
    )


def lines_of_folder(text: DataFrame) -> DataFrame:
    """Return the non-empty lines of a :func:`read_folder` batch, materialized to keep positions stable."""
    return materialize(
        text.filter(col("line") != "").withColumn(
            "position", monotonically_increasing_id()
        )
    )


def lines_of_contents(files: DataFrame) -> DataFrame:
    """Explode a table with one ``(file_name, content)`` row per file into non-empty lines."""
    line_array = split(
        regexp_replace("content", rf"\A{BYTE_ORDER_MARK}", ""), r"\r?\n|\r\z"
    )
    lines_df = files.select(
        "file_name", posexplode(array_remove(line_array, "")).alias("position", "line")
    )
    return repartition_if_small(
        lines_df.withColumn("chunk", expr(f"position DIV {LINES_PER_CHUNK}"))
    )


def index_chunks(lines_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Materialize a per-chunk index of the file's ``header_ok`` flag and the position-to-line-number offsets."""
    header_pattern = ",".join(
        f'(?:{re.escape(name)}|"{re.escape(name)}")' for name in column_types
    )
    is_header = col("line").rlike(rf"\A{header_pattern}\z")
    file_window = Window.partitionBy("file_name").orderBy("chunk")
    chunks_df = materialize(
        lines_df.groupBy("file_name", "chunk")
        .agg(
            count("*").alias("lines"),
            F.max("position").alias("last"),
            F.min("position")
            .eqNullSafe(F.min(when(is_header, col("position"))))
            .alias("headed"),
        )
        .withColumns(
            {
                "header_ok": first("headed").over(file_window),
                "line_shift": F.sum("lines").over(file_window) - 1 - col("last"),
                "data_lines": col("lines")
                - (row_number().over(file_window) == 1).cast("long"),
            }
        )
    )
    cumulative_df = running_totals(
        chunks_df, [], ["file_name", "chunk"], ["data_lines"]
    )
    row_offset = (col("data_lines_through") - col("last")).alias("row_shift")
    return materialize(
        cumulative_df.select(
            "file_name", "chunk", "header_ok", "line_shift", row_offset
        )
    )


def parse_lines(
    lines_df: DataFrame,
    column_types: Mapping[str, str],
    chunks_df: DataFrame | None = None,
) -> DataFrame:
    """Parse each data line into lineage columns, a ``status`` and the typed columns in ``column_types``.

    ``line_no`` numbers the data lines within a file; ``source_row`` numbers them across all files in name order.
    ``status`` is 'bad_header', 'bad_width' or 'ok'. Only 'ok' rows have parsed values; the others keep their
    raw text in ``line``. Pass ``chunks_df`` to reuse the result of :func:`index_chunks`.
    """
    string_schema = ", ".join(
        f"`{name}` string" for name in (*column_types, "_wrong_width")
    )
    options = {
        **CSV_OPTIONS,
        "columnNameOfCorruptRecord": "_wrong_width",
        "lineSep": "\n",
    }
    parsed_df = (
        lines_df.join(
            index_chunks(lines_df, column_types) if chunks_df is None else chunks_df,
            ["file_name", "chunk"],
        )
        .withColumn("line_no", col("position") + col("line_shift"))
        .filter(col("line_no") > 0)
        .withColumn("fields", from_csv("line", string_schema, options))
    )
    status = (
        when(~col("header_ok"), "bad_header")
        .when(col("fields._wrong_width").isNotNull(), "bad_width")
        .otherwise("ok")
    )
    validated_df = parsed_df.withColumns(
        {"status": status, "fields": when(status == "ok", col("fields"))}
    )
    return validated_df.select(
        "file_name",
        "line_no",
        (col("position") + col("row_shift")).alias("source_row"),
        "status",
        when(col("status") != "ok", col("line")).alias("line"),
        *[
            parse_field(col("fields")[name], data_type).alias(name)
            for name, data_type in column_types.items()
        ],
    )
