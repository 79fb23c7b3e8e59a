"""Parser for JSON reports from an external drift detection tool."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, posexplode, when

from duewatch.functions.json_text import (
    as_array,
    as_number,
    as_text,
    prefix_strings,
    extract_fields,
    object_keys,
)

COLUMN_DRIFT_TYPE = "ValueDrift"
DEFAULT_THRESHOLD = 0.10


def parse_column_drift_entries(reports_df: DataFrame) -> DataFrame:
    """Flatten ``(report_id, created_at, body)`` reports into one row per well-formed column-drift entry.

    Entries are parsed independently, so one with an unexpected schema does not affect the others.
    """
    metrics = as_array(
        extract_fields(prefix_strings(col("body")), "metrics")["metrics"]
    )
    is_object = object_keys(col("body")).isNotNull()
    entries_df = (
        reports_df.select(
            "report_id",
            "created_at",
            posexplode(when(is_object, metrics)).alias("index", "entry"),
        )
        .select("*", inline(array(extract_fields(col("entry"), "config", "value"))))
        .select(
            "*",
            inline(array(extract_fields(col("config"), "type", "column", "threshold"))),
        )
        .filter(as_text(col("type")) == COLUMN_DRIFT_TYPE)
    )
    parsed_df = entries_df.select(
        "report_id",
        (col("index") + 1).alias("entry_no"),
        "created_at",
        as_text(col("column")).alias("column_name"),
        as_number(col("value")).alias("psi"),
        coalesce(as_number(col("threshold")), lit(DEFAULT_THRESHOLD)).alias(
            "threshold"
        ),
    )
    return parsed_df.dropna(subset=["column_name", "psi"]).withColumn(
        "drifted", col("psi") >= col("threshold")
    )
