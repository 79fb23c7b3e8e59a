"""Load and prepare the portfolio's input tables for downstream jobs."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from duewatch import portfolio as p
from duewatch.errors import InputRefused
from duewatch.functions.dates import parse_date
from duewatch.functions.values import as_column, number
from duewatch.models.package import ModelPackage
from duewatch.operators import cleaning
from duewatch.operators.metrics import select_labelled
from duewatch.sources import deliveries
from duewatch.sources.packages import open_package
from duewatch.sources.storage import exists, iter_file_names, is_file
from duewatch.sources.tables import load, read_csv, require_columns, table_path

RAW_TYPES = (
    dict.fromkeys(p.SOURCE_COLUMNS, "string")
    | dict.fromkeys(p.MEASURES, "double")
    | {p.LABEL: "int"}
)
DELIVERY_TYPES = RAW_TYPES | {p.DATE: "date"}
_PARSED_TYPES = dict.fromkeys(p.PREDICTORS, "double") | {
    p.TARGET: "int",
    p.DATE: "date",
    "batch_week": "date",
}
_CAST_TYPES = {p.ROW_ID: "long", p.LOAN_ID: "long", "reported_at": "timestamp"}

CLEANING = cleaning.Cleaning(
    row_id=p.SOURCE_ROW,
    measures=p.MEASURES,
    rules=(
        cleaning.negative_durations(p.DURATIONS),
        cleaning.contaminated_values(p.CONTAMINATED_FIELDS, p.CONTAMINATION_BOUND),
        cleaning.fractional_counts(p.FRACTIONAL_COUNTS),
    ),
    whole_numbers=p.FRACTIONAL_COUNTS,
)


def is_csv_location(spark: SparkSession, location: str) -> bool:
    """Return whether the first data file at ``location`` is CSV rather than Parquet."""
    file_names = map(str.lower, chain([location], iter_file_names(spark, location)))
    extensions = (*deliveries.CSV_ENDINGS, ".parquet")
    return next(
        (name for name in file_names if name.endswith(extensions)), ""
    ).endswith(deliveries.CSV_ENDINGS)


def read_extract(spark: SparkSession, location: str) -> DataFrame:
    """Read a raw extract. Parquet must include ``source_row``; for CSV it is assigned by numbering the lines."""
    if not is_csv_location(spark, location):
        return spark.read.parquet(location)
    lines = deliveries.lines_of_folder(deliveries.read_folder(spark, location))
    return deliveries.parse_lines(lines, RAW_TYPES).select(
        p.SOURCE_ROW, *p.SOURCE_COLUMNS
    )


def read_input_table(spark: SparkSession, location: str) -> DataFrame:
    """Read model-ready loans, new loans or outcome reports from Parquet or CSV, casting known CSV columns."""
    if not is_csv_location(spark, location):
        return spark.read.parquet(location)
    raw_df = read_csv(spark, location)
    casts = {
        name: deliveries.parse_field(col(name), dtype)
        for name, dtype in _PARSED_TYPES.items()
    }
    casts |= {name: col(name).try_cast(dtype) for name, dtype in _CAST_TYPES.items()}
    columns_to_cast = [name for name in raw_df.columns if name in casts]
    return require_columns(raw_df, columns_to_cast).withColumns(
        {name: casts[name] for name in columns_to_cast}
    )


def load_delivery_lines(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    if landing_dir:
        return deliveries.lines_of_folder(deliveries.read_folder(spark, landing_dir))
    return deliveries.lines_of_contents(
        load(spark, data_dir, "loan_files", ("file_name", "content"))
    )


def select_source_columns(extract: DataFrame) -> DataFrame:
    columns = (p.SOURCE_ROW, *p.SOURCE_COLUMNS)
    return require_columns(extract, columns).select(*columns)


def load_raw_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_source_columns(load(spark, data_dir, "loans_raw"))


def load_cleaned_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return CLEANING.clean(load_raw_loans(spark, data_dir))


def quarantine_reason(parsed_date: Column) -> Column:
    """Return the quarantine reason for a loan with an invalid customer, date or label; null for a valid loan."""
    return cleaning.rejection_reason(
        {
            "missing_customer": col(p.CUSTOMER).isNotNull(),
            "unreadable_date": parsed_date.isNotNull(),
            "invalid_label": col(p.LABEL).isin(0, 1),
        }
    )


def with_parsed_date(loans: DataFrame, output_column: str = p.DATE) -> DataFrame:
    """Add the parsed date. Wrapping it in ``explode`` stops Spark from re-parsing it in every downstream filter."""
    return loans.withColumn(output_column, explode(array(parse_date(p.DATE))))


def with_quarantine_reason(loans: DataFrame) -> DataFrame:
    """Add each loan's parsed ``day`` and its quarantine ``reason``, which is null for valid loans."""
    return with_parsed_date(loans, "day").withColumn(
        "reason", quarantine_reason(col("day"))
    )


def select_quarantined_loans(loans: DataFrame) -> DataFrame:
    """Return the loans flagged by :func:`with_quarantine_reason`."""
    return loans.filter("reason IS NOT NULL").drop("day")


def select_valid_loans(loans: DataFrame) -> DataFrame:
    """Return the loans not flagged by :func:`with_quarantine_reason`, with the date parsed and the target added."""
    columns = {p.DATE: col("day"), p.TARGET: 1 - col(p.LABEL)}
    return loans.filter("reason IS NULL").withColumns(columns).drop("day", "reason")


def load_valid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, cleaned loans. Validation runs first so that date filters apply before the deduplication shuffle."""
    return select_valid_loans(
        CLEANING.clean(
            with_quarantine_reason(load_raw_loans(spark, data_dir)).filter(
                "reason IS NULL"
            )
        )
    )


def _is_table_path(spark: SparkSession, location: str) -> bool:
    has_table_extension = location.rstrip("/").lower().endswith((".parquet", ".csv"))
    return (
        has_table_extension
        or is_file(spark, location)
        or exists(spark, f"{location}/_SUCCESS")
    )


def model_ready(
    spark: SparkSession, data_dir: str, required: Sequence[str] = p.SCORING_FEATURES
) -> DataFrame:
    """Load ``loan_features`` (Parquet or CSV) from ``data_dir``, which may also be a model-ready table itself."""
    candidate_paths = (
        table_path(data_dir, "loan_features"),
        f"{data_dir}/loan_features.csv",
    )
    location = next((path for path in candidate_paths if exists(spark, path)), data_dir)
    if location == data_dir and not _is_table_path(spark, location):
        raise InputRefused(
            f"{data_dir} neither holds loan_features nor is a table itself"
        )
    return require_columns(
        read_input_table(spark, location), (p.DATE, p.TARGET, *required)
    )


def select_training_columns(
    loans: DataFrame, row_id: Column | str = p.ROW_ID
) -> DataFrame:
    """Project loans to the training schema: ``row_id``, ``day``, ``outcome`` and the available predictors."""
    return loans.select(
        as_column(row_id).alias("row_id"),
        col(p.DATE).alias("day"),
        col(p.TARGET).alias("outcome"),
        *[name for name in p.PREDICTORS if name in loans.columns],
    )


def training_rows(
    spark: SparkSession, data_dir: str, required: Sequence[str] = p.SCORING_FEATURES
) -> DataFrame:
    return select_training_columns(model_ready(spark, data_dir, (p.ROW_ID, *required)))


def load_distinct_new_loans(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load the loan ID and ``columns`` from ``new_loans``, deduplicating redelivered rows."""
    return (
        load(spark, data_dir, "new_loans", (p.LOAN_ID, *columns))
        .select(p.LOAN_ID, *columns)
        .distinct()
    )


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(
        spark, data_dir, "score_log", ("model_name", p.DATE, "score")
    ).withColumn("score", number("score"))


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_labelled(
        load(spark, data_dir, "score_log", ("model_name", p.DATE, "score", p.TARGET)),
        "score",
        p.TARGET,
    )


def load_deployed_package(
    spark: SparkSession, data_dir: str, package_path: str | None = None
) -> ModelPackage:
    """Load the model package at ``package_path``, defaulting to the deployed version in ``data_dir``."""
    return open_package(
        spark,
        package_path or table_path(data_dir, "model_packages"),
        p.DEPLOYED_VERSION,
    )
