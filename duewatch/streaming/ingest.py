"""Streaming jobs that ingest delivered files and incrementally update customer history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, when, xxhash64

from duewatch import portfolio as p
from duewatch.operators.history import with_daily_history
from duewatch.plans.inputs import (
    CLEANING,
    DELIVERY_TYPES,
    RAW_TYPES,
    with_quarantine_reason,
    quarantine_reason,
    select_valid_loans,
)
from duewatch.plans.preparation import rejected_lines
from duewatch.sources import deliveries
from duewatch.sources.batch_table import BatchTable, write_batch_to_tables
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize
from duewatch.streaming.runner import read_table_stream, run, stream_reader

FILES_SCHEMA = "file_name string, delivered_at timestamp, content string"
RAW_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in RAW_TYPES.items())
CUSTOMER_BUCKETS = 4_096


def _ledger_table(output: Output) -> BatchTable:
    return BatchTable(output.spark, output.path("file_ledger"), ["file_name"])


def _ingest_lines(
    output: Output, batch_id: int, files: DataFrame, lines_df: DataFrame
) -> None:
    is_parsed = col("status") == "ok"
    reason = when(is_parsed, quarantine_reason(col(p.DATE)))
    chunks_df = deliveries.index_chunks(lines_df, DELIVERY_TYPES)
    parsed_df = materialize(
        deliveries.parse_lines(lines_df, DELIVERY_TYPES, chunks_df).withColumn(
            "reason", reason
        )
    )
    is_accepted = is_parsed & col("reason").isNull()
    lineage_cols = ("file_name", "line_no")
    file_counts_df = parsed_df.groupBy("file_name").agg(
        count("*").alias("data_lines"),
        count_if(~is_parsed).alias("rejected_lines"),
        count("reason").alias("quarantined_rows"),
        count_if(is_accepted).alias("accepted_rows"),
        F.sum(when(is_accepted, CLEANING.blanked_cell_count())).alias("blanked_cells"),
    )
    headers_df = chunks_df.select("file_name", "header_ok").distinct()
    ledger_df = (
        files.select("file_name")
        .distinct()
        .join(headers_df, "file_name", "left")
        .join(file_counts_df, "file_name", "left")
    )
    dfs_by_name = {
        "accepted_loans": CLEANING.blank_cells(
            parsed_df.filter(is_accepted).select(*lineage_cols, *p.SOURCE_COLUMNS)
        ),
        "quarantined_loans": parsed_df.filter("reason IS NOT NULL").select(
            *lineage_cols, *p.SOURCE_COLUMNS, "reason"
        ),
        "rejected_lines": rejected_lines(parsed_df),
    }
    dfs_by_table = {
        BatchTable(output.spark, output.path(name)): df
        for name, df in dfs_by_name.items()
    }
    write_batch_to_tables(
        batch_id,
        dfs_by_table | {_ledger_table(output): ledger_df.fillna(0).fillna(False)},
    )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Clean CSV files as they arrive and return a per-file ledger of accepted, quarantined and rejected counts.

    Files are read from ``landing_dir`` if given, otherwise from the contents of the ``loan_files`` table.
    """
    output = Output(spark, output_dir)
    if landing_dir:
        files, to_lines = (
            deliveries.read_folder(spark, landing_dir, stream_reader(spark)),
            deliveries.lines_of_folder,
        )
    else:
        files, to_lines = (
            read_table_stream(spark, data_dir, "loan_files", FILES_SCHEMA),
            deliveries.lines_of_contents,
        )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_names_df = batch_df.select("file_name")
        if landing_dir:
            file_names_df = file_names_df.union(
                deliveries.list_empty_files(batch_df.sparkSession, landing_dir)
            )
        _ingest_lines(output, batch_id, file_names_df, to_lines(batch_df))

    run(files, ingest_batch, output, "file_ingest", follow)
    return _ledger_table(output).read()


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert one row per customer and loan date, recomputing later dates when a loan arrives out of order.

    The table contains customer identifiers, so it is stored under ``restricted``, separate from model-ready data.
    Each micro-batch reads only the buckets that contain its customers.
    """
    output = Output(spark, output_dir)
    keys = [p.CUSTOMER, p.DATE]
    history_table = BatchTable(
        spark, output.path("restricted/customer_history"), keys, clustered_by="bucket"
    )
    bucket = pmod(xxhash64(p.CUSTOMER), lit(CUSTOMER_BUCKETS)).alias("bucket")

    def upsert_history(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts_df = batch_df.groupBy(*keys).agg(count("*").alias("loans_on_date"))
        if batch_id:
            daily_counts_df = materialize(daily_counts_df)
            existing_df = history_table.read(
                before=batch_id, matching=daily_counts_df.select(bucket, p.CUSTOMER)
            )
            combined_df = daily_counts_df.unionByName(
                existing_df.select(daily_counts_df.columns)
            )
            daily_counts_df = combined_df.groupBy(*keys).agg(
                F.sum("loans_on_date").alias("loans_on_date")
            )
        updated_df = with_daily_history(
            daily_counts_df, *keys, rows="loans_on_date"
        ).select(
            *keys,
            "loans_on_date",
            col("prior_rows").alias(p.PRIOR_LOANS),
            (col("prior_rows") > 0).cast("int").alias(p.IS_REPEAT),
            "first_seen",
            "history_days",
            bucket,
        )
        history_table.write(batch_id, updated_df)

    loans_df = select_valid_loans(
        with_quarantine_reason(
            read_table_stream(spark, data_dir, "loans_raw", RAW_SCHEMA)
        )
    ).select(*keys)
    run(loans_df, upsert_history, output, "customer_history", follow)
    return history_table.read().drop("bucket")
