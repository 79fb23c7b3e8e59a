"""Utilities for reading file streams and processing them in idempotent micro-batches.

Each streaming job processes the available data, updates its tables in ``output_dir`` and stops. Rerun it
with the same ``output_dir`` to resume, or pass ``follow=True`` to keep it running. Output is partitioned
by batch ID, so replaying a micro-batch after a crash does not create duplicates.

No job uses a watermark: late-arriving loans, requests and corrections are always processed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from duewatch.sources.reports import Output
from duewatch.sources.storage import is_file, temporary_stages
from duewatch.sources.tables import table_path

FILES_PER_BATCH_SETTING = "spark.duewatch.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that limits files per trigger, so a backlog is processed in bounded batches."""
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Read a Parquet table as a file stream."""
    path = table_path(data_dir, table_name)
    # The file source requires a directory or glob, so use a glob pattern for a single-file table.
    source_path = (
        table_path(data_dir, f"{{{table_name}}}") if is_file(spark, path) else path
    )
    return stream_reader(spark).schema(schema).parquet(source_path)


def deduplicate_stream(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream so that each non-null ``key`` is emitted once. Only the keys are stored in state.

    Streaming deduplication has no map-side step, so heavy redelivery of a key would overload one
    task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return rows.mapInArrow(deduplicate_within_batches, rows.schema).dropDuplicates(
        [key]
    )


def run(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: Output,
    name: str,
    follow: bool,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` on new and updated rows. State is unbounded, so default to RocksDB."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(output.spark):
            process_batch(batch_df, batch_id)

    conf = output.spark.conf
    writer = rows.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    writer = writer.option("checkpointLocation", output.path(f"checkpoints/{name}"))
    use_default_store = conf.get(_STATE_STORE_SETTING, None) is None
    if use_default_store:
        conf.set(_STATE_STORE_SETTING, _ON_DISK_STATE_STORE)
    try:
        query = (writer if follow else writer.trigger(availableNow=True)).start()
    finally:
        if use_default_store:
            conf.unset(_STATE_STORE_SETTING)
    try:
        query.awaitTermination()
    finally:
        query.stop()
