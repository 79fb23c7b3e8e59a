"""A Parquet table partitioned by batch ID, so that batch writes are idempotent."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from duewatch.concurrency import run_concurrently
from duewatch.errors import InputRefused
from duewatch.operators.small import collect_bounded
from duewatch.sources.storage import glob_paths, write_parquet

CHANGES, SNAPSHOT = "changes", "snapshot"


@dataclass(frozen=True, eq=False)
class BatchTable:
    """A merge-on-read table with one ``batch_id=<n>`` partition per batch. Earlier batches are never rewritten.

    Without ``keys``, batches are appended. With ``keys``, each batch is an upsert: it holds the new
    state of the affected keys, and reads return the latest row per key. If ``amount`` is also set, that
    column is summed per key instead. Keyed tables get a full snapshot every ``snapshot_every``
    batches, which limits how many batches a read has to merge. Rows are sorted within partitions by
    ``clustered_by``, which enables Parquet page skipping when filtering on that column.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    snapshot_every: int = 50
    amount: str | None = None
    clustered_by: str | None = None

    def _folder(self, batch_id: int | str, kind: str) -> str:
        return f"{self.path}/batch_id={batch_id}/kind={kind}"

    def batch_ids(self, kind: str = CHANGES) -> list[int]:
        """Return the sorted IDs of committed batches (those with a ``_SUCCESS`` marker)."""
        markers = glob_paths(self.spark, f"{self._folder('*', kind)}/_SUCCESS")
        return sorted(
            int(marker.split("/")[-3].removeprefix("batch_id=")) for marker in markers
        )

    def _live_folders(self, before: float = math.inf) -> list[str]:
        """Return the paths of the latest snapshot, if any, and the change batches after it."""
        snapshot_id = max(
            (batch_id for batch_id in self.batch_ids(SNAPSHOT) if batch_id < before),
            default=-1,
        )
        changes = [
            self._folder(batch_id, CHANGES)
            for batch_id in self.batch_ids()
            if snapshot_id < batch_id < before
        ]
        return (
            changes
            if snapshot_id < 0
            else [self._folder(snapshot_id, SNAPSHOT), *changes]
        )

    def _store(self, rows: DataFrame, batch_id: int, kind: str) -> DataFrame:
        sorted_df = (
            rows.sortWithinPartitions(self.clustered_by) if self.clustered_by else rows
        )
        return write_parquet(sorted_df, self._folder(batch_id, kind))

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch, overwriting any partial output from an interrupted attempt."""
        written_df = self._store(rows, batch_id, CHANGES)
        if self.keys and len(self._live_folders()) > self.snapshot_every:
            self._store(self.read(), batch_id, SNAPSHOT)
        return written_df

    def read(
        self, before: float = math.inf, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the committed batches, optionally limited to batch IDs less than ``before``.

        If ``matching`` is given, only rows that match one of its rows are read and merged. Its columns must be
        functionally dependent on the keys and include ``clustered_by``, which must have low cardinality.
        """
        paths = self._live_folders(before)
        if not paths:
            raise InputRefused(f"Nothing has been written to {self.path} yet")
        df = self.spark.read.option("basePath", self.path).parquet(*paths)
        if matching is not None:
            cluster_values = [
                row[0]
                for row in collect_bounded(
                    matching.select(self.clustered_by).distinct()
                )
            ]
            df = df.filter(col(self.clustered_by).isin(cluster_values))
            if len(matching.columns) > 1:
                df = df.join(matching, matching.columns, "left_semi").select(
                    *df.columns
                )
        if self.amount:
            return df.groupBy(*self.keys).agg(F.sum(self.amount).alias(self.amount))
        if self.keys and len(paths) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
            )
            df = df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
        return df.drop("batch_id", "kind")


def write_batch_to_tables(
    batch_id: int, table_dfs: Mapping[BatchTable, DataFrame]
) -> None:
    """Write one batch to multiple tables concurrently."""
    run_concurrently(
        next(iter(table_dfs)).spark,
        *[partial(table.write, batch_id, df) for table, df in table_dfs.items()],
    )
