"""Distributed connected components for graphs too large for a single machine.

In each iteration, every node takes its smallest neighbour as its parent, and edges are relabelled with the parents
of their endpoints (Liu and Tarjan, 2019). The edge count never grows, and path lengths halve. Each task also
contracts its blocks of edges locally, which eliminates most iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from duewatch.llm.batches import in_blocks
from duewatch.operators.joins import SALT_COLUMN, salt_bucket, aggregate_with_salts
from duewatch.operators.ordering import get_max_block_rows
from duewatch.sources.storage import materialize

EDGE_SCHEMA = "high long, low long"


def spanning_edges(
    nodes: np.ndarray, index_pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Use union-find to build a forest with the same connectivity as ``index_pairs``, which index into ``nodes``."""
    parent = np.arange(len(nodes))
    for left, right in index_pairs:
        while (is_unmerged := parent[left] != parent[right]).any():
            left = parent[left[is_unmerged]]
            right = parent[right[is_unmerged]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
    high = np.maximum(nodes, nodes[parent])
    low = np.minimum(nodes, nodes[parent])
    return pa.record_batch({"high": high[high != low], "low": low[high != low]})


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Contract blocks of edges within each partition.

    The output depends on row order, so it is materialized before a shuffle can mix output from two task attempts.
    """
    max_block_rows = get_max_block_rows(edges_df)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, max_block_rows):
            nodes, node_indices = np.unique(
                [column.to_numpy() for column in block.columns], return_inverse=True
            )
            yield spanning_edges(nodes, [node_indices.reshape(2, -1)])

    return materialize(edges_df.mapInArrow(contract_partition, EDGE_SCHEMA))


def _relabel_edges(salted_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Redirect each node's parent edge to its grandparent, and relabel other edges with their endpoints' parents."""
    for endpoint in ("high", "low"):
        lookup_df = parents_df.select(
            col("node").alias(endpoint),
            SALT_COLUMN,
            col("root").alias(f"{endpoint}_root"),
        )
        salted_df = salted_df.join(lookup_df, [endpoint, SALT_COLUMN])
    return salted_df.selectExpr(
        "if(low = high_root, high, high_root) AS moved", "low_root"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, its component's smallest node. Edges are ``(high, low)`` with ``high > low``."""
    edges_df = materialize(edges_df)
    while True:
        salted_df = edges_df.withColumn(SALT_COLUMN, salt_bucket("high", "low"))
        endpoints_df = salted_df.select(
            explode(array("high", "low")).alias("node"), "low", SALT_COLUMN
        )
        parents_df = aggregate_with_salts(
            endpoints_df,
            "node",
            F.min("low").alias("root"),
            F.max("low").alias("rival"),
        )
        if not parents_df.filter("root != rival").count():
            return endpoints_df.select("node", col("low").alias("root")).distinct()
        edges_df = _contract_edges(_relabel_edges(salted_df, parents_df))
