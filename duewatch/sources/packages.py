"""Model package storage: one Parquet file per package, plus a JSON manifest with its SHA-256 checksum.

A package is normally one row. If a saved package has too many nodes, its trees are sharded across several rows.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import replace
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from duewatch.errors import InputRefused, SizeLimitError
from duewatch.models.package import MAX_PACKAGE_NODES, ModelPackage
from duewatch.models.trees import TreeEnsemble
from duewatch.operators.small import collect_bounded
from duewatch.sources.reports import read_report, write_report
from duewatch.sources.storage import exists, publish, read_bytes, write_bytes

PACKAGE_SCHEMA = """
    artifact_version string,
    model_name string,
    features array<struct<name: string, fill_value: double>>,
    nodes array<struct<tree: int, node: int, feature: string, threshold: double,
                       left_node: int, right_node: int, cover: double, probability: double>>,
    knots array<struct<raw: double, calibrated: double>>,
    platt array<double>,
    sums_log_odds boolean
"""
MAX_PACKAGES = 1_000
MODEL_FILE = "model.parquet"
MANIFEST_FILE = "manifest.json"


def new_version(kind: str) -> str:
    """Generate a unique version string. Versions of the same ``kind`` sort chronologically."""
    return f"{kind}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def list_package_versions(packages_df: DataFrame) -> list[str]:
    return sorted(
        row[0]
        for row in collect_bounded(packages_df.select("artifact_version"), MAX_PACKAGES)
    )


def _from_arrow_table(rows: Iterator[pa.Table]) -> ModelPackage:
    first_row = next(rows)
    fill_values = {
        feature["name"]: feature["fill_value"]
        for feature in first_row["features"][0].as_py()
    }
    node_shards = (row["nodes"][0].values for row in chain([first_row], rows))
    trees = TreeEnsemble.joined(
        TreeEnsemble.from_nodes(nodes, list(fill_values)) for nodes in node_shards
    )
    (options,) = first_row.drop_columns(["nodes", "knots"]).to_pylist()
    return ModelPackage(
        artifact_version=first_row["artifact_version"][0].as_py(),
        model_name=first_row["model_name"][0].as_py(),
        fill_values=fill_values,
        trees=replace(trees, divisor=1) if options.get("sums_log_odds") else trees,
        knots=sorted(
            (knot["raw"], knot["calibrated"]) for knot in first_row["knots"][0].as_py()
        ),
        platt=tuple(options.get("platt") or ()) or None,
        sums_log_odds=bool(options.get("sums_log_odds")),
    )


def to_arrow_row(package: ModelPackage) -> pa.Table:
    """Convert a package to a single-row Arrow table in the packages table format."""
    nodes = package.trees.to_nodes(package.features)
    return pa.table(
        {
            "artifact_version": [package.artifact_version],
            "model_name": [package.model_name],
            "features": [
                [
                    {"name": name, "fill_value": value}
                    for name, value in package.fill_values.items()
                ]
            ],
            "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
            "knots": [
                [
                    {"raw": raw, "calibrated": calibrated}
                    for raw, calibrated in package.knots
                ]
            ],
            "platt": pa.array([package.platt], pa.list_(pa.float64())),
            "sums_log_odds": [package.sums_log_odds],
        }
    )


def _to_parquet_bytes(package: ModelPackage) -> bytes:
    """Serialise a package to Parquet with one row group per shard, so nodes are written and read shard by shard."""
    trees = package.trees
    buffer = pa.BufferOutputStream()
    root_shards = np.array_split(
        trees.roots,
        min(math.ceil(len(trees.value) / MAX_PACKAGE_NODES), len(trees.roots)),
    )
    rows = (
        to_arrow_row(replace(package, trees=replace(trees, roots=roots)))
        for roots in root_shards
    )
    first_row = next(rows)
    with pq.ParquetWriter(buffer, first_row.schema, compression="zstd") as writer:
        for row in chain([first_row], rows):
            writer.write_table(row)
    return buffer.getvalue().to_pybytes()


def select_package(packages_df: DataFrame, version: str) -> ModelPackage:
    """Load one version from a packages table, checking its size before collecting it for broadcast."""
    version_df = packages_df.filter(col("artifact_version") == version)
    within_limit = f"greatest(size(nodes), size(knots)) <= {MAX_PACKAGE_NODES}"
    bounded_df = version_df.withColumns(
        {name: expr(f"if({within_limit}, {name}, NULL)") for name in ("nodes", "knots")}
    )
    rows = bounded_df.limit(2).toArrow()
    if len(rows) != 1:
        raise InputRefused(f"Expected exactly one model package with version {version}")
    if rows["nodes"].null_count:
        raise SizeLimitError(
            f"Model package {version} has more than {MAX_PACKAGE_NODES} nodes"
        )
    return _from_arrow_table(iter([rows]))


def package_digest(spark: SparkSession, folder: str) -> str | None:
    """Return the SHA-256 digest from the manifest in ``folder``, or None if there is no manifest."""
    manifest_path = f"{folder}/{MANIFEST_FILE}"
    return (
        read_report(spark, manifest_path)["sha256"]
        if exists(spark, manifest_path)
        else None
    )


def save_package(
    spark: SparkSession, package: ModelPackage, folder: str, **facts: Any
) -> str:
    """Write the package and a manifest with the training metadata in ``facts``. Return the package's SHA-256 digest.

    The manifest is committed last and atomically, so an interrupted save publishes nothing. Published packages
    are immutable: saving the same package again is a no-op, and saving a different one raises an error.
    """
    content = _to_parquet_bytes(package)
    digest = hashlib.sha256(content).hexdigest()
    if existing_digest := package_digest(spark, folder):
        if existing_digest != digest:
            raise InputRefused(
                f"{folder} already holds another package; choose a new version"
            )
        return digest
    write_bytes(spark, f"{folder}/{MODEL_FILE}", content)
    identifiers = {
        "artifact_version": package.artifact_version,
        "model_name": package.model_name,
        "sha256": digest,
    }
    temp_path = f"{folder}/_{uuid.uuid4().hex}.json"
    write_report(
        spark, temp_path, {**identifiers, "features": package.features, **facts}
    )
    publish(spark, temp_path, f"{folder}/{MANIFEST_FILE}")
    return digest


def load_package(spark: SparkSession, folder: str) -> ModelPackage:
    """Load a package written by :func:`save_package`, raising if its checksum does not match the manifest."""
    content = read_bytes(spark, f"{folder}/{MODEL_FILE}")
    if hashlib.sha256(content).hexdigest() != package_digest(spark, folder):
        raise InputRefused(
            f"The package in {folder} does not match the SHA-256 of its manifest"
        )
    parquet_file = pq.ParquetFile(pa.BufferReader(content))
    return _from_arrow_table(
        map(parquet_file.read_row_group, range(parquet_file.num_row_groups))
    )


def open_package(spark: SparkSession, location: str, version: str) -> ModelPackage:
    """Load the saved package at ``location`` or, if there is no manifest, ``version`` from the packages table there."""
    if exists(spark, f"{location}/{MANIFEST_FILE}"):
        return load_package(spark, location)
    return select_package(spark.read.schema(PACKAGE_SCHEMA).parquet(location), version)
