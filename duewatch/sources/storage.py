"""Shared storage utilities: scratch tables that survive executor loss, and small-file I/O on any Hadoop file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from duewatch.errors import InputRefused

_BYTES_PER_CALL = 4 << 20

_stages_to_remove: ContextVar[list[str]] = ContextVar("stages_to_remove")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise InputRefused(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="duewatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def _new_stage_path(spark: SparkSession) -> str:
    """Return a new staging path for an intermediate result. See :func:`temporary_stages` for cleanup."""
    path = new_scratch_path(spark, "stage")
    _stages_to_remove.get([]).append(path)
    return path


def _remove_stages(spark: SparkSession, stages: Iterable[str]) -> None:
    for path in stages:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[list[str]]:
    """Track the staging paths created in the block and, on exit, delete only those still in the yielded list.

    DataFrames returned by a job may still read from these paths, so consume them inside the block.
    """
    stage_paths: list[str] = []
    token = _stages_to_remove.set(stage_paths)
    try:
        yield stage_paths
    finally:
        _stages_to_remove.reset(token)
        _remove_stages(spark, stage_paths)


def removes_stages[**P](job: Callable[Concatenate[SparkSession, P], DataFrame]):
    """Decorate a job to delete its staging paths on exit, except those that the returned DataFrame reads."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_stage_paths = _stages_to_remove.get([])
        with temporary_stages(spark) as stage_paths:
            result_df = job(spark, *args, **kwargs)
            input_dirs = {
                file.split("/")[-2]
                for file in (result_df.inputFiles() if stage_paths else ())
            }
            for path in [
                path for path in stage_paths if path.rpartition("/")[2] in input_dirs
            ]:
                stage_paths.remove(path)
                outer_stage_paths.append(path)
        return result_df

    return wrapper


def require_replaceable(spark: SparkSession, path: str) -> str:
    """Raise unless ``path`` is safe to overwrite: missing, an empty directory, or complete or partial Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        _, spark_output_glob = _get_fs_and_path(
            spark, f"{path}/{{_SUCCESS,_temporary,part-*}}"
        )
        if not fs.globStatus(spark_output_glob):
            raise InputRefused(
                f"{path} is in use and does not hold the output of an earlier run"
            )
    return path


def _write_and_reload(df: DataFrame, path: str, mode: str) -> DataFrame:
    df.write.parquet(path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous run's output, and return a DataFrame that reads it."""
    return _write_and_reload(
        df, require_replaceable(df.sparkSession, path), "overwrite"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to the shared directory and reading it back.

    Unlike a cache, the result survives executor loss and gives the optimizer accurate size
    statistics, so it is broadcast only when it is actually small.
    """
    return _write_and_reload(df, _new_stage_path(df.sparkSession), "error")


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate results it created."""
    path = _new_stage_path(spark)
    with temporary_stages(spark):
        return _write_and_reload(compute(), path, "error")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def iter_file_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the names of all files under a directory, recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        files = fs.listFiles(hadoop_path, True)
        while files.hasNext():
            yield files.next().getPath().getName()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a fully written file to its final path, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, draft)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"Could not publish {path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for offset in range(0, len(content), _BYTES_PER_CALL):
            stream.write(content[offset : offset + _BYTES_PER_CALL])
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return b"".join(iter(lambda: bytes(stream.readNBytes(_BYTES_PER_CALL)), b""))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def require_disjoint_paths(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if an output path equals, contains or is nested under an input path or another output path."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    used_paths = [qualify_path(path) for path in inputs]
    for output_path in map(qualify_path, outputs):
        for used_path in used_paths:
            if output_path.startswith(used_path) or used_path.startswith(output_path):
                raise InputRefused(
                    f"Output location {output_path} overlaps {used_path}"
                )
        used_paths.append(output_path)
