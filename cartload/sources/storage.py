"""File system utilities for HDFS, object store and local paths, and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_FILE_COUNT_THRESHOLD = 64


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Return a class from Spark's JVM, for APIs that PySpark does not expose."""
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to `target`. Raises OSError if the target exists or the rename fails."""
    (file_system, src), (_, dst) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(dst.getParent())
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"{source} could not be moved to {target}")


def is_small(spark: SparkSession, path: str, limit_bytes: int) -> bool:
    """Return whether a path is within the size and file count limits. Listing stops as soon as either check fails."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return True
    files = file_system.listFiles(hadoop_path, True)
    for _ in range(_FILE_COUNT_THRESHOLD):
        if limit_bytes < 0 or not files.hasNext():
            return limit_bytes >= 0
        limit_bytes -= files.next().getLen()
    return False


def matches_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths matching a glob in descending name order, fetching them lazily from the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(file_system.globStatus(hadoop_path) or [])
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_checkpoint_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    file_system, temp_path = _resolve_hadoop_path(
        spark, Path(tempfile.mkdtemp(prefix="cartload-")).as_uri()
    )
    file_system.deleteOnExit(temp_path)
    spark.sparkContext.setCheckpointDir(temp_path.toString())
    return spark.sparkContext.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the cluster's shared checkpoint folder. It is deleted when the application exits."""
    path = f"{_get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch folder that is deleted when the context exits."""
    path = make_scratch_folder(spark, purpose)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back, so they are computed only once.

    Unlike a cache, this survives executor loss, and readers still get column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{make_scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
