"""Hadoop FileSystem helpers for inspecting and moving paths on any storage Spark supports. None delete data."""

from __future__ import annotations

from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Size(NamedTuple):
    files: int
    bytes: int


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> Size:
    """Return the total file count and size in bytes of a file or directory tree."""
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return Size(summary.getFileCount(), summary.getLength())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory, raising OSError if the destination exists or the rename fails."""
    (fs, source), (_, target) = _resolve_path(spark, path), _resolve_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {new_path}.")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
