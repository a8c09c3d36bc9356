"""Path utilities for any file system Spark is configured to use: local, HDFS or object storage."""

import posixpath
import re
from itertools import permutations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches Spark writer output: part files, markers, checksums, and staging or partition folders.
_WRITTEN_BY_SPARK = re.compile(r"part-.*|_.*|\..*\.crc|\.spark-staging-.*|\w+=.*")


def join(folder: str, *names: str) -> str:
    """Join path components onto a folder path."""
    return posixpath.join(folder, *names)


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only use this on folders named and written by this library."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the folder contains anything other than Spark job output."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not _WRITTEN_BY_SPARK.fullmatch(name):
            raise FileExistsError(
                f"will not replace {folder}: {name} is not a job's output"
            )


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any path equals or is nested under another."""
    qualified_paths = [
        resolve_path(spark, path)[1].toString().rstrip("/") + "/" for path in paths
    ]
    for parent, child in permutations(qualified_paths, 2):
        if child.startswith(parent):
            raise ValueError(f"{child} must lie outside {parent}")
