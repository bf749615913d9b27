"""Hadoop FileSystem helpers for HDFS, object store and local paths."""

import re
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and the fully qualified Path for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty marker file."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.create(hadoop_path).close()


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under ``directory`` that match a glob pattern."""
    file_system, hadoop_path = resolve_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def contains_only_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is absent or a directory whose visible entries are all part files."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return True
    n_visible, n_part_files = (
        len(
            file_system.globStatus(
                resolve_path(spark, f"{escape_glob(path)}/{pattern}")[1]
            )
        )
        for pattern in ("[^_.]*", "part-*")
    )
    return (
        file_system.getFileStatus(hadoop_path).isDirectory()
        and n_visible == n_part_files
    )


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return the directory depth of ``path``, or of its parent if it is a file."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist.")
    return hadoop_path.depth() - int(file_system.getFileStatus(hadoop_path).isFile())
