"""Materialise intermediate results on shared storage.

Results that are reused, or must be stable across evaluations, are written as Parquet under
``spark.checkpoint.dir``. Unlike cached blocks, these tables survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lanebook.runtime import files

_PROCESS_FOLDER = f"lanebook-{uuid.uuid4().hex}"
_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="lanebook-")
    file_system, hadoop_path = files.resolve_path(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique directory or table name."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the current staging area, or otherwise to the application."""
    return (
        f"{_staging_folder.get() or _application_folder(spark)}/{unique_name(prefix)}"
    )


def materialise(
    df: DataFrame, path: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and return a DataFrame that reads it back.

    To use the result after a staging area exits, pass a ``scratch_path`` obtained before entry.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "step")
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[str]:
    """Store the context's intermediate results in a new directory that is deleted on exit.

    DataFrames materialised inside the context cannot be used after it exits.
    """
    staging_dir = scratch_path(spark, "staging")
    token = _staging_folder.set(staging_dir)
    try:
        yield staging_dir
    finally:
        _staging_folder.reset(token)
        file_system, hadoop_path = files.resolve_path(spark, staging_dir)
        file_system.delete(hadoop_path, True)


def _application_folder(spark: SparkSession) -> str:
    app_dir = f"{get_checkpoint_dir(spark)}/{_PROCESS_FOLDER}"
    file_system, hadoop_path = files.resolve_path(spark, app_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return app_dir
