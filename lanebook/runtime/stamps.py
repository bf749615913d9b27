"""Completion markers for resuming an interrupted run.

A run writes a marker to each output directory it completes. Overwriting a table replaces its
directory, which invalidates the markers of earlier runs.
"""

import re

from pyspark.sql import SparkSession

from lanebook.runtime import files

_MARKER_PREFIX = "_FINISHED_"


def write_run_marker(spark: SparkSession, output_dir: str, run_id: str) -> None:
    files.touch(spark, _marker_path(output_dir, run_id))


def has_run_marker(spark: SparkSession, output_dir: str, run_id: str) -> bool:
    return files.exists(spark, _marker_path(output_dir, run_id))


def is_finished(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the directory has a marker from any run or Spark's ``_SUCCESS`` file."""
    return bool(files.glob_paths(spark, output_dir, f"{{_SUCCESS,{_MARKER_PREFIX}*}}"))


def _marker_path(output_dir: str, run_id: str) -> str:
    if not re.fullmatch(r"[\w.-]+", run_id):
        raise ValueError(
            f"A run id may hold letters, digits, '_', '.' and '-', unlike {run_id!r}."
        )
    return f"{output_dir}/{_MARKER_PREFIX}{run_id}"
