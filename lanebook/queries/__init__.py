"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``, which exists for the
lifetime of the application. To keep those tables, pass your own output path to the underlying job
in ``lanebook.plans`` or ``lanebook.streaming``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanebook.queries import (
    analyses,
    cleaning,
    estimates,
    files,
    normalising,
    predictions,
    report,
    spellings,
    stored,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    files,
    cleaning,
    spellings,
    normalising,
    stored,
    report,
    analyses,
    estimates,
    predictions,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    return {
        name: member
        for topic in _TOPICS
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and name[0] != "_"
    }
