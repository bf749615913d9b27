"""Improve cluster utilisation by running actions concurrently and repartitioning small scans."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")
Action = Callable[[], Result]


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[[Action], Action]]:
    """Yield a function that submits an action and returns a callable that blocks on its result.

    Worker threads inherit the caller's job group and staging area. An action may wait on actions
    submitted before it. The context exits only after all actions finish, so no writes are still in
    progress when the caller cleans up.
    """
    with ThreadPoolExecutor() as pool:
        yield lambda action: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        ).result


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently and return the results in input order.

    Exceptions are raised only after all actions have finished.
    """
    with in_background(spark) as submit:
        pending = [submit(partial(action, item)) for item in items]
    return [get_result() for get_result in pending]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the given actions concurrently; see ``parallel_map``."""
    return parallel_map(spark, lambda action: action(), actions)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits before work that costs far more than a shuffle.

    Splits are based on compressed size, so highly compressed text can leave most cores idle. A
    large table already has enough splits and is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * len(df._jdf.inputFiles()) > n_cores
        or 2 * df.rdd.getNumPartitions() > n_cores
    ):
        return df
    return df.repartition(n_cores)
