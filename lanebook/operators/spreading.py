"""Skew-aware partitioning by row count: larger tables get more tasks rather than larger ones.

Spark sizes tasks by compressed bytes, and an aggregation holds all of a task's groups at once.
With nearly unique keys, partial aggregation uses a lot of memory and barely reduces the shuffle.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx, rand, when

from lanebook.functions.text import named

ROWS_PER_TASK_SETTING = "spark.lanebook.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# A key is hot if it spans at least two of this many quantiles of the sampled key hashes.
_NUM_QUANTILES = 500
_SAMPLE_FRACTION = 0.01


def compute_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``: one, or a multiple of the cluster's core count."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    cores = spark.sparkContext.defaultParallelism
    return (
        1
        if n_rows <= rows_per_task
        else cores * math.ceil(n_rows / (rows_per_task * cores))
    )


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    *,
    measured: DataFrame | None = None,
    more_rows: int = 0,
) -> DataFrame:
    """Run ``aggregate(df)`` in fixed-size tasks. It must not combine rows with different ``keys``.

    Regular keys are shuffled before aggregation. Hot keys are aggregated before the shuffle to
    avoid skew. They are detected by sampling, which does not affect the result.

    Sampling takes an extra pass over ``df``, or over ``measured``, a cheaper DataFrame with the
    same hot keys. The task count is based on the row count of that pass plus ``more_rows``.
    """
    if not keys:
        return aggregate(df)
    key_cols = [named(key) for key in keys]
    key_hash = F.hash(*key_cols)
    n_rows, hot_hashes = _estimate_size_and_hot_hashes(
        df if measured is None else measured, key_hash
    )
    n_tasks = compute_num_tasks(df.sparkSession, n_rows + more_rows)
    if n_tasks == 1:
        return aggregate(df)
    is_hot = key_hash.isin(hot_hashes)
    regular_agg = aggregate(df.filter(~is_hot).repartition(n_tasks, *key_cols))
    return (
        regular_agg.unionByName(aggregate(df.filter(is_hot)))
        if hot_hashes
        else regular_agg
    )


def _estimate_size_and_hot_hashes(
    df: DataFrame, key_hash: Column
) -> tuple[int, list[int]]:
    hashes = df.select(when(rand(0) < _SAMPLE_FRACTION, key_hash).alias("key_hash"))
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / _NUM_QUANTILES}D' for i in range(_NUM_QUANTILES))})"
    )
    sketch = percentile_approx("key_hash", probabilities, 8 * _NUM_QUANTILES)
    n_rows, quantiles = hashes.agg(F.count("*"), sketch).collect()[0]
    return n_rows, [value for value, count in Counter(quantiles).items() if count > 1]
