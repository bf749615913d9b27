"""Approximate distinct counts from mergeable HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2**14 registers: 16 KB per large group and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(column: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K)


def approx_distinct_cube(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute row count ``n`` and estimated ``n_distinct`` for every subset of non-null ``keys``.

    Input rows are only aggregated at the finest grain. Subtotals merge those sketches, so a value
    in several groups is counted once. The grand total is returned even for empty input.
    """
    base_sketches = df.groupBy(*keys).agg(
        count("*").alias("n"), distinct_sketch(col(column)).alias("sketch")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    cube = base_sketches.cube(*keys).agg(
        F.sum("n").alias("n"), estimate.alias("n_distinct")
    )
    count_cols = ("n", "n_distinct")
    zero_row = df.sparkSession.range(0, 1, 1, 1).select(
        *(col("id").alias(c) for c in count_cols)
    )
    padded = cube.unionByName(zero_row, allowMissingColumns=True)
    return padded.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_cols))
