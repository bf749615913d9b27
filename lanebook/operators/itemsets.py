"""Frequent itemset mining."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    collect_list,
    explode,
    lit,
    posexplode_outer,
    sort_array,
    try_divide,
)

from lanebook.operators.joins import lookup_join, measure_bytes
from lanebook.operators.shares import count_by, roll_up
from lanebook.runtime.scratch import materialise


def find_frequent_itemsets(
    df: DataFrame, basket: Column, min_share: float, min_count: int
) -> DataFrame:
    """Find all itemsets that meet both support thresholds, ``min_share`` and ``min_count``.

    ``basket`` is an array of distinct items; empty baskets are ignored. Returns the sorted
    ``items``, their basket count ``n`` and ``support``.

    Uses pattern growth. Each iteration holds, for every frequent ``prefix``, the suffixes
    (``rest``) of the baskets containing it, and prunes items that are infrequent for that prefix.
    Long baskets are therefore processed in full without enumerating their subsets. MLlib's
    FP-growth holds the same data as one tree per item in a single task's memory; storing it as
    DataFrame rows removes that size limit.
    """
    baskets = count_by(df, sort_array(basket).alias("rest"))
    suffixes = materialise(baskets.withColumn("prefix", F.slice("rest", 1, 0))).filter(
        _has_remaining_items()
    )
    n_baskets = suffixes.agg(F.sum("n")).first()[0] or 0
    threshold = max(math.ceil(Fraction(str(min_share)) * n_baskets), min_count)

    levels = []
    while True:
        candidates = suffixes.select("prefix", explode("rest").alias("item"), "n")
        levels.append(
            materialise(
                roll_up(candidates, "prefix", "item").filter(col("n") >= threshold)
            )
        )
        size = measure_bytes(levels[-1])
        if size == 0:
            break
        suffixes = materialise(_extend_prefixes(suffixes, levels[-1], size))
    return reduce(DataFrame.unionByName, levels).select(
        array_append("prefix", col("item")).alias("items"),
        "n",
        try_divide("n", lit(n_baskets)).alias("support"),
    )


def _extend_prefixes(
    suffixes: DataFrame, frequent: DataFrame, frequent_bytes: int
) -> DataFrame:
    """Extend each prefix by each frequent suffix item, keeping the frequent items that follow."""
    # A prefix has at most (mean basket length / min_share) frequent items.
    items_by_prefix = frequent.groupBy("prefix").agg(
        collect_list("item").alias("allowed")
    )
    joined = lookup_join(
        suffixes, items_by_prefix, ["prefix"], lookup_bytes=frequent_bytes
    )
    frequent_items = F.filter("rest", lambda item: array_contains("allowed", item))
    pruned = joined.select("prefix", frequent_items.alias("rest"), "n")
    extended = pruned.select("*", posexplode_outer("rest").alias("at", "item")).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("rest", col("at") + 2, F.size("rest")).alias("rest"),
        "n",
    )
    return roll_up(extended.filter(_has_remaining_items()), "prefix", "rest")


def _has_remaining_items() -> Column:
    return F.size("rest") > 0
