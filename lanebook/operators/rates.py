"""Failure rates and adjusted rate comparisons.

These operators work on *outcome counts*: rows with ``n`` (records), ``n_judged`` (records with a
known outcome) and ``n_failed``. The counts are additive, so record-level and pre-aggregated inputs
give the same results, and each rate is a single division of two exact sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    grouping_id,
    lit,
    sqrt,
    struct,
    try_divide,
)

from lanebook.operators.joins import make_hot_key_finder, lookup_join, measure_bytes
from lanebook.runtime.scratch import materialise

COUNT_COLUMNS = ("n", "n_judged", "n_failed")


def with_outcome_counts(df: DataFrame, failed: Column) -> DataFrame:
    """Add outcome counts to each row. ``failed`` is a boolean, null if the outcome is unknown."""
    counts = (lit(True), failed.isNotNull(), failed.eqNullSafe(True))
    return df.withColumns(
        {name: n.cast("long") for name, n in zip(COUNT_COLUMNS, counts, strict=True)}
    )


def sum_outcome_counts() -> list[Column]:
    """Return expressions that sum the three count columns, preserving their names."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def with_fail_rate(counts: DataFrame) -> DataFrame:
    """Add ``fail_rate`` as ``n_failed / n_judged``, or null if no outcomes are known."""
    return counts.withColumn("fail_rate", try_divide("n_failed", "n_judged"))


def rates_by(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute outcome counts and ``fail_rate`` grouped by ``keys``, including null keys."""
    return with_fail_rate(counts.groupBy(*keys).agg(*sum_outcome_counts()))


def has_min_support(above: int) -> Column:
    """Check that a group has strictly more than ``above`` records, to exclude noisy rates."""
    return col("n") > above


def rate_cube(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute rates for every subset of ``keys``. ``rolled_up`` is a bitmask of the omitted keys.

    Pre-aggregates at the finest grain so that the cube expands groups rather than records.
    """
    cube = rates_by(counts, *keys).cube(*keys)
    aggregated = cube.agg(
        grouping_id().cast("int").alias("rolled_up"), *sum_outcome_counts()
    )
    return with_fail_rate(aggregated.select("rolled_up", *keys, *COUNT_COLUMNS))


def expected_failures(counts: DataFrame, key: str, strata: Sequence[str]) -> DataFrame:
    """Return each key's outcome counts and ``expected`` failures at the overall stratum rates."""
    stratified_counts = materialise(rates_by(counts, key, *strata).drop("fail_rate"))
    stratum_rates = materialise(
        rates_by(stratified_counts, *strata).select(*strata, "fail_rate")
    )
    expected = F.sum(col("n_judged") * col("fail_rate")).alias("expected")
    joined = lookup_join(stratified_counts, stratum_rates, strata, null_safe=True)
    return joined.groupBy(key).agg(*sum_outcome_counts(), expected)


def compare_with_peers(counts: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Compare each member's rate with the rest of its group using a two-proportion z-test.

    ``z`` is null if the member has no peers, or if the whole group always or never fails.
    """
    member_rates = materialise(rates_by(counts, group_col, member_col))
    group_rates = rates_by(member_rates, group_col).select(
        group_col, struct(*COUNT_COLUMNS, "fail_rate").alias("whole")
    )
    pooled = col("whole")
    peer_n = pooled["n_judged"] - col("n_judged")
    peer_rate = try_divide(pooled["n_failed"] - col("n_failed"), peer_n)
    inverse_size_sum = try_divide(lit(1), "n_judged") + try_divide(lit(1), peer_n)
    standard_error = sqrt(
        pooled["fail_rate"] * (1 - pooled["fail_rate"]) * inverse_size_sum
    )
    z = try_divide(col("fail_rate") - peer_rate, standard_error)
    joined = lookup_join(member_rates, group_rates, [group_col], null_safe=True)
    return joined.withColumns({"peer_n": peer_n, "peer_rate": peer_rate, "z": z}).drop(
        "whole"
    )


def fit_effects(
    counts: DataFrame, key: str, covariates: Sequence[str], iterations: int
) -> DataFrame:
    """Fit ``rate = effect(key) * effect(covariates)`` and return each key's counts and ``effect``.

    Uses iterative proportional fitting: key effects start at 1, and each iteration refits the
    covariates and then the key. It runs on materialised counts with one row per pair of factor
    levels. Both effect tables have a constant size, so they are measured only once, and hot keys
    are detected at most once per factor.
    """
    pair_counts = materialise(
        rates_by(counts, key, struct(*covariates).alias("other")).drop("fail_rate")
    )
    initial_effects = {
        factor: pair_counts.select(factor).distinct().withColumn("effect", lit(1.0))
        for factor in (key, "other")
    }
    size_bytes = {
        factor: measure_bytes(effects) for factor, effects in initial_effects.items()
    }
    hot_key_finders = {
        factor: make_hot_key_finder(pair_counts, [factor]) for factor in initial_effects
    }
    exposure = F.sum(col("n_judged") * col("effect"))
    effect = coalesce(try_divide(F.sum("n_failed"), exposure), lit(0.0)).alias("effect")

    def refit(factor: str, fixed: str, effects: DataFrame) -> DataFrame:
        lookup = effects.select(fixed, "effect")
        weighted = lookup_join(
            pair_counts,
            lookup,
            [fixed],
            null_safe=True,
            lookup_bytes=size_bytes[fixed],
            hot_keys=hot_key_finders[fixed],
        )
        return weighted.groupBy(factor).agg(*sum_outcome_counts(), effect)

    fitted = pair_counts.groupBy(key).agg(
        *sum_outcome_counts(), lit(1.0).alias("effect")
    )
    for _ in range(iterations):
        fitted = materialise(refit(key, "other", refit("other", key, fitted)))
    return fitted
