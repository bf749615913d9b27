"""Concentration metrics (Pareto, Gini) over DataFrames with a volume ``n`` per entity."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    max_by,
    try_divide,
    when,
)

from lanebook.functions.numbers import format_percent
from lanebook.operators.ordering import largest_first, running_totals

# Sums of rank * volume overflow 64 bits long before the counts themselves do.
_WIDE_DECIMAL = "decimal(38,0)"


def pareto_curve(volumes: DataFrame, key: str) -> DataFrame:
    """Rank entities by descending volume and compute cumulative volumes.

    Adds ``rank_no`` (ties broken by key, nulls last), ``cum_n``, the grand total ``n_all``,
    ``share``, ``cum_share`` and ``point_share`` (rank divided by the number of entities).
    """
    measures = {"rank_no": lit(1), "cum_n": col("n")}
    curve, totals = running_totals(
        volumes.select(key, "n"), largest_first("n", key), measures
    )
    n_all = lit(totals["cum_n"]).cast("long")
    return curve.withColumns(
        {
            "n_all": n_all,
            "share": try_divide("n", n_all),
            "cum_share": try_divide("cum_n", n_all),
            "point_share": try_divide("rank_no", lit(totals["rank_no"])),
        }
    )


def pareto_cutoff(curve: DataFrame, at: float) -> DataFrame:
    """Return the last row with ``point_share <= at``, if any, labelled with its ``cum_share``."""
    cutoff = curve.filter(col("point_share") <= at).orderBy(desc("rank_no")).limit(1)
    return cutoff.withColumn(
        "label", format_percent(col("cum_n"), col("n_all"), decimals=0)
    )


def gini(curve: DataFrame) -> DataFrame:
    """Return one row: ``n_holders``, total ``n`` and the uncorrected Gini coefficient ``gini``."""
    return curve.agg(*_gini_aggregates(lit(1), col("rank_no")))


def concentration_by(
    volumes: DataFrame, groups: Sequence[str], key: str, top: float
) -> DataFrame:
    """Compute ``n_holders``, ``n``, ``gini``, ``top_share`` and ``leader`` (top entity) per group.

    ``top_share`` is the share of the ``floor(top * n_holders)`` largest entities, or null if that
    count is zero. Entities with equal volume are grouped into tiers before ranking. A total of N
    has at most sqrt(2N) distinct volumes, which bounds the window size regardless of entity count.
    """
    tiers = volumes.groupBy(*groups, "n").agg(
        count("*").alias("tied"), F.min(key).alias(key)
    )
    window = Window.partitionBy(*groups)
    ranked = tiers.withColumns(
        {
            "last_rank": F.sum("tied").over(window.orderBy(desc("n"))),
            "n_top": floor(F.sum("tied").over(window) * lit(Decimal(str(top)))).cast(
                "long"
            ),
        }
    )
    n_tied = col("tied")
    last_rank = col("last_rank")
    n_in_top = greatest(least(col("n_top") - (last_rank - n_tied), n_tied), lit(0))
    top_share = try_divide(F.sum(n_in_top * col("n")), F.sum(n_tied * col("n")))
    return ranked.groupBy(*groups).agg(
        *_gini_aggregates(n_tied, last_rank),
        when(F.max("n_top") > 0, top_share).alias("top_share"),
        max_by(key, "n").alias("leader"),
    )


def _gini_aggregates(n_tied: Column, last_rank: Column) -> list[Column]:
    """Build Gini aggregates over tiers of ``n_tied`` equal volumes ending at rank ``last_rank``.

    Among H entities in descending order, rank r is above H - r others and below r - 1, so its
    volume has weight H + 1 - 2r in the sum of pairwise differences. This avoids a self-join.
    """
    n_holders = F.sum(n_tied)
    volume = F.sum(n_tied * col("n"))
    scale = n_holders.cast(_WIDE_DECIMAL) * volume
    diff_sum = scale + F.sum(
        (n_tied * col("n")).cast(_WIDE_DECIMAL) * (n_tied - 2 * last_rank)
    )
    return [
        coalesce(n_holders, lit(0)).alias("n_holders"),
        coalesce(volume, lit(0)).alias("n"),
        try_divide(diff_sum.cast("double"), scale.cast("double")).alias("gini"),
    ]
