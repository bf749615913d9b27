"""Exact quantiles, histograms and correlations that scale to large datasets."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    least,
    lit,
    min_by,
    percentile,
    posexplode,
    when,
)

from lanebook.functions.numbers import pearson
from lanebook.functions.text import named, quote_identifier
from lanebook.operators.joins import CELL_BYTES, lookup_join
from lanebook.operators.ordering import running_totals
from lanebook.operators.shares import count_by
from lanebook.runtime.parallel import parallel_map

# Spark's exact percentile buffers a column in one task, which is fine up to this many values.
SINGLE_TASK_VALUES = 10_000

_SKETCH_ERROR = 1e-3


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact, linearly interpolated quantiles of each column's non-null values.

    Every quantile is None for a column with no non-null values.
    """
    if not cols:
        return {}
    numeric_df = df.select(*(named(name).cast("double").alias(name) for name in cols))
    counts = (
        numeric_df.agg(*(F.count(named(name)).alias(name) for name in cols))
        .first()
        .asDict()
    )
    small_cols = [name for name in cols if 0 < counts[name] <= SINGLE_TASK_VALUES]
    large_counts = {
        name: count for name, count in counts.items() if count > SINGLE_TASK_VALUES
    }

    quantiles = {name: [None] * len(probabilities) for name in cols}
    if small_cols:
        exprs = (
            percentile(named(name), list(probabilities)).alias(name)
            for name in small_cols
        )
        quantiles.update(numeric_df.agg(*exprs).first().asDict())
    if large_counts:
        quantiles.update(_bracketed_quantiles(numeric_df, large_counts, probabilities))
    return quantiles


def mean_and_median(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the non-null count ``n``, the ``mean`` and the exact ``median``."""
    (median,) = exact_quantiles(df, [column], [0.5])[column]
    return df.agg(
        F.count(column).alias("n"),
        avg(column).alias("mean"),
        lit(median).cast("double").alias("median"),
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram: ``bin_no``, ``lower_edge``, ``upper_edge``, ``n``.

    Empty bins are included. The outer bins are centred on the minimum and maximum, and upper edges
    are inclusive. Returns a single bin if all values are equal, and no bins if there are no values.
    """
    if bins < 1:
        raise ValueError(f"bins must be at least 1, not {bins}")
    values = df.select(named(column).cast("double").alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if bins == 1 or low == high:
        return values.groupBy(lit(0).alias("bin_no")).agg(
            F.min("value").alias("lower_edge"),
            F.max("value").alias("upper_edge"),
            F.count("*").alias("n"),
        )

    width = (high - low) / (bins - 1)
    value, bin_no = col("value"), col("bin_no")
    # Division only yields two candidate bins; compare with the reported edge to choose one.
    left_bin = floor((value - low) / width)
    assigned_bin = left_bin + (value > low + (left_bin + 0.5) * width).cast("int")
    counts = count_by(values, assigned_bin.cast("int").alias("bin_no"))
    all_bins = df.sparkSession.range(0, bins, 1, 1).select(
        col("id").cast("int").alias("bin_no")
    )
    # The broadcast side has at most one row per bin.
    return all_bins.join(broadcast(counts), "bin_no", "left").select(
        "bin_no",
        (low + (bin_no - 0.5) * width).alias("lower_edge"),
        (low + (bin_no + 0.5) * width).alias("upper_edge"),
        coalesce("n", lit(0)).alias("n"),
    )


def correlations(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the count ``n`` of complete pairs, ``pearson`` and ``spearman``.

    Ties get their average rank. Both coefficients are null if either column is constant.
    """
    pairs = df.select(named(x).alias("x"), named(y).alias("y")).dropna()

    def compute_mean_ranks(name: str) -> tuple[str, DataFrame, int]:
        measures = {"up_to": col("n"), "values": lit(1)}
        ranked, totals = running_totals(count_by(pairs, name), [name], measures)
        rank = (col("up_to") - (col("n") - 1) / 2).alias(f"{name}_rank")
        return name, ranked.select(name, rank), 3 * CELL_BYTES * totals["values"]

    ranked = pairs
    for name, ranks, size in parallel_map(
        df.sparkSession, compute_mean_ranks, pairs.columns
    ):
        ranked = lookup_join(ranked, ranks, [name], lookup_bytes=size)
    return ranked.agg(
        F.count("*").alias("n"),
        pearson(col("x"), col("y")).alias("pearson"),
        pearson(col("x_rank"), col("y_rank")).alias("spearman"),
    )


def _bracketed_quantiles(
    df: DataFrame, counts: Mapping[str, int], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of large columns without a single-task buffer or a full sort.

    An approximate quantile sketch brackets each quantile. Values outside the brackets are only
    counted; those inside go through a distributed sort by column and then by value.
    """
    margin = 3 * _SKETCH_ERROR + 2 / SINGLE_TASK_VALUES
    bounds = (p + offset for p in sorted(probabilities) for offset in (-margin, margin))
    brackets = df.approxQuantile(
        [quote_identifier(name) for name in counts],
        [min(max(p, 0.0), 1.0) for p in bounds],
        _SKETCH_ERROR,
    )
    coarsened = array(*map(_coarsen_outside_brackets, map(named, counts), brackets))
    melted = df.select(posexplode(coarsened).alias("column_no", "value")).dropna()
    ranked, _ = running_totals(
        count_by(melted, *melted.columns), melted.columns, {"end": col("n")}
    )

    def value_at(index: int) -> Column:
        return min_by("value", when(col("end") > index, col("end")))

    def interpolate_quantile(start: int, count: int, p: float) -> Column:
        position = (count - 1) * p
        low, high = (
            value_at(start + round_fn(position)) for round_fn in (math.floor, math.ceil)
        )
        return low + (high - low) * (position % 1)

    offsets = dict(zip(counts, accumulate(counts.values(), initial=0), strict=False))
    exprs = (
        array(
            *(interpolate_quantile(offsets[name], count, p) for p in probabilities)
        ).alias(name)
        for name, count in counts.items()
    )
    return ranked.agg(*exprs).first().asDict()


def _coarsen_outside_brackets(value: Column, edges: Sequence[float]) -> Column:
    """Keep values inside the brackets and collapse each gap to a single placeholder value.

    The mapping is monotonic, so the values at the bracketed positions are unchanged.
    """
    coarsened = when(value.isNotNull(), edges[0])
    for low, high in zip(edges[::2], edges[1::2], strict=True):
        coarsened = when(value >= low, least(value, lit(high))).otherwise(coarsened)
    return coarsened
