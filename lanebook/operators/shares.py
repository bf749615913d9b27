"""Frequency tables and proportions. Counts are stored in a column named ``n``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, when

from lanebook.functions.numbers import format_percent
from lanebook.functions.text import blank_to_null
from lanebook.operators.joins import lookup_join
from lanebook.operators.ordering import top_k, largest_first
from lanebook.operators.rows import stack_columns


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count ``n`` grouped by ``keys``, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def roll_up(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum counts to the coarser grain given by ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def total(counts: DataFrame) -> Column:
    """Return the sum of all counts as a scalar subquery."""
    return counts.agg(F.sum("n")).scalar()


def most_frequent(column: str) -> Column:
    """Aggregate counts to the value with the highest ``n``. Ties go to the smallest, nulls last.

    Unlike ``mode``, this treats null as a value and can return it as the most frequent.
    """
    return min_by(column, struct(-col("n"), col(column).isNull(), column))


def dominant_value(counts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each key's most frequent ``column`` value, its count ``n_top`` and the total ``n``."""
    return (
        roll_up(counts, *keys, column)
        .groupBy(*keys)
        .agg(
            most_frequent(column).alias(column),
            F.max("n").alias("n_top"),
            F.sum("n").alias("n"),
        )
    )


def shares_with_other_bucket(
    counts: DataFrame, column: str, below: float, other_label: str
) -> DataFrame:
    """Compute each value's share, bucketing those strictly under ``below`` into ``other_label``.

    Bucketing is applied once and includes any existing value equal to ``other_label``. The result
    has ``n``, ``share``, a percentage ``label`` and ``sort_no``, the rank by descending count.
    """
    if not 0 < below <= 1:
        raise ValueError(f"below must be a share above 0, not {below}")
    value_counts = roll_up(counts, column)
    with_total = value_counts.withColumn("n_all", total(value_counts))
    n, n_all = col("n"), col("n_all")
    bucket = when(n / n_all < below, other_label).otherwise(col(column)).alias(column)
    # At most 1 / below values can reach the threshold, so this limit never drops a row.
    ranked = top_k(
        roll_up(with_total, bucket, "n_all"),
        int(1 / below) + 2,
        "sort_no",
        largest_first("n", column),
    )
    share = (n / n_all).alias("share")
    label = format_percent(n, n_all).alias("label")
    return ranked.select(column, "n", share, label, "sort_no")


def label_values(
    df: DataFrame, column: str, labels: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col`` from the ``labels`` lookup table, falling back to the original value."""
    labelled = lookup_join(df, labels.select(column, label_col), [column], "left")
    return labelled.withColumn(label_col, coalesce(label_col, column))


def frequency_tables(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute frequency tables for several columns in one scan. Empty values count as null."""
    unpivoted = stack_columns(df, column_names, "cell")
    counts = count_by(
        unpivoted, "column_name", blank_to_null(col("cell")).alias("facet_value")
    )
    return counts.withColumn("share", col("n") / df.agg(count("*")).scalar())


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return keys covering at least ``min_share`` of the rows, with exact ``n`` and ``n_total``."""
    counts = count_by(df, *keys)
    with_total = counts.withColumn("n_total", total(counts))
    return with_total.filter(col("n") / col("n_total") >= min_share)
