"""Global row numbers and running totals without moving all rows to a single partition.

An unpartitioned window would run in one task. Instead, Spark's distributed sort range-partitions
the rows, the result is materialised to fix the sampled partition boundaries, and each row adds the
totals of the preceding partitions to its partition-local position or sum.

Every ``order_by`` must uniquely order the rows, or the result depends on the input partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from lanebook.operators.joins import make_hot_key_finder
from lanebook.runtime.scratch import materialise

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
ROW_BITS = 33


def largest_first(measure: str, *tie_breaks: str) -> list[Column]:
    """Build a sort order: ``measure`` descending, then ``tie_breaks`` ascending, nulls last."""
    return [desc_nulls_last(measure), *smallest_first(*tie_breaks)]


def smallest_first(*names: str) -> list[Column]:
    """Build an ascending sort order over the given columns, with nulls last."""
    return [asc_nulls_last(name) for name in names]


def row_index_in_partition() -> Column:
    """Return the zero-based row index within each partition."""
    return monotonically_increasing_id() % (1 << ROW_BITS)


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Order,
    start: int = 1,
    *,
    keep: Sequence[str] = ("*",),
    codec: str | None = None,
) -> DataFrame:
    """Prepend a column ``name`` of consecutive row numbers beginning at ``start``.

    Only the ``keep`` columns are retained after the sort, materialised with the Parquet ``codec``.
    """
    sorted_df = _materialise_sorted_partitions(df, order_by, keep, codec)
    if len(sorted_df.inputFiles()) == 1:
        return _numbered(sorted_df, name, lit(start))
    return _numbered(
        sorted_df, name, _lookup_by_partition(_partition_row_offsets(sorted_df)) + start
    )


def number_and_count(
    df: DataFrame, name: str, order_by: Order
) -> tuple[DataFrame, int]:
    """Number rows from 1 like ``number_rows``, and return the result with its row count."""
    sorted_df = _materialise_sorted_partitions(df, order_by)
    offsets = _partition_row_offsets(sorted_df)
    return _numbered(sorted_df, name, _lookup_by_partition(offsets) + 1), offsets[-1]


def running_totals(
    df: DataFrame, order_by: Order, measures: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add a running total for each integer measure, including the current row.

    Returns the DataFrame and the grand totals, both using the names in ``measures``.
    """
    sorted_df = _materialise_sorted_partitions(df, order_by)
    offsets = _partition_prefix_sums(sorted_df, measures)
    window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: _lookup_by_partition(offsets[name]) + F.sum(measure).over(window)
        for name, measure in measures.items()
    }
    grand_totals = {name: totals[-1] for name, totals in offsets.items()}
    # Hash partitioning on the partition id would give some tasks several partitions, others none.
    repartitioned = sorted_df.repartitionById(max(map(len, offsets.values())), "_slice")
    return repartitioned.withColumns(running_sums).drop("_slice", "_row"), grand_totals


def top_k(df: DataFrame, k: int, name: str, order_by: Order) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in a leading column ``name``.

    Each task keeps only its local top ``k``, which avoids a full sort and limits the unpartitioned
    window to at most ``k`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(name), "*"
    )


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], k: int, name: str, order_by: Order
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1. Spark limits before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def with_next_row(
    df: DataFrame,
    key: str,
    order_by: Order,
    where: Column,
    hot_keys: Callable[[], dict[int, int]] | None = None,
) -> DataFrame:
    """Return the rows matching ``where``, each with the next row for its key as a struct ``next``.

    This is a skew-tolerant ``lead``; ``next`` is null for a key's last row. Non-skewed keys need
    one shuffle. Rows with hot keys are spread across tasks and self-joined on their global row
    number. ``hot_keys`` can be a ``make_hot_key_finder`` result for a cheaper DataFrame with the
    same keys, which avoids recomputing ``df`` to detect them.
    """
    salt_counts = (hot_keys or make_hot_key_finder(df, [key]))()
    is_hot = F.hash(key).isin(list(salt_counts))
    next_row = lead(struct(*df.columns)).over(
        Window.partitionBy(key).orderBy(*order_by)
    )
    non_skewed = df.filter(~is_hot).withColumn("next", next_row).filter(where)
    if not salt_counts:
        return non_skewed
    return non_skewed.union(
        _join_next_row_by_position(df.filter(is_hot), key, order_by, where)
    )


def _join_next_row_by_position(
    df: DataFrame, key: str, order_by: Order, where: Column
) -> DataFrame:
    numbered = number_rows(df, "_position", [key, *order_by])
    next_rows = numbered.select(
        (col("_position") - 1).alias("_position"), struct(*df.columns).alias("next")
    )
    joined = numbered.filter(where).join(next_rows, "_position", "left")
    same_key = col("next")[key].eqNullSafe(col(key))
    return joined.select(*df.columns, when(same_key, col("next")).alias("next"))


def _materialise_sorted_partitions(
    df: DataFrame,
    order_by: Order,
    keep: Sequence[str] = ("*",),
    codec: str | None = None,
) -> DataFrame:
    position_cols = {"_slice": spark_partition_id(), "_row": row_index_in_partition()}
    return materialise(
        df.orderBy(*order_by).select(*keep).withColumns(position_cols), codec=codec
    )


def _numbered(sorted_df: DataFrame, name: str, offset: Column) -> DataFrame:
    return sorted_df.select((offset + col("_row")).alias(name), "*").drop(
        "_slice", "_row"
    )


def _partition_row_offsets(sorted_df: DataFrame) -> list[int]:
    return _partition_prefix_sums(sorted_df, {"rows": lit(1)})["rows"]


def _partition_prefix_sums(
    sorted_df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Return each measure's exclusive prefix sums by partition, followed by its grand total."""
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    # Collects one row per shuffle partition, regardless of table size.
    totals_by_id = {
        row["_slice"]: row for row in sorted_df.groupBy("_slice").agg(*sums).collect()
    }
    totals = [
        totals_by_id.get(index) for index in range(max(totals_by_id, default=-1) + 1)
    ]
    return {
        name: list(
            accumulate(((row[name] or 0) if row else 0 for row in totals), initial=0)
        )
        for name in measures
    }


def _lookup_by_partition(values: list[int]) -> Column:
    # A SQL string sends the whole array to the JVM in one call, even with 100,000 values.
    return expr(f"array({', '.join(f'{value}L' for value in values)})[_slice]")
