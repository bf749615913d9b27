"""Column profiling: summary statistics with one output row per input column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField

from lanebook.functions.text import named
from lanebook.operators.distribution import exact_quantiles
from lanebook.operators.sketches import distinct_sketch

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A quantile sketch of this size has a maximum rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2048
_MERGE_GROUPS = 1024


def profile(df: DataFrame) -> DataFrame:
    """Profile column types, row and null counts, and numeric min, max, mean and exact quartiles."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    quartiles = exact_quantiles(df, numeric_cols, list(QUARTILES.values()))

    def build_summary(field: StructField) -> Column:
        column = named(field.name)
        numeric_value = (column if field.name in quartiles else lit(None)).cast(
            "double"
        )
        q1, median, q3 = (
            lit(q).cast("double") for q in quartiles.get(field.name, [None] * 3)
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("n"),
            count_if(column.isNull()).alias("n_missing"),
            F.min(numeric_value).alias("min_value"),
            q1.alias("q1"),
            median.alias("median"),
            avg(numeric_value).alias("mean"),
            q3.alias("q3"),
            F.max(numeric_value).alias("max_value"),
        )

    return _aggregate_column_summaries(
        df, [build_summary(field) for field in df.schema]
    )


def sketch_profile(df: DataFrame) -> DataFrame:
    """Count nulls exactly and estimate distinct counts and integer quartiles in a single scan.

    Quartiles are actual column values with full 64-bit precision. Per-task sketches are merged in
    two stages because a large table produces too many for a single task.
    """
    integral_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }

    def build_sketches(name: str) -> Column:
        column = named(name)
        agg_exprs = [
            count_if(column.isNull()).alias("nulls"),
            distinct_sketch(column).alias("distinct"),
        ]
        if name in integral_cols:
            agg_exprs.append(
                kll_sketch_agg_bigint(column, _QUANTILE_SKETCH_SIZE).alias("ranks")
            )
        return struct(*agg_exprs).alias(name)

    def build_summary(name: str) -> Column:
        n_distinct = hll_sketch_estimate(hll_union_agg(named(name)["distinct"]))
        quartiles = dict.fromkeys(QUARTILES, lit(None).cast("long"))
        if name in integral_cols:
            sketch = kll_merge_agg_bigint(named(name)["ranks"], _QUANTILE_SKETCH_SIZE)
            quartiles = {
                label: when(
                    n_distinct > 0, kll_sketch_get_quantile_bigint(sketch, lit(p))
                )
                for label, p in QUARTILES.items()
            }
        return struct(
            lit(name).alias("column_name"),
            coalesce(F.sum(named(name)["nulls"]), lit(0)).alias("n_missing"),
            n_distinct.alias("n_distinct"),
            *(quartile.alias(label) for label, quartile in quartiles.items()),
        )

    groups = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    return _aggregate_column_summaries(
        groups.agg(*map(build_sketches, df.columns)), [*map(build_summary, df.columns)]
    )


def _aggregate_column_summaries(df: DataFrame, summaries: list[Column]) -> DataFrame:
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
