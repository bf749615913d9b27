"""Reshaping and deduplicating rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, posexplode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanebook.functions.text import named, split_on, strip
from lanebook.operators.spreading import aggregate_by_key


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name and cast them to ``schema``. Raise if any are missing."""
    if missing := set(schema.names) - set(df.columns):
        raise ValueError(f"Missing columns: {', '.join(sorted(missing))}.")
    return df.to(schema)


def stack_columns(
    df: DataFrame,
    column_names: Sequence[str],
    value_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the listed columns into ``id_cols``, ``column_name`` and a string ``value_col``."""
    string_cols = [named(name).cast("string").alias(name) for name in column_names]
    return df.unpivot(list(id_cols), string_cols, "column_name", value_col)


def split_explode(
    df: DataFrame,
    column: str,
    separator: str,
    token_col: str,
    position_col: str,
    drop_empty: bool = False,
) -> DataFrame:
    """Explode a delimited string into one row per stripped token, with its 1-based position.

    Duplicates are kept, as are empty tokens unless ``drop_empty`` is set. Null yields no rows.
    """
    exploded = df.select(
        "*",
        posexplode(split_on(named(column), separator)).alias(position_col, token_col),
    )
    tokens = exploded.withColumns(
        {position_col: col(position_col) + 1, token_col: strip(col(token_col))}
    )
    return (tokens.where(col(token_col) != "") if drop_empty else tokens).drop(column)


def deduplicate_with_counts(df: DataFrame, order: str) -> DataFrame:
    """Deduplicate on all but the unique ``order`` column, keeping the first row with ``n_copies``.

    Nulls compare equal. Heavily duplicated rows are aggregated before the shuffle.
    """
    keys = [name for name in df.columns if name != order]
    agg_exprs = F.min(order).alias(order), count("*").alias("n_copies")
    deduplicated = aggregate_by_key(
        df, keys, lambda rows: rows.groupBy(*keys).agg(*agg_exprs)
    )
    return deduplicated.select(*df.columns, "n_copies")


def violated_rules(rules: dict[str, Column]) -> Column:
    """Return an array of the rule names whose violation condition is true for the row."""
    return array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
