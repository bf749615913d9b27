"""Data cleaning operations used as recipe steps."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from lanebook.functions.text import is_blank, named
from lanebook.operators.joins import CELL_BYTES, lookup_join
from lanebook.operators.rows import create_literal_df
from lanebook.schema import TEXT, columns

# Value replacements: a mapping, or a (from_value, to_value) DataFrame with unique from_value.
Edits = Mapping[str, str] | DataFrame


def to_edit_table(spark: SparkSession, edits: Edits) -> DataFrame:
    """Convert either form of ``edits`` to a (from_value, to_value) DataFrame."""
    if isinstance(edits, DataFrame):
        return edits.select("from_value", "to_value")
    return create_literal_df(
        spark, edits.items(), columns(from_value=TEXT, to_value=TEXT)
    )


def mass_edit(
    df: DataFrame, column: str, edits: Edits, row_key: Sequence[str] = ()
) -> DataFrame:
    """Replace values in ``column`` that exactly match an edit. Replacements are not chained.

    Uses a hash join, so the cost per row does not grow with the number of edits; a map literal
    would need a linear scan. Non-string values are compared as strings and keep their type.
    ``row_key`` lists columns that uniquely identify a row, used to salt skewed values.
    """
    # Grouping tells Spark the join key is unique, so it skips the join if the column is unused.
    grouped = to_edit_table(df.sparkSession, edits).groupBy(
        F.col("from_value").alias("_spelling")
    )
    rules = grouped.agg(F.min("to_value").alias("_target"))
    size = None
    if not isinstance(edits, DataFrame):
        size = sum(
            3 * CELL_BYTES + len((old + new).encode()) for old, new in edits.items()
        )
    keyed = df.withColumn("_spelling", named(column).cast("string"))
    joined = lookup_join(
        keyed, rules, ["_spelling"], "left", lookup_bytes=size, salt_by=row_key
    )
    edited = coalesce("_target", "_spelling").try_cast(df.schema[column].dataType)
    return joined.withColumn(column, edited).drop("_spelling", "_target")


def add_column(
    df: DataFrame,
    name: str,
    value: Column | str,
    index: int,
    null_on_error: bool = True,
) -> DataFrame:
    """Insert a computed column, given as a Column or Spark SQL, at the zero-based ``index``.

    With ``null_on_error``, rows where the expression fails (e.g. an invalid cast, overflow or
    division by zero) get null. Spark may evaluate a repeated subexpression outside that guard, so
    write repeated subexpressions with ``try_cast``, ``try_divide`` or similar.
    """
    existing_cols = [named(col_name) for col_name in df.columns]
    new_col = expr(value) if isinstance(value, str) else value
    if null_on_error:
        new_col = _null_on_error(df.sparkSession, new_col)
    return df.select(
        *existing_cols[:index], new_col.alias(name), *existing_cols[index:]
    )


def selection(
    column: str, values: Collection[str] = (), blank: bool = True, invert: bool = False
) -> Column:
    """Build a non-null predicate matching ``values`` and, with ``blank``, null or empty values."""
    col = named(column)
    predicate = is_blank(col) if blank else lit(False)
    if values:
        predicate |= col.isNotNull() & col.cast("string").isin(*values)
    return ~predicate if invert else predicate


def remove_rows(
    df: DataFrame,
    column: str,
    values: Collection[str] = (),
    blank: bool = True,
    invert: bool = False,
) -> DataFrame:
    """Remove rows matching ``selection``: by default, those where ``column`` is blank."""
    return df.filter(~selection(column, values, blank, invert))


def _null_on_error(spark: SparkSession, value: Column) -> Column:
    """Wrap an expression in Catalyst's ``TryEval``, as Spark's own ``try_*`` functions do."""
    sql = spark._jvm.org.apache.spark.sql
    try_expr = sql.catalyst.expressions.TryEval(
        spark._jsparkSession.expression(value._jc)
    )
    return Column(sql.classic.ExpressionUtils.column(try_expr))
