"""Schema inference for delimited files, based on a full scan."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    col,
    count_if,
    explode,
    inline,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from lanebook.functions.casts import is_number, to_day, to_integer
from lanebook.runtime.scratch import materialise
from lanebook.sources import delimited


def infer_types(
    lines: DataFrame,
    sep: str = delimited.TAB,
    missing: Collection[str] = delimited.MISSING_TOKENS,
) -> DataFrame:
    """Count the values matching each type per header name, and infer the narrowest common type.

    There is no sampling, so a single non-conforming value in any file widens the type.
    """
    header = col("header")
    # Keep the first occurrence of a duplicate header name and set the others to null.
    deduped = transform(
        header, lambda name, i: when(array_position(header, name) > i, name)
    )
    files = materialise(delimited.read_headers(lines, sep)).withColumns(
        {"n_columns": array_size(header), "header": deduped}
    )
    body = delimited.body_lines(lines, files).filter(delimited.is_well_formed(sep))
    named_cells = arrays_zip(header, F.slice("cells", 2, col("n_columns")))
    cells = (
        delimited.with_cells(body, files, sep)
        .select(inline(named_cells).alias("header_name", "cell"))
        .fillna("", subset="cell")
    )
    # Union in each name with a null placeholder cell so that columns with no data still get a row.
    header_names = files.select(explode("header").alias("header_name"))

    text = col("cell")
    is_missing = text.isin("", *missing)
    counts = (
        cells.unionByName(header_names, allowMissingColumns=True)
        .dropna(subset="header_name")
        .groupBy("header_name")
        .agg(
            count_if(is_missing).alias("n_missing"),
            count_if(~is_missing).alias("n_values"),
            count_if(~is_missing & to_integer(text).isNotNull()).alias("n_integers"),
            count_if(~is_missing & is_number(text)).alias("n_numbers"),
            count_if(~is_missing & to_day(text).isNotNull()).alias("n_dates"),
        )
    )
    n_values = col("n_values")
    inferred_type = (
        when(n_values == 0, "string")
        .when(col("n_integers") == n_values, "bigint")
        .when(col("n_numbers") == n_values, "double")
        .when(col("n_dates") == n_values, "date")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type)


def infer_schema(
    lines: DataFrame,
    sep: str = delimited.TAB,
    missing: Collection[str] = delimited.MISSING_TOKENS,
) -> StructType:
    """Infer a schema, sorted by column name, that ``read_typed`` can apply without failed casts."""
    inferred = infer_types(lines, sep, missing).select("header_name", "inferred_type")
    types = delimited.collect_columns(inferred)
    return StructType(
        [StructField(name, DataType.fromDDL(ddl)) for name, ddl in sorted(types)]
    )
