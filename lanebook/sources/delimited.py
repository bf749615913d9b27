"""Parse CSV and TSV files with differing headers and possibly malformed lines.

``spark.read.csv`` applies one column order to all files and parses malformed quoting leniently,
which silently misaligns cells. This module takes a DataFrame of numbered lines instead. Each line
is joined to its file's header and validated before being passed to Spark's CSV parser.

Expected format: line 1 is the header. A field is unquoted, or fully enclosed in double quotes with
inner quotes doubled. A byte-order mark and a line's trailing carriage return are ignored.
"""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    explode_outer,
    expr,
    from_csv,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from lanebook.functions.casts import to_type
from lanebook.functions.text import blank_to_null, named, escape_regex
from lanebook.operators.joins import lookup_join
from lanebook.runtime.parallel import ensure_min_parallelism
from lanebook.schema import INT, LONG, TEXT, columns

COMMA, TAB = ",", "\t"

# Spark CSV options for quotes escaped by doubling. The default escape character is a backslash.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Tokens that represent a missing value in exports, in addition to an empty cell.
MISSING_TOKENS = ("NA",)

REJECTED_LINES_SCHEMA = columns(
    file_name=TEXT, line_no=LONG, reason=TEXT, n_fields=INT, line=TEXT
)

# Cap the shared schema's width so one very wide header does not inflate every other file's rows.
_MAX_SHARED_WIDTH = 64

# More header names than this indicates headerless files whose data is being parsed as a header.
MAX_COLUMNS = 10_000


def strip_line_ending(line: Column) -> Column:
    """Remove a trailing carriage return from the line."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def count_occurrences(text: Column, char: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(char)))


def field_count(text: Column, sep: str) -> Column:
    """Return the field count, or null if the quoting is malformed. An empty string is one field.

    Most lines contain no quotes and skip the regular expression.
    """
    record_pattern = (
        rf"\A{_field_pattern(sep)}(?:{escape_regex(sep)}{_field_pattern(sep)})*+\z"
    )
    outside_quotes = regexp_replace(text, '"[^"]*+"', "")
    n_separators = when(~text.contains('"'), count_occurrences(text, sep))
    return (
        n_separators.when(
            text.rlike(record_pattern), count_occurrences(outside_quotes, sep)
        )
        + 1
    )


def with_headers(files: DataFrame, lines: DataFrame, sep: str) -> DataFrame:
    """Add each file's ``header`` as an array of column names, or null if missing or malformed.

    ``files`` has one row per file and only the key columns that identify a file in ``lines``.
    """
    return files.join(read_headers(lines, sep), files.columns, "left")


def read_headers(lines: DataFrame, sep: str) -> DataFrame:
    """Return the key columns and parsed ``header`` of each file with a well-formed header."""
    text = regexp_replace(strip_line_ending(col("line")), r"\A\x{FEFF}", "")
    header_lines = lines.filter(
        (col("line_no") == 1) & field_count(text, sep).isNotNull()
    )
    return header_lines.withColumn("header", _split_fields(text, sep)).drop(
        "line_no", "line"
    )


def collect_columns(header_names: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per header name, raising if it exceeds ``MAX_COLUMNS``."""
    rows = header_names.take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"The headers have over {MAX_COLUMNS} names. Do all files have a header?"
        )
    return rows


def with_layout(headers: DataFrame, names: Collection[str]) -> DataFrame:
    """Replace ``header`` with its length ``n_columns`` and the ``positions`` of ``names``.

    Positions are 1-based, with 0 for a missing name. Duplicate names use the first occurrence.
    """
    positions = array(*(array_position("header", name).cast("int") for name in names))
    layout = {"n_columns": array_size("header"), "positions": positions}
    return headers.withColumns(layout).drop("header")


def body_lines(lines: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Return the non-header lines joined to ``files``, with their content in ``text``.

    A left join also keeps the lines of files that are not in ``files``.
    """
    join_keys = [name for name in files.columns if name in lines.columns]
    data_lines = ensure_min_parallelism(lines).filter(col("line_no") > 1)
    body = lookup_join(data_lines, files, join_keys, how, salt_by=["line_no"])
    return body.withColumn("text", strip_line_ending(col("line")))


def is_well_formed(sep: str) -> Column:
    """Return whether ``text`` has valid quoting and as many fields as its header, ``n_columns``."""
    return field_count(col("text"), sep) == col("n_columns")


def with_reject_reason(
    rejected: DataFrame, sep: str, has_valid_header: Column
) -> DataFrame:
    """Add ``n_fields`` and the first applicable ``reason`` to each rejected line."""
    n_fields = col("n_fields")
    n_columns = col("n_columns")
    reason = (
        when(~has_valid_header, "header")
        .when(n_fields < n_columns, "too_few_fields")
        .when(n_fields > n_columns, "too_many_fields")
        .otherwise("quoting")
    )
    actual_count = when(has_valid_header, field_count(col("text"), sep))
    return rejected.withColumn("n_fields", actual_count).withColumn("reason", reason)


def with_cells(
    records: DataFrame,
    files: DataFrame,
    sep: str,
    *transforms: Callable[[Column], Column],
) -> DataFrame:
    """Parse each well-formed ``text`` into a ``cells`` array, with empty cells as null.

    All files share one string schema, sized to the widest header up to ``_MAX_SHARED_WIDTH``.
    Shorter records are padded, and records the parser cannot handle fall back to a regex split. An
    empty cell is prepended so that data cells are 1-based, like ``positions``, and index 0 is null.

    The ``transforms`` are applied to each cell in order. Applying them to the array rather than
    per column keeps the generated code small enough for the JVM to compile.
    """
    text = col("text")
    n_columns = col("n_columns")
    widths = files.select(n_columns).filter(n_columns <= _MAX_SHARED_WIDTH)
    (width,) = widths.orderBy(n_columns.desc()).first() or (1,)
    schema = columns(**{f"cell_{index}": TEXT for index in range(width + 1)})
    padded = concat(lit(sep), text, repeat(lit(sep), width - n_columns))
    options = {**QUOTE_OPTIONS, "sep": sep, "maxColumns": str(width + 2)}
    # The parser treats NUL and U+FFFF as end of input and would drop cells.
    needs_fallback = (n_columns > width) | text.contains("\0") | text.contains("\uffff")
    row = when(~needs_fallback, from_csv(padded, schema.simpleString(), options))
    cells = when(col("_row").isNotNull(), array("_row.*")).otherwise(
        transform(_split_fields(padded, sep), blank_to_null)
    )
    parsed = records.withColumn("_row", row).withColumn(
        "cells", reduce(transform, transforms, cells)
    )
    # The generator blocks predicate pushdown, which would re-parse the line for every filter.
    return parsed.withColumn("cells", explode_outer(array("cells"))).drop("_row")


def project_cells(names: Collection[str]) -> list[Column]:
    """Return one column per name, in ``with_layout`` order; null where a file lacks the column."""
    return [
        expr(f"get(cells, get(positions, {i}))").alias(name)
        for i, name in enumerate(names)
    ]


def missing_to_null(cell: Column, missing: Collection[str] = MISSING_TOKENS) -> Column:
    return when(~cell.isin("", *missing), cell)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their types in ``schema``, counting failures in ``n_bad_cells``."""
    casts = {
        field.name: to_type(named(field.name), field.dataType)
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    n_non_null = sum((named(name).isNotNull().cast("int") for name in casts), lit(0))
    converted = df.withColumn("n_bad_cells", n_non_null).withColumns(casts)
    return converted.withColumn("n_bad_cells", col("n_bad_cells") - n_non_null)


def _split_fields(text: Column, sep: str) -> Column:
    """Split a validly quoted record of any width into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))

    field_and_separator = lit(f"({_field_pattern(sep)}){escape_regex(sep)}")
    fields = regexp_extract_all(concat(text, lit(sep)), field_and_separator)
    return transform(fields, unquote)


def _field_pattern(sep: str) -> str:
    if len(sep.encode()) != 1 or sep in '"\r\n':
        raise ValueError(
            f"The separator must be one plain ASCII character, not {sep!r}."
        )
    # Possessive quantifiers never backtrack, which avoids stack overflows on very long fields.
    return rf'(?:(?:"[^"]*+")++|[^"{escape_regex(sep)}]*+)'
