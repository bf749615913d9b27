"""String helpers for blank values, whitespace and delimited lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    expr,
    lit,
    nullif,
    split,
    transform,
)

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def quote_identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return expr(quote_identifier(name))


def is_blank(cell: Column) -> Column:
    """Check whether a value is null or empty. Whitespace is not blank; the result is never null."""
    return cell.isNull() | (cell.cast("string") == "")


def blank_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def strip(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` would leave tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def escape_regex(text: str) -> str:
    """Escape ``text`` to match literally in a Java regex, including inside a character class."""
    return "".join(char if char.isalnum() else f"\\{char}" for char in text)


def split_on(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty strings."""
    return split(text, escape_regex(separator))


def token_set(text: Column, separator: str) -> Column:
    """Return the distinct, stripped, non-empty tokens of a delimited list."""
    return array_remove(array_distinct(transform(split_on(text, separator), strip)), "")
