"""Strict casts from strings. Invalid input yields null instead of raising an error.

Spark's built-in casts are too lenient for dirty data: they accept padding, a leading plus and
partial dates such as ``2023-05``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Cast ASCII digits with an optional minus sign to ``data_type``; null on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def is_number(text: Column) -> Column:
    """Check whether the text is an integer of any size with an optional fractional part."""
    return text.rlike(_NUMBER_PATTERN)


def to_day(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def to_year_month(text: Column) -> Column:
    """Extract ``yyyy-MM`` from a date string that ``to_day`` accepts."""
    return when(to_day(text).isNotNull(), substring(text, 1, 7))


def to_type(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type`` using the strict rule for that type."""
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    if isinstance(data_type, FractionalType):
        return when(is_number(text), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return to_day(text)
    return text.try_cast(data_type)
