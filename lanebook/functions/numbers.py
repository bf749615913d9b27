"""Percentage formatting and correlation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    covar_pop,
    format_string,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def format_percent(count: Column, total: Column, decimals: int = 1) -> Column:
    """Format ``count / total`` like ``6.2%``, rounding half to even; null if ``total`` is 0.

    Takes the two counts rather than their ratio, because scaling before dividing keeps rounding
    ties exact, whereas a ratio such as 0.0285 has no exact floating-point representation.
    """
    scale = 10**decimals
    rounded = bround(try_divide(count.cast("double") * (100 * scale), total))
    return when(rounded.isNotNull(), format_string(f"%.{decimals}f%%", rounded / scale))


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation as an aggregate; null if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))))
