"""A recipe that derives numeric columns from raw strings, leaving them blank on error."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, try_subtract

from lanebook.functions.casts import to_day, to_integer
from lanebook.functions.text import named, split_on
from lanebook.plans.clean import clean
from lanebook.recipes.loading import parse_recipe
from lanebook.recipes.steps import BLANK_ON_ERROR, AddColumn
from lanebook.schema import DEFECT_SEPARATOR, COLUMN_TO_HEADER


def with_ages(raw_rows: DataFrame, on_error: str = BLANK_ON_ERROR) -> DataFrame:
    """Append ``reg_year``, the vehicle's ``age`` at the inspection and its ``defects_per_year``.

    Nulls propagate from each step to the next. Negative or implausible ages are kept. An
    unsupported ``on_error`` value is rejected before any rows are read.
    """
    source_cols = ("first_reg_year", "inspected_on", "defects")
    year, date, defects = (named(COLUMN_TO_HEADER[name]) for name in source_cols)
    expressions = {
        "reg_year": to_integer(year, "int"),
        "age": try_subtract(F.year(to_day(date)), "reg_year"),
        "defects_per_year": array_size(split_on(defects, DEFECT_SEPARATOR))
        / col("age"),
    }
    steps = [
        {
            "op": AddColumn.op,
            "newColumnName": name,
            "columnInsertIndex": index,
            "onError": on_error,
        }
        for index, name in enumerate(expressions, start=len(raw_rows.columns))
    ]
    return clean(raw_rows, parse_recipe(json.dumps(steps), expressions))
