"""Business rules for inspection records, shared across jobs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from lanebook.functions.casts import to_day, to_year_month
from lanebook.functions.text import is_blank, token_set
from lanebook.operators.cleaning import remove_rows
from lanebook.operators.rates import with_outcome_counts
from lanebook.schema import DEFECT_SEPARATOR, PASS_DECISION

# Cleaning drops a record if any of these columns is blank.
REQUIRED_COLUMNS = ("model", "body_type")

MAX_VEHICLE_AGE = 100


def filter_usable(records: DataFrame) -> DataFrame:
    """Return the records that cleaning keeps, for jobs that do not need standardised spellings."""
    return reduce(remove_rows, REQUIRED_COLUMNS, records)


def is_usable() -> Column:
    return reduce(and_, (~is_blank(col(name)) for name in REQUIRED_COLUMNS))


def all_not_null(*col_names: str) -> Column:
    """Return true where none of the given columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))


def failed() -> Column:
    """Return true for any decision other than a pass, or null if the decision is null."""
    return col("decision") != PASS_DECISION


def with_rate_counts(records: DataFrame) -> DataFrame:
    """Add the outcome count columns that the rate operators aggregate."""
    return with_outcome_counts(records, failed())


def inspection_day() -> Column:
    """Parse ``inspected_on`` as a date, returning null if it is invalid."""
    return to_day(col("inspected_on"))


def filter_valid_dates(records: DataFrame) -> DataFrame:
    """Add the parsed date as ``inspection_day`` and drop records without a valid date."""
    return records.withColumn("inspection_day", inspection_day()).dropna(
        subset="inspection_day"
    )


def with_month(records: DataFrame) -> DataFrame:
    """Add ``year_month``, which is null without a valid date."""
    return records.withColumn("year_month", to_year_month(col("inspected_on")))


def vehicle_age() -> Column:
    """Return the years since first registration, or null if unknown or out of range."""
    age = year(inspection_day()) - col("first_reg_year").cast("long")
    return when(age.between(0, MAX_VEHICLE_AGE), age).cast("int")


def defect_set() -> Column:
    """Return a record's distinct non-empty defect codes."""
    return token_set(col("defects"), DEFECT_SEPARATOR)
