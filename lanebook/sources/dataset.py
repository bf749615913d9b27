"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DateType

from lanebook.operators.rows import create_literal_df
from lanebook.runtime import files
from lanebook.schema import (
    LONG,
    MODEL_SCHEMAS,
    ORDERED_RECORD_SCHEMA,
    TEXT,
    TIMESTAMP,
    columns,
)

SCHEMAS = {
    "inspection_records": ORDERED_RECORD_SCHEMA,
    "landing_lines": columns(
        file_name=TEXT, landed_at=TIMESTAMP, line_no=LONG, line=TEXT
    ),
    "cleaned_lines": columns(file_name=TEXT, line_no=LONG, line=TEXT),
    "recipes": columns(recipe_name=TEXT, recipe_json=TEXT),
    "category_labels": columns(category=TEXT, legend=TEXT),
    "spelling_reviews": columns(
        review_id=LONG,
        reviewed_on=DateType(),
        header_name=TEXT,
        spelling_a=TEXT,
        spelling_b=TEXT,
        merged=BooleanType(),
    ),
    **{f"stored_{table}": schema for table, schema in MODEL_SCHEMAS.items()},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid inferring it from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table does not exist."""
    if files.exists(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    return create_literal_df(spark, [], SCHEMAS[name])


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, flat inspection records."""
    return read_table(spark, data_dir, "inspection_records")


def read_stored_model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the seven tables written by previous loads, keyed by model table name."""
    return {
        table: read_table(spark, data_dir, f"stored_{table}") for table in MODEL_SCHEMAS
    }
