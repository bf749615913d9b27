"""Helpers for reading shared query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanebook.plans.clean import clean
from lanebook.plans.records import filter_usable
from lanebook.recipes.loading import load_recipe
from lanebook.recipes.steps import Recipe
from lanebook.sources.dataset import read_records, read_table

STANDARD_RECIPE = "standard"
CATALOGUE_RECIPE = "catalogue"
FLEET_RECIPE = "goods_fleet"


def read_saved_recipe(
    spark: SparkSession, data_dir: str, name: str = STANDARD_RECIPE
) -> DataFrame:
    """Read the named recipe's row from the recipes table."""
    return read_table(spark, data_dir, "recipes").filter(col("recipe_name") == name)


def recipe(spark: SparkSession, data_dir: str, name: str = STANDARD_RECIPE) -> Recipe:
    return load_recipe(read_saved_recipe(spark, data_dir, name))


def cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with the standard recipe applied."""
    return clean(read_records(spark, data_dir), recipe(spark, data_dir))


def usable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified records that have both a model and a body type."""
    return filter_usable(read_records(spark, data_dir))
