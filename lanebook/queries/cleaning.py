"""Queries that apply and validate recipes, and run data quality checks on the records."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct

from lanebook.operators.ordering import top_k
from lanebook.operators.rows import deduplicate_with_counts
from lanebook.operators.shares import frequency_tables
from lanebook.plans import quality
from lanebook.plans.clean import clean, with_source_headers
from lanebook.queries import inputs
from lanebook.queries.inputs import CATALOGUE_RECIPE, FLEET_RECIPE, STANDARD_RECIPE
from lanebook.recipes import documents, tracing
from lanebook.recipes.steps import Recipe
from lanebook.runtime.scratch import scratch_path
from lanebook.sources.dataset import read_records, read_table
from lanebook.sources.tables import replace_table

_FACET_COLUMNS = (
    "station_code",
    "kind",
    "decision",
    "make",
    "model",
    "category",
    "body_type",
)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard recipe to all records and write the cleaned table.

    The recipe standardises make and model spellings, adds ``make_model`` and drops records
    without a model or a body type. It does not deduplicate records or trim values.
    """
    return replace_table(
        inputs.cleaned_records(spark, data_dir), scratch_path(spark, "cleaned")
    )


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six cleaned records in source order."""
    return top_k(inputs.cleaned_records(spark, data_dir), 6, "row_no", ["src_order"])


def apply_fleet_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the goods-fleet recipe, which filters rows and adds, edits and drops columns."""
    return clean(
        read_records(spark, data_dir), inputs.recipe(spark, data_dir, FLEET_RECIPE)
    )


def apply_large_edit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise makes and models using the spelling catalogue, and flag changed records.

    The output has exactly one row per input record, regardless of catalogue size.
    """
    make_and_model = struct("make", "model")
    records = read_records(spark, data_dir).withColumn("before", make_and_model)
    edited = clean(records, inputs.recipe(spark, data_dir, CATALOGUE_RECIPE))
    changed = make_and_model != col("before")
    return edited.select("src_order", "make", "model", changed.alias("changed"))


def read_edit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the mass edits from all recipes into a single rule table.

    Each row holds a source spelling, its replacement and its position in the recipe. A recipe that
    is not a JSON array of objects produces no rows.
    """
    return documents.extract_edit_rules(read_table(spark, data_dir, "recipes"))


def validate_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each recipe for malformed JSON, unknown steps, unsupported options and conflicts.

    Validating up front is much cheaper than failing partway through a large run.
    """
    return documents.validate(read_table(spark, data_dir, "recipes"))


def recipe_step_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows, output rows and changed cells for each step of the three recipes in use.

    Use this to spot steps that drop far more rows than expected or have no effect.
    """
    names = (STANDARD_RECIPE, CATALOGUE_RECIPE, FLEET_RECIPE)
    return _trace_recipes(spark, data_dir, names, tracing.step_effects)


def edit_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records matched by each spelling rule. A rule with no matches is stale.

    Matches are counted on the input to the rule's step, after earlier edits have been applied.
    """
    names = (STANDARD_RECIPE, CATALOGUE_RECIPE)
    return _trace_recipes(spark, data_dir, names, tracing.rule_usage).drop(
        "header_name"
    )


def value_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for the text columns, to help choose values to edit or remove.

    Nulls and empty strings are counted together under a null value.
    """
    return frequency_tables(read_records(spark, data_dir), _FACET_COLUMNS)


def drop_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, keeping the first occurrence of each and adding an occurrence count.

    Records are duplicates if all thirteen columns match exactly, treating nulls as equal.
    """
    return deduplicate_with_counts(read_records(spark, data_dir), "src_order")


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that cannot be cleaned, linked or rated, and return their violations.

    The result has one row per record and violated rule. Valid records go to a separate table.
    """
    output_dir = scratch_path(spark, "validated")
    records = read_records(spark, data_dir)
    quarantine = quality.quarantine_invalid_records(
        records, f"{output_dir}/sound", f"{output_dir}/quarantine"
    )
    return quarantine.select("src_order", explode("broken_rules").alias("rule_name"))


def _trace_recipes(
    spark: SparkSession,
    data_dir: str,
    names: tuple[str, ...],
    trace: Callable[[DataFrame, Recipe], DataFrame],
) -> DataFrame:
    records = with_source_headers(read_records(spark, data_dir))
    traces = {
        name: trace(records, inputs.recipe(spark, data_dir, name)) for name in names
    }
    labelled = (
        df.select(lit(name).alias("recipe_name"), "*") for name, df in traces.items()
    )
    return reduce(DataFrame.unionByName, labelled)
