"""Parse and validate (recipe_name, recipe_json) tables of any size, tolerating malformed JSON."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    forall,
    from_json,
    json_array_length,
    lit,
    posexplode,
    regexp_replace,
    transform,
    when,
)

from lanebook.recipes import steps
from lanebook.runtime import files

_STEP_SCHEMA = """
    op string,
    columnName string,
    expression string,
    edits array<struct<
        `from`: array<string>, `to`: string, fromBlank: boolean, fromError: boolean
    >>,
    engineConfig struct<
        mode: string,
        facets: array<struct<selectError: boolean, omitBlank: boolean, omitError: boolean>>
    >
"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_recipe_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per JSON file at ``path``, using the file stem as the recipe name."""
    return spark.read.text(files.escape_glob(path), wholetext=True).select(
        regexp_replace("_metadata.file_name", r"\.[^.]*\z", "").alias("recipe_name"),
        regexp_replace("value", r"\A\x{FEFF}", "").alias("recipe_json"),
    )


def parse_step_metadata(recipe_json: Column) -> Column:
    """Parse a recipe's steps, dropping the ``edits`` field."""
    return transform(_parse_steps(recipe_json), lambda step: step.dropFields("edits"))


def extract_edit_rules(recipes: DataFrame) -> DataFrame:
    """Return one row per source spelling in a mass edit, with its 1-based positions and target.

    Duplicate and conflicting entries are preserved so they can be inspected.
    """
    step = col("step")
    edits = (
        _explode_steps(recipes)
        .filter(step["op"] == steps.MassEdit.op)
        .select(
            "recipe_name",
            "step_no",
            step["columnName"].alias("header_name"),
            posexplode(step["edits"]).alias("edit_index", "edit"),
        )
    )
    entries = edits.select(
        "*", posexplode("edit.from").alias("from_index", "from_value")
    )
    return entries.select(
        "recipe_name",
        "step_no",
        (col("edit_index") + 1).alias("edit_no"),
        (col("from_index") + 1).alias("from_no"),
        "header_name",
        "from_value",
        col("edit.to").alias("to_value"),
    )


def validate(recipes: DataFrame) -> DataFrame:
    """Flag valid recipes and count their total, unknown and unsupported steps and their conflicts.

    A conflict is a spelling with multiple targets in one step. All counts are null if the recipe
    is not a JSON array of objects.
    """
    conflicts = (
        extract_edit_rules(recipes)
        .dropna(subset="from_value")
        .groupBy("recipe_name", "step_no", "from_value")
        .agg((F.min("to_value") != F.max("to_value")).alias("conflict"))
        .groupBy("recipe_name")
        .agg(count_if("conflict").cast("int").alias("n_conflicts"))
    )
    parsed_df = recipes.select(
        "recipe_name", _parse_steps(col("recipe_json")).alias("steps")
    )
    step_counts = parsed_df.select(
        "recipe_name",
        array_size("steps").alias("n_steps"),
        array_size(F.filter("steps", lambda step: ~_is_known(step))).alias("n_unknown"),
        array_size(F.filter("steps", _is_unsupported)).alias("n_unsupported"),
    )
    n_conflicts = when(col("n_steps").isNotNull(), coalesce("n_conflicts", lit(0)))
    n_errors = col("n_unknown") + col("n_unsupported") + col("n_conflicts")
    summary = step_counts.join(conflicts, "recipe_name", "left").withColumn(
        "n_conflicts", n_conflicts
    )
    return summary.withColumn("valid", n_errors.eqNullSafe(0))


def _parse_steps(recipe_json: Column) -> Column:
    """The array of steps, or null unless the text is exactly one JSON array of objects.

    On its own ``from_json`` accepts a lone object and ignores trailing text. Inside an envelope
    that has to be read to its end, it accepts only trailing text that continues an object. Such
    text cannot also leave an array with one element, which is the second test.
    """
    envelope = concat(lit('{"steps":'), recipe_json, lit(',"complete":true}'))
    parsed_envelope = from_json(
        envelope, "steps array<struct<op: string>>, complete boolean", _STRICT_JSON
    )
    is_single_value = json_array_length(concat(lit("["), recipe_json, lit("]"))) == 1
    is_well_formed = is_single_value & exists(
        array(parsed_envelope),
        lambda x: x["complete"] & forall(x["steps"], lambda s: s.isNotNull()),
    )
    return when(
        is_well_formed,
        from_json(recipe_json, f"array<struct<{_STEP_SCHEMA}>>", _STRICT_JSON),
    )


def _explode_steps(recipes: DataFrame) -> DataFrame:
    exploded_steps = posexplode(_parse_steps(col("recipe_json"))).alias(
        "step_index", "step"
    )
    return recipes.select("recipe_name", exploded_steps).withColumn(
        "step_no", col("step_index") + 1
    )


def _is_known(step: Column) -> Column:
    return step["op"].isin(*steps.KNOWN_OPS).eqNullSafe(True)


def _is_unsupported(step: Column) -> Column:
    def has_any_flag(items: Column, flags: tuple[str, ...]) -> Column:
        return exists(items, lambda item: reduce(or_, (item[flag] for flag in flags)))

    facets = step["engineConfig"]["facets"]
    return _is_known(step) & (
        (step["engineConfig"]["mode"] != steps.SUPPORTED_MODE)
        | ((step["op"] != steps.RemoveRows.op) & (array_size(facets) > 0))
        | has_any_flag(step["edits"], steps.UNSUPPORTED_EDIT_FLAGS)
        | has_any_flag(facets, steps.UNSUPPORTED_FACET_FLAGS)
    )
