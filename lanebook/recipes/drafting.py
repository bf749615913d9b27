"""Generate a draft recipe from spelling clusters for manual review before it is run."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from lanebook.operators.shares import roll_up
from lanebook.operators.spellings import KeyFunction, cluster_spellings, count_spellings
from lanebook.recipes.steps import SUPPORTED_MODE, MassEdit
from lanebook.runtime.scratch import materialise, staging_area
from lanebook.sources.tables import safe_overwrite_writer

RULES_PER_FILE = 100_000


def write_draft(
    df: DataFrame,
    passes: Sequence[tuple[str, KeyFunction]],
    path: str,
    rules_per_file: int = RULES_PER_FILE,
) -> None:
    """Run each (column, key function) clustering pass and write one mass-edit step per pass.

    Each pass uses the spellings and counts produced by earlier passes. The output is a directory
    with one JSON recipe. If the rule count exceeds ``rules_per_file``, rules are split across
    files with the same steps, which ``load_recipe`` reads as one recipe.
    """
    with staging_area(df.sparkSession):
        rules = _propose_rules(df, passes)
        n_files = max(math.ceil(rules.count() / rules_per_file), 1)
        recipes = _serialise_recipes(rules, [column for column, _ in passes], n_files)
        safe_overwrite_writer(recipes, path).option("maxRecordsPerFile", 1).text(path)


def _propose_rules(
    df: DataFrame, passes: Sequence[tuple[str, KeyFunction]]
) -> DataFrame:
    column_names = list(dict.fromkeys(column for column, _ in passes))
    all_counts = materialise(count_spellings(df, column_names))
    counts = {
        name: all_counts.filter(col("column_name") == name) for name in column_names
    }
    rules = []
    for step_no, (column, key_fn) in enumerate(passes, start=1):
        clusters = cluster_spellings(counts[column], key_fn).select(
            "spelling", "proposal"
        )
        merges = clusters.filter(col("spelling") != col("proposal"))
        rules.append(merges.withColumn("step_no", lit(step_no)))
        counts_with_proposals = counts[column].join(merges, "spelling", "left")
        spelling = coalesce("proposal", "spelling").alias("spelling")
        counts[column] = roll_up(counts_with_proposals, "column_name", spelling)
    return reduce(DataFrame.unionByName, rules)


def _serialise_recipes(
    rules: DataFrame, step_columns: Sequence[str], n_files: int
) -> DataFrame:
    # Hash-partition rules by spelling so that even a very large cluster is spread across files.
    file_no = pmod(xxhash64("spelling"), lit(n_files)).alias("file_no")
    edit = struct(
        sort_array(collect_list("spelling")).alias("from"),
        lit(False).alias("fromBlank"),
        lit(False).alias("fromError"),
        col("proposal").alias("to"),
    )
    edits = rules.groupBy(file_no, "step_no", "proposal").agg(edit.alias("edit"))
    file_numbers = rules.sparkSession.range(n_files).toDF("file_no")
    recipe = array(
        *(
            _aggregate_mass_edit_step(i, column)
            for i, column in enumerate(step_columns, start=1)
        )
    )
    edits_by_file = edits.unionByName(file_numbers, allowMissingColumns=True).groupBy(
        "file_no"
    )
    return edits_by_file.agg(to_json(recipe, {"pretty": "true"})).drop("file_no")


def _aggregate_mass_edit_step(step_no: int, column: str) -> Column:
    """Return an aggregate expression that builds one mass-edit step in the recipe format."""
    empty_facets = array().cast("array<string>")
    config = struct(empty_facets.alias("facets"), lit(SUPPORTED_MODE).alias("mode"))
    step_edits = collect_list(when(col("step_no") == step_no, col("edit")))
    return struct(
        lit(MassEdit.op).alias("op"),
        config.alias("engineConfig"),
        lit(column).alias("columnName"),
        lit("value").alias("expression"),
        sort_array(step_edits).alias("edits"),
        lit(f"Merge spelling variants of {column}").alias("description"),
    )
