"""Parse saved recipes into executable steps, raising an error on anything unsupported."""

import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, lit

from lanebook.functions.text import named
from lanebook.recipes import documents, steps
from lanebook.recipes.steps import RecipeError
from lanebook.runtime.scratch import materialise

Expressions = Mapping[str, Column | str]

# Edit and facet expressions that return the cell value unchanged.
_IDENTITY_EXPRESSIONS = (None, "value", "grel:value")

# The only formula saved recipes use for new columns: two cells concatenated with a separator.
_CONCAT_CELLS_PATTERN = re.compile(
    r"""grel:\s*cells\['([^']+)'\]\.value\s*\+\s*"([^"\\]*)"\s*\+\s*cells\['([^']+)'\]\.value\s*"""
)


def parse_recipe(
    recipe_json: str, expressions: Expressions | None = None
) -> steps.Recipe:
    """Parse a JSON recipe into steps.

    An added column may concatenate two cells. For any other formula, pass a Spark expression in
    ``expressions``, keyed by the new column's name.
    """
    try:
        raw_steps = json.loads(recipe_json)
    except json.JSONDecodeError as error:
        raise RecipeError(f"The recipe is not JSON: {error}.") from error
    if not isinstance(raw_steps, list) or not all(
        isinstance(step, dict) for step in raw_steps
    ):
        raise RecipeError("A recipe must be a JSON array of objects.")

    recipe = []
    for step_no, step in enumerate(raw_steps, start=1):
        try:
            recipe.append(_parse_step(step, expressions or {}))
        except KeyError as error:
            raise RecipeError(f"Step {step_no}: field {error} is missing.") from error
        except (AttributeError, TypeError, ValueError) as error:
            raise RecipeError(f"Step {step_no}: {error}.") from error
    return recipe


def load_recipe(
    recipe_df: DataFrame, expressions: Expressions | None = None
) -> steps.Recipe:
    """Load a recipe from a (recipe_name, recipe_json) DataFrame, usually with a single row.

    Multiple rows are treated as parts of one recipe, as written by ``write_draft``. Each part has
    the same mass-edit steps and a subset of the edits. Those edits are kept in DataFrames.
    """
    rows = recipe_df.select("recipe_json").take(2)
    if not rows:
        raise RecipeError("There is no such recipe.")
    if len(rows) == 1:
        return parse_recipe(rows[0]["recipe_json"], expressions)
    return _merge_recipe_parts(recipe_df)


def _merge_recipe_parts(parts: DataFrame) -> steps.Recipe:
    metadata_rows = (
        parts.select(documents.parse_step_metadata(col("recipe_json")))
        .distinct()
        .take(2)
    )
    if (
        len(metadata_rows) > 1
        or not documents.validate(parts).filter(~col("valid")).isEmpty()
    ):
        raise RecipeError(
            "The parts of a recipe must be valid and have the same steps."
        )
    step_metadata = metadata_rows[0][0]
    if any(
        step.op != steps.MassEdit.op or step.expression not in _IDENTITY_EXPRESSIONS
        for step in step_metadata
    ):
        raise RecipeError(
            "A recipe in several parts may only hold mass edits of whole cells."
        )

    rules = (
        documents.extract_edit_rules(parts)
        .select("step_no", "from_value", "to_value")
        .distinct()
    )
    rules = materialise(rules)
    target_checks = rules.groupBy("step_no", "from_value").agg(
        ((count("*") == 1) & (count("to_value") == 1)).alias("clear")
    )
    if not target_checks.filter(~col("clear")).isEmpty():
        raise RecipeError(
            "A spelling has two targets, or none, in the parts of the recipe."
        )
    return [
        steps.MassEdit(step.columnName, rules.filter(col("step_no") == step_no))
        for step_no, step in enumerate(step_metadata, start=1)
    ]


def _parse_step(step: dict[str, Any], expressions: Expressions) -> steps.Step:
    op = step.get("op")
    if op not in steps.KNOWN_OPS:
        raise RecipeError(f"unknown kind of step {op!r}")
    config = step.get("engineConfig") or {}
    facets = config.get("facets") or []
    if config.get("mode") not in (None, steps.SUPPORTED_MODE):
        raise RecipeError(f"mode {config['mode']!r} is not supported")
    if op == steps.RemoveRows.op:
        return _parse_row_removal(facets)
    if facets:
        raise RecipeError("only a row removal can have facets")
    if op == steps.MassEdit.op:
        return _parse_mass_edit(step)
    if op == steps.AddColumn.op:
        return _parse_column_addition(step, expressions)
    return steps.RemoveColumn(step["columnName"])


def _parse_mass_edit(step: dict[str, Any]) -> steps.MassEdit:
    _reject_options(step, flags=())
    replacements: dict[str, str] = {}
    for edit in step["edits"]:
        _reject_options(edit, steps.UNSUPPORTED_EDIT_FLAGS)
        if not isinstance(edit["from"], list):
            raise RecipeError("the spellings of an edit must be a list")
        target = _as_text(edit["to"])
        for spelling in map(_as_text, edit["from"]):
            if replacements.setdefault(spelling, target) != target:
                raise RecipeError(f"spelling {spelling!r} has two targets")
    return steps.MassEdit(step["columnName"], replacements)


def _parse_column_addition(
    step: dict[str, Any], expressions: Expressions
) -> steps.AddColumn:
    name = step["newColumnName"]
    index = step["columnInsertIndex"]
    if not isinstance(index, int) or index < 0:
        raise RecipeError(f"{index!r} is not a column index")
    if step.get("onError") not in (None, steps.BLANK_ON_ERROR):
        raise RecipeError(f"onError {step['onError']!r} is not supported")
    if name in expressions:
        return steps.AddColumn(name, expressions[name], index)
    concat_match = _CONCAT_CELLS_PATTERN.fullmatch(step["expression"])
    if not concat_match:
        raise RecipeError(
            f"column {name!r} needs a Spark expression for {step['expression']!r}"
        )
    left, separator, right = concat_match.groups()
    value = concat(
        named(left).cast("string"), lit(separator), named(right).cast("string")
    )
    # String concatenation cannot fail, and omitting the error guard allows predicate pushdown.
    return steps.AddColumn(name, value, index, blank_on_error=False)


def _parse_row_removal(facets: list[dict[str, Any]]) -> steps.RemoveRows:
    if len(facets) != 1 or facets[0].get("type", "list") != "list":
        raise RecipeError("a row removal needs exactly one list facet")
    (facet,) = facets
    _reject_options(facet, steps.UNSUPPORTED_FACET_FLAGS)
    return steps.RemoveRows(
        facet["columnName"],
        values=tuple(
            _as_text(choice["v"]["v"]) for choice in facet.get("selection") or ()
        ),
        blank=bool(facet.get("selectBlank")),
        invert=bool(facet.get("invert")),
    )


def _reject_options(settings: dict[str, Any], flags: tuple[str, ...]) -> None:
    if settings.get("expression") not in _IDENTITY_EXPRESSIONS:
        raise RecipeError(f"expression {settings['expression']!r} is not supported")
    for flag in flags:
        if settings.get(flag):
            raise RecipeError(f"option {flag} is not supported")


def _as_text(value: Any) -> str:
    if not isinstance(value, str | int | float):
        raise RecipeError(f"{json.dumps(value)} is not a cell value")
    return value if isinstance(value, str) else json.dumps(value)
