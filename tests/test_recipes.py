import json

import pytest
from pyspark.sql.functions import col, length, lit

from lanebook.functions.spelling import ngram_key, token_key
from lanebook.recipes.documents import read_recipe_files, validate
from lanebook.recipes.drafting import write_draft
from lanebook.recipes.loading import load_recipe, parse_recipe
from lanebook.recipes.steps import (
    AddColumn,
    MassEdit,
    RecipeError,
    RemoveColumn,
    RemoveRows,
    apply_recipe,
)
from lanebook.recipes.tracing import rule_usage, step_effects
from lanebook.sources.dataset import read_table
from tests.saved_recipes import (
    column_concatenation,
    mass_edit,
    row_removal,
    serialize_recipe,
)
from tests.support import collect_rows, table, collect_values


def apply_recipe_to_values(spark, recipe, values) -> list:
    return collect_values(apply_recipe(table(spark, "x string", values), recipe), "x")


def test_edits_apply_once_per_step_to_whole_cells(spark):
    step = MassEdit("x", {"a": "b", "b": "c", "-": ""})
    assert apply_recipe_to_values(spark, [step], ["a", "b", "-", "A", "a ", None]) == [
        "",
        "A",
        "a ",
        "b",
        "c",
        None,
    ]
    assert apply_recipe_to_values(spark, [step, step], ["a"]) == ["c"]


def test_numbers_are_edited_as_text_and_keep_their_type(spark):
    recipe = [MassEdit("x", {"19": "2019", "0": ""})]
    years_df = apply_recipe(table(spark, "x int", [0, 19, 2001]), recipe)
    assert collect_values(years_df, "x") == [2001, 2019, None]


@pytest.mark.parametrize(
    ("step", "kept"),
    [
        (RemoveRows("x"), [" ", "-"]),
        (RemoveRows("x", ["-"], blank=False), ["", " ", None]),
        (RemoveRows("x", ["-"], blank=False, invert=True), ["-"]),
        (RemoveRows("x", ["-"], invert=True), ["", "-", None]),
    ],
)
def test_row_removal_is_null_safe(spark, step, kept):
    assert apply_recipe_to_values(spark, [step], [None, "", " ", "-"]) == kept


def test_column_index_ignores_passthrough_columns(spark):
    df = table(spark, "no int, `a.1` string, b int", [(1, "x", 2), (2, None, 3)])
    recipe = parse_recipe(
        serialize_recipe(column_concatenation("both", "a.1", "|", "b", 1))
    )
    result_df = apply_recipe(
        df, [*recipe, AddColumn("last", "b + 1", 99)], carry=["no"]
    )
    assert result_df.columns == ["no", "a.1", "both", "b", "last"]
    assert collect_rows(result_df) == [(1, "x", "x|2", 2, 3), (2, None, None, 3, 4)]


def test_unsupported_formula_requires_spark_expression(spark):
    text = serialize_recipe(
        {
            **column_concatenation("size", "x", "", "x", 0),
            "expression": "grel:value.length()",
        }
    )
    with pytest.raises(RecipeError, match="needs a Spark expression"):
        parse_recipe(text)
    recipe = parse_recipe(text, {"size": length("x")})
    assert collect_rows(apply_recipe(table(spark, "x string", ["abc"]), recipe)) == [
        (3, "abc")
    ]


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("[", "not JSON"),
        ("{}", "array of objects"),
        (
            serialize_recipe(mass_edit("x"), {"op": "core/text-transform"}),
            "Step 2: unknown kind",
        ),
        (serialize_recipe({"op": "core/column-removal"}), "'columnName' is missing"),
        (serialize_recipe(mass_edit("x", (["a"], "b"), (["a"], "c"))), "two targets"),
        (serialize_recipe(mass_edit("x", ("abc", "d"))), "must be a list"),
        (serialize_recipe(mass_edit("x", (["a"], None))), "not a cell value"),
        (serialize_recipe(mass_edit("x", expression="value.trim()")), "not supported"),
        (
            serialize_recipe(mass_edit("x", engineConfig={"mode": "record-based"})),
            "record-based",
        ),
        (
            serialize_recipe(mass_edit("x", engineConfig={"facets": [{}]})),
            "only a row removal",
        ),
        (
            serialize_recipe(
                mass_edit("x", edits=[{"from": [], "to": "a", "fromBlank": True}])
            ),
            "fromBlank",
        ),
        (serialize_recipe(row_removal("x", selectError=True)), "selectError"),
        (serialize_recipe({"op": "core/row-removal"}), "exactly one list facet"),
    ],
)
def test_parse_rejects_invalid_or_unsupported_recipes(text, problem):
    with pytest.raises(RecipeError, match=problem):
        parse_recipe(text)


def test_validation_agrees_with_parser_on_saved_recipes(spark, sample_data):
    def is_parseable(text: str) -> bool:
        try:
            parse_recipe(text)
        except RecipeError:
            return False
        return True

    recipes_df = read_table(spark, sample_data, "recipes")
    expected = [(name, is_parseable(text)) for name, text in collect_rows(recipes_df)]
    assert collect_rows(validate(recipes_df), "recipe_name", "valid") == expected


@pytest.mark.parametrize(
    "step", [RemoveColumn("y"), MassEdit("y", {}), AddColumn("x", "1", 0)]
)
def test_step_rejects_missing_or_duplicate_column(spark, step):
    with pytest.raises(RecipeError, match="Step 1: column"):
        apply_recipe_to_values(spark, [step], [])


def test_tracing_excludes_rows_removed_by_earlier_steps(spark):
    df = table(spark, "x string", ["a", "a", "b", "c"])
    recipe = [RemoveRows("x", ["c"]), MassEdit("x", {"a": "b", "b": "b", "c": "b"})]
    effects = collect_rows(
        step_effects(df, recipe), "step_no", "rows_in", "rows_out", "cells_changed"
    )
    assert effects == [(1, 4, 3, 0), (2, 3, 3, 2)]
    assert collect_rows(rule_usage(df, recipe), "from_value", "n_hits") == [
        ("a", 2),
        ("b", 1),
        ("c", 0),
    ]
    assert collect_rows(step_effects(df, [])) == collect_rows(rule_usage(df, [])) == []


@pytest.mark.parametrize(("rules_per_file", "n_files"), [(100, 1), (1, 4)])
def test_draft_normalises_variants_regardless_of_file_count(
    spark, tmp_path, rules_per_file, n_files
):
    # "AB CD" outnumbers "ABCD" only once the first pass has merged its variants.
    values = ["AB CD", "ab cd", "CD AB", "ABCD", "ABCD", 'Q"\\', 'q"\\', None]
    passes = [("x", token_key), ("x", ngram_key)]
    write_draft(
        table(spark, "x string", values),
        passes,
        str(tmp_path / "draft"),
        rules_per_file,
    )
    file_contents = [file.read_text() for file in (tmp_path / "draft").glob("part-*")]
    assert [len(json.loads(text)) for text in file_contents] == [2] * n_files
    recipe = load_recipe(read_recipe_files(spark, str(tmp_path / "draft")))
    assert apply_recipe_to_values(spark, recipe, values) == [
        *["AB CD"] * 5,
        *['Q"\\'] * 2,
        None,
    ]


@pytest.mark.parametrize(
    ("parts", "problem"),
    [
        ([], "no such recipe"),
        (
            [serialize_recipe(mass_edit("x")), serialize_recipe(mass_edit("y"))],
            "same steps",
        ),
        (
            [serialize_recipe(row_removal("x")), serialize_recipe(row_removal("x"))],
            "only hold mass edits",
        ),
        (
            [serialize_recipe(mass_edit("x", (["a"], target))) for target in "bc"],
            "two targets",
        ),
    ],
)
def test_load_rejects_missing_or_incompatible_recipe_parts(spark, parts, problem):
    parts_df = table(
        spark, "recipe_name string, recipe_json string", zip("pq", parts, strict=False)
    )
    with pytest.raises(RecipeError, match=problem):
        load_recipe(parts_df)


@pytest.mark.parametrize(
    "formula", ["10 div cast(x as int)", "try_divide(10, try_cast(x as int))"]
)
def test_add_column_returns_null_on_expression_error(spark, formula):
    recipe = parse_recipe(
        serialize_recipe(column_concatenation("y", "x", "", "x", 1)), {"y": formula}
    )
    df = spark.range(3).select(
        lit(["5", "junk", "0"])[col("id").cast("int")].alias("x")
    )
    assert collect_rows(apply_recipe(df, recipe)) == [
        ("0", None),
        ("5", 2),
        ("junk", None),
    ]


@pytest.mark.parametrize("on_error", ["keep-original", "store-error"])
def test_parse_rejects_unsupported_on_error_modes(on_error):
    with pytest.raises(RecipeError, match=on_error):
        parse_recipe(
            serialize_recipe(
                column_concatenation("y", "x", "", "x", 1) | {"onError": on_error}
            )
        )
