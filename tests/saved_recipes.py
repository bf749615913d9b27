"""Recipes in their serialized JSON format. All spellings are synthetic test data."""

import json

ROW_ENGINE_CONFIG = {"facets": [], "mode": "row-based"}


def mass_edit(column: str, *edits: tuple[list, str], **overrides) -> dict:
    edit_specs = [
        {"from": old, "fromBlank": False, "fromError": False, "to": new}
        for old, new in edits
    ]
    step = {
        "engineConfig": ROW_ENGINE_CONFIG,
        "columnName": column,
        "expression": "value",
        "edits": edit_specs,
    }
    return {"op": "core/mass-edit", **step, **overrides}


def column_concatenation(
    name: str, left: str, separator: str, right: str, index: int
) -> dict:
    return {
        "op": "core/column-addition",
        "engineConfig": ROW_ENGINE_CONFIG,
        "newColumnName": name,
        "columnInsertIndex": index,
        "baseColumnName": right,
        "onError": "set-to-blank",
        "expression": f"grel:cells['{left}'].value + \"{separator}\" + cells['{right}'].value",
    }


def column_removal(column: str) -> dict:
    return {"op": "core/column-removal", "columnName": column}


def row_removal(column: str, *values: str, **options: bool) -> dict:
    selection = [{"v": {"v": value, "l": value}} for value in values]
    facet = {"type": "list", "columnName": column, "selection": selection, **options}
    return {
        "op": "core/row-removal",
        "engineConfig": {**ROW_ENGINE_CONFIG, "facets": [facet]},
    }


def serialize_recipe(*steps: dict) -> str:
    return json.dumps(steps)


MAKE_MODEL_STEP = column_concatenation("mark&model", "MARK", "|", "MUDEL", 11)

STANDARD_RECIPE = serialize_recipe(
    MAKE_MODEL_STEP,
    mass_edit("MARK", (["ÄCME", "acme"], "AC ME"), (["BOLT."], "BOLT")),
    mass_edit("MARK", (["AC ME", "ACME"], "ACME")),
    column_removal("mark&model"),
    mass_edit("MUDEL", (["X-1", "x1"], "X1"), (["1.0"], "10"), (["10"], "TEN")),
    MAKE_MODEL_STEP,
    row_removal("MUDEL", selectBlank=True),
    row_removal("KERETYYP", selectBlank=True),
)

CATALOGUE_RECIPE = serialize_recipe(
    mass_edit("MARK", (["ÄCME", "ÄCME"], "ACME"), (["ÄCME", "ACME"], "ACME")),
    mass_edit("MUDEL", (["ROVER"], "ROVERS"), (["ROVERS"], "ROVER"), ([""], "UNKNOWN")),
)

GOODS_FLEET_RECIPE = serialize_recipe(
    mass_edit("KATEGOORIA", (["n1"], "N1")),
    row_removal("KATEGOORIA", "N1", "O4", invert=True),
    mass_edit("KERETYYP", (["BOX, COOLED"], "BOX"), (["BOX"], "VAN"), (["-", " "], "")),
    row_removal("YLEVAATUSLIIK", "REPEAT", selectBlank=True),
    column_concatenation("class_body", "KATEGOORIA", "/", "KERETYYP", 2),
    mass_edit("class_body", (["O4/VAN"], "HEAVY/VAN")),
    column_removal("TOOTAJA"),
    column_removal("RIKKED"),
)
