"""Generate a small dataset covering the edge cases that the table formats allow.

All data is synthetic, including the deliberately corrupted lines and recipes.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lanebook.schema import COLUMN_TO_HEADER, RECORD_SCHEMA
from lanebook.sources.dataset import SCHEMAS
from tests import saved_recipes
from tests.saved_recipes import mass_edit, row_removal, serialize_recipe
from tests.support import DEFAULT_RECORD, make_landing_rows

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

SAMPLE_VALUES = {
    "station_name": ["North", "North", 'The "Lane", Ltd', "Süd\\", None, ""],
    "station_code": [
        *["A", "B", "mute", None] * 12,
        "",
        " A",
        "007",
        "7",
        "NA",
        "🔧",
        "Ａ",
    ],
    "employee_id": [1, 1, 2, 3, 0, -5, LARGEST, None],
    "inspected_on": [
        *(
            "2023-01-01",
            "2023-01-01",
            "2023-01-02",
            "2024-02-29",
            "2023-11-05",
            "9999-12-31",
        ),
        *(
            "1582-10-10",
            "2023-02-30",
            "2023-1-1",
            "2023-01-01 ",
            "2023-01-01\n",
            "2023-05",
        ),
        *("", None),
    ],
    "kind": ["REGULAR", "REGULAR", "REPEAT", "", None],
    "decision": ["KORRAS", "KORRAS", "KORRAS", "UNFIT", "korras", "KORRAS ", "", None],
    "defects": [
        *(None, None, None, "", ";", "D1", "D1;D2;D3", "D2; D1 ;D1", "\xa0D3\t;d3;"),
        *('a "note",\nwith\tbreaks\r\n;D1', "D4;\x1fD4;\x85D5"),
    ],
    "vehicle_id": [*[10] * 150, *range(11, 300), 0, LARGEST, SMALLEST, *[None] * 20],
    "first_reg_year": [
        2001,
        2001,
        2015,
        2023,
        2024,
        1923,
        1922,
        0,
        9999,
        -(2**31),
        None,
    ],
    "make": [
        "ACME",
        "ÄCME",
        "ÄCME",
        "acme",
        "AC ME",
        "ME AC",
        "MEAC",
        "BOLT.",
        "NA",
        "",
        None,
    ],
    "model": [
        *(
            "X1",
            "X-1",
            "x1",
            "X 1",
            "1 X",
            "1.0",
            "10",
            "-",
            " ",
            "NA",
            "Z",
            "z",
            "",
            None,
        ),
        *(
            "ROVER",
            "ROVERS",
            "ROOVER",
            "RÖVER",
            "RO🔧ER",
            "ORVER",
            "ROVE",
            "ROVER\xa0ROVER",
        ),
    ],
    "category": [
        *["M1"] * 30,
        *["N1"] * 15,
        *[None] * 15,
        "n1",
        "O4",
        "O4",
        "O4",
        "Muud",
        "",
    ],
    "body_type": [*["SEDAN"] * 10, "VAN", "BOX", "BOX, COOLED", "-", " ", "", None],
}

EDGE_CASE_NUMBERS = [
    "2011.0",
    "+1",
    " 7",
    "-0",
    "007",
    "1e3",
    "٣",
    "NA",
    str(LARGEST + 1),
]

RECIPES = {
    "standard": saved_recipes.STANDARD_RECIPE,
    "catalogue": saved_recipes.CATALOGUE_RECIPE,
    "goods_fleet": saved_recipes.GOODS_FLEET_RECIPE,
    "chain": serialize_recipe(
        mass_edit("MARK", *(([f"M{i}"], f"M{i + 1}") for i in range(9)))
    ),
    "loop": serialize_recipe(
        mass_edit("MUDEL", (["Z"], "z"), (["z"], "Z"), (["X1"], "Z"))
    ),
    "conflict": serialize_recipe(
        mass_edit("MARK", (["a", "b"], "c"), (["a"], "d"), (["b"], "c"))
    ),
    "holes": serialize_recipe(
        mass_edit("MARK", ([None, "q"], None), (None, "r")),
        {},
        {"op": "core/mass-edit"},
    ),
    "unsupported": serialize_recipe(
        mass_edit("MARK", engineConfig={"mode": "record-based"}),
        row_removal("MARK", omitBlank=True),
        {"op": "core/text-transform", "engineConfig": {"mode": "record-based"}},
    ),
    "empty": " [ ] ",
    "nothing": "",
    "lone_step": serialize_recipe(mass_edit("MARK", (["a"], "b")))[1:-1],
    "cut_off": saved_recipes.STANDARD_RECIPE[:-1],
    "trailing_text": saved_recipes.CATALOGUE_RECIPE + " etc.",
    "trailing_field": saved_recipes.CATALOGUE_RECIPE + ',"x":1',
    "trailing_end": saved_recipes.CATALOGUE_RECIPE + ',"complete":true}',
    "trailing_array": saved_recipes.CATALOGUE_RECIPE + "],[",
    "stray_number": saved_recipes.CATALOGUE_RECIPE[:-1] + ", 1]",
    "stray_null": saved_recipes.CATALOGUE_RECIPE[:-1] + ", null]",
    "single_quotes": "[{'op': 'core/column-removal'}]",
}


def write_edge_case_data(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {
        "inspection_records": _generate_records(rng),
        "landing_lines": _generate_landing_lines(rng),
        "cleaned_lines": [
            (name, line_no, line)
            for name, _, line_no, line in _generate_file_lines(rng, "\t")
        ],
        "recipes": RECIPES.items(),
        "category_labels": [("M1", "car"), ("Muud", "the rest"), ("L3e", "unused")],
        **_generate_stored_model(rng),
    }
    write_tables(folder, tables)


def write_tables(folder: Path, tables: dict) -> None:
    """Write every dataset table as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(arrow_table, folder / f"{name}.parquet")


def _generate_record(rng: random.Random) -> dict:
    record = {name: rng.choice(values) for name, values in SAMPLE_VALUES.items()}
    return {**record, "decision": None} if record["station_code"] == "mute" else record


def _generate_records(rng: random.Random) -> list[tuple]:
    duplicates = [{**DEFAULT_RECORD, "decision": "UNFIT", "defects": "D1;D2"}] * 3000
    chained_stations = [
        {
            **DEFAULT_RECORD,
            "station_code": f"C{i // 2:02}",
            "employee_id": 100 + (i + 1) // 2,
        }
        for i in range(24)
    ]
    rows = [
        *(_generate_record(rng) for _ in range(6000)),
        *duplicates,
        *chained_stations,
    ]
    positions = rng.sample(range(-(10**6), 10**12), len(rows))
    return [
        (position, *row.values()) for position, row in zip(positions, rows, strict=True)
    ]


def _generate_file_lines(rng: random.Random, sep: str) -> list[tuple]:
    def format_field(value, always_quote: bool) -> str:
        text = "" if value is None else str(value)
        needs_quotes = always_quote or any(char in text for char in f'"{sep}\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_csv(names: list[str], n_records: int, quote_all: bool = False) -> str:
        rows = [[COLUMN_TO_HEADER.get(name, name) for name in names]]
        for _ in range(n_records):
            corrupted_col = rng.choice(
                ["employee_id", "vehicle_id", "first_reg_year", *["none"] * 9]
            )
            values = {**SAMPLE_VALUES, corrupted_col: EDGE_CASE_NUMBERS}
            rows.append([rng.choice(values.get(name, ["1", "2.5"])) for name in names])
        return "\n".join(
            sep.join(format_field(value, quote_all) for value in row) for row in rows
        )

    names = RECORD_SCHEMA.names
    edge_case_lines = [
        "",
        sep * 12,
        sep * 13,
        f'a"b{sep * 12}',
        f'"a"b"{sep * 12}',
        f' "a"{sep * 12}',
        "\r",
    ]
    file_contents = {
        "plain": generate_csv(names, 1500),
        "shuffled": generate_csv(rng.sample([*names, "make_model", "LANE"], 15), 60),
        "quoted": "\N{BYTE ORDER MARK}"
        + generate_csv(names, 40, quote_all=True).replace("\n", "\r\n"),
        "narrow": generate_csv(["model", "body_type", "model", ""], 20),
        "one_column": generate_csv(["make"], 20),
        "broken": "\n".join(
            [
                generate_csv(names, 5),
                *edge_case_lines,
                generate_csv(names, 5),
                f'{sep * 12}"open',
            ]
        ),
        "header_only": generate_csv([*names, "UNUSED"], 0),
        "bad_header": '"' + generate_csv(names, 3),
        "error_page": "<html>\n<p>Not found</p>\n</html>",
    }
    headerless_rows = make_landing_rows("headless", generate_csv(names, 3))[1:]
    return [
        *(
            row
            for name, text in file_contents.items()
            for row in make_landing_rows(name, text)
        ),
        *headerless_rows,
    ]


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    text = "MARK,MUDEL,KERETYYP\nACME,X1,VAN\nBOLT,Z,BOX"
    return [
        *_generate_file_lines(rng, ","),
        *make_landing_rows("again", text, day=2),
        *make_landing_rows("again", text, day=3),
        *make_landing_rows("again", text.replace("VAN", "BUS"), day=4),
        *make_landing_rows("again", text + "\n", day=5),
        *make_landing_rows("again", text, day=6)[:2],
        *make_landing_rows("error_page", text, day=2),
    ]


def _generate_stored_model(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_rows(keys, *columns) -> list[tuple]:
        choices = [
            SAMPLE_VALUES[column] if isinstance(column, str) else column
            for column in columns
        ]
        return [(key, *map(rng.choice, choices)) for key in keys]

    def make_foreign_keys(keys: range) -> list:
        """Return the valid foreign keys plus a null and two orphans: a gap and the next unused key."""
        return [*keys, None, keys[0] + 1, keys[-1] + 1]

    station_ids, station_employee_ids, inspection_ids, defect_ids = (
        range(2, stop, 2) for stop in (40, 80, 1600, 30)
    )
    return {
        "stored_vehicles": generate_rows(
            [*range(5, 100), LARGEST],
            "make",
            "model",
            "first_reg_year",
            "category",
            "body_type",
        ),
        "stored_stations": generate_rows(
            station_ids, ["North", "North", None], ["A", "A", "B", "closed", None]
        ),
        "stored_employees": generate_rows([1, 2, 99]),
        "stored_station_employees": generate_rows(
            station_employee_ids, [1, 1, 2, 77, None], make_foreign_keys(station_ids)
        ),
        "stored_inspections": generate_rows(
            inspection_ids,
            make_foreign_keys(station_employee_ids),
            [10, 10, 11, 4, None],
            ["KORRAS", "UNFIT", None],
            ["2023-01-01", "2023-01-01", "", None],
            ["REGULAR", None],
        ),
        "stored_defects": generate_rows(
            defect_ids, ["D1", "D2", "", None, "padded ", "ä🔧" * 20_000]
        ),
        "stored_inspection_defects": generate_rows(
            range(1, 600),
            make_foreign_keys(defect_ids),
            make_foreign_keys(inspection_ids),
        ),
    }
