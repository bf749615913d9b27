"""Tests for loading, merging and repairing the relational model, using nine hand-checked records."""

import pytest
from pyspark.sql.functions import col

from lanebook.operators.keys import check_keys
from lanebook.plans import load, model, normalise, repair
from lanebook.plans.clean import clean
from lanebook.plans.merge import merge_records
from lanebook.recipes.loading import parse_recipe
from lanebook.runtime.scratch import materialise, unique_name
from lanebook.schema import MODEL_SCHEMAS
from lanebook.sources.dataset import read_stored_model
from tests.saved_recipes import STANDARD_RECIPE
from tests.support import make_records_df, collect_rows, table

SOUTH_STATION = {"station_name": "South", "station_code": "B"}
FLAT_RECORDS = [
    {"decision": "FAILED", "defects": "D1; D2", "make": "ÄCME", "model": "X-1"},
    {"kind": "REPEAT"},
    {"decision": "FAILED", "defects": "D1;", "body_type": "COUPE"},
    {**SOUTH_STATION, "decision": None, "vehicle_id": 11, "make": None},
    {**SOUTH_STATION, "station_name": "South 2", "employee_id": 2, "vehicle_id": 12},
    {"employee_id": None, "decision": "FAILED", "defects": "D3", "vehicle_id": 13},
    {"vehicle_id": None, "decision": "FAILED", "defects": "D4"},
    {"vehicle_id": 14, "model": ""},
    {"vehicle_id": 15, "body_type": None},
]
DAY = "2023-01-01"
LOADED_TABLES = {
    "vehicles": [
        (10, "ACME", "X1", 2001, "M1", "SEDAN"),
        (11, None, "X1", 2001, "M1", "SEDAN"),
        (12, "ACME", "X1", 2001, "M1", "SEDAN"),
        (13, "ACME", "X1", 2001, "M1", "SEDAN"),
    ],
    "stations": [(1, "North", "A"), (2, "South", "B"), (3, "South 2", "B")],
    "employees": [(1,), (2,)],
    "station_employees": [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 2), (5, 2, 3)],
    "inspections": [
        (1, 1, 10, "FAILED", DAY, "REGULAR"),
        (2, 1, 10, "KORRAS", DAY, "REPEAT"),
        (3, 2, 11, None, DAY, "REGULAR"),
        (4, 3, 11, None, DAY, "REGULAR"),
        (5, 4, 12, "KORRAS", DAY, "REGULAR"),
        (6, 5, 12, "KORRAS", DAY, "REGULAR"),
        (7, 1, None, "FAILED", DAY, "REGULAR"),
    ],
    "defects": [(1, "D1"), (2, "D2"), (3, ""), (4, "D3"), (5, "D4")],
    "inspection_defects": [
        (1, 1, 1),
        (2, 1, 2),
        (3, 2, 1),
        (4, 2, 2),
        (5, 3, 1),
        (6, 3, 2),
    ],
}


@pytest.fixture(scope="module")
def cleaned(spark):
    return materialise(
        clean(
            make_records_df(spark, *FLAT_RECORDS), parse_recipe(STANDARD_RECIPE)
        ).coalesce(2)
    )


def collect_tables(tables) -> dict[str, list[tuple]]:
    return {name: collect_rows(df) for name, df in tables.items()}


def get_input_files(tables) -> set[str]:
    return {file for df in tables.values() for file in df.inputFiles()}


def lose_the_cluster(*_):
    raise OSError("cluster lost")


def test_load_builds_and_registers_all_model_tables(spark, tmp_path, cleaned):
    namespace = unique_name("model")
    spark.sql(f"CREATE DATABASE {namespace}")
    target = model.open_model(spark, str(tmp_path), namespace)
    target["employees"].replace(table(spark, "employee_id long", [99]))
    tables = load.load_records(cleaned, target)
    assert (
        collect_tables(
            {name: spark.sql(f"TABLE {namespace}.{name}") for name in MODEL_SCHEMAS}
        )
        == LOADED_TABLES
    )
    exact_matches_df = normalise.build_defect_links(cleaned, tables).filter(
        "exact_match"
    )
    assert collect_rows(exact_matches_df, "defect_id", "inspection_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_load_failure_at_any_step_preserves_old_tables_and_is_resumable(
    spark, tmp_path, cleaned, monkeypatch
):
    target = model.open_model(spark, str(tmp_path))
    old_tables = load.load_records(
        make_records_df(spark, {"vehicle_id": 99, "defects": "old"}), target, "first"
    )
    old_contents = collect_tables(old_tables)
    old_files = get_input_files(old_tables)
    for name in normalise.BUILDERS:
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="cluster lost"
        ):
            patch.setitem(normalise.BUILDERS, name, lose_the_cluster)
            load.load_records(cleaned, target, f"without_{name}")
        assert get_input_files(model.read_model(target)) == old_files
    assert collect_tables(model.read_model(target)) == old_contents

    vehicles_dir = tmp_path / "loads/without_inspections/vehicles"
    completed_files = set(vehicles_dir.iterdir())
    load.load_records(cleaned.repartition(5), target, "without_inspections")
    assert collect_tables(model.read_model(target)) == LOADED_TABLES
    assert set(vehicles_dir.iterdir()) == completed_files

    target.adopt("first")
    assert get_input_files(model.read_model(target)) == old_files


def test_load_is_not_published_when_partial_or_keys_are_invalid(
    spark, tmp_path, cleaned, monkeypatch
):
    target = model.open_model(spark, str(tmp_path))
    target["employees"].replace(table(spark, "employee_id long", [99]))
    partial_tables = load.load_records(cleaned, target, only=["employees"])
    assert collect_tables(partial_tables) == {"employees": [(1,), (2,)]}
    monkeypatch.setitem(
        normalise.BUILDERS, "employees", lambda *_: target["employees"].read()
    )
    with pytest.raises(load.KeyConstraintError, match="station_employees.employee_id"):
        load.load_records(cleaned, target)
    assert not (tmp_path / "current").exists()
    assert collect_rows(target["employees"].read()) == [(99,)]


def test_incremental_merges_match_full_load(spark, tmp_path, cleaned):
    target = model.open_model(spark, str(tmp_path))
    merge_records(cleaned.filter(col("src_order") <= 3), target)
    assert merge_records(cleaned, target)["inspections"] == 5
    assert collect_tables(model.read_model(target)) == LOADED_TABLES


def test_failed_merge_completes_on_retry(spark, tmp_path, cleaned, monkeypatch):
    target = model.open_model(spark, str(tmp_path))
    monkeypatch.setitem(normalise.BUILDERS, "inspections", lose_the_cluster)
    with pytest.raises(OSError, match="cluster lost"):
        merge_records(cleaned, target)
    monkeypatch.undo()
    inserted_counts = merge_records(cleaned, target)
    assert {name for name in inserted_counts if inserted_counts[name]} == {
        "inspections",
        "inspection_defects",
    }
    assert collect_tables(model.read_model(target)) == LOADED_TABLES


def test_merge_reuses_existing_keys_and_never_assigns_orphaned_foreign_keys(
    spark, tmp_path
):
    existing_rows = {
        "stations": [(4, "North", "A"), (6, "North", "A")],
        "station_employees": [(7, 1, 6)],
        "inspections": [(20, 7, 10, "KORRAS", DAY, "REGULAR")],
        "defects": [(3, "D1")],
        "inspection_defects": [(1, 3, 21)],
    }
    tables = {
        name: table(spark, MODEL_SCHEMAS[name].toDDL(), existing_rows.get(name, []))
        for name in MODEL_SCHEMAS
    }
    target = model.write_model(spark, tables, str(tmp_path))
    merge_records(make_records_df(spark, {"defects": "D1"}, {"vehicle_id": 11}), target)
    assert collect_tables({name: target[name].read() for name in existing_rows}) == {
        **existing_rows,
        "inspections": [
            *existing_rows["inspections"],
            (22, 7, 11, "KORRAS", DAY, "REGULAR"),
        ],
        "inspection_defects": [(1, 3, 21), (2, 3, 20)],
    }
    with pytest.raises(
        load.KeyConstraintError, match=r"inspection_defects.inspection_id \(1\)"
    ):
        load.require_valid_keys(model.read_model(target))


def test_repair_is_idempotent(spark, tmp_path, awkward_data):
    stored_tables = read_stored_model(spark, awkward_data)
    repaired_once = model.read_model(
        model.write_model(
            spark, repair.deduplicate_tables(stored_tables), str(tmp_path)
        )
    )
    repaired_twice = {
        name: df.drop("n_copies")
        for name, df in repair.deduplicate_tables(repaired_once).items()
    }
    assert collect_tables(repaired_twice) == collect_tables(repaired_once)
    checks_df = check_keys({**stored_tables, **repaired_once}, model.DECLARED_KEYS)
    inspection_checks_df = checks_df.filter(col("column_name") == "inspection_id")
    assert collect_rows(inspection_checks_df, "n_null", "n_violations") == [
        (0, 0),
        (0, 0),
    ]
