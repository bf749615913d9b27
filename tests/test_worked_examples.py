"""Tests that compare query output on small datasets with hand-calculated results."""

from datetime import date
from math import sqrt

import pytest

from lanebook.plans.quality import quarantine_invalid_records
from lanebook.queries import all_queries
from tests.awkward_data import write_tables
from tests.saved_recipes import STANDARD_RECIPE
from tests.support import (
    sort_rows,
    make_landing_rows,
    make_record_rows,
    make_records_df,
    collect_rows,
    collect_values,
)
from tests.test_model import DAY, FLAT_RECORDS, LOADED_TABLES

FAILED_DECISION = {"decision": "FAILED"}
STORED_TABLES = {f"stored_{name}": rows for name, rows in LOADED_TABLES.items()}


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on the given records and additional tables."""

    def run_query(name: str, record_overrides=(), **tables):
        base_tables = {
            "inspection_records": make_record_rows(record_overrides),
            "recipes": [("standard", STANDARD_RECIPE)],
        }
        write_tables(tmp_path, base_tables | tables)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def make_inspection_results(n_total: int, n_failed: int, **overrides) -> list[dict]:
    return [overrides | FAILED_DECISION] * n_failed + [overrides] * (n_total - n_failed)


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in sort_rows(rows)]


def test_lineage_links_each_record_to_every_inspection_of_its_visit(query):
    north_inspections = [("North", "FAILED", "REGULAR"), ("North", "KORRAS", "REPEAT")]
    assert collect_rows(query("record_lineage", FLAT_RECORDS)) == [
        *(
            (src_order, True, *inspection)
            for src_order in (1, 2, 3)
            for inspection in north_inspections
        ),
        (4, True, "South", None, "REGULAR"),
        (4, True, "South 2", None, "REGULAR"),
        (5, True, "South", "KORRAS", "REGULAR"),
        (5, True, "South 2", "KORRAS", "REGULAR"),
        (6, False, None, None, None),
        (7, False, None, None, None),
    ]


def test_exact_lineage_distinguishes_inspection_from_retest(query):
    linked_df = query("exact_record_lineage", FLAT_RECORDS).filter("linked")
    assert collect_rows(linked_df, "src_order", "decision") == [
        *((1, "FAILED"), (2, "KORRAS"), (3, "FAILED")),
        *((4, None), (4, None), (5, "KORRAS"), (5, "KORRAS")),
    ]


def test_reconciliation_accounts_for_all_inspections(query):
    assert collect_rows(query("reconcile_records_and_facts", FLAT_RECORDS)) == [
        ("A", 7, 5, 1, 1, 1, 3, 2),
        ("B", 2, 2, 2, 0, 0, 4, 0),
    ]


def test_audit_detects_schema_drift_malformed_lines_and_content_changes(query):
    # Synthetic data with a truncated line and a malformed header.
    text = "MARK,COLOUR\nACME,red\ncut off"
    deliveries = [
        ("f", text, 1),
        ("f", text, 2),
        ("f", text + ",blue", 3),
        ("g", 'MA"RK\nx', 1),
    ]
    lines = [row for delivery in deliveries for row in make_landing_rows(*delivery)]
    audit_rows = collect_rows(query("audit_landed_files", landing_lines=lines))
    assert [(*row[:4], len(row[4]), *row[5:]) for row in audit_rows] == [
        ("f", 1, 2, 1, 12, ["COLOUR"], True),
        ("f", 2, 2, 1, 12, ["COLOUR"], True),
        ("f", 3, 2, 2, 12, ["COLOUR"], False),
        ("g", 1, 1, 0, 13, [], True),
    ]


def test_validation_reports_every_rule_violation(query):
    invalid_date_records = [
        {"inspected_on": None, "station_code": None},
        {"inspected_on": "2023-02-30"},
    ]
    assert collect_rows(
        query("validate_records", FLAT_RECORDS + invalid_date_records)
    ) == [
        (4, "no_decision"),
        (6, "no_employee"),
        (7, "no_vehicle"),
        (8, "blank_model"),
        (9, "blank_body_type"),
        (10, "no_date"),
        (10, "no_station"),
        (11, "bad_date"),
    ]


def test_validation_writes_valid_records_unchanged(spark, tmp_path):
    quarantine_invalid_records(
        make_records_df(spark, *FLAT_RECORDS),
        f"{tmp_path}/sound",
        f"{tmp_path}/quarantine",
    )
    expected = [row for row in make_record_rows(FLAT_RECORDS) if row[0] in (1, 2, 3, 5)]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/sound")) == expected


def test_facets_group_null_with_empty_string_but_not_whitespace(query):
    facets_df = query(
        "value_facets", [{"model": model} for model in ("X1", " ", "", None)]
    )
    assert collect_rows(facets_df.filter("column_name IN ('model', 'kind')")) == [
        ("kind", "REGULAR", 4, 1.0),
        ("model", " ", 1, 0.25),
        ("model", "X1", 1, 0.25),
        ("model", None, 2, 0.5),
    ]


def test_deduplication_keeps_first_record(query):
    deduplicated_df = query(
        "drop_repeated_records", [{"defects": ""}, {}, {"make": "acme"}, {}, {}]
    )
    assert collect_rows(deduplicated_df, "src_order", "n_copies") == [
        (1, 1),
        (2, 3),
        (3, 1),
    ]


def test_attribute_conflicts_report_values_that_differ_from_first_record(query):
    assert collect_rows(query("vehicle_attribute_conflicts", FLAT_RECORDS)) == [
        (10, "body_type", 2, "SEDAN", "COUPE", 1),
        (10, "make", 2, "ÄCME", "ACME", 2),
        (10, "model", 2, "X-1", "X1", 2),
    ]


def test_station_name_conflicts_report_date_range_per_name(query):
    renamed_records = [
        {"station_name": "New", "inspected_on": f"2023-0{month}-01"} for month in (2, 3)
    ]
    conflicts_df = query(
        "station_name_conflicts", [{}, *renamed_records, {"station_code": "B"}]
    )
    assert collect_rows(conflicts_df) == [
        ("A", "New", 2, date(2023, 2, 1), date(2023, 3, 1), 2, "New"),
        ("A", "North", 1, date(2023, 1, 1), date(2023, 1, 1), 2, "New"),
    ]


def test_flattened_model_keeps_inspections_with_orphaned_foreign_keys(query):
    inspections = [
        *LOADED_TABLES["inspections"][1:3],
        (8, 99, 99, "KORRAS", DAY, "REGULAR"),
    ]
    flattened_df = query(
        "flatten_stored_model", **STORED_TABLES | {"stored_inspections": inspections}
    )
    assert collect_rows(
        flattened_df, "inspection_id", "station_name", "employee_id", "model", "defects"
    ) == [
        (2, "North", 1, "X1", ";D1;D2"),
        (3, "South", 1, "X1", None),
        (8, None, None, None, None),
    ]


def test_station_change_does_not_double_count_aliases_or_duplicates(query):
    new_records = [
        {},
        {},
        {"station_code": "C"} | FAILED_DECISION,
        {"station_code": "D", "employee_id": None},
    ]
    assert collect_rows(
        query("station_change_since_last_load", new_records, **STORED_TABLES)
    ) == approx_rows(
        [
            ("A", "both", 3, 1, 2 / 3, 0.0),
            ("B", "old_only", 2, 0, 0.0, None),
            ("C", "new_only", 0, 1, None, 1.0),
        ]
    )


def test_customer_flows_use_first_strictly_later_visit(query):
    visits = [(10, "Z", DAY), (10, "C", "2023-02-01"), (10, "B", "2023-02-01")]
    visits += [(11, "B", "2024-01-01")]
    visits += [(12, "A", "2022-01-01"), (20, "A", "2022-01-01"), (21, "A", "no date")]
    new_records = [
        {"vehicle_id": vehicle_id, "station_code": code, "inspected_on": visit_date}
        for vehicle_id, code, visit_date in visits
    ]
    assert collect_rows(
        query("station_customer_flows", new_records * 2, **STORED_TABLES)
    ) == [
        ("A", "B", 1, 1.0),
        ("B", "B", 1, 0.5),
        ("B", None, 1, 0.5),
        (None, "A", 1, 1.0),
    ]


def test_recurring_defects_count_only_later_visits_of_known_vehicles(query):
    later_visit = {"inspected_on": "2023-06-01"}
    new_records = [
        later_visit | {"defects": " D1;D1;"},
        {"defects": "D2"},
        later_visit | {"vehicle_id": 11, "defects": "D1;D9"},
        later_visit | {"vehicle_id": 12},
        later_visit | {"vehicle_id": 20, "defects": "D8"},
    ]
    assert collect_rows(
        query("recurring_defects", new_records, **STORED_TABLES)
    ) == approx_rows(
        [
            ("D1", 1, 2, 1, 1.0, 0.5),
            ("D2", 1, 0, 0, 0.0, 0.0),
            ("D9", 0, 1, 0, None, 1 / 3),
        ]
    )


def test_expression_error_yields_null_and_propagates_to_derived_columns(query):
    # The invalid field values are synthetic.
    data_lines = ["2019,2023-05-01,a;;b", "2023,2023-05-01,a", "2011.0,2023-05-01,a"]
    data_lines += ["2019,2023-02-30,a", "-2147483648,2023-05-01,a", "2025,2023-05-01,"]
    lines = make_landing_rows(
        "f", "\n".join(["ESMANE_REG_AASTA,YV_KUUPAEV,RIKKED", *data_lines])
    )
    derived_df = query("add_columns_blank_on_error", landing_lines=lines)
    assert collect_rows(
        derived_df, "line_no", "reg_year", "age", "defects_per_year"
    ) == [
        (2, 2019, 4, 0.75),
        (3, 2023, 0, None),
        (4, None, None, None),
        (5, 2019, None, None),
        (6, -2147483648, None, None),
        (7, 2025, -2, None),
    ]


def test_top_and_bottom_stations_break_ties_by_lowest_code(query):
    records = [
        *make_inspection_results(1002, 501, station_code="B"),
        *make_inspection_results(1004, 502, station_code=None),
        *make_inspection_results(1001, 501, station_code="A"),
        {"station_name": "North 2"},
        *make_inspection_results(1001, 0, station_code="easy"),
        *[{"station_code": "mute", "decision": None}] * 1001,
        *make_inspection_results(1000, 1000, station_code="small"),
    ]
    assert collect_rows(
        query("station_extremes", records), "label", "station_code"
    ) == [
        *(
            ("B1", "easy"),
            ("B2", "A"),
            ("B2", "A"),
            ("B3", "B"),
            ("B4", None),
            ("B5", "mute"),
        ),
        *(
            ("T1", "A"),
            ("T1", "A"),
            ("T2", "B"),
            ("T3", None),
            ("T4", "easy"),
            ("T5", "mute"),
        ),
    ]


def test_chart_annotations_round_half_to_even(query):
    small_station_records = [
        {"station_code": code} for code in "BCDE" for _ in range(256)
    ]
    assert collect_rows(
        query(
            "annotate_market_report",
            make_inspection_results(1024, 64) + small_station_records,
        )
    ) == [
        ("histogram", "mean", 0.0625, None, "Keskmine: 6.2%"),
        ("histogram", "median", 0.0625, None, "Mediaan: 6.2%"),
        ("pareto", "cutoff", 0.2, 0.5, "50%"),
        ("pareto", "inspections", None, 0.8, None),
        ("pareto", "stations", 0.2, None, None),
        ("scatter", "B1", 1024.0, 0.0625, "B1"),
        ("scatter", "T1", 1024.0, 0.0625, "T1"),
        ("scatter", "mean", None, 0.0625, None),
    ]


def test_category_failure_rates_rank_descending_and_exclude_small_categories(query):
    records = [
        *make_inspection_results(1024, 64),
        *make_inspection_results(1000, 500, category=None),
        {"category": None, "decision": None},
        *make_inspection_results(1000, 900, category="N1"),
    ]
    assert collect_rows(query("category_failure_rates", records)) == [
        ("M1", 0.0625, 1024, "6.2%", 2),
        (None, 0.5, 1001, "50.0%", 1),
    ]


def test_inspector_outliers_are_scored_against_station_peers(query):
    records = [
        *make_inspection_results(10, 9),
        *make_inspection_results(10, 1, employee_id=2),
        *make_inspection_results(2, 1, station_code="B"),
    ]
    z_score = 0.8 / sqrt(0.25 * 0.2)
    assert collect_rows(query("inspector_outliers", records)) == approx_rows(
        [
            ("A", 1, 10, 0.9, 10, 0.1, z_score, "strict"),
            ("A", 2, 10, 0.1, 10, 0.9, -z_score, "lenient"),
            ("B", 1, 2, 0.5, 0, None, None, "usual"),
        ]
    )


def test_station_strictness_adjusts_for_vehicle_mix(query):
    cars = [
        *make_inspection_results(6, 2),
        *make_inspection_results(2, 0, station_code="B"),
    ]
    lorries = make_inspection_results(4, 3, station_code="B", category="N3")
    trailers = make_inspection_results(1, 0, station_code="C", category="O1")
    assert collect_rows(
        query("mix_adjusted_strictness", cars + lorries + trailers)
    ) == approx_rows(
        [("A", 6, 2, 1.5, 2 / 1.5), ("B", 6, 3, 3.5, 3 / 3.5), ("C", 1, 0, 0.0, None)]
    )


def test_cube_distinguishes_subtotals_from_null_values(query):
    cube_df = query(
        "failure_rate_cube", [FAILED_DECISION, {"inspected_on": None, "decision": None}]
    )
    groups = [(0, "A", "M1"), (2, "A", None), (4, None, "M1"), (6, None, None)]
    months = [
        (0, "2023-01", 1, 1, 1, 1.0),
        (0, None, 1, 0, 0, None),
        (1, None, 2, 1, 1, 1.0),
    ]
    assert collect_rows(cube_df) == [
        (grouping_bits + month_grouping_bit, *group, *month_metrics)
        for grouping_bits, *group in groups
        for month_grouping_bit, *month_metrics in months
    ]


def test_out_of_range_vehicle_ages_are_null(query):
    boundary_records = [
        {"first_reg_year": year} for year in (2023, 1923, 1922, 2024, None)
    ]
    ages_df = query(
        "failure_by_vehicle_age",
        [
            *boundary_records,
            FAILED_DECISION,
            {},
            FAILED_DECISION | {"inspected_on": ""},
        ],
    )
    assert collect_rows(ages_df) == [
        ("M1", 0, 1, 0.0),
        ("M1", 22, 2, 0.5),
        ("M1", 100, 1, 0.0),
        ("M1", None, 4, 0.25),
    ]


def test_model_ranking_groups_by_normalised_make_and_model(query):
    records = [
        *make_inspection_results(60, 30),
        *make_inspection_results(60, 0, make="acme", model="X-1", vehicle_id=11),
        *make_inspection_results(102, 51, make="BOLT", vehicle_id=None),
        *make_inspection_results(100, 100, make="RARE"),
        *make_inspection_results(101, 101, make=None),
    ]
    assert collect_rows(query("model_failure_ranking", records)) == [
        ("ACME|X1", 120, 2, 0.25, 2),
        ("BOLT|X1", 102, 0, 0.5, 1),
    ]


def test_top_defects_count_failed_records_once_and_break_ties_by_code(query):
    defect_lists = ["z; z;", "z;" + ";".join("lkjihgfedcba"), None, ""]
    failed_records = [
        FAILED_DECISION | {"defects": defects} for defects in defect_lists
    ]
    top_defects_df = query(
        "top_defects_by_category", [*failed_records, {"defects": "l"}]
    )
    assert collect_rows(top_defects_df) == [
        ("M1", 1, "z", 2, 0.5),
        *(
            ("M1", rank, code, 1, 0.25)
            for rank, code in enumerate("abcdefghi", start=2)
        ),
    ]


def test_frequent_models_require_at_least_half_percent_share(query):
    models = ["X1"] * 992 + ["edge"] * 5 + ["rare"] * 3 + [""] * 50
    frequent_df = query("frequent_models", [{"model": model} for model in models])
    assert collect_rows(frequent_df, "model", "n_estimate") == [
        ("X1", 992),
        ("edge", 5),
    ]
    assert collect_values(frequent_df, "n_total") == [1000, 1000]
