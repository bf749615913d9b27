"""Check that published report tables match their equivalent standalone queries."""

import pytest

from lanebook.plans.report import REPORT_TABLES, get_headline_metrics, publish_report
from lanebook.queries import inputs, sql
from lanebook.sources.dataset import read_table
from tests.support import (
    assert_same_table,
    make_records_df,
    collect_rows,
    run_sql,
    table,
    collect_values,
)

EQUIVALENT_QUERIES = {
    "profile": "profile_columns",
    "station_volume": "station_volume",
    "category_share": "category_share",
    "pareto_curve": "station_pareto_curve",
    "station_rates": "station_failure_rates",
    "rate_summary": "station_rate_summary",
    "rate_histogram": "station_rate_histogram",
    "extremes": "station_extremes",
    "category_rates": "category_failure_rates",
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory, awkward_data):
    """Publish a report that overwrites an earlier one and return its tables."""
    report_dir = str(tmp_path_factory.mktemp("report"))
    labels_df = read_table(spark, awkward_data, "category_labels")
    publish_report(
        make_records_df(spark, {"station_code": "earlier"}), labels_df, report_dir
    )
    return publish_report(
        inputs.usable_records(spark, awkward_data), labels_df, report_dir
    )


def test_all_tables_are_written(report):
    assert set(report) == set(REPORT_TABLES)


@pytest.mark.parametrize(("name", "query"), EQUIVALENT_QUERIES.items())
def test_report_table_matches_reference_sql(report, awkward_data, name, query):
    expected = run_sql(awkward_data, sql.load_statements()[query])
    assert_same_table(report[name].select(*expected.column_names).toArrow(), expected)


def test_empty_report_has_zero_counts_and_null_metrics(spark, tmp_path):
    empty_labels_df = table(spark, "category string, legend string", [])
    empty_report = publish_report(
        make_records_df(spark), empty_labels_df, str(tmp_path)
    )
    assert collect_rows(get_headline_metrics(empty_report)) == [(0, 0, *[None] * 7)]


def test_report_includes_preview_rows_and_rate_labels(report, awkward_data):
    expected_src_orders = run_sql(
        awkward_data, sql.load_statements()["preview_records"]
    )["src_order"].to_pylist()
    assert collect_values(report["preview"], "src_order") == sorted(expected_src_orders)
    summary = report["rate_summary"].first()
    assert summary.mean_label == f"Keskmine: {summary.mean_rate:.1%}"
    assert summary.median_label == f"Mediaan: {summary.median_rate:.1%}"
