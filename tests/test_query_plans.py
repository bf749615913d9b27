"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest

from lanebook.queries import all_queries, inputs
from tests.support import plan_of, stored_steps

QUERIES = all_queries()


def test_recipe_does_not_shuffle_records(spark, sample_data):
    plan = plan_of(inputs.cleaned_records(spark, sample_data))
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    assert set(re.findall(r"(\w+)#", shuffle_inputs)) == {"from_value", "min"}


def test_edits_to_unused_columns_are_pruned(spark, sample_data):
    plan = plan_of(inputs.cleaned_records(spark, sample_data).select("employee_id"))
    assert len(re.findall(r"\) BroadcastHashJoin", plan)) == 1


def test_report_query_prunes_columns_and_pushes_down_filters(spark, sample_data):
    plan = plan_of(QUERIES["station_main_category"](spark, sample_data))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    read_columns = re.findall(r"(\w+):", read_schema)
    assert read_columns == ["station_code", "model", "category", "body_type"]
    assert "Not(EqualTo(model,))" in plan


def test_top_k_limit_is_applied_before_shuffle(spark, sample_data):
    assert "TakeOrderedAndProject" in plan_of(
        QUERIES["preview_records"](spark, sample_data)
    )
    assert "10, Partial" in plan_of(
        QUERIES["top_defects_by_category"](spark, sample_data)
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_station_overlap",
        "near_spelling_pairs",
        "read_multiline_csv",
        "retest_outcomes",
        "segment_concentration",
        "vehicle_pareto_curve",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, awkward_data, name
):
    with stored_steps() as intermediate_dfs:
        result_df = QUERIES[name](spark, awkward_data)
    for df in (*intermediate_dfs, result_df):
        assert not re.search(
            "Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan_of(df)
        )


def test_salted_join_reads_only_required_columns(spark, sample_data, as_if_large):
    plan = plan_of(QUERIES["impute_body_type"](spark, sample_data))
    (read_schema,) = (
        line for line in re.findall(r"ReadSchema: (.*)", plan) if "src_order" in line
    )
    assert "_salt" in plan
    required_columns = [
        "src_order",
        "inspected_on",
        "make",
        "model",
        "category",
        "body_type",
    ]
    assert re.findall(r"(\w+):", read_schema) == required_columns
