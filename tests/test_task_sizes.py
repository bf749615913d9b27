"""Tests that large stages use fixed-size partitions and avoid unnecessary shuffles."""

import re

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, lit, spark_partition_id, when

from lanebook.learning.risk import train_risk_model
from lanebook.operators import dimensions
from lanebook.operators.keys import KeyConstraint, check_keys
from lanebook.operators.rows import deduplicate_with_counts
from lanebook.operators.spreading import ROWS_PER_TASK_SETTING
from lanebook.plans import load, model, normalise, returns
from lanebook.plans.merge import merge_records
from lanebook.queries.normalising import inspection_defect_links
from lanebook.schema import MODEL_SCHEMAS
from tests.support import (
    DEFAULT_RECORD,
    plan_of,
    collect_rows,
    session_settings,
    stored_steps,
    table,
)

ROWS, ROWS_PER_TASK = 100_000, 5_000


@pytest.fixture
def small_tasks(spark):
    with session_settings(spark, {ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)}):
        yield


def make_fleet_df(spark, n_rows=ROWS, **overrides):
    """Build ``n_rows`` synthetic records in two partitions, by default one per vehicle."""
    fields = {
        **DEFAULT_RECORD,
        "vehicle_id": col("id"),
        "defects": "D1; D2;D3",
        **overrides,
    }
    columns = (lit(value).alias(name) for name, value in fields.items())
    df = spark.range(0, n_rows, 1, 2).select(col("id").alias("src_order"), *columns)
    return df.withColumn(
        "employee_id", col("employee_id").cast("long")
    ).localCheckpoint()


def assert_in_small_tasks(df, n_rows=ROWS):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == n_rows
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        < 1.2 * ROWS_PER_TASK
    )


def get_shuffled_columns(df) -> list[set[str]]:
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan_of(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_surrogate_key_lookup_limits_partition_size(spark, small_tasks):
    values_df = spark.range(0, ROWS, 1, 1).selectExpr("id AS value", "id AS first_seen")
    dimension_df = spark.range(ROWS).selectExpr(
        "id AS key", "greatest(id, 49999) AS value"
    )
    matched_df = dimensions.lookup_surrogate_key(values_df, dimension_df, "key")
    assert_in_small_tasks(matched_df)
    assert collect_rows(
        matched_df.filter("n_copies > 1"), "value", "key", "n_copies"
    ) == [(49999, 0, 50000)]


def test_merge_does_not_broadcast_target_vehicles(spark, tmp_path):
    target = model.write_model(
        spark, {"vehicles": make_fleet_df(spark, 10)}, str(tmp_path)
    )
    with stored_steps() as steps:
        assert merge_records(make_fleet_df(spark, 30), target) == {"vehicles": 20}
    assert not any("Broadcast" in plan_of(step) for step in steps)
    assert {"vehicle_id"} in get_shuffled_columns(steps[0])


def test_deduplication_limits_partition_size_on_skewed_data(spark, small_tasks):
    vehicle_id = when(col("id") < ROWS, col("id"))
    deduplicated_df = deduplicate_with_counts(
        make_fleet_df(spark, 2 * ROWS, vehicle_id=vehicle_id), "src_order"
    )
    assert_in_small_tasks(deduplicated_df, ROWS + 1)
    duplicates_df = deduplicated_df.filter("n_copies > 1")
    assert collect_rows(duplicates_df, "vehicle_id", "src_order", "n_copies") == [
        (None, ROWS, ROWS)
    ]
    assert [
        "count" in columns for columns in get_shuffled_columns(deduplicated_df)
    ] == [False, True]


def test_customer_flows_shuffle_visits_once(spark, small_tasks):
    history_df = make_fleet_df(
        spark, ROWS // 2, inspected_on="2022-06-01", station_employee_id=1
    )
    inspections_df = history_df.withColumnRenamed("src_order", "inspection_id").to(
        MODEL_SCHEMAS["inspections"]
    )
    stored_tables = {
        "stations": table(
            spark, MODEL_SCHEMAS["stations"].toDDL(), [(1, "South", "B")]
        ),
        "station_employees": table(
            spark, MODEL_SCHEMAS["station_employees"].toDDL(), [(1, 1, 1)]
        ),
        "inspections": inspections_df,
    }
    inspection_date = when(col("id") < 10, "2022-06-01").otherwise("2023-01-01")
    with stored_steps() as steps:
        flows_df = returns.customer_flows(
            stored_tables, make_fleet_df(spark, 2 * ROWS, inspected_on=inspection_date)
        )
    expected = [("B", "A", 49_990), ("B", None, 10), (None, "A", 150_000)]
    assert collect_rows(flows_df.drop("share")) == expected
    assert (
        sum("vehicle_id" in columns for columns in get_shuffled_columns(steps[0])) == 1
    )


def test_risk_model_trains_on_all_examples_and_limits_partition_size(
    spark, small_tasks, tmp_path, monkeypatch
):
    original_fit = LogisticRegression.fit

    def check_and_fit(estimator, training_df):
        assert_in_small_tasks(training_df.select("label"), ROWS + 2)
        return original_fit(estimator, training_df)

    monkeypatch.setattr(LogisticRegression, "fit", check_and_fit)
    decision = when(col("id") % 4 == 0, "FAILED").otherwise("KORRAS")
    train_risk_model(make_fleet_df(spark, decision=decision), str(tmp_path / "model"))
    assert (tmp_path / "model/stages").is_dir()


def test_vehicle_rows_limits_partition_size(spark, small_tasks):
    assert_in_small_tasks(normalise.vehicle_rows(make_fleet_df(spark)))


def test_defect_lists_are_shuffled_once_before_splitting(spark, small_tasks, tmp_path):
    records_df = make_fleet_df(spark)
    target = model.open_model(spark, str(tmp_path))
    tables = load.load_records(
        records_df, target, only=set(MODEL_SCHEMAS) - {"inspection_defects"}
    )
    links_df = normalise.build_defect_links(records_df, tables)
    (shuffled_columns,) = (
        columns for columns in get_shuffled_columns(links_df) if "own" in columns
    )
    assert "defects" in shuffled_columns
    assert links_df.filter("exact_match").count() == 3 * ROWS


def test_surrogate_key_generation_does_not_materialise_first_seen(spark):
    values_df = table(spark, "value string, first_seen long", [("a", 9), ("b", 4)])
    with stored_steps() as steps:
        assert collect_rows(dimensions.with_surrogate_key(values_df, "key")) == [
            (1, "b"),
            (2, "a"),
        ]
    assert not any("first_seen" in step.columns for step in steps)


def test_blockwise_key_checks_return_exact_counts(spark):
    boundary_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    tables = {
        "parent": table(spark, "id long", [*boundary_ids, 63, 63, -1, None]),
        "sound": table(spark, "id long", [*boundary_ids, 0, None]),
        "broken": table(spark, "id long", [*boundary_ids, 1, 1, -2, 500]),
    }
    with stored_steps() as steps:
        checks_df = check_keys(
            tables, [KeyConstraint("parent", "id", used_by=["sound", "broken"])]
        )
    actual = collect_rows(checks_df, "table_name", "n_rows", "n_null", "n_violations")
    assert actual == [("broken", 12, 0, 4), ("parent", 12, 1, 3), ("sound", 10, 1, 0)]
    assert "block" in get_shuffled_columns(steps[0])[0]


def test_defect_links_query_does_not_reshuffle_inspections(spark, tmp_path):
    make_fleet_df(spark, 2).write.parquet(str(tmp_path / "inspection_records.parquet"))
    with stored_steps() as steps:
        links_df = inspection_defect_links(spark, str(tmp_path))
    assert not any("/inspections/" in file for file in links_df.inputFiles())
    bridge_df = steps[-1]
    assert bridge_df.columns == [
        *MODEL_SCHEMAS["inspection_defects"].names,
        "exact_match",
    ]
    assert collect_rows(bridge_df) == [
        (i + 1, i % 3 + 1, i // 3 + 1, True) for i in range(6)
    ]
    actual = collect_rows(links_df, "inspection_defect_id", "defect_code", "vehicle_id")
    assert actual == [(i + 1, f"D{i % 3 + 1}", i // 3) for i in range(6)]


def test_inspection_rows_limits_partition_size(spark, small_tasks):
    dimension_tables = {
        "stations": table(
            spark, MODEL_SCHEMAS["stations"].toDDL(), [(1, "North", "A")]
        ),
        "station_employees": table(
            spark, MODEL_SCHEMAS["station_employees"].toDDL(), [(1, 1, 1)]
        ),
    }
    duplicated_df = make_fleet_df(spark, 2 * ROWS, vehicle_id=col("id") % ROWS)
    inspections_df = normalise.inspection_rows(duplicated_df, dimension_tables)
    assert_in_small_tasks(inspections_df.filter("first_seen = vehicle_id"))
