import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from lanebook.operators import ordering
from tests.support import plan_of, collect_rows, table

pytestmark = pytest.mark.usefixtures("as_if_large")

VALUES = random.Random(1).sample(range(-(10**12), 10**12), 3000)


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    df = table(spark, "value long", VALUES).repartition(partitions)
    numbered_df = ordering.number_rows(df, "no", ["value"], start=2**40)
    assert collect_rows(numbered_df) == list(enumerate(sorted(VALUES), 2**40))
    assert "Exchange" not in plan_of(numbered_df)


def test_running_totals_accumulate_across_partitions(spark):
    df = table(spark, "value long", VALUES)
    cumulative_df, totals = ordering.running_totals(
        df, ["value"], {"so_far": col("value")}
    )
    assert collect_rows(cumulative_df) == list(
        zip(sorted(VALUES), accumulate(sorted(VALUES)), strict=True)
    )
    assert totals == {"so_far": sum(VALUES)}
    assert "SinglePartition" not in plan_of(cumulative_df)


def test_row_numbers_and_running_totals_handle_empty_input(spark):
    empty_df = table(spark, "value long", [])
    assert collect_rows(ordering.number_rows(empty_df, "no", ["value"])) == []
    assert ordering.running_totals(empty_df, ["value"], {"n": lit(1)})[1] == {"n": 0}


def test_top_k_sorts_nulls_last_in_both_directions(spark):
    rows = [("a", None), (None, 0.5), ("b", 0.5), ("c", 0.1)]
    rates_df = table(spark, "key string, rate double", rows)
    top_df = ordering.top_k(rates_df, 3, "place", ordering.largest_first("rate", "key"))
    bottom_df = ordering.top_k(
        rates_df, 3, "place", ordering.smallest_first("rate", "key")
    )
    assert collect_rows(top_df, "place", "key") == [(1, "b"), (2, None), (3, "c")]
    assert collect_rows(bottom_df, "place", "key") == [(1, "c"), (2, "b"), (3, None)]


def test_next_row_is_found_across_partitions_of_hot_key(spark):
    df = spark.range(1000).withColumn("key", col("id") >= 900)
    paired_df = ordering.with_next_row(df, "key", ["id"], where=col("id") > 0)
    expected = [(i, None if i in (899, 999) else i + 1) for i in range(1, 1000)]
    assert collect_rows(paired_df, "id", "next.id") == expected


@pytest.mark.parametrize("hot_key", [7, None])
def test_next_row_is_consistent_for_hot_and_regular_keys(spark, hot_key):
    rows = [(i, hot_key if i % 3 == 0 else i % 401) for i in range(1500)]
    df = table(spark, "id long, key long", rows)
    paired_df = ordering.with_next_row(df, "key", ["id"], where=col("id") % 2 == 0)
    expected = [
        (i, next((j for j, k in rows[i + 1 :] if k == key), None))
        for i, key in rows[::2]
    ]
    assert collect_rows(paired_df, "id", "next.id") == expected


def test_next_row_shuffles_once_without_skew(spark):
    df = spark.range(1000).withColumn("key", col("id") % 500)
    paired_df = ordering.with_next_row(df, "key", ["id"], where=col("id") < 2)
    assert plan_of(paired_df).count("hashpartitioning") == 1
    assert collect_rows(paired_df, "id", "next.id") == [(0, 500), (1, 501)]
