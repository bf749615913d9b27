import pytest
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lanebook.operators import joins
from lanebook.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_on,
    lookup_join,
    measure_bytes,
)
from lanebook.runtime.scratch import materialise
from tests.support import sort_rows, plan_of, collect_rows, session_settings, table

SKEWED_ROWS = list(enumerate([*["hot", None, "unknown"] * 40, "cold", "twice"]))
LOOKUP_ROWS = [
    ("hot", 1),
    ("cold", 2),
    ("twice", 3),
    ("twice", 4),
    (None, 5),
    ("unused", 6),
]


def reference_join(how: str, null_safe: bool) -> list[tuple]:
    joined_rows = []
    for row in SKEWED_ROWS:
        matches = [
            v
            for key, v in LOOKUP_ROWS
            if key == row[1] and (null_safe or key is not None)
        ]
        joined_rows += {
            "inner": [(*row, value) for value in matches],
            "left": [(*row, value) for value in matches or [None]],
            "left_semi": [row] if matches else [],
            "left_anti": [] if matches else [row],
        }[how]
    return sort_rows(joined_rows)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_joins_match_reference_join(spark, how, null_safe):
    df = table(spark, "id long, key string", SKEWED_ROWS)
    lookup_df = table(spark, "key string, value int", LOOKUP_ROWS)
    expected = reference_join(how, null_safe)
    assert (
        collect_rows(join_on(df, lookup_df, ["key"], how, null_safe=null_safe))
        == expected
    )
    for size_bytes in (0, 2**40):
        joined_df = lookup_join(
            df, lookup_df, ["key"], how, null_safe=null_safe, lookup_bytes=size_bytes
        )
        assert collect_rows(joined_df) == expected


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    df = spark.range(30_000).withColumn("key", expr("if(id % 2 = 0, 7, id % 5000)"))
    lookup_df = spark.range(5000).select(col("id").cast("int").alias("key"))
    joined_df = lookup_join(df, lookup_df, ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 4


def test_lookup_is_broadcast_only_within_size_limit(spark, as_if_large):
    df = spark.range(100)
    lookup_df = spark.range(10).withColumn("text", repeat(lit("ä"), 500))
    size_bytes = measure_bytes(lookup_df)
    assert size_bytes > 10 * 1000
    for limit, should_broadcast in ((size_bytes, True), (size_bytes - 1, False)):
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            assert (
                "Broadcast" in plan_of(lookup_join(df, lookup_df, ["id"]))
            ) == should_broadcast


def test_fits_broadcast_skips_scan_of_oversized_materialised_lookup(spark, monkeypatch):
    lookup_df = materialise(spark.range(20_000).withColumn("noise", xxhash64("id")))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert joins.fits_broadcast(lookup_df.filter("id < 10"))
        monkeypatch.delattr(joins, "measure_bytes")
        assert not joins.fits_broadcast(lookup_df.select("noise"))


def test_salted_join_matches_struct_keys_with_null_fields(spark, as_if_large):
    join_key = struct(when(col("id") % 2 == 0, 0).alias("part")).alias("key")
    df = spark.range(1000).select("id", join_key)
    lookup_df = spark.range(2).select(join_key)
    joined_df = lookup_join(df, lookup_df, ["key"], salt_by=["id"])
    assert "_salt" in plan_of(joined_df)
    assert joined_df.count() == 1000
