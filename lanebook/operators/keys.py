"""Count violations of primary, unique and foreign keys, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    shiftright,
    when,
)
from pyspark.sql.types import IntegralType

from lanebook.operators.rows import create_literal_df
from lanebook.runtime.scratch import materialise
from lanebook.schema import INT, TEXT, columns

_CHECKS_SCHEMA = columns(
    domain=INT, slot=INT, table_name=TEXT, column_name=TEXT, check_kind=TEXT
)


@dataclass(frozen=True)
class KeyConstraint:
    """A unique key column and the tables that reference it by a foreign key of the same name."""

    table: str
    column: str
    kind: str = "primary"
    used_by: Sequence[str] = ()


def check_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[KeyConstraint]
) -> DataFrame:
    """Return ``n_rows``, ``n_null`` and ``n_violations`` for each key and foreign key.

    Each duplicate counts as a key violation, and each orphaned row as a foreign key violation.
    Nulls violate neither. All checks share one aggregation that groups a value's occurrences as a
    key (slot 0) with its occurrences as each foreign key, avoiding joins between the tables.

    Integer keys are packed into 64-bit bitmaps. This gives exact results except for the orphan
    count, so only keys with orphaned rows are recounted per value.
    """
    checks = [
        (domain, slot, table, key.column, "foreign" if slot else key.kind)
        for domain, key in enumerate(keys)
        for slot, table in enumerate([key.table, *key.used_by])
    ]
    slots = range(1 + max(len(key.used_by) for key in keys))

    def run_checks(domains: Sequence[int], *grain: str) -> DataFrame:
        encoded_dfs = (
            _encode_key_bitmaps(tables[table], column, domain, slot)
            for domain, slot, table, column, _ in checks
            if domain in domains
        )
        return _aggregate_check_counts(
            reduce(DataFrame.unionByName, encoded_dfs), slots, grain
        )

    counts = materialise(run_checks(range(len(keys)), "block", "text"))
    failed_fk_checks = counts.filter((col("slot") > 0) & (col("n_violations") > 0))
    if failed_domains := [row.domain for row in failed_fk_checks.collect()]:
        exact_counts = counts.filter(~col("domain").isin(failed_domains))
        counts = exact_counts.unionByName(
            run_checks(failed_domains, "block", "text", "bit")
        )
    checks_df = create_literal_df(counts.sparkSession, checks, _CHECKS_SCHEMA)
    return (
        checks_df.join(counts, ["domain", "slot"], "left")
        .drop("domain", "slot")
        .fillna(0)
    )


def _aggregate_check_counts(
    df: DataFrame, slots: Sequence[int], grain: Sequence[str]
) -> DataFrame:
    """Aggregate counts per check. One orphaned value marks all rows in its group as violations."""
    in_slot = [col("slot") == slot for slot in slots]
    groups = df.groupBy("domain", *grain).agg(
        array(*map(count_if, in_slot)).alias("uses"),
        array(*(bit_or(when(c, col("bit")).otherwise(0)) for c in in_slot)).alias(
            "bits"
        ),
    )
    slot_counts = groups.select(
        "domain",
        "bits",
        (col("block").isNull() & col("text").isNull()).alias("missing"),
        posexplode("uses").alias("slot", "n"),
    )
    n = col("n")
    slot_bitmap = get("bits", "slot")
    parent_bitmap = get("bits", 0)
    violations = (
        when(col("missing"), 0)
        .when(col("slot") == 0, n - bit_count(parent_bitmap))
        .when(slot_bitmap.bitwiseAND(parent_bitmap) != slot_bitmap, n)
    )
    return slot_counts.groupBy("domain", "slot").agg(
        F.sum(n).alias("n_rows"),
        F.sum(when(col("missing"), n)).alias("n_null"),
        F.sum(violations).alias("n_violations"),
    )


def _encode_key_bitmaps(
    table: DataFrame, column: str, domain: int, slot: int
) -> DataFrame:
    is_integral = isinstance(table.schema[column].dataType, IntegralType)
    key, null = col(column), lit(None)
    int_key = (key if is_integral else null).cast("long")
    bit_offset = coalesce(int_key.bitwiseAND(63), lit(0)).cast("int")
    return table.select(
        lit(domain).alias("domain"),
        lit(slot).alias("slot"),
        shiftright(int_key, 6).alias("block"),
        call_function("shiftleft", lit(1).cast("long"), bit_offset).alias("bit"),
        (null if is_integral else key).cast("string").alias("text"),
    )
