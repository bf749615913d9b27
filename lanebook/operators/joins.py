"""Joins that handle key skew through broadcasting and salting."""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from lanebook.functions.text import named, quote_identifier

BROADCAST_LIMIT_SETTING = "spark.lanebook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Hash table overhead per value, excluding variable-length data.
CELL_BYTES = 16

_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_MAX_SALTS = 10_000

# Below this file size, measuring in one task is faster than several tasks plus a shuffle.
_TINY_BYTES = 1024 * 1024


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, preserving the column order of ``left``.

    With ``null_safe``, null keys match each other. Use this directly when the join keys are nearly
    unique on both sides; otherwise use ``lookup_join``.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    eq_op = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(
            f"{quote_identifier(key)} {eq_op} {quote_identifier(aliases[key])}"
            for key in keys
        )
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    lookup_bytes: int | None = None,
    salt_by: Sequence[str] | None = None,
    hot_keys: Callable[[], dict[int, int]] | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    The lookup is measured unless ``lookup_bytes`` gives an upper bound on its size, so it should
    be cheap to scan. If it fits the broadcast limit, it is broadcast and ``rows`` is not shuffled.
    Otherwise, this falls back to ``salted_join``.
    """
    if fits_broadcast(lookup, lookup_bytes):
        return join_on(rows, broadcast(lookup), keys, how, null_safe=null_safe)
    return salted_join(
        rows, lookup, keys, how, null_safe=null_safe, salt_by=salt_by, hot_keys=hot_keys
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    salt_by: Sequence[str] | None = None,
    hot_keys: Callable[[], dict[int, int]] | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key of ``rows`` in proportion to its frequency.

    Detecting hot keys takes an extra scan. When joining the same rows repeatedly, pass one
    ``make_hot_key_finder`` result as ``hot_keys`` so that the scan runs only once.

    The salt is a hash of the ``salt_by`` columns, so it is deterministic across task retries. Use
    columns that uniquely identify a row. The default, all columns, prevents column pruning and
    only suits narrow tables. Rows with equal values in those columns get the same salt and are
    left for adaptive query execution to split.
    """
    salt_counts = (hot_keys or make_hot_key_finder(rows, keys))()
    if not salt_counts:
        return join_on(rows, lookup, keys, how, null_safe=null_safe)

    key_hash = F.hash(*(_cast_join_key(rows, lookup, key) for key in keys))
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )
    n_salts = coalesce(try_element_at(salt_count_map, key_hash), lit(1))
    salt_by = salt_by or [
        name for name, data_type in rows.dtypes if "map<" not in data_type
    ]
    salted = rows.withColumn("_salt", pmod(xxhash64(*map(named, salt_by)), n_salts))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    return join_on(salted, replicated, [*keys, "_salt"], how, null_safe=null_safe).drop(
        "_salt"
    )


def make_hot_key_finder(
    rows: DataFrame, keys: Sequence[str]
) -> Callable[[], dict[int, int]]:
    """Return a function that lazily detects the hot keys of ``rows`` and caches the result."""
    return cache(lambda: {} if rows.isStreaming else _compute_salt_counts(rows, keys))


def broadcast_if_small(lookup: DataFrame, lookup_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``lookup`` fits the limit. Intended for joins without hot keys."""
    return broadcast(lookup) if fits_broadcast(lookup, lookup_bytes) else lookup


def fits_broadcast(lookup: DataFrame, lookup_bytes: int | None = None) -> bool:
    """Return whether ``lookup`` is known to fit within the broadcast limit.

    Unless ``lookup_bytes`` is given, confirming a fit requires measuring the rows. A file scan
    whose compressed size already exceeds the limit is rejected without being read.
    """
    conf = lookup.sparkSession.conf
    limit = int(conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    if lookup_bytes is not None:
        return lookup_bytes <= limit
    if (file_bytes := _source_file_bytes(lookup)) > limit:
        return False
    return (
        measure_bytes(lookup.coalesce(1) if 0 < file_bytes < _TINY_BYTES else lookup)
        <= limit
    )


def measure_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of ``df`` from its rows rather than from file statistics."""
    size_exprs = [
        f"coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    row_size = " + ".join([f"{CELL_BYTES * (len(df.columns) + 1)}L", *size_exprs])
    return df.selectExpr(f"sum({row_size})").collect()[0][0] or 0


def _source_file_bytes(df: DataFrame) -> int:
    """Return the source file size if ``df`` is only a projection over a file scan, otherwise 0."""
    plan = source = df._jdf.queryExecution().optimizedPlan()
    while source.nodeName() == "Project":
        source = source.child()
    if source.nodeName() != "LogicalRelation" or not df._jdf.inputFiles():
        return 0
    return min(int(str(node.stats().sizeInBytes())) for node in (plan, source))


def _cast_join_key(rows: DataFrame, lookup: DataFrame, key: str) -> Column:
    """Cast the join key to its type in ``rows`` so that both sides hash consistently."""
    target_type = rows.schema[key].dataType
    lookup_type = lookup.schema[key].dataType
    types_match = target_type.simpleString() == lookup_type.simpleString()
    return named(key) if types_match else named(key).try_cast(target_type)


def _compute_salt_counts(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Compute the salt count per hot key hash so that each salt bucket fits in one partition.

    A key that spans k evenly spaced quantiles of the key hashes holds about k / n_quantiles of the
    rows. The quantile sketch finds these keys in one pass, with no shuffle and bounded memory.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_quantiles = min(8 * n_partitions, _MAX_SALTS)
    hashes = rows.select(F.hash(*map(named, keys)).alias("key_hash"))
    quantiles = hashes.approxQuantile(
        "key_hash",
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)],
        0.25 / n_quantiles,
    )
    return {
        int(key_hash): count
        for key_hash, count in Counter(quantiles).items()
        if count > 1
    }
