"""Build, extend and repair dimension tables from denormalised rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from lanebook.operators.joins import lookup_join
from lanebook.operators.ordering import number_rows
from lanebook.operators.rows import split_explode
from lanebook.operators.spreading import aggregate_by_key

# Sequential keys compress much better with this codec than with the default.
KEY_CODEC = "zstd"


def deduplicate_keep_first(
    df: DataFrame, key: str, attributes: Sequence[str], order: str
) -> DataFrame:
    """Deduplicate by non-null key, keeping ``order`` and all attributes from the first row.

    ``order`` must be unique. A null attribute stays null even if a later row has a value.
    """
    keyed = df.filter(col(key).isNotNull())
    first = min_by(struct(*attributes), order).alias("first")
    return (
        keyed.groupBy(key)
        .agg(F.min(order).alias(order), first)
        .select(key, order, "first.*")
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of a natural key."""
    return df.select(key).dropna().distinct()


def distinct_values(
    df: DataFrame, values: Sequence[str], order: Column | str
) -> DataFrame:
    """Return distinct combinations of ``values`` with their minimum ``order`` as ``first_seen``."""
    return df.groupBy(*values).agg(F.min(order).alias("first_seen"))


def distinct_tokens(
    df: DataFrame, column: str, separator: str, token_col: str, order: str
) -> DataFrame:
    """Return a delimited column's distinct tokens, with ``first_seen`` by row, then position."""
    tokens = split_explode(
        df.select(order, column), column, separator, token_col, "_position"
    )
    return distinct_values(tokens, [token_col], struct(order, "_position"))


def with_surrogate_key(values: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Replace ``first_seen`` with a sequential key, ordered by it and then the other columns."""
    cols = [name for name in values.columns if name != "first_seen"]
    return number_rows(
        values, key, ["first_seen", *cols], start, keep=cols, codec=KEY_CODEC
    )


def lookup_surrogate_key(
    values: DataFrame, table: DataFrame, key: str, n_values: int = 0
) -> DataFrame:
    """Add each distinct row's minimum matching ``key`` in ``table`` and match count ``n_copies``.

    Matching is null-safe, and unmatched rows get a null key. A single aggregation over the union
    of both inputs replaces deduplicating the table and joining to it. ``n_values``, the estimated
    row count of ``values``, is used to size the tasks without evaluating ``values`` twice.
    """
    match_cols = [name for name in table.columns if name != key]

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*match_cols).agg(
            F.min("first_seen").alias("first_seen"),
            F.min(key).alias(key),
            count(key).alias("n_copies"),
        )

    combined = values.unionByName(table, allowMissingColumns=True)
    matched = aggregate_by_key(
        combined, match_cols, aggregate, measured=table, more_rows=n_values
    )
    return matched.filter(col("first_seen").isNotNull())


def build_key_mapping(table: DataFrame, deduped: DataFrame, key: str) -> DataFrame:
    """Map each duplicate row's ``key`` in ``table`` to ``kept_id``, the key of the surviving row.

    ``deduped`` is a materialised result of ``deduplicate_with_counts`` or ``lookup_surrogate_key``
    on that table.
    """
    cols = [name for name in table.columns if name != key]
    survivors = deduped.filter(col("n_copies") > 1).select(
        *cols, col(key).alias("kept_id")
    )
    duplicates = lookup_join(table, survivors, cols, null_safe=True)
    return duplicates.filter(col(key) != col("kept_id")).select(key, "kept_id")


def remap_foreign_keys(
    df: DataFrame, key_mappings: Mapping[str, DataFrame]
) -> DataFrame:
    """Remap foreign keys to the surviving rows, using a ``build_key_mapping`` result per column.

    Null and orphaned keys are left unchanged.
    """
    for key in df.columns:
        if key in key_mappings:
            joined = lookup_join(df, key_mappings[key], [key], "left")
            df = joined.withColumn(key, coalesce("kept_id", key)).drop("kept_id")
    return df
