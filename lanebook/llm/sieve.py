"""A bounded-size bitmap filter that drops most unmatched rows before a join shuffles them.

There are no false negatives. With very many keys the bitmap saturates, which only raises the false
positive rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lanebook.operators.joins import fits_broadcast, join_on, salted_join

# Maximum number of 64-bit words (one per row) in the bitmap. This cap makes it safe to broadcast.
_BITMAP_WORDS = 1 << 22


def probe_bitmap(
    df: DataFrame, key_hash: Column, lookup_hashes: DataFrame
) -> tuple[DataFrame, Column]:
    """Left-join ``df`` to a bitmap of ``lookup_hashes``, a single-column table of 64-bit hashes.

    Returns ``df`` with two extra columns, and a predicate for whether a row's ``key_hash`` may be
    in ``lookup_hashes``.
    """
    lookup_hash = col("hash")
    by_slot = lookup_hashes.toDF("hash").groupBy(_word_index(lookup_hash).alias("slot"))
    bitmap = broadcast(by_slot.agg(bit_or(_bit_mask(lookup_hash)).alias("bits")))
    joined = df.join(bitmap, _word_index(key_hash) == bitmap["slot"], "left")
    return joined, bitmap["bits"].bitwiseAND(_bit_mask(key_hash)) != 0


def prefilter_by_bitmap(
    df: DataFrame, key: Column | str, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Keep all rows whose key is in ``lookup``, plus a few false positives. Key types must match."""
    joined, might_match = probe_bitmap(
        df, xxhash64(key), lookup.select(xxhash64(lookup_key))
    )
    return joined.filter(might_match).select(df["*"])


def sparse_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_by: str
) -> DataFrame:
    """Inner-join ``df`` to a materialised lookup table, for cases where most rows have no match.

    If the lookup is too large to broadcast, its bitmap prefilters ``df`` before a salted join.
    """
    if fits_broadcast(lookup):
        return join_on(df, broadcast(lookup), keys)
    return salted_join(
        prefilter_by_bitmap(df, keys[0], lookup, keys[0]),
        lookup,
        keys,
        salt_by=[salt_by],
    )


def _word_index(key_hash: Column) -> Column:
    return pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
