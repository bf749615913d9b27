"""Set similarity self-join for large sets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lanebook.operators.joins import lookup_join
from lanebook.operators.shares import count_by, roll_up
from lanebook.runtime.parallel import run_concurrently
from lanebook.runtime.scratch import materialise

# Members in more sets than this are high-frequency. Affects performance only, not the result.
HIGH_FREQUENCY_THRESHOLD = 32

_SETS_PER_BLOCK = 256


def find_similar_sets(
    df: DataFrame,
    owner_col: str,
    member_col: str,
    min_overlap: float,
    size_above: int = 0,
    frequency_threshold: int = HIGH_FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Return all owner pairs ``a < b`` whose sets have a Jaccard ``overlap >= min_overlap``.

    Only sets with more than ``size_above`` members are compared. The similarity is exact.

    A low-frequency member occurs in few sets, so counting its pairs takes linear work overall.
    A high-frequency member, such as a placeholder id, would produce a cross join of the sets.
    These members are only counted for candidate pairs: those that share a low-frequency member,
    and those that pass a prefix filter on their rarer high-frequency members. The most frequent
    members are excluded from the prefixes unless they alone could reach the threshold.
    """
    pairs = df.select(col(owner_col).alias("owner"), col(member_col).alias("member"))
    memberships = materialise(pairs.dropna().distinct())
    set_sizes, member_frequencies = run_concurrently(
        df.sparkSession,
        lambda: _count_frequent_keys(memberships, "owner", "size", above=size_above),
        lambda: _count_frequent_keys(memberships, "member", "n_sets", above=1),
    )
    shared_members = materialise(
        lookup_join(memberships, member_frequencies, ["member"])
    )
    is_high_freq = col("n_sets") > frequency_threshold
    high_freq_counts = shared_members.groupBy("owner").agg(
        count_if(is_high_freq).alias("n_widespread")
    )
    # Size is the first field so that struct comparison orders sets by size.
    set_struct = struct("size", "owner", "n_widespread").alias("set")
    set_stats = set_sizes.join(high_freq_counts, "owner").select("owner", set_struct)
    enriched = lookup_join(shared_members, materialise(set_stats), ["owner"])
    low_freq = enriched.filter(~is_high_freq)
    high_freq = enriched.filter(is_high_freq)

    low_freq_pairs = _join_on_shared_members(low_freq, low_freq).withColumn("n", lit(1))
    prefix_pairs = _find_candidate_pairs(high_freq, min_overlap, size_above).withColumn(
        "n", lit(0)
    )
    max_intersection = col("n") + least("a.n_widespread", "b.n_widespread")
    pair_counts = roll_up(low_freq_pairs.union(prefix_pairs), "a", "b")
    candidates = materialise(
        pair_counts.filter(_jaccard(max_intersection) >= min_overlap)
    )

    intersections = roll_up(
        candidates.union(_count_shared_members(candidates, high_freq)), "a", "b"
    )
    return intersections.select(
        least("a.owner", "b.owner").alias("a"),
        greatest("a.owner", "b.owner").alias("b"),
        _jaccard(col("n")).alias("overlap"),
    ).filter(col("overlap") >= min_overlap)


def _count_frequent_keys(
    memberships: DataFrame, key: str, count_col: str, above: int
) -> DataFrame:
    return materialise(
        count_by(memberships, key).filter(col("n") > above).toDF(key, count_col)
    )


def _jaccard(n_common: Column) -> Column:
    return n_common / (col("a.size") + col("b.size") - n_common)


def _join_on_shared_members(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """Return one row per member that a set ``a`` shares with a larger set ``b``.

    Each member's sets are joined in blocks to spread a frequent member's pairs across tasks.
    """
    n_blocks = ceil(col("n_sets") / _SETS_PER_BLOCK)
    block_id = pmod(xxhash64("owner"), n_blocks)
    all_block_ids = explode(sequence(lit(0), n_blocks - 1))
    join_keys = ["member", "row", "column"]
    left = smaller.select("member", block_id, all_block_ids, "set").toDF(
        *join_keys, "a"
    )
    right = larger.select("member", all_block_ids, block_id, "set").toDF(
        *join_keys, "b"
    )
    return left.join(right, join_keys).filter(col("a") < col("b")).drop(*join_keys)


def _find_candidate_pairs(
    high_freq: DataFrame, min_overlap: float, size_above: int
) -> DataFrame:
    """Find pairs that could reach the threshold on high-frequency members alone.

    Uses prefix filtering: a pair matches on its rarest shared member, so its intersection holds at
    most that member and all more frequent ones. The bound assumes the smallest possible other set:
    equal in size for the smaller set of the pair, and just above ``size_above`` for the larger.
    """
    frequency_window = Window.partitionBy("owner").orderBy(desc("n_sets"))
    frequency_counts = count_by(high_freq, "owner", "n_sets")
    suffix_sizes = frequency_counts.withColumn("n", F.sum("n").over(frequency_window))
    ranked = lookup_join(
        high_freq, materialise(suffix_sizes), ["owner", "n_sets"], salt_by=["member"]
    )
    size, max_shared = col("set.size"), col("n")

    def filter_prefix(other_size: Column) -> DataFrame:
        return ranked.filter(
            max_shared / (size + other_size - max_shared) >= min_overlap
        )

    return _join_on_shared_members(
        filter_prefix(size), filter_prefix(greatest(lit(size_above + 1), max_shared))
    )


def _count_shared_members(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count each pair's shared members by semi-joining the smaller set against the larger."""
    members = memberships.select("owner", "member")
    probe_rows = pairs.withColumn("owner", col("a.owner")).join(members, "owner")
    matched = probe_rows.withColumn("owner", col("b.owner")).join(
        members, members.columns, "semi"
    )
    return count_by(matched, "a", "b")
