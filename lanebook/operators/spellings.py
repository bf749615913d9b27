"""Fuzzy matching and clustering of spelling variants.

These operators work on *spelling counts* (column_name, spelling, n), so string functions run once
per distinct spelling rather than per record. Results are suggestions; no records are modified.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    right,
    struct,
    xxhash64,
)

from lanebook.functions.spelling import fold, ngram_key, token_key
from lanebook.operators.graphs import connected_components
from lanebook.operators.joins import lookup_join
from lanebook.operators.rows import stack_columns
from lanebook.operators.shares import count_by, most_frequent
from lanebook.runtime.scratch import materialise

KeyFunction = Callable[[Column], Column]


def count_spellings(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count the rows per distinct non-null value of each listed column in one scan."""
    return count_by(
        stack_columns(df, column_names, "spelling").dropna(), "column_name", "spelling"
    )


def cluster_spellings(counts: DataFrame, key_func: KeyFunction) -> DataFrame:
    """Return spellings that share a key with another, adding ``cluster_key`` and ``proposal``.

    ``key_func``, such as ``token_key`` or ``ngram_key``, maps a normalised spelling to its key.
    The proposal is the cluster's most frequent spelling, with ties going to the smallest.
    """
    keyed = _with_normalised_spelling(counts).select(
        *counts.columns, key_func(col("folded")).alias("cluster_key")
    )
    return _with_proposals(materialise(keyed), "cluster_key").drop("n_spellings")


def cluster_families(counts: DataFrame) -> DataFrame:
    """Cluster spellings by the transitive closure of token key and bigram key matches.

    Returns one row per spelling with its cluster's ``proposal`` and size ``n_spellings``, excluding
    singletons. Graph nodes are token clusters, connected by the bigram keys of their spellings.
    """

    def build_scoped_key(key_func: KeyFunction) -> Column:
        return concat("column_name", lit(":"), key_func(col("folded")))

    keyed = materialise(
        _with_normalised_spelling(counts).select(
            *counts.columns,
            build_scoped_key(token_key).alias("node"),
            build_scoped_key(ngram_key).alias("link"),
        )
    )
    with_components = lookup_join(keyed, connected_components(keyed), ["node"], "left")
    clusters = with_components.select(
        *counts.columns, coalesce("component", "node").alias("family")
    )
    return _with_proposals(clusters, "family").drop("family")


def find_one_edit_pairs(counts: DataFrame, min_length: int) -> DataFrame:
    """Find all spelling pairs at edit distance 1: ``common``, ``rare``, ``n_common``, ``n_rare``.

    Each spelling is indexed by the hashes of its single-character deletions. A deletion matches
    either another full spelling (an insertion) or other deletions at the same position (a
    substitution), with at most one per letter of the alphabet. The joins therefore produce actual
    matches rather than candidates; the final check only guards against hash collisions.
    """
    eligible = counts.filter(length("spelling") >= max(min_length, 1))
    spellings = materialise(eligible.withColumn("id", monotonically_increasing_id()))
    index = materialise(_build_deletion_index(spellings))
    deletion_hashes = index.select("id", "at", "text")
    full_hashes = index.filter(col("at") == 0).select("id", col("whole").alias("text"))

    def match_deletions(other_df: DataFrame, join_keys: list[str]) -> DataFrame:
        matches = deletion_hashes.join(
            other_df.withColumnRenamed("id", "other"), join_keys
        ).filter("id != other")
        return matches.select(least("id", "other"), greatest("id", "other"), "at")

    edits = (
        match_deletions(full_hashes, ["text"])
        .union(match_deletions(deletion_hashes, ["text", "at"]))
        .toDF("a", "b", "at")
    )
    pairs = edits.groupBy("a", "b").agg(F.min("at").alias("at"))
    # Negate the count so that the more frequent spelling sorts first in struct comparisons.
    ranked = spellings.select(
        "id", struct((-col("n")).alias("minus_n"), "spelling", "column_name")
    )
    spelling_pairs = pairs.join(ranked.toDF("a", "left"), "a").join(
        ranked.toDF("b", "right"), "b"
    )
    is_single_edit = _differ_only_at(
        col("at"), col("left.spelling"), col("right.spelling")
    )
    common = least("left", "right")
    rare = greatest("left", "right")
    return spelling_pairs.filter(is_single_edit).select(
        common["column_name"].alias("column_name"),
        common["spelling"].alias("common"),
        rare["spelling"].alias("rare"),
        (-common["minus_n"]).alias("n_common"),
        (-rare["minus_n"]).alias("n_rare"),
    )


def _build_deletion_index(spellings: DataFrame) -> DataFrame:
    """Hash each spelling in full (``whole``) and with each position ``at`` deleted (``text``).

    A string's hash is the XOR of its (character, position) hashes. A deletion only shifts later
    characters left by one, so a running XOR computes all hashes in time linear in the length.
    """
    chars = posexplode(regexp_extract_all("spelling", lit("(?s)(.)"))).alias(
        "at", "char"
    )
    char_hash, shifted_hash = (
        xxhash64("column_name", "char", col("at") - shift) for shift in (0, 1)
    )
    prefix_window = (
        Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_correction = bit_xor(shifted_hash.bitwiseXOR(char_hash)).over(prefix_window)
    deletion_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(prefix_correction)
        .bitwiseXOR(char_hash)
    )
    # Repartition before exploding to shuffle one row per spelling rather than per character.
    exploded = spellings.repartition("id").select("id", "column_name", chars)
    full_hash = bit_xor(char_hash).over(full_window)
    return exploded.select(
        "id", "at", deletion_hash.alias("text"), full_hash.alias("whole")
    )


def _differ_only_at(position: Column, a: Column, b: Column) -> Column:
    """Check that two strings match before and after ``position`` in the longer one."""
    suffix_len = greatest(length(a), length(b)) - position - 1
    lengths_within_one = F.abs(length(a) - length(b)) <= 1
    return (
        lengths_within_one
        & (left(a, position) == left(b, position))
        & (right(a, suffix_len) == right(b, suffix_len))
    )


def _with_normalised_spelling(counts: DataFrame) -> DataFrame:
    return counts.withColumn("folded", fold(col("spelling")))


def _with_proposals(keyed: DataFrame, key: str) -> DataFrame:
    clusters = (
        keyed.dropna(subset=key)
        .groupBy("column_name", key)
        .agg(
            most_frequent("spelling").alias("proposal"), count("*").alias("n_spellings")
        )
    )
    variant_clusters = materialise(clusters.filter(col("n_spellings") > 1))
    return lookup_join(keyed, variant_clusters, ["column_name", key])
