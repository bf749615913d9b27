"""Check spelling clusters, one-edit pairs, set similarity and frequent itemsets against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from lanebook.functions.spelling import token_key
from lanebook.operators import spellings
from lanebook.operators.itemsets import find_frequent_itemsets
from lanebook.operators.overlap import find_similar_sets
from tests.support import sort_rows, collect_rows, stored_steps, table


def counts_of(spark, words):
    return spellings.count_spellings(table(spark, "word string", words), ["word"])


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    deletion_variants = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletion_variants


def test_cluster_proposes_most_frequent_spelling_with_lexicographic_tiebreak(spark):
    words = ["b a", "b a", "A B", "A B", "a, b", "alone", "-", "--", None]
    clusters_df = spellings.cluster_spellings(counts_of(spark, words), token_key)
    assert collect_rows(clusters_df, "spelling", "proposal") == [
        (w, "A B") for w in ("A B", "a, b", "b a")
    ]


def test_cluster_families_groups_transitively_connected_spellings(spark):
    words = ["ABCD", "AB CD", "CD AB", "CDAB", "CDAB", "other"]
    families_df = spellings.cluster_families(counts_of(spark, words))
    assert collect_rows(families_df, "proposal", "n_spellings") == [("CDAB", 4)] * 4


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aä🔧", k=rng.randint(2, 6))) for _ in range(400)]
    words += ["x" * 1500 + suffix for suffix in ("", "x", "y", "yy")]
    counts = Counter(word for word in words if len(word) >= 3)
    ranked_words = sorted(counts, key=lambda word: (-counts[word], word))
    expected = [
        (a, b, counts[a], counts[b])
        for a, b in combinations(ranked_words, 2)
        if is_one_edit_apart(a, b)
    ]
    pairs_df = spellings.find_one_edit_pairs(
        counts_of(spark, words), min_length=3
    ).drop("column_name")
    assert collect_rows(pairs_df) == sort_rows(expected)


def test_one_edit_pairs_detect_edit_in_middle_of_long_string(spark):
    padding = "".join(map(str, range(50_000)))
    words = [f"{padding}{middle}{padding}" for middle in ("a", "b", "", "xyz")]
    pairs_df = spellings.find_one_edit_pairs(counts_of(spark, words), min_length=3)
    assert pairs_df.count() == 3


@pytest.mark.parametrize("widespread_above", [1, 3, 100])
def test_jaccard_similarity_is_exact_for_any_frequent_member_threshold(
    spark, widespread_above
):
    rng = random.Random(4)
    rows = [
        (set_id, rng.randrange(150))
        for set_id in range(30)
        for _ in range(rng.randint(0, 25))
    ]
    rows += [(set_id, placeholder) for set_id in range(30) for placeholder in (-1, -2)]
    sets = defaultdict(set)
    for set_id, member in rows:
        sets[set_id].add(member)
    large_set_ids = sorted(set_id for set_id in sets if len(sets[set_id]) > 4)
    similarities = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(large_set_ids, 2)
    ]
    memberships_df = table(
        spark, "shop int, customer int", [*rows, (None, 1), (1, None)]
    )
    pairs_df = find_similar_sets(
        memberships_df, "shop", "customer", 0.125, 4, widespread_above
    )
    assert collect_rows(pairs_df) == [pair for pair in similarities if pair[2] >= 0.125]


def test_frequent_itemsets_do_not_truncate_long_baskets(spark):
    baskets = [
        *[["a", "b", "c"]] * 6,
        [*map(str, range(5000)), "b", "a"],
        *[["z"]] * 93,
        [],
        None,
    ]
    itemsets_df = find_frequent_itemsets(
        table(spark, "items array<string>", baskets), col("items"), 0.07, 2
    )
    assert collect_rows(itemsets_df) == [
        (["a"], 7, 0.07),
        (["a", "b"], 7, 0.07),
        (["b"], 7, 0.07),
        (["z"], 93, 0.93),
    ]


def test_frequent_itemsets_are_empty_below_min_count(spark):
    baskets_df = table(spark, "items array<string>", [["a"]])
    assert (
        collect_rows(find_frequent_itemsets(baskets_df, col("items"), 0.1, min_count=2))
        == []
    )


def test_member_shared_by_all_sets_does_not_cause_quadratic_candidate_growth(spark):
    def count_candidate_pairs(n_sets: int) -> int:
        """Count candidate pairs for sets with 97 unique members, one shared by all and three by about 50 sets."""
        set_id = expr("id div 101")
        member_index = col("id") % 101
        shared_member = -1 - 3 * pmod(xxhash64("id"), lit(n_sets // 50)) - member_index
        member = (
            when(member_index == 0, -1)
            .when(member_index <= 3, shared_member)
            .otherwise(col("id"))
        )
        memberships_df = spark.range(101 * n_sets).select(
            set_id.alias("owner"), member.alias("member")
        )
        with stored_steps() as intermediate_dfs:
            pairs_df = find_similar_sets(
                memberships_df, "owner", "member", min_overlap=0.02, size_above=100
            )
        sorted_members = sort_array(collect_set("member"))
        shared_members_df = (
            memberships_df.filter("member < 0").groupBy("owner").agg(sorted_members)
        )
        group_sizes = Counter(
            tuple(members) for _, members in shared_members_df.collect()
        )
        assert pairs_df.count() == sum(n * (n - 1) // 2 for n in group_sizes.values())
        return max(
            df.count() for df in intermediate_dfs if {"a", "b"} <= set(df.columns)
        )

    n_candidates_small = count_candidate_pairs(500)
    n_candidates_large = count_candidate_pairs(2000)
    assert n_candidates_large < 0.05 * (2000 * 1999 / 2)
    assert n_candidates_large < 5 * n_candidates_small
