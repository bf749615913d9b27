"""Compare near-duplicate detection with brute-force references. Duplicates and edits are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanebook.llm import alignment, crowds, near_duplicates
from lanebook.llm.alignment import edit_distance
from lanebook.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from lanebook.llm.order_minhash import (
    OrderMinHash,
    rehash_repeated_shingles,
    hash_word_sequences,
)
from tests.llm.corpora import make_corpus, make_edge_case_rows, prose
from tests.support import sort_rows, collect_rows, stored_steps

SEQUENCES = st.lists(st.integers(0, 3), max_size=40)


def reference_edit_distance(first, second) -> int:
    row = list(range(len(second) + 1))
    for a in first:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        n_removed, inserted = rng.choice(
            [(1, []), (0, [f"x{seed}x{edit}"]), (1, [f"y{seed}y{edit}"])]
        )
        words[pos : pos + n_removed] = inserted
    return " ".join(words)


def brute_force_clusters(texts: list[str]) -> list[int]:
    """Label each text with the smallest index in its connected component of similar texts."""
    words = hash_word_sequences([text.encode() for text in texts])
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(cluster_ids, 2):
        max_distance = max(len(words[a]), len(words[b])) // 5
        if cluster_ids[a] == cluster_ids[b]:
            continue
        if edit_distance(words[a], words[b], max_distance) is not None:
            root_id, merged_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                root_id if cluster_id == merged_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@settings(max_examples=400, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 45))
def test_banded_edit_distance_matches_full_matrix(first, second, max_distance):
    distance = reference_edit_distance(first, second)
    actual = edit_distance(
        np.array(first, np.uint64), np.array(second, np.uint64), max_distance
    )
    assert actual == (distance if distance <= max_distance else None)


def test_alignment_band_widens_for_moved_passage(monkeypatch):
    monkeypatch.setattr(alignment, "_CELLS_PER_BLOCK", 5000)
    original = np.arange(700, dtype=np.uint64)
    rotated = np.roll(original, 100)
    assert [
        edit_distance(original, rotated, max_distance)
        for max_distance in (199, 200, 700)
    ] == [None, 200, 200]


def test_sketches_are_sensitive_to_order_and_repetition(spark):
    front = prose(1, 200)
    back = prose(2, 200)
    long_text = prose(3, 30_000)
    pairs = [
        (f"{front} {back}", f"{front.upper()}, {back}!"),
        (long_text, apply_random_edits(long_text, 30, seed=1)),
        (f"{front} {back}", f"{back} {front}"),
        (front, f"{front} {front} {front}"),
    ]
    bands_col = OrderMinHash(n_bands=200).sketch("text")["bands"]
    doc_bands = make_corpus(spark, enumerate(sum(pairs, ()))).select(
        "doc_id", bands_col
    )
    sketches = np.array([bands for _, bands in collect_rows(doc_bands)])
    identical, edited, swapped, tripled = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert identical == 1 and edited > 0.9 and swapped < 0.4 and tripled < 0.15


def test_intersection_sizes_match_multiset_intersection(monkeypatch):
    monkeypatch.setattr(crowds, "_ITEMS_PER_PRODUCT", 7)
    texts = [prose(seed, 10 * seed).encode() for seed in range(12)]
    occurrence_hashes = [
        rehash_repeated_shingles(words) for words in hash_word_sequences(texts)
    ]
    word_counts = [Counter(text.split()) for text in texts]
    sizes = crowds._intersection_sizes(
        occurrence_hashes, np.arange(5), np.arange(5, 12)
    )
    assert sizes.tolist() == [
        [(a & b).total() for b in word_counts[5:]] for a in word_counts[:5]
    ]


def test_clusters_match_brute_force(spark):
    originals = [prose(seed, 120) for seed in range(12)]
    texts = [
        *originals,
        *(apply_random_edits(text, 3, n) for n, text in enumerate(originals[:6] * 2)),
    ]
    texts += [
        originals[7].upper(),
        originals[8],
        " ".join(reversed(originals[9].split())),
    ]
    base_words = prose(20, 400).split()
    texts += [" ".join(base_words[start : start + 200]) for start in range(0, 200, 12)]
    random.Random(0).shuffle(texts)

    expected = brute_force_clusters(texts)
    clusters = find_duplicate_clusters(make_corpus(spark, enumerate(texts)))
    assert collect_rows(clusters.drop("doc")) == [
        (doc_id, root_id, expected.count(root_id), doc_id == root_id)
        for doc_id, root_id in enumerate(expected)
    ]


def test_clusters_in_oversized_buckets_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE_NODES", 16)
    leader_pairs = near_duplicates._leader_pairs
    monkeypatch.setattr(
        near_duplicates, "_leader_pairs", lambda *args: leader_pairs(*args).limit(0)
    )
    # A shared passage puts all texts in the same LSH buckets. Every second duplicate is edited so
    # densely that it shares no other shingle with its original, despite a small word edit distance.
    passage, texts = prose(30, 150), []
    for seed in range(100, 130):
        original, edit_interval = prose(seed, 48).split(), 4 if seed % 2 else 16
        edited = [
            f"z{seed}" if pos % edit_interval == 0 else word
            for pos, word in enumerate(original)
        ]
        texts += [f"{passage} {' '.join(words)}" for words in (original, edited)]

    clusters = find_duplicate_clusters(
        make_corpus(spark, enumerate(texts)), MatchConfig(crowd=1)
    )
    cluster_ids = [
        cluster_id for _, cluster_id in collect_rows(clusters, "doc_id", "class_id")
    ]
    assert cluster_ids == brute_force_clusters(texts)
    assert cluster_ids[::2] == cluster_ids[1::2]


def test_finds_all_pairs_when_thousands_of_documents_share_a_passage(spark):
    # Paired texts share no shingle outside the passage, so they collide only in its oversized buckets.
    passage, paired_texts = prose(30, 100), []
    for seed in range(100, 108):
        original = prose(seed, 48).split()
        edited = [
            f"z{seed}" if pos % 4 == 0 else word for pos, word in enumerate(original)
        ]
        paired_texts += [f"{passage} {' '.join(words)}" for words in (original, edited)]
    other_texts = [f"{passage} {prose(seed, 60)}" for seed in range(1000, 3000)]

    expected = brute_force_clusters(paired_texts)
    assert expected == [i - i % 2 for i in range(len(paired_texts))]
    for texts in (paired_texts, paired_texts + other_texts):
        clusters = find_duplicate_clusters(make_corpus(spark, enumerate(texts)))
        cluster_ids = [
            cluster_id for _, cluster_id in collect_rows(clusters, "doc_id", "class_id")
        ]
        assert cluster_ids == [*expected, *range(len(paired_texts), len(texts))]


def test_large_cluster_avoids_all_pairs_alignment(spark):
    original, n = prose(1, 150), 1500
    texts = [
        *(apply_random_edits(original, 2, seed) for seed in range(n)),
        *[original] * n,
        prose(2, 150),
    ]
    with stored_steps() as steps:
        clusters = find_duplicate_clusters(make_corpus(spark, enumerate(texts)))
    sizes = collect_rows(clusters.filter("is_representative"), "doc_id", "class_size")
    assert sizes == [(0, 2 * n), (2 * n, 1)]
    assert max(step.count() for step in steps if step.columns == ["a", "b"]) <= 2 * n


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = make_edge_case_rows()
    long_text = dict(rows)[9004]
    duplicates = [
        (1, apply_random_edits(long_text, 40, 1)),
        (2, "Two words"),
        (3, "two, WORDS"),
    ]
    docs = make_corpus(spark, rows + duplicates)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    texts_by_id = defaultdict(list)
    for doc_id, text in collect_rows(deduplicated, "doc_id", "text"):
        texts_by_id[doc_id].append(text)
    assert sort_rows((doc_id, len(texts)) for doc_id, texts in texts_by_id.items()) == [
        *((1, 1), (2, 1), (9002, 1), (9003, 1), (9005, 2), (None, 2))
    ]
    assert len(set(texts_by_id[9005])) == 2


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_has_no_duplicates(spark, rows):
    assert collect_rows(
        find_duplicate_clusters(make_corpus(spark, rows)), "class_id"
    ) == [row[:1] for row in rows]
