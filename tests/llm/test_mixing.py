from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from lanebook.llm import mixing
from lanebook.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from tests.llm.corpora import make_corpus, make_edge_case_rows, prose
from tests.support import collect_rows, table

BLOCK_WORDS, BLOCKS_PER_SHARD = 10, 25
WEIGHTS = [
    ("big", 1),
    ("middle", 2),
    ("tiny", 3),
    (None, 1),
    ("empty", 2),
    ("absent", 9),
]

# Of the 5100-word budget, "tiny" is capped at 300 and the remainder is split 1:2:1.
SIZES = {"big": 3000, "middle": 1000, "tiny": 100, None: 900, "unweighted": 100}
TARGETS = {
    "big": 1200,
    "middle": 2400,
    "tiny": 300,
    None: 1200,
    "empty": 0,
    "unweighted": 0,
}


def make_corpus_with_source(spark, rows):
    return make_corpus(spark, rows, ", source string")


def make_mix_plan(docs, **overrides):
    weights = table(docs.sparkSession, "source string, weight double", WEIGHTS)
    defaults = {
        "max_block_words": BLOCK_WORDS,
        "min_blocks": 1,
        "blocks_per_shard": BLOCKS_PER_SHARD,
    }
    return plan_mix(docs, weights, **defaults | overrides)


@pytest.fixture(scope="module")
def docs(spark):
    doc_specs = [
        (source, n)
        for source, size in SIZES.items()
        for n in (7, 30, 63) * (size // 100)
    ]
    rows = [
        (doc_id, prose(doc_id, n), source)
        for doc_id, (source, n) in enumerate(doc_specs)
    ]
    return make_corpus_with_source(
        spark, [*rows, (-1, None, "empty"), (-2, " ", "big")]
    )


@pytest.fixture(scope="module")
def mix(docs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "_QUOTIENTS_PER_TASK", 64)
        return make_mix_plan(docs)


def test_sources_meet_capped_targets_with_evenly_sampled_documents(mix):
    sampled_words = Counter()
    epochs_by_source = defaultdict(set)
    for row in mix.documents.collect():
        assert row.target == pytest.approx(TARGETS[row.source])
        assert row.source_size == SIZES.get(row.source, 0)
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
        epochs_by_source[row.source] |= (
            {Fraction(row.taken, row.size)} if row.size else set()
        )
    assert sampled_words == TARGETS
    assert all(
        max(epochs) - min(epochs) <= 1 and len(epochs) <= 3
        for epochs in epochs_by_source.values()
        if epochs
    )


def test_block_allocation_matches_sequential_sainte_lague(mix):
    block_counts, allocation = Counter(), []
    for _ in range(sum(TARGETS.values()) // BLOCK_WORDS):
        eligible = [
            s
            for s in TARGETS
            if TARGETS[s] and block_counts[s] * BLOCK_WORDS < 3 * SIZES[s]
        ]
        allocation.append(
            max(eligible, key=lambda s: Fraction(TARGETS[s], 2 * block_counts[s] + 1))
        )
        block_counts[allocation[-1]] += 1
    assert collect_rows(mix.blocks, "seat", "source") == list(enumerate(allocation))
    quotas = Counter(
        (block_index // BLOCKS_PER_SHARD, source)
        for block_index, source in enumerate(allocation)
    )
    assert {
        (shard, source): n for shard, source, n in collect_rows(mix.quotas())
    } == quotas


def test_pieces_fill_every_block_and_sum_to_sampled_word_counts(mix):
    words_per_block = Counter()
    words_per_doc = Counter()
    for piece in mix.pieces().collect():
        words_per_block[piece.seat] += piece.n_words
        words_per_doc[piece.doc_id] += piece.n_words
    assert words_per_block == dict.fromkeys(range(510), BLOCK_WORDS)
    assert words_per_doc == dict(
        collect_rows(mix.documents.filter("taken > 0"), "doc_id", "taken")
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix, as_if_large):
    baseline = collect_rows(mix.documents, "doc_id", "taken")
    assert (
        collect_rows(make_mix_plan(docs.repartition(5)).documents, "doc_id", "taken")
        == baseline
    )
    assert (
        collect_rows(make_mix_plan(docs, seed=1).documents, "doc_id", "taken")
        != baseline
    )


def test_edge_case_rows_are_repeated_and_truncated_as_planned(spark):
    edge_case_docs = make_corpus_with_source(
        spark, [(*row, None) for row in make_edge_case_rows()]
    )
    n_words = sum(len((text or "").split()) for _, text in make_edge_case_rows())
    mix = make_mix_plan(edge_case_docs, share=2.5, max_block_words=1)
    assert mix.documents.count() == len(make_edge_case_rows())
    mixed = apply_mix(edge_case_docs, mix)
    assert mixed.columns == [*edge_case_docs.columns, "epoch", "n_words"]
    mixed_rows = collect_rows(mixed, "doc_id", "epoch", "n_words", "text")
    assert sum(row[2] for row in mixed_rows) == 2.5 * n_words
    assert sum(row[:2] == (9005, 1) for row in mixed_rows) == 3
    for doc_id, _, n, text in mixed_rows:
        assert len(text.split()) == n
        assert any(
            doc_id == orig_id and (orig_text or "").startswith(text)
            for orig_id, orig_text in make_edge_case_rows()
        )


def test_mix_stops_when_sources_are_exhausted_and_handles_empty_corpus(spark):
    small_corpus = make_corpus_with_source(
        spark, [(1, "a b c", "big"), (2, "d", "tiny")]
    )
    assert collect_rows(
        make_mix_plan(small_corpus, share=9, min_blocks=100).documents, "taken"
    ) == [(3,), (9,)]
    assert (
        collect_rows(make_mix_plan(make_corpus_with_source(spark, [])).documents) == []
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus_with_source(
        spark, [(1, "", source) for source in (None, "ä", "b", "b", "Z", "")]
    )
    weights = dict(collect_rows(assign_cyclic_weights(docs, (1, 2, 3))))
    assert weights == {"": 1, "Z": 2, "b": 3, "ä": 1, None: 2}
