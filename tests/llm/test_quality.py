"""Tests for the quality rules and compression classifier. Low-quality text is synthetic."""

import re
from collections import Counter

import pytest

from lanebook.llm.compression import fit_classifier, score_documents
from lanebook.llm.likelihood_ratio import fit_log_ratios, evaluate_documents
from lanebook.llm.training import MAX_LABELS, sample_per_label
from tests.llm.corpora import make_corpus, junk, make_edge_case_rows, prose
from tests.support import sort_rows, collect_rows, table, collect_values

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def make_labeled_df(spark, rows):
    return table(spark, "text string, label int", rows)


def test_quality_metrics_match_reference(spark):
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    texts = [
        "a a a a",
        "a b c a b c d",
        "x\nx\r\nx\n\n\n y",
        "a\xa0b\x1cc <#>",
        half_repeated,
    ]
    rows = [
        *enumerate([*texts, *(junk(seed, 80) for seed in range(4))]),
        *make_edge_case_rows(),
    ]
    docs = make_corpus(spark, rows)
    evaluated = evaluate_documents(docs, fit_log_ratios(docs, docs))
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert collect_rows(evaluated, "doc_id", *METRIC_COLUMNS) == sort_rows(expected)
    assert evaluated.filter("kept = base_failed OR abs(log_ratio) > 1e-9").isEmpty()


def test_drops_low_quality_text_and_keeps_unseen_prose_of_any_length(spark):
    prose_rows = [(seed, prose(seed, 60 + 20 * seed)) for seed in range(80)]
    docs = make_corpus(
        spark, [*prose_rows, *((seed, junk(seed, 400)) for seed in range(100, 124))]
    )
    trusted = docs.filter("doc_id < 80 AND doc_id % 2 = 0")
    evaluated = evaluate_documents(docs, fit_log_ratios(trusted, docs))
    assert collect_values(evaluated.filter("kept"), "doc_id") == [*range(80)]


def test_only_base_rules_apply_without_trusted_text(spark):
    docs = make_corpus(spark, [(1, junk(0, 100)), (2, "short")])
    empty_docs = make_corpus(spark, [])
    evaluated = evaluate_documents(docs, fit_log_ratios(empty_docs, docs))
    assert collect_values(evaluated.filter("kept"), "doc_id") == [1]
    assert (
        collect_rows(
            evaluate_documents(empty_docs, fit_log_ratios(empty_docs, empty_docs))
        )
        == []
    )


@pytest.fixture(scope="module")
def classifier(spark):
    positives = [(prose(seed, 40 + seed), 1) for seed in range(300)]
    negatives = [(junk(seed, seed - 260), 0) for seed in range(300, 400)]
    return fit_classifier(
        make_labeled_df(
            spark, [*positives, *negatives, (None, 0), ("", 1), ("x", None), ("y", 7)]
        )
    )


def test_classifies_held_out_texts_of_any_length(spark, classifier):
    lengths = dict(enumerate([50, 120, 400, 2000, 9000] * 8, start=1000))
    generators = list(enumerate((junk, prose)))
    rows = [
        (label, generate(seed, n))
        for seed, n in lengths.items()
        for label, generate in generators
    ]
    scores = collect_rows(
        score_documents(make_corpus(spark, rows), classifier), "doc_id", "score"
    )
    assert sum((score >= 0.5) == label for label, score in scores) >= 0.95 * len(rows)
    assert sum((score - label) ** 2 for label, score in scores) < 0.05 * len(rows)


def test_end_of_long_text_affects_score(spark, classifier):
    docs = make_corpus(spark, [(1, f"{prose(1000, 1000)} {junk(1001, 20_000)}")])
    assert collect_values(score_documents(docs, classifier), "score")[0] < 0.3


def test_scores_all_edge_case_rows_and_uses_prior_for_empty_text(spark, classifier):
    scored = score_documents(make_corpus(spark, make_edge_case_rows()), classifier)
    assert scored.filter("score BETWEEN 0 AND 1").count() == len(make_edge_case_rows())
    assert collect_values(scored.filter("doc_id < 9002"), "score") == pytest.approx(
        [0.75] * 2, abs=0.02
    )
    assert collect_rows(score_documents(make_corpus(spark, []), classifier)) == []


@pytest.mark.parametrize(
    ("rows", "score"),
    [
        ([], 0.5),
        ([("a", 1), ("b", 1)], 0.75),
        ([("a", 1), ("b", 1), ("a", 0), ("b", 0)], 0.5),
    ],
)
def test_uninformative_training_data_yields_prior(spark, rows, score):
    scored = score_documents(
        make_corpus(spark, [(1, "a")]), fit_classifier(make_labeled_df(spark, rows))
    )
    assert collect_values(scored, "score") == [pytest.approx(score)]


def test_sample_is_bounded_per_label_and_ignores_partitioning_and_duplicates(spark):
    rows = [*((f"common {n}", 1) for n in range(3000)), ("rare", 0)]
    sample, n_texts = sample_per_label(make_labeled_df(spark, rows), 100)
    sizes = Counter(collect_values(sample, "label_no"))
    assert sizes[0] == 1 and 70 < sizes[1] < 130
    assert n_texts == {0: 1, 1: pytest.approx(3000, rel=0.1)}
    resampled, _ = sample_per_label(
        make_labeled_df(spark, rows + rows[:1] * 3000).repartition(7), 100
    )
    assert collect_rows(resampled) == collect_rows(sample)
    with pytest.raises(ValueError, match="different labels"):
        sample_per_label(
            make_labeled_df(spark, [("a", n) for n in range(MAX_LABELS + 1)]), 1
        )
