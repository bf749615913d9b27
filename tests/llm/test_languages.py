from dataclasses import replace
from itertools import combinations

import pytest

from lanebook.llm.languages import (
    build_codebook,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import SYLLABLES, make_corpus, make_edge_case_rows, prose
from tests.support import collect_rows, collect_values

LANGUAGES = list(SYLLABLES)


def make_labelled_corpus(spark, rows):
    return make_corpus(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(seed, 100, lang), lang) for lang in LANGUAGES for seed in range(20)
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "", "ee"),
        (2, prose(1, 50), None),
        *rows[:1] * 50,
    ]
    return fit_language_model(make_labelled_corpus(spark, rows + edge_cases))


@pytest.fixture(scope="module")
def unseen(spark):
    seeds_and_lengths = enumerate([3, 8, 50, 30_000] * 3, start=100)
    rows = [
        (i, prose(*args, lang))
        for args in seeds_and_lengths
        for i, lang in enumerate(LANGUAGES)
    ]
    return make_corpus(spark, [*rows, *((i, text.upper()) for i, text in rows[:8])])


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 40, 200])
def test_codewords_differ_in_at_least_a_quarter_of_bits(n_languages):
    codebook = build_codebook(n_languages)
    assert min((a != b).mean() for a, b in combinations(codebook, 2)) >= 0.25
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


def test_identifies_held_out_texts_of_any_length_and_case(model, unseen):
    assert model.languages == tuple(LANGUAGES)
    predictions = collect_rows(
        identify_languages(unseen, model), "doc_id", "lang_pred", "rejected"
    )
    assert set(predictions) == {(i, lang, False) for i, lang in enumerate(LANGUAGES)}


def test_error_correction_recovers_from_one_inverted_classifier(model, unseen):
    corrupted_weights = model.weights.copy()
    corrupted_weights[:, 2] *= -1
    predictions = identify_languages(unseen, replace(model, weights=corrupted_weights))
    assert set(collect_rows(predictions, "doc_id", "lang_pred")) == set(
        enumerate(LANGUAGES)
    )


def test_rejects_evenly_mixed_languages_as_ambiguous(spark, model):
    mixed_rows = [
        (n, f"{prose(1, n)} {prose(2, 400 - n, 'cc')}") for n in range(0, 401, 2)
    ]
    ambiguous = identify_languages(make_corpus(spark, mixed_rows), model).filter(
        "ambiguous AND rejected"
    )
    split_points = collect_values(ambiguous, "doc_id")
    assert split_points and 120 < split_points[0] and split_points[-1] < 280


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = make_corpus(spark, make_edge_case_rows())
    predictions = identify_languages(docs, model)
    assert collect_rows(
        predictions.filter("lang_pred = 'und'"), "doc_id", "score", "rejected"
    ) == [(doc_id, 0.0, True) for doc_id in (9000, 9001, 9002, 9003, None)]
    assert (
        predictions.filter("lang_pred = 'aa' AND score BETWEEN 0.9 AND 1").count() == 5
    )
    identified = drop_unidentified(docs, model)
    assert identified.columns == docs.columns
    assert collect_values(identified, "doc_id") == [9004, 9005, 9005, 9005, None]
    assert collect_rows(identify_languages(make_corpus(spark, []), model)) == []


@pytest.mark.parametrize(
    ("languages", "expected"),
    [
        ([], ("und", 0.0, False)),
        (["aa"], ("aa", 1.0, False)),
        (["bb", "aa"], ("aa", 0.5, True)),
    ],
)
def test_handles_zero_one_or_tied_languages(spark, languages, expected):
    model = fit_language_model(
        make_labelled_corpus(spark, [(1, "the same", lang) for lang in languages])
    )
    predictions = identify_languages(make_corpus(spark, [(1, "the same")]), model)
    assert collect_rows(predictions, "lang_pred", "score", "rejected") == [expected]
