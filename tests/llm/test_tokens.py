import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lanebook.llm import tokens

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "ä", "\0", ".", " ", "\n", "abcdefgh", "x" * 30]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=12).map("".join).map(str.encode),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
def test_hashes_match_iff_tokens_are_equal(texts):
    for char_classes, pattern in (
        (tokens.SPACED_WORDS, rb"\S+"),
        (tokens.WORDS_AND_MARKS, rb"[a-z\x80-\xff]+|[.\0]+"),
    ):
        expected = [re.findall(pattern, text) for text in texts]
        actual = tokens.tokenise(texts, char_classes)
        assert [len(hashes) for hashes in actual.by_text()] == [
            len(words) for words in expected
        ]
        words = sum(expected, [])
        assert (
            len(set(zip(words, actual.hashes)))
            == len(set(words))
            == len(set(actual.hashes))
        )


@given(TEXTS, st.integers(1, 4))
def test_ngrams_never_span_two_texts(texts, width):
    words = tokens.tokenise(texts, tokens.SPACED_WORDS)
    per_text_hashes = [
        tokens.window_hashes(hashes, width) for hashes in words.by_text()
    ]
    assert (
        tokens.ngrams(words, width)[0].hashes.tolist()
        == np.concatenate(per_text_hashes).tolist()
    )


def test_batches_are_bounded_and_include_every_text():
    texts = [None, "ä" * 400_000, "", *["b" * 1000] * 900]
    batches = [batch for (batch,) in tokens.iter_text_batches(pa.array(texts))]
    assert sum(batches, []) == [(text or "").encode() for text in texts]
    assert max(map(len, batches)) < 300
    assert list(tokens.iter_text_batches(pa.array([], pa.string()))) == []
