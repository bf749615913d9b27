"""Quality filtering by the likelihood ratio between trusted text and the raw corpus.

Unigrams and bigrams of words and punctuation are hashed into buckets. The bucket counts of the
trusted texts and the full raw corpus define two multinomial distributions, and a document's score
is its mean log-likelihood ratio per n-gram (based on Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). A fixed threshold replaces resampling, so the result is
deterministic for a given text.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lanebook.llm.tokens import (
    SPACED_WORDS,
    WHITE_SPACE,
    WORDS_AND_MARKS,
    Tokens,
    ngrams,
    text_udf,
    tokenise,
)
from lanebook.llm.training import count_features

SYMBOLS = b"#*$%&|<>"

_NON_WORD_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


def fit_log_ratios(
    trusted: DataFrame,
    corpus: DataFrame,
    n_buckets: int = 1 << 17,
    smoothing: float = 3.0,
) -> np.ndarray:
    """Compute each bucket's log probability ratio between trusted text and the raw corpus.

    All rows of both DataFrames are counted, and only ``text`` is required. Both distributions use
    the same pseudo-count ``smoothing``, on the scale of the trusted counts, so rare buckets have a
    log ratio near zero. If either input has no text, all log ratios are zero.
    """
    examples = trusted.select(lit(0).alias("label_no"), "text").union(
        corpus.select(lit(1), "text")
    )
    trusted_counts, raw_counts = count_features(
        examples, partial(_extract_feature_buckets, n_buckets), 2, n_buckets
    )
    if not raw_counts.any():
        return np.zeros(n_buckets)
    return np.log(
        (trusted_counts + smoothing)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + smoothing)
    )


def evaluate_documents(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute quality metrics and filter flags for every row, in one pass without a shuffle.

    Words are delimited by ASCII whitespace. Each output row contains:

    - ``doc_id``, ``n_words`` and ``word_chars`` (the number of code points in words);
    - ``n_symbols``: the number of characters that belong to ``SYMBOLS``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that repeats within the text;
    - ``base_failed``: too few words, or too high a percentage of repeated words;
    - ``kept``: not ``base_failed``, and ``log_ratio`` (nats per n-gram) >= ``min_log_ratio``.

    Null or empty text scores 0 on all metrics and fails the length check. Texts are not truncated,
    and rows are evaluated independently, so duplicate rows and null ids need no special handling.
    """
    metrics_udf = text_udf(partial(_compute_metrics, log_ratios), _METRICS_SCHEMA)
    metrics = docs.select("doc_id", metrics_udf("text").alias("of")).select(
        "doc_id", "of.*"
    )
    n_words = col("n_words")
    log_ratio = col("log_ratio")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return metrics.select(
        *metrics.drop("log_ratio").columns,
        base_failed.alias("base_failed"),
        (~base_failed & (log_ratio >= min_log_ratio)).alias("kept"),
        log_ratio,
    )


def _extract_features(texts: list[bytes]) -> tuple[Tokens, Tokens]:
    unigrams = tokenise(texts, WORDS_AND_MARKS)
    return unigrams, ngrams(unigrams, 2)[0]


def _hash_to_buckets(tokens: Tokens, n_buckets: int) -> np.ndarray:
    return (((tokens.hashes >> 32) * np.uint64(n_buckets)) >> 32).view(np.int64)


def _extract_feature_buckets(n_buckets: int, texts: list[bytes]) -> list[np.ndarray]:
    return [_hash_to_buckets(tokens, n_buckets) for tokens in _extract_features(texts)]


def _compute_metrics(log_ratios: np.ndarray, texts: list[bytes]) -> tuple:
    features = _extract_features(texts)
    log_ratio_sums = sum(
        tokens.totals(log_ratios[_hash_to_buckets(tokens, len(log_ratios))])
        for tokens in features
    )
    ngram_counts = sum(tokens.totals() for tokens in features)
    words = tokenise(texts, SPACED_WORDS)
    return (
        words.totals(),
        [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_repeated_lines(text) for text in texts],
        _count_repeated_words(words),
        log_ratio_sums / np.maximum(ngram_counts, 1),
    )


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Tokens) -> np.ndarray:
    windows, start_indices = ngrams(words, _REPEAT_WINDOW)
    per_text_hashes = pd.Series(windows.hashes + windows.text_no.view(np.uint64))
    repeat_starts = start_indices[per_text_hashes.duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(words.text_no[is_repeated], minlength=words.n_texts)
