"""Language identification using error-correcting output codes.

Every language has a codeword of +1 and -1. For each bit, a naive Bayes classifier on hashed byte
n-grams separates the +1 languages from the -1 languages. A text is assigned the language whose
codeword has the lowest loss against the predicted bits, with each bit weighted by how reliably its
classifier recognises that language (Escalera et al., "On the Decoding Process in Ternary
Error-Correcting Output Codes", 2010). The result is ambiguous if the two lowest losses are close.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, posexplode

from lanebook.llm.tokens import lower_case, text_udf
from lanebook.llm.training import count_features, sample_per_label
from lanebook.runtime.scratch import materialise, staging_area

UNDETERMINED = "und"

_LETTER_PATTERN = regex.compile(r"\p{L}")
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_GRAM_MASKS = np.array([[(1 << 8 * width) - 1] for width in (2, 3, 4)], np.uint32)
_BUCKET_BITS = 16
_BLOCK_BYTES = 1 << 14

# Shrinkage for short texts: margins are halved at this many n-grams (about one word).
_SHORT_TEXT_GRAMS = 15
_SMOOTHING = 0.01
_NUM_CODEBOOK_TRIALS = 200


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` and ``reliability`` are languages x bits; ``weights`` is buckets x bits."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def build_codebook(n_languages: int) -> np.ndarray:
    """Build well-separated codewords: exhaustive splits for few languages, random ones for many."""
    if n_languages < 2:
        return np.ones((n_languages, 0))
    n_splits = 2 ** (n_languages - 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    if n_splits <= n_bits:
        return 1.0 - 2 * (
            (np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None]) & 1
        )
    balanced_splits = np.tile(1.0 - 2 * (np.arange(n_languages)[:, None] % 2), n_bits)
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced_splits, axis=0) for _ in range(_NUM_CODEBOOK_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_language_model(examples: DataFrame, sample_size: int = 4000) -> LanguageModel:
    """Train on rows of ``text`` and ``lang``; rows missing either are ignored.

    Training runs in Spark on a bounded sample of about ``sample_size`` distinct full texts per
    language. Only n-gram counts and per-bit accuracies are collected to the driver.
    """
    with staging_area(examples.sparkSession):
        labelled = examples.select(col("lang").alias("label"), "text")
        sample, label_counts = sample_per_label(labelled, sample_size)
        languages = tuple(label_counts)
        codewords = build_codebook(len(label_counts))
        if len(languages) < 2:
            return LanguageModel(languages, codewords, np.zeros((0, 0)), codewords)
        sample = materialise(sample)
        counts = count_features(
            sample, _iter_batch_buckets, len(languages), 1 << _BUCKET_BITS
        )
        weights = _fit_bit_classifiers(counts, codewords)
        reliability = _estimate_reliability(sample, weights, codewords)
        return LanguageModel(languages, codewords, weights, reliability)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.05
) -> DataFrame:
    """Identify the language of every row's full text, in one pass without a shuffle.

    Returns ``doc_id``, ``lang_pred``, ``score`` (1 minus the nearest codeword's weighted loss),
    ``gap`` (the loss margin to the runner-up), ``ambiguous`` (a gap below ``min_gap``, as in very
    short or mixed-language texts) and ``rejected`` (ambiguous, or containing no letters).

    Null text or text with no letters gets ``und`` with score 0. Ties are broken alphabetically.
    A single-language model always predicts that language; an empty model predicts ``und`` and,
    having no evidence, rejects only text with no letters. Rows are scored independently, so
    duplicate rows and null ids need no special handling.
    """
    predictions = docs.select(
        "doc_id", _predict_language(model, min_gap).alias("language")
    )
    return predictions.select("doc_id", "language.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.05
) -> DataFrame:
    """Drop rows that ``identify_languages`` rejects, preserving all columns."""
    return docs.filter(~_predict_language(model, min_gap)["rejected"])


def _predict_language(model: LanguageModel, min_gap: float) -> Column:
    schema = "lang_pred string, score double, gap double, ambiguous boolean, rejected boolean"
    return text_udf(partial(_decode, model, min_gap), schema)("text")


def _iter_ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the n-gram hash buckets of a text's lower-cased words, one block at a time."""
    letters = b" ".join(
        [b"", *lower_case(text).translate(_LETTERS_ONLY).split(), b"  "]
    )
    byte_windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
    for start in range(0, len(byte_windows), _BLOCK_BYTES):
        ngrams = byte_windows[start : start + _BLOCK_BYTES].copy() & _GRAM_MASKS
        yield ((ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)).ravel()


def _iter_batch_buckets(texts: list[bytes]) -> Iterator[np.ndarray]:
    return (buckets for text in texts for buckets in _iter_ngram_buckets(text))


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute log odds per bucket and bit between uniform mixtures of the +1 and -1 languages.

    Each classifier is shifted and scaled so that the two languages nearest its decision boundary
    have mean weights of +1 and -1. This makes margins comparable across bits.
    """
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (
        frequencies
        + _SMOOTHING * frequencies.mean(axis=0)
        + _SMOOTHING / counts.shape[1]
    )
    positive_mix, negative_mix = (
        mask / mask.sum(axis=0) for mask in (codewords > 0, codewords < 0)
    )
    log_odds = np.log(smoothed.T @ positive_mix) - np.log(smoothed.T @ negative_mix)
    means = frequencies @ log_odds
    upper = np.where(codewords > 0, means, np.inf).min(axis=0)
    lower = np.where(codewords < 0, means, -np.inf).max(axis=0)
    weights = (2 * log_odds - upper - lower) / np.maximum(np.abs(upper - lower), 1e-3)
    return (weights * counts.any(axis=0)[:, None]).astype(np.float32)


def _predict_soft_bits(weights: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Predict a value between -1 and +1 per text and bit; values near 0 indicate weak evidence."""
    margins = np.zeros((len(texts), weights.shape[1]))
    for margin, text in zip(margins, texts):
        ngram_count = 0
        for buckets in _iter_ngram_buckets(text):
            margin += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
            ngram_count += len(buckets)
        margin /= ngram_count + _SHORT_TEXT_GRAMS
    return np.tanh(2 * margins)


def _estimate_reliability(
    sample: DataFrame, weights: np.ndarray, codewords: np.ndarray
) -> np.ndarray:
    """Estimate each bit's accuracy for each language, normalised to sum to 1 per language."""
    predict_udf = text_udf(
        lambda texts: [_predict_soft_bits(weights, texts).tolist()],
        "bits array<double>",
    )
    bits = sample.select(
        "label_no", posexplode(predict_udf("text")["bits"]).alias("bit", "value")
    )
    mean_signs = np.zeros_like(codewords)
    signs = bits.groupBy("label_no", "bit").agg(avg(F.sign("value")))
    for language, bit, sign in signs.collect():
        mean_signs[language, bit] = sign
    accuracies = (1 + codewords * mean_signs) / 2 + 1e-6
    return accuracies / accuracies.sum(axis=1, keepdims=True)


def _decode(model: LanguageModel, min_gap: float, texts: list[bytes]) -> tuple:
    has_letters = np.array(
        [bool(_LETTER_PATTERN.search(text.decode(errors="replace"))) for text in texts]
    )
    if len(model.languages) < 2:
        best_language = (*model.languages, UNDETERMINED)[0]
        score, gap = float(len(model.languages)), 1.0
    else:
        agreement = (
            _predict_soft_bits(model.weights, texts)
            @ (model.reliability * model.codewords).T
        )
        losses = np.round((1 - agreement) / 2, 6)
        best_language = np.array(model.languages, object)[losses.argmin(axis=1)]
        best_loss, runner_up_loss = np.sort(losses, axis=1).T[:2]
        score = 1 - best_loss
        gap = runner_up_loss - best_loss
    ambiguous = has_letters & (gap < min_gap)
    language = np.where(has_letters, best_language, UNDETERMINED)
    return (
        language,
        has_letters * score,
        has_letters * gap,
        ambiguous,
        ambiguous | ~has_letters,
    )
