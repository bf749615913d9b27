"""A document quality classifier based on dictionary compression.

One zstandard dictionary is trained on good text and one on bad. A text is compressed with each,
and the size difference relative to its uncompressed size is its *advantage*: positive if the good
dictionary compresses it better. A logistic regression, fitted on out-of-fold advantages, converts
the advantage into the probability that the text is good.

Highly repetitive text compresses to almost nothing with either dictionary, so its advantage is
uninformative. The regression therefore also uses the *density*: the ratio of compressed to
uncompressed size when no dictionary is used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    length,
    lit,
    pmod,
    substr,
    when,
    xxhash64,
)

from lanebook.llm.tokens import text_udf
from lanebook.llm.training import sample_per_label

# In a long text, the compressor soon relies more on earlier content than on the dictionary.
# Compressing in chunks keeps the dictionary relevant, so advantages are comparable across lengths.
CHUNK_BYTES = 1024
EXCERPT_CHARS = 2000

_COMPRESSION_LEVEL = 3
_FRAME_BYTES = 9
_NUM_FOLDS = 4
_NEWTON_STEPS = 200


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model: the (bad, good) dictionaries, the calibration and the prior of good text.

    ``calibration`` holds the log-odds coefficients of advantage and density, then the intercept.
    """

    dictionaries: tuple[bytes, bytes]
    calibration: tuple[float, float, float]
    prior: float


def fit_classifier(
    examples: DataFrame, sample_size: int = 2000, dictionary_bytes: int = 1 << 16
) -> CompressionClassifier:
    """Train on rows of ``text`` and ``label``, which is 1 for good and 0 for bad.

    Training uses a bounded sample: about ``sample_size`` distinct texts per label and at most twice
    that in total, each cut to an excerpt of up to ``EXCERPT_CHARS``. Calibration reweights them to
    the true label distribution. Rows with any other label or no text are ignored. If either label
    has fewer than two texts, the classifier returns the prior for every text.
    """
    sample, label_counts = sample_per_label(
        examples.filter(col("label").isin(0, 1)), sample_size
    )
    n_bad = label_counts.get(0, 0)
    n_good = label_counts.get(1, 0)
    prior = (n_good + 1) / (n_bad + n_good + 2)
    excerpts = _collect_excerpts(sample, 2 * sample_size)
    if min(map(len, excerpts)) < 2:
        return CompressionClassifier(
            (b"", b""), (0.0, 0.0, math.log(prior / (1 - prior))), prior
        )

    features_by_label = [[], []]
    for fold in range(_NUM_FOLDS):
        train_texts = [
            [t for i, t in enumerate(texts) if i % _NUM_FOLDS != fold]
            for texts in excerpts
        ]
        dictionaries = _train_dictionaries(train_texts, dictionary_bytes)
        for features, texts in zip(features_by_label, excerpts):
            features.extend(
                zip(
                    *_compute_compression_features(
                        dictionaries, texts[fold::_NUM_FOLDS]
                    )[2:]
                )
            )
    calibration = _calibrate(*map(np.array, features_by_label), prior)
    dictionaries = _train_dictionaries(excerpts, dictionary_bytes)
    return CompressionClassifier(dictionaries, calibration, prior)


def score_documents(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Score the full text of every row, in one pass without a shuffle.

    Returns ``doc_id``, ``score`` (the probability of being good), the compressed sizes
    ``bad_bytes`` and ``good_bytes``, ``advantage`` and ``density``. Null or empty text gets the
    prior. Scores depend only on the text, so duplicate rows score the same and ids may be null.
    """
    features_udf = text_udf(
        partial(_compute_compression_features, classifier.dictionaries),
        "bad_bytes long, good_bytes long, advantage double, density double",
    )
    features = docs.select("doc_id", features_udf("text").alias("sizes"))
    advantage_coef, density_coef, intercept = classifier.calibration
    advantage = col("sizes.advantage")
    density = col("sizes.density")
    log_odds = advantage_coef * advantage + density_coef * density + intercept
    score = when(col("sizes.good_bytes") > 0, 1 / (1 + exp(-log_odds)))
    return features.select(
        "doc_id", score.otherwise(classifier.prior).alias("score"), "sizes.*"
    )


def _collect_excerpts(sample: DataFrame, limit: int) -> list[list[bytes]]:
    """Collect an excerpt at a pseudo-random offset from up to ``limit`` texts, grouped by label."""
    text_hash = xxhash64(lit("excerpt"), "text")
    n_offsets = greatest(length("text") - EXCERPT_CHARS + 1, lit(1))
    excerpt = substr(
        "text", (pmod(text_hash, n_offsets) + 1).cast("int"), lit(EXCERPT_CHARS)
    )
    excerpts = sample.select(
        "label_no", text_hash.alias("draw"), excerpt.cast("binary").alias("excerpt")
    )
    rows = excerpts.orderBy("draw", "label_no").limit(limit).collect()
    return [
        [bytes(row.excerpt) for row in rows if row.label_no == label]
        for label in (0, 1)
    ]


def _pieces(text: bytes) -> list[bytes]:
    """Split the text into evenly sized chunks of at most ``CHUNK_BYTES``."""
    n_chunks = -(-len(text) // CHUNK_BYTES)
    return [
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def _train_dictionaries(
    texts_by_label: Sequence[list[bytes]], size: int
) -> tuple[bytes, ...]:
    """Train one dictionary per label, all the same size to avoid a bias towards the larger one."""
    samples = [
        [chunk for text in texts for chunk in _pieces(text)] for texts in texts_by_label
    ]
    size = min(size, *(sum(map(len, chunks)) // 2 for chunks in samples))
    train = partial(
        zstandard.train_dictionary,
        size,
        k=200,
        d=8,
        split_point=1.0,
        level=_COMPRESSION_LEVEL,
    )
    try:
        return tuple(train(chunks).as_bytes() for chunks in samples)
    except zstandard.ZstdError:
        # Too little text to select segments from, so use the raw text as the dictionary.
        return tuple(b"\n".join(chunks)[: 2 * size] for chunks in samples)


def _compute_compression_features(
    dictionaries: Sequence[bytes], texts: list[bytes]
) -> tuple[np.ndarray, ...]:
    chunked_texts = [_pieces(text) for text in texts]
    bad_bytes, good_bytes, no_dict_bytes = (
        _compressed_sizes(d, chunked_texts) for d in (*dictionaries, b"")
    )
    raw_bytes = [
        max(len(text) + _FRAME_BYTES * len(chunks), 1)
        for text, chunks in zip(texts, chunked_texts)
    ]
    return (
        bad_bytes,
        good_bytes,
        (bad_bytes - good_bytes) / raw_bytes,
        no_dict_bytes / raw_bytes,
    )


def _compressed_sizes(dictionary: bytes, texts: list[list[bytes]]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(len(compress(chunk)) for chunk in chunks) for chunks in texts], np.int64
    )


def _calibrate(bad: np.ndarray, good: np.ndarray, prior: float) -> tuple[float, ...]:
    """Fit slopes and intercept by Platt scaling; soft targets keep them finite on separable data."""
    class_sizes = [len(bad), len(good)]
    design = np.column_stack([np.concatenate([bad, good]), np.ones(sum(class_sizes))])
    targets = np.repeat(
        [1 / (len(bad) + 2), (len(good) + 1) / (len(good) + 2)], class_sizes
    )
    weights = np.repeat([(1 - prior) / len(bad), prior / len(good)], class_sizes)

    def loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs
        return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (weights * (probs - targets))
        hessian = (design.T * (weights * probs * (1 - probs))) @ design
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        if gradient @ step < 1e-10:
            return tuple(coefs.tolist())
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    raise ArithmeticError("The calibration did not converge.")
