"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

Standard MinHash treats a text as a set of shingles. Order MinHash also captures repetition, by
tagging each shingle with its occurrence number, and order, by hashing the bottom-k shingles of each
band in the order they appear in the text.
"""

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column

from lanebook.llm.tokens import (
    HASH_MULTIPLIER,
    PLAIN_WORDS,
    lower_case,
    mix64,
    text_udf,
    tokenise,
    window_hashes,
)

_SHINGLES_PER_BLOCK = 1 << 12


def hash_word_sequences(texts: list[bytes]) -> list[np.ndarray]:
    """Return the word hashes of each text, ignoring case and ASCII punctuation."""
    return tokenise([lower_case(text) for text in texts], PLAIN_WORDS).by_text()


@dataclass(frozen=True)
class OrderMinHash:
    """Parameters of an Order MinHash sketch.

    If two texts have shingle Jaccard similarity J and their shared shingles are in the same order,
    they collide in a given band with a probability of about ``J ** minima``.
    """

    shingle_words: int = 5
    minima: int = 3
    n_bands: int = 48
    seed: int = 0

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of ``fingerprint`` (128-bit hash of all words), ``n_words`` and ``bands``.

        A text shorter than one shingle has no bands. A text with no words is fingerprinted from its
        raw bytes.
        """
        return text_udf(
            self._sketch, "fingerprint binary, n_words int, bands array<long>"
        )(text)

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        return rehash_repeated_shingles(window_hashes(word_hashes, self.shingle_words))

    def _sketch(self, texts: list[bytes]) -> tuple[list, ...]:
        salts = mix64(
            np.arange(self.n_bands, dtype=np.uint64) * HASH_MULTIPLIER
            + np.uint64(self.seed + 1)
        )
        sequences = hash_word_sequences(texts)
        return (
            [
                xxhash.xxh3_128_digest(hashes.tobytes() or text)
                for hashes, text in zip(sequences, texts)
            ],
            [len(hashes) for hashes in sequences],
            [self._bands(hashes, salts) for hashes in sequences],
        )

    def _bands(self, word_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        shingles = self._shingles(word_hashes)
        if len(shingles) == 0:
            return np.empty(0, np.int64)
        multipliers = salts.astype(np.uint32)[:, None] | 1
        indices = _minhash_indices(shingles.astype(np.uint32), multipliers, self.minima)
        bands = salts
        for selected_shingles in shingles[np.sort(indices, axis=1).T]:
            bands = bands * HASH_MULTIPLIER + selected_shingles
        return bands.view(np.int64)


def rehash_repeated_shingles(shingles: np.ndarray) -> np.ndarray:
    """Assign a distinct hash to each occurrence of a shingle or word after the first."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_no = np.arange(len(sorted_shingles)) - sorted_shingles.searchsorted(
        sorted_shingles
    )
    rehashed = np.empty_like(shingles)
    rehashed[shingles.argsort(kind="stable")] = np.where(
        occurrence_no > 0,
        mix64(sorted_shingles + occurrence_no.view(np.uint64)),
        sorted_shingles,
    )
    return rehashed


def _minhash_indices(values: np.ndarray, multipliers: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest products for each multiplier.

    Long texts are processed in blocks.
    """
    indices = np.hstack(
        [
            start
            + _bottom_k_indices(
                values[start : start + _SHINGLES_PER_BLOCK] * multipliers, k
            )
            for start in range(0, len(values), _SHINGLES_PER_BLOCK)
        ]
    )
    if len(values) <= _SHINGLES_PER_BLOCK:
        return indices
    return np.take_along_axis(
        indices, _bottom_k_indices(values[indices] * multipliers, k), axis=1
    )


def _bottom_k_indices(hashes: np.ndarray, k: int) -> np.ndarray:
    row_indices = np.arange(len(hashes))
    indices = np.empty((len(hashes), min(k, hashes.shape[1])), np.intp)
    for column in indices.T:
        column[:] = hashes.argmin(axis=1)
        hashes[row_indices, column] = 0xFFFFFFFF
    return indices
