"""Banded edit distance between two token sequences.

Each column of the DP matrix is encoded as bit vectors (Myers, "A Fast Bit-Vector Algorithm for
Approximate String Matching Based on Dynamic Programming", 1999), and the band shifts down one row
per column. It starts narrow and widens only if needed (Ukkonen, 1985), so the cost is proportional
to the sequence length times the actual distance.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FLOAT_TOLERANCE = 1e-9

_INITIAL_BAND_WIDTH = 128
_CELLS_PER_BLOCK = 1 << 22


def max_allowed_edits(n_longer: int | np.ndarray, similarity: float) -> np.ndarray:
    """Return the maximum edit distance that meets ``similarity``, given the longer length."""
    return np.floor((1 - similarity + FLOAT_TOLERANCE) * n_longer).astype(np.int64)


def edit_distance(first: np.ndarray, second: np.ndarray, limit: int) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds ``limit``."""
    shorter, longer = sorted(_trim_common_affixes(first, second), key=len)
    lower_bound = len(longer) - _count_shared_tokens(longer, shorter)
    if lower_bound > limit:
        return None
    if len(shorter) == 0:
        return len(longer)
    band = max(2 * lower_bound, _INITIAL_BAND_WIDTH)
    while (
        distance := _banded_edit_distance(longer, shorter, min(band, limit))
    ) is None and band < limit:
        band *= 4
    return distance


def _trim_common_affixes(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in ("beginning", "end"):
        length = min(len(first), len(second))
        mismatches = np.flatnonzero(first[:length] != second[:length])
        prefix_length = mismatches[0] if len(mismatches) else length
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second


def _count_shared_tokens(first: np.ndarray, second: np.ndarray) -> int:
    """Return the multiset intersection size, an upper bound on the matches in any alignment."""
    first, second = np.sort(first), np.sort(second)
    occurrence_index = np.arange(len(first)) - first.searchsorted(first)
    counts_in_second = second.searchsorted(first, "right") - second.searchsorted(first)
    return int(np.count_nonzero(occurrence_index < counts_in_second))


def _banded_edit_distance(
    longer: np.ndarray, shorter: np.ndarray, limit: int
) -> int | None:
    """Return the distance, or None above ``limit``, which must be >= the length difference."""
    length_diff = len(longer) - len(shorter)
    padding = (limit - length_diff) // 2
    band_mask = (1 << length_diff + 2 * padding + 1) - 1
    last_diagonal = 1 << length_diff + padding
    vert_neg = (1 << padding) - 1
    vert_pos = band_mask ^ vert_neg
    distance = length_diff
    for matches in _iter_match_masks(longer, shorter, padding):
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            distance += 1
            if distance > limit:
                return None
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        horiz_neg = diag_zero & vert_pos
        diag_zero >>= 1
        vert_pos = horiz_neg | (band_mask ^ (diag_zero | horiz_pos))
        vert_neg = diag_zero & horiz_pos
    return distance


def _iter_match_masks(
    longer: np.ndarray, shorter: np.ndarray, padding: int
) -> Iterator[int]:
    """Yield a bitmask for each token of ``shorter``, marking its matches within the band."""
    width = len(longer) - len(shorter) + 2 * padding + 1
    # Set the lowest bit of every token so that 0 can be the sentinel for out-of-bounds cells.
    sentinels = np.zeros(padding, np.uint64)
    bands = sliding_window_view(
        np.concatenate([sentinels, longer << 1 | 1, sentinels]), width
    )
    tokens = shorter[:, None] << 1 | 1
    block_size = max(_CELLS_PER_BLOCK // width, 1)
    n_bytes = (width + 7) // 8
    for start in range(0, len(shorter), block_size):
        matches = (
            bands[start : start + block_size] == tokens[start : start + block_size]
        )
        packed = np.packbits(matches, axis=1, bitorder="little").tobytes()
        for offset in range(0, len(packed), n_bytes):
            yield int.from_bytes(packed[offset : offset + n_bytes], "little")
