"""Vectorised tokenising inside tasks: UTF-8 texts in, arrays of 64-bit token hashes out.

Arrow batches are worked through in small slices, so a task's memory follows its longest text
rather than its batch.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WHITE_SPACE = b" \t\n\v\f\r"

# Byte classes for ``tokenise``: a token is a longest run of bytes of one class other than 0.
# Every non-ASCII character counts as a letter.
SPACED_WORDS = bytes(byte not in WHITE_SPACE for byte in range(256))
PLAIN_WORDS = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
WORDS_AND_MARKS = bytes(
    spaced + plain for spaced, plain in zip(SPACED_WORDS, PLAIN_WORDS)
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES = 1 << 18
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_VECTORISED_BYTES = 32


class Tokens(NamedTuple):
    """The tokens of several texts end to end, each with the number of its text."""

    hashes: np.ndarray
    text_no: np.ndarray
    n_texts: int

    def totals(self, values: np.ndarray | None = None) -> np.ndarray:
        """Per text, the sum of one value per token; by default the number of tokens."""
        return np.bincount(self.text_no, values, self.n_texts)

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, np.cumsum(self.totals())[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every input bit moves every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lower_case(text: bytes) -> bytes:
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )


def tokenise(texts: Sequence[bytes], classes: bytes) -> Tokens:
    """Cut all texts into tokens at once and hash them."""
    data = b" ".join([b"", *texts, b" " * 8])
    kinds = np.frombuffer(data.translate(classes), np.uint8)
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    opening = np.flatnonzero(kinds[edges])
    starts, ends = edges[opening], edges[opening + 1]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)]) + 1
    text_no = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    return Tokens(_hash_spans(data, starts, ends), text_no, len(texts))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count] + np.uint64(width)
    for offset in range(1, width):
        combined = combined * HASH_MULTIPLIER + hashes[offset : offset + count]
    return mix64(combined)


def ngrams(tokens: Tokens, width: int) -> tuple[Tokens, np.ndarray]:
    """The runs of ``width`` tokens within each text, and the index of each one's first token."""
    hashes = window_hashes(tokens.hashes, width)
    firsts = np.flatnonzero(
        tokens.text_no[: len(hashes)] == tokens.text_no[width - 1 :]
    )
    return Tokens(hashes[firsts], tokens.text_no[firsts], tokens.n_texts), firsts


def iter_text_batches(*columns: pa.Array) -> Iterator[list[list[bytes]]]:
    """Consecutive parts of text columns as bytes, each part small in total. Null is empty."""
    sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(1)
        for texts in columns
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // _BATCH_BYTES, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        parts = (
            texts[start:end].cast(pa.large_binary()).to_pylist() for texts in columns
        )
        yield [[text or b"" for text in part] for part in parts]


def text_udf(function: Callable[..., Sequence], fields: str) -> Callable[..., Column]:
    """A column function of texts that returns a struct of ``fields``.

    ``function`` gets one list of bytes per text column and returns one sequence per field.
    """
    schema = StructType.fromDDL(fields)
    struct = to_arrow_type(schema)

    def on_batch(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], struct)]
        for texts in iter_text_batches(*columns):
            results = zip(function(*texts), struct, strict=True)
            arrays = [pa.array(values, field.type) for values, field in results]
            parts.append(pa.StructArray.from_arrays(arrays, fields=list(struct)))
        return pa.concat_arrays(parts)

    return arrow_udf(on_batch, schema)


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans eight bytes at a time, and the rare long ones one by one."""
    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    left = ends - starts
    first_bytes = eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
    hashes = mix64(first_bytes + left.astype(np.uint64) * HASH_MULTIPLIER)
    unfinished = np.flatnonzero(left > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        at = starts[unfinished] + offset
        left = ends[unfinished] - at
        more_bytes = eight_bytes_at[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        hashes[unfinished] = mix64(hashes[unfinished] + more_bytes)
        unfinished = unfinished[left > 8]
    for index in unfinished:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes
