"""Shared utilities for trained operators: deterministic sampling and distributed feature counts."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    lit,
    pmod,
    xxhash64,
)

from lanebook.llm.tokens import iter_text_batches

MAX_LABELS = 256


def sample_per_label(
    examples: DataFrame, sample_size: int
) -> tuple[DataFrame, dict[Any, int]]:
    """Sample about ``sample_size`` distinct texts per label, or all of them if a label has fewer.

    ``examples`` has ``label`` and ``text``; rows missing either are dropped. Returns the sample as
    (``label_no``, ``text``) and a dict of approximate distinct text counts per label, ordered by
    ``label_no``. Sampling hashes only the text, so it is independent of ids, partitioning and
    duplicate rows. Raises ``ValueError`` if there are more than ``MAX_LABELS`` labels.
    """
    valid_df = examples.filter(col("label").isNotNull() & (col("text") != ""))
    label_counts = valid_df.groupBy("label").agg(approx_count_distinct("text", 0.02))
    n_texts = dict(
        sorted(label_counts.orderBy("label").limit(MAX_LABELS + 1).collect())
    )
    if len(n_texts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")
    if not n_texts:
        return valid_df.select(lit(0).alias("label_no"), "text"), n_texts

    label_no = (array_position(lit(list(n_texts)), col("label")) - 1).cast("int")
    fraction = lit([sample_size / count for count in n_texts.values()])[label_no]
    scaled_hash = pmod(xxhash64("text"), lit(2**40)) / 2**40
    sample = valid_df.filter(scaled_hash < fraction).select(
        label_no.alias("label_no"), "text"
    )
    return sample.distinct(), n_texts


def count_features(
    examples: DataFrame,
    hash_features: Callable[[list[bytes]], Iterable[np.ndarray]],
    n_labels: int,
    n_buckets: int,
) -> np.ndarray:
    """Count feature bucket occurrences per label and return a labels x buckets matrix.

    ``examples`` has ``label_no`` and ``text``. Each task pre-aggregates before the shuffle, and the
    driver collects at most one row per matrix cell, regardless of corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_labels, n_buckets), np.int64)
        for batch in batches:
            for label_no in batch["label_no"].unique().to_pylist():
                label_texts = batch["text"].filter(
                    pc.equal(batch["label_no"], label_no)
                )
                for (texts,) in iter_text_batches(label_texts):
                    for buckets in hash_features(texts):
                        np.add.at(counts[label_no], buckets, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partials = examples.select("label_no", "text").mapInArrow(
        count_partition, "cell long, n long"
    )
    totals = partials.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_labels * n_buckets, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(n_labels, n_buckets)
