"""Near-duplicate linking for buckets that have too many pairs to enumerate.

Each bucket is split into blocks, and one task compares a pair of blocks (a tile). It computes the
multiset intersection of words for each pair of texts. Each unshared word of the longer text costs
an edit, so this bound prunes most pairs with no false negatives. The same task aligns the rest.

Total work is quadratic in a bucket's unrelated texts, but the work per task stays bounded.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lanebook.llm.alignment import max_allowed_edits, edit_distance
from lanebook.llm.order_minhash import rehash_repeated_shingles, hash_word_sequences
from lanebook.llm.sieve import sparse_join
from lanebook.llm.tokens import iter_text_batches
from lanebook.operators.joins import lookup_join
from lanebook.runtime.scratch import materialise

# A text longer than this occupies multiple slots in its block.
_WORDS_PER_SLOT = 1024
_ITEMS_PER_PRODUCT = 4096


def link_large_buckets(
    entries: DataFrame, texts: DataFrame, similarity: float, slots_per_block: int
) -> DataFrame:
    """Return near-duplicate edges (``a``, ``b``) giving the same components as all in-bucket pairs.

    An entry has a ``bucket`` and its ``largest`` component, and a ``node`` with its ``component``,
    ``n_words`` and ``earlier`` buckets. A pair is compared only in the first bucket it shares. The
    largest component gets dedicated blocks, which are never compared with each other.
    """
    block = col("block")
    other_block = col("other")
    n_outside = col("n_outside")
    n_inside = col("n_inside")
    outside_largest = col("component") != col("largest")
    n_slots = least(ceil(col("n_words") / _WORDS_PER_SLOT), lit(slots_per_block))
    block_counts = entries.groupBy("bucket").agg(
        ceil(F.sum(when(outside_largest, n_slots)) / slots_per_block).alias(
            "n_outside"
        ),
        ceil(F.sum(when(~outside_largest, n_slots)) / slots_per_block).alias(
            "n_inside"
        ),
    )
    with_counts = lookup_join(
        entries, materialise(block_counts), ["bucket"], salt_by=["node"]
    )
    node_hash = xxhash64("node")
    block_id = when(outside_largest, pmod(node_hash, n_outside)).otherwise(
        n_outside + pmod(node_hash, n_inside)
    )
    n_tiles = when(outside_largest, n_outside + n_inside).otherwise(n_outside)
    assignment = struct(
        "bucket", "earlier", block_id.alias("block"), n_tiles.alias("n_met")
    )
    assignments = materialise(
        with_counts.groupBy("node", "component").agg(
            collect_list(assignment).alias("seats")
        )
    )

    with_text = sparse_join(texts, assignments, ["node"], salt_by="node")
    tiles = (
        with_text.select("node", "component", "text", inline("seats"))
        .withColumn("other", explode(sequence(lit(0), col("n_met") - 1)))
        .withColumns(
            {"row": least(block, other_block), "column": greatest(block, other_block)}
        )
        .drop("other", "n_met")
        .groupBy("bucket", "row", "column")
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, similarity)

    return materialise(tiles.applyInArrow(find_links, "a long, b long"))


def _find_tile_links(tile: pa.Table, similarity: float) -> pa.Table:
    node, component, block = (
        tile[name].to_numpy() for name in ("node", "component", "block")
    )
    rows, columns = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("row", "column")
    )
    words = [
        hashes
        for (texts,) in iter_text_batches(tile["text"])
        for hashes in hash_word_sequences(texts)
    ]
    earlier_buckets = [buckets.values.to_numpy() for buckets in tile["earlier"]]

    row_idx, col_idx = np.ix_(rows, columns)
    n_words = np.array([len(hashes) for hashes in words])
    max_lengths = np.maximum(n_words[row_idx], n_words[col_idx])
    max_edits = max_allowed_edits(max_lengths, similarity)
    min_edits = max_lengths - _intersection_sizes(
        [rehash_repeated_shingles(hashes) for hashes in words], rows, columns
    )
    is_candidate = (
        (min_edits <= max_edits)
        & (component[row_idx] != component[col_idx])
        & ((block[row_idx] != block[col_idx]) | (row_idx < col_idx))
        & (_intersection_sizes(earlier_buckets, rows, columns) == 0)
    )

    # Check the likeliest pairs first: once two components are linked, their other pairs are skipped.
    links = []
    for row, column in np.argwhere(is_candidate)[
        (min_edits - max_edits)[is_candidate].argsort()
    ].tolist():
        a = rows[row]
        b = columns[column]
        limit = int(max_edits[row, column])
        if (
            component[a] != component[b]
            and edit_distance(words[a], words[b], limit) is not None
        ):
            component = np.where(component == component[b], component[a], component)
            links.append((a, b))
    endpoints = node[np.array(links, np.intp).reshape(-1, 2)]
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _intersection_sizes(
    sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets at ``rows`` and those at ``columns``."""
    items = np.concatenate(sets)
    order = items.argsort()
    set_ids = np.repeat(np.arange(len(sets)), [len(item_set) for item_set in sets])[
        order
    ]
    item_counts = np.unique(items[order], return_counts=True)[1]
    set_ids = set_ids[np.repeat(item_counts > 1, item_counts)]
    item_counts = item_counts[item_counts > 1]

    sizes = np.zeros((len(rows), len(columns)), np.int64)
    offset = 0
    for start in range(0, len(item_counts), _ITEMS_PER_PRODUCT):
        batch_counts = item_counts[start : start + _ITEMS_PER_PRODUCT]
        item_idx = np.repeat(np.arange(len(batch_counts)), batch_counts)
        membership = np.zeros((len(sets), len(batch_counts)), np.float32)
        membership[set_ids[offset : offset + len(item_idx)], item_idx] = 1
        sizes += (membership[rows] @ membership[columns].T).astype(np.int64)
        offset += len(item_idx)
    return sizes
