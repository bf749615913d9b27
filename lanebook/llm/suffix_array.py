"""A distributed suffix array for finding repeats across many sequences of integer symbols.

The input has one row per symbol: ``doc``, ``position`` and ``symbol``. A gap in a document's
positions ends a sequence. Identical suffixes are deduplicated into one array entry, so duplicate
texts do not increase the cost of the sort.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lead,
    lit,
    row_number,
    struct,
    when,
    zip_with,
)

from lanebook.operators.joins import CELL_BYTES, lookup_join
from lanebook.operators.ordering import number_and_count
from lanebook.runtime.scratch import materialise

PREFIX_SYMBOLS = 32
SLICE_ENTRIES = 4096

_POSITION_COLUMNS = ["doc", "position"]


class Suffixes(NamedTuple):
    """Suffixes and their sort keys.

    ``rows`` has the columns ``remaining`` (suffix length), ``length`` (sequence length), ``head``
    (the first ``head_symbols`` symbols) and ``ranks`` (the ranks of the prefixes twice that long,
    four times that long and so on, until the suffix is covered). ``n_doublings`` is the number of
    prefix-doubling passes.
    """

    rows: DataFrame
    head_symbols: int
    n_doublings: int


def find_longest_earlier_matches(symbols: DataFrame) -> DataFrame:
    """Add ``matched``: the length of the longest run starting at each row that also occurs earlier.

    Earlier means in a smaller ``doc``, or at a smaller position in the same one. The two
    occurrences may overlap. Any extra columns of ``symbols`` are preserved.
    """
    suffixes = rank_suffixes(symbols)
    return match_earlier_suffixes(suffixes, *build_suffix_array(suffixes))


def rank_suffixes(symbols: DataFrame, head_symbols: int = PREFIX_SYMBOLS) -> Suffixes:
    """Compute suffix sort keys by prefix doubling (Manber and Myers, "Suffix Arrays", 1993).

    Each pass doubles the ranked prefix length by combining a suffix's ranks with those of the
    suffix one prefix length ahead. Starting from a multi-symbol prefix skips the first passes, and
    fully ranked sequences are excluded from later passes, which makes those progressively cheaper.
    """
    length = col("length")
    empty_ranks = array().cast("array<long>")
    suffix_rows = materialise(_with_prefixes(symbols, head_symbols)).withColumn(
        "ranks", empty_ranks
    )
    max_length = suffix_rows.agg(F.max(length)).first()[0] or 0
    if max_length <= head_symbols:
        return Suffixes(suffix_rows, head_symbols, 0)

    # During doubling, the rank of "head" is stored first in "ranks" and used in place of "head".
    ranked = _with_rank(suffix_rows.filter(length > head_symbols), "head", head_symbols)
    prefix_length = head_symbols
    n_doublings = 0
    finished_parts = []
    while prefix_length < max_length:
        lead_ranks = lead("ranks", prefix_length).over(
            Window.partitionBy("doc").orderBy("position")
        )
        combined_ranks = when(
            col("remaining") > prefix_length, concat("ranks", lead_ranks)
        )
        paired = materialise(ranked.withColumn("halves", combined_ranks))
        finished_parts.append(paired.filter(length <= prefix_length).drop("halves"))
        pending = paired.filter(length > prefix_length)
        prefix_length = 2 * prefix_length
        n_doublings = n_doublings + 1
        ranked = _with_rank(pending, "halves", 2 * n_doublings).drop("halves")
    fully_ranked = reduce(DataFrame.union, [*finished_parts, ranked])
    fully_ranked = materialise(
        fully_ranked.withColumn("ranks", F.slice("ranks", 2, n_doublings))
    )
    return Suffixes(
        suffix_rows.filter(length <= head_symbols).union(fully_ranked),
        head_symbols,
        n_doublings,
    )


def build_suffix_array(suffixes: Suffixes) -> tuple[DataFrame, int]:
    """Return the distinct suffixes, ranked in sort order, and their count.

    Each entry has a 1-based ``rank``, the ``doc`` and ``position`` of the suffix's first occurrence,
    and ``lcp``, the length of its longest common prefix (LCP) with the previous entry. Matching
    ranks give the highest power of two in the LCP, and comparing the suffixes that start right
    after that part gives the remainder.
    """
    suffix_rows, head_symbols, n_doublings = suffixes
    sort_keys = ["head", "ranks"]
    distinct_suffixes = suffix_rows.groupBy(sort_keys).agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("first")
    )
    entries, n_entries = number_and_count(distinct_suffixes, "rank", sort_keys)
    current = entries.select("rank", struct("first.*", *sort_keys).alias("own"))
    previous = current.select(
        (col("rank") + 1).alias("rank"), col("own").alias("before")
    )
    neighbours = current.join(previous, "rank", "left").withColumn(
        "lcp", _lcp_from_keys(col("own"), col("before"), head_symbols)
    )

    if n_doublings:
        lcp = col("lcp")
        extended = neighbours.filter(lcp >= head_symbols)
        long_sequence_keys = suffix_rows.filter(col("length") > head_symbols).select(
            *_POSITION_COLUMNS, struct(*sort_keys)
        )
        for _ in range(n_doublings):
            for side in ("own", "before"):
                tail_position = {
                    "doc": col(side)["doc"],
                    "position": col(side)["position"] + lcp,
                }
                tail_keys = long_sequence_keys.toDF(*_POSITION_COLUMNS, f"{side}_rest")
                extended = extended.withColumns(tail_position).join(
                    tail_keys, _POSITION_COLUMNS, "left"
                )
            tail_lcp = _lcp_from_keys(col("own_rest"), col("before_rest"), head_symbols)
            extended = extended.select(
                "rank", "own", "before", (lcp + tail_lcp).alias("lcp")
            )
        neighbours = neighbours.filter(lcp < head_symbols).union(extended)
    return neighbours.select("rank", "own.doc", "own.position", "lcp"), n_entries


def match_earlier_suffixes(
    suffixes: Suffixes,
    entries: DataFrame,
    n_entries: int,
    slice_entries: int = SLICE_ENTRIES,
) -> DataFrame:
    """Add ``matched``, the length of each suffix's longest earlier match.

    A first occurrence gets it from its suffix array neighbours. Later occurrences match in full.
    """
    first_occurrences = _match_with_earlier_neighbours(
        entries, n_entries, slice_entries
    )
    joined = suffixes.rows.join(first_occurrences, _POSITION_COLUMNS, "left")
    matched = joined.withColumn("matched", coalesce("matched", "remaining"))
    return matched.drop("remaining", "length", "head", "ranks")


def _with_prefixes(symbols: DataFrame, head_symbols: int) -> DataFrame:
    position = col("position")
    sequence_id = position - row_number().over(
        Window.partitionBy("doc").orderBy(position)
    )
    sequence_window = Window.partitionBy("doc", "sequence").orderBy(position)
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_columns = {
        "remaining": F.max(position).over(unbounded_window) - position + 1,
        "length": count("*").over(unbounded_window),
        "head": collect_list("symbol").over(
            sequence_window.rowsBetween(0, head_symbols - 1)
        ),
    }
    with_sequence_id = symbols.withColumn("sequence", sequence_id)
    return with_sequence_id.withColumns(suffix_columns).drop("sequence", "symbol")


def _with_rank(df: DataFrame, key: str, max_key_length: int) -> DataFrame:
    """Append the dense rank of ``key`` to ``ranks`` where ``key`` is not null.

    ``key`` is an array column with at most ``max_key_length`` elements.
    """
    key_ranks, n_keys = number_and_count(
        df.select(key).dropna().distinct(), "rank", [key]
    )
    lookup_bytes = n_keys * (max_key_length + 2) * CELL_BYTES
    joined = lookup_join(
        df,
        key_ranks,
        [key],
        "left",
        lookup_bytes=lookup_bytes,
        salt_by=_POSITION_COLUMNS,
    )
    ranks = array_compact(array_append("ranks", col("rank")))
    return joined.withColumn("ranks", ranks).drop("rank")


def _lcp_from_keys(left: Column, right: Column, head_symbols: int) -> Column:
    """Compute a lower bound on two distinct suffixes' LCP from their keys; 0 if either is null."""

    def count_leading_matches(key: str) -> Column:
        is_equal = zip_with(left[key], right[key], lambda a, b: a.eqNullSafe(b))
        return (array_position(array_append(is_equal, False), False) - 1).cast("int")

    rank_lcp = call_function(
        "shiftleft", lit(head_symbols), count_leading_matches("ranks")
    )
    lcp = when(left["head"] == right["head"], rank_lcp).otherwise(
        count_leading_matches("head")
    )
    return coalesce(lcp, lit(0))


def _match_with_earlier_neighbours(
    entries: DataFrame, n_entries: int, fan_in: int
) -> DataFrame:
    """For each entry, find the depth of the deepest LCP interval it shares with an earlier entry.

    Slices of the array are swept in parallel. The few entries whose interval crosses a slice
    boundary are swept again in wider slices, so no task has to load a large interval in full.
    """
    results, width = [], 1
    while not results or width <= n_entries:
        width *= fan_in
        sliced = entries.withColumn("slice", expr(f"rank div {width}"))
        corpus_order = row_number().over(
            Window.partitionBy("slice").orderBy("doc", "position")
        )
        numbered = sliced.withColumns(
            {"age": corpus_order, "matched": lit(None).cast("int")}
        )
        sweep = _make_sweep_function(is_whole=width > n_entries)
        swept = materialise(
            numbered.groupBy("slice").applyInArrow(sweep, numbered.schema)
        )
        results.append(
            swept.dropna(subset="matched").select("doc", "position", "matched")
        )
        entries = swept.filter(col("matched").isNull())
    return reduce(DataFrame.union, results)


def _make_sweep_function(is_whole: bool) -> Callable[[pa.Table], pa.Table]:
    return lambda entries: _sweep(entries, is_whole)


def _sweep(entries: pa.Table, is_whole: bool) -> pa.Table:
    """Set ``matched`` for each entry between two earlier ones, updating the next LCP to skip it."""
    entries = entries.sort_by("rank")
    # Nothing can match past the ends of the full array, but matches outside a slice are unknown.
    sentinel = 0 if is_whole else len(entries) + 1
    corpus_order = [sentinel, *entries["age"].to_pylist(), sentinel]
    lcp = [0, *entries["lcp"].to_pylist(), 0]
    match_lengths = [None] * len(corpus_order)
    stack = [0]
    for current in range(1, len(corpus_order)):
        while (
            len(stack) > 1
            and corpus_order[stack[-2]]
            < corpus_order[stack[-1]]
            > corpus_order[current]
        ):
            peak = stack.pop()
            lcp[current], match_lengths[peak] = sorted((lcp[peak], lcp[current]))
        stack.append(current)
    columns = dict(zip(entries.column_names, entries.columns))
    return pa.table(
        columns | {"lcp": lcp[1:-1], "matched": match_lengths[1:-1]}, entries.schema
    )
