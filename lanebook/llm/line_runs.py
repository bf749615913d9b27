"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

Each document is encoded as a sequence of line ids. A line that is unique in the corpus cannot be
part of a repeat, so it acts as a separator and only repeated lines are sorted. The text is read
twice and is never included in the sort.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lanebook.llm.corpus import join_findings, doc_key, columns_with_replacements
from lanebook.llm.sieve import sparse_join
from lanebook.llm.suffix_array import find_longest_earlier_matches
from lanebook.operators.joins import lookup_join
from lanebook.runtime.scratch import materialise, scratch_path, staging_area

MIN_CHARS = 20
MIN_FREQUENCY = 10

_PADDING = " \t\v\f\r"


def find_repeated_runs(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = 1,
    min_frequency: int | None = MIN_FREQUENCY,
) -> DataFrame:
    """Find the maximal runs of lines that also occur earlier, with one row per affected document.

    Earlier means in a document with a smaller id, or at a lower position in the same one. A run
    needs at least ``min_lines`` lines and either ``min_chars`` characters or ``min_frequency``
    occurrences in the corpus. This catches short boilerplate but not short lines that repeat by
    chance. For source code, where closing braces are also frequent, pass ``min_frequency=None`` to
    filter by length only. Lines are compared exactly after trimming whitespace. Blank lines are
    ignored and do not break a run.

    Returns the key ``doc`` and ``runs``, a sorted array of 0-based ``first`` and ``last`` line
    numbers. Runs may overlap. Null ids sort first, and ties on id are broken by text digest. Rows
    with the same id and text are treated as one document, not as duplicates of each other.
    """
    output_path = scratch_path(docs.sparkSession, "runs")
    min_lines = max(min_lines, 1)
    with staging_area(docs.sparkSession):
        symbols = _flag_frequent_runs(
            _encode_repeated_lines(docs), min_chars, min_lines, min_frequency
        )
        matches = find_longest_earlier_matches(symbols)
        line = struct("line_no", "matched", "n_chars", "chars_so_far", "frequent")
        lines_by_doc = matches.groupBy("doc").agg(
            sort_array(collect_list(line)).alias("lines")
        )
        candidate_runs = lines_by_doc.select(
            "doc", inline(_select_qualifying_runs(col("lines"), min_chars, min_lines))
        )
        doc_window = Window.partitionBy("doc").orderBy("first")
        preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
        max_previous_end = coalesce(F.max("last").over(preceding_window), lit(-1))
        maximal_runs = candidate_runs.withColumn("covered", max_previous_end).filter(
            col("last") > col("covered")
        )
        runs = sort_array(collect_list(struct("first", "last")))
        return materialise(
            maximal_runs.groupBy("doc").agg(runs.alias("runs")), output_path
        )


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = 1,
    min_frequency: int | None = MIN_FREQUENCY,
) -> DataFrame:
    """Return ``doc_id``, ``text`` with repeated runs removed, and ``runs`` for each input row.

    Runs come from ``find_repeated_runs``. The first occurrence of every line in the corpus is kept.
    Text without runs is unchanged, including null or empty text. If all lines are removed, the text
    becomes an empty string.
    """
    joined, findings = join_findings(
        docs, find_repeated_runs(docs, min_chars, min_lines, min_frequency), "left"
    )
    return joined.select(
        "doc_id",
        _text_without_runs(findings["runs"]).alias("text"),
        coalesce(findings["runs"], array()).alias("runs"),
    )


def delete_repeated_runs(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = 1,
    min_frequency: int | None = MIN_FREQUENCY,
) -> DataFrame:
    """Remove repeated runs from ``text`` and drop rows that become blank, keeping all columns."""
    joined, findings = join_findings(
        docs, find_repeated_runs(docs, min_chars, min_lines, min_frequency), "left"
    )
    text = _text_without_runs(findings["runs"])
    should_keep = findings.isNull() | text.rlike(r"\S")
    return joined.filter(should_keep).select(columns_with_replacements(docs, text=text))


def _encode_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return one row per occurrence of a repeated line, with its line id in ``symbol``."""

    def to_line_struct(line: Column, line_no: Column) -> Column:
        return struct(
            line_no.alias("line_no"), btrim(line, lit(_PADDING)).alias("line")
        )

    non_blank_lines = F.filter(
        transform(split("text", "\n"), to_line_struct), lambda x: x["line"] != ""
    )
    keyed_docs = docs.select(doc_key(), "text")
    exploded = keyed_docs.select(
        "doc", posexplode(non_blank_lines).alias("position", "it")
    )
    line = col("it.line")
    hash_cols = {"high": xxhash64(line), "low": xxhash64(lit(1), line)}
    line_cols = {"line_no": col("it.line_no"), "n_chars": length(line), **hash_cols}
    lines = materialise(exploded.withColumns(line_cols).drop("it"))

    repeated_hashes = lines.groupBy(*hash_cols).count().filter(col("count") > 1)
    line_ids = materialise(
        repeated_hashes.select(
            *hash_cols, monotonically_increasing_id().alias("symbol")
        )
    )
    encoded_lines = sparse_join(lines, line_ids, list(hash_cols), salt_by="doc").drop(
        *hash_cols
    )
    cumulative_chars = F.sum("n_chars").over(
        Window.partitionBy("doc").orderBy("position")
    )
    return encoded_lines.distinct().withColumn("chars_so_far", cumulative_chars)


def _flag_frequent_runs(
    symbols: DataFrame, min_chars: int, n_lines: int, min_frequency: int | None
) -> DataFrame:
    """Add a ``frequent`` flag marking the start of each short, frequent run of ``n_lines`` lines.

    Longer frequent runs are made up of runs of this length, so no other length needs counting.
    """
    if min_frequency is None:
        return symbols.withColumn("frequent", lit(False))
    run_window = (
        Window.partitionBy("doc").orderBy("position").rangeBetween(0, n_lines - 1)
    )
    run = collect_list("symbol").over(run_window)
    is_short = (size(run) == n_lines) & (F.sum("n_chars").over(run_window) < min_chars)
    with_runs = materialise(symbols.withColumn("run", when(is_short, run)))
    run_counts = with_runs.filter(col("run").isNotNull()).groupBy("run").count()
    frequent_runs = materialise(run_counts.filter(col("count") >= min_frequency))
    joined = lookup_join(
        with_runs, frequent_runs, ["run"], "left", salt_by=["doc", "position"]
    )
    return joined.withColumn("frequent", col("count").isNotNull()).drop("run", "count")


def _select_qualifying_runs(lines: Column, min_chars: int, min_lines: int) -> Column:
    """Select each line's match if it is maximal and long enough, else its frequent run, if any."""

    def build_run(first_line: Column, index: Column) -> Column:
        def build_span(last_line: Column) -> Column:
            return struct(
                first_line["line_no"].alias("first"), last_line["line_no"].alias("last")
            )

        match_length = first_line["matched"]
        last_line = get(lines, index + match_length - 1)
        n_chars = (
            last_line["chars_so_far"]
            - first_line["chars_so_far"]
            + first_line["n_chars"]
        )
        is_maximal = coalesce(get(lines, index - 1)["matched"], lit(0)) <= match_length
        run = when(is_maximal & (n_chars >= min_chars), build_span(last_line))
        run = run.when(
            first_line["frequent"], build_span(get(lines, index + min_lines - 1))
        )
        return when(match_length >= min_lines, run)

    return array_compact(transform(lines, build_run))


def _text_without_runs(runs: Column) -> Column:
    """Return ``text`` with the lines covered by ``runs`` removed."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = concat(array(lit(0)), transform(runs["last"], lambda last: last + 1))
        ends = concat(runs["first"], array(size(lines)))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
        )
        return array_join(flatten(gaps), "\n")

    deduplicated_text = _evaluate_once(split("text", "\n"), join_remaining_lines)
    return when(runs.isNull(), col("text")).otherwise(deduplicated_text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for each element of an inner loop."""
    return transform(array(value), func)[0]
