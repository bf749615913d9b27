"""Reassemble CSV records whose quoted fields contain line breaks.

Spark's ``multiLine`` option reads each file in a single task. Whether a line starts inside quotes
depends only on the parity of the preceding quotes, a prefix sum that can be computed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from lanebook.operators.joins import lookup_join
from lanebook.runtime.scratch import materialise
from lanebook.sources.delimited import field_count, is_well_formed, count_occurrences

BLOCK_LINES = 4096


def assemble_records(
    body: DataFrame, file_key: Sequence[str], sep: str, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Assemble ``body_lines`` into valid records: full ``text``, first ``line_no``, ``n_lines``.

    A record ends at the first line that leaves no quote open. Lines are validated individually
    before concatenation, so a record whose unclosed quote spans the rest of a huge file is
    dropped without collecting its lines in a single task.
    """
    passthrough_cols = [
        name for name in body.columns if name not in ("line", "line_no", "text")
    ]
    marked = materialise(
        _mark_record_boundaries(body.drop("line"), file_key, block_lines)
    )
    starts_open = col("starts_open")
    ends_open = col("ends_open")
    complete_lines = marked.filter(~starts_open & ~ends_open & is_well_formed(sep))
    fragments = marked.filter(starts_open | ends_open)

    record_key = [*file_key, "first_line"]
    balanced_text = concat_ws("", when(starts_open, '"'), "text", when(ends_open, '"'))
    n_separators = col("n_separators")
    is_valid = (
        bool_or(~ends_open)
        & bool_and(n_separators.isNotNull())
        & (F.sum(n_separators) + 1 == F.max("n_columns"))
    )
    record_validity = (
        fragments.withColumn("n_separators", field_count(balanced_text, sep) - 1)
        .groupBy(*record_key)
        .agg(is_valid.alias("sound"))
    )
    valid_fragments = lookup_join(
        fragments, record_validity.filter("sound"), record_key, "left_semi"
    )
    text = array_join(sort_array(collect_list(struct("line_no", "text")))["text"], "\n")
    multiline_records = valid_fragments.groupBy(*passthrough_cols, "first_line").agg(
        text.alias("text"), count("*").cast("int").alias("n_lines")
    )
    single_line_records = complete_lines.select(
        *passthrough_cols, "first_line", "text", lit(1).alias("n_lines")
    )
    return single_line_records.unionByName(multiline_records).withColumnRenamed(
        "first_line", "line_no"
    )


def has_open_quotes(lines: DataFrame) -> bool:
    """Return whether any line has an unbalanced quote. If none does, all records are single-line."""
    return not lines.filter(count_occurrences(col("line"), '"') % 2 == 1).isEmpty()


def find_unmatched_lines(records: DataFrame, body: DataFrame) -> DataFrame:
    """Return the lines of ``body`` that do not belong to any of the assembled ``records``."""
    last_line = col("line_no") + col("n_lines") - 1
    matched = records.select(
        "file_name", explode(sequence("line_no", last_line)).alias("line_no")
    )
    return body.join(matched, matched.columns, "anti")


def _mark_record_boundaries(
    body: DataFrame, file_key: Sequence[str], block_lines: int
) -> DataFrame:
    """Flag whether each line starts and ends inside quotes, and add its record's ``first_line``.

    Only a line with an odd number of quotes (a ``flip``) toggles the quote state. Flips are counted
    per block of lines, accumulated across blocks, and then accumulated within each block.
    """
    line_no = col("line_no")
    flip_line_no = when(count_occurrences(col("text"), '"') % 2 == 1, line_no)
    lines = body.withColumns(
        {"block": floor(line_no / block_lines), "flip": flip_line_no}
    )
    block_key = [*file_key, "block"]
    blocks = lines.groupBy(*block_key).agg(
        count("flip").alias("n"), F.max("flip").alias("last")
    )
    preceding_blocks = (
        Window.partitionBy(*file_key)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        *block_key,
        coalesce(F.sum("n").over(preceding_blocks), lit(0)).alias("carried_flips"),
        F.max("last").over(preceding_blocks).alias("carried_flip"),
    )
    preceding_lines = (
        Window.partitionBy(*block_key)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_open = (col("carried_flips") + count("flip").over(preceding_lines)) % 2 == 1
    last_flip = coalesce(F.max("flip").over(preceding_lines), "carried_flip")
    return lines.join(block_offsets, block_key).select(
        *body.columns,
        starts_open.alias("starts_open"),
        (starts_open != col("flip").isNotNull()).alias("ends_open"),
        when(starts_open, last_flip).otherwise(col("line_no")).alias("first_line"),
    )
