"""Read CSV or TSV files with headers into a DataFrame, tracking every rejected line."""

import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import StructType

from lanebook.functions.text import blank_to_null, strip
from lanebook.runtime.scratch import materialise
from lanebook.sources import delimited
from lanebook.sources.inference import infer_schema
from lanebook.sources.lines import read_lines
from lanebook.sources.multiline import (
    assemble_records,
    has_open_quotes,
    find_unmatched_lines,
)
from lanebook.sources.tables import replace_table

log = logging.getLogger(__name__)


class ParseResult(NamedTuple):
    """The parsed ``rows`` and the ``rejected`` lines that could not be parsed."""

    rows: DataFrame
    rejected: DataFrame

    def set_aside(self, quarantine: str | None = None) -> int:
        """Count rejected lines, warn if there are any, and write them to ``quarantine`` if set."""
        rejected = (
            replace_table(self.rejected, quarantine) if quarantine else self.rejected
        )
        if n_rejected := rejected.count():
            log.warning(
                "%d lines could not be read. Quarantine: %s.", n_rejected, quarantine
            )
        return n_rejected


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = delimited.COMMA,
    trim: bool = True,
    multiline: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read well-formed records as string columns, preceded by ``file_name`` and ``line_no``.

    The columns are the union of all headers, and empty cells are null. With ``multiline``, quoted
    cells may contain line breaks. Malformed lines are reported and written to ``quarantine``.
    """
    lines = read_lines(spark, path)
    headers = materialise(delimited.read_headers(lines, sep))
    positions = (
        headers.select(posexplode("header"))
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    names = [
        row["col"] for row in delimited.collect_columns(positions.orderBy("pos", "col"))
    ]
    layouts = delimited.with_layout(headers, names)
    result = _split_valid_and_rejected(lines, layouts, sep, multiline)
    result.set_aside(quarantine)
    transforms = (strip, blank_to_null) if trim else ()
    parsed = delimited.with_cells(result.rows, layouts, sep, *transforms)
    return parsed.select("file_name", "line_no", *delimited.project_cells(names))


def read_typed_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing: Collection[str] = delimited.MISSING_TOKENS,
    quarantine: str | None = None,
) -> DataFrame:
    """Read TSV files with ``read_typed``, inferring the schema if none is given."""
    lines = read_lines(spark, path)
    result = read_typed(
        lines, schema or infer_schema(lines, missing=missing), missing=missing
    )
    result.set_aside(quarantine)
    return result.rows


def read_typed(
    lines: DataFrame,
    schema: StructType,
    column_to_header: Mapping[str, str] | None = None,
    sep: str = delimited.TAB,
    missing: Collection[str] = delimited.MISSING_TOKENS,
    multiline: bool = False,
) -> ParseResult:
    """Parse ``lines`` into typed rows and rejected lines, matching columns by header name.

    Cells are not trimmed. Empty cells and ``missing`` tokens become null. A cell that cannot be
    cast to its column's type also becomes null and is counted in the row's ``n_bad_cells``.
    """
    header_names = [(column_to_header or {}).get(name, name) for name in schema.names]
    layouts = materialise(
        delimited.with_layout(delimited.read_headers(lines, sep), header_names)
    )
    records, rejected = _split_valid_and_rejected(lines, layouts, sep, multiline)
    parsed = delimited.with_cells(
        records, layouts, sep, lambda cell: delimited.missing_to_null(cell, missing)
    )
    cells = parsed.select(
        "file_name", "line_no", *delimited.project_cells(schema.names)
    )
    return ParseResult(delimited.cast_to_schema(cells, schema), rejected)


def _split_valid_and_rejected(
    lines: DataFrame, layouts: DataFrame, sep: str, multiline: bool
) -> ParseResult:
    """Split the data lines into well-formed records and rejected lines.

    With ``multiline``, lines consumed by an unbalanced quote are retried as single-line records.
    """
    body = delimited.body_lines(lines, layouts, "left")
    is_valid = delimited.is_well_formed(sep).eqNullSafe(True)
    records = body.filter(is_valid)
    if multiline and has_open_quotes(lines):
        assembled = assemble_records(body, ["file_name"], sep)
        body = materialise(find_unmatched_lines(assembled, body))
        records = assembled.unionByName(body.filter(is_valid), allowMissingColumns=True)
    rejected = delimited.with_reject_reason(
        body.filter(~is_valid), sep, col("n_columns").isNotNull()
    )
    return ParseResult(records, rejected.select(*delimited.REJECTED_LINES_SCHEMA.names))
