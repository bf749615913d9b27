"""Apply a cleaning recipe to inspection records and export the result."""

from pyspark.sql import DataFrame

from lanebook.recipes.steps import Recipe, apply_recipe
from lanebook.runtime.parallel import run_concurrently
from lanebook.schema import CLEANED_RECORD_SCHEMA, HEADER_TO_COLUMN, COLUMN_TO_HEADER
from lanebook.sources.csv_files import ParseResult, read_typed
from lanebook.sources.exports import read_export, write_export
from lanebook.sources.lines import compute_file_offsets, with_source_order

# Lineage columns identify a record's source and are hidden from recipes.
_LINEAGE_COLUMNS = ("src_order", "file_name", "line_no")


def with_source_headers(records: DataFrame) -> DataFrame:
    """Rename columns to the source file headers, which recipes use to reference them."""
    return records.withColumnsRenamed(COLUMN_TO_HEADER)


def clean(records: DataFrame, recipe: Recipe) -> DataFrame:
    """Apply a recipe to a batch or streaming DataFrame of records."""
    lineage_cols = [name for name in _LINEAGE_COLUMNS if name in records.columns]
    return apply_recipe(
        with_source_headers(records), recipe, lineage_cols
    ).withColumnsRenamed(HEADER_TO_COLUMN)


def export_cleaned(raw_rows: DataFrame, recipe: Recipe, path: str) -> DataFrame:
    """Clean the raw rows, overwrite the TSV export at ``path`` and read it back.

    The export has no ordering column, so its files preserve the source order. The load job relies
    on this to identify each vehicle's first record.
    """
    cleaned = (
        clean(raw_rows, recipe).orderBy("file_name", "line_no").drop(*_LINEAGE_COLUMNS)
    )
    write_export(cleaned, path, COLUMN_TO_HEADER)
    return read_export(raw_rows.sparkSession, path, cleaned.schema, COLUMN_TO_HEADER)


def read_cleaned(lines: DataFrame, multiline: bool = False) -> ParseResult:
    """Parse cleaned exports from a DataFrame of lines. Shared by the load, merge and report jobs.

    Missing-value tokens, invalid numbers and missing columns become null. With ``multiline``,
    quoted fields may contain line breaks, which ``export_cleaned`` can produce.
    """
    return read_typed(
        lines, CLEANED_RECORD_SCHEMA, COLUMN_TO_HEADER, multiline=multiline
    )


def read_cleaned_records(lines: DataFrame, multiline: bool = False) -> ParseResult:
    """Parse like ``read_cleaned``, returning plain records with ``src_order`` by file and line."""
    (rows, rejected), file_offsets = run_concurrently(
        lines.sparkSession,
        lambda: read_cleaned(lines, multiline),
        lambda: compute_file_offsets(lines),
    )
    return ParseResult(
        with_source_order(rows.drop("make_model", "n_bad_cells"), file_offsets),
        rejected,
    )
