"""Ingestion: load delivered CSV files into the raw table exactly once.

The input is a DataFrame of lines (file_name, landed_at, line_no, line), which ``read_lines`` builds
from a folder. A file can be delivered several times; only its earliest delivery is loaded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    row_number,
    sort_array,
)

from lanebook.functions.text import blank_to_null, strip
from lanebook.operators.joins import lookup_join
from lanebook.operators.shares import count_by
from lanebook.runtime.parallel import run_concurrently
from lanebook.runtime.scratch import materialise, staging_area
from lanebook.schema import (
    COLUMN_TO_HEADER,
    LONG,
    RECORD_SCHEMA,
    TEXT,
    TIMESTAMP,
    to_string_schema,
    columns,
    concat_schemas,
)
from lanebook.sources import delimited
from lanebook.sources.batches import BatchTable
from lanebook.sources.delimited import COMMA, REJECTED_LINES_SCHEMA
from lanebook.sources.lines import read_lines
from lanebook.sources.multiline import assemble_records, find_unmatched_lines

DELIVERY_KEY = ["file_name", "landed_at"]
RECORD_HEADERS = [COLUMN_TO_HEADER[name] for name in RECORD_SCHEMA.names]

RAW_ROWS_SCHEMA = concat_schemas(
    columns(file_name=TEXT, line_no=LONG), to_string_schema(RECORD_SCHEMA)
)
LOADED_FILES_SCHEMA = columns(file_name=TEXT, landed_at=TIMESTAMP)


class RawStore:
    """The raw table, quarantine table and ledger of loaded files, stored under one folder.

    Each ingestion writes one batch to all three and commits it by writing the ledger last. Only
    committed batches are visible, and the next run overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._rows = BatchTable(spark, f"{folder}/rows", RAW_ROWS_SCHEMA)
        self._quarantine = BatchTable(
            spark, f"{folder}/quarantine", REJECTED_LINES_SCHEMA
        )
        self._ledger = BatchTable(spark, f"{folder}/loaded_files", LOADED_FILES_SCHEMA)

    def rows(self) -> DataFrame:
        return self._rows.read(self._ledger.batches())

    def quarantine(self) -> DataFrame:
        return self._quarantine.read(self._ledger.batches())

    def loaded_files(self) -> DataFrame:
        return self._ledger.read()

    def ingest_folder(
        self, path: str, sep: str = COMMA, multiline: bool = False
    ) -> int:
        """Ingest the files under ``path``, skipping already loaded files without opening them."""
        with staging_area(self.spark):
            lines = read_lines(self.spark, path, skip=self.loaded_files())
            return self.ingest(lines, sep, multiline)

    def ingest(
        self, lines: DataFrame, sep: str = COMMA, multiline: bool = False
    ) -> int:
        """Load the files that are not in the ledger yet, and return the number loaded.

        With ``multiline``, quoted fields may contain line breaks; otherwise each line is a record.
        """
        batch_no = max(self._ledger.batches(), default=0) + 1
        with staging_area(self.spark):
            new_deliveries = get_first_deliveries(lines).join(
                self.loaded_files(), "file_name", "anti"
            )
            layouts = detect_layouts(new_deliveries, lines, sep)
            n_files = layouts.count()
            if n_files:
                valid_rows, rejected_lines = _split_valid_and_rejected(
                    lines, layouts, sep, multiline
                )
                run_concurrently(
                    self.spark,
                    lambda: self._rows.write(valid_rows, batch_no),
                    lambda: self._quarantine.write(rejected_lines, batch_no),
                )
                self._ledger.write(layouts, batch_no)
            return n_files


def get_first_deliveries(lines: DataFrame) -> DataFrame:
    """Return the earliest delivery of each file."""
    return lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))


def detect_layouts(
    deliveries: DataFrame, lines: DataFrame, sep: str = COMMA
) -> DataFrame:
    """Detect each delivery's layout, flagging it ``loadable`` if it has any record column."""
    layouts = delimited.with_layout(
        delimited.with_headers(deliveries, lines, sep), RECORD_HEADERS
    )
    is_loadable = coalesce(array_max("positions") > 0, lit(False))
    return materialise(layouts.withColumn("loadable", is_loadable))


def parse_raw_rows(
    lines: DataFrame, layouts: DataFrame, sep: str = COMMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each well-formed line into a row of trimmed strings, with empty fields as null."""
    body = delimited.body_lines(lines, layouts.filter("loadable"))
    return _parse_records(
        body.filter(delimited.is_well_formed(sep)), layouts, sep, "line_no", *keep
    )


def parse_multiline_rows(
    lines: DataFrame, layouts: DataFrame, sep: str = COMMA
) -> DataFrame:
    """Parse rows like ``parse_raw_rows``, allowing a record to span ``n_lines`` lines."""
    body = delimited.body_lines(lines, layouts.filter("loadable"))
    return _parse_records(
        assemble_records(body, DELIVERY_KEY, sep), layouts, sep, "line_no", "n_lines"
    )


def find_rejected_lines(
    lines: DataFrame, layouts: DataFrame, sep: str = COMMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the lines ``parse_raw_rows`` rejects, with their text and first matching reason."""
    is_valid = col("loadable") & delimited.is_well_formed(sep)
    rejected_lines = delimited.body_lines(lines, layouts).filter(
        ~is_valid.eqNullSafe(True)
    )
    return _with_reject_reason(rejected_lines, sep, *keep)


def audit_deliveries(lines: DataFrame, sep: str = COMMA) -> DataFrame:
    """Report each delivery's line counts, schema drift and whether it matches the file's first."""
    line_counts = count_by(lines, *DELIVERY_KEY)
    delivery_window = Window.partitionBy("file_name").orderBy("landed_at")
    deliveries = materialise(
        line_counts.join(
            delimited.read_headers(lines, sep), DELIVERY_KEY, "left"
        ).withColumns(
            {
                "n_columns": array_size("header"),
                "delivery_no": row_number().over(delivery_window),
                "first_landed_at": first("landed_at").over(delivery_window),
                "same_size": first("n").over(delivery_window) == col("n"),
            }
        )
    )
    body = delimited.body_lines(lines, deliveries.select(*DELIVERY_KEY, "n_columns"))
    body_counts = body.groupBy(*DELIVERY_KEY).agg(
        count("*").alias("n_lines"),
        count_if(delimited.is_well_formed(sep)).alias("n_well_formed"),
    )
    is_first = col("delivery_no") == 1
    unchanged_counts = _count_lines_matching_first(
        lines, deliveries.filter(~is_first & col("same_size"))
    )

    actual_headers = coalesce("header", array())
    expected_headers = lit(RECORD_HEADERS)
    audited = deliveries.join(body_counts, DELIVERY_KEY, "left").join(
        unchanged_counts, DELIVERY_KEY, "left"
    )
    return audited.fillna(0).select(
        "file_name",
        "delivery_no",
        "n_lines",
        "n_well_formed",
        sort_array(array_except(expected_headers, actual_headers)).alias(
            "missing_columns"
        ),
        sort_array(array_except(actual_headers, expected_headers)).alias(
            "extra_columns"
        ),
        (is_first | (col("n_unchanged") == col("n"))).alias("same_as_first"),
    )


def _split_valid_and_rejected(
    lines: DataFrame, layouts: DataFrame, sep: str, multiline: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to load and the lines to quarantine. Each data line goes to exactly one."""
    if not multiline:
        return parse_raw_rows(lines, layouts, sep), find_rejected_lines(
            lines, layouts, sep
        )
    valid_rows = parse_multiline_rows(lines, layouts, sep)
    return valid_rows, _with_reject_reason(
        find_unmatched_lines(valid_rows, delimited.body_lines(lines, layouts)), sep
    )


def _parse_records(
    well_formed: DataFrame, layouts: DataFrame, sep: str, *keep: str
) -> DataFrame:
    parsed = delimited.with_cells(
        well_formed, layouts.filter("loadable"), sep, strip, blank_to_null
    )
    return parsed.select(
        "file_name", *keep, *delimited.project_cells(RECORD_SCHEMA.names)
    )


def _with_reject_reason(rejected_lines: DataFrame, sep: str, *keep: str) -> DataFrame:
    with_reasons = delimited.with_reject_reason(rejected_lines, sep, col("loadable"))
    return with_reasons.select(*REJECTED_LINES_SCHEMA.names, *keep)


def _count_lines_matching_first(lines: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Count the lines in each redelivery that match the first delivery at the same line number."""
    redelivered_lines = lookup_join(
        lines, redeliveries.select(*DELIVERY_KEY, "first_landed_at"), DELIVERY_KEY
    )
    first_delivery_key = ["file_name", "first_landed_at"]
    candidates = lines.withColumnRenamed("landed_at", "first_landed_at")
    original_lines = lookup_join(
        candidates,
        redeliveries.select(*first_delivery_key),
        first_delivery_key,
        "left_semi",
    )
    matching_lines = redelivered_lines.join(
        original_lines, [*first_delivery_key, "line_no", "line"], "left_semi"
    )
    return count_by(matching_lines, *DELIVERY_KEY).withColumnRenamed("n", "n_unchanged")
