"""Queries for CSV ingestion, TSV exports and the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession

from lanebook.plans import ingest
from lanebook.plans.ages import with_ages
from lanebook.plans.clean import export_cleaned, read_cleaned
from lanebook.plans.corrections import CorrectedStore
from lanebook.plans.stages import InspectionJob
from lanebook.queries import inputs
from lanebook.runtime.scratch import materialise, scratch_path, staging_area
from lanebook.schema import COLUMN_TO_HEADER, ORDERED_RECORD_SCHEMA
from lanebook.sources.dataset import read_records, read_table
from lanebook.sources.exports import read_export, write_export
from lanebook.sources.inference import infer_types
from lanebook.sources.tables import replace_table


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery for header drift, malformed lines and changes since the first delivery.

    Run this before loading to detect supplier format changes. The result has one row per
    delivery, including redeliveries of a file, which ingestion would ignore.
    """
    return ingest.audit_deliveries(read_table(spark, data_dir, "landing_lines"))


def ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files into the raw table idempotently; the second run is a no-op.

    Returns the raw table: one row of trimmed strings per valid line in each file's earliest
    delivery. Values are not cast yet, so codes such as 007 are preserved as written.
    """
    lines = read_table(spark, data_dir, "landing_lines")
    raw = ingest.RawStore(spark, scratch_path(spark, "raw"))
    raw.ingest(lines)
    raw.ingest(lines)
    return raw.rows()


def apply_corrected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a file's rows with each delivery, and log the inserted and deleted records.

    Returns the change log after two runs, the second of which is a no-op. A delivery that changes
    only row order, quoting or padding logs no changes.
    """
    lines = read_table(spark, data_dir, "landing_lines")
    store = CorrectedStore(spark, scratch_path(spark, "corrected"))
    store.apply(lines)
    store.apply(lines)
    return store.changes()


def add_columns_blank_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive registration year, age and defects per year from raw strings using a recipe.

    Invalid input, an overflow or an age of 0 leaves the derived value blank; no rows are dropped.
    """
    raw_rows = ingest.parse_raw_rows(*_read_lines_and_layouts(spark, data_dir))
    source_df = raw_rows.select(
        "file_name", "line_no", "first_reg_year", "inspected_on", "defects"
    )
    return with_ages(source_df)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every delivered line that cannot be loaded, and return the rejection reasons.

    The quarantine and raw tables together account for every line after a header. Lines are rejected
    for an invalid header, malformed quoting, or too few or too many fields.
    """
    rejected = ingest.find_rejected_lines(*_read_lines_and_layouts(spark, data_dir))
    return replace_table(rejected, scratch_path(spark, "quarantine")).drop("line")


def read_multiline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files, including records whose quoted fields contain line breaks.

    Each record includes its starting line number and the number of lines it spans. Fields are
    parsed with the same rules as the raw table.
    """
    return ingest.parse_multiline_rows(*_read_lines_and_layouts(spark, data_dir))


def clean_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered files with the standard recipe and export them as TSV.

    Returns the export as read back: fourteen string columns, with the concatenated make and model
    after the model column. The recipe is validated before any file is written.
    """
    recipe = inputs.recipe(spark, data_dir)
    export_path = scratch_path(spark, "export")
    with staging_area(spark):
        raw_rows = materialise(
            ingest.parse_raw_rows(*_read_lines_and_layouts(spark, data_dir))
        )
        return export_cleaned(raw_rows, recipe, export_path)


def read_typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned exports into typed columns, counting the invalid numbers in each row.

    Empty fields and NA become null. An id or year that is not a plain integer also becomes null
    and is counted, so an invalid value neither drops the row nor fails the run.
    """
    df = read_cleaned(read_table(spark, data_dir, "cleaned_lines")).rows
    return df.withColumnRenamed("n_bad_cells", "n_bad_numbers")


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each exported column from all of its values.

    Returns one row per header name with the number of values that fit each type, which also shows
    how many values prevent a narrower type.
    """
    return infer_types(read_table(spark, data_dir, "cleaned_lines"))


def export_records_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records as TSV and read them back, unchanged except that empty strings become null.

    Tabs, quotes, line breaks and padding within fields are preserved, so the export is safe for
    downstream use.
    """
    export_path = scratch_path(spark, "export")
    write_export(read_records(spark, data_dir), export_path, COLUMN_TO_HEADER)
    return read_export(spark, export_path, ORDERED_RECORD_SCHEMA, COLUMN_TO_HEADER)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and clean, resume with load and report, and return each output's row count.

    The second call skips the two completed stages, as it would when recovering from an outage.
    """
    job = InspectionJob(
        spark,
        output=scratch_path(spark, "job"),
        landing=read_table(spark, data_dir, "landing_lines"),
        recipe=inputs.read_saved_recipe(spark, data_dir),
        labels=read_table(spark, data_dir, "category_labels"),
    )
    run_id = job.run(["ingest", "clean"])
    job.run(run_id=run_id)
    return job.row_counts(["station_volume", "station_rates", "category_rates"])


def _read_lines_and_layouts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all delivered lines and the layout of each file's earliest delivery."""
    lines = read_table(spark, data_dir, "landing_lines")
    return lines, ingest.detect_layouts(ingest.get_first_deliveries(lines), lines)
