"""Write and read delimited exports that round-trip losslessly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanebook.runtime import files
from lanebook.schema import columns
from lanebook.sources.delimited import QUOTE_OPTIONS, TAB
from lanebook.sources.tables import safe_overwrite_writer

# By default, Spark trims every cell and rewrites line breaks inside quotes.
_CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so limit the size of the file that a single task must read.
_ROWS_PER_FILE = 2_000_000


def write_export(
    df: DataFrame,
    path: str,
    column_to_header: Mapping[str, str] | None = None,
    sep: str = TAB,
) -> None:
    """Overwrite the export at ``path``.

    Every file has a header. Nulls and empty strings are both written as empty cells.
    """
    renamed = df.toDF(
        *((column_to_header or {}).get(name, name) for name in df.columns)
    )
    options = {
        **_CSV_OPTIONS,
        "sep": sep,
        "emptyValue": "",
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    safe_overwrite_writer(renamed, path).options(**options).csv(path)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column_to_header: Mapping[str, str] | None = None,
    sep: str = TAB,
) -> DataFrame:
    """Read the output of ``write_export``, failing on a header mismatch or malformed record."""
    file_schema = columns(
        **{(column_to_header or {}).get(f.name, f.name): f.dataType for f in schema}
    )
    reader = spark.read.options(**_CSV_OPTIONS, sep=sep, multiLine=True)
    strict_reader = reader.options(enforceSchema=False, mode="FAILFAST")
    return strict_reader.csv(files.escape_glob(path), file_schema).toDF(*schema.names)
