"""Read text files into a DataFrame of numbered lines: (file_name, landed_at, line_no, line)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from lanebook.operators.joins import lookup_join
from lanebook.operators.ordering import running_totals
from lanebook.operators.rows import conform_to_schema, create_literal_df
from lanebook.runtime import files
from lanebook.runtime.scratch import materialise
from lanebook.sources.dataset import SCHEMAS

LINES_SCHEMA = SCHEMAS["landing_lines"]


def read_lines(
    spark: SparkSession, path: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read the lines of a UTF-8 file, or of all files under a directory.

    ``file_name`` is relative to the directory, and ``landed_at`` is the modification time. Files
    listed in the ``file_name`` column of ``skip`` are not opened. Large files are read in parallel:
    lines are numbered within each split, then offset by the line counts of the preceding splits.
    """
    # Spark reports paths as URIs, where a plus sign is literal and must not decode to a space.
    full_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    base_dir_pattern = (
        rf"^[^/]*(//[^/]*)?(/[^/]+){{{files.folder_depth(spark, path)}}}/"
    )
    file_name = regexp_replace(full_path, base_dir_pattern, "").alias("file_name")

    paths = [files.escape_glob(path)]
    if skip is not None:
        listing = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
        new_files = listing.select(file_name, full_path.alias("path")).join(
            skip, "file_name", "anti"
        )
        # Collects only one path per new file, which the driver needs anyway to plan the scan.
        paths = [files.escape_glob(row["path"]) for row in new_files.collect()]
        if not paths:
            return create_literal_df(spark, [], LINES_SCHEMA)

    raw_lines = materialise(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
            file_name,
            col("_metadata.file_modification_time").alias("landed_at"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    splits = raw_lines.groupBy("file_name", "split").agg(
        count("*").alias("n"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_name").orderBy("split"))
    offset = (last_line_no - col("last_place")).alias("shift")
    split_offsets = materialise(splits.select("file_name", "split", offset))
    joined = lookup_join(
        raw_lines, split_offsets, ["file_name", "split"], salt_by=["place"]
    )
    return conform_to_schema(
        joined.withColumn("line_no", col("place") + col("shift")), LINES_SCHEMA
    )


def compute_file_offsets(lines: DataFrame) -> DataFrame:
    """Compute each file's starting line offset, as if all files were concatenated in name order."""
    line_counts = lines.groupBy("file_name").agg(F.max("line_no").alias("size"))
    # Spark part numbers can exceed five digits, so sort longer numbers after shorter ones.
    extra_digits = length(regexp_extract("file_name", r"\Apart-\d{5}(\d*)-", 1))
    end_offsets, _ = running_totals(
        line_counts, [extra_digits, "file_name"], {"end": col("size")}
    )
    return materialise(
        end_offsets.select("file_name", (col("end") - col("size")).alias("_start"))
    )


def with_source_order(df: DataFrame, file_offsets: DataFrame) -> DataFrame:
    """Replace (file_name, line_no) with a global position, ``src_order``, without sorting rows."""
    joined = lookup_join(df, file_offsets, ["file_name"], salt_by=["line_no"])
    src_order = (col("_start") + col("line_no")).alias("src_order")
    return joined.select(src_order, "*").drop("file_name", "line_no", "_start")
