"""Incremental updates to a raw table when files are republished with corrections.

Unlike ``RawStore``, which keeps each file's first delivery, this store keeps the latest. A change
log tracks which records each delivery inserted or deleted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    row_number,
    sha2,
    stack,
    when,
    zeroifnull,
)

from lanebook.operators.joins import lookup_join
from lanebook.operators.rows import conform_to_schema, create_literal_df
from lanebook.plans import ingest
from lanebook.plans.ingest import DELIVERY_KEY, RAW_ROWS_SCHEMA
from lanebook.runtime import files
from lanebook.runtime.parallel import run_concurrently
from lanebook.runtime.scratch import materialise, staging_area
from lanebook.schema import (
    INT,
    LONG,
    RECORD_SCHEMA,
    TEXT,
    TIMESTAMP,
    to_string_schema,
    columns,
    concat_schemas,
)
from lanebook.sources.batches import BatchTable
from lanebook.sources.delimited import COMMA, REJECTED_LINES_SCHEMA

CHANGE_LOG_SCHEMA = concat_schemas(
    columns(file_name=TEXT, delivery_no=INT),
    to_string_schema(RECORD_SCHEMA),
    columns(n_before=LONG, n_after=LONG),
)
# step is a delivery's sequence number among those applied to its file in one run; null if skipped.
_LEDGER_SCHEMA = columns(file_name=TEXT, landed_at=TIMESTAMP, delivery_no=INT, step=INT)


class CorrectedStore:
    """Stores the current rows, change log, quarantine and delivery ledger under one directory.

    The ledger is written last, and a file's previous state is rebuilt from the change log rather
    than the current rows, so an interrupted run can be safely retried.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self._rows_path = f"{base_path}/rows"
        self._changes = BatchTable(spark, f"{base_path}/changes", CHANGE_LOG_SCHEMA)
        quarantine_schema = concat_schemas(
            columns(landed_at=TIMESTAMP), REJECTED_LINES_SCHEMA
        )
        self._quarantine = BatchTable(
            spark, f"{base_path}/quarantine", quarantine_schema
        )
        self._ledger = BatchTable(spark, f"{base_path}/deliveries", _LEDGER_SCHEMA)

    def rows(self) -> DataFrame:
        """Return the rows from each file's latest applied delivery."""
        if not files.exists(self.spark, self._rows_path):
            return create_literal_df(self.spark, [], RAW_ROWS_SCHEMA)
        stored = self.spark.read.schema(RAW_ROWS_SCHEMA).parquet(
            files.escape_glob(self._rows_path)
        )
        return stored.select(*RAW_ROWS_SCHEMA.names)

    def changes(self) -> DataFrame:
        """Return the records whose occurrence count in a file changed, per applied delivery."""
        return self._changes.read(self._ledger.batches())

    def quarantine(self) -> DataFrame:
        return self._quarantine.read(self._ledger.batches())

    def apply(self, lines: DataFrame, sep: str = COMMA) -> int:
        """Apply the deliveries not yet in the ledger and return the number of new deliveries.

        A delivery is skipped, deleting nothing, if it has no loadable lines or is older than one
        applied by a previous run. All remaining deliveries are processed in a single batch.
        """
        batch_no = max(self._ledger.batches(), default=0) + 1
        with staging_area(self.spark):
            pending = (
                lines.select(*DELIVERY_KEY)
                .distinct()
                .join(self._ledger.read(), DELIVERY_KEY, "anti")
            )
            layouts = ingest.detect_layouts(pending, lines, sep)
            n_deliveries = layouts.count()
            if n_deliveries:
                rows = materialise(
                    ingest.parse_raw_rows(lines, layouts, sep, keep=["landed_at"])
                )
                deliveries = materialise(self._numbered(layouts, rows))
                applied = deliveries.dropna(subset="step")
                versioned_rows = lookup_join(
                    rows, applied, DELIVERY_KEY, salt_by=["line_no"]
                )
                rejected = ingest.find_rejected_lines(
                    lines, layouts, sep, keep=["landed_at"]
                )
                run_concurrently(
                    self.spark,
                    lambda: self._changes.write(
                        self._differences(versioned_rows, applied), batch_no
                    ),
                    lambda: self._replace_files(
                        versioned_rows.filter(col("next_no").isNull())
                    ),
                    lambda: self._quarantine.write(rejected, batch_no),
                )
                self._ledger.write(deliveries, batch_no)
            return n_deliveries

    def _numbered(self, layouts: DataFrame, rows: DataFrame) -> DataFrame:
        """Assign new deliveries ``delivery_no``, ``step`` and the next applied delivery number."""
        landed_at = col("landed_at")
        ledger_state = (
            self._ledger.read()
            .groupBy("file_name")
            .agg(
                F.max("delivery_no").alias("n_earlier"),
                F.max(when(col("step").isNotNull(), landed_at)).alias("current"),
            )
        )
        row_counts = rows.groupBy(*DELIVERY_KEY).count()
        deliveries = layouts.select(*DELIVERY_KEY).join(
            row_counts, DELIVERY_KEY, "left"
        )
        should_apply = col("count").isNotNull() & ~(
            landed_at < col("current")
        ).eqNullSafe(True)
        file_window = Window.partitionBy("file_name").orderBy(landed_at)
        numbered = deliveries.join(ledger_state, "file_name", "left").select(
            *DELIVERY_KEY,
            (row_number().over(file_window) + zeroifnull("n_earlier")).alias(
                "delivery_no"
            ),
            when(should_apply, count_if(should_apply).over(file_window))
            .cast("int")
            .alias("step"),
        )
        applied_no = when(col("step").isNotNull(), col("delivery_no"))
        following_window = file_window.rowsBetween(1, Window.unboundedFollowing)
        return numbered.withColumn("next_no", F.min(applied_no).over(following_window))

    def _differences(self, versioned_rows: DataFrame, applied: DataFrame) -> DataFrame:
        """Diff record counts between consecutive deliveries, with the change log as baseline."""
        stacked_counts = stack(
            *map(lit, (2, col("delivery_no"), 0, 1, col("next_no"), 1, 0))
        )
        stacked_cols = ("delivery_no", "n_before", "n_after")
        incoming = versioned_rows.select(
            "file_name", *RECORD_SCHEMA.names, stacked_counts.alias(*stacked_cols)
        )

        first_deliveries = applied.filter(col("step") == 1).select(
            "file_name", "delivery_no"
        )
        history = lookup_join(
            self.changes().drop("delivery_no"), first_deliveries, ["file_name"]
        )
        baseline_counts = {
            "n_before": col("n_after") - col("n_before"),
            "n_after": lit(0),
        }
        combined = incoming.dropna(subset="delivery_no").unionByName(
            history.withColumns(baseline_counts)
        )
        totals = combined.groupBy("file_name", "delivery_no", *RECORD_SCHEMA.names).agg(
            *(F.sum(name).alias(name) for name in baseline_counts)
        )
        return totals.filter(col("n_before") != col("n_after"))

    def _replace_files(self, rows: DataFrame) -> None:
        """Overwrite the partitions for these rows' files. File names are hashed to be path-safe."""
        partition = concat(lit("f"), sha2("file_name", 256))
        writer = (
            conform_to_schema(rows, RAW_ROWS_SCHEMA)
            .withColumn("file", partition)
            .write.partitionBy("file")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._rows_path, "overwrite"
        )
