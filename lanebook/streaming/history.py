"""Deduplicate rows across micro-batches, reading only the history partitions each batch affects."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, substring, when, xxhash64
from pyspark.sql.types import StructType

from lanebook.functions.casts import to_day
from lanebook.operators.rows import conform_to_schema, create_literal_df
from lanebook.runtime import files
from lanebook.runtime.scratch import materialise

Period = Literal["day", "month"]

# Length of the date prefix used as the partition value for each period.
_DATE_PREFIX_LENGTH = {"day": 10, "month": 7}

# Rows without a valid date are hashed by their date string into this many partitions.
_UNDATED_PARTITIONS = 16


@dataclass(frozen=True)
class DatePartitionedHistory:
    """A table of distinct rows, partitioned by the day or month of the string column ``date``.

    The history is as large as the fact table, so it is stored as a table, not as streaming state.
    A batch reads only the partitions it affects, however many, and adds one part to each. A
    partition that already has ``compact_at`` parts is compacted into one. Parts older than a
    partition's last compaction are never read again, so a retention policy may remove them.

    Daily partitions suit a live feed, whose batches affect few days. A backfill affects every day,
    so monthly partitions let it read the same rows from far fewer files. ``period`` cannot change
    after the first write.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date: str
    period: Period = "day"
    compact_at: int = 16

    def __post_init__(self) -> None:
        if self.period not in _DATE_PREFIX_LENGTH:
            raise ValueError(f"The period must be day or month, not {self.period!r}.")
        for other_period in _DATE_PREFIX_LENGTH.keys() - {self.period}:
            if files.glob_paths(self.spark, self.path, f"{other_period}=*"):
                raise ValueError(
                    f"The history at {self.path} is kept by {other_period}."
                )

    def add(
        self, df: DataFrame, batch_id: int, seed_df: DataFrame | None = None
    ) -> DataFrame:
        """Store a batch and return its distinct, previously unseen rows, treating nulls as equal.

        Rows in ``seed_df`` are also stored, but count as already seen. Retrying a batch returns the
        same result. The result is materialised in the caller's staging area.
        """
        period = self._period_name()
        origin = col("origin")
        affected_periods = [name for (name,) in df.select(period).distinct().collect()]
        parts = self.parts(affected_periods, batch_id)
        periods_to_compact = [
            name for name, folders in parts.items() if len(folders) >= self.compact_at
        ]

        history_tag, seed_tag, batch_tag = range(3)
        tagged = self._read(parts).withColumn("origin", lit(history_tag))
        for tag, source in ((seed_tag, seed_df), (batch_tag, df)):
            if source is not None:
                tagged = tagged.union(
                    conform_to_schema(source, self.schema).withColumn(
                        "origin", lit(tag)
                    )
                )
        # An anti join would send all duplicates of a row to one task; groupBy combines them map-side.
        deduplicated = tagged.groupBy(*self.schema.names).agg(
            F.min(origin).alias("origin")
        )
        with_partition_cols = deduplicated.withColumns(
            {self.period: period, "whole": period.isin(periods_to_compact)}
        )
        changes = materialise(
            with_partition_cols.filter((origin != history_tag) | col("whole"))
        )

        rebalanced = changes.drop("origin").hint("rebalance", self.period)
        writer = rebalanced.withColumn("batch", lit(batch_id)).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, partitionBy=[self.period, "batch", "whole"]
        )
        return changes.filter(origin == batch_tag).select(*self.schema.names)

    def parts(self, periods: Collection[str], before: int) -> dict[str, list[str]]:
        """Map each given period to the folders containing all its rows prior to batch ``before``."""
        pattern = f"{self.period}={{{','.join(periods)}}}/batch=*/whole=*"
        versions = []
        for folder in (
            files.glob_paths(self.spark, self.path, pattern) if periods else ()
        ):
            name, batch_id, compacted = (
                segment.partition("=")[2] for segment in folder.split("/")[-3:]
            )
            versions.append((int(batch_id), name, compacted == "true", folder))
        active_parts = defaultdict(list)
        for batch_id, name, compacted, folder in sorted(versions):
            if batch_id < before:
                active_parts[name] = (
                    [folder] if compacted else [*active_parts[name], folder]
                )
        return active_parts

    def _period_name(self) -> Column:
        date = col(self.date)
        date_prefix = substring(date, 1, _DATE_PREFIX_LENGTH[self.period])
        undated_bucket = concat(
            lit("undated-"), pmod(xxhash64(date), lit(_UNDATED_PARTITIONS))
        )
        return when(to_day(date).isNotNull(), date_prefix).otherwise(undated_bucket)

    def _read(self, parts: dict[str, list[str]]) -> DataFrame:
        folders = [
            files.escape_glob(folder)
            for period_folders in parts.values()
            for folder in period_folders
        ]
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)
