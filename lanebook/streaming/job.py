"""Base class for streaming jobs, with helpers to stream and replay stored records."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanebook.runtime.scratch import scratch_path
from lanebook.schema import ORDERED_RECORD_SCHEMA
from lanebook.streaming.sinks import KeyedTable


class StreamJob(ABC):
    """A streaming query over inspection records, with its checkpoint and tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(records).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, records: DataFrame) -> list[str]:
        """Process all available records, then stop.

        Each of the job's keyed tables is then snapshotted so that any Parquet reader can use it.
        Returns the snapshot folders.
        """
        self.start(records).awaitTermination()
        keyed_tables = (
            table for table in vars(self).values() if isinstance(table, KeyedTable)
        )
        return [folder for table in keyed_tables if (folder := table.snapshot())]

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    @abstractmethod
    def _writer(self, records: DataFrame) -> DataStreamWriter:
        """Build the transformation and sink for a stream of records."""


def read_record_stream(
    spark: SparkSession, input_path: str, max_files: int | None = None
) -> DataFrame:
    """Stream records from Parquet files in ``input_path``, up to ``max_files`` files per batch."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return (
        spark.readStream.schema(ORDERED_RECORD_SCHEMA)
        .options(**options)
        .parquet(input_path)
    )


def replay(records: DataFrame, job: StreamJob, n_chunks: int = 3) -> DataFrame:
    """Backfill a new job's tables from stored records and return its result.

    Records are hashed into chunks, so they reach the input folder out of order. The job stops after
    each chunk and resumes from its checkpoint for the next, as it would on a schedule.
    """
    input_path = scratch_path(job.spark, "inbox")
    chunk_col = pmod(xxhash64("src_order"), lit(n_chunks))
    for chunk_id in range(n_chunks):
        records.filter(chunk_col == chunk_id).write.mode("append").parquet(input_path)
        job.catch_up(read_record_stream(job.spark, input_path))
    return job.result()
