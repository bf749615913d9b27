"""Tables partitioned by batch number, with idempotent writes so retries cannot duplicate rows."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanebook.operators.rows import conform_to_schema, create_literal_df
from lanebook.runtime import files

_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one ``batch=<number>`` partition per batch."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Write a batch, overwriting any output from a previous attempt at the same batch."""
        conform_to_schema(rows, self.schema).write.mode("overwrite").parquet(
            self.folder(batch_no)
        )
        files.touch(self.spark, f"{self.folder(batch_no)}/{_COMPLETE_MARKER}")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the numbers of the completed batches in ascending order."""
        markers = files.glob_paths(self.spark, self.path, f"batch=*/{_COMPLETE_MARKER}")
        numbers = (
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )
        return sorted(number for number in numbers if before is None or number < before)

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        batch_numbers = self.batches() if batches is None else batches
        paths = [files.escape_glob(self.folder(batch_no)) for batch_no in batch_numbers]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def folder(self, batch_no: int) -> str:
        return f"{self.path}/batch={batch_no}"
