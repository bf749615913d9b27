"""Idempotent Parquet upserts that are safe to retry after a failure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit
from pyspark.sql.types import BooleanType, StructType

from lanebook.operators.ordering import top_k_per_group
from lanebook.schema import LONG, columns, concat_schemas
from lanebook.sources.batches import BatchTable


class KeyedTable:
    """A merge-on-read table with one row per key.

    Each batch writes only its changed rows. Reads select the latest version of each key or, if
    ``keep_least`` is set, the version with the minimum value in that column. A full snapshot is
    written every ``snapshot_every`` batches. Reads never go further back than the preceding
    snapshot, so a retention policy may remove anything older than the last two snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        keep_least: str | None = None,
        snapshot_every: int = 20,
    ) -> None:
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._winner_first = asc(keep_least) if keep_least else desc("changed_in")
        versioned_schema = concat_schemas(
            schema, columns(changed_in=LONG, removed=BooleanType())
        )
        self._changes = BatchTable(spark, f"{path}/changes", versioned_schema)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", versioned_schema)

    def upsert(
        self, df: DataFrame, batch_id: int, remove: Column | bool = False
    ) -> None:
        """Insert or update one row per key, deleting keys where ``remove`` is true."""
        version_cols = {"changed_in": lit(batch_id), "removed": lit(remove)}
        self._changes.write(df.withColumns(version_cols), batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            self._write_snapshot(batch_id)

    def snapshot(self) -> str | None:
        """Return the folder of an up-to-date plain Parquet snapshot, writing it if needed.

        Returns None before the first batch. Must not be called while a batch is in progress.
        """
        batch_ids = self._changes.batches()
        if not batch_ids:
            return None
        if batch_ids[-1] not in self._snapshots.batches():
            self._write_snapshot(batch_ids[-1])
        return self._snapshots.folder(batch_ids[-1])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the prior state that batch ``before`` must build on."""
        return self._latest(before, before).select(*self.schema.names)

    def _write_snapshot(self, batch_id: int) -> None:
        self._snapshots.write(self._latest(batch_id, before=batch_id + 1), batch_id)

    def _latest(self, snapshot_before: int | None, before: int | None) -> DataFrame:
        snapshot_ids = self._snapshots.batches(snapshot_before)[-1:]
        change_ids = [
            batch_id
            for batch_id in self._changes.batches(before)
            if batch_id > max(snapshot_ids, default=-1)
        ]
        versions = self._snapshots.read(snapshot_ids).unionByName(
            self._changes.read(change_ids)
        )
        if len(snapshot_ids) + len(change_ids) > 1:
            versions = top_k_per_group(
                versions, self.keys, 1, "_rank", [self._winner_first]
            )
        return versions.filter(~col("removed"))
