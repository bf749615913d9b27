"""Streaming jobs that clean and load incoming records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lanebook.operators.dimensions import deduplicate_keep_first
from lanebook.operators.joins import lookup_join, measure_bytes
from lanebook.operators.rows import create_literal_df
from lanebook.plans.clean import clean
from lanebook.plans.normalise import (
    STATION_EMPLOYEE_KEY,
    Tables,
    resolve_station_employees,
)
from lanebook.plans.records import filter_usable
from lanebook.recipes.steps import Recipe
from lanebook.runtime.parallel import run_concurrently
from lanebook.runtime.scratch import materialise, staging_area
from lanebook.schema import (
    LONG,
    MODEL_SCHEMAS,
    ORDERED_RECORD_SCHEMA,
    VEHICLE_ATTRIBUTES,
    columns,
    concat_schemas,
)
from lanebook.sources.batches import BatchTable
from lanebook.streaming.history import DatePartitionedHistory, Period
from lanebook.streaming.job import StreamJob
from lanebook.streaming.sinks import KeyedTable


class CleanRecordsJob(StreamJob):
    """Cleans records with a recipe and appends them to a Parquet table exactly once.

    The recipe runs per micro-batch, so skewed values can be detected and salted if an edit list is
    too large to broadcast.
    """

    def __init__(self, spark: SparkSession, folder: str, recipe: Recipe) -> None:
        super().__init__(spark, folder)
        self.recipe = recipe
        schema = clean(
            create_literal_df(spark, [], ORDERED_RECORD_SCHEMA), recipe
        ).schema
        self.cleaned = BatchTable(spark, f"{folder}/cleaned", schema)

    def result(self) -> DataFrame:
        return self.cleaned.read()

    def add_batch(self, records: DataFrame, batch_id: int) -> None:
        """Clean and store one batch; storing it again replaces the first attempt."""
        self.cleaned.write(clean(records, self.recipe), batch_id)

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.foreachBatch(self.add_batch)


class VehicleUpsertJob(StreamJob):
    """Maintains one row per vehicle from its earliest source record, regardless of arrival order.

    The table already keeps the earliest record per key, so streaming state would only duplicate it.
    """

    SCHEMA = concat_schemas(
        columns(vehicle_id=LONG, first_src_order=LONG), MODEL_SCHEMAS["vehicles"][1:]
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.vehicles = KeyedTable(
            spark,
            f"{folder}/vehicles",
            self.SCHEMA,
            ["vehicle_id"],
            keep_least="first_src_order",
        )

    def result(self) -> DataFrame:
        return self.vehicles.read()

    def add_batch(self, records: DataFrame, batch_id: int) -> None:
        """Merge one batch of usable records; merging it again replaces the first attempt."""
        first_records = deduplicate_keep_first(
            records, "vehicle_id", VEHICLE_ATTRIBUTES, "src_order"
        )
        self.vehicles.upsert(
            first_records.withColumnRenamed("src_order", "first_src_order"), batch_id
        )

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        vehicle_records = filter_usable(records).select(
            "src_order", "vehicle_id", *VEHICLE_ATTRIBUTES
        )
        return vehicle_records.writeStream.foreachBatch(self.add_batch)


class FactLoadJob(StreamJob):
    """Builds fact rows by looking up stored dimension keys, skipping rows already loaded.

    Records with no matching station-employee pair go to the side table ``unmatched``. Existing
    inspections are read once, in the first batch, to seed a ``DatePartitionedHistory`` partitioned
    by ``period``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored_tables: Tables,
        period: Period = "day",
    ) -> None:
        super().__init__(spark, folder)
        fact_schema = MODEL_SCHEMAS["inspections"][1:]
        self.facts = BatchTable(spark, f"{folder}/facts", fact_schema)
        self.unmatched = BatchTable(spark, f"{folder}/unmatched", ORDERED_RECORD_SCHEMA)
        self.history = DatePartitionedHistory(
            spark, f"{folder}/history", fact_schema, "inspected_on", period
        )
        self._loaded = stored_tables["inspections"]
        self._posts = materialise(
            resolve_station_employees(stored_tables).drop("station_name")
        )
        self._posts_bytes = measure_bytes(self._posts)

    def result(self) -> DataFrame:
        return self.facts.read()

    def add_batch(self, records: DataFrame, batch_id: int) -> None:
        """Store one batch of usable records; storing it again replaces the first attempt."""

        def join_station_employees(how: str) -> DataFrame:
            size_bytes = self._posts_bytes
            return lookup_join(
                records,
                self._posts,
                STATION_EMPLOYEE_KEY,
                how,
                lookup_bytes=size_bytes,
                salt_by=["src_order"],
            )

        def write_facts() -> None:
            existing_facts = self._loaded if batch_id == 0 else None
            self.facts.write(
                self.history.add(
                    join_station_employees("inner"), batch_id, existing_facts
                ),
                batch_id,
            )

        with staging_area(self.spark):
            run_concurrently(
                self.spark,
                write_facts,
                lambda: self.unmatched.write(
                    join_station_employees("left_anti"), batch_id
                ),
            )

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        return filter_usable(records).writeStream.foreachBatch(self.add_batch)
