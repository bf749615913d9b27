"""Streaming jobs that update report metrics as records arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType, DoubleType

from lanebook.operators.joins import join_on, lookup_join
from lanebook.operators.rates import has_min_support, rates_by
from lanebook.plans.records import (
    filter_valid_dates,
    failed,
    inspection_day,
    with_rate_counts,
    filter_usable,
)
from lanebook.plans.report import DEFAULTS
from lanebook.runtime.parallel import run_concurrently
from lanebook.runtime.scratch import materialise, staging_area
from lanebook.schema import (
    INSPECTION_KEY,
    LONG,
    ORDERED_RECORD_SCHEMA,
    RECORD_SCHEMA,
    TEXT,
    columns,
)
from lanebook.sources.batches import BatchTable
from lanebook.streaming.history import DatePartitionedHistory, Period
from lanebook.streaming.job import StreamJob
from lanebook.streaming.sinks import KeyedTable


class StationRatesJob(StreamJob):
    """Maintains each station's inspection volume and failure rate.

    The state is three counts per station. Spark fixes the number of state partitions on the first
    run, from ``spark.sql.shuffle.partitions``; a few partitions are enough.
    """

    SCHEMA = columns(
        station_code=TEXT,
        n=LONG,
        n_judged=LONG,
        n_failed=LONG,
        fail_rate=DoubleType(),
        supported=BooleanType(),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        support_above: int = DEFAULTS.support_above,
    ) -> None:
        super().__init__(spark, folder)
        self.support_above = support_above
        self.stations = KeyedTable(
            spark, f"{folder}/stations", self.SCHEMA, ["station_code"]
        )

    def result(self) -> DataFrame:
        return self.stations.read()

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        rates = rates_by(with_rate_counts(filter_usable(records)), "station_code")
        writer = rates.withColumn(
            "supported", has_min_support(self.support_above)
        ).writeStream
        return writer.outputMode("update").foreachBatch(self.stations.upsert)


class DailyVolumeJob(StreamJob):
    """Counts distinct inspections and failures per station and day, including late-arriving data.

    Records without a valid date go to the side table ``undated``. Inspections already counted are
    tracked in a ``DatePartitionedHistory`` partitioned by ``period``.
    """

    DAY = ("station_code", "inspection_day")
    SCHEMA = columns(
        station_code=TEXT, inspection_day=DateType(), n=LONG, n_failed=LONG
    )

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = "day"
    ) -> None:
        super().__init__(spark, folder)
        key_schema = columns(
            **{name: RECORD_SCHEMA[name].dataType for name in INSPECTION_KEY}
        )
        self.days = KeyedTable(spark, f"{folder}/days", self.SCHEMA, self.DAY)
        self.undated = BatchTable(spark, f"{folder}/undated", ORDERED_RECORD_SCHEMA)
        self.history = DatePartitionedHistory(
            spark, f"{folder}/history", key_schema, "inspected_on", period
        )

    def result(self) -> DataFrame:
        return self.days.read()

    def add_batch(self, records: DataFrame, batch_id: int) -> None:
        """Count one batch of records; counting it again replaces the first attempt."""
        has_valid_date = inspection_day().isNotNull()
        with staging_area(self.spark):
            run_concurrently(
                self.spark,
                lambda: self._count(
                    records.filter(has_valid_date).select(*INSPECTION_KEY), batch_id
                ),
                lambda: self.undated.write(records.filter(~has_valid_date), batch_id),
            )

    def _count(self, inspections: DataFrame, batch_id: int) -> None:
        new_inspections = with_rate_counts(
            filter_valid_dates(self.history.add(inspections, batch_id))
        )
        increments = rates_by(new_inspections, *self.DAY).select(*self.SCHEMA.names)
        previous_totals = join_on(
            self.days.read(batch_id), increments, self.DAY, "left_semi", null_safe=True
        )
        sums = (F.sum(name).alias(name) for name in ("n", "n_failed"))
        self.days.upsert(
            previous_totals.unionByName(increments).groupBy(*self.DAY).agg(*sums),
            batch_id,
        )

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.foreachBatch(self.add_batch)


class OpenFailuresJob(StreamJob):
    """Tracks vehicles that failed an inspection and have not passed one since.

    A vehicle's last pass only moves forward in time, so earlier failures are permanently resolved
    and can be dropped. The last pass is kept in streaming state, one small row per vehicle looked
    up by key. Later failures are stored in a table, since a per-vehicle list would grow without
    bound if the vehicle never passes. These open failures are the only history a batch reads.
    """

    SCHEMA = columns(
        vehicle_id=LONG,
        n_failures=LONG,
        open_since=DateType(),
        last_failed_on=DateType(),
        station_code=TEXT,
    )
    _FAILURE = columns(
        vehicle_id=LONG, inspection_day=DateType(), src_order=LONG, station_code=TEXT
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.open = KeyedTable(
            spark, f"{folder}/open_failures", self.SCHEMA, ["vehicle_id"]
        )
        # Double-buffered: each batch reads one partition and overwrites the other.
        self._unsettled = BatchTable(spark, f"{folder}/unsettled", self._FAILURE)

    def result(self) -> DataFrame:
        return self.open.read()

    def unsettled(self, before: int) -> DataFrame:
        """Return the individual failures open prior to batch ``before``, which must be the latest."""
        return self._unsettled.read([(before - 1) % 2] if before else [])

    def add_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one batch; applying it again replaces the first attempt.

        ``news`` holds the batch's failures and, without a day, each of its vehicles' ``last_pass``.
        """
        with staging_area(self.spark):
            updates, is_failure = (
                materialise(updates),
                col("inspection_day").isNotNull(),
            )
            new_failures = updates.filter(is_failure).select(*self._FAILURE.names)
            pass_update = struct("last_pass").alias("news")
            passes = updates.filter(~is_failure).select("vehicle_id", pass_update)
            failures = self.unsettled(batch_id).union(new_failures)
            failure_status = lookup_join(
                failures, passes, ["vehicle_id"], "left", salt_by=["src_order"]
            )
            is_resolved = (_event_order_key() < col("news.last_pass")).eqNullSafe(True)
            failure_status = materialise(
                failure_status.withColumn("is_open", ~is_resolved)
            )

            summaries = _summarise_open_failures(
                failure_status.filter(col("news").isNotNull())
            )
            run_concurrently(
                self.spark,
                lambda: self._unsettled.write(
                    failure_status.filter("is_open"), batch_id % 2
                ),
                lambda: self.open.upsert(
                    summaries, batch_id, remove=col("n_failures") == 0
                ),
            )

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        inspections = filter_valid_dates(
            records.dropna(subset=["vehicle_id", "decision"])
        )
        last_pass = F.max(when(~failed(), _event_order_key())).alias("last_pass")
        failures = inspections.filter(failed()).select(*self._FAILURE.names)
        passes = inspections.groupBy("vehicle_id").agg(last_pass)
        updates = failures.unionByName(passes, allowMissingColumns=True)
        return updates.writeStream.outputMode("update").foreachBatch(self.add_batch)


def _event_order_key() -> Column:
    return struct("inspection_day", "src_order")


def _summarise_open_failures(failures: DataFrame) -> DataFrame:
    """Aggregate failures to one row per vehicle; ``n_failures`` is 0 if all are resolved."""
    is_open = col("is_open")
    return failures.groupBy("vehicle_id").agg(
        count_if(is_open).alias("n_failures"),
        F.min(when(is_open, col("inspection_day"))).alias("open_since"),
        F.max("inspection_day").alias("last_failed_on"),
        max_by("station_code", _event_order_key()).alias("station_code"),
    )
