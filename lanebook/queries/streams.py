"""Queries that replay the records through streaming jobs in batches, restarting between batches.

Each batch spans all dates, as in a backfill, so jobs that keep history partition it by month.
"""

from pyspark.sql import DataFrame, SparkSession

from lanebook.queries import inputs
from lanebook.runtime.scratch import scratch_path
from lanebook.sources.dataset import read_records, read_stored_model
from lanebook.streaming.job import replay
from lanebook.streaming.loading import CleanRecordsJob, FactLoadJob, VehicleUpsertJob
from lanebook.streaming.monitoring import (
    DailyVolumeJob,
    OpenFailuresJob,
    StationRatesJob,
)


def stream_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming records with the standard recipe and write each exactly once.

    The final table matches the output of ``clean_records``.
    """
    job = CleanRecordsJob(
        spark, scratch_path(spark, "cleaning"), inputs.recipe(spark, data_dir)
    )
    return replay(read_records(spark, data_dir), job)


def stream_vehicle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vehicles, keeping the earliest record for each even if it arrives late."""
    return replay(
        read_records(spark, data_dir),
        VehicleUpsertJob(spark, scratch_path(spark, "vehicles")),
    )


def stream_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming records as fact rows, skipping those already in the stored model.

    Keys are looked up in the stored stations and inspectors. Unmatched records are quarantined.
    """
    stored_tables = read_stored_model(spark, data_dir)
    job = FactLoadJob(
        spark, scratch_path(spark, "facts"), stored_tables, period="month"
    )
    return replay(read_records(spark, data_dir), job)


def stream_station_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each station's volume and failure rate.

    All stations are included; ``supported`` flags those that meet the report's volume threshold.
    """
    return replay(
        read_records(spark, data_dir),
        StationRatesJob(spark, scratch_path(spark, "rates")),
    )


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct inspections per station and day, updating earlier days for late records.

    Redelivered records are deduplicated within and across batches.
    """
    job = DailyVolumeJob(spark, scratch_path(spark, "days"), period="month")
    return replay(read_records(spark, data_dir), job)


def stream_open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track vehicles that have failed and not passed since, handling out-of-order results.

    Each row has the start date, failure count and station of the latest failure. A pass removes it.
    """
    return replay(
        read_records(spark, data_dir),
        OpenFailuresJob(spark, scratch_path(spark, "open")),
    )
