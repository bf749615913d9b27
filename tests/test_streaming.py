from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from lanebook.recipes.steps import MassEdit
from lanebook.schema import LONG, MODEL_SCHEMAS, TEXT, columns
from lanebook.streaming.history import DatePartitionedHistory
from lanebook.streaming.job import read_record_stream
from lanebook.streaming.loading import CleanRecordsJob, FactLoadJob, VehicleUpsertJob
from lanebook.streaming.monitoring import (
    DailyVolumeJob,
    OpenFailuresJob,
    StationRatesJob,
)
from lanebook.streaming.sinks import KeyedTable
from tests.support import (
    make_records_df,
    collect_rows,
    session_settings,
    table,
    collect_values,
)

FAILED_DECISION = {"decision": "UNFIT"}


@pytest.fixture
def feed(spark, tmp_path):
    """Yield a function that writes records, runs a job on all available input and returns its result."""
    input_dir = str(tmp_path / "inbox")
    src_orders = count(100)

    def process_records(job, *overrides):
        batch_df = make_records_df(
            spark,
            *({"src_order": next(src_orders), **override} for override in overrides),
        )
        if overrides:
            batch_df.coalesce(1).write.mode("append").parquet(input_dir)
        job.catch_up(read_record_stream(spark, input_dir, max_files=1))
        return job.result()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield process_records


def crash_after_first_write(monkeypatch, job, method_name: str = "add_batch") -> None:
    """Inject one failure after a batch is written but before it is committed, so Spark replays it."""

    def write_then_crash(*args):
        monkeypatch.undo()
        getattr(job, method_name)(*args)
        raise OSError("lost before the commit")

    monkeypatch.setattr(job, method_name, write_then_crash)


def make_date_override(day: int) -> dict:
    return {"inspected_on": f"2023-01-{day:02}"}


def test_keyed_table_upserts_and_deletes_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), columns(key=TEXT, n=LONG), ["key"], snapshot_every=2
    )
    batches = [{"a": 1, None: 1, "b": 1}, {"a": 2, "b": 0}, {None: 3}, {"b": 4, "a": 0}]
    for batch_id in (0, 1, 1, 2, 3):
        batch_df = table(spark, "key string, n long", batches[batch_id].items())
        keyed_table.upsert(batch_df, batch_id, remove=col("n") == 0)
    assert collect_rows(keyed_table.read(before=0)) == []
    assert collect_rows(keyed_table.read(before=3)) == [("a", 2), (None, 3)]
    assert collect_rows(keyed_table.read()) == [("b", 4), (None, 3)]
    assert all("snapshots/batch=3" in file for file in keyed_table.read().inputFiles())


def test_cleaning_without_new_input_adds_no_rows(spark, tmp_path, feed):
    job = CleanRecordsJob(
        spark, str(tmp_path / "job"), [MassEdit("MARK", {"ACME": "BOLT"})]
    )
    feed(job, {}, {})
    assert collect_values(feed(job), "make") == ["BOLT", "BOLT"]


def test_running_job_processes_new_files_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = DailyVolumeJob(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    query = job.start(
        read_record_stream(spark, str(input_dir)), every="100 milliseconds"
    )
    try:
        for n in (1, 2):
            make_records_df(spark, {"vehicle_id": n}).write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
            assert collect_values(job.result(), "n") == [n]
    finally:
        query.stop()


def test_vehicle_upsert_keeps_earliest_record_when_it_arrives_late(
    spark, tmp_path, feed
):
    job = VehicleUpsertJob(spark, str(tmp_path / "job"))
    feed(job, {"src_order": 5})
    feed(job, {"src_order": 2, "make": None}, {"src_order": 9})
    vehicles_df = feed(job, {"src_order": 3})
    assert collect_rows(vehicles_df, "first_src_order", "make") == [(2, None)]


def test_station_rates_do_not_double_count_replayed_batch(
    spark, tmp_path, feed, monkeypatch
):
    job = StationRatesJob(spark, str(tmp_path / "job"), support_above=1)
    assert collect_rows(feed(job, {})) == [("A", 1, 1, 0, 0.0, False)]
    crash_after_first_write(monkeypatch, job.stations, "upsert")
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        feed(job, FAILED_DECISION)
    assert collect_rows(feed(job)) == [("A", 2, 2, 1, 0.5, True)]


def test_late_records_update_daily_volume_exactly_once(
    spark, tmp_path, feed, monkeypatch
):
    job = DailyVolumeJob(spark, str(tmp_path / "job"))
    feed(
        job,
        make_date_override(1),
        {"inspected_on": "2999-01-01"},
        make_date_override(32),
    )
    crash_after_first_write(monkeypatch, job)
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        feed(
            job,
            make_date_override(1),
            make_date_override(1) | FAILED_DECISION,
            {"inspected_on": None},
        )
    assert collect_rows(feed(job)) == [
        ("A", date(2023, 1, 1), 2, 1),
        ("A", date(2999, 1, 1), 1, 0),
    ]
    assert collect_values(job.undated.read(), "inspected_on") == ["2023-01-32", None]


def test_fact_load_deduplicates_facts_and_quarantines_unmatched_records(
    spark, tmp_path, feed, monkeypatch
):
    rows = {
        "stations": [(1, "North", "A")],
        "station_employees": [(7, 1, 1)],
        "inspections": [(1, 7, None, "KORRAS", None, "REGULAR")],
    }
    stored_tables = {
        name: table(spark, MODEL_SCHEMAS[name].toDDL(), rows[name]) for name in rows
    }
    job = FactLoadJob(spark, str(tmp_path / "job"), stored_tables)
    feed(job, {}, {"vehicle_id": None, "inspected_on": None})
    crash_after_first_write(monkeypatch, job)
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        feed(job, {}, {"vehicle_id": 11}, {"employee_id": 2})
    assert collect_rows(feed(job), "station_employee_id", "vehicle_id") == [
        (7, 10),
        (7, 11),
    ]
    assert collect_values(job.unmatched.read(), "employee_id") == [2]


def test_late_passing_inspection_closes_only_earlier_failures(spark, tmp_path, feed):
    job = OpenFailuresJob(spark, str(tmp_path / "job"))
    result_columns = ("n_failures", "open_since")
    failures = [make_date_override(day) | FAILED_DECISION for day in (1, 5, 9)]
    assert collect_rows(feed(job, *failures), *result_columns) == [
        (3, date(2023, 1, 1))
    ]
    assert collect_rows(feed(job, make_date_override(5)), *result_columns) == [
        (1, date(2023, 1, 9))
    ]
    assert collect_rows(feed(job, make_date_override(10))) == []
    assert collect_rows(feed(job, make_date_override(2) | FAILED_DECISION)) == []
    assert collect_rows(
        feed(job, make_date_override(20) | FAILED_DECISION), *result_columns
    ) == [(1, date(2023, 1, 20))]


def test_open_failures_job_is_idempotent_on_batch_replay(
    spark, tmp_path, feed, monkeypatch
):
    job = OpenFailuresJob(spark, str(tmp_path / "job"))
    feed(
        job,
        make_date_override(1) | FAILED_DECISION,
        make_date_override(1) | FAILED_DECISION | {"vehicle_id": 11},
    )
    crash_after_first_write(monkeypatch, job)
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        feed(
            job,
            make_date_override(2),
            make_date_override(2) | FAILED_DECISION | {"vehicle_id": 11},
        )
    assert collect_rows(feed(job), "vehicle_id", "n_failures") == [(11, 2)]


def test_closed_failures_are_evicted_from_state_and_stay_closed(spark, tmp_path, feed):
    job = OpenFailuresJob(spark, str(tmp_path / "job"))
    for batch_id in range(6):
        passing_records = [
            make_date_override(batch_id + 1) | {"vehicle_id": batch_id - 1}
        ] * 5
        feed(
            job,
            make_date_override(batch_id + 1)
            | FAILED_DECISION
            | {"vehicle_id": batch_id},
            *passing_records,
        )
        assert collect_values(job.unsettled(before=batch_id + 1), "vehicle_id") == [
            batch_id
        ]
    late_failures = [
        make_date_override(1) | FAILED_DECISION | {"vehicle_id": vehicle_id}
        for vehicle_id in range(6)
    ]
    assert collect_rows(feed(job, *late_failures), "vehicle_id", "n_failures") == [
        (5, 2)
    ]


def test_catch_up_writes_plain_parquet_snapshot(spark, tmp_path, feed):
    job = VehicleUpsertJob(spark, str(tmp_path / "job"))
    assert job.vehicles.snapshot() is None
    feed(job, {"src_order": 5})
    feed(job, {"src_order": 2, "make": "BOLT"})
    assert collect_rows(spark.read.parquet(job.vehicles.snapshot()), "make") == [
        ("BOLT",)
    ]


def corrupt_parquet_files(directory) -> None:
    """Corrupt the Parquet files under a directory so that reading any of them fails the test."""
    assert [file.write_text("made-up damage") for file in directory.rglob("*.parquet")]


def test_history_prunes_partitions_when_batch_spans_many_days(spark, tmp_path):
    history = DatePartitionedHistory(
        spark, str(tmp_path), columns(on=TEXT, n=LONG), "on"
    )
    days = [str(date(2023, 1, 1) + timedelta(offset)) for offset in range(220)]
    first_batch_rows = [(day, 1) for day in (*days, None, "1.1.2023")]
    assert (
        history.add(table(spark, "on string, n long", first_batch_rows * 2), 0).count()
        == 222
    )
    for day in days[:10]:
        corrupt_parquet_files(tmp_path / f"day={day}")
    second_batch_df = table(
        spark, "on string, n long", [*first_batch_rows[10:], (days[10], 2), (None, 2)]
    )
    for _ in ("first attempt", "second attempt"):
        assert collect_rows(history.add(second_batch_df, 1)) == [
            (days[10], 2),
            (None, 2),
        ]


def test_history_compacts_partition_with_many_batches(spark, tmp_path):
    history = DatePartitionedHistory(
        spark, str(tmp_path), columns(on=TEXT, n=LONG), "on", compact_at=3
    )
    day = "2023-01-01"
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7):
        cumulative_df = table(
            spark, "on string, n long", [(day, n) for n in range(batch_id + 1)]
        )
        assert collect_rows(history.add(cumulative_df, batch_id)) == [(day, batch_id)]
        assert len(history.parts([day], before=batch_id + 1)[day]) <= 3
        if batch_id == 4:
            corrupt_parquet_files(tmp_path / f"day={day}/batch=0")


def test_monthly_history_writes_one_file_per_month_and_prunes_partitions(
    spark, tmp_path
):
    history = DatePartitionedHistory(
        spark, str(tmp_path), columns(on=TEXT, n=LONG), "on", "month", 2
    )
    daily_rows = [
        (str(date(2023, 1, 1) + timedelta(offset)), 1) for offset in range(90)
    ]
    assert history.add(table(spark, "on string, n long", daily_rows), 0).count() == 90
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    corrupt_parquet_files(tmp_path / "month=2023-01")
    for batch_id in (1, 2, 2, 3):
        existing_row = daily_rows[40 + batch_id]
        new_row = ("2023-02-28", 1 + batch_id)
        batch_df = table(spark, "on string, n long", [existing_row, new_row])
        assert collect_rows(history.add(batch_df, batch_id)) == [new_row]


def test_history_rejects_partition_granularity_change(spark, tmp_path):
    history_args = (spark, str(tmp_path), columns(on=TEXT, n=LONG), "on")
    DatePartitionedHistory(*history_args, "day").add(
        table(spark, "on string, n long", [("2023-01-01", 1)]), 0
    )
    with pytest.raises(ValueError, match="kept by day"):
        DatePartitionedHistory(*history_args, "month")
