"""Exactly-once file ingestion. The corrupt lines are synthetic test data."""

import pytest

from lanebook.plans.ingest import RawStore
from lanebook.queries import sql
from lanebook.sources.batches import BatchTable
from tests.support import (
    assert_same_table,
    make_landing_df,
    collect_rows,
    run_sql,
    session_settings,
    collect_values,
)

RAW_CSV = 'MUDEL,MARK\n 007 ,"A, ""B"""\nshort\na,b,c\n"two\nlines",NA\n,'


def test_every_line_is_either_loaded_or_quarantined(spark, tmp_path):
    store = RawStore(spark, str(tmp_path))
    assert store.ingest(make_landing_df(spark, f=RAW_CSV, page="<html>\n</html>")) == 2
    loaded_rows = collect_rows(store.rows(), "line_no", "make", "model")
    assert loaded_rows == [(2, 'A, "B"', "007"), (7, None, None)]
    assert collect_rows(store.quarantine()) == [
        ("f", 3, "too_few_fields", 1, "short"),
        ("f", 4, "too_many_fields", 3, "a,b,c"),
        ("f", 5, "quoting", None, '"two'),
        ("f", 6, "quoting", None, 'lines",NA'),
        ("page", 2, "header", None, "</html>"),
    ]


def test_multiline_ingestion_preserves_quoted_line_breaks(spark, tmp_path):
    store = RawStore(spark, str(tmp_path))
    store.ingest(make_landing_df(spark, f=RAW_CSV), multiline=True)
    assert collect_values(store.rows(), "model") == ["007", "two\nlines", None]
    assert collect_values(store.quarantine(), "line_no") == [3, 4]


def test_ingest_folder_loads_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store = RawStore(spark, str(tmp_path / "raw"))
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("MARK\nfirst\n")
    assert store.ingest_folder(str(landing_dir)) == 1
    (landing_dir / "a.csv").write_text("MARK\ndelivered again\n")
    assert store.ingest_folder(str(landing_dir)) == 0
    (landing_dir / "b.csv").write_text("MARK\nsecond\n")
    assert store.ingest_folder(str(landing_dir)) == 1
    assert collect_rows(store.rows(), "file_name", "make") == [
        ("a.csv", "first"),
        ("b.csv", "second"),
    ]


def test_file_ingestion_matches_reference_sql_on_landing_table(
    spark, tmp_path, sample_data
):
    deliveries = run_sql(
        sample_data,
        """SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_no) AS content
        FROM landing_lines GROUP BY file_name, landed_at
        QUALIFY landed_at = min(landed_at) OVER (PARTITION BY file_name)""",
    )
    landing_dir = tmp_path / "landing"
    store = RawStore(spark, str(tmp_path / "raw"))
    landing_dir.mkdir()
    for delivery in deliveries.to_pylist():
        (landing_dir / delivery["file_name"]).write_bytes(delivery["content"].encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        store.ingest_folder(str(landing_dir))

    actual_by_query = {
        "ingest_landed_files": store.rows(),
        "quarantine_bad_lines": store.quarantine(),
    }
    for query, df in actual_by_query.items():
        expected = run_sql(sample_data, sql.load_statements()[query])
        assert_same_table(df.drop("line").toArrow(), expected)


def test_failed_ingestion_commits_no_rows_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    store = RawStore(spark, str(tmp_path))
    landing_df = make_landing_df(spark, f="MARK\na")
    original_write = BatchTable.write

    def fail_on_ledger_write(table, df, batch_no):
        if table.path.endswith("loaded_files"):
            raise OSError("disk full")
        original_write(table, df, batch_no)

    monkeypatch.setattr(BatchTable, "write", fail_on_ledger_write)
    with pytest.raises(OSError, match="disk full"):
        store.ingest(landing_df)
    assert collect_rows(store.rows()) == []
    monkeypatch.undo()
    store.ingest(landing_df)
    assert collect_values(store.rows(), "make") == ["a"]
