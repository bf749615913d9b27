"""Tests for republished files, with hand-computed results. The corrupt deliveries are synthetic."""

import pytest

from lanebook.operators.rows import create_literal_df
from lanebook.plans.corrections import CorrectedStore
from lanebook.sources.batches import BatchTable
from lanebook.sources.dataset import SCHEMAS
from tests.support import make_landing_rows, collect_rows

DELIVERIES = [
    ("a", "MARK,MUDEL\nACME,X1\nACME,X1\nBOLT,Z"),
    ("b", "MARK\nQ"),
    ("a", 'MUDEL,MARK\n Z ,"BOLT"\nX1,ACME\nX1,ACME'),
    ("a", "<html>\nBad gateway"),
    ("a", "MARK,MUDEL\nACME,X1\nNOVA,\ncut off"),
]
EXPECTED_CHANGES = [
    ("a", 1, "ACME", 0, 2),
    ("a", 1, "BOLT", 0, 1),
    ("a", 4, "ACME", 2, 1),
    ("a", 4, "BOLT", 1, 0),
    ("a", 4, "NOVA", 0, 1),
    ("b", 1, "Q", 0, 1),
]


def make_deliveries_df(spark, days):
    rows = [
        row for day in days for row in make_landing_rows(*DELIVERIES[day - 1], day=day)
    ]
    return create_literal_df(spark, rows, SCHEMAS["landing_lines"])


def assert_store_complete(store):
    columns = ("file_name", "delivery_no", "make", "n_before", "n_after")
    assert collect_rows(store.changes(), *columns) == EXPECTED_CHANGES
    assert collect_rows(store.rows(), "file_name", "make") == [
        ("a", "ACME"),
        ("a", "NOVA"),
        ("b", "Q"),
    ]
    assert collect_rows(store.quarantine(), "line") == [("Bad gateway",), ("cut off",)]


def test_apply_processes_all_deliveries_and_is_idempotent(spark, tmp_path):
    store = CorrectedStore(spark, str(tmp_path))
    assert collect_rows(store.rows()) == []
    assert [store.apply(make_deliveries_df(spark, range(1, 6))) for _ in range(2)] == [
        5,
        0,
    ]
    assert_store_complete(store)


def test_incremental_runs_match_single_run_after_failure(spark, tmp_path, monkeypatch):
    store = CorrectedStore(spark, str(tmp_path))
    original_write = BatchTable.write
    store.apply(make_deliveries_df(spark, [1, 2]))

    def fail_on_ledger_write(table, df, batch_no):
        if table.path.endswith("deliveries"):
            raise OSError("cluster lost")
        original_write(table, df, batch_no)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cluster lost"):
        patch.setattr(BatchTable, "write", fail_on_ledger_write)
        store.apply(make_deliveries_df(spark, range(1, 6)))
    assert store.apply(make_deliveries_df(spark, range(1, 6))) == 3
    assert_store_complete(store)


def test_stale_delivery_is_ignored(spark, tmp_path):
    store = CorrectedStore(spark, str(tmp_path))
    for day in (5, 1):
        store.apply(make_deliveries_df(spark, [day]))
    for df in (store.rows(), store.changes()):
        assert collect_rows(df, "make") == [("ACME",), ("NOVA",)]
