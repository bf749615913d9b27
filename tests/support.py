"""Helpers for building small inputs and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from lanebook.operators.joins import BROADCAST_LIMIT_SETTING
from lanebook.operators.rows import create_literal_df
from lanebook.schema import ORDERED_RECORD_SCHEMA
from lanebook.sources.dataset import SCHEMAS

# Disable broadcast joins and adaptive partition coalescing.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

DEFAULT_RECORD = {
    "station_name": "North",
    "station_code": "A",
    "employee_id": 1,
    "inspected_on": "2023-01-01",
    "kind": "REGULAR",
    "decision": "KORRAS",
    "defects": None,
    "vehicle_id": 10,
    "first_reg_year": 2001,
    "make": "ACME",
    "model": "X1",
    "category": "M1",
    "body_type": "SEDAN",
}


def table(spark, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_literal_df(spark, rows, StructType.fromDDL(ddl))


def make_record_rows(overrides) -> list[tuple]:
    """Build one default record per dict of overrides; ``src_order`` is sequential unless set."""
    records = (
        {"src_order": i, **DEFAULT_RECORD, **override}
        for i, override in enumerate(overrides, 1)
    )
    return [tuple(record.values()) for record in records]


def make_records_df(spark, *overrides: dict) -> DataFrame:
    return create_literal_df(spark, make_record_rows(overrides), ORDERED_RECORD_SCHEMA)


def make_landing_rows(file_name: str, text: str, day: int = 1) -> list[tuple]:
    """Build the landing table rows for one file delivery."""
    landed_at = datetime(2023, 1, day)
    return [
        (file_name, landed_at, line_no, line)
        for line_no, line in enumerate(text.split("\n"), 1)
    ]


def make_landing_df(spark, **file_contents: str) -> DataFrame:
    """Create a landing DataFrame with one delivery per ``file_name=text`` argument."""
    rows = [
        row
        for name, text in file_contents.items()
        for row in make_landing_rows(name, text)
    ]
    return create_literal_df(spark, rows, SCHEMAS["landing_lines"])


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return (value is None, round(value, 9) if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


@contextmanager
def session_settings(spark, values: dict[str, str]):
    """Temporarily set Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def plan_of(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and float rounding errors."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            value_pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            for index, (actual_value, expected_value) in enumerate(value_pairs):
                assert _close(
                    actual_value, expected_value
                ), f"{name} in {actual.slice(index, 1).to_pylist()}"


def _get_column_types(arrow_table: pa.Table) -> list[tuple]:
    types = [
        [t.value_type] if pa.types.is_list(t) else t for t in arrow_table.schema.types
    ]
    return list(zip(arrow_table.column_names, types, strict=True))


def _sort_table(arrow_table: pa.Table) -> pa.Table:
    """Sort the table by its non-floating-point columns, which always include a key."""
    sort_keys = {
        name: (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_list(column.type)
            else column
        )
        for name, column in zip(
            arrow_table.column_names, arrow_table.columns, strict=True
        )
        if not pa.types.is_floating(column.type)
    }
    return arrow_table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _close(a, b) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b


@contextmanager
def stored_steps():
    """Capture every DataFrame written to Parquet inside the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield written_dfs
