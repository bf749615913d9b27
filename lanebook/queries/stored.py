"""Queries on previously loaded tables. Changes are written to a copy, never to the input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from lanebook.operators.keys import check_keys
from lanebook.operators.rows import create_literal_df
from lanebook.plans import market, model, repair, returns
from lanebook.plans.merge import merge_records
from lanebook.queries import inputs
from lanebook.runtime.scratch import scratch_path
from lanebook.schema import (
    LONG,
    MODEL_SCHEMAS,
    PRIMARY_KEY,
    TEXT,
    columns,
    concat_schemas,
)
from lanebook.sources.database import Database, embedded_database
from lanebook.sources.dataset import read_records, read_stored_model, read_table
from lanebook.sources.tables import ParquetTable

DATABASE_SETTING = "spark.lanebook.databaseUrl"

_HISTORY_SCHEMA = concat_schemas(
    columns(origin=TEXT, source_id=LONG), MODEL_SCHEMAS["inspections"][2:]
)


def merge_into_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned records into the seven stored tables twice to demonstrate idempotency.

    Existing rows keep their keys, and new rows reference them where possible. Returns each table's
    initial row count, the number of rows inserted and the row count after both merges.
    """
    records = inputs.cleaned_records(spark, data_dir)
    stored_tables = read_stored_model(spark, data_dir)
    target = model.write_model(spark, stored_tables, scratch_path(spark, "model"))
    added_counts = merge_records(records, target)
    merge_records(records, target)

    def count_rows(tables: model.Tables, alias: str) -> DataFrame:
        return model.compute_table_stats(tables).select(
            "table_name", col("n_rows").alias(alias)
        )

    before_df = count_rows(stored_tables, "n_before")
    after_df = count_rows(model.read_model(target), "n_after")
    added_df = create_literal_df(
        spark, added_counts.items(), columns(table_name=TEXT, n_added=LONG)
    )
    return before_df.join(added_df, "table_name").join(after_df, "table_name")


def upsert_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new vehicles and leave existing rows unchanged.

    Returns the full vehicles table, with ``is_new`` flagging the inserted rows.
    """
    return _merge_into_table_copy(
        spark, data_dir, "vehicles", inputs.cleaned_records(spark, data_dir)
    )


def extend_defect_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new defect codes while preserving existing surrogate keys.

    Existing foreign keys stay valid. New keys start after the current maximum.
    """
    return _merge_into_table_copy(
        spark, data_dir, "defects", inputs.usable_records(spark, data_dir)
    )


def append_history_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table of stored and new inspection results with an idempotent full refresh.

    ``origin`` and ``source_id`` identify each row's source inspection or record. The two inputs
    have different column orders, so columns are resolved by name.
    """
    stored_df = read_table(spark, data_dir, "stored_inspections").withColumns(
        {"origin": lit("stored"), "source_id": col("inspection_id")}
    )
    new_df = read_records(spark, data_dir).withColumns(
        {"origin": lit("new"), "source_id": col("src_order")}
    )
    history = ParquetTable(spark, scratch_path(spark, "history"), _HISTORY_SCHEMA)
    for _ in range(2):
        history.create()
        history.replace(stored_df)
        history.append(new_df)
    return history.read()


def check_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of key constraints and join key uniqueness in the stored model.

    Returns one row per check, including checks with no violations. Nulls are counted separately.
    """
    checks = check_keys(
        read_stored_model(spark, data_dir), model.DECLARED_KEYS + model.UNIQUE_JOIN_KEYS
    )
    return checks.withColumn("table_name", concat(lit("stored_"), "table_name"))


def flatten_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the stored model into one flat record per inspection.

    This lets the report run on earlier years. Rows with unmatched foreign keys are kept with nulls.
    """
    return model.flatten(read_stored_model(spark, data_dir))


def repair_repeated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored tables after a repeated load and return the remaining inspections.

    Each inspection keeps the smallest key among its duplicates and the union of their defects.
    """
    deduped_tables = repair.deduplicate_tables(read_stored_model(spark, data_dir))
    target = model.write_model(spark, deduped_tables, scratch_path(spark, "repaired"))
    inspections = deduped_tables["inspections"].select(
        "inspection_id", "station_employee_id", col("n_copies").alias("n_merged")
    )
    return repair.with_defect_ids(inspections, target["inspection_defects"].read())


def publish_model_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored tables to a relational database twice and return its table statistics.

    Set the database URL with ``spark.lanebook.databaseUrl``. If unset, a local session falls back
    to an embedded database.
    """
    url = spark.conf.get(DATABASE_SETTING, None)
    database = (
        Database(url)
        if url
        else embedded_database(spark, scratch_path(spark, "database"))
    )
    stored_tables = read_stored_model(spark, data_dir)
    model.publish_model(spark, stored_tables, database)
    return model.compute_table_stats(
        model.publish_model(spark, stored_tables, database)
    ).drop("min_id")


def station_change_since_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's volume and failure rate between the new records and the stored year.

    Both sides count distinct inspections, so duplicates and alternate station names do not distort
    the comparison. ``presence`` marks each station as new, closed or continuing.
    """
    stored_inspections = model.join_inspection_stations(
        read_stored_model(spark, data_dir)
    )
    return market.compare_station_metrics(
        stored_inspections, read_records(spark, data_dir)
    )


def station_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles by their last stored station and their first station in the new records.

    The former is null for new vehicles, and the latter is null for vehicles that did not return.
    """
    return returns.customer_flows(
        read_stored_model(spark, data_dir), read_records(spark, data_dir)
    )


def recurring_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each defect's recurrence rate with its rate on vehicles that did not have it before.

    Includes only vehicles inspected again after their last stored inspection.
    """
    stored_tables = read_stored_model(spark, data_dir)
    return returns.recurring_defects(stored_tables, read_records(spark, data_dir))


def _merge_into_table_copy(
    spark: SparkSession, data_dir: str, table: str, records: DataFrame
) -> DataFrame:
    """Merge records twice into a copy of a stored table and return it with an ``is_new`` flag."""
    stored_df = read_table(spark, data_dir, f"stored_{table}")
    target = model.write_model(spark, {table: stored_df}, scratch_path(spark, "model"))
    merge_records(records, target)
    merge_records(records, target)
    existing_keys = stored_df.select(PRIMARY_KEY[table], lit(False).alias("is_new"))
    return (
        target[table]
        .read()
        .join(existing_keys, PRIMARY_KEY[table], "left")
        .fillna({"is_new": True})
    )
