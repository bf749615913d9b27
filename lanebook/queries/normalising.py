"""Queries that normalise flat records into the relational model, in full or per table."""

from pyspark.sql import DataFrame, SparkSession

from lanebook.operators.dimensions import with_surrogate_key
from lanebook.operators.joins import lookup_join
from lanebook.operators.ordering import number_rows
from lanebook.plans import load, model, normalise, quality
from lanebook.queries import inputs
from lanebook.runtime.scratch import scratch_path, staging_area, unique_name
from lanebook.schema import INSPECTION_KEY, MODEL_SCHEMAS
from lanebook.sources.dataset import read_records, read_table
from lanebook.sources.tables import CatalogTable, replace_table

_FACT_TABLES = ("stations", "station_employees", "inspections")


def load_cleaned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned exports into the seven model tables and return a denormalised view.

    Each inspection includes its station, inspector, vehicle make and model, and the sorted codes
    of all defects recorded during its visit.
    """
    target = model.open_model(spark, scratch_path(spark, "model"))
    tables = load.load_export(read_table(spark, data_dir, "cleaned_lines"), target)
    denormalised_df = model.denormalise_inspections(tables)
    return denormalised_df.select(
        "station_name", *INSPECTION_KEY, "make", "model", "defect_codes"
    )


def normalise_records_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial load of the cleaned records, resume it and return table statistics.

    The first run stops after the inspections table. The resumed run builds only the missing tables
    and validates keys before publishing. The result has each table's row count and key range;
    surrogate keys are consecutive from 1.
    """
    records = inputs.cleaned_records(spark, data_dir)
    target = model.open_model(spark, scratch_path(spark, "model"))
    run_id = unique_name("load")
    load.load_records(
        records, target, run_id, only=set(MODEL_SCHEMAS) - {"inspection_defects"}
    )
    tables = load.load_records(records, target, run_id)
    return model.compute_table_stats(tables).select(
        "table_name", "n_rows", "min_id", "max_id"
    )


def stage_numbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage usable records in a catalog table with consecutive row IDs in source order.

    The table is overwritten twice to show that the write is idempotent.
    """
    path = scratch_path(spark, "staged")
    table_name = unique_name("staged_records")
    with staging_area(spark):
        numbered_df = number_rows(
            inputs.usable_records(spark, data_dir), "row_id", ["src_order"]
        )
        table = CatalogTable(spark, path, numbered_df.schema, table_name)
        table.replace(numbered_df)
        table.replace(numbered_df)
    return table.read()


def vehicle_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle dimension from each vehicle's first cleaned record.

    Later records never fill in or update an attribute; see ``vehicle_attribute_conflicts``.
    """
    return _load(inputs.cleaned_records(spark, data_dir), "vehicles")["vehicles"]


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension from distinct (name, code) pairs, keyed in first-seen order.

    A code with two names produces two stations. Null is treated as a regular name or code
    value.
    """
    return _load(inputs.usable_records(spark, data_dir), "stations")["stations"]


def employee_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee dimension from distinct inspector IDs."""
    return _load(inputs.usable_records(spark, data_dir), "employees")["employees"]


def defect_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the defect dimension from distinct defect codes, keyed in first-seen order.

    Codes are trimmed but otherwise unchanged. An extra separator produces an empty code.
    """
    return _load(inputs.usable_records(spark, data_dir), "defects")["defects"]


def station_employee_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station-to-inspector bridge table, joined with station attributes.

    An inspector recorded under a station code is paired with every station that has that code.
    """
    records = inputs.usable_records(spark, data_dir)
    tables = _load(records, "stations", "employees", "station_employees")
    return lookup_join(tables["station_employees"], tables["stations"], ["station_id"])


def inspection_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated inspection fact table, joined with station and inspector attributes.

    The stored table references both only through the bridge key. Records without a station code
    or an inspector are excluded.
    """
    tables = _load(inputs.usable_records(spark, data_dir), *_FACT_TABLES)
    return model.join_inspection_stations(tables).select(
        "inspection_id", "station_name", *INSPECTION_KEY
    )


def explode_defect_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's defect list into one row per entry.

    Entries are trimmed and numbered from 1. Empty and duplicate entries are preserved.
    """
    records = inputs.usable_records(spark, data_dir)
    return normalise.explode_defects(records.select("src_order", "defects"))


def inspection_defect_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inspection-to-defect bridge table, distinguishing direct from inherited links.

    Defects link to all inspections of a visit, including re-tests. Filter on ``exact_match`` to
    count only those found by the inspection itself.
    """
    records = inputs.usable_records(spark, data_dir)
    tables = _load(records, "defects", *_FACT_TABLES)
    inspection_columns = MODEL_SCHEMAS["inspections"].names[1:]
    links = normalise.build_defect_links(records, tables, carry=inspection_columns)
    keyed_links = with_surrogate_key(links, "inspection_defect_id")
    replace_table(
        keyed_links.drop(*inspection_columns), scratch_path(spark, "inspection_defects")
    )
    links_with_codes = lookup_join(keyed_links, tables["defects"], ["defect_id"])
    return model.join_inspection_stations(
        {**tables, "inspections": links_with_codes}
    ).select(
        "inspection_defect_id",
        "station_name",
        *INSPECTION_KEY,
        "defect_code",
        "exact_match"
    )


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each record to all inspections of its visit, keeping unmatched records.

    A record with a missing station code, inspector, vehicle or date is not ``linked``.
    """
    return quality.trace_lineage(inputs.usable_records(spark, data_dir))


def exact_record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each record only to inspections that also match its decision and inspection kind."""
    return quality.trace_lineage(inputs.usable_records(spark, data_dir), exact=True)


def vehicle_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes with conflicting values across a vehicle's records.

    The load keeps only the first record's values. Each row has the first value, the latest value
    and the number of records that conflict with the first.
    """
    return quality.find_attribute_conflicts(read_records(spark, data_dir))


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station codes with multiple names, which cause inspections to fan out during the load.

    The dates on which each name was used help distinguish a rename from a data entry error.
    """
    return quality.find_name_conflicts(inputs.usable_records(spark, data_dir))


def reconcile_records_and_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-station row counts across the source file, the report and the model.

    Cleaning removes records, the load drops duplicates and records with missing keys, and codes
    with multiple names cause join fan-out. Each effect is reported in its own column.
    """
    return quality.reconcile(read_records(spark, data_dir))


def _load(records: DataFrame, *table_names: str) -> dict[str, DataFrame]:
    spark = records.sparkSession
    target = model.open_model(spark, scratch_path(spark, "model"))
    return load.load_records(records, target, only=table_names)
