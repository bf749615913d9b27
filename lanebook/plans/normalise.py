"""Normalise flat records into the tables of the relational model.

Each builder takes the cleaned records, with ``src_order``, and the keyed rows of its upstream
tables. For tables with a surrogate key, it returns distinct rows with ``first_seen`` and no key
yet: a full load assigns keys to all rows, a merge only to new ones.

Stations are distinct (name, code) pairs, but records join to them on code alone. A code with two
names therefore has its inspections duplicated under both.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct

from lanebook.operators import dimensions
from lanebook.operators.joins import lookup_join
from lanebook.operators.rows import split_explode
from lanebook.operators.spreading import aggregate_by_key
from lanebook.runtime.parallel import in_background
from lanebook.runtime.scratch import materialise
from lanebook.schema import (
    DEFECT_SEPARATOR,
    INSPECTION_KEY,
    PARENT_TABLES,
    VEHICLE_ATTRIBUTES,
    VERDICT_COLUMNS,
    VISIT_KEY,
)

Tables = Mapping[str, DataFrame]

# Natural key identifying one inspector at one station.
STATION_EMPLOYEE_KEY = ["station_code", "employee_id"]

_STATION_EMPLOYEE_LOOKUP = "posts"


def vehicle_rows(records: DataFrame, _: Tables | None = None) -> DataFrame:
    def deduplicate_vehicles(df: DataFrame) -> DataFrame:
        return dimensions.deduplicate_keep_first(
            df, "vehicle_id", VEHICLE_ATTRIBUTES, "src_order"
        )

    return aggregate_by_key(
        records.dropna(subset="vehicle_id"), ["vehicle_id"], deduplicate_vehicles
    ).drop("src_order")


def station_rows(records: DataFrame, _: Tables | None = None) -> DataFrame:
    return dimensions.distinct_values(
        records, ["station_name", "station_code"], "src_order"
    )


def employee_rows(records: DataFrame, _: Tables | None = None) -> DataFrame:
    return dimensions.distinct_keys(records, "employee_id")


def defect_rows(records: DataFrame, _: Tables | None = None) -> DataFrame:
    """Return distinct defect codes, including the empty code and those with no inspection."""
    return dimensions.distinct_tokens(
        records, "defects", DEFECT_SEPARATOR, "defect_code", "src_order"
    )


def station_employee_rows(records: DataFrame, built: Tables) -> DataFrame:
    station_employees = dimensions.distinct_values(
        records.dropna(subset=STATION_EMPLOYEE_KEY), STATION_EMPLOYEE_KEY, "src_order"
    )
    stations = built["stations"].select("station_code", "station_id").dropna()
    joined = lookup_join(station_employees, stations, ["station_code"])
    return joined.select("employee_id", "station_id", "first_seen")


def inspection_rows(records: DataFrame, built: Tables) -> DataFrame:
    """Deduplicate records into inspections, dropping those missing a station code or inspector."""
    keyed = _with_station_employee_key(
        records.select("src_order", *INSPECTION_KEY), built
    )
    dedup_cols = ["station_employee_id", *VERDICT_COLUMNS]
    deduplicate = partial(
        dimensions.distinct_values, values=dedup_cols, order="src_order"
    )
    return aggregate_by_key(keyed, dedup_cols, deduplicate)


def inspection_defect_rows(records: DataFrame, built: Tables) -> DataFrame:
    return build_defect_links(records, built).drop("exact_match")


def build_defect_links(
    records: DataFrame, built: Tables, carry: Sequence[str] = ()
) -> DataFrame:
    """Link each record's defects to every inspection of its visit, regardless of decision and kind.

    A passed re-test thus inherits the defects of that day's failed test. ``exact_match`` is true if
    any source record of the link has the same decision and kind as the inspection. ``carry`` lists
    inspection columns to pass through to the output, which avoids a second join.
    """
    decision_and_kind = struct("decision", "kind")
    defect_lists = records.dropna(subset=list(VISIT_KEY)).select(
        "src_order", *VISIT_KEY, decision_and_kind.alias("own"), "defects"
    )
    # vehicle_id comes first because sorting is fastest with a high-cardinality leading column.
    join_keys = ["vehicle_id", "station_employee_id", "inspected_on"]

    def get_distinct_defects(df: DataFrame) -> DataFrame:
        keyed_defects = lookup_join(
            explode_defects(df), built["defects"], ["defect_code"]
        )
        return dimensions.distinct_values(
            keyed_defects, [*join_keys, "own", "defect_id"], "src_order"
        )

    # Explode the defect lists after the shuffle, once co-partitioned with their visit's inspections.
    keyed_lists = _with_station_employee_key(
        defect_lists.dropna(subset="defects"), built
    )
    visit_defects = aggregate_by_key(
        keyed_lists,
        join_keys,
        get_distinct_defects,
        more_rows=built["inspections"].count(),
    )
    inspections = built["inspections"].hint("merge")
    # inspection_id determines the join keys, but grouping by them too reuses the join's partitioning.
    dependent_cols = dict.fromkeys([*join_keys, *carry])
    links = visit_defects.join(inspections, join_keys).groupBy(
        *dependent_cols, "defect_id", "inspection_id"
    )
    return links.agg(
        F.min("first_seen").alias("first_seen"),
        bool_or(col("own") == decision_and_kind).alias("exact_match"),
    ).select("defect_id", "inspection_id", "first_seen", "exact_match", *carry)


def explode_defects(records: DataFrame) -> DataFrame:
    """Explode each record's defect list into rows with ``code_no`` and a trimmed ``defect_code``."""
    return split_explode(records, "defects", DEFECT_SEPARATOR, "defect_code", "code_no")


def resolve_station_employees(tables: Tables) -> DataFrame:
    """Return each station-employee key with its employee and its station, null if unmatched."""
    resolved = lookup_join(
        tables["station_employees"], tables["stations"], ["station_id"], "left"
    )
    return resolved.select("station_employee_id", "station_name", *STATION_EMPLOYEE_KEY)


def _with_station_employee_key(records: DataFrame, built: Tables) -> DataFrame:
    key_lookup = (
        built[_STATION_EMPLOYEE_LOOKUP]
        if _STATION_EMPLOYEE_LOOKUP in built
        else resolve_station_employees(built)
    )
    return lookup_join(
        records,
        key_lookup.drop("station_name"),
        STATION_EMPLOYEE_KEY,
        salt_by=["src_order"],
    ).drop(*STATION_EMPLOYEE_KEY)


BUILDERS: dict[str, Callable[[DataFrame, Tables], DataFrame]] = {
    "stations": station_rows,
    "employees": employee_rows,
    "defects": defect_rows,
    "vehicles": vehicle_rows,
    "station_employees": station_employee_rows,
    "inspections": inspection_rows,
    "inspection_defects": inspection_defect_rows,
}

# Direct and indirect build dependencies of each table. Tables are listed in topological order.
_DEPENDENCIES = {
    "stations": (),
    "employees": (),
    "vehicles": (),
    "defects": (),
    "station_employees": ("stations", "employees"),
    "inspections": ("stations", "station_employees"),
    "inspection_defects": ("stations", "station_employees", "inspections", "defects"),
}

# These tables need only the first record per station name, station code and inspector.
_STAFF_TABLES = {"stations", "employees", "station_employees"}

# These tables share the ``resolve_station_employees`` lookup, which is materialised once for both.
_FACT_TABLES = {"inspections", "inspection_defects"}


def build_tables(
    records: DataFrame,
    table_names: Collection[str],
    write_table: Callable[[str, DataFrame], DataFrame],
    completed_tables: Tables | None = None,
) -> dict[str, DataFrame]:
    """Build the named tables in dependency order, reusing ``completed_tables``, and return them all.

    ``write_table(name, df)`` writes a builder's rows and returns them with their keys. Each build
    starts once its dependencies are ready, and a table is written after every table it references.
    """
    staff_tables = _STAFF_TABLES.intersection(table_names)
    result_getters = {
        name: partial(dict.get, completed_tables, name)
        for name in completed_tables or {}
    }

    def get_first_staff_records() -> DataFrame:
        first_records = dimensions.distinct_values(
            records, ["station_name", *STATION_EMPLOYEE_KEY], "src_order"
        )
        return materialise(first_records.withColumnRenamed("first_seen", "src_order"))

    def wait_for_tables(required_names: Collection[str]) -> Tables:
        return {
            name: result_getters[name]()
            for name in required_names
            if name in result_getters
        }

    def build_table(name: str) -> DataFrame:
        source = get_staff_records() if name in staff_tables else records
        lookups = [_STATION_EMPLOYEE_LOOKUP] if name in _FACT_TABLES else []
        df = BUILDERS[name](source, wait_for_tables([*_DEPENDENCIES[name], *lookups]))
        wait_for_tables(PARENT_TABLES.get(name, ()))
        return write_table(name, df)

    with in_background(records.sparkSession) as submit:
        get_staff_records = (
            submit(get_first_staff_records)
            if len(staff_tables) > 1
            else lambda: records
        )
        for name in (name for name in _DEPENDENCIES if name in table_names):
            if name in _FACT_TABLES and _STATION_EMPLOYEE_LOOKUP not in result_getters:
                result_getters[_STATION_EMPLOYEE_LOOKUP] = submit(
                    lambda: materialise(
                        resolve_station_employees(
                            wait_for_tables(_DEPENDENCIES["inspections"])
                        )
                    )
                )
            result_getters[name] = submit(partial(build_table, name))
    return wait_for_tables(_DEPENDENCIES)
