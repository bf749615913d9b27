"""Data quality checks that report what cleaning and loading drop, merge or duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    size,
)

from lanebook.functions.text import is_blank
from lanebook.operators.joins import join_on, lookup_join
from lanebook.operators.rows import violated_rules, stack_columns
from lanebook.operators.shares import most_frequent
from lanebook.plans.normalise import STATION_EMPLOYEE_KEY
from lanebook.plans.records import (
    all_not_null,
    inspection_day,
    is_usable,
    filter_usable,
)
from lanebook.runtime.parallel import run_concurrently
from lanebook.runtime.scratch import materialise
from lanebook.schema import INSPECTION_KEY, VEHICLE_ATTRIBUTES, VISIT_KEY
from lanebook.sources.tables import replace_table


def with_broken_rules(records: DataFrame) -> DataFrame:
    """Add ``broken_rules``, listing why a record would be dropped, unlinked or omitted from rates."""
    rules = {
        "blank_model": is_blank(col("model")),
        "blank_body_type": is_blank(col("body_type")),
        "no_station": col("station_code").isNull(),
        "no_employee": col("employee_id").isNull(),
        "no_vehicle": col("vehicle_id").isNull(),
        "no_decision": col("decision").isNull(),
        "no_date": col("inspected_on").isNull(),
        "bad_date": col("inspected_on").isNotNull() & inspection_day().isNull(),
    }
    return records.withColumn("broken_rules", violated_rules(rules))


def quarantine_invalid_records(
    records: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid and invalid records to separate tables, and return the quarantine table."""
    validated = with_broken_rules(records)
    is_valid = size("broken_rules") == 0
    _, quarantine = run_concurrently(
        records.sparkSession,
        lambda: replace_table(
            validated.filter(is_valid).drop("broken_rules"), valid_path
        ),
        lambda: replace_table(validated.filter(~is_valid), quarantine_path),
    )
    return quarantine


def find_attribute_conflicts(records: DataFrame) -> DataFrame:
    """Return one row per vehicle and attribute with conflicting values, counting null as a value.

    Most vehicles have no conflicts and are filtered out before the attributes are unpivoted.
    """
    vehicle_variants = materialise(
        records.dropna(subset="vehicle_id")
        .groupBy("vehicle_id", *VEHICLE_ATTRIBUTES)
        .agg(
            count("*").alias("n"),
            F.min("src_order").alias("first"),
            F.max("src_order").alias("last"),
        )
    )
    conflicting_ids = (
        vehicle_variants.groupBy("vehicle_id")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    conflicting_variants = lookup_join(
        vehicle_variants, materialise(conflicting_ids), ["vehicle_id"], "left_semi"
    )
    unpivoted = stack_columns(
        conflicting_variants,
        VEHICLE_ATTRIBUTES,
        "text",
        ["vehicle_id", "n", "first", "last"],
    )
    value_stats = unpivoted.groupBy("vehicle_id", "column_name", "text").agg(
        F.sum("n").alias("n"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    attribute_stats = value_stats.groupBy("vehicle_id", "column_name").agg(
        count("*").alias("n_values"),
        min_by("text", "first").alias("first_text"),
        max_by("text", "last").alias("last_text"),
        (F.sum("n") - min_by("n", "first")).alias("n_overruled"),
    )
    return attribute_stats.filter(col("n_values") > 1)


def find_name_conflicts(records: DataFrame) -> DataFrame:
    """For station codes with several names, return each name's date range and the most used name."""
    station_records = records.dropna(subset="station_code")
    name_stats = materialise(
        station_records.groupBy("station_code", "station_name").agg(
            count("*").alias("n"),
            F.min(inspection_day()).alias("first_day"),
            F.max(inspection_day()).alias("last_day"),
        )
    )
    code_stats = name_stats.groupBy("station_code").agg(
        count("*").alias("n_names"), most_frequent("station_name").alias("usual_name")
    )
    return lookup_join(
        name_stats, code_stats.filter(col("n_names") > 1), ["station_code"]
    )


def trace_lineage(records: DataFrame, exact: bool = False) -> DataFrame:
    """Match each cleaned record to its visit's inspections, with ``linked`` false if unmatched.

    The load joins on the visit key only, so a test and its same-day re-test match each other's
    inspections. With ``exact``, the decision and kind must also match.
    """
    has_visit_key = all_not_null(*VISIT_KEY)
    station_names = (
        records.select("station_code", "station_name")
        .dropna(subset="station_code")
        .distinct()
    )
    record_keys = records.filter(has_visit_key).select("src_order", *INSPECTION_KEY)
    matches = lookup_join(record_keys, materialise(station_names), ["station_code"])
    if not exact:
        inspections = materialise(record_keys.drop("src_order").distinct())
        matches = lookup_join(matches.drop("decision", "kind"), inspections, VISIT_KEY)
    linked = matches.select(
        "src_order", lit(True).alias("linked"), "station_name", "decision", "kind"
    )
    # A record with a complete visit key always matches the inspection derived from it.
    unlinked = records.filter(~has_visit_key).select(
        "src_order", lit(False).alias("linked")
    )
    return linked.unionByName(unlinked, allowMissingColumns=True)


def reconcile(records: DataFrame) -> DataFrame:
    """Reconcile the counts of raw records, reported rows and stored facts per station code."""
    is_reported = is_usable()
    has_unlinked_defects = col("defects").isNotNull() & ~all_not_null(*VISIT_KEY)
    counts_by_name = records.groupBy("station_code", "station_name").agg(
        count("*").alias("n_raw"),
        count_if(is_reported).alias("n_reported"),
        count_if(is_reported & ~all_not_null(*STATION_EMPLOYEE_KEY)).alias("n_unkeyed"),
        count_if(is_reported & has_unlinked_defects).alias("n_lost_lists"),
    )
    counts_by_code = counts_by_name.groupBy("station_code").agg(
        *(F.sum(name).alias(name) for name in counts_by_name.columns[2:]),
        count_if(col("n_reported") > 0).alias("n_names"),
    )
    inspections = (
        filter_usable(records)
        .dropna(subset=STATION_EMPLOYEE_KEY)
        .select(*INSPECTION_KEY)
        .distinct()
    )
    inspection_counts = inspections.groupBy("station_code").count()
    n_distinct = coalesce("count", lit(0))
    return join_on(counts_by_code, inspection_counts, ["station_code"], "left").select(
        "station_code",
        "n_raw",
        "n_reported",
        "n_names",
        "n_unkeyed",
        (col("n_reported") - col("n_unkeyed") - n_distinct).alias("n_collapsed"),
        (n_distinct * col("n_names")).alias("n_facts"),
        "n_lost_lists",
    )
