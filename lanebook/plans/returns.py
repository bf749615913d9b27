"""Track vehicles from the stored year's inspections into the new records.

Both analyses pre-aggregate each side to one row per vehicle, day or code. This avoids skew: a
placeholder id with a large share of the records adds only a few rows to any join or window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from lanebook.operators.joins import join_on, lookup_join
from lanebook.operators.spreading import aggregate_by_key
from lanebook.plans.model import join_inspection_stations
from lanebook.plans.normalise import Tables
from lanebook.plans.records import filter_valid_dates, defect_set
from lanebook.runtime.scratch import materialise


def customer_flows(stored: Tables, records: DataFrame) -> DataFrame:
    """Count vehicles by their last stored station and the next station they visited.

    ``from_station`` is null for a new vehicle, and ``to_station`` for one that did not return.
    ``share`` is the fraction of all vehicles with that ``from_station``. Ties between same-day
    visits are broken by the smallest station code.
    """

    def select_visits(df: DataFrame, is_old: bool) -> DataFrame:
        valid = filter_valid_dates(df.dropna(subset=["vehicle_id", "station_code"]))
        return valid.select(
            "vehicle_id", "inspection_day", "station_code", lit(is_old).alias("is_old")
        )

    visits = select_visits(join_inspection_stations(stored), True).unionByName(
        select_visits(records, False)
    )
    vehicles = (
        stored["inspections"].select("vehicle_id").union(records.select("vehicle_id"))
    )
    transitions = aggregate_by_key(
        visits, ["vehicle_id"], _station_transitions, measured=vehicles.dropna()
    )
    flows = materialise(
        transitions.groupBy("from_station", "to_station").agg(count("*").alias("n"))
    )
    totals = flows.groupBy("from_station").agg(F.sum("n").alias("total"))
    return join_on(flows, totals, ["from_station"], null_safe=True).select(
        "from_station",
        "to_station",
        col("n").alias("n_vehicles"),
        (col("n") / col("total")).alias("share"),
    )


def _station_transitions(visits: DataFrame) -> DataFrame:
    """Return the stations of each vehicle's last old visit and first subsequent new visit."""
    day, is_old, last_old_day = map(col, ("inspection_day", "is_old", "left_on"))
    daily_visits = visits.groupBy("vehicle_id", is_old, day).agg(
        F.min("station_code").alias("code")
    )
    old_day = when(is_old, day)
    with_last_old_day = daily_visits.withColumn(
        "left_on", F.max(old_day).over(Window.partitionBy("vehicle_id"))
    )
    return with_last_old_day.groupBy("vehicle_id").agg(
        max_by("code", old_day).alias("from_station"),
        min_by("code", when(last_old_day.isNull() | (day > last_old_day), day)).alias(
            "to_station"
        ),
    )


def recurring_defects(stored: Tables, records: DataFrame) -> DataFrame:
    """Compute each defect's recurrence rate and first-time rate among returning vehicles.

    A returning vehicle has records dated after its last stored inspection, and only those records
    are used. ``n_old``, ``n_new`` and ``n_both`` are vehicle counts.
    """
    inspections = filter_valid_dates(stored["inspections"].dropna(subset="vehicle_id"))
    visits = filter_valid_dates(records.dropna(subset="vehicle_id"))

    def get_latest_dates(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return df.groupBy("vehicle_id", *keys).agg(
            F.max("inspection_day").alias(output_col)
        )

    is_later = col("seen_on") > col("stored_on")
    last_stored = get_latest_dates(inspections, "stored_on")
    matched = last_stored.join(get_latest_dates(visits, "seen_on"), "vehicle_id")
    returning = materialise(matched.filter(is_later).drop("seen_on"))

    visit_defects = visits.withColumn("defect_code", explode(defect_set()))
    new_defects = (
        get_latest_dates(visit_defects, "seen_on", "defect_code")
        .join(returning, "vehicle_id")
        .filter(is_later)
    )
    links = stored["inspection_defects"].select("inspection_id", "defect_id")
    links_with_codes = lookup_join(
        links, stored["defects"].filter(col("defect_code") != ""), ["defect_id"]
    )
    inspection_defects = (
        links_with_codes.drop("defect_id").distinct().join(inspections, "inspection_id")
    )
    old_defects = (
        inspection_defects.select("vehicle_id", "defect_code")
        .distinct()
        .join(returning, "vehicle_id", "semi")
    )

    joined = old_defects.select("*", lit(True).alias("old")).join(
        new_defects.select("vehicle_id", "defect_code", lit(True).alias("new")),
        old_defects.columns,
        "full",
    )
    counts = joined.groupBy("defect_code").agg(
        count("old").alias("n_old"),
        count("new").alias("n_new"),
        count_if(col("old") & col("new")).alias("n_both"),
    )
    n_old, n_new, n_both = map(col, ("n_old", "n_new", "n_both"))
    return counts.withColumns(
        {
            "recurrence_rate": try_divide(n_both, n_old),
            "first_time_rate": try_divide(n_new - n_both, returning.count() - n_old),
        }
    )
