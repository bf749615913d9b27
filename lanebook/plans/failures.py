"""Inspection failure analysis: failure rates by model, top defects and retest outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_diff, explode

from lanebook.operators.dimensions import distinct_values
from lanebook.operators.joins import make_hot_key_finder, join_on
from lanebook.operators.ordering import (
    top_k_per_group,
    largest_first,
    number_rows,
    with_next_row,
)
from lanebook.operators.rates import (
    has_min_support,
    rates_by,
    sum_outcome_counts,
    with_fail_rate,
)
from lanebook.operators.shares import count_by
from lanebook.plans.records import (
    filter_valid_dates,
    defect_set,
    failed,
    with_rate_counts,
)


def rank_models(cleaned: DataFrame, support_above: int = 100) -> DataFrame:
    """Rank makes and models with more than ``support_above`` records by descending failure rate."""
    per_vehicle = rates_by(
        with_rate_counts(cleaned.dropna(subset="make_model")),
        "make_model",
        "vehicle_id",
    )
    model_counts = per_vehicle.groupBy("make_model").agg(
        *sum_outcome_counts(), count("vehicle_id").alias("n_vehicles")
    )
    model_rates = (
        with_fail_rate(model_counts)
        .filter(has_min_support(support_above))
        .dropna(subset="fail_rate")
    )
    ranked = number_rows(
        model_rates, "rank_no", largest_first("fail_rate", "make_model")
    )
    return ranked.select("make_model", "n", "n_vehicles", "fail_rate", "rank_no")


def top_defects(records: DataFrame, k: int = 10) -> DataFrame:
    """Return each category's top ``k`` defects, with their share of its failed records."""
    failures = records.filter(failed())
    codes = failures.select("category", explode(defect_set()).alias("defect_code"))
    counts = count_by(codes, "category", "defect_code")
    order_by = largest_first("n", "defect_code")
    ranked = top_k_per_group(counts, ["category"], k, "rank_no", order_by)
    with_total = join_on(
        ranked, failures.groupBy("category").count(), ["category"], null_safe=True
    )
    share = (col("n") / col("count")).alias("share")
    return with_total.select("category", "rank_no", "defect_code", "n", share)


def match_retests(records: DataFrame) -> DataFrame:
    """Match each distinct failed inspection to the same vehicle's next inspection, if any."""
    valid_records = filter_valid_dates(
        records.dropna(subset=["vehicle_id", "station_code", "decision"])
    )
    key_cols = ["vehicle_id", "station_code", "inspection_day"]
    inspections = distinct_values(
        valid_records, [*key_cols, "kind", "decision"], "src_order"
    ).select(col("first_seen").alias("src_order"), *key_cols, failed().alias("failed"))
    order_by = ["inspection_day", "src_order"]
    hot_key_finder = make_hot_key_finder(
        records.dropna(subset="vehicle_id"), ["vehicle_id"]
    )
    return with_next_row(
        inspections, "vehicle_id", order_by, col("failed"), hot_key_finder
    ).select(
        "src_order",
        "vehicle_id",
        "station_code",
        col("next.src_order").alias("next_src_order"),
        date_diff("next.inspection_day", "inspection_day").alias("days_between"),
        (col("next.station_code") != col("station_code")).alias("switched"),
        (~col("next.failed")).alias("passed"),
    )
