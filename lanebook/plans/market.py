"""Market analyses that supplement the report: segment concentration, firms and station changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from lanebook.operators.concentration import concentration_by
from lanebook.operators.graphs import connected_components
from lanebook.operators.joins import lookup_join
from lanebook.operators.rates import rates_by
from lanebook.operators.shares import count_by, roll_up, total
from lanebook.plans.normalise import STATION_EMPLOYEE_KEY
from lanebook.plans.records import with_rate_counts, with_month
from lanebook.runtime.scratch import materialise
from lanebook.schema import INSPECTION_KEY


def segment_concentration(records: DataFrame) -> DataFrame:
    """Compute station market concentration and the leading station per category and month."""
    segment_cols = ["category", "year_month"]
    valid_records = with_month(records).dropna(subset=["station_code", "year_month"])
    volumes = count_by(valid_records, *segment_cols, "station_code")
    return concentration_by(volumes, segment_cols, "station_code", top=0.2).select(
        *segment_cols,
        "n",
        col("n_holders").alias("n_stations"),
        "gini",
        col("top_share").alias("busiest_fifth_share"),
        "leader",
    )


def group_stations_by_firm(records: DataFrame) -> DataFrame:
    """Infer each station's likely firm from connected components linked by shared inspectors."""
    station_employee_counts = materialise(
        count_by(records.dropna(subset="station_code"), *STATION_EMPLOYEE_KEY)
    )
    components = connected_components(
        station_employee_counts.select(*STATION_EMPLOYEE_KEY).toDF("node", "link")
    )
    stations = (
        roll_up(station_employee_counts, "station_code")
        .join(
            components.withColumnRenamed("node", "station_code"), "station_code", "left"
        )
        .withColumn("component", coalesce("component", "station_code"))
    )
    firms = stations.groupBy("component").agg(
        F.min("station_code").alias("firm"),
        count("*").alias("n_stations"),
        F.sum("n").alias("firm_n"),
    )
    firm_shares = materialise(
        firms.withColumn("firm_share", col("firm_n") / total(station_employee_counts))
    )
    return lookup_join(stations, firm_shares, ["component"]).drop("n", "component")


def compare_station_metrics(
    old_records: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Compare distinct inspections and failure rates per station in two sets of flat records."""

    def compute_metrics(records: DataFrame, suffix: str) -> DataFrame:
        inspections = (
            records.dropna(subset=STATION_EMPLOYEE_KEY)
            .select(*INSPECTION_KEY)
            .distinct()
        )
        rates = rates_by(with_rate_counts(inspections), "station_code")
        return rates.select("station_code", "n", "fail_rate").toDF(
            "station_code", f"n_{suffix}", f"rate_{suffix}"
        )

    presence = (
        when(col("n_old").isNull(), "new_only")
        .when(col("n_new").isNull(), "old_only")
        .otherwise("both")
    )
    joined = compute_metrics(old_records, "old").join(
        compute_metrics(new_records, "new"), "station_code", "full"
    )
    return joined.select(
        "station_code",
        presence.alias("presence"),
        "n_old",
        "n_new",
        "rate_old",
        "rate_new",
    ).fillna(0, subset=["n_old", "n_new"])
