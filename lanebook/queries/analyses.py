"""Follow-up analyses to the report, covering market concentration and adjusted strictness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from lanebook.operators import rates
from lanebook.operators.concentration import pareto_curve
from lanebook.operators.distribution import correlations
from lanebook.operators.itemsets import find_frequent_itemsets
from lanebook.operators.shares import count_by
from lanebook.plans import failures, market, report, strictness
from lanebook.plans.records import defect_set, with_rate_counts, vehicle_age, with_month
from lanebook.queries import inputs
from lanebook.runtime.scratch import materialise
from lanebook.sources.dataset import read_records


def vehicle_pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto curve of inspection counts per vehicle.

    This is the same calculation as the station curve, but with one key and one row per vehicle.
    """
    volumes = count_by(
        read_records(spark, data_dir).dropna(subset="vehicle_id"), "vehicle_id"
    )
    return pareto_curve(volumes, "vehicle_id").drop("n_all", "share")


def segment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market concentration across stations for each vehicle category and month.

    A segment with a low Gini coefficient has no dominant station and is easier to enter.
    """
    return market.segment_concentration(read_records(spark, data_dir))


def station_firm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations that share inspectors into likely firms and compute their market shares.

    The data has no ownership information, but firms move staff between their own stations. Each
    firm is identified by its smallest station code.
    """
    return market.group_stations_by_firm(read_records(spark, data_dir))


def failure_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volumes and failure rates by station, category and month, with all subtotals.

    ``rolled_up`` is a bitmask that distinguishes subtotals from real nulls: 4 for all stations,
    2 for all categories and 1 for all months.
    """
    rate_counts = with_rate_counts(with_month(read_records(spark, data_dir)))
    return rates.rate_cube(rate_counts, ["station_code", "category", "year_month"])


def strictness_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between station volume and failure rate.

    Only stations above the report's support threshold are included, each with equal weight.
    """
    stations = report.station_rates(
        with_rate_counts(inputs.usable_records(spark, data_dir))
    )
    stats = correlations(materialise(stations), "n", "fail_rate")
    return stats.withColumnRenamed("n", "n_stations")


def mix_adjusted_strictness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's observed-to-expected failure ratio, given vehicle category and age.

    A ``strictness`` above 1 means more failures than the same vehicles would have had elsewhere.
    """
    return strictness.adjust_for_vehicle_mix(read_records(spark, data_dir))


def station_model_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station strictness jointly with the failure risk of each vehicle model.

    The joint fit keeps failure-prone models from inflating a station's effect, and vice versa.
    """
    return strictness.adjust_for_models(read_records(spark, data_dir))


def inspector_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inspectors whose failure rate is far above or below that of their peers.

    Inspectors are compared only within the same station, and flagged beyond three standard errors.
    """
    return strictness.inspector_outliers(read_records(spark, data_dir))


def model_failure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank makes and models by failure rate after standardising their spellings.

    Only models with over 100 records are ranked.
    """
    return failures.rank_models(inputs.cleaned_records(spark, data_dir))


def failure_by_vehicle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates by category and vehicle age.

    Records whose age is unknown, negative or above 100 years are counted under a null age.
    """
    rate_counts = with_rate_counts(read_records(spark, data_dir))
    by_age = rates.rates_by(rate_counts, "category", vehicle_age().alias("age"))
    return by_age.select("category", "age", "n", "fail_rate")


def top_defects_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent defects in each category's failed inspections.

    A defect is counted once per record, and ``share`` is relative to all failures in the category.
    """
    return failures.top_defects(read_records(spark, data_dir))


def frequent_defect_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find defect combinations that occur in at least 0.2% of defect lists and at least ten times.

    These combinations suggest a common cause, or checks worth doing together.
    """
    itemsets = find_frequent_itemsets(
        read_records(spark, data_dir), defect_set(), min_share=0.002, min_count=10
    )
    return itemsets.filter(size("items") > 1).select(
        col("items").alias("defect_codes"),
        size("items").alias("n_codes"),
        "n",
        "support",
    )


def retest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to retest, retest station and outcome for each failed inspection.

    Records are deduplicated first. The outcome is null if the vehicle has not returned.
    """
    return failures.match_retests(read_records(spark, data_dir))
