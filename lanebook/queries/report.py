"""Queries for the market and failure rate report, in full or per table."""

from pyspark.sql import DataFrame, SparkSession

from lanebook.operators.profile import profile
from lanebook.plans import report
from lanebook.plans.clean import read_cleaned_records
from lanebook.plans.records import with_rate_counts
from lanebook.queries import inputs
from lanebook.runtime.scratch import materialise, scratch_path
from lanebook.schema import RECORD_SCHEMA
from lanebook.sources.dataset import read_table


def publish_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables and return the headline metrics.

    Returns one row, read from the written tables: market size and concentration, typical failure
    rate, the strictest and most lenient stations, and the category with the highest failure rate.
    """
    return report.get_headline_metrics(
        _publish(spark, data_dir, inputs.usable_records(spark, data_dir))
    )


def annotate_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and return its chart annotations.

    Annotations mark the mean and median rate, the strictest and most lenient stations, and the
    Pareto curve's 80/20 reference lines along with the observed point.
    """
    return _publish(spark, data_dir, inputs.usable_records(spark, data_dir))[
        "annotations"
    ]


def publish_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the market report from the cleaned TSV exports and return the headline metrics."""
    records = read_cleaned_records(read_table(spark, data_dir, "cleaned_lines")).rows
    return report.get_headline_metrics(_publish(spark, data_dir, materialise(records)))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each record column: type, missing count and, if numeric, exact quartiles and mean."""
    return profile(inputs.usable_records(spark, data_dir).select(*RECORD_SCHEMA.names))


def station_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per station and rank stations by descending volume."""
    return report.station_volume(_read_rate_counts(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered, labelled vehicle category shares for the report's pie chart.

    Categories under 2% are merged into a single slice labelled Muud ("Other").
    """
    labels = read_table(spark, data_dir, "category_labels")
    return report.category_share(_read_rate_counts(spark, data_dir), labels)


def station_pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by volume and compute the Pareto curve used to test the 80/20 rule.

    Plot ``cum_share`` against ``point_share`` to see the busiest stations' share of total volume.
    """
    return report.station_curve(_read_rate_counts(spark, data_dir)).drop(
        "cum_n", "n_all"
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of station volumes and the share of the top 20% of stations.

    Returns one row. The top 20% columns are null when there are fewer than five stations.
    """
    return report.market_concentration(
        report.station_curve(_read_rate_counts(spark, data_dir))
    )


def station_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently inspected vehicle category for each station.

    This explains much of a station's failure rate, as rates differ for heavy vehicles and cars.
    """
    return report.main_categories(_read_rate_counts(spark, data_dir))


def station_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate, volume and main category of each station with over 1000 records.

    Smaller stations are excluded because their rates are mostly noise.
    """
    return report.station_rates(_read_rate_counts(spark, data_dir))


def station_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean and exact median of station failure rates."""
    return report.rate_summary(materialise(station_failure_rates(spark, data_dir)))


def station_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of station failure rates."""
    return report.rate_histogram(materialise(station_failure_rates(spark, data_dir)))


def station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five stations by failure rate, with their names.

    They are labelled T1 to T5 and B1 to B5. A code with two names appears under both.
    """
    return report.get_extreme_stations(
        station_failure_rates(spark, data_dir), _read_rate_counts(spark, data_dir)
    )


def category_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate of each vehicle category with over 1000 records, highest first."""
    return report.category_rates(_read_rate_counts(spark, data_dir))


def _read_rate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rate_counts(inputs.usable_records(spark, data_dir))


def _publish(
    spark: SparkSession, data_dir: str, records: DataFrame
) -> dict[str, DataFrame]:
    labels = read_table(spark, data_dir, "category_labels")
    return report.publish_report(records, labels, scratch_path(spark, "report"))
