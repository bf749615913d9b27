"""Fast exploratory queries for very large record tables."""

from pyspark.sql import DataFrame, SparkSession

from lanebook.operators.cleaning import remove_rows
from lanebook.operators.overlap import find_similar_sets
from lanebook.operators.profile import sketch_profile
from lanebook.operators.shares import find_heavy_hitters
from lanebook.operators.sketches import approx_distinct_cube
from lanebook.plans.records import with_month
from lanebook.schema import RECORD_SCHEMA
from lanebook.sources.dataset import read_records


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and estimate the distinct count and quartiles of each column.

    This takes a single scan and shuffles only sketches. Distinct counts are typically within 1%.
    The quartile sketch is randomised, so its estimates differ slightly from run to run.
    """
    return sketch_profile(read_records(spark, data_dir).select(*RECORD_SCHEMA.names))


def approx_station_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per station and month. A null in either key marks a total.

    A vehicle is counted once in each total. Estimates are typically within 1%; ``n`` is exact.
    """
    group_cols = ["station_code", "year_month"]
    visits = with_month(read_records(spark, data_dir)).dropna(
        subset=[*group_cols, "vehicle_id"]
    )
    return approx_distinct_cube(visits, group_cols, "vehicle_id").withColumnRenamed(
        "n_distinct", "n_vehicles"
    )


def frequent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the makes and models that account for at least 0.5% of the records.

    Counts are exact. Partial aggregation already shrinks each task's long tail, so a sketch would
    save little.
    """
    records = remove_rows(remove_rows(read_records(spark, data_dir), "make"), "model")
    return find_heavy_hitters(records, ["make", "model"], 0.005).withColumnRenamed(
        "n", "n_estimate"
    )


def approx_station_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find competing station pairs with over 100 vehicles each and at least 2% customer overlap.

    Overlap is the exact Jaccard similarity (intersection over union) of their vehicle sets.
    """
    records = read_records(spark, data_dir)
    pairs = find_similar_sets(
        records, "station_code", "vehicle_id", min_overlap=0.02, size_above=100
    )
    return pairs.toDF("station_a", "station_b", "overlap_estimate")
