"""Prediction queries using a time-based train/test split, and station segmentation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanebook.functions.text import is_blank
from lanebook.learning.imputation import predict_body_type
from lanebook.learning.risk import score_risk, train_risk_model
from lanebook.learning.segments import compute_category_mixes, cluster_mixes
from lanebook.plans.records import failed, inspection_day
from lanebook.runtime.scratch import scratch_path
from lanebook.sources.dataset import read_records

TRAIN_BEFORE = date(2023, 10, 1)


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure risk model on inspections before October 2023 and score the later ones.

    Features cover the vehicle, inspection kind, station and inspector, and exclude the outcome.
    Scoring loads the saved model, as a downstream job would.
    """
    records = read_records(spark, data_dir)
    model_path = scratch_path(spark, "risk_model")
    train_risk_model(records.filter(inspection_day() < TRAIN_BEFORE), model_path)
    scored_df = score_risk(records.filter(inspection_day() >= TRAIN_BEFORE), model_path)
    return scored_df.select("src_order", failed().alias("failed"), "risk")


def impute_body_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict body type from the other vehicle columns for all records outside the training set.

    Imputation retains records that cleaning would drop for a missing body type. Later records
    with a known body type serve as a holdout set for measuring accuracy.
    """
    records = read_records(spark, data_dir)
    is_training = (inspection_day() < TRAIN_BEFORE).eqNullSafe(True) & ~is_blank(
        col("body_type")
    )
    predictions = predict_body_type(
        records.filter(is_training), records.filter(~is_training)
    )
    return predictions.select("src_order", "body_type", "predicted")


def station_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five segments by vehicle category mix.

    Failure rates are best compared within a segment. Stations with under 20 records are excluded.
    """
    return cluster_mixes(compute_category_mixes(read_records(spark, data_dir)))
