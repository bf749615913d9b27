"""Predict a vehicle's failure probability from features known before its inspection."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from lanebook.learning import convergence
from lanebook.operators.spreading import compute_num_tasks
from lanebook.plans.records import failed, vehicle_age
from lanebook.runtime.parallel import ensure_min_parallelism
from lanebook.runtime.scratch import materialise, staging_area

_CATEGORICAL_COLUMNS = (
    "category",
    "make",
    "model",
    "kind",
    "station_code",
    "employee_id",
)

# Feature hashing keeps the model size fixed regardless of cardinality and handles unseen values.
_NUM_FEATURES = 2**16

# Precision of a Gaussian prior on each weight: roughly the evidence a value needs to outweigh it.
_PRIOR_PRECISION = 20.0

_MIN_RISK = 1e-6

# Examples are repartitioned in batches of 16 consecutive rows, so the batch ids compress well.
_BATCH_BITS = 4


def train_risk_model(records: DataFrame, path: str) -> None:
    """Fit a logistic regression on the records with a decision, and save it to a new ``path``."""
    spark = records.sparkSession
    features = _build_features()
    labelled = ensure_min_parallelism(records).dropna(subset="decision")
    examples = labelled.select(
        failed().cast("double").alias("label"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    # Add one featureless example per class so the fit is defined even if a class is missing.
    smoothing = spark.range(0, 2, 1, 1).select(col("id").cast("double").alias("label"))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    hashed = hasher.transform(examples.unionByName(smoothing, allowMissingColumns=True))
    with staging_area(spark):
        training, n_examples = _materialise_balanced(hashed.select("label", "features"))
        regression = LogisticRegression(
            regParam=_PRIOR_PRECISION / n_examples,
            standardization=False,
            maxIter=convergence.MAX_ITERATIONS,
            tol=1e-4,
        )
        model = regression.fit(training)
        convergence.warn_if_not_converged("risk model", model.summary.totalIterations)
        PipelineModel([hasher, model]).save(path)


def score_risk(records: DataFrame, path: str) -> DataFrame:
    """Add ``risk``, the saved model's failure probability, clipped to exclude 0 and 1."""
    scored = PipelineModel.load(path).transform(
        ensure_min_parallelism(records).withColumns(_build_features())
    )
    probability = vector_to_array(col("probability"))[1]
    risk = least(greatest(probability, lit(_MIN_RISK)), lit(1 - _MIN_RISK))
    return scored.select(*records.columns, risk.alias("risk"))


def _materialise_balanced(examples: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the examples and return them in fixed-size partitions, with their row count.

    Training caches each partition's vectors and scans them on every iteration. They are many times
    larger in memory than on disk, so partitions based on file size would be far too large.
    """
    batch_id = shiftright(monotonically_increasing_id(), _BATCH_BITS)
    staged = materialise(examples.withColumn("lot", batch_id))
    n_examples = staged.count()
    n_partitions = compute_num_tasks(examples.sparkSession, n_examples)
    repartitioned = (
        staged.repartition(n_partitions, "lot") if n_partitions > 1 else staged
    )
    return repartitioned.drop("lot"), n_examples


def _build_features() -> dict[str, Column]:
    age = vehicle_age()
    return {
        "x_age": age / 10,
        "x_age_band": coalesce(floor(age / 3).cast("string"), lit("unknown")),
        **{f"x_{name}": col(name).cast("string") for name in _CATEGORICAL_COLUMNS},
    }
