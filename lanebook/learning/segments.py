"""Cluster stations by the mix of vehicle categories they inspect."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if

from lanebook.learning import convergence
from lanebook.operators.ordering import top_k
from lanebook.runtime.parallel import parallel_map
from lanebook.runtime.scratch import materialise

# Categories with their own element in the mix vector. All others, and null, go in a final bucket.
MIX_CATEGORIES = ("M1", "M1G", "N1", "N3", "O1", "O4", "L3e")

_NUM_RESTARTS = 4
_MIXES_PER_TASK = 200_000


def compute_category_mixes(records: DataFrame, min_records: int = 20) -> DataFrame:
    """Return the count ``n`` and category proportions ``mix`` per station with enough records."""
    counts = [count_if(col("category") == category) for category in MIX_CATEGORIES]
    n = F.count("*")
    mix = array(*(count / n for count in [*counts, n - sum(counts)]))
    stations = records.dropna(subset="station_code").groupBy("station_code")
    return stations.agg(n.alias("n"), mix.alias("mix")).filter(col("n") >= min_records)


def cluster_mixes(mixes: DataFrame, k: int = 5) -> DataFrame:
    """Add a k-means ``segment`` from 0 to k - 1, or one per distinct mix if there are at most k.

    Keeps the best of several seeded restarts. Distinct mixes are first partitioned and sorted by
    value for reproducibility, because Spark's k-means initialisation depends on the data layout.
    """
    mixes = materialise(mixes)
    points = mixes.groupBy("mix").agg(F.count("*").alias("weight"))
    n_points = points.count()
    if n_points <= k:
        ranked = top_k(points.select("mix"), k, "segment", ["mix"])
        segmented = mixes.join(broadcast(ranked), "mix")
        return segmented.select(*mixes.columns, (col("segment") - 1).alias("segment"))

    n_partitions = n_points // _MIXES_PER_TASK + 1
    repartitioned = points.repartition(n_partitions, "mix").sortWithinPartitions("mix")
    vectors = repartitioned.withColumn("features", array_to_vector("mix"))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=k, seed=seed, weightCol="weight", predictionCol="segment")
        return kmeans.setMaxIter(convergence.MAX_ITERATIONS).fit(vectors)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    best = min(
        parallel_map(mixes.sparkSession, fit, range(_NUM_RESTARTS)), key=selection_key
    )
    convergence.warn_if_not_converged("station segmentation", best.summary.numIter)
    return best.transform(mixes.withColumn("features", array_to_vector("mix"))).drop(
        "features"
    )
