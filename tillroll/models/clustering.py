"""Customer k-means clustering that is deterministic regardless of the input file layout."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.lookups import materialise_with_size
from tillroll.operators.partitioning import repartition_for_workload

_SEED = 1

# Convergence threshold: stop once no centroid moves further than this.
_TOLERANCE = 2e-3


def cluster_customers(
    customers: DataFrame, output_col: str, num_clusters: int, max_iterations: int
) -> DataFrame:
    """Cluster customers by their ``point`` vector and add the zero-based cluster id as ``output_col``.

    Duplicate points are merged into one weighted point so that the sampled initial centroids are distinct.
    MLlib fails if its initialisation finds fewer distinct centroids than requested.
    """
    points = materialise_with_size(
        customers.groupBy("point").agg(
            F.count("*").alias("weight"), F.min(F.xxhash64("customer_id")).alias("lot")
        )
    )
    if points.count < 2:
        return customers.withColumn(output_col, F.lit(0))
    k_means = KMeans(
        featuresCol="point",
        weightCol="weight",
        predictionCol=output_col,
        k=min(num_clusters, points.count),
        initMode="random",
        maxIter=max_iterations,
        tol=_TOLERANCE,
        seed=_SEED,
    )
    # Initial centroids are sampled by position, so partitioning and row order must be deterministic.
    sorted_points = repartition_for_workload(
        points.rows, points.count * num_clusters, "lot"
    ).sortWithinPartitions("lot")
    return k_means.fit(sorted_points).transform(customers)
