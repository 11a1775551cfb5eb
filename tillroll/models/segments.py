"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum
from tillroll.models.clustering import cluster_customers
from tillroll.operators.batches import distinct_batch_ids
from tillroll.sources.scratch import materialise

_MAX_ITERATIONS = 200


def customer_activity(transactions: DataFrame) -> DataFrame:
    """Return each customer's ``orders``, ``sales`` and ``recency`` (batches since their last purchase)."""
    batch_ids_desc = F.lit(distinct_batch_ids(transactions)[::-1]).cast("array<string>")
    batch_age = F.array_position(batch_ids_desc, F.col("batch_id")) - 1
    return transactions.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        money_sum().alias("sales"),
        F.min(batch_age).alias("recency"),
    )


def segment_customers(transactions: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return `customer_activity` with a zero-based ``segment`` id.

    Every segment is populated unless there are too few distinct feature vectors.
    """
    activity = materialise(customer_activity(transactions))
    clustered = cluster_customers(
        _with_scaled_features(activity), "segment", num_segments, _MAX_ITERATIONS
    )
    return _fill_empty_segments(clustered, num_segments).drop("point")


def _with_scaled_features(activity: DataFrame) -> DataFrame:
    """Add the standardised RFM features as ``point``. Log scaling keeps a few very large accounts from dominating."""
    features = [F.ln("orders"), F.log1p("sales"), F.col("recency")]
    moments = activity.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = (
        F.coalesce(F.try_divide(feature - mean, F.lit(stddev)), F.lit(0.0))
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    )
    return activity.withColumn("point", F.array(*scaled))


def _fill_empty_segments(customers: DataFrame, num_segments: int) -> DataFrame:
    """Fill each empty k-means cluster with the lexicographically largest point from a multi-point segment."""
    while True:
        segment_bounds = (
            customers.groupBy("segment")
            .agg(F.min("point").alias("low"), F.max("point").alias("high"))
            .collect()
        )
        empty_segments = set(range(num_segments)) - {
            row.segment for row in segment_bounds
        }
        candidate_points = [row.high for row in segment_bounds if row.high != row.low]
        if not empty_segments or not candidate_points:
            return customers
        segment = F.when(
            F.col("point") == F.lit(max(candidate_points)), min(empty_segments)
        ).otherwise(F.col("segment"))
        customers = customers.withColumn("segment", segment)
