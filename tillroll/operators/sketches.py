"""Approximate aggregates based on fixed-size sketches, which can be merged without rescanning the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money_sum
from tillroll.operators.batches import batch_order_window

# 2**14 HyperLogLog registers give a standard error of 0.8%, so an error of 5% is six standard deviations.
_REGISTER_BITS = 14

# A quantile's rank error is at most the number of orders divided by this value.
_QUANTILE_ACCURACY = 10_000

_SKETCHED_IDS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}


def sketch_batches(transactions: DataFrame) -> DataFrame:
    """Count each batch's ``records`` and build HyperLogLog sketches of its order, customer and product ids."""
    sketches = (
        F.hll_sketch_agg(column, _REGISTER_BITS).alias(name)
        for name, column in _SKETCHED_IDS.items()
    )
    return transactions.groupBy("batch_id").agg(
        F.count("*").alias("records"), *sketches
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct id counts per batch, and cumulative distinct counts of customers and products."""
    cumulative_estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name).over(batch_order_window())).alias(
            f"{name}_to_date"
        )
        for name in ("customers", "products")
    )
    weekly_estimates = (
        F.hll_sketch_estimate(name).alias(name) for name in _SKETCHED_IDS
    )
    return sketches.select(
        "batch_id", "records", *weekly_estimates, *cumulative_estimates
    )


def order_value_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the approximate order value at each percentile per batch, with the batch's order count."""
    order_values = transactions.groupBy("batch_id", "order_id").agg(
        money_sum().alias("value")
    )
    quantiles = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        order_values.groupBy("batch_id")
        .agg(F.count("*").alias("orders"), quantiles.alias("quantiles"))
        .select(
            "batch_id",
            "orders",
            F.explode(by_percentile).alias("percentile", "order_value"),
        )
        .select("batch_id", "percentile", "orders", "order_value")
    )
