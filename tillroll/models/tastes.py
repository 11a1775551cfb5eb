"""Group customers with similar product preferences.

A customer's embedding is their row of the purchase matrix, projected onto its leading singular vectors. These are
computed by subspace iteration (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011), which
needs only joins and sums. ALS would collect all buyers of a best seller in one task, whereas sums stay distributed.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.clustering import cluster_customers
from tillroll.operators.lookups import (
    SizedFrame,
    broadcast_top_rows,
    materialise_with_size,
)
from tillroll.sources.scratch import materialise

NUM_PREFERENCE_GROUPS = 32

# More dimensions barely improve the hit rate and make the generated code too large for the JVM to compile.
_DIMENSIONS = range(24)

_SUBSPACE_ITERATIONS = 2
_K_MEANS_ITERATIONS = 10

# Purchases are weighted by the product's buyer count to this power, since popular products carry little signal.
_POPULARITY_EXPONENT = -0.25

# Eigenvalues below this fraction of the largest are rounding noise, e.g. when there are only a few products.
_EPSILON = 1e-9


def assign_preference_groups(purchases: DataFrame) -> DataFrame:
    """Return each customer's ``purchases`` count and a ``taste_group`` id below `NUM_PREFERENCE_GROUPS`.

    Expects distinct customer-product pairs with each product's ``buyers`` count.
    """
    weighted = purchases.select(
        "customer_id",
        "product_id",
        F.pow("buyers", _POPULARITY_EXPONENT).alias("weight"),
    )
    customers = materialise_with_size(
        _sum_weighted_vectors(_with_random_vector(weighted), "customer_id")
    )
    for _ in range(_SUBSPACE_ITERATIONS):
        contributions = weighted.join(customers.lookup(), "customer_id")
        products = _sum_weighted_vectors(
            contributions.withColumn("weight", F.col("weight") / F.col("purchases")),
            "product_id",
        )
        customers = materialise_with_size(
            _sum_weighted_vectors(
                _with_product_vector(
                    weighted, materialise_with_size(_orthonormalise(products))
                ),
                "customer_id",
            )
        )
    points = _normalise_vectors(customers.rows)
    return cluster_customers(
        points, "taste_group", NUM_PREFERENCE_GROUPS, _K_MEANS_ITERATIONS
    ).drop("point")


def _sql_per_dimension(template: str, separator: str = ", ") -> str:
    """Repeat a SQL template for each dimension, replacing ``{at}`` with the dimension index."""
    return separator.join(template.format(at=dim) for dim in _DIMENSIONS)


def _vector_expr(element_template: str) -> Column:
    return F.expr(f"array({_sql_per_dimension(element_template)})")


def _with_random_vector(purchases: DataFrame) -> DataFrame:
    """Initialise each product's vector with 1 and -1 values from its hash bits, so retries are deterministic."""
    hashed = purchases.withColumn("bits", F.xxhash64("product_id"))
    return hashed.withColumn(
        "vector", _vector_expr("if(getbit(bits, {at}) = 1, 1D, -1D)")
    )


def _with_product_vector(purchases: DataFrame, products: SizedFrame) -> DataFrame:
    """Join product vectors to purchases, broadcasting only the most popular products if the table is too large.

    Broadcast-joined rows stay in their partition and are pre-aggregated per customer, whereas a shuffle-joined row
    has to be shuffled back with a full vector.
    """
    vectors = products.lookup().drop("purchases")
    if products.fits_broadcast:
        return purchases.join(vectors, "product_id")
    popular_vectors = broadcast_top_rows(products.rows, "purchases").drop("purchases")
    long_tail_purchases = purchases.join(popular_vectors, "product_id", "left_anti")
    return purchases.join(popular_vectors, "product_id").unionByName(
        long_tail_purchases.join(vectors, "product_id")
    )


def _sum_weighted_vectors(df: DataFrame, key: str) -> DataFrame:
    """Return the row count (``purchases``) and weighted vector sum for each key."""
    weighted_sum = _vector_expr("sum(vector[{at}] * weight)")
    return df.groupBy(key).agg(
        F.count("*").alias("purchases"), weighted_sum.alias("vector")
    )


def _orthonormalise(products: DataFrame) -> DataFrame:
    """Orthonormalise the dimensions so they do not all converge to the dominant popularity component."""
    products = materialise(products)
    gram = np.zeros((len(_DIMENSIONS), len(_DIMENSIONS)))
    for row in _sum_weighted_vectors(
        products.select("vector", F.posexplode("vector").alias("at", "weight")), "at"
    ).collect():
        gram[row.at] = row.vector
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_significant = eigenvalues > eigenvalues.max() * _EPSILON
    inverse_sqrt = (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    ) @ eigenvectors[:, is_significant].T
    matrix = F.from_json(
        F.lit(json.dumps(inverse_sqrt.tolist())), "array<array<double>>"
    )
    return products.withColumn(
        "vector", F.transform(matrix, lambda row: _dot(row, F.col("vector")))
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _normalise_vectors(customers: DataFrame) -> DataFrame:
    """L2-normalise each vector into ``point``. Casting to float removes noise caused by summation order."""
    norm = F.sqrt(F.expr(_sql_per_dimension("vector[{at}] * vector[{at}]", " + ")))
    point = _vector_expr("float(coalesce(try_divide(vector[{at}], length), 0))")
    return (
        customers.withColumn("length", norm)
        .withColumn("point", point)
        .drop("vector", "length")
    )
