"""Product affinity analysis based on shared orders or shared buyers."""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.operators.baskets import (
    ALL_CUSTOMERS,
    ALL_ORDERS,
    BasketCounts,
    count_baskets,
    meets_thresholds,
)
from tillroll.operators.lookups import as_lookup, prevent_broadcast, allow_skew_join
from tillroll.settings import RuleThresholds
from tillroll.sources.scratch import materialise

LINK_THRESHOLDS = RuleThresholds(min_pair_count=2, min_confidence=0.10)

# Sketches are sized so that a pair at the similarity threshold is expected to share _SHARED_IN_SKETCH sampled buyers.
# A pair becomes a candidate at _LENIENCE times the threshold, five standard deviations lower. Misses are correlated
# across products with the same buyers, so the false negative probability must be negligible, not just small.
_SHARED_IN_SKETCH, _LENIENCE = 72, 1 / 2


def affinity_groups(
    transactions: DataFrame, thresholds: RuleThresholds = LINK_THRESHOLDS
) -> DataFrame:
    """Assign each product to its connected component in the graph of bidirectional association rules.

    ``group_id`` is the smallest product id in the component. ``links`` is the product's degree in the graph.
    """
    counts = count_baskets(transactions, ALL_ORDERS)
    edges = materialise(
        _bidirectional_rules(counts, thresholds).select(
            F.col("product_a_id").alias("low"), F.col("product_b_id").alias("high")
        )
    )
    degrees = (
        edges.select(F.explode(F.array("low", "high")).alias("product_id"))
        .groupBy("product_id")
        .agg(F.count("*").alias("links"))
    )
    leaf_nodes = contract_to_stars(edges).select(
        F.col("high").alias("product_id"), F.col("low").alias("group_id")
    )
    group_sizes = leaf_nodes.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        counts.products.rows.join(degrees, "product_id", "left")
        .join(leaf_nodes, "product_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
        .join(allow_skew_join(group_sizes), "group_id", "left")
        .fillna({"group_size": 1, "links": 0})
        .select("product_id", "group_id", "group_size", "links")
    )


def similar_products(
    transactions: DataFrame, min_similarity: float = 0.3, min_buyers: int = 5
) -> DataFrame:
    """Return product pairs whose buyer sets have a Jaccard similarity of at least ``min_similarity``.

    Pairing all of a customer's purchases is quadratic in the length of their history. Instead, candidates come
    from a sketch of each product's buyers, and only those are counted exactly. Products with few buyers are
    sampled in full and never missed; for popular pairs, the false negative rate is at worst about one in a million.
    """
    purchases = materialise(transactions.select("customer_id", "product_id").distinct())
    candidates = _find_candidate_pairs(purchases, min_similarity, min_buyers)
    purchases_a, purchases_b = (
        purchases.withColumnRenamed("product_id", f"product_{side}_id") for side in "ab"
    )
    return (
        purchases_a.join(as_lookup(candidates), "product_a_id")
        .join(
            prevent_broadcast(purchases_b), ["customer_id", "product_b_id"], "left_semi"
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_buyers"))
        .withColumn("similarity", _jaccard_similarity(F.col("shared_buyers")))
        .filter(F.col("similarity") >= min_similarity)
        .drop("buyers_a", "buyers_b")
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges (``low`` < ``high``) until each ``high`` has a single edge, to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Path lengths shrink geometrically, the edge count never grows, and no step collects a
    node's adjacency list.
    """
    while True:
        observation = Observation()
        rewired_edges = _small_star(materialise(_large_star(edges)))
        edges = materialise(
            rewired_edges.observe(observation, F.count_if("moved").alias("moved")).drop(
                "moved"
            )
        )
        if observation.get["moved"] == 0:
            return edges


def _find_candidate_pairs(
    purchases: DataFrame, min_similarity: float, min_buyers: int
) -> DataFrame:
    """Return candidate pairs with exact ``buyers_a`` and ``buyers_b`` counts.

    Each customer is hashed to [0, 1], and a product's sketch samples its buyers with the lowest hashes. Sketch
    overlap therefore approximates buyer overlap, so similar products form a bidirectional rule over customers.
    The guest account is in most small sketches; as a bulk basket it is looked up but never exploded into pairs.
    """
    buyer_counts = as_lookup(
        purchases.groupBy("product_id").count().filter(F.col("count") >= min_buyers)
    )
    unit_hash = F.xxhash64("customer_id") / 2.0**64 + 0.5
    sketches = purchases.join(buyer_counts, "product_id").filter(
        unit_hash * F.col("count") * min_similarity <= _SHARED_IN_SKETCH
    )
    min_shared = max(math.ceil(round(min_similarity * min_buyers, 9)), 1)
    relaxed_thresholds = RuleThresholds(
        min(min_shared, _SHARED_IN_SKETCH // 3), min_similarity * _LENIENCE
    )
    unsampled_buyers = (
        F.col("buyers_a") - F.col("orders_a") + F.col("buyers_b") - F.col("orders_b")
    )
    max_shared = F.least(F.col("pair_count") + unsampled_buyers, "buyers_a", "buyers_b")
    return (
        _bidirectional_rules(count_baskets(sketches, ALL_CUSTOMERS), relaxed_thresholds)
        .join(buyer_counts.toDF("product_a_id", "buyers_a"), "product_a_id")
        .join(buyer_counts.toDF("product_b_id", "buyers_b"), "product_b_id")
        .filter(_jaccard_similarity(max_shared) >= min_similarity)
        .select("product_a_id", "product_b_id", "buyers_a", "buyers_b")
    )


def _jaccard_similarity(shared_buyers: Column) -> Column:
    return shared_buyers / (F.col("buyers_a") + F.col("buyers_b") - shared_buyers)


def _bidirectional_rules(counts: BasketCounts, thresholds: RuleThresholds) -> DataFrame:
    forward_rules = counts.rules(thresholds).filter(
        F.col("product_a_id") < F.col("product_b_id")
    )
    return counts.with_baskets(forward_rules, F.col("product_b_id"), "orders_b").filter(
        meets_thresholds(F.col("pair_count"), F.col("orders_b"), thresholds)
    )


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return allow_skew_join(
        edges.groupBy(F.col("high").alias(node_column)).agg(
            F.min(edges["low"]).alias("least")
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it has a smaller one."""
    return edges.join(_min_neighbours(edges, "low"), "low", "left").select(
        F.coalesce("least", "low").alias("low"),
        "high",
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    is_min_edge = F.col("low") == F.col("least")
    return (
        edges.join(_min_neighbours(edges, "high"), "high")
        .select(
            F.col("least").alias("low"),
            F.when(is_min_edge, F.col("high")).otherwise(F.col("low")).alias("high"),
            (F.col("moved") | ~is_min_edge).alias("moved"),
        )
        .groupBy("low", "high")
        .agg(F.bool_or("moved").alias("moved"))
    )
