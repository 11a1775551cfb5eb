"""Frequent itemset mining over the full order history.

The search is level-wise and only extends itemsets that are already frequent. With a minimum support of 1/n,
the number of frequent products is at most n times the mean basket size, regardless of data volume. Pruning
infrequent products first therefore bounds the number of counters without losing any frequent itemset. Pairs
are counted by `count_baskets`, which never collects a very large order into an array, and larger itemsets are
extended only through frequent pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import ALL_ORDERS, BasketCounts, count_baskets
from tillroll.operators.lookups import (
    SizedFrame,
    materialise_with_size,
    allow_skew_join,
)
from tillroll.operators.partitioning import hash_prefixed_keys, repartition_for_workload
from tillroll.settings import DEFAULT_THRESHOLDS, RuleThresholds
from tillroll.sources.scratch import materialise

_ITEMSET_COLUMNS = "product_ids", "basket_count"


def frequent_itemsets(
    transactions: DataFrame, support_denominator: int = 2000, min_baskets: int = 5
) -> DataFrame:
    """Return itemsets with support of at least ``1 / support_denominator`` and at least ``min_baskets`` orders."""
    total_orders = _count_orders(transactions)
    min_count = max(-(-total_orders // support_denominator), min_baskets, 1)
    lines, counts, pairs = _count_frequent(transactions, min_count)
    pairs = materialise_with_size(
        pairs.select(F.array("product_a_id", "product_b_id"), "pair_count").toDF(
            *_ITEMSET_COLUMNS
        )
    )
    singletons = counts.products.rows.select(F.array("product_id"), "baskets").toDF(
        *_ITEMSET_COLUMNS
    )
    itemsets = reduce(
        DataFrame.union,
        [
            singletons,
            pairs.rows,
            *_mine_larger_itemsets(lines, counts, pairs, min_count),
        ],
    )
    return itemsets.select(
        "product_ids",
        F.size("product_ids").alias("set_size"),
        "basket_count",
        (F.col("basket_count") / total_orders).alias("support"),
    )


def frequent_pairs(
    transactions: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return pairs with support of at least ``1 / support_denominator``, counting only pairs of frequent products."""
    total_orders = _count_orders(transactions)
    _, _, pairs = _count_frequent(
        transactions, max(-(-total_orders // support_denominator), 1)
    )
    return pairs.withColumn("total_baskets", F.lit(total_orders).cast("long"))


def multi_product_rules(
    itemsets: DataFrame, min_confidence: float = DEFAULT_THRESHOLDS.min_confidence
) -> DataFrame:
    """Derive association rules with two or more antecedent products from the output of `frequent_itemsets`."""
    sized_itemsets = materialise_with_size(itemsets)
    antecedents = sized_itemsets.lookup().select(
        F.col("product_ids").alias("antecedent_ids"),
        F.col("basket_count").alias("antecedent_count"),
    )
    consequents = (
        sized_itemsets.lookup()
        .filter(F.col("set_size") == 1)
        .select(
            F.get("product_ids", 0).alias("consequent_id"),
            F.col("support").alias("consequent_support"),
        )
    )
    confidence = F.col("basket_count") / F.col("antecedent_count")
    return (
        sized_itemsets.rows.filter(F.col("set_size") >= 3)
        .withColumn("consequent_id", F.explode("product_ids"))
        .withColumn(
            "antecedent_ids", F.array_remove("product_ids", F.col("consequent_id"))
        )
        .join(antecedents, "antecedent_ids")
        .join(consequents, "consequent_id")
        .filter(confidence >= min_confidence)
        .select(
            "antecedent_ids",
            "consequent_id",
            "basket_count",
            confidence.alias("confidence"),
            (confidence / F.col("consequent_support")).alias("lift"),
        )
    )


def _count_orders(transactions: DataFrame) -> int:
    return transactions.select(*ALL_ORDERS.key).distinct().count()


def _count_frequent(
    transactions: DataFrame, min_count: int
) -> tuple[DataFrame, BasketCounts, DataFrame]:
    """Return the order lines, basket counts and frequent pairs for products in at least ``min_count`` orders."""
    order_count = F.count_distinct(*ALL_ORDERS.key).alias("orders")
    frequent_products = materialise_with_size(
        transactions.groupBy("product_id")
        .agg(order_count)
        .filter(F.col("orders") >= min_count)
    )
    lines = transactions.select(*ALL_ORDERS.key, "product_id").join(
        frequent_products.lookup(), "product_id", "left_semi"
    )
    counts = count_baskets(lines, ALL_ORDERS)
    pairs = counts.rules(RuleThresholds(min_count, 0.0)).filter(
        F.col("product_a_id") < F.col("product_b_id")
    )
    return lines, counts, pairs.select("product_a_id", "product_b_id", "pair_count")


def _mine_larger_itemsets(
    lines: DataFrame, counts: BasketCounts, pairs: SizedFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of size three and above, one DataFrame per size.

    Each search branch has a frequent prefix, its candidate extensions (``rest``) and a count of baskets with both.
    """
    branches = _build_initial_branches(lines, counts, pairs)
    itemsets = pairs
    pair_extensions = _frequent_extensions(pairs).withColumnRenamed(
        "product_ids", "last"
    )
    for itemset_size in count(2):
        # Apriori property: an itemset of size n + 1 has n + 1 subsets of size n, all of which must be frequent.
        if itemsets.count <= itemset_size:
            return
        extendable_branches = materialise(
            _totalled(branches.filter(F.size("rest") > 1), "product_ids", "rest")
        )
        workload = (
            extendable_branches.agg(F.sum(F.pow(F.size("rest"), 2))).first()[0] or 0
        )
        branches = (
            _extend_branches(
                repartition_for_workload(
                    extendable_branches, int(workload), "product_ids", "rest"
                )
            )
            .withColumn("last", F.slice("product_ids", -1, 1))
            .join(pair_extensions, "last")
            .select(
                "product_ids",
                F.array_intersect("extensions", "rest").alias("rest"),
                "basket_count",
            )
        )
        itemsets = materialise_with_size(
            _totalled(_extend_branches(branches), "product_ids").filter(
                F.col("basket_count") >= min_count
            )
        )
        yield itemsets.rows
        branches = _prune_branches(branches, itemsets)


def _build_initial_branches(
    lines: DataFrame, counts: BasketCounts, pairs: SizedFrame
) -> DataFrame:
    """For each basket and product, list the basket's higher-ID products that form a frequent pair with it.

    Bulk baskets are only probed for the frequent pairs, not fully expanded.
    """
    order_key, branches = list(ALL_ORDERS.key), []
    if counts.bulk is not None:
        candidate_pairs = pairs.rows.select(
            F.get("product_ids", 0).alias("a"), F.get("product_ids", 1).alias("b")
        )
        grouped_bulk_pairs = counts.holders_in_bulk(candidate_pairs).groupBy(
            *order_key, F.array("a").alias("product_ids")
        )
        branches.append(
            grouped_bulk_pairs.agg(F.sort_array(F.collect_list("b")), F.lit(1)).drop(
                *order_key
            )
        )
        lines = lines.join(
            materialise_with_size(
                counts.bulk.rows.select(*order_key).distinct()
            ).lookup(),
            order_key,
            "left_anti",
        )
    regular_baskets = (
        lines.groupBy(hash_prefixed_keys(*order_key))
        .agg(F.sort_array(F.collect_set("product_id")).alias("rest"))
        .select(
            F.array().cast("array<string>").alias("product_ids"),
            "rest",
            F.lit(1).alias("basket_count"),
        )
    )
    return reduce(
        DataFrame.union,
        branches,
        _prune_branches(_extend_branches(regular_baskets), pairs),
    )


def _extend_branches(branches: DataFrame) -> DataFrame:
    """Extend each branch with each product in ``rest``, keeping the products after it as the new ``rest``."""
    return branches.select("*", F.posexplode("rest").alias("at", "next")).select(
        F.concat("product_ids", F.array("next")).alias("product_ids"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        "basket_count",
    )


def _frequent_extensions(itemsets: SizedFrame) -> DataFrame:
    """Build a join lookup from each prefix to the higher-ID products that extend it to one of ``itemsets``."""
    prefix = F.slice("product_ids", 1, F.size("product_ids") - 1)
    extensions = (
        itemsets.rows.select(
            prefix.alias("product_ids"), F.element_at("product_ids", -1).alias("last")
        )
        .groupBy("product_ids")
        .agg(F.sort_array(F.collect_list("last")).alias("extensions"))
    )
    return itemsets.reshaped(allow_skew_join(extensions)).lookup()


def _prune_branches(branches: DataFrame, itemsets: SizedFrame) -> DataFrame:
    """Restrict each branch's ``rest`` to the products that extend its prefix to a frequent itemset."""
    joined = branches.filter(F.size("rest") > 1).join(
        _frequent_extensions(itemsets), "product_ids"
    )
    return joined.select(
        "product_ids",
        F.array_intersect("extensions", "rest").alias("rest"),
        "basket_count",
    )


def _totalled(branches: DataFrame, *keys: str) -> DataFrame:
    return branches.groupBy(*keys).agg(F.sum("basket_count").alias("basket_count"))
