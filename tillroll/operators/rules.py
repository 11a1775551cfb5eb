"""Association rule mining ("customers who buy A also buy B") and rule-based recommendations."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import rounded_ratio
from tillroll.operators.baskets import (
    ALL_ORDERS,
    WEEKLY_ORDERS_BY_NAME,
    count_baskets,
    split_large_baskets,
)
from tillroll.operators.batches import (
    batch_order_window,
    broadcast_join_on_batch,
    with_row_count,
)
from tillroll.operators.lookups import (
    materialise_with_size,
    prevent_broadcast,
    allow_skew_join,
)
from tillroll.operators.partitioning import hash_prefixed_keys, join_with_hash_prefix
from tillroll.operators.ranking import top_per_group
from tillroll.settings import (
    DEFAULT_THRESHOLDS,
    MAX_REGULAR_BASKET_LINES,
    SHUFFLE_PARTITIONS,
    RuleThresholds,
)

_ALL_PAIRS_THRESHOLDS = RuleThresholds(min_pair_count=1, min_confidence=0.0)
_CUSTOMER = ["batch_id", "customer_id"]
_PRODUCT = ["batch_id", "product_id"]

# Values of the ``reason`` column for batches with and without rules.
HAS_RULES = "Association rules derived from multi-item orders"
NO_RULES = "No qualifying multi-item pairs"


def product_order_counts(transactions: DataFrame) -> DataFrame:
    """Count the ``orders`` containing each product per batch, with their share of its orders as ``support``."""
    order_count = F.count_distinct("order_id")
    counts = transactions.groupBy("batch_id", "product_id").agg(
        order_count.alias("orders")
    )
    totals = transactions.groupBy("batch_id").agg(order_count.alias("total_orders"))
    support = F.col("orders") / F.col("total_orders")
    return broadcast_join_on_batch(counts, totals).select(
        *counts.columns, support.alias("support")
    )


def pair_counts(transactions: DataFrame) -> DataFrame:
    """Return every ordered pair of products bought together in a batch, with each product's order count."""
    counts = count_baskets(transactions)
    return counts.with_baskets(
        counts.rules(_ALL_PAIRS_THRESHOLDS).drop("confidence"),
        F.col("product_b_id"),
        "orders_b",
    )


def train_rules(
    transactions: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine each batch's rules by product id, with unrounded confidence, for evaluation and recommenders."""
    return count_baskets(transactions).rules(thresholds)


def train_named_rules(
    transactions: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    readable: bool = True,
) -> DataFrame:
    """Mine each batch's rules with product names, as listed in the recommendation report.

    A product sold under two names counts as two items, but confidence is based on its orders under any name.
    If ``readable`` is false, the rules are the same but short tags may replace the names.
    """
    return count_baskets(transactions, WEEKLY_ORDERS_BY_NAME, readable).rules(
        thresholds
    )


def with_published_ratios(rules: DataFrame, order_counts: DataFrame) -> DataFrame:
    """Compute each rule's ``support`` over its batch's ``total_orders`` and its ``confidence``, to four decimals."""
    return broadcast_join_on_batch(rules, order_counts).select(
        *rules.drop("orders_a", "confidence").columns,
        rounded_ratio(F.col("pair_count"), F.col("total_orders"), 4).alias("support"),
        rounded_ratio(F.col("pair_count"), F.col("orders_a"), 4).alias("confidence"),
    )


def train_pooled_rules(
    transactions: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine rules from the orders of all batches. A ``lift`` near 1 means the rule only reflects B's popularity."""
    counts = count_baskets(transactions, ALL_ORDERS)
    total_baskets = counts.totals.first().baskets
    return counts.with_baskets(
        counts.rules(thresholds), F.col("product_b_id"), "orders_b"
    ).select(
        "product_a_id",
        "product_b_id",
        "pair_count",
        (F.col("pair_count") / total_baskets).alias("support"),
        "confidence",
        (F.col("confidence") / (F.col("orders_b") / total_baskets)).alias("lift"),
    )


def basket_profile(
    transactions: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each batch's basket statistics, its published rule count and the ``reason`` for that count."""
    basket_sizes = transactions.groupBy("batch_id", "order_id").agg(
        F.count_distinct("product_id").alias("size")
    )
    basket_stats = basket_sizes.groupBy("batch_id").agg(
        F.count("*").alias("total_orders"),
        F.count_if(F.col("size") > 1).alias("multi_product_orders"),
        F.max("size").alias("largest_basket"),
    )
    counts = count_baskets(transactions, WEEKLY_ORDERS_BY_NAME, readable=False)
    batch_stats = with_row_count(basket_stats, counts.products.rows, "total_products")
    return with_row_count(batch_stats, counts.rules(thresholds), "rule_count").select(
        "batch_id",
        "total_orders",
        "total_products",
        "multi_product_orders",
        "largest_basket",
        "rule_count",
        F.when(F.col("rule_count") > 0, HAS_RULES).otherwise(NO_RULES).alias("reason"),
    )


def top_rules(rules: DataFrame, limit: int) -> DataFrame:
    """Return the highest-confidence rules per batch and product, with a ``rule_rank``."""
    order_by = [F.desc("pair_count"), "product_b_id"]
    return top_per_group(
        rules, ["batch_id", "product_a_id"], order_by, limit, "rule_rank"
    )


def frequently_bought_together(
    rules: DataFrame, transactions: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each product's top rules, with product B's most frequent name in that batch."""
    product_names = (
        transactions.filter(F.col("product_name") != "")
        .groupBy("batch_id", F.col("product_id").alias("product_b_id"), "product_name")
        .count()
        .groupBy(hash_prefixed_keys("batch_id", "product_b_id"))
        .agg(
            F.min(F.struct(-F.col("count"), "product_name"))["product_name"].alias(
                "product_b_name"
            )
        )
    )
    named_rules = top_rules(rules, limit).join(
        allow_skew_join(product_names), ["batch_id", "product_b_id"], "left"
    )
    return named_rules.select(
        "batch_id",
        "product_a_id",
        "rule_rank",
        "product_b_id",
        "product_b_name",
        "pair_count",
        "confidence",
    )


def recommend_to_customers(
    rules: DataFrame, transactions: DataFrame, limit: int = 5
) -> DataFrame:
    """Recommend the highest-confidence products that each customer has not bought in the batch."""
    candidate_rules = materialise_with_size(
        rules.select(
            "batch_id",
            F.col("product_a_id").alias("product_id"),
            "product_b_id",
            "confidence",
        )
    )
    regular_baskets, large_baskets = split_large_baskets(
        transactions.select(*_CUSTOMER, "product_id"), _CUSTOMER
    )
    return _recommend_from_arrays(
        candidate_rules.rows, regular_baskets, limit
    ).unionByName(_recommend_from_rows(candidate_rules.lookup(), large_baskets, limit))


def _recommend_from_arrays(
    rules: DataFrame, purchases: DataFrame, limit: int
) -> DataFrame:
    """Recommend to customers with few line items by merging their `_top_candidates_per_purchase` into one row."""
    top_product_ids = F.slice(F.array_distinct("offers.product_b_id"), 1, max(limit, 0))
    best_candidate = F.element_at(
        "offers",
        F.array_position("offers.product_b_id", F.col("product_id")).cast("int"),
    )
    return (
        _group_by_customer(_top_candidates_per_purchase(rules, purchases, limit))
        .agg(F.sort_array(F.flatten(F.collect_list("offers"))).alias("offers"))
        .select(
            *_CUSTOMER,
            "offers",
            F.posexplode(top_product_ids).alias("at", "product_id"),
        )
        .select(
            *_CUSTOMER,
            (F.col("at") + 1).alias("recommendation_rank"),
            "product_id",
            (-best_candidate["doubt"]).alias("score"),
            best_candidate["because_of"].alias("because_of"),
        )
    )


def _top_candidates_per_purchase(
    rules: DataFrame, purchases: DataFrame, limit: int
) -> DataFrame:
    """Return each purchase's top ``limit`` candidates as ``offers``, excluding products the customer has bought.

    In the list that gives a recommended product its score, every higher-ranked product is either recommended or
    already bought. The lists can therefore be truncated to ``limit`` plus the maximum regular basket size.
    """
    max_candidates = limit + MAX_REGULAR_BASKET_LINES.of(rules.sparkSession)
    scored_candidate = F.struct((-F.col("confidence")).alias("doubt"), "product_b_id")
    candidate_lists = (
        top_per_group(
            rules,
            _PRODUCT,
            [F.desc("confidence"), "product_b_id"],
            max_candidates,
            "place",
        )
        .groupBy(hash_prefixed_keys(*_PRODUCT))
        .agg(F.sort_array(F.collect_list(scored_candidate)).alias("offers"))
        .select(
            *_PRODUCT,
            F.col("offers.product_b_id").alias("offered"),
            F.col("offers.doubt").alias("doubts"),
        )
    )
    purchases_with_basket = (
        _group_by_customer(purchases)
        .agg(F.collect_set("product_id").alias("bought"))
        .select(*_CUSTOMER, "bought", F.explode("bought").alias("product_id"))
    )

    def build_candidate(product: Column) -> Column:
        negated_confidence = F.element_at(
            "doubts", F.array_position("offered", product).cast("int")
        )
        return F.struct(
            negated_confidence.alias("doubt"),
            product.alias("product_b_id"),
            F.col("product_id").alias("because_of"),
        )

    unpurchased_ids = F.slice(F.array_except("offered", "bought"), 1, max(limit, 0))
    joined = join_with_hash_prefix(
        purchases_with_basket,
        prevent_broadcast(allow_skew_join(candidate_lists)),
        _PRODUCT,
    )
    return joined.select(
        *_CUSTOMER, F.transform(unpurchased_ids, build_candidate).alias("offers")
    )


def _group_by_customer(df: DataFrame) -> GroupedData:
    """Repartition and group by batch and customer, ready to collect rows into arrays.

    Map-side aggregation would sort the rows in the task that produces them and barely reduce their number. They are
    also much larger in memory than in a shuffle, so adaptive query execution must not coalesce their partitions.
    """
    return df.repartition(SHUFFLE_PARTITIONS.of(df.sparkSession), *_CUSTOMER).groupBy(
        hash_prefixed_keys(*_CUSTOMER)
    )


def _recommend_from_rows(
    rules: DataFrame, purchases: DataFrame, limit: int
) -> DataFrame:
    """Recommend to customers with any basket size, such as the guest account, using a row per purchase and rule."""
    purchase_keys = [*_CUSTOMER, "product_id"]
    rule_matches = join_with_hash_prefix(purchases.distinct(), rules, _PRODUCT).select(
        *_CUSTOMER,
        F.col("product_b_id").alias("product_id"),
        F.struct(
            (-F.col("confidence")).alias("doubt"),
            F.col("product_id").alias("because_of"),
        ).alias("ground"),
    )
    # Union in the purchases with a null ``ground``, so the same shuffle also excludes products already bought.
    candidates = (
        rule_matches.unionByName(purchases, allowMissingColumns=True)
        .groupBy(hash_prefixed_keys(*purchase_keys))
        .agg(
            F.min("ground").alias("best"),
            F.bool_and(F.col("ground").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
        .select(
            *purchase_keys, (-F.col("best.doubt")).alias("score"), "best.because_of"
        )
    )
    ranked = top_per_group(
        candidates,
        _CUSTOMER,
        [F.desc("score"), "product_id"],
        limit,
        "recommendation_rank",
    )
    return ranked.select(
        *_CUSTOMER, "recommendation_rank", "product_id", "score", "because_of"
    )


def rule_turnover(rules: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the rules each batch retained, added and dropped relative to the previous stored batch."""
    batches = (
        transactions.select("batch_id")
        .distinct()
        .withColumn("previous_batch", F.lag("batch_id").over(batch_order_window()))
    )
    last_seen_batch = F.lag("batch_id").over(
        Window.partitionBy("product_a_id", "product_b_id").orderBy("batch_id")
    )
    counts = (
        broadcast_join_on_batch(rules.withColumn("last_held", last_seen_batch), batches)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("rules"),
            F.count_if(F.col("last_held") == F.col("previous_batch")).alias("kept"),
        )
    )
    return (
        broadcast_join_on_batch(batches, counts, "left")
        .fillna(0)
        .select(
            "batch_id",
            "previous_batch",
            F.col("kept").alias("kept_rules"),
            (F.col("rules") - F.col("kept")).alias("new_rules"),
            (F.lag("rules", 1, 0).over(batch_order_window()) - F.col("kept")).alias(
                "dropped_rules"
            ),
        )
    )
