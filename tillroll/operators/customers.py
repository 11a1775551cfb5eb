"""Customer behaviour across batches. The shared guest account is treated as a single customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import exact_sum, money_sum, percent_of
from tillroll.operators.baskets import (
    ALL_CUSTOMERS,
    BasketCounts,
    meets_thresholds,
    split_large_baskets,
)
from tillroll.operators.lookups import SizedFrame, as_lookup, materialise_with_size
from tillroll.operators.partitioning import repartition_for_workload
from tillroll.settings import MAX_REGULAR_BASKET_LINES, RuleThresholds
from tillroll.sources.scratch import materialise

FOLLOW_UP_THRESHOLDS = RuleThresholds(min_pair_count=5, min_confidence=0.10)

_PAIR_KEY = ["product_a_id", "product_b_id"]
_RULE_COLUMNS = [*_PAIR_KEY, "orders_a"]


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute active customers, sales and retention per batch for each first-purchase cohort (``cohort_batch``).

    Transactions are first aggregated to one row per customer and batch to bound the window partition size. Batches
    in which a cohort made no purchases are zero-filled. ``batches_since`` counts stored batches, not weeks.
    """
    activity = materialise(
        transactions.groupBy("customer_id", "batch_id")
        .agg(exact_sum().alias("amount"))
        .withColumn(
            "cohort_batch", F.min("batch_id").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_batch", "batch_id")
        .agg(F.count("*").alias("active_customers"), money_sum("amount").alias("sales"))
    )
    cohort_size = F.max(
        F.when(F.col("cohort_batch") == F.col("batch_id"), F.col("active_customers"))
    )
    forward_window = Window.orderBy("batch_id").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    cohort_grid = (
        activity.groupBy("batch_id")
        .agg(cohort_size.alias("cohort_size"))
        .withColumn("later", F.collect_list("batch_id").over(forward_window))
        .filter(F.col("cohort_size") > 0)
        .withColumnRenamed("batch_id", "cohort_batch")
        .select(
            "cohort_batch",
            F.posexplode("later").alias("batches_since", "batch_id"),
            "cohort_size",
        )
    )
    retention = percent_of(F.col("active_customers"), F.col("cohort_size"))
    return (
        cohort_grid.join(activity, ["cohort_batch", "batch_id"], "left")
        .fillna(0)
        .withColumn("retention_pct", retention)
    )


def follow_up_purchases(
    transactions: DataFrame, thresholds: RuleThresholds = FOLLOW_UP_THRESHOLDS
) -> DataFrame:
    """Return product pairs where enough of A's buyers (``followers``) bought B in a later batch than A.

    Short histories are exploded into pairs where A's first purchase precedes B's last. Long histories are treated as
    bulk baskets: their pairs are counted regardless of purchase order, then out-of-order purchases are subtracted.
    """
    purchase_spans = materialise_with_size(
        transactions.groupBy("customer_id", "product_id").agg(
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
    )
    product_counts = materialise_with_size(
        purchase_spans.rows.groupBy("product_id").agg(F.count("*").alias("baskets"))
    )
    regular_spans, bulk_spans = split_large_baskets(
        purchase_spans.rows.dropna(), ALL_CUSTOMERS.key
    )
    bulk_spans = materialise_with_size(bulk_spans)
    bulk_counts = bulk_spans.rows.groupBy("product_id").agg(
        F.count("*").alias("in_long")
    )
    min_count = F.greatest(
        F.floor(F.col("baskets") * thresholds.min_confidence),
        F.lit(thresholds.min_pair_count),
    )
    required_counts = (
        product_counts.rows.filter(F.col("baskets") >= thresholds.min_pair_count)
        .join(bulk_counts, "product_id", "left")
        .select("product_id", (min_count - F.zeroifnull("in_long")).alias("needed"))
    )
    workload = purchase_spans.count * MAX_REGULAR_BASKET_LINES.of(
        transactions.sparkSession
    )
    pair_counts = materialise(
        _count_follow_ups(
            repartition_for_workload(
                regular_spans.join(as_lookup(required_counts), "product_id"),
                workload,
                "customer_id",
            )
        )
    )

    bulk_items = bulk_spans.reshaped(
        bulk_spans.rows.select("customer_id", F.col("product_id").alias("item"))
    )
    counts = BasketCounts(
        ALL_CUSTOMERS,
        product_counts,
        pair_counts,
        None if bulk_spans.is_empty else bulk_items,
    )
    candidates = materialise(
        counts.rules_among(pair_counts, thresholds).select(*_RULE_COLUMNS, "pair_count")
    )
    follow_up_count = F.col("followers")
    buyer_count = F.col("orders_a")
    return (
        candidates.union(
            _find_out_of_order_purchases(candidates, bulk_spans).select(
                *_RULE_COLUMNS, F.lit(-1)
            )
        )
        .groupBy(*_RULE_COLUMNS)
        .agg(F.sum("pair_count").alias("followers"))
        .filter(meets_thresholds(follow_up_count, buyer_count, thresholds))
        .select(
            *_PAIR_KEY,
            follow_up_count,
            buyer_count.alias("buyers_a"),
            (follow_up_count / buyer_count).alias("confidence")
        )
    )


def _count_follow_ups(purchase_spans: DataFrame) -> DataFrame:
    """Count the short histories in which ``b`` was bought after ``a``, keeping pairs that reach the ``needed`` count.

    Nearly all pairs are below the threshold and are filtered out in the same stage as the aggregation.
    """
    first_purchase = F.struct(F.col("product_id").alias("a"), "first_batch", "needed")
    last_purchase = F.struct(F.col("product_id").alias("b"), "last_batch")
    return (
        purchase_spans.groupBy("customer_id")
        .agg(
            F.collect_list(first_purchase).alias("earlier"),
            F.collect_list(last_purchase).alias("later"),
        )
        .select(F.inline("earlier"), "later")
        .select("a", "first_batch", "needed", F.inline("later"))
        .filter(
            (F.col("first_batch") < F.col("last_batch")) & (F.col("a") != F.col("b"))
        )
        .groupBy("a", "needed", "b")
        .agg(F.count("*").alias("pair_count"))
        .filter(F.col("pair_count") >= F.col("needed"))
        .drop("needed")
    )


def _find_out_of_order_purchases(
    rules: DataFrame, purchase_spans: SizedFrame
) -> DataFrame:
    """Return one row per rule and customer who bought both products but never bought B in a later batch than A."""
    purchases_a = purchase_spans.lookup().select(
        "customer_id", F.col("product_id").alias("product_a_id"), "first_batch"
    )
    purchases_b = purchase_spans.lookup().select(
        "customer_id", F.col("product_id").alias("product_b_id"), "last_batch"
    )
    co_purchases = rules.join(purchases_a, "product_a_id").join(
        purchases_b, ["customer_id", "product_b_id"]
    )
    return co_purchases.filter(F.col("first_batch") >= F.col("last_batch"))
