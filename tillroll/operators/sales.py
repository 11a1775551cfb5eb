"""Sales metrics for the weekly report, each with ``batch_id`` as its first grouping key.

Sales are gross: duplicate, cancelled and returned rows are all included. Distinct counts are exact, and Spark
also shuffles them by the counted id, so a peak week or the guest account does not cause data skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import exact_sum, money_sum, percent_of, safe_ratio
from tillroll.operators.batches import broadcast_join_on_batch
from tillroll.operators.ranking import top_per_group

# Audit notes for the standard order statuses, and the default for any other status.
STATUS_NOTES = {
    "Completed": "Finalized & Delivered",
    "Shipped": "In-Transit Fulfillment",
    "Cancelled": "Non-Fulfilled / Excluded",
    "Returned": "Post-Delivery Return",
}
OTHER_STATUS_NOTE = "Observed Status"


def average_order_value(order_count: Column) -> Column:
    """Return an aggregate expression that divides unrounded sales by the order count and rounds to cents."""
    return F.round(safe_ratio(exact_sum(), order_count), 2)


def sales_overview(transactions: DataFrame) -> DataFrame:
    """Compute each batch's totals, distinct id counts, and averages per order and customer."""
    order_count = F.count_distinct("order_id")
    customer_count = F.count_distinct("customer_id")
    distinct_transactions = F.count_distinct("transaction_id")
    return transactions.groupBy("batch_id").agg(
        F.count("*").alias("total_records"),
        F.sum("quantity").alias("total_quantity"),
        money_sum().alias("total_sales"),
        order_count.alias("distinct_orders"),
        customer_count.alias("distinct_customers"),
        F.count_distinct("product_id").alias("distinct_products"),
        distinct_transactions.alias("distinct_transactions"),
        (F.count("*") - distinct_transactions).alias("duplicate_tx_count"),
        average_order_value(order_count).alias("avg_order_value"),
        safe_ratio(order_count, customer_count).alias("orders_per_customer"),
        safe_ratio(money_sum(), customer_count).alias("sales_per_customer"),
    )


def category_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate quantity, sales, order count and row count per category."""
    return transactions.groupBy("batch_id", "category").agg(
        F.sum("quantity").alias("quantity"),
        money_sum().alias("sales"),
        F.count_distinct("order_id").alias("order_count"),
        F.count("*").alias("transaction_count"),
    )


def product_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate quantity, sales and order count per product, with a separate row for each name and category."""
    return transactions.groupBy(
        "batch_id", "product_id", "product_name", "category"
    ).agg(
        F.sum("quantity").alias("quantity_sold"),
        money_sum().alias("sales"),
        F.count_distinct("order_id").alias("order_count"),
    )


def payment_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate row count and sales per payment method."""
    return transactions.groupBy("batch_id", "payment_method").agg(
        F.count("*").alias("transaction_count"), money_sum().alias("sales")
    )


def order_status_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate row count, order count and sales per order status, and add an ``audit_note``."""
    notes_by_status = F.create_map(
        *(F.lit(text) for entry in STATUS_NOTES.items() for text in entry)
    )
    audit_note = F.coalesce(
        F.try_element_at(notes_by_status, "order_status"), F.lit(OTHER_STATUS_NOTE)
    )
    summary = transactions.groupBy("batch_id", "order_status").agg(
        F.count("*").alias("status_count"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum().alias("sales"),
    )
    return summary.withColumn("audit_note", audit_note)


def customer_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate order count, quantity and sales per customer, with a separate row for each of their cities."""
    return transactions.groupBy("batch_id", "customer_id", "city").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("quantity"),
        money_sum().alias("sales"),
    )


def top_products(transactions: DataFrame, limit: int = 20) -> DataFrame:
    """Return each batch's top `product_summary` rows by sales, with a ``sales_rank``."""
    products = product_summary(transactions)
    order_by = [
        F.desc("sales"),
        F.desc("quantity_sold"),
        "product_id",
        "product_name",
        "category",
    ]
    ranked = top_per_group(products, ["batch_id"], order_by, limit, "sales_rank")
    return ranked.select("batch_id", "sales_rank", *products.drop("batch_id").columns)


def top_customers(transactions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each batch's highest-spending customers across all their cities, with their share of its sales."""
    customers = transactions.groupBy("batch_id", "customer_id").agg(
        F.count_distinct("order_id").alias("orders"), money_sum().alias("sales")
    )
    order_by = [F.desc("sales"), F.desc("orders"), "customer_id"]
    ranked = top_per_group(customers, ["batch_id"], order_by, limit, "sales_rank")
    top_spenders = ranked.select(
        "batch_id", "sales_rank", "customer_id", "orders", "sales"
    )
    return with_sales_share(top_spenders, batch_sales(transactions))


def batch_sales(transactions: DataFrame) -> DataFrame:
    """Compute ``total_sales`` per batch."""
    return transactions.groupBy("batch_id").agg(money_sum().alias("total_sales"))


def with_sales_share(group_sales: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """Add ``sales_share_pct``, each group's sales as a percentage of its batch's ``total_sales``."""
    share = percent_of(F.col("sales"), F.col("total_sales")).alias("sales_share_pct")
    return broadcast_join_on_batch(
        group_sales, batch_totals.select("batch_id", "total_sales")
    ).select(*group_sales.columns, share)
