"""DuckDB reference SQL for the queries in `tillroll.queries.sales`."""

EXACT_SALES = "sum(total_amount::VARCHAR::DECIMAL(38, 15))"
SALES = f"round({EXACT_SALES}, 2)::DOUBLE"

_AVG_ORDER_VALUE = (
    f"round(({EXACT_SALES} / count(DISTINCT order_id))::DECIMAL(38, 8), 2)::DOUBLE"
)
_BATCH_SALES = f"(SELECT batch_id, {SALES} AS batch_sales FROM loaded_transactions GROUP BY batch_id)"
_SALES_SHARE_PCT = f"coalesce(100 * {SALES} / nullif(any_value(batch_sales), 0), 0)"

TRAINING_BATCHES = """
SELECT batch_id FROM batch_registry WHERE status = 'SUCCESS' AND regexp_full_match(batch_id, '[0-9]{4}-W[0-9]{2}')
"""


def pad_sql(expr: str, width: int) -> str:
    """Return SQL that casts ``expr`` to a string and right-pads it to ``width`` without truncating."""
    return f"rpad(({expr})::VARCHAR, greatest({width}, length(({expr})::VARCHAR))::INTEGER, ' ')"


def weekly_trend_sql(table: str) -> str:
    """Return SQL that computes the weekly trend for a transactions table."""
    measures = (
        f"{name}, 100 * ({name} - lag({name}) OVER weeks) / nullif(lag({name}) OVER weeks, 0) AS {name}_wow_pct"
        for name in ("orders", "customers", "quantity", "sales")
    )
    return f"""
    SELECT batch_id, {", ".join(measures)}, avg_order_value
    FROM (
        SELECT batch_id, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
            sum(quantity)::BIGINT AS quantity, {SALES} AS sales, {_AVG_ORDER_VALUE} AS avg_order_value
        FROM {table} GROUP BY batch_id
    )
    WINDOW weeks AS (ORDER BY batch_id)
    """


WEEKLY_REPORT = f"""
SELECT batch_id, count(*) AS total_records, sum(quantity)::BIGINT AS total_quantity, {SALES} AS total_sales,
    count(DISTINCT order_id) AS distinct_orders, count(DISTINCT customer_id) AS distinct_customers,
    count(DISTINCT product_id) AS distinct_products, count(DISTINCT transaction_id) AS distinct_transactions,
    total_records - distinct_transactions AS duplicate_tx_count, {_AVG_ORDER_VALUE} AS avg_order_value,
    distinct_orders / distinct_customers AS orders_per_customer,
    total_sales / distinct_customers AS sales_per_customer
FROM loaded_transactions GROUP BY batch_id
"""

CATEGORY_SUMMARY = f"""
SELECT batch_id, category, sum(quantity)::BIGINT AS quantity, {SALES} AS sales,
    count(DISTINCT order_id) AS order_count, count(*) AS transaction_count, {_SALES_SHARE_PCT} AS sales_share_pct
FROM loaded_transactions JOIN {_BATCH_SALES} USING (batch_id) GROUP BY batch_id, category
"""

PRODUCT_SUMMARY = f"""
SELECT batch_id, product_id, product_name, category, sum(quantity)::BIGINT AS quantity_sold, {SALES} AS sales,
    count(DISTINCT order_id) AS order_count
FROM loaded_transactions GROUP BY batch_id, product_id, product_name, category
"""

PAYMENT_SUMMARY = f"""
SELECT batch_id, payment_method, count(*) AS transaction_count, {SALES} AS sales, {_SALES_SHARE_PCT} AS sales_share_pct
FROM loaded_transactions JOIN {_BATCH_SALES} USING (batch_id) GROUP BY batch_id, payment_method
"""

ORDER_STATUS_SUMMARY = f"""
SELECT batch_id, order_status, count(*) AS status_count, count(DISTINCT order_id) AS order_count, {SALES} AS sales,
    CASE order_status WHEN 'Completed' THEN 'Finalized & Delivered' WHEN 'Shipped' THEN 'In-Transit Fulfillment'
        WHEN 'Cancelled' THEN 'Non-Fulfilled / Excluded' WHEN 'Returned' THEN 'Post-Delivery Return'
        ELSE 'Observed Status' END AS audit_note
FROM loaded_transactions GROUP BY batch_id, order_status
"""

CUSTOMER_SUMMARY = f"""
SELECT batch_id, customer_id, city, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS quantity,
    {SALES} AS sales
FROM loaded_transactions GROUP BY batch_id, customer_id, city
"""

_RANKED_PRODUCTS = f"""
SELECT *, row_number() OVER (
    PARTITION BY batch_id
    ORDER BY sales DESC, quantity_sold DESC, product_id, product_name NULLS FIRST, category NULLS FIRST
) AS place
FROM ({PRODUCT_SUMMARY})
"""

SINGLE_BATCH_TOP_PRODUCTS = f"""
SELECT batch_id, place::INTEGER AS sales_rank, product_id, product_name, category, quantity_sold, sales, order_count
FROM ({_RANKED_PRODUCTS}) WHERE place <= 20 AND batch_id = (SELECT max(batch_id) FROM ({TRAINING_BATCHES}))
"""

TOP_CUSTOMERS_PER_BATCH = f"""
SELECT batch_id,
    (row_number() OVER (PARTITION BY batch_id ORDER BY sales DESC, orders DESC, customer_id))::INTEGER AS sales_rank,
    customer_id, orders, sales, sales_share_pct
FROM (
    SELECT batch_id, customer_id, count(DISTINCT order_id) AS orders, {SALES} AS sales, {_SALES_SHARE_PCT} AS sales_share_pct
    FROM loaded_transactions JOIN {_BATCH_SALES} USING (batch_id) GROUP BY batch_id, customer_id
)
QUALIFY sales_rank <= 10
"""

WEEKLY_REPORT_TABLE_LINES = f"""
SELECT batch_id, 'products' AS section, place AS line_no,
    concat_ws(' | ', {pad_sql("product_id", 10)}, rpad(coalesce(product_name, ''), 24, ' '),
        {pad_sql("order_count", 8)}, {pad_sql("quantity_sold", 8)}, printf('%.2f', sales)) AS line_text
FROM ({_RANKED_PRODUCTS})
UNION ALL
SELECT batch_id, 'customers',
    row_number() OVER (PARTITION BY batch_id ORDER BY sales DESC, orders DESC, customer_id, city NULLS FIRST),
    concat_ws(' | ', {pad_sql("customer_id", 12)}, rpad(coalesce(city, ''), 16, ' '), {pad_sql("orders", 8)},
        {pad_sql("quantity", 8)}, printf('%.2f', sales))
FROM ({CUSTOMER_SUMMARY})
"""

HISTORICAL_REPORT = weekly_trend_sql("loaded_transactions")

HISTORICAL_CATEGORY_TREND = (
    f"SELECT batch_id, category, quantity, sales FROM ({CATEGORY_SUMMARY})"
)

HISTORICAL_TOTALS = f"""
SELECT count(DISTINCT batch_id) AS total_batches, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers, count(DISTINCT product_id) AS total_products,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce({SALES}, 0) AS total_sales,
    coalesce({_AVG_ORDER_VALUE}, 0) AS overall_aov,
    CASE total_batches WHEN 0 THEN 'no_data' WHEN 1 THEN 'baseline' END AS history_notice
FROM loaded_transactions
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH members AS (
    SELECT *, min(batch_id) OVER (PARTITION BY customer_id) AS cohort_batch FROM loaded_transactions
), grid AS (
    SELECT cohort_batch, batch_id, cohort_size,
        (row_number() OVER (PARTITION BY cohort_batch ORDER BY batch_id) - 1)::INTEGER AS batches_since
    FROM (SELECT cohort_batch, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY cohort_batch)
        JOIN (SELECT DISTINCT batch_id FROM members) ON batch_id >= cohort_batch
)
SELECT cohort_batch, batch_id, batches_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
    coalesce({SALES}, 0) AS sales, 100 * active_customers / cohort_size AS retention_pct
FROM grid LEFT JOIN members USING (cohort_batch, batch_id) GROUP BY cohort_batch, batch_id, batches_since, cohort_size
"""
