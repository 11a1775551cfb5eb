"""DuckDB reference SQL for the results of `tillroll.queries.streams` after all input is processed."""

from tillroll.queries.baskets_sql import TRAINED_RULES
from tillroll.queries.ingest_sql import CLEAN_TRANSACTIONS, ROUTED_RAW_ROWS
from tillroll.queries.runs_sql import LANDED_RECORD_COUNTS
from tillroll.queries.sales_sql import HISTORICAL_REPORT, SALES, TRAINING_BATCHES
from tillroll.schema import FIELDS

STREAM_LANDING_INGEST = f"""
SELECT * REPLACE (coalesce(sales, 0) AS sales)
FROM ({LANDED_RECORD_COUNTS})
    LEFT JOIN (SELECT batch_id, {SALES} AS sales FROM ({CLEAN_TRANSACTIONS}) GROUP BY batch_id) USING (batch_id)
WHERE input_records > 0
"""

STREAM_BEST_ROW_UPSERT = f"""
SELECT batch_id, row_no, {", ".join(FIELDS)} FROM ({ROUTED_RAW_ROWS}) WHERE route = 'clean'
"""

STREAM_INVALID_QUARANTINE = f"""
SELECT row_no, batch_id, transaction_id, reasons FROM ({ROUTED_RAW_ROWS}) WHERE route = 'invalid'
"""

STREAM_WEEKLY_TREND = f"""
SELECT batch_id, orders, customers, quantity, sales, avg_order_value FROM ({HISTORICAL_REPORT})
"""

STREAM_DAILY_CATEGORY_SALES = f"""
SELECT try_cast(transaction_date AS DATE) AS sale_date, category, count(*) AS transaction_count,
    sum(quantity)::BIGINT AS quantity, {SALES} AS sales
FROM loaded_transactions GROUP BY ALL
"""

STREAM_REGISTRY_STATE = """
SELECT batch_id, update_no AS last_update_no, status, input_records, clean_records, rejected_records, error_message,
    count(*) OVER batch AS updates, count(*) FILTER (status = 'FAILED') OVER batch AS failures
FROM (SELECT DISTINCT * FROM registry_updates)
WINDOW batch AS (PARTITION BY batch_id)
QUALIFY update_no = max(update_no) OVER batch
"""

STREAM_ASSOCIATION_RULES = TRAINED_RULES

STREAM_ORDER_RECOMMENDATIONS = f"""
WITH valid AS (
    SELECT row_no, order_id, product_id, (SELECT max(batch_id) FROM ({TRAINING_BATCHES})) AS train_batch
    FROM ({ROUTED_RAW_ROWS}) WHERE route <> 'invalid'
)
SELECT valid.*, product_b_id AS recommended_product_id, confidence
FROM valid LEFT JOIN ({TRAINED_RULES}) ON batch_id = train_batch AND product_a_id = product_id
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY confidence DESC, product_b_id) = 1
"""
