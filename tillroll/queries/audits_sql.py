"""DuckDB reference SQL for the queries in `tillroll.queries.audits`."""

from tillroll.queries.baskets_sql import HOLDOUT_EVALUATION, RULE_COUNTS
from tillroll.queries.runs_sql import TABLE_AFTER_LOAD
from tillroll.queries.sales_sql import SALES, WEEKLY_REPORT

REPEATED_TRANSACTION_IDS = f"""
SELECT transaction_id, count(*) AS occurrences, count(DISTINCT batch_id) AS batch_count,
    min(batch_id) AS first_batch, max(batch_id) AS last_batch, {SALES} AS sales,
    CASE WHEN batch_count = 1 THEN 'within_batch' WHEN batch_count = occurrences THEN 'across_batches'
        ELSE 'both' END AS repeat_kind
FROM loaded_transactions GROUP BY transaction_id HAVING count(*) > 1
"""

TABLE_VALIDATION_SUITE = f"""
SELECT 'overview' AS check_name, NULL::VARCHAR AS group_value, count(*) AS records,
    sum(quantity)::BIGINT AS quantity, {SALES} AS sales, count(DISTINCT customer_id) AS customers,
    count(DISTINCT product_id) AS products
FROM loaded_transactions
UNION ALL SELECT 'batch', batch_id, count(*), NULL, {SALES}, NULL, NULL FROM loaded_transactions GROUP BY 2
UNION ALL SELECT 'category', category, count(*), NULL, {SALES}, NULL, NULL FROM loaded_transactions GROUP BY 2
UNION ALL SELECT 'status', order_status, count(*), NULL, NULL, NULL, NULL FROM loaded_transactions GROUP BY 2
UNION ALL SELECT 'duplicate_transactions', NULL, count(*), NULL, NULL, NULL, NULL FROM ({REPEATED_TRANSACTION_IDS})
"""

PARTITION_LOAD_RECONCILE = f"""
SELECT batch_id, status, clean_records AS expected_rows, coalesce(total_records, 0) AS table_rows,
    table_rows - expected_rows AS difference,
    CASE WHEN status IS NULL THEN 'unregistered' WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS verdict
FROM batch_registry FULL JOIN ({WEEKLY_REPORT}) USING (batch_id)
"""

_QUARANTINE_COUNTS = """
SELECT batch_id, count(*) FILTER (reject_kind = 'invalid') AS invalid_rows,
    count(*) FILTER (reject_kind = 'duplicates') AS duplicate_rows
FROM quarantined_rows WHERE reject_kind IN ('invalid', 'duplicates') GROUP BY batch_id
"""

WEEKLY_QUALITY_AUDIT = f"""
WITH counts AS (
    SELECT *, coalesce(nullif(clean_records, 0), total_records) AS clean,
        coalesce(nullif(input_records, 0), clean + coalesce(rejected_records, 0)) AS received
    FROM ({WEEKLY_REPORT}) LEFT JOIN batch_registry USING (batch_id) LEFT JOIN ({_QUARANTINE_COUNTS}) USING (batch_id)
)
SELECT batch_id, received AS input_records, clean AS clean_records,
    coalesce(invalid_rows, rejected_records, 0) AS invalid_records, coalesce(duplicate_rows, 0) AS duplicate_records,
    invalid_records + duplicate_records AS total_excluded,
    CASE WHEN received > 0 THEN 100 * clean / received ELSE 0 END AS clean_pct,
    duplicate_tx_count AS in_table_duplicates,
    coalesce(nullif(nullif(end_time, ''), '-'), start_time) AS processed_at
FROM counts
"""

FINAL_BATCH_SUMMARY = f"""
SELECT batch_id, input_records, clean_records, coalesce(invalid_rows, rejected_records) AS invalid_records,
    coalesce(duplicate_rows, 0) AS duplicate_records,
    CASE WHEN clean_records + invalid_records + duplicate_records = input_records THEN 'PASS'
        ELSE 'FAIL' END AS accounting,
    coalesce(total_records, 0) AS table_rows, coalesce(stored.distinct_transactions, 0) AS distinct_transactions,
    coalesce(stored.distinct_orders, 0) AS distinct_orders,
    CASE WHEN table_rows = clean_records AND coalesce(duplicate_tx_count, 0) = 0 THEN 'PASS'
        ELSE 'FAIL' END AS table_validation,
    coalesce(rules, 0) AS rule_count
FROM batch_registry LEFT JOIN ({_QUARANTINE_COUNTS}) USING (batch_id)
    LEFT JOIN ({WEEKLY_REPORT}) AS stored USING (batch_id) LEFT JOIN ({RULE_COUNTS}) USING (batch_id)
WHERE status = 'SUCCESS'
"""

QUARANTINE_ORPHANS = """
SELECT batch_id, transaction_id, count(*) AS quarantined_copies,
    (SELECT max(batch_id) FROM loaded_transactions WHERE transaction_id = lost.transaction_id) AS other_batch
FROM quarantined_rows lost ANTI JOIN loaded_transactions USING (batch_id, transaction_id)
WHERE reject_kind = 'duplicates' AND transaction_id <> '' GROUP BY batch_id, transaction_id
"""

LATE_TRANSACTIONS = f"""
SELECT batch_id, sale_week,
    CASE WHEN sale_week = batch_id THEN 'on_time' WHEN sale_week < batch_id THEN 'late'
        WHEN sale_week > batch_id THEN 'future' ELSE 'bad_date' END AS timing,
    count(*) AS records, {SALES} AS sales
FROM (SELECT *, strftime(try_cast(transaction_date AS DATE), '%G-W%V') AS sale_week FROM loaded_transactions)
GROUP BY batch_id, sale_week
"""

INCONSISTENT_ATTRIBUTES = """
WITH statements(attribute, entity_id, stated, times) AS (
    SELECT 'product_name', product_id, product_name, count(*) FROM loaded_transactions GROUP BY ALL
    UNION ALL SELECT 'category', product_id, category, count(*) FROM loaded_transactions GROUP BY ALL
    UNION ALL SELECT 'city', customer_id, city, count(*) FROM loaded_transactions GROUP BY ALL
)
SELECT attribute, entity_id, count(*) AS value_count,
    first(stated ORDER BY times DESC, stated NULLS LAST) AS usual_value, max(times) AS usual_rows,
    (sum(times) - max(times))::BIGINT AS other_rows
FROM statements GROUP BY attribute, entity_id HAVING count(*) > 1
"""

_REPORT_METRICS = f"""
SELECT 'weekly' AS report, batch_id, 'weekly_summary.txt' AS summary, count(DISTINCT order_id) AS figure
FROM loaded_transactions GROUP BY batch_id
UNION ALL SELECT 'recommendations', batch_id, 'recommendations.txt', coalesce(rules, 0)
FROM (SELECT DISTINCT batch_id FROM loaded_transactions) LEFT JOIN ({RULE_COUNTS}) USING (batch_id)
UNION ALL SELECT 'evaluation', eval_batch, 'evaluation.txt', recommendations_tested FROM ({HOLDOUT_EVALUATION})
UNION ALL SELECT 'historical', NULL, 'historical_summary.txt', count(DISTINCT order_id) FROM loaded_transactions
"""

PUBLISHED_REPORT_AUDIT = f"""
WITH table_after AS ({TABLE_AFTER_LOAD}), compared AS (
    SELECT later.report, later.batch_id, concat_ws('/', '/lake/reports', later.report, later.batch_id) AS folder,
        later.summary, coalesce(earlier.figure, 0) AS earlier_figure, later.figure AS current_figure
    FROM ({_REPORT_METRICS.replace("loaded_transactions", "table_after")}) later LEFT JOIN ({_REPORT_METRICS}) earlier
        ON earlier.report = later.report AND earlier.batch_id IS NOT DISTINCT FROM later.batch_id
)
SELECT report, batch_id, folder, CASE WHEN stored_path IS NOT NULL THEN earlier_figure END AS published_figure,
    current_figure,
    CASE WHEN stored_path IS NULL THEN 'MISSING' WHEN earlier_figure = current_figure THEN 'PASS' ELSE 'FAIL' END
        AS state
FROM compared LEFT JOIN stored_paths ON stored_path = folder || '/' || summary
"""
