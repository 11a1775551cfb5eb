"""DuckDB reference SQL for the queries in `tillroll.queries.runs`."""

from tillroll.queries.baskets_sql import HOLDOUT_EVALUATION, RULE_COUNTS
from tillroll.queries.ingest_sql import (
    ACCEPTED_TYPED_ROWS,
    CLEAN_TRANSACTIONS,
    LANDING_FILE_PREFLIGHT,
    ROUTED_LANDED_ROWS,
)
from tillroll.queries.sales_sql import (
    PRODUCT_SUMMARY,
    SALES,
    TRAINING_BATCHES,
    WEEKLY_REPORT,
    weekly_trend_sql,
)
from tillroll.schema import FIELDS

_HAS_CLEAN_FOLDER = "'/lake/clean/' || batch_id IN (SELECT stored_path FROM stored_paths WHERE is_folder)"
_STORED_ROWS = "SELECT batch_id, count(*) AS stored_rows FROM loaded_transactions GROUP BY batch_id"

LANDED_RECORD_COUNTS = f"""
SELECT batch_id, count(route) AS input_records, count(*) FILTER (route = 'clean') AS clean_records,
    count(*) FILTER (route = 'invalid') AS invalid_records, count(*) FILTER (route = 'duplicate') AS duplicate_records
FROM (SELECT DISTINCT batch_id FROM ({LANDING_FILE_PREFLIGHT}) WHERE verdict = 'accepted')
    LEFT JOIN ({ROUTED_LANDED_ROWS}) USING (batch_id)
GROUP BY batch_id
"""

BATCH_RESTART_PLAN = f"""
SELECT batch_id, coalesce(files, 0) AS accepted_files, coalesce(nullif(status, ''), 'NOT_FOUND') AS registry_status,
    {_HAS_CLEAN_FOLDER} AS clean_folder_exists,
    CASE WHEN status = 'SUCCESS' AND {_HAS_CLEAN_FOLDER} THEN 'skip' WHEN status = 'SUCCESS' THEN 'inconsistent'
        WHEN status IN ('RUNNING', 'FAILED') THEN 'retry' ELSE 'process' END AS action
FROM batch_registry FULL JOIN (
    SELECT batch_id, count(*) AS files FROM ({LANDING_FILE_PREFLIGHT}) WHERE verdict = 'accepted' GROUP BY batch_id
) USING (batch_id)
"""

_KEY_METRICS = f"""
SELECT batch_id, total_sales, coalesce(rules, 0) AS rule_count, train_batch, recommendations_tested, hits
FROM ({WEEKLY_REPORT}) LEFT JOIN ({RULE_COUNTS}) USING (batch_id) JOIN ({HOLDOUT_EVALUATION}) ON eval_batch = batch_id
"""

PROCESS_WEEKLY_BATCHES = f"""
WITH landed AS (
    SELECT batch_id, action FROM ({BATCH_RESTART_PLAN}) WHERE accepted_files > 0
), cleaned AS (
    SELECT * EXCLUDE (action), CASE WHEN clean_records > 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status
    FROM landed JOIN ({LANDED_RECORD_COUNTS}) USING (batch_id) WHERE action IN ('process', 'retry')
), table_after AS (
    SELECT * FROM loaded_transactions ANTI JOIN cleaned USING (batch_id)
    UNION ALL BY NAME SELECT * FROM ({CLEAN_TRANSACTIONS}) SEMI JOIN cleaned USING (batch_id)
), registry_after AS (
    SELECT batch_id, status FROM batch_registry ANTI JOIN cleaned USING (batch_id)
    UNION ALL SELECT batch_id, status FROM cleaned
), figures AS (
    {_KEY_METRICS.replace("loaded_transactions", "table_after").replace("batch_registry", "registry_after")}
)
SELECT batch_id, action,
    CASE action WHEN 'skip' THEN 'SUCCESS' WHEN 'inconsistent' THEN 'ERROR' ELSE status END AS status,
    outcome.* EXCLUDE (batch_id, status)
FROM landed LEFT JOIN (SELECT * FROM cleaned LEFT JOIN figures USING (batch_id)) outcome USING (batch_id)
"""

RESUME_INTERRUPTED_BATCHES = f"""
SELECT batch_id, status AS previous_status, coalesce(stored_rows, 0) AS stale_rows,
    CASE WHEN redone.clean_records > 0 THEN 'SUCCESS' WHEN redone.clean_records = 0 THEN 'FAILED'
        ELSE 'NO_INPUT' END AS outcome,
    coalesce(redone.input_records, recorded.input_records) AS input_records,
    coalesce(redone.clean_records, recorded.clean_records) AS clean_records,
    coalesce(invalid_records + duplicate_records, recorded.rejected_records) AS rejected_records,
    coalesce(redone.clean_records, stale_rows) AS table_rows
FROM batch_registry recorded LEFT JOIN ({_STORED_ROWS}) USING (batch_id)
    LEFT JOIN ({LANDED_RECORD_COUNTS}) redone USING (batch_id)
WHERE status IN ('RUNNING', 'FAILED')
"""

REBUILD_MISSING_REPORTS = f"""
WITH finished AS (
    SELECT batch_id FROM batch_registry WHERE status = 'SUCCESS' AND {_HAS_CLEAN_FOLDER}
), due(report, batch_id, summary, data_rows) AS (
    SELECT 'weekly', batch_id, 'weekly_summary.txt', count(product_id)
    FROM finished LEFT JOIN ({PRODUCT_SUMMARY}) USING (batch_id) GROUP BY batch_id
    UNION ALL SELECT 'recommendations', batch_id, 'recommendations.txt', coalesce(rules, 0)
    FROM finished LEFT JOIN ({RULE_COUNTS}) USING (batch_id)
    UNION ALL SELECT 'evaluation', batch_id, 'evaluation.txt', 1 FROM finished
    UNION ALL SELECT 'historical', NULL, 'historical_summary.txt', (SELECT count(*) FROM ({_STORED_ROWS}))
    WHERE EXISTS (SELECT * FROM finished)
)
SELECT report, batch_id, data_rows FROM due
WHERE concat_ws('/', '/lake/reports', report, batch_id, summary) NOT IN (SELECT stored_path FROM stored_paths)
"""

TABLE_AFTER_LOAD = f"""
WITH accepted AS ({ACCEPTED_TYPED_ROWS})
SELECT *, false AS is_new FROM loaded_transactions ANTI JOIN accepted USING (batch_id)
UNION ALL BY NAME SELECT *, true AS is_new FROM accepted
"""

LOAD_BATCH_PARTITIONS = f"""
SELECT batch_id,
    CASE WHEN NOT is_new THEN 'kept' WHEN stored_rows IS NULL THEN 'added' ELSE 'replaced' END AS load_result,
    coalesce(stored_rows, 0) AS rows_before, count(*) AS rows_after, sum(quantity)::BIGINT AS quantity,
    {SALES} AS sales
FROM ({TABLE_AFTER_LOAD}) LEFT JOIN ({_STORED_ROWS}) USING (batch_id) GROUP BY batch_id, is_new, stored_rows
"""

REOPEN_TRANSACTIONS_TABLE = f"""
WITH accepted AS ({ACCEPTED_TYPED_ROWS}), states AS (
    SELECT batch_id, CASE WHEN batch_id = (SELECT max(batch_id) FROM accepted) THEN 'unverified'
        WHEN batch_id IN (SELECT batch_id FROM accepted) THEN 'loaded' ELSE 'kept' END AS state
    FROM (SELECT batch_id FROM loaded_transactions UNION SELECT batch_id FROM accepted)
), visible AS (
    SELECT * EXCLUDE (state) FROM loaded_transactions JOIN states USING (batch_id) WHERE state <> 'loaded'
    UNION ALL BY NAME SELECT * EXCLUDE (state) FROM accepted JOIN states USING (batch_id) WHERE state = 'loaded'
)
SELECT batch_id, state, count(order_id) AS table_rows, count(DISTINCT order_id) AS orders, coalesce({SALES}, 0) AS sales
FROM states LEFT JOIN visible USING (batch_id) GROUP BY batch_id, state
"""

DEDUPLICATE_HISTORY = f"""
SELECT batch_id, {", ".join(FIELDS)} FROM loaded_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY (customer_age IS NULL)::INTEGER + (rating IS NULL)::INTEGER, batch_id,
        {", ".join(f"{field} NULLS FIRST" for field in FIELDS)}
) = 1
"""

INCREMENTAL_TREND_REFRESH = f"""
WITH table_after AS ({TABLE_AFTER_LOAD})
SELECT *, batch_id IN (SELECT batch_id FROM table_after WHERE is_new) AS refreshed FROM ({weekly_trend_sql("table_after")})
"""

SYNC_TABLE_PARTITIONS = f"""
SELECT batch_id, CASE WHEN {_HAS_CLEAN_FOLDER} THEN 'kept' ELSE 'dropped' END AS outcome,
    CASE WHEN {_HAS_CLEAN_FOLDER} THEN coalesce(stored_rows, 0) ELSE 0 END AS readable_rows
FROM table_partitions LEFT JOIN ({_STORED_ROWS}) USING (batch_id)
"""

TEXT_TABLE_ROUND_TRIP = "SELECT * FROM loaded_transactions"

BATCH_STATUS_LISTING = """
SELECT batch_id, status, input_records, clean_records, rejected_records,
    left(coalesce(nullif(end_time, ''), start_time), 19) AS last_processed, input_path
FROM batch_registry
"""

REGISTRY_UPSERT = """
SELECT * EXCLUDE (update_no) FROM (SELECT * FROM batch_registry UNION ALL BY NAME SELECT * FROM registry_updates)
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY update_no DESC NULLS LAST) = 1
"""

PRIOR_SUCCESSFUL_BATCH = f"""
SELECT batch_id, (SELECT max(batch_id) FROM ({TRAINING_BATCHES}) WHERE batch_id < asked.batch_id) AS prior_batch,
    successful_batches,
    CASE WHEN successful_batches > 1 THEN 'Available (' || successful_batches || ' Batches)'
        ELSE 'Baseline / First Batch' END AS history_state,
    CASE WHEN successful_batches > 1 THEN 'Temporal Holdout' ELSE 'Baseline / Warm-up' END AS evaluation_type
FROM (SELECT *, count(*) FILTER (status = 'SUCCESS') OVER () AS successful_batches FROM batch_registry) asked
"""
