"""Brute-force DuckDB reference SQL for the queries in `tillroll.queries.baskets`."""

from tillroll.queries.sales_sql import TRAINING_BATCHES, pad_sql


def _rounded_ratio_sql(numerator: str, denominator: str, decimals: int) -> str:
    return f"round(({numerator} / nullif({denominator}, 0))::DECIMAL(38, 12), {decimals})::DOUBLE"


_HIT_RATE = (
    f"{_rounded_ratio_sql('100 * hits', 'recommendations_tested', 2)} AS hit_rate_pct"
)

_ITEMS = "(SELECT DISTINCT batch_id, order_id, product_id FROM loaded_transactions)"
_PURCHASES = (
    "(SELECT DISTINCT batch_id, customer_id, product_id FROM loaded_transactions)"
)
_BATCHES = "(SELECT DISTINCT batch_id FROM loaded_transactions)"
_TOTAL_BASKETS = (
    "(SELECT count(DISTINCT (batch_id, order_id)) FROM loaded_transactions)"
)
_ORDER_TOTALS = "(SELECT batch_id, count(DISTINCT order_id) AS total_orders FROM loaded_transactions GROUP BY ALL)"

PRODUCT_ORDER_COUNTS = f"""
SELECT batch_id, product_id, count(*) AS orders, count(*) / any_value(total_orders) AS support
FROM {_ITEMS} JOIN {_ORDER_TOTALS} USING (batch_id) GROUP BY batch_id, product_id
"""

PRODUCT_PAIR_COUNTS = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY batch_id, product_id) AS orders FROM {_ITEMS})
SELECT batch_id, a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS pair_count,
    a.orders AS orders_a, b.orders AS orders_b
FROM items a JOIN items b USING (batch_id, order_id) WHERE a.product_id <> b.product_id GROUP BY ALL
"""

TRAINED_RULES = f"""
SELECT * EXCLUDE (orders_b), pair_count / orders_a AS confidence
FROM ({PRODUCT_PAIR_COUNTS}) WHERE 10 * pair_count >= orders_a
"""

PRODUCT_RECOMMENDATIONS = f"""
WITH items AS (
    SELECT DISTINCT batch_id, order_id, product_id, product_name, orders, total_orders
    FROM loaded_transactions JOIN ({PRODUCT_ORDER_COUNTS}) USING (batch_id, product_id)
        JOIN {_ORDER_TOTALS} USING (batch_id)
), pairs AS (
    SELECT batch_id, a.product_id AS product_a_id, a.product_name AS product_a_name, b.product_id AS product_b_id,
        b.product_name AS product_b_name, count(*) AS pair_count, a.orders, a.total_orders
    FROM items a JOIN items b USING (batch_id, order_id) WHERE a.product_id <> b.product_id GROUP BY ALL
)
SELECT * EXCLUDE (orders, total_orders), {_rounded_ratio_sql("pair_count", "total_orders", 4)} AS support,
    {_rounded_ratio_sql("pair_count", "orders", 4)} AS confidence
FROM pairs WHERE 10 * pair_count >= orders
"""

RECOMMENDATION_REPORT_LINES = f"""
SELECT batch_id,
    row_number() OVER (
        PARTITION BY batch_id ORDER BY pair_count DESC, confidence DESC, product_a_id, product_b_id,
            product_a_name NULLS FIRST, product_b_name NULLS FIRST
    ) AS line_no,
    CASE WHEN pair_count IS NULL THEN 'No recommendation pairs met the configured threshold.' ELSE concat_ws(' | ',
        rpad(coalesce(product_a_name, ''), 22, ' ') || ' -> ' || rpad(coalesce(product_b_name, ''), 22, ' '),
        {pad_sql("pair_count", 10)}, {pad_sql("printf('%.2f%%', 100 * support)", 10)},
        printf('%.2f%%', 100 * confidence)
    ) END AS line_text
FROM {_BATCHES} LEFT JOIN ({PRODUCT_RECOMMENDATIONS}) USING (batch_id)
"""

RULE_COUNTS = f"SELECT batch_id, count(*) AS rules FROM ({PRODUCT_RECOMMENDATIONS}) GROUP BY batch_id"

BASKET_PROFILE = f"""
SELECT batch_id, count(DISTINCT order_id) AS total_orders, count(DISTINCT product_id) AS total_products,
    count(DISTINCT order_id) FILTER (size > 1) AS multi_product_orders, max(size) AS largest_basket,
    coalesce(max(rules), 0) AS rule_count,
    CASE WHEN rule_count > 0 THEN 'Association rules derived from multi-item orders'
        ELSE 'No qualifying multi-item pairs' END AS reason
FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, order_id) AS size FROM {_ITEMS})
    LEFT JOIN ({RULE_COUNTS}) USING (batch_id)
GROUP BY batch_id
"""

_POOLED_PAIRS = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM {_ITEMS})
SELECT a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS pair_count,
    a.orders AS orders_a, b.orders AS orders_b
FROM items a JOIN items b USING (batch_id, order_id) WHERE a.product_id <> b.product_id GROUP BY ALL
"""

ALL_HISTORY_RULES = f"""
SELECT product_a_id, product_b_id, pair_count, pair_count / {_TOTAL_BASKETS} AS support,
    pair_count / orders_a AS confidence, confidence / (orders_b / {_TOTAL_BASKETS}) AS lift
FROM ({_POOLED_PAIRS}) WHERE 10 * pair_count >= orders_a
"""

TOP_RULES_PER_PRODUCT = f"""
WITH usual_names AS (
    SELECT batch_id, product_id AS product_b_id, product_name AS product_b_name
    FROM loaded_transactions WHERE product_name <> '' GROUP BY batch_id, product_id, product_name
    QUALIFY row_number() OVER (PARTITION BY batch_id, product_id ORDER BY count(*) DESC, product_name) = 1
)
SELECT batch_id, product_a_id,
    (row_number() OVER (PARTITION BY batch_id, product_a_id ORDER BY pair_count DESC, product_b_id))::INTEGER
        AS rule_rank,
    product_b_id, product_b_name, pair_count, confidence
FROM ({TRAINED_RULES}) LEFT JOIN usual_names USING (batch_id, product_b_id)
QUALIFY rule_rank <= 5
"""

CUSTOMER_RECOMMENDATIONS = f"""
WITH suggested AS (
    SELECT bought.batch_id, customer_id, product_b_id AS product_id, max(confidence) AS score,
        first(product_a_id ORDER BY confidence DESC, product_a_id) AS because_of
    FROM {_PURCHASES} bought
        JOIN ({TRAINED_RULES}) rules ON rules.batch_id = bought.batch_id AND product_a_id = bought.product_id
    GROUP BY bought.batch_id, customer_id, product_b_id
)
SELECT batch_id, customer_id,
    (row_number() OVER (PARTITION BY batch_id, customer_id ORDER BY score DESC, product_id))::INTEGER
        AS recommendation_rank,
    product_id, score, because_of
FROM suggested ANTI JOIN {_PURCHASES} USING (batch_id, customer_id, product_id)
QUALIFY recommendation_rank <= 5
"""

RULE_TURNOVER = f"""
WITH batches AS (
    SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch FROM {_BATCHES}
), rules AS ({TRAINED_RULES}), inherited AS (
    SELECT batches.batch_id, product_a_id, product_b_id, true AS held_before
    FROM rules JOIN batches ON rules.batch_id = previous_batch
), compared AS (
    SELECT * FROM rules FULL JOIN inherited USING (batch_id, product_a_id, product_b_id)
)
SELECT batch_id, previous_batch, count(*) FILTER (pair_count > 0 AND held_before) AS kept_rules,
    count(*) FILTER (pair_count > 0 AND held_before IS NULL) AS new_rules,
    count(*) FILTER (pair_count IS NULL AND held_before) AS dropped_rules
FROM batches LEFT JOIN compared USING (batch_id) GROUP BY batch_id, previous_batch
"""

_HOLDOUT_PLAN = f"""
SELECT tested.batch_id AS eval_batch, max(trainer.batch_id) AS train_batch
FROM {_BATCHES} tested LEFT JOIN ({TRAINING_BATCHES}) trainer ON trainer.batch_id < tested.batch_id GROUP BY ALL
"""


def _test_instances_sql(rules_sql: str, baskets_sql: str, basket_key: str) -> str:
    """Build SQL with one row per rule and holdout basket containing its antecedent. Untested rules get a NULL key."""
    return f"""
    SELECT eval_batch, train_batch, rules.* EXCLUDE (batch_id), a.{basket_key}, b.product_id IS NOT NULL AS is_hit
    FROM ({_HOLDOUT_PLAN}) JOIN ({rules_sql}) rules ON rules.batch_id = train_batch
        LEFT JOIN {baskets_sql} a ON a.batch_id = eval_batch AND a.product_id = product_a_id
        LEFT JOIN {baskets_sql} b ON b.batch_id = eval_batch AND b.product_id = product_b_id
            AND b.{basket_key} = a.{basket_key}
    """


def _scores(
    rules_sql: str, baskets_sql: str = _ITEMS, basket_key: str = "order_id"
) -> str:
    return f"""
    SELECT * EXCLUDE ({basket_key}, is_hit), count({basket_key}) AS tests, count(*) FILTER (is_hit) AS successes
    FROM ({_test_instances_sql(rules_sql, baskets_sql, basket_key)}) GROUP BY ALL
    """


_TOTALS = f"""
count(tests) AS rules_evaluated, coalesce(sum(tests), 0)::BIGINT AS recommendations_tested,
coalesce(sum(successes), 0)::BIGINT AS hits, {_HIT_RATE}
"""

HOLDOUT_TEST_INSTANCES = f"""
SELECT eval_batch, train_batch, order_id, product_a_id, product_b_id, is_hit
FROM ({_test_instances_sql(TRAINED_RULES, _ITEMS, "order_id")}) WHERE order_id IS NOT NULL
"""

RULE_HIT_RATES = f"""
SELECT eval_batch, train_batch, product_a_id, product_b_id, confidence AS train_confidence, tests AS tested,
    successes AS hits, 100 * successes / nullif(tests, 0) AS hit_rate_pct
FROM ({_scores(TRAINED_RULES)})
"""

HOLDOUT_EVALUATION = f"""
SELECT 'Temporal Holdout' AS evaluation_method, train_batch, eval_batch, {_TOTALS},
    CASE WHEN train_batch IS NULL THEN 'Insufficient historical training data'
        WHEN rules_evaluated = 0 THEN 'Zero recommendation rules met threshold in historical training batch'
        WHEN recommendations_tested = 0 THEN 'Historical rule antecedents were not purchased in holdout batch orders'
        ELSE 'Evaluation completed' END AS status_note
FROM ({_HOLDOUT_PLAN}) LEFT JOIN ({_scores(TRAINED_RULES)}) USING (eval_batch, train_batch)
GROUP BY eval_batch, train_batch
"""

CUSTOMER_LEVEL_HOLDOUT = f"""
SELECT eval_batch, train_batch, {_TOTALS}
FROM ({_HOLDOUT_PLAN})
    LEFT JOIN ({_scores(TRAINED_RULES, _PURCHASES, "customer_id")}) USING (eval_batch, train_batch)
GROUP BY eval_batch, train_batch
"""

HOLDOUT_THRESHOLD_SWEEP = f"""
SELECT min_pair_count, min_confidence_pct, {_TOTALS}
FROM (SELECT *, unnest([5, 10, 25, 50]) AS min_confidence_pct FROM (SELECT unnest([1, 2, 5]) AS min_pair_count))
    LEFT JOIN ({_scores(PRODUCT_PAIR_COUNTS)})
    ON pair_count >= min_pair_count AND 100 * pair_count >= min_confidence_pct * orders_a
GROUP BY min_pair_count, min_confidence_pct
"""

CUMULATIVE_HOLDOUT_EVALUATION = f"""
WITH trainers AS (
    SELECT tested.batch_id AS eval_batch, trainer.batch_id
    FROM {_BATCHES} tested LEFT JOIN ({TRAINING_BATCHES}) trainer ON trainer.batch_id < tested.batch_id
), pairs AS ({PRODUCT_PAIR_COUNTS}), products AS (
    SELECT batch_id, product_id AS product_a_id, orders FROM ({PRODUCT_ORDER_COUNTS})
), pooled_products AS (
    SELECT eval_batch, product_a_id, sum(orders) AS holding_a FROM trainers JOIN products USING (batch_id) GROUP BY ALL
), pooled_pairs AS (
    SELECT eval_batch, product_a_id, product_b_id, sum(pair_count) AS holding_both
    FROM trainers JOIN pairs USING (batch_id) GROUP BY ALL
), rules AS (
    SELECT eval_batch AS batch_id, product_a_id, product_b_id
    FROM pooled_pairs JOIN pooled_products USING (eval_batch, product_a_id) WHERE 10 * holding_both >= holding_a
), scores AS (
    SELECT batch_id AS eval_batch, coalesce(orders, 0) AS tests, pair_count AS successes
    FROM rules LEFT JOIN products USING (batch_id, product_a_id)
        LEFT JOIN pairs USING (batch_id, product_a_id, product_b_id)
), training AS (
    SELECT eval_batch, coalesce(sum(total_orders), 0)::BIGINT AS train_orders
    FROM trainers LEFT JOIN {_ORDER_TOTALS} USING (batch_id) GROUP BY ALL
)
SELECT eval_batch, train_orders, {_TOTALS}
FROM training LEFT JOIN scores USING (eval_batch) GROUP BY eval_batch, train_orders
"""

APPROX_FREQUENT_PAIRS = f"""
SELECT product_a_id, product_b_id, pair_count, {_TOTAL_BASKETS} AS total_baskets
FROM ({_POOLED_PAIRS}) WHERE product_a_id < product_b_id AND 1000 * pair_count >= {_TOTAL_BASKETS}
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE items AS (
    SELECT *, greatest(5, {_TOTAL_BASKETS} / 2000) AS needed FROM {_ITEMS}
), held AS (
    SELECT batch_id, order_id, [product_id] AS product_ids FROM items
    QUALIFY count(*) OVER (PARTITION BY product_id) >= needed
    UNION ALL
    SELECT batch_id, order_id, list_append(held.product_ids, product_id)
    FROM held JOIN items USING (batch_id, order_id) WHERE product_id > held.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY held.product_ids, product_id) >= needed
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS basket_count,
    count(*) / {_TOTAL_BASKETS} AS support
FROM held GROUP BY product_ids
"""

MULTI_PRODUCT_RULES = f"""
WITH itemsets AS ({FREQUENT_ITEMSETS}), candidates AS (
    SELECT list_filter(product_ids, lambda id: id <> consequent_id) AS antecedent_ids, consequent_id, basket_count
    FROM (SELECT *, unnest(product_ids) AS consequent_id FROM itemsets WHERE set_size >= 3)
)
SELECT candidates.*, candidates.basket_count / antecedent.basket_count AS confidence,
    confidence / consequent.support AS lift
FROM candidates JOIN itemsets antecedent ON antecedent.product_ids = antecedent_ids
    JOIN itemsets consequent ON consequent.product_ids = [consequent_id]
WHERE 10 * candidates.basket_count >= antecedent.basket_count
"""

ALL_SIMILAR_PRODUCTS = """
WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM loaded_transactions) QUALIFY buyers >= 5
)
SELECT a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS shared_buyers,
    count(*) / (any_value(a.buyers + b.buyers) - count(*)) AS similarity
FROM purchases a JOIN purchases b USING (customer_id) WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id HAVING similarity >= 0.3::DOUBLE
"""

PRODUCT_AFFINITY_GROUPS = f"""
WITH RECURSIVE ties AS (
    SELECT product_a_id, product_b_id FROM ({_POOLED_PAIRS})
    WHERE pair_count >= 2 AND 10 * pair_count >= greatest(orders_a, orders_b)
), reach AS (
    SELECT DISTINCT product_id, product_id AS reached FROM loaded_transactions
    UNION
    SELECT product_id, product_b_id FROM reach JOIN ties ON product_a_id = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size, count(product_a_id) AS links
FROM reach LEFT JOIN ties ON product_a_id = product_id AND product_b_id = reached GROUP BY product_id
"""

FOLLOW_UP_PURCHASES = """
WITH spans AS (
    SELECT customer_id, product_id, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
        count(*) OVER (PARTITION BY product_id) AS buyers
    FROM loaded_transactions GROUP BY customer_id, product_id
)
SELECT a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS followers, a.buyers AS buyers_a,
    followers / buyers_a AS confidence
FROM spans a JOIN spans b
    ON a.customer_id = b.customer_id AND a.product_id <> b.product_id AND a.first_batch < b.last_batch
GROUP BY a.product_id, b.product_id, a.buyers HAVING followers >= 5 AND 10 * followers >= buyers_a
"""
