"""DuckDB reference SQL for the queries in `tillroll.queries.ingest`."""

from tillroll.schema import RAW_COLUMN_BY_FIELD, RAW_COLUMNS, FIELDS, NUMERIC_FIELDS


def _trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _normalise_field_sql(field: str) -> str:
    trimmed = _trim_sql(f"coalesce({field}, '')")
    return (
        _trim_sql(f"""trim({trimmed}, '"')""") if field in NUMERIC_FIELDS else trimmed
    )


def _parse_int_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]+') THEN try_cast({column} AS INTEGER) END"


def _parse_double_sql(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, '[0-9]+(\.[0-9]+)?') THEN try_cast({column} AS DOUBLE) END"


_IS_HEADER = f"(lower({_normalise_field_sql('order_id')}) = 'order_id' AND lower({_normalise_field_sql('transaction_id')}) = 'transaction_id')"


def _route_rows_sql(source: str, order_by: str) -> str:
    """Build SQL that normalises and parses rows and adds ``reasons`` and ``route``. End ``order_by`` with ``row_no``."""
    return f"""
    WITH cells AS (
        SELECT batch_id, {order_by}, {", ".join(f"{_normalise_field_sql(field)} AS {column}" for field, column in RAW_COLUMN_BY_FIELD.items())}
        FROM (SELECT * FROM {source} WHERE NOT {_IS_HEADER})
    ), numbers AS (
        SELECT *, {_parse_int_sql("quantity_str")} AS quantity, {_parse_double_sql("unit_price_str")} AS unit_price,
            {_parse_double_sql("total_amount_str")} AS total_amount, {_parse_int_sql("customer_age_str")} AS customer_age,
            {_parse_double_sql("rating_str")} AS rating,
            (customer_age_str <> '')::INTEGER + (rating_str <> '')::INTEGER AS completeness
        FROM cells
    ), assessed AS (
        SELECT *, list_sort(list_distinct([
            CASE WHEN order_id = '' THEN 'missing_order_id' END,
            CASE WHEN transaction_id = '' THEN 'missing_transaction_id' END,
            CASE WHEN customer_id = '' THEN 'missing_customer_id' END,
            CASE WHEN product_id = '' THEN 'missing_product_id' END,
            CASE WHEN NOT (regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND transaction_date[6:7] BETWEEN '01' AND '12'
                AND transaction_date[9:10] BETWEEN '01' AND '31') THEN 'bad_date' END,
            CASE WHEN coalesce(quantity, 0) = 0 THEN 'bad_quantity' END,
            CASE WHEN coalesce(unit_price, 0) = 0 THEN 'bad_unit_price' END,
            CASE WHEN coalesce(total_amount, 0) = 0 THEN 'bad_total_amount' END,
            CASE WHEN quantity > 0 AND unit_price > 0 AND total_amount > 0
                AND abs(total_amount - quantity * unit_price) >= 0.01::DOUBLE THEN 'amount_mismatch' END
        ])) AS reasons
        FROM numbers
    )
    SELECT *,
        CASE WHEN len(reasons) > 0 THEN 'invalid' WHEN row_number() OVER copies = 1 THEN 'clean'
            ELSE 'duplicate' END AS route,
        CASE WHEN len(reasons) = 0 THEN first_value(row_no) OVER copies END AS kept_row_no
    FROM assessed
    WINDOW copies AS (PARTITION BY batch_id, transaction_id, len(reasons) = 0 ORDER BY completeness DESC, {order_by})
    """


LANDING_BATCH_IDS = r"""
WITH candidates AS (
    SELECT file_id, regexp_extract(part, '^([0-9]{4})[-_]?[wW]([0-9]{1,2})(\.[A-Za-z0-9]+)?$', ['y', 'w']) AS id
    FROM (SELECT file_id, unnest(string_split(file_path, '/')) AS part FROM landing_files)
    WHERE regexp_matches(part, '[0-9]{4}[-_]?[wW]')
), named AS (
    SELECT file_id, min(id.y || '-W' || lpad(id.w, 2, '0')) AS batch_id,
        CASE WHEN bool_or(id.y = '') THEN 'malformed'
            WHEN count(DISTINCT id.y || lpad(id.w, 2, '0')) > 1 THEN 'ambiguous' ELSE 'found' END AS id_status
    FROM candidates GROUP BY file_id
)
SELECT file_id, file_path, CASE WHEN id_status = 'found' THEN batch_id END AS batch_id,
    coalesce(id_status, 'absent') AS id_status
FROM landing_files LEFT JOIN named USING (file_id)
"""

LANDING_FILE_PREFLIGHT = f"""
WITH contents AS (
    SELECT file_id, count(*) AS line_count, max(line_text) FILTER (line_no = 1) AS line_1,
        max(line_text) FILTER (line_no = 2) AS line_2
    FROM landing_lines GROUP BY file_id
)
SELECT file_id, file_path, batch_id, coalesce(contents.line_count, 0) AS line_count,
    CASE WHEN NOT regexp_full_match(file_path, '[A-Za-z0-9_./-]+') THEN 'bad_characters'
        WHEN contains(file_path, '..') THEN 'traversal'
        WHEN file_path NOT LIKE '/lake/raw/_%' THEN 'outside_landing_zone'
        WHEN contents.line_count IS NULL THEN 'empty'
        WHEN coalesce(line_1, '') = '' OR coalesce(line_2, '') = '' THEN 'too_short'
        WHEN NOT (contains(line_1, 'order_id') AND contains(line_1, 'transaction_id')
            AND contains(line_1, 'customer_id')) THEN 'bad_header'
        WHEN batch_id IS NULL THEN 'no_batch_id'
        ELSE 'accepted' END AS verdict
FROM ({LANDING_BATCH_IDS}) LEFT JOIN contents USING (file_id)
"""

LANDING_CSV_LOAD = f"""
WITH split AS (
    SELECT file_id, line_no, batch_id, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(regexp_extract(cell, '"((?:[^"]|"")*)', 1), '""', '"')
            ELSE cell END
    ) AS cells
    FROM landing_lines JOIN ({LANDING_FILE_PREFLIGHT}) USING (file_id)
    WHERE verdict = 'accepted' AND line_no > 1
), records AS (
    SELECT file_id, line_no, batch_id,
        {", ".join(f"nullif(cells[{index}], '') AS {field}" for index, field in enumerate(FIELDS, 1))}
    FROM split
)
SELECT * FROM records WHERE NOT {_IS_HEADER}
"""

ROUTED_RAW_ROWS = _route_rows_sql("raw_transactions", "row_no")

ROUTED_LANDED_ROWS = _route_rows_sql(
    f"(SELECT *, line_no AS row_no FROM ({LANDING_CSV_LOAD}) JOIN landing_files USING (file_id))",
    "file_path, row_no",
)

CLEAN_TRANSACTIONS = f"SELECT batch_id, {', '.join(FIELDS)} FROM ({ROUTED_LANDED_ROWS}) WHERE route = 'clean'"

NORMALISE_RAW_ROWS = (
    f"SELECT row_no, batch_id, {', '.join(RAW_COLUMNS)} FROM ({ROUTED_RAW_ROWS})"
)

ROUTE_RAW_ROWS = f"SELECT row_no, batch_id, route, completeness, kept_row_no FROM ({ROUTED_RAW_ROWS})"

ACCEPTED_TYPED_ROWS = f"SELECT batch_id, {', '.join(FIELDS)} FROM ({ROUTED_RAW_ROWS}) WHERE route = 'clean'"

INVALID_ROW_QUARANTINE = f"{NORMALISE_RAW_ROWS} WHERE route = 'invalid'"

DUPLICATE_ROW_QUARANTINE = f"{NORMALISE_RAW_ROWS} WHERE route = 'duplicate'"

RECORD_ACCOUNTING = f"""
WITH received AS (
    SELECT batch_id, count(*) FILTER (NOT {_IS_HEADER}) AS input_records FROM raw_transactions GROUP BY batch_id
)
SELECT batch_id, input_records, count(*) FILTER (route = 'clean') AS clean_records,
    count(*) FILTER (route = 'invalid') AS invalid_records,
    count(*) FILTER (route = 'duplicate') AS duplicate_records,
    invalid_records + duplicate_records AS rejected_records,
    input_records - clean_records - rejected_records AS unaccounted,
    coalesce(100 * clean_records / nullif(input_records, 0), 0) AS clean_pct,
    CASE WHEN unaccounted <> 0 THEN 'accounting_failure' WHEN clean_records = 0 THEN 'zero_clean'
        ELSE 'ok' END AS verdict
FROM received LEFT JOIN ({ROUTED_RAW_ROWS}) USING (batch_id)
GROUP BY batch_id, input_records
"""

REJECTION_REASON_COUNTS = f"""
SELECT batch_id, reason, count(*) AS failing_rows, count(*) FILTER (len(reasons) = 1) AS sole_reason_rows,
    min(row_no) AS first_row_no
FROM (SELECT *, unnest(reasons) AS reason FROM ({ROUTED_RAW_ROWS}))
GROUP BY batch_id, reason
"""

DUPLICATE_CONFLICTS = f"""
WITH routed AS ({ROUTED_RAW_ROWS}), compared AS (
    SELECT lost.row_no, lost.batch_id, lost.transaction_id, lost.kept_row_no, list_filter(
        [{", ".join(f"CASE WHEN lost.{column} <> kept.{column} THEN '{field}' END" for field, column in RAW_COLUMN_BY_FIELD.items())}],
        lambda field: field IS NOT NULL
    ) AS differing_columns
    FROM routed lost JOIN routed kept ON kept.row_no = lost.kept_row_no
)
SELECT * FROM compared WHERE len(differing_columns) > 0
"""

LANDING_FILE_LEDGER = f"""
WITH decided AS (
    SELECT *, CASE WHEN verdict <> 'accepted' THEN 'refused'
        WHEN batch_id IN (SELECT batch_id FROM batch_registry WHERE status = 'SUCCESS') THEN 'passed_over'
        ELSE 'cleaned' END AS outcome
    FROM ({LANDING_FILE_PREFLIGHT})
), counted AS (
    SELECT file_path, line_count - count(route) AS header_lines, count(*) FILTER (route = 'clean') AS clean_records,
        count(*) FILTER (route = 'invalid') AS invalid_records,
        count(*) FILTER (route = 'duplicate') AS duplicate_records
    FROM decided LEFT JOIN ({ROUTED_LANDED_ROWS}) USING (file_path)
    WHERE outcome = 'cleaned' GROUP BY file_path, line_count
)
SELECT * FROM decided LEFT JOIN counted USING (file_path)
"""
